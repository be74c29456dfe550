"""Tables that are built once for each version of a raw export and then shared.

A dashboard issues many queries against the same export, and is started again
and again. Rather than validating the raw lines for every query, the export is ingested
once into a month-partitioned sales table, and the churn model's scores are
computed once for each member export. A version is the place, size and modification time of all
files of the export: a new or changed one gets a new table, an unchanged one is read directly,
by later applications too.

The tables lie in the folder that ``spark.brewlens.tables`` names, or else in ``spark.checkpoint.dir``; both
are shared by all executors. Each job that finds no table writes one in a folder of
its own and then renames a small note with that folder's name into place. So a
reader never sees a half-written table, and of two jobs at once either may win.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.operators.churn import SCORES, cv_scores
from brewlens.session import checkpoint_dir
from brewlens.sources.ingest import load_members, read_sales_table, write_sales_of
from brewlens.sources.raw import MEMBER_PROFILES, ORDER_LINES, path_exists, read_order_lines, table_path

#: Setting that names the folder of the shared tables.
TABLES_SETTING = "spark.brewlens.tables"
#: Raised when the rules that make the tables change, so that older tables are no longer read.
RULES_VERSION = "rules-1"
_publishing = Lock()


def tables_dir(spark: SparkSession) -> str:
    """Folder of the shared tables. That of Spark's checkpoints is renamed for every application, its parent isn't."""
    named = spark.conf.get(TABLES_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(named, "brewlens", RULES_VERSION)


def export_fingerprint(spark: SparkSession, data_dir: str, export: str = ORDER_LINES) -> str:
    """Digest of the place, size and modification time of every file of the export.

    A folder's own time misses files rewritten in place or added in a subfolder.
    The files' contents are not read, and one row reaches the driver, whatever their number.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, export))
    facts = ["path", "length", "modificationTime"]
    found = files.select(*[F.xxhash64(F.lit(k), *facts).cast("decimal(20,0)").alias(f"h{k}") for k in (1, 2)])
    total = found.agg(F.count(F.lit(1)), F.sum("h1"), F.sum("h2")).first()
    return hashlib.sha256("|".join(map(str, total)).encode()).hexdigest()[:32]


def published_table(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Path of the table published in ``folder``; if there is none, ``write`` makes it at the path it is given."""
    note = os.path.join(folder, "current")
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def noted() -> str:
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(note))
        try:
            return os.path.join(folder, jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    if path_exists(spark, note):
        return noted()
    name = f"table-{uuid4().hex}"
    own = os.path.join(folder, name)
    write(own)
    draft = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"note-{uuid4().hex}"))
    stream = fs.create(draft, False)
    stream.write(bytearray(name.encode()))
    stream.close()
    with _publishing:  # jobs of one application publish in turn
        if path_exists(spark, note) or not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(note)):
            fs.delete(draft, False)
    if noted() != own:
        fs.delete(jvm.org.apache.hadoop.fs.Path(own), True)
    return noted()


def sales_table_dir(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(tables_dir(spark), "sales-by-export", export_fingerprint(spark, data_dir))


def ingested_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows of the export in ``data_dir``, from its ingested table."""

    def write(path: str) -> None:
        write_sales_of(read_order_lines(spark, data_dir), path, mode="errorifexists")

    return read_sales_table(spark, published_table(spark, sales_table_dir(spark, data_dir), write))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold churn scores of the member export in ``data_dir``; its five models are fitted once."""
    if not path_exists(spark, table_path(data_dir, MEMBER_PROFILES)):
        return spark.createDataFrame([], SCORES)
    folder = os.path.join(tables_dir(spark), "churn-by-export", export_fingerprint(spark, data_dir, MEMBER_PROFILES))
    path = published_table(spark, folder, lambda path: cv_scores(load_members(spark, data_dir)).write.parquet(path))
    return spark.read.schema(SCORES).parquet(path)
