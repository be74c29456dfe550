"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.session import checkpoint_dir


def _written(df: DataFrame, folder: str) -> DataFrame:
    """Write a frame and read it back: unlike after checkpoint(), its true size is known to later joins."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_written(df: DataFrame, folder: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    jvm = df.sparkSession._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def components(links: DataFrame) -> DataFrame:
    """(doc, component) for every document in ``links`` (a, b); the component is its smallest id.

    Labels move along links and then jump to the label of their label, so the
    number of rounds grows with the logarithm of the longest chain. Each round
    is a small table in the shared checkpoint folder; only the last one stays.
    """
    home = f"{checkpoint_dir(links.sparkSession)}/components-{uuid4().hex}"
    both = _written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), f"{home}/links")
    labels = both.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("component")).select("doc", F.least("doc", "component").alias("component"))
    labels, number = _written(labels, f"{home}/0"), 0
    while True:
        near = both.join(labels, both.b == labels.doc).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels.doc == near.a).select("doc", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        target = labels.select(F.col("doc").alias("now"), F.col("component").alias("far"))
        step = _written(moved.join(target, "now").select("doc", "was", F.least("now", "far").alias("component")), f"{home}/{number + 1}")
        remove_written(links, f"{home}/{number}")
        labels, number = step.drop("was"), number + 1
        if step.where("component <> was").isEmpty():
            remove_written(links, f"{home}/links")
            return labels
