"""A filter of keys that occur more than once.

Most hash keys of a corpus (seeds of repeated passages, parts of shingle sets)
occur once and can never match. Counting them needs one narrow shuffle; the
repeated ones are then marked in a bit array that every task
gets, so that a second scan sends on only rows that may have a partner. A key
may pass wrongly, never fail wrongly, so exact steps must follow. The array grows
with the number of keys up to a fixed bound; beyond it the
filter lets more rows through and results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brewlens.llm import kernels as K
from brewlens.session import send_small_batches

BITS_A_KEY = 16  # about one key in seventy then passes wrongly
LEAST_BITS, MOST_BITS = 24, 30  # 2 MB to 128 MB


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark's bigint."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def local_counts(keys: np.ndarray) -> pa.RecordBatch:
    """Distinct keys of a batch with their counts, so a hot key is one row."""
    found, n = np.unique(keys, return_counts=True)
    return pa.record_batch([signed(found), pa.array(n.astype(np.int64))], ["key", "n"])


def repeated(counts: DataFrame) -> DataFrame:
    """Keys of (key, n) rows whose counts add up to two or more."""
    return counts.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")


def filter_bits(keys: int) -> int:
    """Binary logarithm of the filter's size for so many keys."""
    return min(MOST_BITS, max(LEAST_BITS, (keys * BITS_A_KEY - 1).bit_length()))


def key_filter(keys: DataFrame) -> Broadcast:
    """Broadcast bit array that marks two places for each ``key``, a well mixed hash.

    Only the array reaches the driver, in at most 2^MOST_BITS / 64 rows, whatever the number of keys.
    """
    keys = keys.persist(StorageLevel.DISK_ONLY)
    bits = filter_bits(keys.count())
    low = (1 << bits) - 1
    words = (
        keys.select(F.explode(F.expr(f"array(key & {low}L, shiftright(key, 30) & {low}L)")).alias("p"))
        .groupBy(F.expr("cast(shiftright(p, 6) as int)").alias("w"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(p & 63 as int)))").alias("b"))
        .toArrow()
    )
    marks = np.zeros(1 << (bits - 6), np.int64)
    marks[words["w"].to_numpy()] = words["b"].to_numpy()
    keys.unpersist()
    return keys.sparkSession.sparkContext.broadcast(marks.view(np.uint64))


def passes(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter."""
    low = np.uint64(len(marks) * 64 - 1)
    keys = keys.view(np.uint64)

    def marked(place):
        return (marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0

    found = marked(keys & low)
    found[found] = marked((keys[found] >> np.uint64(30)) & low)
    return found


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], list[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``step`` to every Arrow batch; it returns the batches to send on."""

    def run(batches):
        for batch in batches:
            yield from step(batch)

    send_small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def _id_keys(ids: pa.Array) -> np.ndarray:
    return K.mix(ids.cast(pa.int64()).to_numpy().view(np.uint64))


def id_filter(docs: DataFrame) -> Broadcast:
    """Filter (see ``key_filter``) of the ids in ``doc``."""
    return key_filter(map_batches(docs.select("doc"), lambda batch: [pa.record_batch([signed(_id_keys(batch.column("doc")))], ["key"])], "key bigint"))


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose integer id is not in ``ids``, unchanged.

    A filter of the unwanted ids clears most rows where they are read; only
    rows that it marks are shuffled, to be compared exactly. Rows with a null
    id stay; repeated rows stay or go together; an empty ``ids`` keeps all.
    """
    gone = ids.select(id_col).dropna().distinct().checkpoint()
    marks = id_filter(gone.select(F.col(id_col).cast("bigint").alias("doc")))

    def rows(marked: bool) -> DataFrame:
        def pick(batch):
            found = batch.column(id_col)
            hit = passes(marks.value, _id_keys(found.fill_null(0))) & found.is_valid().to_numpy(zero_copy_only=False)
            return [batch.filter(pa.array(hit == marked))]

        return map_batches(docs, pick, docs.schema)

    return rows(False).unionByName(rows(True).join(gone, id_col, "left_anti").select(docs.columns))
