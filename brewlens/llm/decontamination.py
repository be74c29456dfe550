"""Find passages of benchmark items in training documents, changed words included.

Spaced seeds look at some words of a stretch and ignore the others, so a seed still
matches when an ignored word was replaced. Documents and benchmark join on
the seeds of several masks; around each hit the words are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm import kernels as K
from brewlens.llm.keyfilter import key_filter, map_batches, passes, signed
from brewlens.session import checkpoint_dir

#: 1: the word counts, 0: it may differ. Wherever the changed words of a leak lie, one
#: of the masks finds six words unchanged.
MASKS = ("11101011", "110100001011", "1100100111", "110010000010011", "111001101", "100000010001111")
#: The same for items of fewer words than SHORT, where only four may be left side by side.
SHORT_MASKS = ("1111", "11011", "1100011")
SHORT = 15
#: A leak is an aligned stretch of so many words (or the whole item, if shorter) ...
STRETCH = 20
#: ... in which this share of the words is equal.
EQUAL = 0.75
#: Items of fewer words are only found unchanged, as a whole.
SHORTEST = 7
#: Masks by the number of words of the items they are for: fewest, one more than the most, masks.
SIZES = (
    (SHORT, 1 << 62, MASKS), (SHORTEST, SHORT, SHORT_MASKS),
    *((words, words + 1, ("1" * words,)) for words in range(1, SHORTEST)),
)
#: Words around a hit that may belong to the same leak.
REACH = 256


def _seeds(words: np.ndarray, of: np.ndarray, masks: tuple[str, ...]):
    """Per mask: (position of the first word, hash) of every seed that lies in one document."""
    for mask in masks:
        places = [i for i, c in enumerate(mask) if c == "1"]
        n = len(words) - len(mask) + 1
        if n < 1:
            continue
        total = np.full(n, int(mask, 2), np.uint64)
        for i in places:
            total = (total + words[i : i + n]) * np.uint64(0x9FB21C651E98DF25)
            total ^= total >> np.uint64(28)
        inside = np.ones(n, bool)
        for edge in of[1:-1]:
            inside[max(0, edge - len(mask) + 1) : edge] = False
        at = np.flatnonzero(inside)
        yield at, K.mix(total[at])


def _words(batch: pa.RecordBatch):
    ids = batch.column("id").to_numpy()
    for row, data, offsets in K.document_chunks(batch.column("text")):
        start, end, of = K.word_spans(data, offsets)
        yield ids[row : row + len(offsets) - 1], K.word_hashes(data, start, end, fold_case=True), of


def _lists(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - begin
    inner = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), signed(values[inner]))


def best_stretch(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, float]:
    """First and last + 1 word of ``text`` in good stretches of the item laid at ``shift``, and the best share of equal words."""
    low, high = max(0, shift), min(len(text), shift + len(item))
    width = min(STRETCH, len(item))
    if high - low < width:
        return 0, 0, 0.0
    equal = np.append(0, np.cumsum(text[low:high] == item[low - shift : high - shift]))
    share = (equal[width:] - equal[:-width]) / width
    good = np.flatnonzero(share >= (EQUAL if len(item) >= SHORTEST else 1))
    return (low + int(good[0]), low + int(good[-1]) + width, float(share.max())) if len(good) else (0, 0, 0.0)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Words are separated by ASCII white space, A-Z in lower case. Returns the two
    ids, first_word and end_word of the passage in the document, and equal, the best
    share of equal words in a stretch. Clean documents have no row.

    Items of fewer than seven words are found where a document holds them unchanged. Items
    without words are in no document. Rows with a null id or text take no part, repeated rows count once,
    other columns are ignored, and an empty table on either side gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).cast("string").alias("text")).dropna().distinct()
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).dropna()

    def item_words(batch):
        return [pa.record_batch([pa.array(ids), _lists(words, of[:-1], of[1:])], ["item", "item_words"]) for ids, words, of in _words(batch)]

    def item_seeds(batch):
        out = []
        for ids, words, of in _words(batch):
            size = np.diff(of)
            for group, (fewest, end, masks) in enumerate(SIZES):
                for at, seed in _seeds(words, of, masks):
                    doc = np.searchsorted(of, at, side="right") - 1
                    k = (size[doc] >= fewest) & (size[doc] < end)
                    at, seed, doc = at[k], seed[k], doc[k]
                    out.append(pa.record_batch([pa.array(ids[doc]), pa.array(at - of[doc]), signed(seed), pa.array(np.full(len(at), group, np.int32))], ["item", "item_at", "key", "size_group"]))
        return out

    sought = map_batches(items, item_seeds, "item bigint, item_at bigint, key bigint, size_group int").checkpoint()
    marks = key_filter(sought.select("key"))
    masks = tuple(m for row in sought.select("size_group").distinct().collect() for m in SIZES[row.size_group][2])

    def hits(batch):
        """Stretches of documents around possible hits, with the seeds found in them."""
        out = []
        for ids, words, of in _words(batch):
            found = [(at[k], seed[k]) for at, seed in _seeds(words, of, masks) for k in [np.flatnonzero(passes(marks.value, seed))]]
            at = np.concatenate([np.zeros(0, np.int64), *(a for a, _ in found)])
            if not len(at):
                continue
            seed = np.concatenate([s for _, s in found])
            order = np.argsort(at, kind="stable")
            at, seed = at[order], seed[order]
            doc = np.searchsorted(of, at, side="right") - 1
            new = np.ones(len(at), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + REACH)
            head = np.flatnonzero(new)
            tail = np.append(head[1:], len(at))
            begin = np.maximum(of[doc[head]], at[head] - REACH)
            end = np.minimum(of[doc[head] + 1], at[tail - 1] + REACH)
            out.append(pa.record_batch(
                [pa.array(ids[doc[head]]), pa.array(begin - of[doc[head]]), _lists(words, begin, end), _lists(seed, head, tail),
                 _lists((at - np.repeat(begin, tail - head)).view(np.uint64), head, tail)],
                ["doc", "base", "words", "keys", "places"],
            ))
        return out

    stretches = map_batches(texts, hits, "doc bigint, base bigint, words array<bigint>, keys array<bigint>, places array<bigint>").checkpoint()
    seeds = stretches.select("doc", "base", F.explode(F.arrays_zip("keys", "places")).alias("hit")).select("doc", "base", F.col("hit.keys").alias("key"), F.col("hit.places").alias("place"))
    laid = seeds.join(sought, "key").select("doc", "base", "item", (F.col("place") - F.col("item_at")).alias("shift")).distinct()
    both = laid.join(stretches.select("doc", "base", "words"), ["doc", "base"]).join(map_batches(items, item_words, "item bigint, item_words array<bigint>"), "item")

    def verify(batch):
        rows = zip(batch.column("words"), batch.column("item_words"), batch.column("shift").to_pylist(), batch.column("base").to_pylist())
        got = [(base + a, base + b, share) for text, item, shift, base in rows for a, b, share in [best_stretch(text.values.to_numpy(), item.values.to_numpy(), shift)]]
        first, end, share = (np.array(x) for x in zip(*got)) if got else (np.zeros(0, np.int64),) * 3
        return [pa.record_batch(
            [batch.column("doc"), batch.column("item"), pa.array(first, pa.int64()), pa.array(end, pa.int64()), pa.array(share, pa.float64())],
            ["doc", "item", "first_word", "end_word", "equal"],
        )]

    found = map_batches(both.select("doc", "item", "words", "item_words", "shift", "base"), verify, "doc bigint, item bigint, first_word bigint, end_word bigint, equal double")
    return (
        found.where("equal > 0").groupBy("doc", "item")
        .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.max("equal").alias("equal"))
        .withColumnsRenamed({"doc": id_col, "item": item_col})
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
