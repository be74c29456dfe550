"""Exact search for windows of text that occur more than once.

A corpus has as many windows as it has bytes or words, far too many to
shuffle. Windows are therefore refined in passes, each looking at a longer part
of the window (the depths in ``Window.depths``):

1. Every window has a seed of the pass's depth, chosen by content, so equal
   windows have equal seeds at the same place. Neighbouring windows mostly
   share their seed; such a run is one row.
2. Runs whose seed occurs once are dropped: nothing in them can repeat.
3. Runs that agree in everything their windows cover (a block, told apart by
   128 bits) repeat as a whole and are settled. Of each block one occurrence stays for the next
   pass if its seed has other blocks too: single windows may agree there.

The last pass has the depth of the window, so that a seed is a window and
every run is settled. Counts and minima are combined before each shuffle and no step
gathers the occurrences of a seed, so a passage shared by a large part of
all documents needs no task of its own size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.llm import kernels as K
from brewlens.llm.keyfilter import key_filter, local_counts, map_batches, passes, repeated, signed
from brewlens.session import checkpoint_dir

PIECE = "doc bigint, row int, base bigint, text binary"
ROW = ["doc", "row"]
BLOCK = ["block", "block_rest"]


@dataclass(frozen=True)
class Window:
    """Length of a repeated string and the depths at which passes look at it."""

    unit: str  # "byte" or "word"
    length: int
    depths: tuple[int, ...]

    def units(self, data: np.ndarray, offsets: np.ndarray):
        """Codes of a chunk's units, their offsets by document, and first and last byte of each."""
        if self.unit == "byte":
            return K.byte_codes(data), offsets, None, None
        start, end, of = K.word_spans(data, offsets)
        return K.word_hashes(data, start, end) | np.uint64(1), of, start, end


def _runs(window: Window, depth: int, batch: pa.RecordBatch):
    """Per chunk of a batch: the runs with document ids and absolute starts, and what is needed to cut pieces."""
    docs, rows, bases = (batch.column(c).to_numpy() for c in ("doc", "row", "base"))
    for row, data, offsets in K.document_chunks(batch.column("text")):
        codes, of, first, last = window.units(data, offsets)
        runs = K.seed_runs(codes, of, window.length, depth)
        if len(runs["doc"]):
            local = runs["start"] + of[runs["doc"]]
            runs["id"] = docs[row + runs["doc"]]
            runs["row"] = rows[row + runs["doc"]]
            runs["start"] += bases[row + runs["doc"]]
            yield runs, local, data, first, last


def _place_key(block: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return block.view(np.uint64) ^ K.mix(doc.view(np.uint64))


def told_apart(docs: DataFrame) -> DataFrame:
    """Add ``row``, a checksum of the text: with the id it names a row and its equal copies."""
    return docs.withColumn("row", F.hash("text"))


def repeated_spans(docs: DataFrame, window: Window, earlier_only: bool = False) -> DataFrame:
    """Spans of units covered by windows that also start elsewhere.

    ``docs`` has (doc bigint, row int, text); ``row`` tells apart rows that share an
    id but not the text (see ``told_apart``). Null texts are empty and rows without an
    id take no part. With ``earlier_only`` a window counts only if it also
    starts in a document with a smaller id. Returns doc, row and spans for each
    document with repeats: an array of start * 2^32 + length in units,
    unordered and overlapping.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = docs.where("doc is not null").select(*ROW, F.lit(0).cast("bigint").alias("base"), F.col("text").cast("binary").alias("text"))
    found = []
    for depth in window.depths:
        pieces, spans = _refine(pieces, window, depth, earlier_only)
        found.append(spans)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy(*ROW).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _refine(pieces: DataFrame, window: Window, depth: int, earlier_only: bool) -> tuple[DataFrame | None, DataFrame]:
    """One pass: (pieces of text for the next pass, settled spans by document)."""

    def seeds(batch):
        found = [r["seed"] for r, *_ in _runs(window, depth, batch)]
        return [local_counts(np.concatenate(found))] if found else []

    seen = key_filter(repeated(map_batches(pieces, seeds, "key bigint, n bigint")))

    def candidates(batch):
        out = []
        for r, *_ in _runs(window, depth, batch):
            k = passes(seen.value, r["seed"])
            out.append(pa.record_batch(
                [pa.array(r["id"][k]), pa.array(r["row"][k]), pa.array(r["start"][k] << 32 | r["count"][k] + window.length - 1), signed(r["seed"][k]), signed(r["block"][k]),
                 signed(r["block_rest"][k])],
                [*ROW, "span", "seed", *BLOCK],
            ))
        return [pa.Table.from_batches(out).combine_chunks().to_batches()[0]] if sum(map(len, out)) else []

    runs = map_batches(pieces, candidates, "doc bigint, row int, span bigint, seed bigint, block bigint, block_rest bigint").persist(StorageLevel.DISK_ONLY)
    blocks = runs.groupBy("seed", *BLOCK).agg(F.min("doc").alias("least"), F.count(F.lit(1)).alias("n"))
    # a block names its seed; joined by the block alone, both sides are dealt anew
    # and adaptive execution can split a block that very many documents hold
    partner = runs.drop("seed").join(blocks.where("n > 1").drop("seed"), BLOCK)
    spans = (
        partner.where("doc > least") if earlier_only else partner
    ).groupBy(*ROW).agg(F.collect_list("span").alias("spans")).checkpoint()

    rest = None
    if depth < window.length:
        differs = F.expr(" or ".join(f"min({c}) <> max({c})" for c in BLOCK))
        several = key_filter(blocks.groupBy("seed").agg(differs.alias("open")).where("open").select(F.col("seed").alias("key")))

        # seeds are looked up, not joined, so a seed with very many blocks needs no task of its own
        def place_keys(batch):
            block, least, seed = (batch.column(c).to_numpy() for c in ("block", "least", "seed"))
            k = passes(several.value, seed)
            return [pa.record_batch([signed(_place_key(block[k], least[k]))], ["key"])]

        places = key_filter(map_batches(blocks.select("block", "least", "seed"), place_keys, "key bigint"))
        several.unpersist()

        def cut(batch):
            out = []
            for r, local, data, first, last in _runs(window, depth, batch):
                k = np.flatnonzero(passes(places.value, _place_key(r["block"], r["id"])))
                if not len(k):
                    continue
                begin, end = local[k], local[k] + r["count"][k]
                new = np.ones(len(k), bool)  # neighbouring runs become one piece
                new[1:] = (begin[1:] != end[:-1]) | (r["doc"][k][1:] != r["doc"][k][:-1])
                head = np.flatnonzero(new)
                begin, end = begin[head], end[np.append(head[1:], len(k)) - 1] + window.length - 1
                if first is not None:
                    begin, end = first[begin], last[end - 1]
                raw = data.tobytes()
                out.append(pa.record_batch(
                    [pa.array(r["id"][k][head]), pa.array(r["row"][k][head]), pa.array(r["start"][k][head]), pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                    [*ROW, "base", "text"],
                ))
            return out

        rest = map_batches(pieces, cut, PIECE).checkpoint()
        places.unpersist()
    runs.unpersist()
    return rest, spans


def cover(spans: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ordered, disjoint [start, end) of packed spans inside a document of ``size`` units."""
    start = spans >> 32
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.minimum((start + (spans & 0xFFFFFFFF))[order], size)
    reach = np.maximum.accumulate(end)
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    head = np.flatnonzero(new)
    return start[head], reach[np.append(head[1:], len(start)) - 1]
