"""Find stretches of a text that repeat with a short period, and collapse them.

A run is a stretch of words that repeats with a period and can't be extended.
Its repeated part, turned to where it is smallest, is a Lyndon word: the longest
one that starts there, if words are compared either in one order or in its reverse. So
two candidates for each word are enough. Suffix trees of the words and of their
reversal tell how far a candidate extends to both sides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.llm.suffix_tree import Extensions, SuffixTree

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
#: Bytes of text that are worked on together; a longer document is worked on alone.
TOGETHER = 4_000_000
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix, the next one to the right that is smaller."""
    after, open_, ranks = [0] * len(rank), [], rank.tolist()
    for at, value in enumerate(ranks):
        while open_ and ranks[open_[-1]] > value:
            after[open_.pop()] = at
        open_.append(at)
    for at in open_:
        after[at] = len(ranks)
    return np.array(after)


def runs_of(stretches: list[list[int]], least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of lists of word numbers (from 0): the list's place, start in it, length and period.

    Only runs of ``least`` words and ``times`` periods or more are returned, by list, start and period.
    """
    marks = len(stretches) + 1  # numbers that separate the lists, smaller than every word
    letters, begins = [0], []
    for i, words in enumerate(stretches):
        begins.append(len(letters))
        letters += [w + marks for w in words]
        letters.append(i + 1)
    base = max(letters) + 1
    rising = np.arange(base)
    falling = np.concatenate([rising[:marks], rising[:marks - 1:-1]])
    tree = SuffixTree(letters, base)
    suffixes, rises = tree.tour(rising)
    ahead = Extensions(suffixes, rises)
    other, _ = tree.tour(falling)
    del tree
    size = len(letters)
    back = Extensions(*SuffixTree(letters[::-1], base).tour(rising))
    rank = np.empty(size, np.int64)
    rank[other] = np.arange(size)
    start = np.concatenate([np.arange(size)] * 2)
    root_end = np.concatenate([_next_smaller(ahead.rank), _next_smaller(rank)])
    inside = (start > 0) & (root_end < size) & (np.array(letters)[start] >= marks)
    start, root_end = start[inside], root_end[inside]
    period = root_end - start
    right = ahead.common(start, root_end)
    left = back.common(size - start, size - root_end)
    length = left + period + right
    keep = length >= np.maximum(least, times * period)
    found = np.unique(np.stack([(start - left)[keep], period[keep], length[keep]], axis=1), axis=0)
    place = np.searchsorted(begins, found[:, 0], side="right") - 1
    return place, found[:, 0] - np.array(begins, np.int64)[place], found[:, 2], found[:, 1]


def _suspects(words: list[bytes], repeats: int) -> list[tuple[int, int]]:
    """Stretches that hold all runs: every three words in a row there occur ``repeats`` times or more in the text."""
    if len(words) < 3:
        return []
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    threes = hashed[:-2] * _MIX[0] + (hashed[1:-1] ^ _MIX[1]) * _MIX[1] + (hashed[2:] ^ _MIX[2]) * _MIX[2]
    ordered = np.sort(threes)
    often = ordered[repeats - 1 :][ordered[repeats - 1 :] == ordered[: len(ordered) - repeats + 1]]
    if not len(often):
        return []
    marked = np.concatenate([[False], np.isin(threes, often), [False]])
    edges = np.flatnonzero(marked[1:] != marked[:-1]).reshape(-1, 2)
    return [(int(a), int(b) + 2) for a, b in edges]


def _search(texts: list[bytes], least: int, times: int) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Runs of each text and the texts without their repetitions."""
    split = [text.split() for text in texts]  # at the six white-space characters of ASCII
    # a run of these lengths holds each of its groups of three words at least so often
    repeats = max(min(least - 2, times - 1), 1)
    places, stretches, numbers = [], [], {}
    for doc, words in enumerate(split):
        for a, b in _suspects(words, repeats):
            if b - a >= least:
                places.append((doc, a))
                stretches.append([numbers.setdefault(w, len(numbers)) for w in words[a:b]])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if stretches:
        for place, start, length, period in zip(*(column.tolist() for column in runs_of(stretches, least, times))):
            doc, a = places[place]
            runs[doc].append((a + start, length, period))
    collapsed = []
    for words, found in zip(split, runs):
        if found:
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(words))
    return runs, collapsed


def find_runs(docs: DataFrame, least: int = 6, times: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every text: the id column as it is, ``runs`` and ``collapsed``.

    Words are parted by spaces, tabs and line ends and numbered from 0. ``runs``
    lists (start, length, period) of every run of at least ``least`` (3 or more) words and
    ``times`` (2 or more) periods, by start, then period; the period is the smallest. ``collapsed`` has
    the words that no run holds after its first period, joined by one space.

    A null or empty text has no runs and an empty ``collapsed``. Rows come back one for
    one, repeated and null ids too; other columns are ignored. Each text is worked
    on as a whole in one task, but suffix trees only cover parts that may hold runs.
    """
    if least < 3 or times < 2:
        raise ValueError("runs have at least 3 words and 2 periods")

    def run(batches):
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")])
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TOGETHER, side="right")))
                part = batch.slice(at, end - at)
                runs, collapsed = _search([t.as_py() or b"" for t in part.column("text")], least, times)
                flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
                structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)], dtype=np.int32)), structs)
                yield pa.record_batch([part.column("id"), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])
                at = end

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, that with the smallest start, then period, counts; without runs its columns are null.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")
    ))), 1)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = F.when(F.size("runs") > 0, longest)
    return found.select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), "runs", "collapsed", best.alias("best"),
    ).select(
        id_col, "n_runs", *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
