"""Exact similarity join of documents by the Jaccard measure of word shingles.

Unrelated documents all lie at nearly the same distance from any pivot, so
pivots alone can't divide a corpus. Documents first meet in regions: the
shingle universe is cut into parts, more parts than two similar sets can
differ in, so similar documents agree in a whole part. Within a region a pivot
is compared with every member. Jaccard distance is a metric: members whose
distances to the pivot differ by more than the threshold can't be linked, and
members that the links so far connect need no further test. What is left joins
in the region, exactly.

Pages of one template may crowd a region though none of them are similar. Such
a region is divided again, by the rarest shingles of its members: similar sets
share one of so few of them that what the pages have in common isn't
reached. The new regions get pivots and join in the same way.

Equal sets are joined first and only one document stands for them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm import kernels as K
from brewlens.llm.components import components
from brewlens.llm.keyfilter import id_filter, key_filter, local_counts, map_batches, passes, repeated, signed
from brewlens.session import checkpoint_dir


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; two sets are similar when 100 * shared >= percent * all."""

    words: int = 5
    percent: int = 80

    @cached_property
    def sizes(self) -> np.ndarray:
        """Lower ends of the size classes."""
        ends = [1]
        while ends[-1] < 1 << 40:
            ends.append(max(ends[-1] + 1, ends[-1] * 3 // 2))
        return np.array(ends, np.int64)

    @cached_property
    def differ(self) -> np.ndarray:
        """Most elements in which two similar sets up to each class can differ."""
        return 2 * (self.sizes[1:] - 1) * (100 - self.percent) // (100 + self.percent)

    def part_keys(self, sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, key) of the parts by which similar documents meet.

        A pair meets in the size class of its larger set, whose number of parts
        exceeds the differences of any similar pair; by its own size, a document knows how many
        parts must agree at least. Small parts agree by chance, so it leaves out all
        parts under the highest count that fewer than so many parts fall short of.
        The part that is left to one of two similar documents is left to the other too.
        """
        size = np.diff(offsets)
        own = np.searchsorted(self.sizes, size, side="right") - 1
        docs, keys = [], []
        lift = 0
        while True:
            chosen = np.flatnonzero((size > 0) & (self.sizes[own + lift] * self.percent <= size * 100)) if lift else np.flatnonzero(size > 0)
            if not len(chosen):
                break
            most = self.differ[own[chosen] + lift]
            parts = np.where(most > 0, most + 2 + most // 5, 1)
            n = size[chosen]
            agree = parts - np.minimum(most, n * (100 - self.percent) // self.percent)
            doc = np.repeat(np.arange(len(chosen)), n)
            items = sets[np.arange(len(doc)) + np.repeat(offsets[chosen] - (np.cumsum(n) - n), n)]
            part = ((items >> np.uint64(32)) * parts[doc].astype(np.uint64)) >> np.uint64(32)
            new = np.ones(len(doc), bool)
            new[1:] = (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])
            head = np.flatnonzero(new)
            total = np.add.reduceat(K.mix(items), head)
            count = np.diff(np.append(head, len(doc)))
            at, part = doc[head], part[head]
            short = missing = parts - np.bincount(at, minlength=len(chosen))
            least = np.zeros(len(chosen), np.int64)
            for size_of_part in range(1, 16):
                least[short < agree] = size_of_part
                short = short + np.bincount(at[count == size_of_part], minlength=len(chosen))
            keep = count >= least[at]
            for d in np.flatnonzero((least == 0) & (missing > 0)):  # rare: empty parts of such documents count too
                gone = np.setdiff1d(np.arange(parts[d], dtype=np.uint64), part[at == d])
                docs.append(np.full(len(gone), chosen[d]))
                keys.append(K.mix(K.mix(gone) + np.uint64(parts[d])))
            docs.append(chosen[at[keep]])
            keys.append(K.mix(total[keep] + K.mix(part[keep]) + parts[at[keep]].astype(np.uint64)))
            lift += 1
        return np.concatenate(docs or [np.zeros(0, np.int64)]), np.concatenate(keys or [np.zeros(0, np.uint64)])

    def holds(self, shared: Column, a: Column, b: Column) -> Column:
        return 100 * shared >= self.percent * (a + b - shared)


def _sets(batch: pa.RecordBatch, like: Similarity):
    ids = batch.column("doc").to_numpy()
    for row, data, offsets in K.document_chunks(batch.column("text")):
        sets, of = K.shingle_sets(data, offsets, like.words)
        yield ids[row : row + len(offsets) - 1], sets, of


def _summary(docs: DataFrame, like: Similarity) -> DataFrame:
    """(doc, n_shingles, whole): equal sets have equal ``whole``, a hash of 128 bits."""

    def summarise(batch):
        out = []
        for ids, sets, of in _sets(batch, like):
            n = np.diff(of)
            whole = np.empty((len(n), 2), np.uint64)
            for half, items in enumerate((K.mix(sets), K.mix(K.mix(~sets)))):
                sums = np.zeros(len(sets) + 1, np.uint64)
                np.cumsum(items, out=sums[1:])
                whole[:, half] = sums[of[1:]] - sums[of[:-1]]
            packed = pa.Array.from_buffers(pa.binary(16), len(n), [None, pa.py_buffer(whole.tobytes())])
            out.append(pa.record_batch([pa.array(ids), pa.array(n), packed.cast(pa.binary())], ["doc", "n_shingles", "whole"]))
        return out

    return map_batches(docs, summarise, "doc bigint, n_shingles bigint, whole binary")


def parities(sets: np.ndarray, size: np.ndarray) -> np.ndarray:
    """256 bits for each set: whether an odd number of its elements falls on each of 256 values of a hash.

    Two sets differ in at least as many elements as their bits do.
    """
    doc = np.repeat(np.arange(len(size)), size)
    odd = np.bincount(doc * 256 + (K.mix(sets) >> np.uint64(56)).astype(np.int64), minlength=len(size) * 256) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, 256), axis=1).view(np.int64)


def _candidates(docs: DataFrame, like: Similarity, stands: DataFrame) -> DataFrame:
    """(doc, n, keys, bits) of documents that share a part with another one."""
    chosen = id_filter(stands)

    def parts(batch):
        for ids, sets, of in _sets(batch, like):
            doc, keys = like.part_keys(sets, of)
            use = passes(chosen.value, K.mix(ids.view(np.uint64)))[doc]
            yield ids, sets, of, doc[use], keys[use]

    def count(batch):
        return [local_counts(np.concatenate([k for *_, k in parts(batch)]))] if batch.num_rows else []

    shared = key_filter(repeated(map_batches(docs, count, "key bigint, n bigint")))

    def send(batch):
        out = []
        for ids, sets, of, doc, keys in parts(batch):
            use = passes(shared.value, keys)
            order = np.argsort(doc[use], kind="stable")
            doc, keys = doc[use][order], keys[use][order]
            found, at = np.unique(doc, return_index=True)
            if len(found):
                ends = np.append(at, len(doc)).astype(np.int32)
                size = (of[found + 1] - of[found])
                inner = np.arange(size.sum()) + np.repeat(of[found] - (np.cumsum(size) - size), size)
                out.append(pa.record_batch(
                    [pa.array(ids[found]), pa.array(size), pa.ListArray.from_arrays(pa.array(ends), signed(keys)),
                     pa.array(list(parities(sets[inner], size)), pa.list_(pa.int64()))],
                    ["doc", "n", "keys", "bits"],
                ))
        return out

    found = map_batches(docs, send, "doc bigint, n bigint, keys array<bigint>, bits array<bigint>").join(stands.select("doc"), "doc", "left_semi").checkpoint()
    chosen.unpersist()
    shared.unpersist()
    return found


def _may_be_similar(a: str, b: str, like: Similarity) -> Column:
    """Whether sizes and parity bits of two rows, (n, bits0 to bits3) under two names, allow a link."""
    differ = F.lit(0)
    for i in range(4):
        differ = differ + F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}")))
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (differ * (100 + like.percent) <= (n_a + n_b) * (100 - like.percent)) & (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * like.percent)


def _sets_of(wanted: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """(doc, shingles) of the documents in ``wanted`` and possibly a few more; no other sets are moved."""
    marks = id_filter(wanted)

    def send(batch):
        out = []
        for ids, sets, of in _sets(batch, like):
            found = np.flatnonzero(passes(marks.value, K.mix(ids.view(np.uint64))))
            out += [pa.record_batch([pa.array([ids[i]]), pa.array([sets[of[i] : of[i + 1]].view(np.int64)], pa.list_(pa.int64()))], ["doc", "shingles"]) for i in found]
        return [pa.Table.from_batches(out).combine_chunks().to_batches()[0]] if out else []

    return map_batches(docs, send, "doc bigint, shingles array<bigint>")


def _measure(pairs: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """(a, b, distance, linked) of pairs (a, b)."""
    pairs = pairs.checkpoint()
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), docs, like)
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("s_b"))
    n_a, n_b, shared = F.size("s_a").cast("bigint"), F.size("s_b").cast("bigint"), F.col("shared")
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("s_a", "s_b")).cast("bigint"))
    return both.select("a", "b", (1 - shared / (n_a + n_b - shared)).alias("distance"), like.holds(shared, n_a, n_b).alias("linked")).checkpoint()


def _compare_with_pivots(members: DataFrame, known: DataFrame | None, facts: DataFrame, docs: DataFrame, like: Similarity) -> tuple[DataFrame, DataFrame]:
    """Links between the members (key, doc, first) of regions and their pivots, with the ``known`` ones, and the members that these links leave apart."""
    pivots = members.groupBy("key").agg(F.min("doc").alias("pivot"), F.count(F.lit(1)).alias("members")).where("members > 1")
    regions = members.join(pivots.select(F.col("key").alias("part"), "pivot"), F.col("key") == F.col("part")).select("key", "doc", "first", "pivot").checkpoint()
    pairs = regions.where("doc <> pivot").select("doc", "pivot").distinct().alias("p")
    near = pairs.join(facts.alias("a"), F.col("p.doc") == F.col("a.doc")).join(facts.alias("b"), F.col("p.pivot") == F.col("b.doc")).where(_may_be_similar("a", "b", like))
    star = _measure(near.select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")), docs, like)
    links = star.where("linked").select("a", "b")
    if known is not None:
        links = links.unionByName(known)
    placed = (
        regions.where("doc <> pivot")
        .join(star.select(F.col("a").alias("doc"), F.col("b").alias("pivot"), "distance"), ["doc", "pivot"], "left")
        .join(components(links), "doc", "left")
        .select("key", "doc", "first", "distance", F.coalesce("component", "doc").alias("component"))
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    return links, placed.join(mixed, "key").join(facts, "doc").checkpoint()


def _compare_members(left: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Links (a, b) inside regions between members that no link connects yet; the smaller set of a pair has to be ``first``."""
    a, b = left.alias("a"), left.alias("b")
    # a member that its bits alone keep from the pivot has no measured distance
    window = F.coalesce(F.abs(F.col("a.distance") - F.col("b.distance")) <= 1 - like.percent / 100 + 1e-9, F.lit(True))
    ordered = F.col("a.first") & ((F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.doc") < F.col("b.doc"))))
    pairs = a.join(
        b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & ordered & window & _may_be_similar("a", "b", like)
    ).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()
    return _measure(pairs, docs, like).where("linked").select("a", "b")


def _rare_regions(crowd: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Members (key, doc, first) of regions by the rarest shingles of the documents in ``crowd``.

    Order every set from rare to common shingles. Of two similar sets, the
    larger one can miss (100 - percent) % of its elements; the smaller one, no more than its share of all that
    differs. So a shared shingle is among that many and one more of each;
    ``first`` marks the shorter list. Shingles of a single document hold their places, but make no region.
    """
    sets = _sets_of(crowd, docs, like).join(crowd, "doc", "left_semi").dropDuplicates(["doc"])
    items = sets.select("doc", F.size("shingles").alias("n"), F.explode("shingles").alias("key")).checkpoint()
    common = items.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = items.join(common, "key").groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("held"))
    p = like.percent
    placed = ranked.select("doc", "n", F.expr("n - size(held)").alias("alone"), F.posexplode("held").alias("at", "item"))
    rank = F.col("alone") + F.col("at")
    return placed.where(rank <= F.expr(f"n * {100 - p} div 100")).select(
        "item.key", "doc", (rank <= F.expr(f"n * {100 - p} div {100 + p}")).alias("first")
    )


def similar_links(docs: DataFrame, found: DataFrame, like: Similarity, crowded: int = 2000) -> DataFrame:
    """Links (a, b) that connect the same documents as all links between the candidates ``found`` do.

    Regions in which more than ``crowded`` members are left are divided again.
    """
    facts = found.select("doc", "n", *(F.get("bits", F.lit(i)).alias(f"bits{i}") for i in range(4)))
    members = found.select("doc", F.explode(F.array_distinct("keys")).alias("key"), F.lit(True).alias("first"))
    links, left = _compare_with_pivots(members, None, facts, docs, like)
    large = left.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > crowded).select("key").checkpoint()
    if not large.isEmpty():
        crowd = left.join(large, "key", "left_semi").select("doc").distinct().checkpoint()
        links, apart = _compare_with_pivots(_rare_regions(crowd, docs, like), links, facts, docs, like)
        links = links.unionByName(_compare_members(apart, docs, like))
        left = left.join(large, "key", "left_anti")
    return links.unionByName(_compare_members(left, docs, like))


def similar_groups(docs: DataFrame, like: Similarity, id_col: str = "doc_id", text_col: str = "text", crowded: int = 2000) -> DataFrame:
    """Group documents that links between similar shingle sets connect.

    Words are separated by ASCII white space, A-Z in lower case. A text with
    fewer words than a shingle is one shingle; a text without words, or a null text, has
    none and is linked with nothing. Returns one row per input row with an id:
    the id, n_shingles, and component_id, the smallest id in its group. Rows
    with a null id are left out; repeated rows come back as often as they came
    in; other columns are ignored; an empty table gives an empty result.
    ``crowded`` changes only how the work is divided (see ``similar_links``).
    """
    checkpoint_dir(docs.sparkSession)
    plain = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("string").alias("text"))
    every = _summary(plain, like).checkpoint()
    stands = every.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("doc").alias("doc"))
    groups = components(similar_links(plain, _candidates(plain, like, stands), like, crowded))
    classes = stands.join(groups, "doc", "left").select(F.col("whole").alias("set"), F.coalesce("component", "doc").alias("component_id"))
    return every.join(classes, (F.col("whole") == F.col("set")) & (F.col("n_shingles") > 0), "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), Similarity(words=3, percent=90))
