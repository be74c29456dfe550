"""Gradient-boosted trees for a yes-or-no label, for several cross-validation models at once.

Rows are packed into blocks in which a value is one byte: the range between two
thresholds that it falls into. One pass over the blocks adds up, for every model, node, feature and
range, how many rows there are and how far their labels are from the prediction. Only
these sums reach the driver, which picks the splits. So a tree of depth three takes three passes, which
serve the models of all folds together, and the blocks of many millions of rows fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.session import checkpoint_dir

RANGES = 32
#: Rows from which thresholds are chosen; the trees themselves learn from all rows.
THRESHOLD_ROWS = 12_500
BLOCK_ROWS = 1 << 16
#: Trees after which the predictions so far are kept with the blocks.
KEPT_EVERY = 3

# (fold, ranges by feature and row, labels of -1 or 1, predictions by model and row)
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# for each level, the feature and the last range of the left side of every node
Levels = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Boosted:
    """Trees with the values of their leaves, over the ranges that ``thresholds`` cut each feature into."""

    thresholds: list[np.ndarray]
    trees: list[tuple[Levels, np.ndarray]]
    gains: np.ndarray

    def probability(self, values: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * predicted(self.trees, ranges_of(values, self.thresholds))))


def thresholds_of(values: np.ndarray) -> np.ndarray:
    """Up to 31 thresholds that cut the values into ranges of about equally many rows, each halfway between two values."""
    found, counts = np.unique(values, return_counts=True)
    between = (found[:-1] + found[1:]) / 2
    if len(between) < RANGES:
        return between
    step = len(values) / RANGES
    below, target, chosen = np.cumsum(counts), step, []
    for i in range(len(between)):
        if abs(below[i] - target) < abs(below[i + 1] - target):
            chosen.append(between[i])
            target += step
    return np.array(chosen)


def ranges_of(values: list[np.ndarray], thresholds: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(t, v).astype(np.uint8) for v, t in zip(values, thresholds)])


def leaves(levels: Levels, ranges: np.ndarray) -> np.ndarray:
    """The node that each row reaches below the given levels."""
    node = np.zeros(ranges.shape[1], np.uint8)
    for feature, last in levels:
        right = np.zeros(len(node), np.uint8)
        for k in range(len(feature)):
            right |= (node == k) & (ranges[feature[k]] > last[k])
        node = 2 * node + right
    return node


def predicted(trees: list[tuple[Levels, np.ndarray]], ranges: np.ndarray) -> np.ndarray:
    total = np.zeros(ranges.shape[1])
    for levels, values in trees:
        total += values[leaves(levels, ranges)]
    return total


def _packed(rows: DataFrame, features: list[str], thresholds: list[np.ndarray]) -> DataFrame:
    """Blocks (fold, ranges, labels) of rows of one fold each."""

    def block(fold: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ranges, labels = np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])
        return pa.record_batch([pa.array([fold], pa.int32()), pa.array([ranges.tobytes()]), pa.array([labels.tobytes()])], ["fold", "ranges", "labels"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            folds, labels = batch.column("fold").to_numpy(), batch.column("label").to_numpy()
            ranges = ranges_of([batch.column(f).to_numpy(zero_copy_only=False) for f in features], thresholds)
            for fold in np.unique(folds).tolist():
                own = folds == fold
                parts = waiting.setdefault(fold, [])
                parts.append((ranges[:, own], labels[own]))
                if sum(len(p[1]) for p in parts) >= BLOCK_ROWS:
                    yield block(fold, waiting.pop(fold))
        for fold, parts in waiting.items():
            yield block(fold, parts)

    return rows.mapInArrow(pack, "fold int, ranges binary, labels binary")


def _kept(recent: list[list], block: Block) -> Block:
    fold, ranges, labels, before = block
    return fold, ranges, labels, np.stack([b if m == fold else b + predicted(recent[m], ranges) for m, b in enumerate(before)])


def _sums(recent: list[list], growing: list[Levels], first: bool, width: int, blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    """Number of rows and sum of their errors by model, node, feature and range; a model learns nothing from its own fold."""
    nodes = 2 ** len(growing[0])
    total = None
    for fold, ranges, labels, before in blocks:
        if total is None:
            total = np.zeros((len(growing), 2, nodes, len(ranges), width))
        for m, levels in enumerate(growing):
            if m == fold:
                continue
            error = labels.astype(float)
            if not first:
                error = 4 * error / (1 + np.exp(2 * error * (before[m] + predicted(recent[m], ranges))))
            node = leaves(levels, ranges).astype(np.int64) * width
            for f in range(len(ranges)):
                cell = node + ranges[f]
                total[m, 0, :, f] += np.bincount(cell, minlength=nodes * width).reshape(nodes, width)
                total[m, 1, :, f] += np.bincount(cell, error, nodes * width).reshape(nodes, width)
    if total is not None:
        yield total


def _split(sums: np.ndarray, allowed: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best split (feature, last range of the left side) of each node of one model, and the mean errors of both sides.

    A node that no split improves sends all its rows to the left.
    """
    n, error = sums.cumsum(axis=-1)
    all_n, all_error = n[..., -1:], error[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = error**2 / n + (all_error - error) ** 2 / (all_n - n) - all_error**2 / all_n
    gain = np.where(allowed & (n > 0) & (n < all_n), gain, 0)
    feature, last, means = [], [], []
    for k, of_node in enumerate(gain):
        f, at = np.unravel_index(np.argmax(of_node), of_node.shape)
        count, total = all_n[k, f, 0], all_error[k, f, 0]
        if of_node[f, at] > 0:
            gains[f] += of_node[f, at]
            means += [error[k, f, at] / n[k, f, at], (total - error[k, f, at]) / (count - n[k, f, at])]
        else:
            at = 255
            means += [total / max(count, 1)] * 2
        feature.append(f)
        last.append(at)
    return np.array(feature), np.array(last, np.uint8), np.array(means)  # bytes compare fast with bytes


def boost(rows: DataFrame, features: list[str], models: int, trees: int, depth: int, rate: float) -> list[Boosted]:
    """Models 0 to ``models`` - 1 from ``rows`` (fold, churn, features), each learned from all rows of other folds than its own.

    Every tree follows the slope of the logistic loss; the first one counts whole, later ones ``rate``.
    """
    checkpoint_dir(rows.sparkSession)
    typed = rows.select("fold", (F.col("churn") * 2 - 1).cast("byte").alias("label"), *(F.col(f).cast("double") for f in features))
    n = typed.count()
    some = typed.drop("label") if n <= THRESHOLD_ROWS else typed.drop("label").sample(THRESHOLD_ROWS / n, seed=42)
    some = np.array(some.collect(), float).reshape(-1, 1 + len(features))
    own = [[thresholds_of(some[some[:, 0] != m, 1 + f]) for f in range(len(features))] for m in range(models)]
    thresholds = [np.unique(np.concatenate([cuts[f] for cuts in own])) for f in range(len(features))]
    width = max(map(len, thresholds)) + 1
    allowed = np.array([[np.isin(np.arange(width), np.searchsorted(t, cut)) for t, cut in zip(thresholds, cuts)] for cuts in own])

    def opened(row) -> Block:
        labels = np.frombuffer(row.labels, np.int8)
        return row.fold, np.frombuffer(row.ranges, np.uint8).reshape(-1, len(labels)), labels, np.zeros((models, len(labels)))

    # few tasks, as there are hundreds of short passes
    packed = _packed(typed, features, thresholds).checkpoint()
    blocks: RDD = packed.rdd.map(opened).coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, n >> 22)).persist(StorageLevel.MEMORY_AND_DISK)
    old = None
    grown: list[list] = [[] for _ in range(models)]
    gains = np.zeros((models, len(features)))
    try:
        for t in range(trees):
            if t and t % KEPT_EVERY == 0:
                old, blocks = blocks, blocks.map(partial(_kept, [g[-KEPT_EVERY:] for g in grown])).persist(StorageLevel.MEMORY_AND_DISK)
            recent = [g[t - t % KEPT_EVERY :] for g in grown]
            growing: list[Levels] = [[] for _ in range(models)]
            for _ in range(depth):
                sums = blocks.mapPartitions(partial(_sums, recent, growing, t == 0, width)).reduce(np.add)
                if old is not None:
                    old.unpersist()
                    old = None
                means = []
                for m in range(models):
                    feature, last, mean = _split(sums[m], allowed[m], gains[m])
                    growing[m].append((feature, last))
                    means.append(mean)
            for m in range(models):
                grown[m].append((growing[m], means[m] * (rate if t else 1.0)))
    finally:
        blocks.unpersist()
        if old is not None:
            old.unpersist()
    return [Boosted(thresholds, g, gain) for g, gain in zip(grown, gains)]


def with_probability(rows: DataFrame, features: list[str], models: list[Boosted]) -> DataFrame:
    """``rows`` with ``proba``, by the model of each row's ``fold`` or the only model."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(f"_{f}").to_numpy(zero_copy_only=False) for f in features]
            folds = batch.column("fold").to_numpy() if len(models) > 1 else np.zeros(batch.num_rows, int)
            proba = np.zeros(batch.num_rows)
            for m in np.unique(folds):
                own = folds == m
                proba[own] = models[m].probability([v[own] for v in values])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(rows_columns)], pa.array(proba)], [*rows_columns, "proba"])

    rows_columns = rows.columns
    schema = rows.select("*", F.lit(0.0).alias("proba")).schema
    return rows.select("*", *(F.col(f).cast("double").alias(f"_{f}") for f in features)).mapInArrow(score, schema)
