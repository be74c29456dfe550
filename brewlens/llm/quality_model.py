"""Text quality by a factorisation machine.

Features are hashed words, statistics of the text's structure, and numeric
metadata columns, the last two as levels. Every feature has a weight and a short
vector; the dot products of all pairs of vectors are summed in linear time as
half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm import kernels as K
from brewlens.session import send_small_batches

WORD_BITS = 16
LEVELS = 16
#: Byte classes whose shares describe the structure: upper case, digits, symbols, other punctuation, line feeds, white space, beyond ASCII.
CLASSES = 8
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[ord(c) for c in "#*$%&|<>{}[]\\^~=+_@/"]] = 3
_CLASS[[ord(c) for c in ".,;:!?'\"()-`"]] = 4
_CLASS[10] = 5
_CLASS[[9, 11, 12, 13, 32]] = 6
_CLASS[128:] = 7
STATISTICS = CLASSES + 3


def _level(share: np.ndarray) -> np.ndarray:
    """Levels that are finer for small shares."""
    return np.minimum(LEVELS - 1, np.ceil(np.sqrt(np.clip(share, 0, 1)) * (LEVELS - 1))).astype(np.int64)


def _size_level(n: np.ndarray) -> np.ndarray:
    return np.minimum(LEVELS - 2, np.log2(np.maximum(n, 0) + 1)).astype(np.int64)


def features(texts: pa.Array, metadata: list[np.ndarray]):
    """Per chunk of documents: (word slots, their offsets, slots of levels by document).

    A null text is empty; unknown metadata (NaN) has a level of its own.
    """
    for row, data, offsets in K.document_chunks(texts):
        words, of = K.shingle_sets(data, offsets, 1)
        n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
        doc = np.repeat(np.arange(n), np.diff(offsets))
        shares = np.bincount(doc * CLASSES + _CLASS[data], minlength=n * CLASSES).reshape(n, CLASSES) / size[:, None]
        count = np.diff(K.word_spans(data, offsets)[2])
        levels = [_level(shares[:, c]) for c in range(CLASSES)]
        levels += [_size_level(count), _level(np.diff(of) / np.maximum(count, 1)), _level((1 - shares[:, 5:7].sum(1)) * size / np.maximum(count, 1) / 20)]
        for values in metadata:
            v = values[row : row + n]
            levels.append(np.where(np.isnan(v), LEVELS - 1, _size_level(np.nan_to_num(v))))
        places = np.stack(levels, 1) + np.arange(len(levels)) * LEVELS + (1 << WORD_BITS)
        yield (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), of, places


def _sums(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the rows between neighbouring offsets; empty stretches give 0."""
    out = np.add.reduceat(np.vstack([rows, np.zeros((1, rows.shape[1]), rows.dtype)]), offsets[:-1], axis=0)
    out[np.diff(offsets) == 0] = 0
    return out


@dataclass
class QualityModel:
    """Weights: one row for each feature, with its own weight first and then its vector."""

    metadata: tuple[str, ...] = ()
    factors: int = 8
    bias: float = 0.0
    table: np.ndarray = field(default=None, repr=False)

    def _parts(self, words, offsets, places):
        # a document's words weigh as much together as a few statistics
        x = (2.0 / np.sqrt(np.maximum(np.diff(offsets), 1))).astype(np.float32)
        each = np.repeat(x, np.diff(offsets))[:, None]
        rows, fixed = self.table[words] * each, self.table[places]
        total = _sums(rows, offsets) + fixed.sum(1)
        squares = _sums(rows[:, 1:] ** 2, offsets) + (fixed[:, :, 1:] ** 2).sum(1)
        return each, total, squares

    def margin(self, words, offsets, places) -> np.ndarray:
        _, total, squares = self._parts(words, offsets, places)
        return self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(1)

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, batch: int = 128, seed: int = 7) -> QualityModel:
        """Learn from (word slots, level slots) of documents with adaptive gradient steps."""
        r = np.random.default_rng(seed)
        size = (1 << WORD_BITS) + (STATISTICS + len(self.metadata)) * LEVELS
        self.table = np.hstack([np.zeros((size, 1)), r.normal(0, 0.02, (size, self.factors))]).astype(np.float32)
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        self.bias = float(np.log(share / (1 - share)))
        seen = np.full_like(self.table, 1e-2)
        for _ in range(epochs):
            order = r.permutation(len(labels))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                words = np.concatenate([examples[i][0] for i in chosen])
                offsets = np.cumsum([0, *(len(examples[i][0]) for i in chosen)])
                places = np.stack([examples[i][1] for i in chosen])
                each, total, squares = self._parts(words, offsets, places)
                margin = self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(1)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]).astype(np.float32)
                doc = np.repeat(np.arange(len(chosen)), np.diff(offsets))
                total[:, 0] = 1
                step_w = error[doc, None] * each * total[doc]
                step_w[:, 1:] -= error[doc, None] * each**2 * self.table[words, 1:]
                step_p = np.repeat((error[:, None] * total)[:, None], places.shape[1], 1)
                step_p[:, :, 1:] -= error[:, None, None] * self.table[places][:, :, 1:]
                slots, back = np.unique(np.concatenate([words, places.ravel()]), return_inverse=True)
                steps = np.vstack([step_w, step_p.reshape(-1, step_p.shape[2])])
                change = np.stack([np.bincount(back, steps[:, c], len(slots)) for c in range(steps.shape[1])], 1) / len(chosen) + 1e-5 * self.table[slots]
                seen[slots] += change**2
                self.table[slots] -= (0.1 * change / np.sqrt(seen[slots])).astype(np.float32)
        return self


def _inputs(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...], *more: Column) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        *(F.col(m).cast("double").alias(f"m{i}") for i, m in enumerate(metadata)), *more,
    )


def _numbers(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    return [batch.column(f"m{i}").to_numpy(zero_copy_only=False).astype(float) for i in range(n)]


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample: int = 12_000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit a model to the labelled documents: ``labels`` has the id column and ``quality`` (0 or 1).

    At most ``sample`` labelled documents are used, chosen by a hash of their ids;
    their features alone, a few kB each, reach the driver. Rows without id or
    label are skipped. Without any labelled text every document scores about 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isin(0, 1)).select(F.col(id_col).alias("key"), F.col("quality").cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("key"), "key").limit(sample)
    rows = _inputs(docs, id_col, text_col, metadata)
    rows = rows.join(F.broadcast(known), F.col("id") == F.col("key")).drop("key", "id")

    def extract(batches):
        for batch in batches:
            found = [(words[of[i] : of[i + 1]], places[i]) for words, of, places in features(batch.column("text"), _numbers(batch, len(metadata))) for i in range(len(places))]
            yield pa.record_batch(
                [pa.array([w.astype(np.int32) for w, _ in found], pa.list_(pa.int32())), pa.array([p.astype(np.int32) for _, p in found], pa.list_(pa.int32())), batch.column("label")],
                ["words", "places", "label"],
            )

    table = rows.mapInArrow(extract, "words array<int>, places array<int>, label int").toArrow().combine_chunks()
    examples = list(zip((w.values.to_numpy() for w in table["words"]), (p.values.to_numpy() for p in table["places"])))
    return QualityModel(metadata).fit(examples, table["label"].to_numpy().astype(np.float32))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): 0 to 1, higher for texts that look like label 1.

    One row for each input row; null and empty texts are scored by their
    structure alone, and other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            fitted = held.value
            margins = [fitted.margin(*f) for f in features(batch.column("text"), _numbers(batch, len(fitted.metadata)))]
            margin = np.concatenate(margins) if margins else np.zeros(0)
            yield pa.record_batch([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(margin.astype(float), -30, 30))))], ["id", "score"])

    rows = _inputs(docs, id_col, text_col, model.metadata)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows, unchanged, whose text scores ``least`` or more.

    Each row is judged where it is read, so nothing is shuffled. Null and
    empty texts are judged by their structure; repeated rows stay or go together.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    border = float(np.log(least / (1 - least)))

    def run(batches):
        for batch in batches:
            fitted = held.value
            known = [batch.column(m).cast(pa.float64()).to_numpy(zero_copy_only=False) for m in fitted.metadata]
            margins = [fitted.margin(*f) for f in features(batch.column(text_col), known)]
            yield batch.filter(pa.array(np.concatenate(margins) >= border)) if margins else batch

    send_small_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, from which nothing is learnt."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def corpus_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Model for a corpus folder, from the labels outside the held-out third."""
    return train(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()), metadata=("n_chars",))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    scores = score(spark.read.parquet(f"{sf_dir}/documents.parquet"), corpus_model(spark, sf_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
