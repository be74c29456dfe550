"""Row filters of the corpus pipeline return whole rows, the same as a plain join would."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from brewlens.llm import kernels as K
from brewlens.llm import quality_model
from brewlens.llm.keyfilter import LEAST_BITS, MOST_BITS, filter_bits, id_filter, map_batches, passes, without_ids
from brewlens.session import BATCH_BYTES


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_without_ids_equals_an_anti_join(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.lit(1).alias("doc"), F.lit(2).alias("key"))
    odd = spark.createDataFrame([(None, None, 1, None), (7, "a", None, 2), (7, "a", None, 2), (8, "", 1, 2)], docs.schema.simpleString()[7:-1].replace(":", " "))
    docs = docs.unionByName(odd)
    gone = spark.createDataFrame([(i,) for i in range(7, 3500, 7)] + [(None,), (7,)], "doc_id bigint")
    got = without_ids(docs, gone)
    assert got.columns == docs.columns
    assert _rows(got) == sorted((tuple(r) for r in docs.collect() if r.doc_id is None or r.doc_id % 7 or r.doc_id == 0), key=str)
    assert _rows(without_ids(docs, gone.limit(0))) == _rows(docs)
    assert without_ids(docs.limit(0), gone).count() == 0


def test_filter_grows_with_its_keys(spark):
    assert [filter_bits(n) for n in (0, 1000, 1 << 22, 1 << 40)] == [LEAST_BITS, LEAST_BITS, 26, MOST_BITS]
    n = 1_500_000
    marks = id_filter(spark.range(n).withColumnRenamed("id", "doc")).value
    assert len(marks) * 64 == 1 << 25
    assert passes(marks, K.mix(np.arange(n, dtype=np.uint64))).all()
    assert passes(marks, K.mix(np.arange(n, 2 * n, dtype=np.uint64))).mean() < 0.02


def test_keep_good_follows_the_scores(spark):
    rows = [(i, ("fine words here " if i % 2 else "$$$ ### buy ") * 5, 70, None) for i in range(200)] + [(None, None, None, None), (1, "", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    model = quality_model.train(docs.limit(200), labels, metadata=("n_chars",))
    scores = quality_model.score(docs, model).collect()
    got = quality_model.keep_good(docs, model)
    assert got.schema == docs.schema
    assert sorted(str(r.doc_id) for r in got.collect()) == sorted(str(r.doc_id) for r in scores if r.score >= 0.5)
    assert 90 < got.count() < 110


def test_long_texts_reach_python_a_few_at_a_time(spark):
    docs = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    sizes = map_batches(docs, lambda batch: [pa.record_batch([pa.array([batch.nbytes])], ["size"])], "size bigint").collect()
    assert sum(r.size for r in sizes) > 20_000_000
    assert max(r.size for r in sizes) < 1.5 * BATCH_BYTES
