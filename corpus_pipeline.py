"""From raw documents to training tokens, in stages that are each written and read again.

    run(spark, "/path/to/tables")

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. The tables for training the quality
model and the benchmark are read from ``sf_dir``.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm import bpe, decontamination, jaccard_join, quality_model, secret_scan
from brewlens.llm.components import remove_written
from brewlens.llm.keyfilter import without_ids
from brewlens.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return quality_model.keep_good(docs, quality_model.corpus_model(spark, sf_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = jaccard_join.similar_groups(docs, jaccard_join.Similarity(words=5, percent=80))
    return without_ids(docs, groups.where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_ids(docs, leaks)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    found = secret_scan.find_secrets(docs, name="found_secrets")
    return found.withColumn("text", secret_scan.redact(F.col("text"), F.col("found_secrets"))).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, by the word-level definition in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table in the shared checkpoint folder until the next one is written.

    A null text counts as empty. The quality model and the search for copies judge
    empty texts like any other; they hold no leaks or secrets and have no tokens.
    """
    home = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    last = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{home}/{name}")
        docs = spark.read.parquet(f"{home}/{name}")
        if last:
            remove_written(docs, last)
        last = f"{home}/{name}"
    return docs
