"""The whole corpus pipeline over the smallest tables, with a few documents whose fate is known."""

from __future__ import annotations

import os
from pathlib import Path

import corpus_pipeline
from brewlens.session import checkpoint_dir


def joined(row) -> str:
    """Decoded text without the spaces and word ends between tokens."""
    return "".join(row.decoded.replace("</w>", "").split())


def test_every_stage_takes_effect(spark, tmp_path):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, source).where("length(text) > 600").orderBy("doc_id").first()
    item = max((r.text for r in spark.read.parquet(f"{source}/benchmark.parquet").collect() if r.text), key=len)
    # made-up rows: a copy, a leaked benchmark item and an invented credential
    secret = "password = Zx81kQ77vvT0pLm2"
    more = [
        good.asDict() | {"doc_id": 9_000_001},
        good.asDict() | {"doc_id": 9_000_002, "text": f"{item} {item}"},
        good.asDict() | {"doc_id": 9_000_003, "text": " ".join(reversed(good.text.split())) + f" {secret} "},
        good.asDict() | {"doc_id": 9_000_004, "text": None},
    ]
    docs.unionByName(spark.createDataFrame(more, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")

    home = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(home.glob("corpus-*"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r for r in out.collect()}
    assert good.doc_id in found or any(i < good.doc_id for i in found)
    assert not {9_000_001, 9_000_002} & set(found)
    as_is = corpus_pipeline.to_tokens(spark, spark.createDataFrame([(1, secret)], "doc_id bigint, text string"), "").first()
    value = joined(as_is)[-16:]
    assert value.lower() == secret[-16:].lower()
    assert value not in joined(found[9_000_003])
    assert len(found) > docs.count() // 2
    (mine,) = set(home.glob("corpus-*")) - before
    assert [p.name for p in mine.iterdir()] == [corpus_pipeline.STAGES[-1][0]]
