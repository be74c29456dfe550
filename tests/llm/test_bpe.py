"""Token ids and decoded text against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from brewlens.llm.bpe import decode, encode


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_same_as_library(spark, path):
    library = Tokenizer.from_file(path)
    r = random.Random(2)
    names = [n.replace("</w>", "") for n in library.get_vocab() if n.isascii()]
    odd = "aB1 .,!'sΣσİßé漢字🙂́ \x1c\x85\n\t½²​\x00"
    texts = [" ".join(r.choice(names) + r.choice(names) for _ in range(40)) for _ in range(150)]
    texts += ["".join(r.choice(odd) for _ in range(30)) for _ in range(300)]
    texts += ["", None, " \n", "a" * 5000, "don't WE'LL <|endoftext|>x<|startoftext|> y", "!" * 700]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as ids", "'x' as id")
    for row in decode(encode(df, path), path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_empty_table(spark, path):
    assert decode(encode(spark.createDataFrame([], "doc_id bigint, text string"), path), path).count() == 0


def test_last_stage_returns_ids_and_their_text(spark, tokenizer_dir):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "Two  words"), (2, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in corpus_pipeline.to_tokens(spark, docs, "").collect()}
    assert got[1].ids and got[1].decoded.replace("</w>", "").split() == ["two", "words"]
    assert (got[2].ids, got[2].decoded) == ([], "")
