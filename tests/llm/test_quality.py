"""Quality model on held-out labels, and quality rules against plain Python."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from brewlens.llm.quality_model import QualityModel, document_quality, features, score, train
from brewlens.llm.quality_rules import apply_rules, without_lines


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, poor = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    area = np.mean([(g > p) + 0.5 * (g == p) for g in good for p in poor])
    assert area > 0.9, area
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.9


def test_pairs_are_summed_in_linear_time():
    import pyarrow as pa

    model = QualityModel()
    model.fit([(np.array([5, 9]), np.arange(11) * 16 + 65536)], np.array([1.0], np.float32), epochs=1)
    (words, of, places), = features(pa.array(["some words here, and some more"]), [])
    x = [(w, 2 / np.sqrt(len(words))) for w in words] + [(p, 1.0) for p in places[0]]
    t = model.table.astype(float)
    pairs = sum(t[a, 1:] @ t[b, 1:] * u * v for i, (a, u) in enumerate(x) for b, v in x[:i])
    assert abs(model.margin(words, of, places)[0] - (model.bias + sum(t[a, 0] * u for a, u in x) + pairs)) < 1e-4


def test_model_on_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    docs = spark.createDataFrame([(1, None, None), (1, "", 3), (None, "x " * 50000, 1), (4, "ok", -5)], "doc_id bigint, text string, m0 int")
    model = train(docs, labels, ("m0",))
    assert all(0 <= r.score <= 1 for r in score(docs, model).collect())
    assert score(docs, model).count() == 4
    empty = docs.limit(0)
    assert score(empty, train(empty, labels, ("m0",))).count() == 0


def plain(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_match_python(spark):
    r = random.Random(1)
    texts = ["".join(r.choice(["a ", "b ", "é\n", "c\t", "#d ", "\n", "\x0b", " ", "ff$|"]) for _ in range(r.randrange(80))) for _ in range(300)]
    texts += [None, "", " \n ", "a b c d e", "a b c d e a b c d e", "x " * 3000]
    df = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id int, text string, source string, id int")
    for row in apply_rules(df).collect():
        want = plain(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_lines_of_many_documents_go(spark, prose):
    def letters(i):  # numbers count as equal in lines
        return prose(i, 30).translate(str.maketrans("0123456789", "abcdefghij"))

    shared = "Accept all cookies now 12"
    rows = [(i, f"{letters(i)}\n{shared.replace('12', str(i))}", "a") for i in range(40)]
    rows += [(100, f"{shared}\n" * 1 + "only ten other short words are in this one here ok", "b"), (101, f"{shared} \n{shared.upper()}\nq w e r t y", "a")]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r.doc_id: r for r in apply_rules(df).collect()}
    assert all(got[i].kept and got[i].removed_chars > 0 for i in range(40))
    assert got[100].kept and got[100].removed_chars == 0
    assert not got[101].kept and not got[101].base_failed
    clean = df.join(apply_rules(df).select("doc_id", "removed_lines"), "doc_id").select("doc_id", without_lines(F.col("text"), F.col("removed_lines")).alias("text"))
    assert {r.doc_id: r.text for r in clean.collect()}[3] == letters(3)
    assert apply_rules(df.limit(0)).count() == 0
