"""Groups of similar documents against all pairs."""

from __future__ import annotations

import random

import pytest

from brewlens.llm.components import components
from brewlens.llm.jaccard_join import Similarity, similar_groups


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, like):
    sets = {d: shingles(t, like.words) for d, t in rows}
    group = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
                x, y = group[a], group[b]
                if x != y:
                    group = {d: min(x, y) if g in (x, y) else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


@pytest.fixture(scope="module")
def rows(prose):
    """Originals with copies changed in more and more words, so that many pairs lie near the threshold."""
    r = random.Random(5)
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É two", "é two", "a b c d", "a b c e"]
    for base in range(12):
        words = prose(base, 20 + 45 * base).split()
        for changes in range(0, 16):
            copy = list(words)
            for _ in range(changes * len(words) // 250 + (changes > 8)):
                copy[r.randrange(len(copy))] = f"n{r.randrange(10**6)}"
            texts.append(" ".join(copy[: len(copy) - r.randrange(3)]))
    r.shuffle(texts)
    return list(enumerate(texts, 3))


@pytest.mark.parametrize("like, crowded", [(Similarity(3, 90), 2000), (Similarity(5, 80), 2000), (Similarity(3, 90), 1), (Similarity(5, 80), 1)])
def test_groups_match_all_pairs(spark, rows, like, crowded):
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, n int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df, like, crowded=crowded).collect()}
    assert got == brute(rows, like)


def test_empty_and_repeated_rows(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id bigint, text string"), Similarity()).count() == 0
    df = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (2, "A b c"), (None, "a b c"), (1, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in similar_groups(df, Similarity()).collect()) == [(1, 1), (2, 2), (4, 2), (4, 2)]


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101)], "a bigint, b bigint")
    got = {r.doc: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}
