"""Benchmark leaks on planted passages, and token counts against whole encodings."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from brewlens.llm.decontamination import EQUAL, MASKS, SHORT, SHORT_MASKS, SHORTEST, STRETCH, find_leaks
from brewlens.llm.token_counts import LONG_SPACE, byte_encoder, count_tokens


def test_changed_passages_are_found_and_clean_texts_are_not(spark, prose):
    r = random.Random(8)
    items = [(i, prose(1000 + i, 12 + 3 * i, 5000)) for i in range(20)] + [(90, "too short"), (91, None), (None, "x " * 30)]
    rows, want = [], set()
    for n in range(300):
        words = prose(n, r.randrange(5, 900), 5000).split()
        if n % 3 == 0:
            item, text = items[r.randrange(20)]
            passage = text.split()
            for _ in range(len(passage) // 12):
                passage[r.randrange(len(passage))] = "changed"
            at = r.randrange(len(words))
            words[at:at] = [w.upper() for w in passage]
            want.add((n, item))
        rows.append((n, " ".join(words), "x"))
    rows += [(1000, None, ""), (1001, "", ""), (None, items[5][1], "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string").repartition(3)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert find_leaks(docs.limit(0), bench).count() == 0
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_very_short_items_are_found_unchanged_only(spark):
    items = spark.createDataFrame([(1, "Name the tea"), (2, "a b c d"), (3, "only"), (4, " "), (5, "one two three four five six")], "item_id int, text string")
    texts = ["please name THE tea now", "name a tea", "a b c", "x a b c d a b c d", "not only", "one two three five five six", "name the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.end_word) for r in find_leaks(docs, items).collect()}
    assert got == {(0, 1, 1, 4), (3, 2, 1, 9), (4, 3, 1, 2)}


@pytest.mark.parametrize("size", range(SHORTEST, STRETCH + 1))
def test_masks_find_every_allowed_change(size):
    masks = SHORT_MASKS if size < SHORT else MASKS
    seeds = [int(m, 2) << at for m in masks for at in range(size - len(m) + 1)]
    changes = combinations([1 << i for i in range(size)], int(size * (1 - EQUAL)))
    assert [c for c in changes if all(sum(c) & seed for seed in seeds)] == []


def test_changes_spread_over_an_item_are_found(spark, prose):
    changed = {15: (0, 6, 8), 20: (1, 5, 9, 13, 17), 12: (2, 5, 8), 8: (2, 5), 7: (3,)}
    items = [(size, prose(50 + size, size, 5000)) for size in changed]
    rows = []
    for size, text in items:
        words = ["changed" if i in changed[size] else w for i, w in enumerate(text.split())]
        rows.append((size, f"{prose(90 + size, 40, 5000)} {' '.join(words)} {prose(70 + size, 40, 5000)}"))
    got = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in got.collect()) == [(n, n, 40) for n in sorted(changed)]


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_counts_by_part(spark, tokenizer_dir, rule):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoder = byte_encoder(file.read())
    encoding, sizes = encoder.split, encoder.sizes
    r = random.Random(6)
    alphabet = ["hello", " wor", "ld", "\n", "é", "漢", " ", "", None, "123", "ing"]
    rows = [(i, [r.choice(alphabet) for _ in range(r.randrange(8))]) for i in range(300)] + [(-1, None), (-2, []), (-3, ["a" * 3000])]
    got = count_tokens(spark.createDataFrame(rows, "doc_id int, parts array<string>"), F.col("parts"), path, rule).collect()
    parts = dict(rows)
    for row in got:
        texts = [p or "" for p in parts[row.doc_id] or []]
        owner = [i for i, p in enumerate(texts) for _ in p.encode()]
        want, crossing, at = [0] * len(texts), 0, 0
        tokens = encoding.encode_ordinary("".join(texts))
        for t in tokens:
            own = owner[at : at + int(sizes[t])]
            at += int(sizes[t])
            want[{"first": own[0], "last": own[-1], "most": max(sorted(set(own)), key=own.count)}[rule]] += 1
            crossing += len(set(own)) > 1
        assert (row.n_tokens, row.part_tokens, row.n_crossing) == (len(tokens), want, crossing)


def test_long_white_space_is_cut_as_the_pattern_would(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoder = byte_encoder(file.read())
    for space in (" " * LONG_SPACE, "\n" * (LONG_SPACE + 1), " \t\u3000" * LONG_SPACE):
        for text in (space, f"a{space}", f"{space}b", f"a {space}b{space}{space}c, d"):
            assert encoder.encode(text) == encoder.split.encode_ordinary(text)
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id int, text string")
    assert count_tokens(docs, F.array("text"), path).first()["n_tokens"] > 2
