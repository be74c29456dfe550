"""Repeated byte strings and passages against brute force over all windows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from brewlens.llm import kernels as K
from brewlens.llm.substring_dedup import remove_repeated_passages
from brewlens.llm.suffix_dedup import remove_repeated_bytes


@pytest.fixture(scope="module")
def rows(prose):
    """Copies, shared and overlapping passages, periodic text, odd white space, long and empty texts."""
    a, b, c, d = prose(1, 120), prose(2, 90), prose(3, 400), prose(4, 60)
    texts = [
        a, b, a, f"{prose(5, 30)} {b[20:400]} {prose(6, 25)}", f"{c} {c[50:900]}", None, "", "short", " \t\n ",
        "ab" * 300, "x" * 700, f"{b}\n{d}\x0b{prose(7, 20)}", f"{d}  {a[:350]} é漢字 {b[100:330]}", f"é{d} {a[:350]} tail",
        prose(8, 4000), prose(8, 4000)[3000:9000], " ".join(["w1 w2", b]), a[:199], a[:200], a[1:201],
    ]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def brute_bytes(rows, length):
    places = defaultdict(list)
    for i, (_, t) in enumerate(rows):
        t = (t or "").encode()
        for p in range(len(t) - length + 1):
            places[t[p : p + length]].append((i, p))
    gone = [set() for _ in rows]
    for at in places.values():
        if len(at) > 1:
            for i, p in at:
                gone[i].update(range(p, p + length))
    return {d: bytes(c for k, c in enumerate((t or "").encode()) if k not in gone[i]) for i, (d, t) in enumerate(rows)}


def brute_words(rows, length):
    split = {d: (t or "").encode().split() for d, t in rows}
    first = {}
    for d in sorted(split):
        for p in range(len(split[d]) - length + 1):
            first.setdefault(tuple(split[d][p : p + length]), d)
    out = {}
    for d, w in split.items():
        gone = {k for p in range(len(w) - length + 1) if first[tuple(w[p : p + length])] < d for k in range(p, p + length)}
        out[d] = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
    return out


@pytest.mark.parametrize("length", [200, 37])
def test_bytes_match_brute_force(spark, rows, length):
    df = spark.createDataFrame([(d, t, 1, b"z") for d, t in rows], "doc_id bigint, text string, doc int, spans binary").repartition(5)
    got = remove_repeated_bytes(df, length=length).collect()
    want = brute_bytes(rows, length)
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    for r in got:
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept)


@pytest.mark.parametrize("length", [50, 7])
def test_words_match_brute_force(spark, rows, length):
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, base string").repartition(5)
    got = remove_repeated_passages(df, words=length).collect()
    assert {r.doc_id: r.kept for r in got} == brute_words(rows, length)


def test_empty_null_and_repeated_rows(spark, prose):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    t = prose(9, 80)
    df = spark.createDataFrame([(None, t), (1, t), (1, t), (2, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeated_bytes(df).collect()) == [(0, len(t)), (1, 0), (1, 0), (2, 0)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df).collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]


def test_rows_that_share_an_id_keep_their_own_text(spark, prose):
    shared, own, other = prose(21, 80), prose(22, 90), prose(23, 100)
    df = spark.createDataFrame([(1, shared), (5, shared), (5, own), (7, other)], "doc_id bigint, text string")
    words = {(r.doc_id, r.kept) for r in remove_repeated_passages(df).collect()}
    assert words == {(i, " ".join(t.split())) for i, t in [(1, shared), (5, ""), (5, own), (7, other)]}
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_bytes(df).collect())
    assert kept == sorted([(1, ""), (5, ""), (5, own), (7, other)])


def test_slices_of_long_documents_hold_every_window_once():
    codes = K.byte_codes(np.random.default_rng(1).integers(97, 100, 5000, dtype=np.uint8))
    offsets = np.array([0, 0, 700, 705, 3900, 3900, 5000])

    def windows(limit):
        r = K.seed_runs(codes, offsets, 40, 20, limit)
        return [(d, s + i, seed) for d, s, n, seed in zip(*(r[k].tolist() for k in ("doc", "start", "count", "seed"))) for i in range(n)]

    whole = windows(5000)
    assert len(whole) == sum(max(0, n - 39) for n in np.diff(offsets))
    assert windows(97) == windows(1000) == whole


def test_places_beyond_16_million_are_told_apart():
    data = np.random.default_rng(2).integers(0, 256, (1 << 24) + 5000, dtype=np.uint8)
    data[-1000:] = data[:1000]
    r = K.seed_runs(K.byte_codes(data), np.array([0, len(data)]), 200, 100)
    assert r["count"].sum() == len(data) - 199
    last = r["seed"][r["start"] >= len(data) - 800]
    assert len(last) and np.isin(last, r["seed"][r["start"] < 1000]).all()


def test_blocks_have_two_independent_hashes():
    codes = K.byte_codes(np.frombuffer(b"abcdefgh" * 3 + b"abcdefgx", np.uint8))
    runs = K.seed_runs(codes, np.array([0, 8, 16, 24, 32]), window=8, seed=8)
    for name in ("block", "block_rest"):
        assert len(set(runs[name][:3].tolist())) == 1 and runs[name][3] != runs[name][0]
    assert runs["block"][0] != runs["block_rest"][0]
