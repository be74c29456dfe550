from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from brewlens.llm.periodic_runs import _search, find_runs, run_digests


def brute_force(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    """Every period compared along the whole text."""
    n, found = len(words), []
    for q in range(1, n // times + 1):
        equal = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                part = words[start : i + q]
                if len(part) >= max(least, times * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                    found.append((start, len(part), q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


periodic = st.builds(lambda head, root, n, tail: head + (root * n)[: 40 - len(head)] + tail,
                     *[st.lists(st.sampled_from("abc"), min_size=m, max_size=6) for m in (0, 1)], st.integers(0, 9),
                     st.lists(st.sampled_from("abc"), max_size=6))


@settings(max_examples=300, deadline=None)
@given(st.lists(periodic, max_size=4), st.sampled_from([(6, 4), (3, 2), (5, 3)]))
def test_runs_match_brute_force(docs, limits):
    runs, _ = _search([" ".join(d).encode() for d in docs], *limits)
    assert runs == [brute_force(d, *limits) for d in docs]


def test_rows_runs_and_collapsed_text(spark):
    text = "so\tla la la la la  la\nthen tick tock tick tock tick tock tick tock end"
    rows = [(1, text), (1, text), (None, None), (2, ""), (3, "a a a a b")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, runs int")
    got = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_runs(docs).collect()), key=str)
    found = (1, [(1, 6, 1), (8, 8, 2)], "so la then tick tock end")
    assert got == sorted([found, found, (None, [], ""), (2, [], ""), (3, [], "a a a a b")], key=str)
    one = {r["doc_id"]: r for r in run_digests(find_runs(docs)).collect()}
    assert tuple(one[1])[1:6] == (2, 8, 8, 2, 4000) and tuple(one[2])[1:6] == (0, None, None, None, None)
    assert find_runs(docs.limit(0)).count() == 0


def test_a_very_long_text(spark):
    words = [str(i * i % 7919) for i in range(5000)]
    docs = spark.createDataFrame([(1, " ".join(words * 20))], "doc_id int, text string")
    row = find_runs(docs).first()
    assert (0, 100_000) == tuple(row["runs"][0])[:2] and len(row["collapsed"].split()) <= 5000
