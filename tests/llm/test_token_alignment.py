from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import sentencepiece
import tokenizers

from brewlens.llm import token_alignment
from brewlens.llm.token_alignment import align_tokens


def _files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Both token lists of each text walked side by side."""
    _, model, definition = _files()
    one = tokenizers.Tokenizer.from_file(definition)
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=model)
    counts, walked = Counter(), []
    for key, text in rows:
        whole = (" " + (text or "")).encode()
        a = one.encode(whole.decode(), add_special_tokens=False)
        # byte-level tokens may cut a character, so their lengths come from the alphabet that writes each byte as one character
        a = list(zip(a.ids, map(len, a.tokens)))
        b = [(i, two.id_to_piece(i)) for i in two.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or b"".join(p for _, p in b) != whole:
            walked.append((key, None))
            continue
        owner_a, owner_b = ([n for n, size in enumerate(sizes) for _ in range(size)] for sizes in ([s for _, s in a], [len(p) for _, p in b]))
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups, last = [([], [])], (-1, -1)
        for i, j in zip(owner_a, owner_b):
            if i != last[0] and j != last[1] and last[0] >= 0:
                groups.append(([], []))
            if i != last[0]:
                groups[-1][0].append(str(a[i][0]))
            if j != last[1]:
                groups[-1][1].append(str(b[j][0]))
            last = i, j
        counts.update(set(links))
        walked.append((key, (len(a), len(b), links, groups)))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for key, found in walked:
        if found is None:
            out.append((key, 0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, links, groups = found
            text = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
            out.append((key, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                        sum(counts[p] for p in links), sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


ROWS = [
    (1, "The tea house sells green tea, black tea and milk tea."), (1, "The tea house sells green tea, black tea and milk tea."),
    (None, "Grüße aus Zürich – 茶 🍵"), (2, None), (3, ""), (4, "a▁b"), (5, " two  spaces <|endoftext|> <s>\n\n\tend "), (6, "\x00\x01 odd​"),
]


def test_matches_a_walk_along_both_token_lists(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, 9) for r in ROWS], "doc_id int, text string, n_a int")
    want = brute_force(ROWS)
    assert sorted(map(tuple, align_tokens(docs, *_files()[:2]).collect()), key=str) == want
    assert sorted(map(tuple, align_tokens(docs.repartition(5), *_files()[:2], radixes=3).collect()), key=str) == want
    assert align_tokens(docs.limit(0), *_files()[:2]).count() == 0


def test_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("char_length(text) < 3000").select("doc_id", "text")
    want = brute_force([tuple(r) for r in docs.collect()])
    assert sorted(map(tuple, align_tokens(docs, *_files()[:2]).collect()), key=str) == want


def test_merged_runs_add_up():
    import numpy as np

    runs = [token_alignment._pack(np.array(pairs), np.array(counts)) for pairs, counts in (([1, 5, 9], [1, 2, 3]), ([5, 6], [4, 1]), ([9], [7]))]
    assert token_alignment._unpack(token_alignment._merge(runs), 2).tolist() == [[1, 5, 6, 9], [1, 6, 1, 10]]


def test_very_long_texts(spark):
    rows = [(1, " " * 300_000 + "x"), (2, "tea " * 100_000), (3, "t" * 200_000)]
    got = {r["doc_id"]: r for r in align_tokens(spark.createDataFrame(rows, "doc_id int, text string"), *_files()[:2]).collect()}
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] > 0 for r in got.values())
