"""Count tokens by field or section while encoding each document once.

Encoding parts one by one gives other tokens at their borders than the whole
text has. Here the whole text is encoded, every token has a span in it, and
an interval join of the spans with the parts' own intervals tells which part gets it.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies given as rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")

#: White space this long is cut out before the split pattern sees it; the pattern's matcher nests once for each character of it.
LONG_SPACE = 10_000
_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}")


class ByteEncoder:
    """Token ids of texts by a byte-level vocabulary, and the length in bytes of each token (``sizes``)."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)
        self.split = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.whole = tiktoken.Encoding("corpus-piece", pat_str="(?s:.+)", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_SPACE:
            return self.split.encode_ordinary(text)
        tokens, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # the pattern leaves the last white space to what follows it
            end = space.end() - (space.end() < len(text))
            tokens += self.split.encode_ordinary(text[at : space.start()]) + self.whole.encode_ordinary(text[space.start() : end])
            at = end
        return tokens + self.split.encode_ordinary(text[at:])


@lru_cache(1)
def byte_encoder(ranks: bytes) -> ByteEncoder:
    """The encoder of a rank file's contents, built once per Python worker."""
    return ByteEncoder(ranks)


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Part of each token: ``ends`` are the tokens' last bytes + 1, ``borders`` those of the parts.

    A token across a border goes to the part of its first byte, of its last
    byte, or to the part that holds most of it (the earlier one if equal).
    """
    starts = np.append(0, ends[:-1])
    first, last = np.searchsorted(borders, starts, side="right"), np.searchsorted(borders, ends - 1, side="right")
    if rule != "most":
        return first if rule == "first" else last
    part = first.copy()
    for i in np.flatnonzero(first != last):
        inner = np.clip(borders[first[i] : last[i] + 1], starts[i], ends[i])
        part[i] = first[i] + np.argmax(np.diff(np.append(starts[i], inner)))
    return part


def count_tokens(docs: DataFrame, parts: Column, ranks: str, rule: str = "first", id_col: str = "doc_id") -> DataFrame:
    """Tokens of each part of a document.

    ``parts`` is an array of strings, fields or sections, whose concatenation is the document;
    ``ranks`` is the path of a vocabulary's rank file, readable where the job
    is started; ``rule`` is first, last or most (see ``attribute``). Returns one row per
    input row: the id, n_tokens, part_tokens (one count for each part, adding up to n_tokens)
    and n_crossing, the tokens that lie in more than one part.

    Null or empty parts get no tokens; a null array has no parts. Repeated rows and null ids
    are rows like others; an empty table gives an empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    with open(ranks, "rb") as file:
        held = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = byte_encoder(held.value)
        for batch in batches:
            totals, counts, crossing = [], [], []
            for row in batch.column("parts"):
                texts = [(t.as_py() or "") for t in row.values] if row.is_valid else []
                tokens = np.array(encoder.encode("".join(texts)), np.int64)
                ends, borders = np.cumsum(encoder.sizes[tokens]), np.cumsum([len(t.encode()) for t in texts], dtype=np.int64)
                part = attribute(ends, borders, rule) if len(tokens) else tokens
                totals.append(len(tokens))
                counts.append(np.bincount(part, minlength=len(texts)))
                inner = np.unique(borders[:-1])  # a border inside a token is not the end of one
                crossing.append(len(np.unique(np.searchsorted(ends, inner[(inner > 0) & ~np.isin(inner, ends)]))) if len(tokens) else 0)
            yield pa.record_batch(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(counts, pa.list_(pa.int64())), pa.array(crossing, pa.int64())],
                ["id", "n_tokens", "part_tokens", "n_crossing"],
            )

    rows = docs.select(F.col(id_col).alias("id"), parts.cast("array<string>").alias("parts"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, part_tokens array<bigint>, n_crossing bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def paragraph_tokens(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every document by line, each line with its line feed.

    ``ranks`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.split("text", "(?<=\n)"), path)
