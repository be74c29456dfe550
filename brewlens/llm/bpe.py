"""Byte-pair encoding by backtracking, and decoding by an offset table.

A longest-match automaton proposes tokens from left to right. A proposal
stands if the pair with the token before is one that merging would leave
apart; else a shorter prefix is tried, and then the token before is taken back.
Positions that failed are never tried again, so the work is linear in the
word and the result equals that of merging step by step.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Encoded words, and pairs of tokens, that a task remembers; beyond that the older half is forgotten.
REMEMBERED = 150_000
_END = "\n"  # stands for the end-of-word mark; the byte alphabet has no line feed
_CONTROL = re.compile("[\x1c-\x1f]")  # str.split() takes these for white space, the tokenizer does not


def _byte_alphabet() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


def _forget(remembered: dict) -> None:
    """Make room for new entries."""
    if len(remembered) >= REMEMBERED:
        for key in list(islice(remembered, REMEMBERED // 2)):
            del remembered[key]


class WordEncoder(dict):
    """White-space separated pieces of text to their token ids, as bytes of uint16 or uint32."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, suffix = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.kind = np.uint16 if max([*vocabulary.values(), *self.special.values()]) < 1 << 16 else np.uint32
        self.code = "H" if self.kind is np.uint16 else "I"
        self.pieces = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.bytes = _byte_alphabet()
        def mark(token: str) -> str:
            return token.removesuffix(suffix) + _END if token.endswith(suffix) and token != suffix else token

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        # tokens are numbered by age: single symbols first, then the results of merges in their order
        made = {mark(a + b): (mark(a), mark(b)) for a, b in merges}
        names = [t for t in map(mark, vocabulary) if t not in made] + list(made)
        self.age = {t: i for i, t in enumerate(names)}
        self.names = names
        self.size = [len(t) for t in names]
        self.ids = [vocabulary[t[:-1] + suffix if t.endswith(_END) else t] for t in names]
        self.halves = [(i, i) if t not in made else tuple(self.age[h] for h in made[t]) for i, t in enumerate(names)]
        self.joined = {halves: i for i, halves in enumerate(self.halves) if halves != (i, i)}
        self.match = ahocorasick.Automaton()
        for i, t in enumerate(names):
            self.match.add_word(t, i)
        self.match.make_automaton()
        self.words: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}
        self.shorter: dict[int, int] = {}

    def apart(self, a: int, b: int) -> bool:
        """Whether merging the text of two tokens gives just these two.

        Follows the symbols at the border back in time. They were neighbours
        until the younger of them was made; an older merge of the two would have come first.
        """
        made_a, made_b = a, b
        until = len(self.names)
        while True:
            merged = self.joined.get((made_a, made_b))
            if merged is not None and merged < until:
                return False
            x, y = self.halves[made_a][1], self.halves[made_b][0]
            if made_a > made_b and x != made_a or y == made_b:
                if x == made_a:
                    return True
                until, made_a = made_a, x
            else:
                until, made_b = made_b + 1, y

    def prefix(self, token: int) -> int:
        """Longest token that is a true prefix, or -1."""
        found = self.shorter.get(token)
        if found is None:
            name = self.names[token]
            found = next((self.age[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.age), -1)
            self.shorter[token] = found
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the byte alphabet with its end mark."""
        size, fits, longest, shorter = self.size, self.fits, self.match.iter_long, self.shorter
        tokens: list[int] = []
        dead: set[int] = set()
        at, length, before = 0, len(word), -1
        token = next(longest(word))[1]
        while True:
            while token >= 0:
                end = at + size[token]
                if end not in dead:
                    if before < 0:
                        break
                    pair = before << 20 | token
                    good = fits.get(pair)
                    if good is None:
                        _forget(fits)
                        good = fits[pair] = self.apart(before, token)
                    if good:
                        break
                token = shorter[token] if token in shorter else self.prefix(token)
            if token >= 0:
                tokens.append(token)
                if end == length:
                    ids = self.ids
                    return [ids[t] for t in tokens]
                at, before = end, token
                end, token = next(longest(word, at), (0, -1))
                if end + 1 - at != size[token]:  # only the end mark is left
                    token = -1
            else:
                dead.add(at)
                token = tokens.pop()
                before = tokens[-1] if tokens else -1
                at -= size[token]

    def word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            _forget(self.words)
            plain = word if word.isascii() and word.isprintable() else "".join([self.bytes[b] for b in word.encode()])
            found = array(self.code, self.encode_word(plain + _END)).tobytes()
            if len(word) < 200:
                self.words[word] = found
        return found

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii():
            plain = piece.lower()
        else:
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()  # sigma has no final form here
        words = self.words
        if plain in words:
            out = words[plain]
        elif plain[-1:] in ",." and plain[:-1].isalpha():
            out = (words.get(plain[:-1]) or self.word(plain[:-1])) + self.word(plain[-1])
        elif plain.isalpha():
            out = self.word(plain)
        else:
            out = b"".join([self.word(word) for word in self.pieces.findall(plain)])
        _forget(self)
        if len(piece) < 200:
            self[piece] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        parts = self.specials.split(text) if self.special and self.specials.search(text) else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], self.kind).tobytes())
            else:
                words = part.split() if not _CONTROL.search(part) else regex.split(r"\p{White_Space}+", part)
                out += map(self.__getitem__, words)
        return np.frombuffer(b"".join(out), self.kind)


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder that the batches of a task share; it is let go with the task."""
    return WordEncoder(definition)


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _by_batch(df: DataFrame, schema: str, step: Callable) -> DataFrame:
    def run(batches):
        try:
            for batch in batches:
                yield step(batch)
        finally:
            _encoder.cache_clear()

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column as it is, and ids (array of int).

    ``tokenizer`` is the path of a tokenizer definition with an end-of-word
    mark, readable where the job is started; its text (a few MB) goes to every
    task. A null text counts as empty and has no ids. Rows come back one for
    one, repeated and null ids too; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def step(batch):
        coder = _encoder(definition.value)
        found = [coder.encode(t.as_py() or "") for t in batch.column("text")]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        values = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
        return pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["id", "ids"])

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return _by_batch(plain, f"id {plain.schema['id'].dataType.simpleString()}, ids array<int>", step).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the tokens of each row joined by one space, to the id and ids columns.

    All token texts lie in one byte string; a table of offsets finds each by
    its id. Null ids give an empty text; ids outside the vocabulary are an error.
    """
    model = json.loads(_definition(tokenizer))
    names = dict(model["model"]["vocab"]) | {t["content"]: t["id"] for t in model["added_tokens"]}
    spelled = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        spelled[i] = name.encode() + b" "
    # as large as the vocabulary, whatever the number of rows
    table = tokens.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])))

    def step(batch):
        data, offsets = table.value
        texts = []
        for ids in batch.column("ids"):
            ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
            size = offsets[ids + 1] - offsets[ids]
            ends = np.cumsum(size)
            places = np.repeat(offsets[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
            texts.append(data[places[:-1]].tobytes())
        return pa.record_batch([batch.column("id"), batch.column("ids"), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "ids", "decoded"])

    plain = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    out = _by_batch(plain, f"id {plain.schema['id'].dataType.simpleString()}, ids array<int>, decoded string", step)
    return out.withColumnsRenamed({"id": id_col, "ids": ids_col})


def word_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to.

    ``tokenizer`` defaults to the word-level definition in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), path), path)
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
