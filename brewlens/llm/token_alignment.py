"""Line up the tokens of two tokenizers, and tell which tokens correspond most often.

Every text is encoded by both. Tokens whose bytes overlap are linked, and places
where tokens of both end cut the text into groups. To count in how many documents
a pair of ids is linked, blocks of documents are turned into runs:
sorted, compressed lists of pairs and their documents, split by digits of the
first tokenizer's id. Runs with equal digits meet in one task, where a heap merges them. They
come out by first id, so each id's highest count is known as soon as its pairs have passed,
and the counts go back to the blocks that asked.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm.token_counts import ByteEncoder, byte_encoder
from brewlens.session import checkpoint_dir

#: Characters of text in a block; a longer document is a block of its own.
TOGETHER = 2_000_000
#: Runs that are merged at a time.
FAN_IN = 64
_ID_BITS = 25  # a pair is one number: digits of the first id, first id, second id
_TOTALS = -1  # block number of the merged counts, sorted before those of all blocks


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed; the first is sorted and stored as differences."""
    table = np.stack([np.diff(columns[0], prepend=0), *columns[1:]]).astype(np.int64)
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    table = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64)
    table = table.reshape(columns, -1)
    return np.vstack([np.cumsum(table[:1], axis=1), table[1:]])


class PieceEncoder:
    """Token ids of texts by a piece vocabulary, and the bytes of each token."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        pieces = map(self.model.id_to_piece, ids)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)


@lru_cache(1)
def _piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(1)
def _written(ids: int) -> list[str]:
    """Every id as text, followed by each of the three separators."""
    return [f"{i}{mark}" for i in range(ids) for mark in ",|;"]


class Alignment:
    """Both encodings of some texts. ``counts`` has a row for each text: tokens of both kinds, groups and links.

    Texts that are empty, or that one of the tokenizers doesn't give back byte for byte, have none.
    ``first``, ``second`` and ``doc`` describe the links: ids and place of the text.
    """

    def __init__(self, texts: list[str], one: ByteEncoder, two: PieceEncoder):
        pieces = two.model.encode(texts, num_threads=1)
        whole = [(" " + t).encode() for t in texts]
        held = [i for i, t in enumerate(texts) if t and b"".join(map(two.bytes.__getitem__, pieces[i])) == whole[i]]
        tokens = [one.encode(" " + texts[i]) for i in held]
        pieces = [pieces[i] for i in held]
        sizes = np.zeros((2, len(texts)), np.int64)
        sizes[:, held] = [[len(t) for t in tokens], [len(p) for p in pieces]]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n) for ids, n in zip((tokens, pieces), sizes.sum(axis=1)))
        text_ends = np.cumsum([len(w) if n else 0 for w, n in zip(whole, sizes[0])], dtype=np.int64)
        # 1: a token of the first kind ends with this byte, 2: one of the second, 3: both
        mark = np.zeros(text_ends[-1] if len(texts) else 0, np.uint8)
        mark[np.cumsum(one.sizes[a]) - 1] = 1
        mark[np.cumsum(two.sizes[b]) - 1] += 2
        places = np.flatnonzero(mark)
        mark = mark[places]
        ends = [mark & 1, mark >> 1, mark == 3]
        before = [np.cumsum(e, dtype=np.int64) - e for e in ends]  # tokens or groups that ended earlier
        self.first, self.second = a[before[0]], b[before[1]]
        self.doc = np.searchsorted(text_ends, places, side="right")
        groups, links = (np.bincount(d, minlength=len(texts)) for d in (self.doc[ends[2]], self.doc))
        self.counts = np.stack([*sizes, groups, links], axis=1)
        self._tokens = a, b, before[2][ends[0] > 0], before[2][ends[1] > 0]

    def groups(self) -> list[str]:
        """Ids of every text by group: ``a1,a2|b1;a3|b2,b3``."""
        a, b, group_a, group_b = self._tokens
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 3 * a + last_a
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 3 * b + 2 * last_b
        written = _written(int(max(a.max(initial=0), b.max(initial=0))) // 65_536 * 65_536 + 65_536)
        parts = [written[i] for i in order.tolist()]
        ends = np.cumsum(self.counts[:, 0] + self.counts[:, 1]).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def _blocks(column: pa.Array) -> list[tuple[int, int]]:
    """First row and one past the last of blocks of texts."""
    sizes, out, start, held = [len(t.as_buffer()) if t.is_valid else 0 for t in column], [], 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > TOGETHER:
            out.append((start, i))
            start, held = i, 0
        held += size
    return [*out, (start, len(sizes))] if sizes else []


def _encode_blocks(batches, ranks: bytes, model: bytes, radixes: int):
    one, two = byte_encoder(ranks), _piece_encoder(model)
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end in _blocks(batch.column("text")):
            part = batch.slice(start, end - start)
            found = Alignment([t.as_py() or "" for t in part.column("text")], one, two)
            digests = [sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
            pairs, of_link = np.unique(
                ((found.first % radixes) << 2 * _ID_BITS) | (found.first << _ID_BITS) | found.second, return_inverse=True
            )
            # each pair of a document once, with the number of its links
            links, times = np.unique(found.doc * len(pairs) + of_link, return_counts=True)
            holders = np.bincount(links % max(len(pairs), 1), minlength=len(pairs))
            cuts = np.searchsorted(pairs >> 2 * _ID_BITS, np.arange(radixes + 1))
            runs = [
                {"radix": r, "run": _pack(pairs[a:b], holders[a:b])}
                for r, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b
            ]
            docs = pa.StructArray.from_arrays(
                [part.column("id"), *(pa.array(c) for c in found.counts.T), pa.array(digests, pa.string())],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"],
            )
            yield pa.record_batch([
                pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                pa.array([_pack(links, times)], pa.binary()), pa.array([len(pairs)], pa.int64()),
                pa.array([runs], pa.list_(pa.struct([("radix", pa.int32()), ("run", pa.binary())]))),
            ], ["block", "docs", "links", "pairs", "runs"])
            number += 1


def _merge(runs: list[bytes]) -> bytes:
    """One run with the summed counts of all."""
    streams = [zip(*_unpack(run, 2).tolist()) for run in runs]
    pairs, counts, last = [], [], -1
    for pair, count in heapq.merge(*streams):
        if pair == last:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
            last = pair
    return _pack(np.array(pairs), np.array(counts))


def _count(batches):
    """Merged run of each radix."""
    held: dict[int, list[bytes]] = {}
    for batch in batches:
        for radix, run in zip(batch.column("radix").to_pylist(), batch.column("run").to_pylist()):
            runs = held.setdefault(radix, [])
            runs.append(run)
            if len(runs) == FAN_IN:
                held[radix] = [_merge(runs)]
    for radix, runs in held.items():
        yield pa.record_batch(
            [pa.array([radix], pa.int32()), pa.array([_TOTALS], pa.int64()), pa.array([_merge(runs)], pa.binary())], ["radix", "block", "run"]
        )


def _answer(batches):
    """For each run the total count of its pairs and whether it is the highest of the first id."""
    pairs = counts = best = None
    for batch in batches:
        answers = []
        for block, run in zip(batch.column("block").to_pylist(), batch.column("run").to_pylist()):
            asked, own = _unpack(run, 2)
            if block == _TOTALS:
                pairs, counts = asked, own
                begins = np.flatnonzero(np.diff(pairs >> _ID_BITS, prepend=-1))
                best = counts == np.repeat(np.maximum.reduceat(counts, begins), np.diff(begins, append=len(pairs)))
                answers.append(None)
            else:
                at = np.searchsorted(pairs, asked)
                answers.append(_pack(counts[at], best[at]))
        out = pa.record_batch([batch.column("block"), batch.column("radix"), pa.array(answers, pa.binary())], ["block", "radix", "answer"])
        yield out.filter(out.column("answer").is_valid())


def _score(batches):
    """Rows of the documents of each block."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs = batch.column("docs")[row].values
            links, times = _unpack(batch.column("links")[row].as_py(), 2)
            answers = [_unpack(a["answer"], 2) for a in batch.column("answers")[row].as_py() or []]
            totals = np.zeros((2, len(docs)), np.int64)
            if answers:
                counts, best = np.concatenate(answers, axis=1)
                doc, pair = np.divmod(links, batch.column("pairs")[row].as_py())
                np.add.at(totals[0], doc, times * best[pair])
                np.add.at(totals[1], doc, times * counts[pair])
            columns = dict(zip([f.name for f in docs.type], docs.flatten())) | {"n_best": pa.array(totals[0]), "count_sum": pa.array(totals[1])}
            names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.record_batch([columns[n] for n in names], names)


def align_tokens(
    docs: DataFrame, ranks: str, model: str, radixes: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers correspond in every text.

    ``ranks`` is the path of a byte-level vocabulary's rank file, ``model`` that of a piece
    model; both are read where the job is started. A space goes before every text, as the piece model
    puts one there. Returns per row the id, n_a and n_b (tokens of each kind), n_groups (parts
    between places where tokens of both end), n_links (pairs of tokens that share bytes), n_best
    (links of a token to the id that its own id is linked with in most documents, ties
    included), count_sum (over the links, the number of documents that link their two ids) and groups_sha256
    (digest of the groups, see ``Alignment.groups``).

    Null and empty texts, and those that the piece model changes, have zeros and an
    empty digest, and count nowhere. Rows come back one for one, repeated and null ids too; each
    row counts as a document. Encoded blocks are kept in the checkpoint folder. ``radixes`` (up to 4096) is the number of
    parts in which pairs are counted.
    """
    spark = docs.sparkSession
    with open(ranks, "rb") as file, open(model, "rb") as other:
        held = spark.sparkContext.broadcast((file.read(), other.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = "n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint"
    schema = (
        f"block bigint, docs array<struct<id: {kind}, {counts}, groups_sha256: string>>, links binary, pairs bigint, "
        "runs array<struct<radix: int, run: binary>>"
    )
    table = f"{checkpoint_dir(spark)}/token-alignment-{uuid4().hex}"
    rows.mapInArrow(lambda batches: _encode_blocks(batches, *held.value, radixes), schema).write.parquet(table)
    blocks = spark.read.schema(schema).parquet(table)
    runs = blocks.select("block", F.explode("runs").alias("r")).select("r.radix", "block", "r.run")
    totals = runs.select("radix", "run").repartition("radix").mapInArrow(_count, "radix int, block bigint, run binary")
    asked = totals.unionByName(runs).repartition("radix").sortWithinPartitions("radix", "block")
    answers = asked.mapInArrow(_answer, "block bigint, radix int, answer binary")
    by_block = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("radix", "answer"))).alias("answers"))
    scored = blocks.select("block", "docs", "links", "pairs").join(by_block, "block", "left").mapInArrow(
        _score, f"id {kind}, {counts.replace(':', '')}, n_best bigint, count_sum bigint, groups_sha256 string"
    )
    return scored.withColumnRenamed("id", id_col)


def token_links(spark: SparkSession, sf_dir: str, ranks: str | None = None, model: str | None = None) -> DataFrame:
    """Correspondence of byte-level and piece tokens in every document.

    The vocabularies default to those in the folder TOKENIZER_DIR.
    """
    folder = os.environ["TOKENIZER_DIR"] if ranks is None or model is None else ""
    return align_tokens(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        ranks or os.path.join(folder, "byte_bpe_50k.tiktoken"), model or os.path.join(folder, "piece_bpe_32k.model"),
    )
