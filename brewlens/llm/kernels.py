"""Vectorised text hashing for Arrow batches inside tasks.

Texts are handled as the raw UTF-8 bytes of Arrow string columns, in chunks of
whole documents, so no Python-level loop touches single characters or words.
A position hash (random byte codes times powers of an odd base, modulo 2^64)
gives the hash of any byte range from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Arrays of a chunk fit the processor cache at this size.
CHUNK_BYTES = 1 << 17
#: Units of a long document whose windows are looked at together.
SLICE_UNITS = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
#: White space that separates words: tab, line feed, vertical tab, form feed, carriage return, space.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2^64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, CHUNK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` reads the hash of any range."""
    up, _ = _power_tables(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the codes in [start, end), equal for equal content anywhere."""
    _, down = _power_tables(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def document_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole documents of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word count before each document (one more entry than documents)."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]  # a document's edge also ends a word
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash per word; ``fold_case`` treats A-Z as a-z."""
    return range_hash(prefix_hashes((_FOLDED if fold_case else _CODES)[data]), start, end)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _CODES[data]


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the least value in each window of ``width``; ties go to the last one.

    Ranks values by their upper 40 bits, so the choice depends on the window's
    content alone. The lower 24 bits hold the place, so longer arrays are an error.
    """
    n = len(values)
    if n >= 1 << 24:
        raise ValueError(f"{n} values are too many to tell their places apart")
    if n < width:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 24) - 1)
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:n] = (values & ~low) | (low - np.arange(n, dtype=np.uint64))
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[: n - width + 1], ahead[width - 1 : n])
    least &= low
    return (low - least).view(np.int64)


def seed_runs(codes: np.ndarray, offsets: np.ndarray, window: int, seed: int, limit: int = SLICE_UNITS) -> dict[str, np.ndarray]:
    """Group a chunk's windows by their seed.

    The seed of a window is its ``seed`` codes with the least hash, so equal
    windows have equal seeds at the same offset. Consecutive windows with one
    seed form a run. Per run: document index, start of the first window,
    number of windows, hash of the seed, and two independent hashes (block and
    block_rest) of everything that the run's windows cover, the first with the seed's place in it.

    More than ``limit`` codes are worked through in slices that overlap by
    ``window - 1``, so every window lies in one of them; a run ends with its slice.
    """
    limit = max(limit, 2 * window)
    if len(codes) > limit:
        parts = []
        for at in range(0, len(codes) - window + 1, limit - window + 1):
            end = min(at + limit, len(codes))
            inner = np.clip(offsets, at, end)
            part = seed_runs(codes[at:end], inner - at, window, seed, limit)
            part["start"] += (inner - offsets)[part["doc"]]
            parts.append(part)
        return {k: np.concatenate([part[k] for part in parts]) for k in parts[0]}
    n = len(codes) - window + 1
    if n < 1:
        return {k: np.zeros(0, np.uint64 if k in ("seed", "block", "block_rest") else np.int64) for k in ("doc", "start", "count", "seed", "block", "block_rest")}
    sums = prefix_hashes(codes)
    _, down = _power_tables(len(sums))
    chosen = sliding_argmin((sums[seed:] - sums[:-seed]) * down[: len(sums) - seed], window - seed + 1)
    first = np.empty(n + 1, bool)
    first[0] = first[n] = True
    np.not_equal(chosen[1:], chosen[:-1], out=first[1:n])
    edges = offsets[1:-1]
    first[edges[edges < n]] = True
    begin = np.flatnonzero(first)
    begin, end = begin[:-1], begin[1:]
    doc = np.searchsorted(offsets, begin, side="right") - 1
    end = np.minimum(end, offsets[doc + 1] - window + 1)  # windows stay inside their document
    inside = end > begin
    begin, end, doc = begin[inside], end[inside], doc[inside]
    seeds = chosen[begin]
    block = range_hash(sums, begin, end + window - 1)
    others = prefix_hashes(mix(codes) | np.uint64(1))
    return {
        "doc": doc,
        "start": begin - offsets[doc],
        "count": end - begin,
        "seed": range_hash(sums, seeds, seeds + seed),
        "block": mix(block + (seeds - begin).astype(np.uint64)),
        "block_rest": range_hash(others, begin, end + window - 1),
    }


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``words``-word shingles of each document of a chunk, case folded.

    Returns the 64-bit shingles, ascending within each document, and their
    offsets. A document with fewer words is one shingle; without words it has none.
    """
    start, end, of = word_spans(data, offsets)
    sums = prefix_hashes(word_hashes(data, start, end, fold_case=True) | np.uint64(1))
    size = np.diff(of)
    number = np.where(size >= words, size - words + 1, np.minimum(size, 1))
    doc = np.repeat(np.arange(len(size)), number)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number) + of[doc]
    hashes = range_hash(sums, first, np.minimum(first + words, of[doc + 1]))
    order = np.argsort((doc.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), kind="stable")
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(size) + 1))
