"""Find credentials in text: known shapes, and strings too random to be words.

All work is done by built-in Spark functions. A candidate string is read with a
sliding window; the entropy of its characters is kept up to date from the counts
of the character that enters and the one that leaves.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Shape:
    """A kind of secret: ``value`` is the group that must have ``least`` characters."""

    kind: str
    pattern: str
    value: int
    least: int
    hint: str  # cheap test that every kept match passes


#: Known shapes, in the order in which spans with the same start are listed.
SHAPES = (
    Shape("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{11}"),
    Shape("access", r"AKIA[A-Z0-9]+", 0, 18, "AKIA[A-Z0-9]{14}"),
    Shape("hex", r"[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
)


@dataclass(frozen=True)
class Randomness:
    """A class of characters, the window over it, and the entropy in bits that no word reaches."""

    kind: str
    whole: str  # a candidate of this class matches this pattern as a whole
    window: int
    bits: float


CLASSES = (
    Randomness("random_hex", "[0-9A-Fa-f]+", 16, 3.0),
    Randomness("random_text", "[A-Za-z0-9+/_=-]+", 20, 3.75),
)
#: Strings with at least one digit and one letter, as long as the shortest window.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
#: Candidates that are known not to be secrets: placeholders, identifiers in the usual dashed form, paths.
ALLOWED = r"(?i)example|placeholder|(.)\1{5}|1234567|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^/?([a-z_-]+/){2}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _matches(text: Column, pattern: str, value: int, rank: int, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Spans, in code points, of the leftmost matches whose value passes ``keep``."""
    regex = F.lit(pattern)
    found = F.struct(
        F.regexp_extract_all(text, regex, F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, regex, F.lit(value)).alias("values"),
        F.split(text, pattern, -1).alias("gaps"),
    )

    def spans(m: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state["at"] + F.char_length(F.get(m["gaps"], i))
            end = start + F.char_length(F.get(m["hits"], i))
            span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))).cast(SPANS)
            return F.struct(end.alias("at"), F.when(keep(F.get(m["values"], i)), F.concat(state["out"], span)).otherwise(state["out"]).alias("out"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))
        places = F.when(F.size(m["hits"]) > 0, F.sequence(F.lit(0), F.size(m["hits"]) - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(places, first, add, lambda state: state["out"])

    return _let(found, spans)


def highest_entropy(text: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` characters of an ASCII string at least that long.

    The counts are kept as a string: its n-th character's code is the number of
    times that the n-th character of ASCII is in the window. So a step takes the
    same time wherever the window is.
    """

    # growth of n * log2(n) from each n to the next
    growth = F.array(*(F.lit((n + 1) * math.log2(n + 1) - (n and n * math.log2(n))) for n in range(window)))

    def count(counts: Column, char: Column) -> Column:
        return F.ascii(F.substr(counts, F.ascii(char) + 1, F.lit(1))) - 1

    def put(counts: Column, char: Column, n: Column) -> Column:
        return F.overlay(counts, F.char(n + 1), F.ascii(char) + 1)

    def slide(chars: Column) -> Column:
        def leave(state: Column, i: Column) -> Column:
            # the first characters enter a window that isn't full yet
            char = F.get(chars, i - window)
            n = count(state["counts"], char)
            gone = F.struct((state["total"] - F.get(growth, n - 1)).alias("total"), put(state["counts"], char, n - 1).alias("counts"))
            return F.when(i >= window, gone).otherwise(F.struct(state["total"].alias("total"), state["counts"].alias("counts")))

        def step(state: Column, i: Column) -> Column:
            def enter(left: Column) -> Column:
                char = F.get(chars, i)
                n = count(left["counts"], char)
                total = left["total"] + F.get(growth, n)
                least = F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
                return F.struct(total.alias("total"), least.alias("least"), put(left["counts"], char, n + 1).alias("counts"))

            return _let(leave(state, i), enter)

        start = F.struct(F.lit(0.0).alias("total"), F.lit(1e9).alias("least"), F.lit("\x01" * 128).alias("counts"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: F.log2(F.lit(window)) - s["least"] / window)

    return _let(F.split(text, ""), slide)


def _random(value: Column) -> Column:
    """Whether a candidate is too random for its class and not allowed."""
    test = F.lit(False)
    for c in reversed(CLASSES):
        test = F.when(value.rlike(f"^{c.whole}$"), (F.char_length(value) >= c.window) & (highest_entropy(value, c.window) >= c.bits)).otherwise(test)
    return ~value.rlike(ALLOWED) & test


def secret_spans(text: Column) -> Column:
    """Array of (start, rank, end, kind) for a text, ordered by start; known shapes first.

    Positions are code points, ends exclusive. Strings found by their entropy
    are added where no known shape lies. A null text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(SPANS)
    shapes = [
        F.when(text.rlike(s.hint), _matches(text, s.pattern, s.value, rank, s.kind, lambda v, least=s.least: F.char_length(v) >= least)).otherwise(none)
        for rank, s in enumerate(SHAPES)
    ]
    random = F.when(text.rlike(CANDIDATE), _matches(text, CANDIDATE, 0, len(SHAPES), "random", _random)).otherwise(none)
    both = F.struct(F.concat(*shapes).alias("known"), random.alias("random"))
    return _let(both, lambda s: F.array_sort(F.concat(
        s["known"], F.filter(s["random"], lambda r: ~F.exists(s["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    )))


def redact(text: Column, spans: Column, mark: str = "<SECRET>") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""

    def cut(m: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            new = s["start"] >= state["at"]
            part = F.concat(F.substr(m["text"], state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0))), F.lit(mark))
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(new, F.concat(state["out"], part)).otherwise(state["out"]).alias("out"))

        first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(m["spans"], first, step, lambda s: F.concat(s["out"], F.substr(m["text"], s["at"] + 1)))

    return F.when(F.size(spans) > 0, _let(F.struct(text.alias("text"), spans.alias("spans")), cut)).otherwise(text)


def find_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """The rows as they are with a column ``name`` of their secrets (see ``secret_spans``).

    Works on each row alone: repeated rows, null ids and empty tables need no
    care. A column that has that name already is replaced.
    """
    return docs.withColumn(name, secret_spans(F.col(text_col)))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by known shape, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    known = [s.kind for s in SHAPES]

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(of_kind(k).alias(f"n_{k}") for k in known),
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < len(known))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
