"""Rules that reject poor documents, by built-in Spark functions alone.

Each document is measured on its own; then lines are counted across the
documents of a host, lines that too many of them share are removed, and
documents of which little is left are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
#: A line is boilerplate when at least so many different documents of a host hold it ...
MIN_DOCUMENTS = 10
#: ... and this share of the host's documents.
MAX_SHARE = 0.01
#: A document must keep this share of the characters in its words.
MIN_LEFT = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \t\n\x0b\f\r]+"))


def repeated_words(words: Column, window: int = 5) -> Column:
    """Number of words inside windows of ``window`` words that the text holds twice or more."""

    def covered(grams: Column) -> Column:
        order = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = F.filter(s, lambda e, i: F.get(s, i - 1)["g"].eqNullSafe(e["g"]) | F.get(s, i + 1)["g"].eqNullSafe(e["g"]))
            return F.array_sort(F.transform(same, lambda e: e["i"]))

        first = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            _let(order, twins), first,
            lambda a, i: F.struct((i + window).alias("end"), (a["n"] + i + window - F.greatest(a["end"], i)).alias("n")),
            lambda a: a["n"],
        )

    def grams(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(window))))

    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(grams(h), lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0)))
    return F.when(F.size(words) >= window, found).otherwise(0)


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t\n\x0b\f\r]"))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, numbers and white space."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), "[ \t\n\x0b\f\r]+", ""))


def measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of each row."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = docs.select(F.col(id_col).alias("id"), text.alias("text"), words_of(text).alias("words"), _lines(text).alias("lines"))
    return parts.select(
        "id",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
    )


def shared_lines(docs: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """(host, line): keys of lines above the limits. Equal texts count as one document."""
    text = F.col(text_col).cast("string")
    rows = docs.where(text.isNotNull()).select(F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("body"), text.alias("text"))
    size = rows.groupBy("host", "body").agg(F.lit(1)).groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    held = rows.select("host", "body", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), line_key))).alias("line")).distinct()
    counts = held.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
    return counts.join(size, "host").where(F.col("n") > F.col("documents") * MAX_SHARE).select("host", "line")


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures, verdict and cleaned text of every document.

    Returns the id, the columns of ``measures``, base_failed (under ten words,
    or over a fifth of them in repeated windows), removed_chars (characters of
    words in removed lines), kept, and removed_lines, the keys by which
    ``without_lines`` cleans the text.

    A null text has no words and fails. A null host is a host of its own. Ids
    must be unique for the line counts to reach their document; a null id
    keeps all its lines. Other columns are ignored; an empty table gives an empty result.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.explode(F.transform(_lines(F.col(text_col).cast("string")), lambda x: F.struct(line_key(x).alias("line"), F.char_length(F.regexp_replace(x, "[ \t\n\x0b\f\r]+", "")).alias("chars")))).alias("x"),
    ).select("id", "host", "x.line", "x.chars")
    removed = lines.join(shared_lines(docs, host_col, text_col), ["host", "line"]).groupBy("id").agg(
        F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    measured = measures(texts, "id", "text").join(removed, "id", "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    gone = F.coalesce("removed_chars", F.lit(0))
    return measured.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), gone.alias("removed_chars"),
        (~failed & (F.col("word_chars") - gone >= MIN_LEFT * F.col("word_chars"))).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"),
    )


def without_lines(text: Column, removed_lines: Column) -> Column:
    """A text without the lines whose keys ``apply_rules`` lists as removed."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(removed_lines, line_key(x))), "\n")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    found = apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
