"""Remove byte strings that occur more than once anywhere in a corpus.

Suffixes are ordered by most-significant digits and only as deep as the
threshold: after the last pass, suffixes that are still together are exactly
the repeated windows. The first digits are taken at places chosen by content
instead of at every byte (see ``brewlens.llm.repeats``), because one row for
every suffix would shuffle many times the corpus.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm.repeats import ROW, Window, cover, repeated_spans, told_apart


def digit_depths(length: int) -> tuple[int, ...]:
    """Bytes seen by the successive passes."""
    return tuple(sorted({max(1, length // 2), max(1, length * 9 // 10), length}))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    Elsewhere is any other place, in the same document too; strings never cross
    documents and are judged on the input. Returns one row per input row:
    the id, n_bytes, spans (removed [start, end) in bytes, ordered, apart) and
    kept (binary, since a cut may split a character).

    A null text is empty. Equal rows are copies of each other and lose their text like any
    copies. A row with a null id keeps its text and is compared with nothing;
    other columns are ignored, and an empty table gives an empty result.
    """
    plain = told_apart(docs.select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")))
    found = repeated_spans(plain, Window("byte", length, digit_depths(length)))

    def cut(batches):
        for batch in batches:
            spans, kept = [], []
            for text, packed in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                if not packed.is_valid:
                    spans.append([])
                    kept.append(text)
                    continue
                start, end = (x.tolist() for x in cover(packed.values.to_numpy(), len(text)))
                spans.append([{"start": a, "end": b} for a, b in zip(start, end)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])))
            yield pa.record_batch(
                [batch.column("doc"), pc.binary_length(batch.column("text")).cast(pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "spans", "kept"],
            )

    out = plain.join(found, ROW, "left").mapInArrow(cut, "doc bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
    return out.withColumnRenamed("doc", id_col)


def repeated_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once byte strings of 200 that repeat are removed."""
    found = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
