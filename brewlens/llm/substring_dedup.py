"""Remove word passages that an earlier document already holds.

Documents meet on seeds, short word runs chosen by content; each seed is
extended both ways to all that its windows cover, and what agrees over the
threshold length is a repeat (see ``brewlens.llm.repeats``).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlens.llm.repeats import ROW, Window, cover, repeated_spans, told_apart


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 50) -> DataFrame:
    """Cut each word covered by a passage of ``words`` words that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared unchanged; passages
    are judged on the input. Returns one row per input row: the id, n_words,
    n_removed, spans (removed [start, end) in words, ordered, apart) and kept
    (the remaining words joined by one space).

    A null text has no words. Repeats within one document, and between rows
    that share an id, stay. A row with a null id keeps its words and is compared with
    nothing; other columns are ignored, and an empty table gives an empty result.
    """
    plain = told_apart(docs.select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")))
    depths = tuple(sorted({max(1, words * 2 // 5), words}))
    found = repeated_spans(plain, Window("word", words, depths), earlier_only=True)

    def cut(batches):
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, packed in zip(batch.column("text"), batch.column("spans")):
                parts = text.as_buffer().to_pybytes().split()
                sizes.append(len(parts))
                start, end = [], []
                if packed.is_valid:
                    start, end = (x.tolist() for x in cover(packed.values.to_numpy(), len(parts)))
                    parts = [w for a, b in zip([0, *end], [*start, len(parts)]) for w in parts[a:b]]
                removed.append(sizes[-1] - len(parts))
                spans.append([{"start": a, "end": b} for a, b in zip(start, end)])
                kept.append(b" ".join(parts).decode())
            yield pa.record_batch(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())],
                ["doc", "n_words", "n_removed", "spans", "kept"],
            )

    out = plain.join(found, ROW, "left").mapInArrow(
        cut, "doc bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept string"
    )
    return out.withColumnRenamed("doc", id_col)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once 50-word passages of earlier documents are removed."""
    found = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
