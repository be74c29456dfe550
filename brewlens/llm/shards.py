"""Cut a corpus into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Slices of a source, and of the whole order, that are counted and ranked apart.
SLICES = 4096


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 1, id_col: str = "doc_id", source_col: str = "source", carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, shard, slot) and the columns named in ``carry``: shards hold equal numbers of rows, one apart at most, and of each source.

    Rows are shuffled by a seeded hash and ranked within their source; the rank
    as a fraction of the source's rows interleaves all sources evenly, and the
    order by that fraction is cut into ``shards`` equal pieces. ``slot`` counts
    from 0 in each shard. Ranks come from counts of hash slices and a
    numbering inside each slice, so a source with a third of all rows is no single group.

    Null sources form a source of their own. Rows with null or repeated ids are
    rows like any others; columns to carry must be sortable, to tell rows with
    one id apart; other columns are ignored; an empty table gives an empty result.
    """
    carried = F.struct(F.lit(0).alias("_"), *carry).alias("carried")
    rows = docs.select(F.col(id_col).alias("id"), carried, F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit("")).alias("source"))
    rows = rows.withColumn("h", F.xxhash64("id", F.lit(seed))).withColumn("slice", F.pmod(F.col("h"), F.lit(SLICES)))

    counts = rows.groupBy("source", "slice").agg(F.count(F.lit(1)).alias("n"))
    of_source = Window.partitionBy("source")
    starts = counts.select(
        "source", "slice",
        (F.sum("n").over(of_source.orderBy("slice")) - F.col("n")).alias("before"),
        F.sum("n").over(of_source).alias("all"),
    )
    place = F.row_number().over(Window.partitionBy("source", "slice").orderBy("h", "id", "carried")) - F.lit(0.5)
    mixed = rows.join(starts, ["source", "slice"]).select("id", "carried", "source", "h", ((F.col("before") + place) / F.col("all")).alias("part"))

    mixed = mixed.withColumn("stretch", F.floor(F.col("part") * SLICES))
    stretches = mixed.groupBy("stretch").agg(F.count(F.lit(1)).alias("n"))  # SLICES rows at most
    every = Window.orderBy("stretch")
    stretches = stretches.select("stretch", (F.sum("n").over(every) - F.col("n")).alias("first"), F.sum("n").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    at = F.col("first") + F.row_number().over(Window.partitionBy("stretch").orderBy("part", "h", "source", "id", "carried")) - 1
    cut = mixed.join(stretches, "stretch").select("id", "carried", "total", at.alias("at")).withColumn("shard", F.expr(f"(at * {shards}) div total"))
    return cut.select(
        F.col("id").alias(id_col),
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"at - (shard * total + {shards - 1}) div {shards}").cast("bigint").alias("slot"),
        *[F.col("carried").getField(c).alias(c) for c in carry],
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 1, id_col: str = "doc_id", source_col: str = "source") -> None:
    """Write the documents in one folder per shard, in slot order. Ids must be unique and not null."""
    placed = docs.join(assign_shards(docs, shards, seed, id_col, source_col), id_col)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def mixture_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(facts, carry=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
