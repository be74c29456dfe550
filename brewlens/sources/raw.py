"""Readers for the raw exports and the written tables.

Raw exports are Parquet files, or CSV files with a header, whose measures are still text. Each reader takes
the folder holding the tables, so the same jobs run against any copy of the
data (a test folder, a nightly drop, a cluster path).
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES = "order_lines"
MEMBER_PROFILES = "member_profiles"
CITY_COORDS = "city_coords"

# Text columns of the order-line export, in export order.
ORDER_LINE_TEXT_COLUMNS = [
    "sale_date", "city", "store_id", "order_id", "product", "category",
    "unit_price", "quantity", "discount", "revenue", "member_pct",
    "weather", "season", "is_holiday", "campaign",
]

# Headers of the order-line export as CSV, in the order of the columns above.
ORDER_LINE_CSV_HEADERS = [
    "日期", "城市", "门店编号", "订单号", "产品名称", "产品类别",
    "单价(元)", "销量(杯)", "折扣", "实付金额(元)", "会员占比(%)",
    "天气", "季节", "是否节假日", "营销活动",
]

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_ts", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ORDER_LINE_TEXT_COLUMNS]
)

MEMBER_PROFILE_SCHEMA = T.StructType(
    [T.StructField("member_id", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "city", "channel", "tenure_months", "frequency", "monetary",
            "recency_days", "promo_sensitivity", "churn",
        ]
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line export (one row per delivered line, copies included)."""
    return spark.read.schema(ORDER_LINE_SCHEMA).parquet(table_path(data_dir, ORDER_LINES))


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw member export; without one there are no members."""
    if not path_exists(spark, table_path(data_dir, MEMBER_PROFILES)):
        return spark.createDataFrame([], MEMBER_PROFILE_SCHEMA)
    return spark.read.schema(MEMBER_PROFILE_SCHEMA).parquet(
        table_path(data_dir, MEMBER_PROFILES)
    )


def read_city_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CITY_COORDS).select("city", "lon", "lat")


def _first_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, header) for every text file: its first line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("place"),
    )
    return lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))


def _read_headed_csv(spark: SparkSession, path: str, headings: dict[str, tuple[str, ...]]) -> DataFrame:
    """Columns of CSV files as text, found by their headings in each file; a column without a heading there is null.

    ``headings`` gives the possible headings of every column. Quoted fields may hold line breaks, so a file is
    read by one task: large exports come in several files. Quotes inside a quoted field are doubled. Fields
    missing at the end of a line are null.
    """
    first = _first_lines(spark, path)
    # one row for each different header, however many files have it
    headers = {row.header: [name.strip("\ufeff\r\n\t ") for name in next(csv.reader([row.header]))] for row in first.select("header").distinct().collect()}
    places = {
        header: [next((names.index(h) for h in known if h in names), None) for known in headings.values()] for header, names in headers.items()
    }
    width = max(map(len, headers.values()), default=1)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    rows = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    if len(places) < 2:
        at = next(iter(places.values()), [None] * len(headings))
        return rows.select("*", "_metadata").select(
            "_metadata", *((F.lit(None).cast("string") if i is None else F.col(f"_c{i}")).alias(name) for name, i in zip(headings, at))
        )
    known = spark.createDataFrame(list(places.items()), "header string, places array<int>")
    of_file = first.join(known, "header").select("file", "places")
    fields = F.array(*(f"_c{i}" for i in range(width)))
    mapped = rows.select("_metadata", fields.alias("fields")).join(of_file, F.col("_metadata.file_path") == F.col("file"))
    return mapped.select("_metadata", *(F.get("fields", F.col("places")[k]).alias(name) for k, name in enumerate(headings)))


def read_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw order lines from headed CSV files, in the columns of the Parquet export.

    Headings are the column names or those of the stores' own exports, in any order. Files without line numbers
    count every line as one of its own, numbered by its place; without an arrival time a
    line arrives when its file was written.
    """
    headings = {"line_no": ("line_no",), "batch_ts": ("batch_ts",)}
    headings |= {name: (name, heading) for name, heading in zip(ORDER_LINE_TEXT_COLUMNS, ORDER_LINE_CSV_HEADERS)}
    lines = _read_headed_csv(spark, path, headings)
    number = F.coalesce(F.trim("line_no").try_cast("bigint"), F.monotonically_increasing_id())
    arrived = F.coalesce(F.trim("batch_ts").try_cast("timestamp_ntz"), F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    return lines.select(number.alias("line_no"), arrived.alias("batch_ts"), *ORDER_LINE_TEXT_COLUMNS)


def read_member_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw member rows from headed CSV files; rows without a whole-number ``member_id`` are left out.

    Without an export there are no members.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], MEMBER_PROFILE_SCHEMA)
    rows = _read_headed_csv(spark, path, {name: (name,) for name in MEMBER_PROFILE_SCHEMA.names})
    rows = rows.withColumn("member_id", F.trim("member_id").try_cast("bigint"))
    return rows.select(*MEMBER_PROFILE_SCHEMA.names).where(F.col("member_id").isNotNull())
