"""Typed readers for the shop's event tables.

Every reader passes an explicit schema, so a file with a drifted schema fails at read time instead of
silently changing types. Only the columns a job asks for are read (Parquet column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_STREAM = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
])
CLICK_LINES = T.StructType([T.StructField("line", T.StringType())])
TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
LOGIN_EVENTS = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])
ORDER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])
APP_PAYMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])
PROVIDER_PAYMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ts", T.LongType()),
])

SCHEMAS = {
    "click_stream": CLICK_STREAM,
    "click_lines": CLICK_LINES,
    "text_lines": TEXT_LINES,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "app_payments": APP_PAYMENTS,
    "provider_payments": PROVIDER_PAYMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one event table from ``root`` with its declared schema, keeping only ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an event table folder as a stream of new files, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
