"""Synthetic click source of any size, for load tests of the jobs.

Rows are derived from ``spark.range`` (batch) or the ``rate-micro-batch`` source (stream). A seeded hash of the row
id numbers the visitor and the page, low numbers more often the higher ``skew`` is, so the same id always gives the
same click and any number of rows is generated in parallel without a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _number(row_id: Column, count: int, skew: float, seed: int, salt: int) -> Column:
    """A number from 0 to count - 1; with skew 1 all are as likely, above it low ones are likelier."""
    share = F.pmod(F.xxhash64(row_id, F.lit(seed), F.lit(salt)), F.lit(1 << 30)) / F.lit(1 << 30)
    return F.floor(F.pow(share, F.lit(skew)) * count)


def _clicks(ids: DataFrame, id_col: str, start_ms: int, step_ms: int, users: int, pages: int, skew: float,
            seed: int) -> DataFrame:
    rid = F.col(id_col)
    return ids.select(rid.alias("seq"), F.concat(F.lit("visitor_"), _number(rid, users, skew, seed, 1)).alias("user_name"),
                      F.concat(F.lit("/page/"), _number(rid, pages, skew, seed, 2)).alias("url"),
                      (F.lit(start_ms) + rid * F.lit(step_ms)).alias("ts"))


def synthetic_clicks(spark: SparkSession, rows: int, start_ms: int = 0, step_ms: int = 1000, users: int = 1000,
                     pages: int = 200, skew: float = 3.0, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``rows`` clicks (``seq``, ``user_name``, ``url``, ``ts``), one every ``step_ms`` from ``start_ms``."""
    return _clicks(spark.range(0, rows, numPartitions=partitions), "id", start_ms, step_ms, users, pages, skew, seed)


def synthetic_click_stream(spark: SparkSession, rows_per_batch: int = 1000, start_ms: int = 0, step_ms: int = 1000,
                           users: int = 1000, pages: int = 200, skew: float = 3.0, seed: int = 42) -> DataFrame:
    """An endless click stream with ``rows_per_batch`` rows per micro-batch."""
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return _clicks(rate, "value", start_ms, step_ms, users, pages, skew, seed)
