"""Jobs whose exact output is open are checked by their laws: partitioning, clocks, error bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.plans import clicks, extend, windowed


def test_partition_by_user_keeps_users_together(spark, odd_root):
    out = clicks.partition_clicks_by_user(spark, odd_root, n=4)
    assert out.count() == out.select("seq").distinct().count()
    per_user = out.groupBy("user_name").agg(F.countDistinct("part").alias("parts"))
    assert per_user.where("parts > 1").count() == 0
    assert out.where("part < 0 OR part > 3").count() == 0


def test_redistribute_is_even(spark, odd_root):
    out = clicks.redistribute_clicks(spark, odd_root, n=4)
    sizes = [r["n"] for r in out.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()]
    mean = sum(sizes) / 4
    assert len(sizes) == 4 and all(0.9 * mean <= s <= 1.1 * mean for s in sizes)


def test_processing_time_is_one_clock_per_batch(spark, small_root):
    start = dt.datetime.now(dt.timezone.utc)
    rows = clicks.processing_time_column(spark, small_root).collect()
    end = dt.datetime.now(dt.timezone.utc)
    values = {r["proc_time"] for r in rows}
    assert len(values) == 1
    value = values.pop().astimezone(dt.timezone.utc)
    assert start - dt.timedelta(seconds=1) <= value <= end + dt.timedelta(seconds=1)


def test_approximate_visitors_within_five_percent(spark, odd_root):
    approx = windowed.approx_uv_per_window(spark, odd_root)
    exact = (spark.read.parquet(f"{odd_root}/click_stream.parquet").where("ts IS NOT NULL")
             .withColumn("window_start", F.col("ts") - F.pmod("ts", F.lit(3_600_000)))
             .groupBy("window_start").agg(F.count_distinct("user_name").alias("exact"), F.count(F.lit(1)).alias("n")))
    joined = approx.join(exact, "window_start", "full")
    bad = joined.where((F.abs(F.col("uv_approx") - F.col("exact")) > 0.05 * F.col("exact"))
                       | ((F.col("uv_approx") == 0) != (F.col("exact") == 0)) | (F.col("pv") != F.col("n")))
    assert bad.count() == 0


def test_partition_map_sees_every_row_once(spark, odd_root):
    out = extend.partition_map(spark, odd_root)
    native = extend.partition_map_native(spark, odd_root)
    assert out.select("seq", "value").exceptAll(native).count() == 0
    assert native.exceptAll(out.select("seq", "value")).count() == 0
    per_task = out.groupBy("task_index").agg(F.count(F.lit(1)).alias("n"), F.max("row_in_task").alias("last"),
                                              F.count_distinct("row_in_task").alias("distinct"))
    assert per_task.where("last + 1 != n OR distinct != n").count() == 0


def test_string_hash_sql_function_equals_column_function(spark, odd_root):
    from eventlens.functions.columns import string_hash

    out = clicks.string_hash_columns(spark, odd_root)
    ref = spark.read.parquet(f"{odd_root}/click_stream.parquet").select(
        "seq", string_hash("user_name").alias("user_hash"), string_hash("url").alias("url_hash"))
    assert out.exceptAll(ref).count() == 0 and ref.exceptAll(out).count() == 0


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_string_hash_against_python(spark, odd_root):
    rows = clicks.string_hash_columns(spark, odd_root).join(
        spark.read.parquet(f"{odd_root}/click_stream.parquet"), "seq").select("url", "url_hash").collect()
    assert all(r["url_hash"] == (None if r["url"] is None else _java_hash(r["url"])) for r in rows)
