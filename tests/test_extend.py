"""User aggregates and window functions in stretches and arrays."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators import extend
from eventlens.plans.extend import ViewsAndVisitors


def test_a_task_passes_accumulators_on_before_they_fill_its_memory(spark):
    rows = spark.range(250_000).select((F.col("id") % 3).cast("string").alias("user_name"), F.lit("/a").alias("url"),
                                       F.lit(5).cast("long").alias("ts")).coalesce(1)
    parts = extend.accumulators(rows, ["url"], "ts", 10, ViewsAndVisitors(), ["user_name"])
    assert parts.count() == 3
    assert [tuple(r) for r in extend.merge_accumulators(parts, ["url"], 10, ViewsAndVisitors(), "pv long, uv long").collect()] == [
        ("/a", 0, 250_000, 3, 10)]


def test_window_functions_can_take_arrays(spark):
    rows = spark.createDataFrame([("a", 1, 2, "/x"), ("a", 2, 1, None), (None, 3, 12, "/y")], "k string, seq long, ts long, url string")
    seen = extend.window_apply(rows, ["k"], "ts", 10, lambda key, start, end, own: [(key[0], start, end, own["url"].tolist())],
                               "k string, a long, b long, urls array<string>", ["seq", "url"], ["seq"], arrays=True)
    assert sorted(map(str, seen.collect())) == sorted(map(str, [
        seen.sparkSession.createDataFrame([r], seen.schema).first() for r in [("a", 0, 10, ["/x", None]), (None, 10, 20, ["/y"])]]))
