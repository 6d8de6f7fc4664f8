"""Readers and the synthetic source: text and CSV files, CSV messages, seeded clicks."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.session import new_work_dir
from eventlens.sources.lines import read_click_csv, read_text, topic_csv_table
from eventlens.sources.synthetic import synthetic_clicks


def test_text_and_csv_files(spark):
    folder = new_work_dir(spark, "test-files")
    lines = ["Mary, ./home, 1000", "Bob, ./cart,  2000", "Bob, ./x, 3a"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    assert sorted(r["line"] for r in read_text(spark, folder).collect()) == sorted(lines)
    got = sorted(tuple(r) for r in read_click_csv(spark, folder).collect())
    assert got == [("Bob", " ./cart", 2000), ("Bob", " ./x", None), ("Mary", " ./home", 1000)]


def test_csv_messages(spark):
    msgs = spark.createDataFrame([(b"Mary, ./home, 1000",), (b'"a,b",/x, 7',)], "value binary")
    got = sorted(tuple(r) for r in topic_csv_table(msgs).collect())
    assert got == [("Mary", " ./home", 1000), ("a,b", "/x", 7)]


def test_synthetic_clicks_are_deterministic(spark):
    a = synthetic_clicks(spark, 5000, users=20, pages=5, partitions=4)
    b = synthetic_clicks(spark, 5000, users=20, pages=5, partitions=3)
    assert a.exceptAll(b).count() == 0
    assert {r[0] for r in a.select("user_name").distinct().collect()} == {f"visitor_{i}" for i in range(20)}
    counts = {r[0]: r[1] for r in a.groupBy("url").count().collect()}
    assert counts.keys() == {f"/page/{i}" for i in range(5)} and counts["/page/0"] > 3 * counts["/page/4"]
    assert a.agg(F.min("ts"), F.max("ts")).first() == (0, 4_999_000)
