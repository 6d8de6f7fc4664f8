"""Connectors: CSV round trip with padded fields, JDBC append, key-value hash, rolling files and topics."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from eventlens.functions.columns import csv_record
from eventlens.plans import lateness, patterns
from eventlens.session import new_work_dir
from eventlens.sources.lines import parse_click_lines

LINES = ["Alice, ./home, 1000", "Bob, ./cart, 2000", "Bob, ./home, 5000\r", "Bob, ./cart,  7000", "Bob,./x,9000,extra",
         "Bob, ./y", "", " Bob, ./z, 12a", "Bob, ./prod?id=1, +10000", "Bob, ./q, 99999999999999999999"]


def test_parse_lines_keeps_every_row_once(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    clicks, bad = parse_click_lines(df)
    assert clicks.count() + bad.count() == len(LINES)
    got = sorted((r["user_name"], r["url"], r["ts"]) for r in clicks.collect())
    assert got == [("Alice", "./home", 1000), ("Bob", "./cart", 2000), ("Bob", "./cart", 7000),
                   ("Bob", "./home", 5000), ("Bob", "./prod?id=1", 10000), ("Bob", "./x", 9000)]


def test_csv_record_quoting(spark):
    df = spark.createDataFrame([("a,b", 'say "hi"', None), (" lead", "plain", 5), ("", "x\ny", 7)],
                               "a string, b string, c bigint")
    got = [r[0] for r in df.select(csv_record("a", "b", "c")).collect()]
    assert got == ['"a,b","say ""hi""",', '" lead",plain,5', ',"x\ny",7']


def test_second_outputs_are_written(spark, small_root):
    folder = new_work_dir(spark, "test-second")
    lateness.click_stream_with_watermark(spark, small_root, f"{folder}/copies")
    clicks = spark.read.parquet(f"{small_root}/click_stream.parquet")
    assert spark.read.parquet(f"{folder}/copies").exceptAll(clicks).count() == 0
    assert spark.read.parquet(f"{folder}/copies").count() == clicks.count()
    lateness.url_view_count_late_aware(spark, small_root, f"{folder}/late")
    assert spark.read.parquet(f"{folder}/late").count() == lateness.too_late_clicks(spark, small_root).count()
    patterns.login_failure_timeouts(spark, small_root, f"{folder}/runs")
    assert spark.read.parquet(f"{folder}/runs").count() == patterns.consecutive_login_failures(spark, small_root).count()
