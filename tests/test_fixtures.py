"""Operators on the classic twelve-click example (one row out of order), with results worked out by hand.

Rows are in arrival order; ``seq`` numbers them from 1. Times are epoch milliseconds.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.functions.columns import string_hash
from eventlens.operators import lateness, ranking, running, windows

CLICKS = [
    ("Alice", "./home", 1000), ("Bob", "./cart", 2000), ("Cary", "./fav", 3000), ("Mary", "./prod?id=1", 4000),
    ("Bob", "./home", 5000), ("Bob", "./cart", 7000), ("Bob", "./prod?id=1", 10000), ("Bob", "./prod?id=2", 9000),
    ("Bob", "./home", 11000), ("Alice", "./cart", 12000), ("Mary", "./prod?id=2", 15000), ("Mary", "./home", 18000),
]


@pytest.fixture(scope="module")
def clicks(spark):
    rows = [(i + 1, u, url, ts) for i, (u, url, ts) in enumerate(CLICKS)]
    return spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts bigint")


def _set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tumbling_counts(clicks):
    out = windows.tumbling(clicks, ["user_name"], "ts", 10_000)
    assert _set(out, "window_start", "user_name", "cnt") == sorted([
        (0, "Alice", 1), (0, "Bob", 4), (0, "Cary", 1), (0, "Mary", 1),
        (10_000, "Alice", 1), (10_000, "Bob", 2), (10_000, "Mary", 2)])


def test_url_counts_ranked(clicks):
    counts = windows.tumbling(clicks, ["url"], "ts", 10_000)
    top = ranking.top_n(counts, ["window_start"], "url", "cnt", 3)
    assert _set(top, "window_start", "rank", "url", "cnt") == [
        (0, 1, "./cart", 2), (0, 2, "./home", 2), (0, 3, "./fav", 1),
        (10_000, 1, "./home", 2), (10_000, 2, "./cart", 1), (10_000, 3, "./prod?id=1", 1)]


def test_window_mean_time(clicks):
    out = windows.tumbling(clicks, ["user_name"], "ts", 10_000, [F.floor(F.avg("ts")).alias("avg_ts")])
    assert _set(out, "window_start", "user_name", "avg_ts") == sorted([
        (0, "Alice", 1000), (0, "Bob", 5750), (0, "Cary", 3000), (0, "Mary", 4000),
        (10_000, "Alice", 12000), (10_000, "Bob", 10500), (10_000, "Mary", 16500)])


def test_hopping_windows(clicks):
    out = windows.hopping(clicks, ["user_name"], "ts", 10_000, 5_000)
    assert out.count() == 14
    bob = [(s, c) for s, u, c in _set(out, "window_start", "user_name", "cnt") if u == "Bob"]
    assert bob == [(-5_000, 1), (0, 4), (5_000, 5), (10_000, 2)]


def test_cumulating_windows(clicks):
    out = windows.cumulating(clicks, ["user_name"], "ts", 5_000, 10_000)
    assert out.count() == 13
    rows = _set(out, "user_name", "window_start", "window_end", "cnt")
    assert [r[1:] for r in rows if r[0] == "Bob"] == [(0, 5_000, 1), (0, 10_000, 4), (10_000, 15_000, 2),
                                                      (10_000, 20_000, 2)]
    assert not [r for r in rows if r[0] == "Mary" and r[1:3] == (10_000, 15_000)]


def test_sliding_count_window(clicks):
    out = windows.sliding_count(clicks, ["user_name"], "seq", 10, 2, {"max_ts": F.max("ts"),
                                                                       "first_url": F.first("url")})
    assert _set(out, "user_name", "first_url", "max_ts") == sorted([
        ("Alice", "./home", 12000), ("Bob", "./cart", 5000), ("Bob", "./cart", 10000), ("Bob", "./cart", 11000),
        ("Mary", "./prod?id=1", 15000)])


def test_count_blocks(clicks):
    out = windows.count_blocks(clicks, ["user_name"], "seq", 5, [F.sum("ts").alias("s")])
    assert _set(out, "user_name", "block", "s") == [("Bob", 1, 33000)]


def test_sessions(clicks):
    out = windows.sessions(clicks, ["user_name"], "ts", "seq", 10_000)
    assert _set(out, "user_name", "session_start", "session_end", "cnt") == sorted([
        ("Alice", 1000, 11000, 1), ("Alice", 12000, 22000, 1), ("Bob", 2000, 21000, 6), ("Cary", 3000, 13000, 1),
        ("Mary", 4000, 14000, 1), ("Mary", 15000, 28000, 2)])


def test_moving_average(clicks):
    out = windows.moving_frame(clicks, ["user_name"], ["ts", "seq"], 2,
                               {"s": F.sum("ts"), "n": F.count(F.lit(1))}, bucket_on="ts")
    got = sorted((r["user_name"], r["ts"], r["s"] // r["n"]) for r in out.collect())
    assert [a for u, _, a in got if u == "Bob"] == [2000, 3500, 4666, 7000, 8666, 10000]
    assert [a for u, _, a in got if u == "Mary"] == [4000, 9500, 12333]
    assert [a for u, _, a in got if u == "Alice"] == [1000, 6500]


def test_periodic_reports(clicks):
    out = running.periodic_reports(clicks, ["user_name"], "ts", "seq", 5_000)
    assert _set(out, "user_name", "report_ts", "cnt") == sorted([
        ("Alice", 6000, 1), ("Alice", 17000, 2), ("Bob", 7000, 3), ("Bob", 14000, 6), ("Cary", 8000, 1),
        ("Mary", 9000, 1), ("Mary", 20000, 3)])


def test_running_max_by(clicks):
    best = F.struct(F.col("ts").alias("ts"), (-F.col("seq")).alias("s"))
    out = running.running_best(clicks, ["user_name"], "seq", best, "b")
    bob = [r["b"]["ts"] for r in sorted(out.where("user_name = 'Bob'").collect(), key=lambda r: r["seq"])]
    assert bob == [2000, 5000, 7000, 10000, 10000, 11000]


def test_trail(clicks):
    out = running.joined_trail(clicks, ["user_name"], "seq", F.col("url"), " - ")
    assert _set(out.where("user_name = 'Alice'"), "trail", "cnt") == [("./home - ./cart", 2)]


@pytest.mark.parametrize("newcomer_wins,first_four", [(False, [("Alice", 1)] * 4),
                                                      (True, [("Alice", 1), ("Bob", 1), ("Cary", 1), ("Mary", 1)])])
def test_leaders(clicks, newcomer_wins, first_four):
    out = running.leader(clicks, "user_name", "seq", newcomer_wins)
    rows = [(r["leader"], r["leader_cnt"]) for r in sorted(out.collect(), key=lambda r: r["seq"])]
    assert rows[:4] == first_four
    assert rows[4:] == [("Bob", c) for c in (2, 3, 4, 5, 6, 6, 6, 6)]


def test_changelog(clicks):
    out = running.changelog(clicks, ["user_name"], "seq")
    ops = [r["op"] for r in out.collect()]
    assert (ops.count("+I"), ops.count("-U"), ops.count("+U")) == (4, 8, 8)


def test_string_hash_values(spark):
    rows = [("Alice",), ("Bob",), ("Cary",), ("Mary",), (" ./home",), (" ./cart",), ("",)]
    df = spark.createDataFrame(rows, "s string")
    got = dict((r["s"], r["h"]) for r in df.select("s", string_hash("s").alias("h")).collect())
    assert got == {"Alice": 63350368, "Bob": 66965, "Cary": 2092869, "Mary": 2390779, " ./home": -301098432,
                   " ./cart": -301260671, "": 0}


def test_lateness_flags(clicks):
    m = lateness.with_max_before(clicks, "seq", "ts", "m")
    late_2s = m.where(F.col("ts") <= lateness.bounded_watermark("m", 2_000)).count()
    out_of_order = [r["seq"] for r in m.where(F.col("ts") < F.col("m")).collect()]
    assert late_2s == 0
    assert out_of_order == [8]
