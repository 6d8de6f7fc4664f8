"""The bucketed scans equal one window over the whole key, whatever the number of buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.scan import BUCKET, prefix_before, running, split_large_keys, with_bucket, with_halo
from eventlens.operators.windows import sliding_count


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    users = ["a", "b", "B", None, "hot"]
    out = []
    for seq in rng.sample(range(10 * n), n):
        user = "hot" if rng.random() < 0.5 else rng.choice(users)
        ts = None if rng.random() < 0.05 else rng.randint(-5_000, 50_000)
        out.append((seq, user, ts))
    return out


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(_rows(400, 3), "seq bigint, user string, ts bigint")


@pytest.mark.parametrize("buckets", [1, 2, 7])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_matches_single_window(spark, events, buckets, inclusive):
    staged = with_bucket(events, "seq", buckets)
    got = running(staged, ["user"], ["seq"], [("n", "count", F.lit(1)), ("s", "sum", "ts"), ("m", "max", "ts"),
                                             ("lo", "min", "ts")], inclusive=inclusive)
    end = 0 if inclusive else -1
    w = Window.partitionBy("user").orderBy("seq").rowsBetween(Window.unboundedPreceding, end)
    want = events.select("seq", F.count(F.lit(1)).over(w).alias("n"), F.sum("ts").over(w).alias("s"),
                         F.max("ts").over(w).alias("m"), F.min("ts").over(w).alias("lo"))
    got_rows = sorted(got.select("seq", "n", "s", "m", "lo").collect())
    assert got_rows == sorted(want.collect())


def test_running_takes_totals_from_a_smaller_frame(spark, events):
    staged = with_bucket(events, "seq", 5).withColumn("n", F.lit(1).cast("long"))
    pieces = staged.groupBy("user", BUCKET).agg(F.sum("n").alias("n"))
    earlier = spark.createDataFrame([("a", -1, 100), (None, -1, 7)], f"user string, {BUCKET} int, n long")
    got = running(staged, ["user"], ["seq"], [("c", "sum", "n")], totals=pieces.union(earlier))
    w = Window.partitionBy("user").orderBy("seq")
    before = F.when(F.col("user") == "a", 100).when(F.col("user").isNull(), 7).otherwise(0)
    want = events.select("seq", (F.count(F.lit(1)).over(w) + before).alias("c"))
    assert sorted(got.select("seq", "c").collect()) == sorted(want.collect())


@pytest.mark.parametrize("buckets", [1, 3, 9])
def test_prefix_before_matches_global_window(spark, events, buckets):
    got = prefix_before(events, "seq", "ts", "m", buckets=buckets)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = events.select("seq", F.max("ts").over(w).alias("m"))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.collect())


@pytest.mark.parametrize("buckets", [1, 4, 11])
def test_halo_gives_every_neighbour(spark, events, buckets):
    staged = with_bucket(events, "seq", buckets)
    halo = with_halo(staged, ["user"], ["seq"], before=3, after=2)
    wb = Window.partitionBy("user", BUCKET).orderBy("seq")
    got = (halo.withColumn("p3", F.lag("seq", 3).over(wb)).withColumn("n2", F.lead("seq", 2).over(wb))
           .where(~F.col("_halo")).select("seq", "p3", "n2"))
    w = Window.partitionBy("user").orderBy("seq")
    want = events.select("seq", F.lag("seq", 3).over(w).alias("p3"), F.lead("seq", 2).over(w).alias("n2"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_buckets_never_decrease_along_the_order(spark, events):
    rows = with_bucket(events, "seq", 6).orderBy("seq").select(BUCKET).collect()
    values = [r[0] for r in rows]
    assert values == sorted(values)
    assert len(set(values)) > 1


def test_hot_key_is_split_over_buckets(spark, events):
    staged = with_bucket(events, "seq", 5)
    pieces = staged.where(F.col("user") == "hot").select(BUCKET).distinct().count()
    assert pieces >= 4


def test_many_buckets_refine_the_quantile_grid(spark, events):
    spark.conf.set("spark.eventlens.scanBucketRows", "2")
    try:
        staged = with_bucket(events, "seq")
        n_buckets = staged.select(BUCKET).distinct().count()
        got = running(staged, ["user"], ["seq"], [("n", "count", F.lit(1))])
    finally:
        spark.conf.unset("spark.eventlens.scanBucketRows")
    assert n_buckets > 64
    ordered = [r[0] for r in staged.orderBy("seq").select(BUCKET).collect()]
    assert ordered == sorted(ordered)
    w = Window.partitionBy("user").orderBy("seq")
    want = events.select("seq", F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(got.select("seq", "n").collect()) == sorted(want.collect())


@pytest.mark.parametrize("keys", [["user"], []])
def test_sliding_frames_shuffle_rows_once(spark, keys):
    # One user with half of the rows, many with a few, rows without a user, and a user with an empty name.
    users = ["hot", None, "hot", "", "hot", "few"]
    rows = [(i, users[i % 6] if i % 6 < 5 else f"few{i % 60}", f"/{i}" if i % 7 else None, i * 37 % 101) for i in range(600)]
    df = spark.createDataFrame(rows, "seq bigint, user string, url string, ts bigint")
    aggs = {"m": F.max("ts"), "u": F.first("url")}
    got = sliding_count(df, keys, "seq", 10, 2, aggs, buckets=40)
    w = Window.partitionBy(*keys).orderBy("seq")
    want = df.select("seq", "user", *[a.over(w.rowsBetween(-9, 0)).alias(n) for n, a in aggs.items()],
                     F.row_number().over(w).alias("n")).where("n % 2 = 0")
    columns = ["seq", "user", "m", "u"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
    # Numbering and frames use the same columns, so no second shuffle by the plain key follows.
    assert "hashpartitioning(user" not in got._jdf.queryExecution().executedPlan().toString()


def test_only_large_keys_are_split(spark):
    df = spark.range(1000).select(F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.concat(F.lit("u"), F.col("id") % 500)).alias("user"))
    split = split_large_keys(with_bucket(df, "seq", 8), ["user"], 8)
    found = {r.user: r.n for r in split.groupBy("user").agg(F.countDistinct(BUCKET).alias("n")).collect()}
    assert found.pop("hot") == 8 and set(found.values()) == {1}
