"""Stream forms equal the batch jobs once every window has closed.

The click table is staged as stream input, followed by one closing row far in the future (a key of its own) that
moves the watermark past every window; the closing row's own results are left out of the comparison.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans import joins, windowed
from eventlens.session import new_work_dir
from eventlens.sources.tables import CLICK_STREAM, ORDER_EVENTS
from eventlens.streaming import jobs, keyed, ordered
from eventlens.streaming import windows as sw
from tests.oracle import rows_of_spark

CLOSING = "\u0000closing"
FAR = 4_102_444_800_000


@pytest.fixture(scope="module")
def staged(spark, small_root):
    work = new_work_dir(spark, "test-stream")
    spark.read.parquet(f"{small_root}/click_stream.parquet").write.parquet(f"{work}/clicks/1")
    spark.createDataFrame([(0, CLOSING, CLOSING, FAR, None)], CLICK_STREAM).write.parquet(f"{work}/clicks/2")
    spark.read.parquet(f"{small_root}/order_events.parquet").write.parquet(f"{work}/orders/1")
    spark.createDataFrame([(0, CLOSING, CLOSING, "create", FAR)], ORDER_EVENTS).write.parquet(f"{work}/orders/2")
    return work


def _run(spark, df, work, name):
    query = (df.writeStream.format("parquet").option("path", f"{work}/out/{name}")
             .option("checkpointLocation", f"{work}/ck/{name}").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out/{name}")


def _clicks(spark, work):
    return jobs.folder_stream(spark, f"{work}/clicks", "click_stream")


def test_stream_window_counts_equal_batch(spark, small_root, staged):
    out = _run(spark, sw.window_counts(_clicks(spark, staged), ["url"], "ts", 10_000), staged, "counts")
    got = out.where(F.col("url").isNull() | (F.col("url") != CLOSING)).select("url", "cnt", "window_start", "window_end")
    assert rows_of_spark(got) == rows_of_spark(windowed.url_view_count(spark, small_root))


def test_stream_top_urls_equal_batch(spark, small_root, staged):
    out = _run(spark, sw.top_n_per_window(_clicks(spark, staged), "url", "ts", 10_000, 5), staged, "top")
    got = out.where(F.col("url") != CLOSING).select("window_start", "window_end", "rank", "url", "cnt")
    assert rows_of_spark(got) == rows_of_spark(windowed.top_urls_per_window(spark, small_root))


def test_stream_sessions_equal_batch(spark, small_root, staged):
    out = _run(spark, sw.session_counts(_clicks(spark, staged), ["user_name"], "ts", 10_000), staged, "sessions")
    got = out.where(F.col("user_name").isNull() | (F.col("user_name") != CLOSING))
    assert rows_of_spark(got) == rows_of_spark(windowed.user_sessions(spark, small_root))


def test_stream_interval_join_equals_batch(spark, small_root, staged):
    clicks = _clicks(spark, staged).select("seq", "user_name", "url", "ts")
    orders = jobs.folder_stream(spark, f"{staged}/orders", "order_events").select(
        "event_id", "user_id", F.col("ts").alias("order_ts"))
    joined = sw.interval_join(clicks, orders, "user_name", "user_id", "ts", "order_ts", -10_000, 10_000)
    out = _run(spark, joined.select("user_name", F.col("seq").alias("click_seq"), "url", F.col("ts").alias("click_ts"),
                                    F.col("event_id").alias("order_event_id"), "order_ts"), staged, "ijoin")
    got = out.where(F.col("user_name") != CLOSING)
    assert rows_of_spark(got) == rows_of_spark(joins.interval_join_clicks_orders(spark, small_root))


def test_stream_window_join_equals_batch(spark, small_root, staged):
    clicks = _clicks(spark, staged).select("seq", "user_name", "url", "ts")
    orders = jobs.folder_stream(spark, f"{staged}/orders", "order_events").select(
        "event_id", "user_id", F.col("ts").alias("order_ts"))
    joined = sw.window_join(clicks, orders, "user_name", "user_id", "ts", "order_ts", 10_000)
    out = _run(spark, joined.select("user_name", "window_start", F.col("seq").alias("click_seq"), "url",
                                    F.col("ts").alias("click_ts"), F.col("event_id").alias("order_event_id"),
                                    "order_ts"), staged, "wjoin")
    got = out.where(F.col("user_name") != CLOSING)
    assert rows_of_spark(got) == rows_of_spark(joins.window_join_clicks_orders(spark, small_root))


def test_stream_word_counts_equal_batch(spark, small_root):
    from eventlens.plans import text

    work = new_work_dir(spark, "test-words")
    lines = spark.read.parquet(f"{small_root}/text_lines.parquet").orderBy("line_no")
    half = lines.count() // 2
    rows = [r["line"] for r in lines.collect()]
    for i, part in enumerate([rows[:half], rows[half:]]):
        # One JSON line per text line keeps carriage returns and empty lines exactly as they are.
        spark.createDataFrame([(x,) for x in part], "line string").write.json(f"{work}/src/{i}")
        stream = spark.readStream.schema("line string").option("recursiveFileLookup", "true").json(f"{work}/src")
        jobs.start_word_counts(stream, f"{work}/out", f"{work}/ck").awaitTermination()
    got = (spark.read.parquet(f"{work}/out").groupBy("word").agg(F.max_by("count", "batch").alias("count")))
    assert rows_of_spark(got) == rows_of_spark(text.batch_word_count(spark, small_root))


def _keyed_run(spark, stream, keys, processor, schema, work, name):
    keyed.use_rocksdb_state_store(spark)
    timed = stream.withColumn("et", F.timestamp_millis("ts"))
    out = keyed.keyed_process(timed, keys, processor, schema, event_time="et")
    return _run(spark, out, work, name)


def test_stream_login_alerts_equal_batch(spark, small_root):
    from eventlens.plans import patterns
    from eventlens.sources.tables import LOGIN_EVENTS
    from eventlens.streaming.ordered import RepeatedFailures

    work = new_work_dir(spark, "test-login-stream")
    spark.read.parquet(f"{small_root}/login_events.parquet").write.parquet(f"{work}/src/1")
    spark.createDataFrame([(0, CLOSING, None, "success", FAR)], LOGIN_EVENTS).write.parquet(f"{work}/src/2")
    stream = jobs.folder_stream(spark, f"{work}/src", "login_events")
    out = _keyed_run(spark, stream, ["user_id"], RepeatedFailures(),
                     "user_id string, first_login_id bigint, fail_ts array<bigint>", work, "alerts")
    assert rows_of_spark(out) == rows_of_spark(patterns.consecutive_login_failures(spark, small_root))


def test_stream_order_payments_equal_batch(spark, small_root):
    from eventlens.plans import patterns
    from eventlens.streaming.ordered import FirstFollower

    work = new_work_dir(spark, "test-order-stream")
    spark.read.parquet(f"{small_root}/order_events.parquet").write.parquet(f"{work}/src/1")
    spark.createDataFrame([(0, CLOSING, CLOSING, "modify", FAR)], ORDER_EVENTS).write.parquet(f"{work}/src/2")
    stream = jobs.folder_stream(spark, f"{work}/src", "order_events").where(F.col("order_id").isNotNull())
    schema = ("order_id string, status string, create_id bigint, create_ts bigint, user_id string, pay_id bigint, "
              "pay_ts bigint, deadline bigint")
    out = _keyed_run(spark, stream, ["order_id"], FirstFollower(), schema, work, "orders")
    matched = out.where("status = 'matched'").select("order_id", "user_id", "create_id", "create_ts", "pay_id", "pay_ts")
    timeouts = out.where("status = 'timeout'").select("order_id", "user_id", "create_id", "create_ts", "deadline")
    assert rows_of_spark(matched) == rows_of_spark(patterns.order_payment_matches(spark, small_root))
    assert rows_of_spark(timeouts) == rows_of_spark(patterns.unpaid_order_timeouts(spark, small_root))


def test_stream_login_timeouts_equal_batch(spark, small_root):
    from eventlens.plans import patterns
    from eventlens.sources.tables import LOGIN_EVENTS
    from eventlens.streaming.ordered import FailureTimeouts

    work = new_work_dir(spark, "test-timeout-stream")
    spark.read.parquet(f"{small_root}/login_events.parquet").write.parquet(f"{work}/src/1")
    spark.createDataFrame([(0, CLOSING, None, "success", FAR)], LOGIN_EVENTS).write.parquet(f"{work}/src/2")
    stream = jobs.folder_stream(spark, f"{work}/src", "login_events")
    schema = "user_id string, first_login_id bigint, n_fails int, first_ts bigint, last_ts bigint, timeout_ts bigint"
    out = _keyed_run(spark, stream, ["user_id"], FailureTimeouts(), schema, work, "timeouts")
    assert rows_of_spark(out) == rows_of_spark(patterns.login_failure_timeouts(spark, small_root))


def test_stream_periodic_reports_equal_batch(spark, small_root):
    from eventlens.plans import running
    from eventlens.streaming.ordered import PeriodicReport

    work = new_work_dir(spark, "test-periodic-stream")
    spark.read.parquet(f"{small_root}/click_stream.parquet").write.parquet(f"{work}/src/1")
    spark.createDataFrame([(0, CLOSING, None, FAR, None)], CLICK_STREAM).write.parquet(f"{work}/src/2")
    stream = jobs.folder_stream(spark, f"{work}/src", "click_stream").where(F.col("ts").isNotNull())
    out = _keyed_run(spark, stream, ["user_name"], PeriodicReport(), "user_name string, report_ts bigint, cnt bigint",
                     work, "periodic")
    got = out.where(F.col("user_name").isNull() | (F.col("user_name") != CLOSING))
    assert rows_of_spark(got) == rows_of_spark(running.periodic_user_report(spark, small_root))


def test_stream_moving_average_equals_batch(spark, small_root):
    from eventlens.plans import running
    from eventlens.streaming.ordered import MovingAverage

    work = new_work_dir(spark, "test-moving-stream")
    spark.read.parquet(f"{small_root}/click_stream.parquet").write.parquet(f"{work}/src/1")
    spark.createDataFrame([(0, CLOSING, None, FAR, None)], CLICK_STREAM).write.parquet(f"{work}/src/2")
    stream = jobs.folder_stream(spark, f"{work}/src", "click_stream").where(F.col("ts").isNotNull())
    out = _keyed_run(spark, stream, ["user_name"], MovingAverage(),
                     "seq bigint, user_name string, ts bigint, avg_ts bigint", work, "moving")
    got = out.where(F.col("user_name").isNull() | (F.col("user_name") != CLOSING))
    assert rows_of_spark(got) == rows_of_spark(running.moving_avg_ts(spark, small_root))


def test_stream_keyed_aggregates_equal_batch(spark, small_root):
    work = new_work_dir(spark, "test-keyed-aggs")
    clicks = spark.read.parquet(f"{small_root}/click_stream.parquet")
    # Two arrivals of the whole table, split at random once and written before either run.
    staged = clicks.withColumn("_first", F.rand(3) < 0.5)
    staged.write.parquet(f"{work}/held")
    held = spark.read.parquet(f"{work}/held")
    first, second = held.where("_first").drop("_first"), held.where("NOT _first").drop("_first")
    aggs = [F.count(F.lit(1)).alias("cnt"),
            F.max(F.struct("ts", (-F.col("seq")).alias("neg_seq"), "url")).alias("latest")]
    for i, part in enumerate([first, second]):
        part.write.parquet(f"{work}/src/{i}")
        jobs.start_keyed_aggregates(jobs.folder_stream(spark, f"{work}/src", "click_stream"), ["user_name"], aggs,
                                    f"{work}/out", f"{work}/ck").awaitTermination()
    got = jobs.read_keyed_aggregates(spark, f"{work}/out", ["user_name"])
    want = clicks.groupBy("user_name").agg(*aggs)
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("name", ["blocks", "sliding", "expiring"])
def test_stream_count_windows_equal_batch(spark, small_root, name):
    from eventlens.plans import running
    from eventlens.streaming.ordered import CountBlocks, ExpiringCount, SlidingCount

    work = new_work_dir(spark, f"test-count-{name}")
    clicks = spark.read.parquet(f"{small_root}/click_stream.parquet").where(F.col("ts").isNotNull())
    # Two arrivals in arrival order: every row of the first precedes every row of the second.
    middle = clicks.approxQuantile("seq", [0.5], 0.0)[0]
    keyed.use_rocksdb_state_store(spark)
    if name == "expiring":
        clicks = spark.read.parquet(f"{small_root}/click_stream.parquet")
        middle = clicks.approxQuantile("seq", [0.5], 0.0)[0]
        processor, schema = ExpiringCount(), "seq bigint, user_name string, cnt bigint"
        want = running.expiring_click_count(spark, small_root)
    elif name == "blocks":
        processor, schema = CountBlocks(), "user_name string, block bigint, avg_ts bigint"
        want = running.count_window_avg_ts(spark, small_root)
    else:
        processor, schema = SlidingCount(), "seq bigint, user_name string, url string, max_ts bigint"
        want = running.sliding_count_window_max(spark, small_root)
    for i, part in enumerate([clicks.where(F.col("seq") <= middle), clicks.where(F.col("seq") > middle)]):
        part.write.parquet(f"{work}/src/{i}")
        stream = jobs.folder_stream(spark, f"{work}/src", "click_stream").withColumn(
            "ingest_us", F.unix_micros("ingest_ts"))
        out = keyed.keyed_process(stream, ["user_name"], processor, schema, time_mode="None")
        query = (out.writeStream.format("parquet").option("path", f"{work}/out")
                 .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
        query.awaitTermination()
    assert rows_of_spark(spark.read.parquet(f"{work}/out")) == rows_of_spark(want)


def test_stream_followups_equal_batch(spark, small_root, staged):
    keyed.use_rocksdb_state_store(spark)
    stream = _clicks(spark, staged).where(F.col("ts").isNotNull()).withColumn("et", F.timestamp_millis("ts"))
    out = keyed.keyed_process(stream, ["user_name"], keyed.FollowUpTimers("user_name", "ts", 10_000),
                              "user_name string, fire_ts bigint, requests bigint", event_time="et")
    got = _run(spark, out, staged, "followups")
    got = got.where(F.col("user_name").isNull() | (F.col("user_name") != CLOSING))
    assert rows_of_spark(got) == rows_of_spark(windowed.delayed_followups(spark, small_root))


def test_payments_match_in_time_order_over_several_batches(spark):
    """The payment of 8 s arrives after that of 10 s and still comes first; one without a partner times out."""
    keyed.use_rocksdb_state_store(spark)
    work = new_work_dir(spark, "test-matcher")
    schema = "order_id string, side int, ts bigint, seq bigint"
    for i, row in enumerate([("a", 0, 10_000, 1), ("a", 0, 8_000, 2), ("a", 1, 15_000, 3), ("b", 0, 40_000, 4),
                             ("b", 1, 51_000, 5), (CLOSING, 0, FAR, 6)]):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{work}/in/{i}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/in")
                  .withColumn("et", F.timestamp_millis("ts")))
        got = _run(spark, keyed.keyed_process(
            stream, ["order_id"], ordered.OneToOneMatcher("order_id", 10_000),
            "order_id string, status string, left_seq bigint, right_seq bigint, report_ts bigint",
            event_time="et", delay="5 seconds"), work, "matched")
    assert {tuple(r) for r in got.where(F.col("order_id") != CLOSING).collect()} == {
        ("a", "matched", 2, 3, 15_000), ("a", "right_missing", 1, None, 20_000),
        ("b", "right_missing", 4, None, 50_000), ("b", "left_missing", None, 5, 61_000)}
