"""Windowed aggregates, top-N and time joins on streams (Structured Streaming, append mode).

Event times are epoch milliseconds turned into an event-time column with a watermark; a window's result is
emitted once the watermark passes its end, and rows behind the watermark are dropped by Spark. Once every
window has closed, the emitted rows equal the batch jobs' results for the rows that were not dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import window_start


def with_event_time(stream: DataFrame, ts: str, delay: str, column: str = "et") -> DataFrame:
    """Add ``column`` (event time from epoch ms ``ts``) and a watermark ``delay`` behind the latest time."""
    return stream.where(F.col(ts).isNotNull()).withColumn(column, F.timestamp_millis(ts)).withWatermark(column, delay)


def window_counts(stream: DataFrame, keys: Sequence[str], ts: str, size_ms: int, delay: str = "0 seconds",
                  slide_ms: int | None = None) -> DataFrame:
    """Rows per key and tumbling (or sliding, with ``slide_ms``) window; bounds in epoch ms."""
    timed = with_event_time(stream, ts, delay)
    w = F.window("et", f"{size_ms} milliseconds", f"{slide_ms or size_ms} milliseconds")
    counts = timed.groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.unix_millis(F.col("w.start")).alias("window_start"),
                         F.unix_millis(F.col("w.end")).alias("window_end"), "cnt")


def session_counts(stream: DataFrame, keys: Sequence[str], ts: str, gap_ms: int, delay: str = "0 seconds"
                   ) -> DataFrame:
    """Rows per key and session (a session ends one gap after its last row); bounds in epoch ms."""
    timed = with_event_time(stream, ts, delay)
    counts = timed.groupBy(*keys, F.session_window("et", f"{gap_ms} milliseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.unix_millis(F.col("s.start")).alias("session_start"),
                         F.unix_millis(F.col("s.end")).alias("session_end"), "cnt")


def top_n_per_window(stream: DataFrame, item: str, ts: str, size_ms: int, n: int, delay: str = "0 seconds",
                     salt: int = 32) -> DataFrame:
    """The ``n`` most frequent non-null ``item`` values per tumbling window (ties: item ascending).

    Counts per (window, item) first. A window with very many distinct items must not be ranked in one group,
    so the counts are split by a hash of the item into ``salt`` groups, each keeps its own top ``n``, and a
    last aggregation per window keeps the top ``n`` of those short lists (every overall top item is in the top
    of its own group, so this is exact). All aggregations are emitted when the watermark passes the window.
    """
    timed = with_event_time(stream.where(F.col(item).isNotNull()), ts, delay)
    counts = timed.groupBy(F.window("et", f"{size_ms} milliseconds").alias("w"), item).agg(
        F.count(F.lit(1)).alias("cnt"))
    pair = F.struct((-F.col("cnt")).alias("neg"), F.col(item).alias("item"))

    def top(c):
        return F.slice(F.array_sort(c), 1, n)

    partial = (counts.withColumn("_salt", F.pmod(F.xxhash64(item), F.lit(salt)))
               .groupBy("w", "_salt").agg(top(F.collect_list(pair)).alias("top")))
    ranked = partial.groupBy("w").agg(top(F.flatten(F.collect_list("top"))).alias("top"))
    return ranked.select(F.unix_millis(F.col("w.start")).alias("window_start"),
                         F.unix_millis(F.col("w.end")).alias("window_end"),
                         F.posexplode("top").alias("pos", "e")).select(
        "window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.item").alias(item),
        (-F.col("e.neg")).alias("cnt"))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int, delay: str = "0 seconds") -> DataFrame:
    """Stream-stream join of rows with equal key and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both sides carry watermarks, so Spark can drop buffered rows that no later row can match.
    """
    l = with_event_time(left.where(F.col(left_key).isNotNull()), left_ts, delay, "_let")
    r = with_event_time(right.where(F.col(right_key).isNotNull()), right_ts, delay, "_ret")
    cond = ((l[left_key] == r[right_key])
            & (r["_ret"] >= l["_let"] + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
            & (r["_ret"] <= l["_let"] + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")))
    return l.join(r, cond).drop("_let", "_ret")


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
                size_ms: int, delay: str = "0 seconds") -> DataFrame:
    """Stream-stream join of rows with equal key in the same tumbling window; adds ``window_start``."""
    l = with_event_time(left.where(F.col(left_key).isNotNull()), left_ts, delay, "_let")
    r = with_event_time(right.where(F.col(right_key).isNotNull()), right_ts, delay, "_ret")
    l = l.withColumn("_lw", F.window("_let", f"{size_ms} milliseconds"))
    r = r.withColumn("_rw", F.window("_ret", f"{size_ms} milliseconds"))
    joined = l.join(r, (l[left_key] == r[right_key]) & (l["_lw"] == r["_rw"]))
    return joined.withColumn("window_start", F.unix_millis(F.col("_lw.start"))).drop("_let", "_ret", "_lw", "_rw")


def views_and_visitors(visits: DataFrame, size_ms: int) -> DataFrame:
    """Views, distinct users (null is one) and views per user of each window, from ``cnt`` per
    ``window_start`` and user. Kept without a watermark, such counts stay exact however late a row comes."""
    totals = visits.groupBy("window_start").agg(F.sum("cnt").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return totals.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), "pv", "uv",
                         (F.col("pv") / F.col("uv")).cast("double").alias("avg_pv"))


def cumulated(slices: DataFrame, keys: Sequence[str], step_ms: int, size_ms: int) -> DataFrame:
    """Counts per key in windows that share a start and grow by ``step_ms`` up to ``size_ms``.

    ``slices`` has ``cnt`` per key and ``window_start``, the start of a slice of ``step_ms``: each row was counted once, and
    every window that contains the slice adds it up.
    """
    start = window_start("window_start", size_ms)
    ends = F.sequence(F.col("window_start") + step_ms, start + size_ms, F.lit(step_ms))
    return (slices.select(*keys, start.alias("_s"), F.explode(ends).alias("window_end"), "cnt")
            .groupBy(*keys, F.col("_s").alias("window_start"), "window_end").agg(F.sum("cnt").alias("cnt")))
