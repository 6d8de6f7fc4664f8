"""Time and count windows over epoch-millisecond event times.

Time windows are half-open ``[start, end)``, aligned to the epoch (plus an optional offset) and emit nothing when
empty. All windowed counts are plain ``groupBy`` aggregates, so Spark combines partial counts before the shuffle
and a hot user or URL costs no more than a cold one. Sessions and count windows need an order within each key;
they use the bucketed scans of :mod:`eventlens.operators.scan` so no key is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import window_start
from eventlens.operators.scan import (
    BUCKET, drop_key_columns, quantile_splits, running, split_large_keys, with_bucket, with_halo,
)


def tumbling(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, aggs: Sequence[Column] | None = None,
             offset_ms: int = 0) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start``/``window_end`` in epoch ms.

    Rows without a time are left out. ``aggs`` defaults to ``count(*) AS cnt``.
    """
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("cnt")]
    staged = df.where(F.col(ts).isNotNull()).withColumn("window_start", window_start(ts, size_ms, offset_ms))
    out = staged.groupBy(*keys, "window_start").agg(*aggs)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def hopping(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, slide_ms: int,
            aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate per key over sliding windows of ``size_ms`` starting every ``slide_ms``.

    A row at ``ts`` lies in every window with ``start <= ts < start + size``; each row is expanded to those
    starts (``ceil(size / slide)`` at most) before the grouped aggregate.
    """
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("cnt")]
    t = F.col(ts)
    last = t - F.pmod(t, F.lit(slide_ms))
    first = (F.floor((t - F.lit(size_ms)) / F.lit(slide_ms)) + F.lit(1)) * F.lit(slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms))
    staged = df.where(t.isNotNull()).withColumn("window_start", F.explode(starts))
    out = staged.groupBy(*keys, "window_start").agg(*aggs)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def cumulating(df: DataFrame, keys: Sequence[str], ts: str, step_ms: int, size_ms: int,
               aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate per key over cumulating windows: one start per ``size_ms`` period, ends growing by ``step_ms``.

    A row counts in every window of its period whose end is greater than the row's time.
    """
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("cnt")]
    t = F.col(ts)
    start = window_start(t, size_ms)
    first_end = start + (F.floor((t - start) / F.lit(step_ms)) + F.lit(1)) * F.lit(step_ms)
    staged = (df.where(t.isNotNull())
              .withColumn("window_start", start)
              .withColumn("window_end", F.explode(F.sequence(first_end, start + F.lit(size_ms), F.lit(step_ms)))))
    return staged.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def processing_time_tumbling(df: DataFrame, keys: Sequence[str], clock: str, size: str) -> DataFrame:
    """Count per key in tumbling windows of an arrival clock (a timestamp column), bounds as timestamps."""
    out = df.groupBy(*keys, F.window(clock, size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def sessions(df: DataFrame, keys: Sequence[str], ts: str, tie: str, gap_ms: int,
             buckets: int | None = None) -> DataFrame:
    """Per-key sessions: maximal runs of rows (in ``ts`` order) whose times are at most ``gap_ms`` apart.

    One row per session: keys, ``session_start`` (first time), ``session_end`` (last time plus the gap) and
    ``cnt``. The previous time of each row and the start of its session come from two bucketed running scans,
    then a grouped aggregate closes each session, so a key with many rows is spread over many tasks.
    """
    rows = with_bucket(df.where(F.col(ts).isNotNull()).select(*keys, ts, tie), ts, buckets)
    order = [ts, tie]
    prev = running(rows, keys, order, [("_prev_ts", "max", ts)], inclusive=False, keep_keys=True)
    flagged = prev.withColumn(
        "_start_ts",
        F.when(F.col("_prev_ts").isNull() | (F.col(ts) - F.col("_prev_ts") > F.lit(gap_ms)), F.col(ts)))
    starts = running(flagged, keys, order, [("session_start", "max", "_start_ts")])
    return (starts.groupBy(*keys, "session_start")
            .agg(F.max(ts).alias("_last"), F.count(F.lit(1)).alias("cnt"))
            .select(*keys, "session_start", (F.col("_last") + F.lit(gap_ms)).alias("session_end"), "cnt"))


def count_blocks(df: DataFrame, keys: Sequence[str], order: str, n: int, aggs: Sequence[Column],
                 buckets: int | None = None) -> DataFrame:
    """Cut each key's rows (in ``order``) into consecutive blocks of ``n`` and aggregate every full block.

    Row numbers come from a bucketed running count; blocks are then a plain grouped aggregate. A final partial
    block gives nothing. Adds ``block`` (1-based).
    """
    rows = with_bucket(df, order, buckets)
    numbered = running(rows, keys, [order], [("_rn", "count", F.lit(1))])
    blocks = (numbered.withColumn("block", F.floor((F.col("_rn") - F.lit(1)) / F.lit(n)) + F.lit(1))
              .groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("_n"), *aggs))
    return blocks.where(F.col("_n") == F.lit(n)).drop("_n")


def sliding_count(df: DataFrame, keys: Sequence[str], order: str, size: int, slide: int,
                  aggs: dict[str, Column], buckets: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, aggregate the last ``size`` rows of that key (fewer at the start).

    ``aggs`` maps output names to window aggregates evaluated over the frame (e.g. ``F.max("ts")``,
    ``F.first("url")`` for the oldest row of the frame). Only keys with many rows are cut into buckets; each of their
    pieces gets the ``size - 1`` rows before it as halo rows, so the frame is evaluated inside the piece.
    """
    splits = quantile_splits(df, order, buckets)
    rows = split_large_keys(with_bucket(df, order, splits=splits), keys, len(splits) + 1)
    large = rows.where("_split")
    halo = with_halo(large, keys, [order], before=size - 1).where("_halo")
    near = rows.withColumn("_halo", F.lit(False)).unionByName(halo)
    # The frames and the row numbers share their keys and order, so the rows are shuffled and sorted once for both.
    inner = [c for c in rows.columns if c.startswith(("_k_", "_kn_"))]
    frame = Window.partitionBy(*inner, BUCKET).orderBy(order).rowsBetween(-(size - 1), 0)
    framed = near.withColumns({name: agg.over(frame) for name, agg in aggs.items()})
    numbered = running(framed, keys, [order], [("_rn", "count", F.when(~F.col("_halo"), F.lit(1)))],
                       totals=large.withColumn("_halo", F.lit(False)))
    out = numbered.where(~F.col("_halo") & (F.pmod(F.col("_rn"), F.lit(slide)) == F.lit(0)))
    return drop_key_columns(out).drop("_halo", "_split", BUCKET)


def moving_frame(df: DataFrame, keys: Sequence[str], order: Sequence[str], preceding: int,
                 aggs: dict[str, Column], bucket_on: str, buckets: int | None = None) -> DataFrame:
    """Evaluate ``aggs`` over each row and up to ``preceding`` rows before it in ``order`` within its key."""
    rows = with_bucket(df, bucket_on, buckets)
    halo = with_halo(rows, keys, list(order), before=preceding)
    frame = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(-preceding, 0)
    out = halo
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.over(frame))
    return out.where(~F.col("_halo")).drop("_halo", BUCKET)
