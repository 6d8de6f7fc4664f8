"""Joins on event time: window joins, interval joins, "followed within" semi-joins and one-to-one payment
reconciliation.

An interval condition on its own would make Spark compare every pair of rows with the same key (or fall back
to a nested-loop join). Here both sides get a time bucket as wide as the interval; the probe side is expanded
to the few buckets its interval can reach, so the join stays an equi-join on (key, bucket) followed by an exact
filter. Spark's adaptive execution splits skewed (key, bucket) partitions at run time.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import window_start
from eventlens.operators.grouped import map_groups
from eventlens.operators.scan import running, with_bucket


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """Inner join of rows with equal key in the same tumbling window; adds ``window_start``.

    The two inputs must not share column names; rows with a null key or a null time are left out.
    """
    l = left.where(F.col(left_key).isNotNull() & F.col(left_ts).isNotNull()).withColumn(
        "window_start", window_start(left_ts, size_ms))
    r = right.where(F.col(right_key).isNotNull() & F.col(right_ts).isNotNull()).withColumn(
        "_rws", window_start(right_ts, size_ms))
    return l.join(r, (l[left_key] == r[right_key]) & (l["window_start"] == r["_rws"])).drop("_rws")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
                  lower_ms: int, upper_ms: int, how: str = "inner") -> DataFrame:
    """Join rows with equal key where ``left_ts + lower <= right_ts <= left_ts + upper`` (both ends inclusive).

    Both sides are bucketed by time (bucket width = interval width, at least 1 ms). Each right row is copied to the
    one or two left buckets that can reach it, so put the larger table left. Then the sides are joined on (key,
    bucket) and filtered exactly. ``how`` may be ``inner`` or ``left_semi``.
    """
    width = max(1, upper_ms - lower_ms)
    l = left.where(F.col(left_key).isNotNull() & F.col(left_ts).isNotNull())
    r = right.where(F.col(right_key).isNotNull() & F.col(right_ts).isNotNull())
    if how not in ("inner", "left_semi"):
        raise ValueError(f"unsupported interval join type {how!r}")
    l = l.withColumn("_b", F.floor(F.col(left_ts) / F.lit(width)))
    lo = F.floor((F.col(right_ts) - F.lit(upper_ms)) / F.lit(width))
    hi = F.floor((F.col(right_ts) - F.lit(lower_ms)) / F.lit(width))
    r = r.withColumn("_b", F.explode(F.sequence(lo, hi)))
    cond = ((l[left_key] == r[right_key]) & (l["_b"] == r["_b"])
            & r[right_ts].between(l[left_ts] + F.lit(lower_ms), l[left_ts] + F.lit(upper_ms)))
    joined = l.join(r, cond, how)
    return joined.drop("_b") if how != "inner" else joined.drop(l["_b"]).drop(r["_b"])


def reconcile(left: DataFrame, right: DataFrame, key: str, ts: str, seq: str, wait_ms: int,
              buckets: int | None = None) -> DataFrame:
    """Match events of two sides one-to-one per key, each side waiting ``wait_ms`` for the other.

    Per key, both sides' events are taken in (ts, left side first, seq) order. For each event, opposite-side
    events older than ``ts - wait`` leave their queue unmatched; then the event matches the oldest waiting
    opposite event, or waits itself. Result: one row per match (``matched``) and per unmatched event
    (``right_missing`` / ``left_missing``) with ``left_seq``, ``right_seq`` and ``report_ts`` (the later time of
    a match, else the event's time plus the wait).

    No event can be matched after a gap of more than ``wait_ms`` in a key's event times, so keys are cut into
    runs at such gaps with bucketed scans, and each run is resolved by a small pandas state machine
    (:func:`eventlens.operators.grouped.map_groups`); a hot key is spread over its runs.
    """
    both = (left.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.col(seq).alias("_seq"),
                        F.lit(0).alias("_side"))
            .unionByName(right.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.col(seq).alias("_seq"),
                                      F.lit(1).alias("_side"))))
    order = ["_ts", "_side", "_seq"]
    staged = with_bucket(both, "_ts", buckets)
    prev = running(staged, ["_key"], order, [("_prev", "max", "_ts")], inclusive=False, keep_keys=True)
    runs = running(prev.withColumn("_start", F.when(F.col("_prev").isNull()
                                                    | (F.col("_ts") - F.col("_prev") > F.lit(wait_ms)), F.col("_ts"))),
                   ["_key"], order, [("_run", "max", "_start")])
    slim = runs.select("_key", "_run", "_ts", "_side", "_seq")
    schema = "_key string, status string, left_seq bigint, right_seq bigint, report_ts bigint"

    def resolve(cols: dict) -> list[tuple]:
        k = cols["_key"][0]
        queues: tuple[deque, deque] = (deque(), deque())
        out = []

        def unmatched(side: int, t: int, s: int) -> None:
            if side == 0:
                out.append((k, "right_missing", s, None, t + wait_ms))
            else:
                out.append((k, "left_missing", None, s, t + wait_ms))

        for t, side, s in zip(cols["_ts"].tolist(), cols["_side"].tolist(), cols["_seq"].tolist()):
            other = queues[1 - side]
            while other and other[0][0] + wait_ms < t:
                ot, os_ = other.popleft()
                unmatched(1 - side, ot, os_)
            if other:
                ot, os_ = other.popleft()
                ls, rs = (s, os_) if side == 0 else (os_, s)
                out.append((k, "matched", ls, rs, max(t, ot)))
            else:
                queues[side].append((t, s))
        for side in (0, 1):
            for t, s in queues[side]:
                unmatched(side, t, s)
        return out

    result = map_groups(slim, ["_key", "_run"], order, resolve, schema, arrays=True)
    return result.withColumnRenamed("_key", key)
