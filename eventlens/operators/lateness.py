"""Watermarks and late data on recorded streams.

The watermark a row meets is derived from the greatest event time among the rows that arrived before it
(``M``), over all keys. In batch this is a prefix maximum in arrival order, which Spark would evaluate in a
single task as an unpartitioned window; :func:`eventlens.operators.scan.prefix_before` spreads it over buckets
instead. The watermark advances after every row, so results are reproducible.

Window status for a row in window ``[start, end)`` with delay ``d`` and allowed lateness ``L``:

* on time: ``M`` is null or ``M - d < end``
* late but counted: ``end <= M - d < end + L``
* too late: ``M - d >= end + L`` (never counted; set aside)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import window_end
from eventlens.operators.scan import BUCKET, running, with_bucket

ON_TIME = "on_time"
LATE_COUNTED = "late_counted"
TOO_LATE = "too_late"


def with_max_before(df: DataFrame, order: str, ts: str, out: str = "max_before",
                    buckets: int | None = None, keep_bucket: bool = False) -> DataFrame:
    """Add ``out``: the greatest non-null ``ts`` among rows strictly before each row in ``order``.

    With ``keep_bucket`` the order bucket column stays, so later scans in the same order can reuse it.
    """
    staged = with_bucket(df, order, buckets)
    res = running(staged, [], [order], [(out, "max", ts)], inclusive=False)
    return res if keep_bucket else res.drop(BUCKET)


def bounded_watermark(max_before: str | Column, delay_ms: int, strict: bool = True) -> Column:
    """Watermark for bounded disorder ``delay_ms``: ``M - d - 1`` (``strict``) or ``M - d``."""
    m = F.col(max_before) if isinstance(max_before, str) else max_before
    return m - F.lit(delay_ms + (1 if strict else 0))


def window_status(df: DataFrame, ts: str, max_before: str, size_ms: int, delay_ms: int, lateness_ms: int,
                  out: str = "status") -> DataFrame:
    """Classify each row against its tumbling window: on time, late but counted, or too late."""
    end = window_end(ts, size_ms)
    wm = F.col(max_before) - F.lit(delay_ms)
    status = (F.when(F.col(max_before).isNull() | (wm < end), F.lit(ON_TIME))
              .when(wm < end + F.lit(lateness_ms), F.lit(LATE_COUNTED))
              .otherwise(F.lit(TOO_LATE)))
    return df.withColumn(out, status)


def union_watermark(sources: dict[str, DataFrame], order: str, ts: str, delay_ms: int,
                    buckets: int | None = None) -> DataFrame:
    """The watermark after merging several inputs: the least of the per-input watermarks.

    Rows of all inputs are read in ``order`` (ties in the order the inputs are given). Each input's watermark
    is its greatest earlier ``ts`` minus ``delay_ms + 1``; the merged one is null until every input has had
    a row. Adds ``source`` and ``watermark``.
    """
    names = list(sources)
    parts = [df.select(F.lit(n).alias("source"), F.lit(i).alias("_rank"), F.col(order), F.col(ts))
             for i, (n, df) in enumerate(sources.items())]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    staged = with_bucket(merged, order, buckets)
    aggs = [(f"_m{i}", "max", F.when(F.col("source") == F.lit(n), F.col(ts))) for i, n in enumerate(names)]
    scanned = running(staged, [], [order, "_rank"], aggs, inclusive=False)
    marks = [F.col(f"_m{i}") - F.lit(delay_ms + 1) for i in range(len(names))]
    any_missing = F.lit(False)
    for i in range(len(names)):
        any_missing = any_missing | F.col(f"_m{i}").isNull()
    wm = F.when(any_missing, F.lit(None).cast("bigint")).otherwise(F.least(*marks) if len(marks) > 1 else marks[0])
    return scanned.withColumn("watermark", wm).drop(*[f"_m{i}" for i in range(len(names))], "_rank", BUCKET)


def late_firings(rows: DataFrame, keys: list[str], window_col: str, order: str, status: str,
                 size_ms: int, buckets: int | None = None) -> DataFrame:
    """Every result a late-tolerant window emits: its on-time count (``fire_no`` 0, when it has on-time rows),
    then one updated count per late row in arrival order (``fire_no`` 1, 2, ...).

    Late rows are numbered per (keys, window) with a bucketed running count (reusing an order bucket column
    of ``rows`` when present); on-time counts are a grouped aggregate joined back. Too-late rows are ignored.
    """
    group = [*keys, window_col]
    on_time = (rows.where(F.col(status) == F.lit(ON_TIME)).groupBy(*group)
               .agg(F.count(F.lit(1)).alias("_on_time")))
    late = rows.where(F.col(status) == F.lit(LATE_COUNTED))
    staged = late if BUCKET in late.columns else with_bucket(late, order, buckets)
    numbered = running(staged, group, [order], [("fire_no", "count", F.lit(1))])
    late_f = (numbered.join(on_time, [numbered[c].eqNullSafe(on_time[c]) for c in group], "left")
              .select(*[numbered[c] for c in group], numbered["fire_no"],
                      (F.coalesce(on_time["_on_time"], F.lit(0)) + numbered["fire_no"]).alias("cnt")))
    first = on_time.select(*group, F.lit(0).cast("bigint").alias("fire_no"), F.col("_on_time").alias("cnt"))
    late_f = late_f.drop(BUCKET) if BUCKET in late_f.columns else late_f
    out = first.unionByName(late_f)
    return out.withColumn("window_end", F.col(window_col) + F.lit(size_ms))
