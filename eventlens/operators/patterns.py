"""Event patterns per key in event-time order: strict sequences, repeated conditions, timed-out partial runs,
and "followed by" pairs with timeouts.

Rows are ordered per key by (time, tie-breaker). Adjacent-row patterns look at the next few rows of the key,
which :func:`eventlens.operators.scan.with_halo` supplies across bucket borders, so a key with a third of all rows
is still matched by many tasks. "Followed by" looks for the first matching row after each start however far
away; that is a suffix minimum, computed with the bucketed running scan on the reversed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import BUCKET, running, with_bucket, with_halo


def _next_rows(df: DataFrame, keys: Sequence[str], ts: str, tie: str, ahead: int, fields: Sequence[str],
               buckets: int | None) -> DataFrame:
    """Add ``_n1`` .. ``_n{ahead}``: structs of ``fields`` of the following rows of the same key."""
    staged = with_bucket(df, ts, buckets)
    halo = with_halo(staged, keys, [ts, tie], after=ahead)
    order = Window.partitionBy(*keys, BUCKET).orderBy(ts, tie)
    rec = F.struct(*[F.col(f) for f in fields])
    for i in range(1, ahead + 1):
        halo = halo.withColumn(f"_n{i}", F.lead(rec, i).over(order))
    return halo.where(~F.col("_halo")).drop("_halo", BUCKET)


def repeated_matches(df: DataFrame, keys: Sequence[str], ts: str, tie: str, condition: Column, n: int,
                     within_ms: int, buckets: int | None = None) -> DataFrame:
    """Matches of ``n`` adjacent rows (per key, in (ts, tie) order) that all satisfy ``condition`` with
    ``last.ts - first.ts < within_ms``. Matches may overlap: every row can start one.

    Adds ``_rows``: the array of the ``n`` matched rows (all input columns) in order; keeps start rows only.
    """
    cols = df.columns
    staged = df.withColumn("_ok", condition)
    nexts = _next_rows(staged, keys, ts, tie, n - 1, [*cols, "_ok"], buckets)
    this = F.struct(*[F.col(c) for c in cols], F.col("_ok"))
    rows = [this] + [F.col(f"_n{i}") for i in range(1, n)]
    ok = F.lit(True)
    for r in rows:
        ok = ok & F.coalesce(r["_ok"], F.lit(False))
    ok = ok & (rows[-1][ts] - F.col(ts) < F.lit(within_ms))
    out = nexts.where(ok).withColumn("_rows", F.array(*rows))
    return out.drop(*[f"_n{i}" for i in range(1, n)], "_ok")


def timed_out_runs(df: DataFrame, keys: Sequence[str], ts: str, tie: str, condition: Column, n: int,
                   within_ms: int, buckets: int | None = None) -> DataFrame:
    """Partial runs that time out: from each row ``s`` satisfying ``condition``, the longest run of adjacent
    satisfying rows (at most ``n``) with times before ``s.ts + within``. A run shorter than ``n`` times out when
    the row after it is absent or at or past the deadline; a row inside the deadline breaks it silently.

    Adds ``n_rows`` (run length), ``last_ts`` and ``timeout_ts``; keeps only timed-out start rows.
    """
    staged = df.withColumn("_ok", condition)
    nexts = _next_rows(staged, keys, ts, tie, n, [ts, "_ok"], buckets)
    deadline = F.col(ts) + F.lit(within_ms)

    def in_run(i: int) -> Column:
        r = F.col(f"_n{i}")
        return F.coalesce(r["_ok"] & (r[ts] < deadline), F.lit(False))

    length = F.lit(1)
    last = F.col(ts)
    alive = F.lit(True)
    for i in range(1, n):
        alive = alive & in_run(i)
        length = length + F.when(alive, 1).otherwise(0)
        last = F.when(alive, F.col(f"_n{i}")[ts]).otherwise(last)
    staged2 = nexts.where(F.col("_ok")).withColumn("n_rows", length).withColumn("last_ts", last)
    # The row right after the run is the n_rows-th following row.
    after = F.lit(None).cast("bigint")
    for i in range(n, 0, -1):
        after = F.when(F.col("n_rows") == F.lit(i), F.col(f"_n{i}")[ts]).otherwise(after)
    timed_out = (F.col("n_rows") < F.lit(n)) & (after.isNull() | (after >= deadline))
    out = staged2.where(timed_out).withColumn("timeout_ts", deadline)
    return out.drop(*[f"_n{i}" for i in range(1, n + 1)], "_ok")


def followed_by(df: DataFrame, keys: Sequence[str], ts: str, tie: str, is_start: Column, is_end: Column,
                within_ms: int, buckets: int | None = None) -> DataFrame:
    """Pair every start row with the first end row after it (per key, in (ts, tie) order), if any.

    Adds ``_next`` (struct of the first later end row: ``ts``, ``tie`` and all columns, or null) and
    ``matched`` (``_next.ts - ts < within_ms``); keeps start rows only. Rows that are neither are skipped.
    """
    cols = df.columns
    staged = (df.withColumn("_start", is_start).withColumn("_end", is_end)
              .where(F.col("_start") | F.col("_end"))
              .withColumn("_rts", -F.col(ts)).withColumn("_rtie", -F.col(tie)))
    rec = F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"), *[F.col(c).alias(f"c_{c}") for c in cols])
    scan = running(with_bucket(staged, "_rts", buckets), keys, ["_rts", "_rtie"],
                   [("_next", "min", F.when(F.col("_end"), rec))], inclusive=False)
    out = scan.where(F.col("_start")).withColumn(
        "matched", F.coalesce(F.col("_next.t") - F.col(ts) < F.lit(within_ms), F.lit(False)))
    return out.drop("_start", "_end", "_rts", "_rtie", BUCKET)
