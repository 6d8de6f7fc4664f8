"""Running (per-row) aggregates in arrival order, and per-key lists kept in order.

Every function takes the order column and key columns as arguments and is built on the bucketed scans of
:mod:`eventlens.operators.scan`, so the result is the same under any input partitioning and a hot key is
processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.grouped import map_groups
from eventlens.operators.scan import BUCKET, drop_key_columns, running, with_bucket


def floor_div(total: Column, count: Column) -> Column:
    """Exact integer floor of ``total / count`` for integral columns and a positive ``count``.

    ``total - pmod(total, count)`` is an exact multiple of ``count``, so the decimal division is exact.
    """
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    return ((t - F.pmod(t, c)) / c).cast("bigint")


def running_count(df: DataFrame, keys: Sequence[str], order: str, out: str = "cnt",
                  buckets: int | None = None) -> DataFrame:
    """Number of rows of the same key up to and including each row, in ``order``."""
    staged = with_bucket(df, order, buckets)
    return running(staged, keys, [order], [(out, "count", F.lit(1))]).drop(BUCKET)


def running_best(df: DataFrame, keys: Sequence[str], order: str, best: Column, out: str,
                 buckets: int | None = None) -> DataFrame:
    """The greatest value of the struct ``best`` among the key's rows up to each row (a "max by" scan)."""
    staged = with_bucket(df, order, buckets)
    return running(staged, keys, [order], [(out, "max", best)]).drop(BUCKET)


def count_changes(count: Column) -> Column:
    """What reaching ``count`` changes: ``+I 1`` for a first row, else ``-U c-1`` and ``+U c``, numbered by op_index."""
    change = lambda i, op, n: F.struct(F.lit(i).alias("op_index"), F.lit(op).alias("op"), n.alias("cnt"))
    return F.when(count == 1, F.array(change(0, "+I", count))).otherwise(
        F.array(change(0, "-U", count - 1), change(1, "+U", count)))


def changelog(df: DataFrame, keys: Sequence[str], order: str, buckets: int | None = None) -> DataFrame:
    """A running count as change rows: ``+I 1`` for a key's first row, then ``-U c-1`` and ``+U c`` pairs."""
    counted = running_count(df, keys, order, "_c", buckets)
    return counted.withColumn("_ch", F.explode(count_changes(F.col("_c")))).select("*", "_ch.*").drop("_ch", "_c")


def leader(df: DataFrame, key: str, order: str, newcomer_wins: bool, buckets: int | None = None) -> DataFrame:
    """After each row, the key with the most rows so far and its count.

    On a tie the current leader stays (``newcomer_wins=False``: the earliest row reaching the top count
    names the leader) or the newcomer takes over (the latest row reaching it). Two bucketed scans: per-key
    running counts, then a global running "max by" over (count, order).
    """
    staged = with_bucket(df, order, buckets)
    counted = running(staged, [key], [order], [("_c", "count", F.lit(1))])
    tie = F.col(order) if newcomer_wins else -F.col(order)
    best = F.struct(F.col("_c").alias("c"), tie.alias("t"), F.col(key).alias("k"))
    top = running(counted, [], [order], [("_top", "max", best)])
    return top.select("*", F.col("_top.k").alias("leader"), F.col("_top.c").alias("leader_cnt")) \
        .drop("_top", "_c", BUCKET)


def restarting_count(df: DataFrame, keys: Sequence[str], order: str, clock: Column, idle: Column,
                     out: str = "cnt", buckets: int | None = None) -> DataFrame:
    """Running count per key that starts over when a row comes ``idle`` or more after the key's previous row.

    ``clock`` is the value compared between consecutive rows (e.g. microseconds of an arrival time); a row
    restarts the count when it is the key's first row or ``clock - previous clock >= idle``.
    """
    staged = with_bucket(df.withColumn("_clock", clock), order, buckets)
    prev = running(staged, keys, [order], [
        ("_n_before", "count", F.lit(1)),
        ("_prev", "max", F.struct(F.col(order).alias("o"), F.col("_clock").alias("v"))),
    ], inclusive=False, keep_keys=True)
    flagged = (prev.withColumn("_rn", F.col("_n_before") + 1)
               .withColumn("_restart", F.col("_prev").isNull() | (F.col("_clock") - F.col("_prev.v") >= idle)))
    starts = running(flagged, keys, [order], [("_start_rn", "max", F.when(F.col("_restart"), F.col("_rn")))])
    return drop_key_columns(starts.withColumn(out, F.col("_rn") - F.col("_start_rn") + 1)
                            .drop("_clock", "_n_before", "_prev", "_rn", "_restart", "_start_rn", BUCKET))


def ordered_lists(df: DataFrame, keys: Sequence[str], order: str, item: Column,
                  buckets: int | None = None) -> DataFrame:
    """Per key, the list of ``item`` values in ``order`` (column ``items``) and the row count (``cnt``).

    Lists are first built per (key, bucket) and then concatenated in bucket order, so sorting is spread over
    many tasks; only the final list of a key is assembled in one place, as its size requires.
    """
    staged = with_bucket(df, order, buckets)
    pieces = (staged.groupBy(*keys, BUCKET)
              .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), item.alias("v")))).alias("_p"),
                   F.count(F.lit(1)).alias("_n")))
    lists = (pieces.groupBy(*keys)
             .agg(F.sort_array(F.collect_list(F.struct(F.col(BUCKET).alias("b"), F.col("_p").alias("p"))))
                  .alias("_ps"), F.sum("_n").alias("cnt")))
    items = F.transform(F.flatten(F.transform(F.col("_ps"), lambda s: s["p"])), lambda s: s["v"])
    return lists.select(*keys, items.alias("items"), "cnt")


def joined_trail(df: DataFrame, keys: Sequence[str], order: str, item: Column, sep: str,
                 buckets: int | None = None) -> DataFrame:
    """Per key, the ``item`` values in ``order`` joined by ``sep`` (``trail``) and the row count (``cnt``).

    Pieces are joined per (key, bucket) first, then across buckets in bucket order.
    """
    staged = with_bucket(df, order, buckets)
    pieces = (staged.groupBy(*keys, BUCKET)
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(
                  F.struct(F.col(order).alias("o"), item.alias("v")))), lambda s: s["v"]), sep).alias("_p"),
                   F.count(F.lit(1)).alias("_n")))
    return (pieces.groupBy(*keys)
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(
                F.struct(F.col(BUCKET).alias("b"), F.col("_p").alias("p")))), lambda s: s["p"]), sep).alias("trail"),
                 F.sum("_n").alias("cnt")))


def periodic_reports(df: DataFrame, keys: Sequence[str], ts: str, tie: str, interval_ms: int,
                     buckets: int | None = None) -> DataFrame:
    """Per key, reports ``interval_ms`` after a row that finds no report pending, with the lifetime count.

    In (ts, tie) order the first row schedules a report at ``ts + interval``; the report counts the key's rows
    with ``ts <= report``; the first later row schedules the next one. Each report time depends on the one
    before, but a gap of more than ``interval_ms`` between consecutive rows always starts a fresh report. So
    rows are cut at such gaps (bucketed scans). A run that fits in one interval is one report (a window over
    the run); longer runs are resolved by a pandas function (binary search per report). The key's row count
    before the run is added to the counts.
    """
    staged = with_bucket(df.where(F.col(ts).isNotNull()).select(*keys, ts, tie), ts, buckets)
    order = [ts, tie]
    prev = running(staged, keys, order, [("_prev", "max", ts), ("_before", "count", F.lit(1))], inclusive=False,
                   keep_keys=True)
    new_run = F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") > F.lit(interval_ms))
    runs = running(prev.withColumn("_start", F.when(new_run, F.col(ts))).withColumn(
        "_offset", F.when(new_run, F.col("_before"))), keys, order,
        [("_run", "max", "_start"), ("_run_offset", "max", "_offset")])
    # A run whose rows all lie within one interval of its first row gives exactly one report: its first row
    # emits it. Longer runs (bursts) go to the pandas function. One window over (key, run) gives every row its
    # run's last time and size, so the rows are not read or shuffled again.
    run = Window.partitionBy(*keys, "_run")
    first = Window.partitionBy(*keys, "_run").orderBy(ts, tie)
    marked = (runs.withColumn("_last", F.max(ts).over(run)).withColumn("_n", F.count(F.lit(1)).over(run))
              .withColumn("_pos", F.row_number().over(first)))
    is_single = F.col("_last") <= F.col("_run") + F.lit(interval_ms)
    single = marked.where(is_single & (F.col("_pos") == 1)).select(
        *keys, (F.col("_run") + F.lit(interval_ms)).alias("report_ts"),
        (F.col("_run_offset") + F.col("_n")).alias("cnt"))
    slim = marked.where(~is_single).select(*keys, F.col(ts).alias("_ts"), "_run", "_run_offset")
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, report_ts bigint, cnt bigint"

    def resolve(cols: dict) -> list[tuple]:
        times = cols["_ts"]
        offset = int(cols["_run_offset"][0])
        key = tuple(cols[k][0] for k in keys)
        out = []
        i = 0
        while i < len(times):
            report = int(times[i]) + interval_ms
            j = int(times.searchsorted(report, side="right"))
            out.append((*key, report, offset + j))
            i = j
        return out

    return single.unionByName(map_groups(slim, [*keys, "_run"], ["_ts"], resolve, schema, arrays=True,
                                         partitioned=True))
