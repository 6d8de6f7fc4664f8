"""Scans over a stream in arrival order, carried on from micro-batch to micro-batch.

A micro-batch is an ordinary table, so the bucketed scans of :mod:`eventlens.operators.scan` run over it as they do over
a whole table, and a hot key is split over tasks. What a scan needs to know about earlier batches (a user's count, the
leader, the greatest time so far) is kept as files beside the output and enters the next scan as rows that come first.
Files are named by batch, and a batch reads only what earlier ones left. A batch that is run again after a failure
therefore replaces its own files with the same rows. Batches have to arrive in order; rows inside one may have any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import window_start
from eventlens.operators import lateness as late
from eventlens.operators.running import count_changes, joined_trail
from eventlens.operators.scan import BUCKET, running, with_bucket
from eventlens.streaming.jobs import _trigger


class KeptValues:
    """The latest values per key, as of before a given batch.

    Every batch adds the keys that it changed. After each ``every`` batches all keys are written together, so that
    reading never takes more than one full table and ``every`` small ones. ``schema`` lists the keys, then the values.
    """

    def __init__(self, folder: str, keys: Sequence[str], schema: str, every: int = 16) -> None:
        self.folder, self.keys, self.schema, self.every = folder, list(keys), schema, every

    def _latest(self, spark: SparkSession, first: int, end: int) -> DataFrame:
        paths = [f"{self.folder}/all-{first}"] if first else []
        paths += [f"{self.folder}/changed-{i}" for i in range(first, end)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, _batch long").parquet(*paths)
        values = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
        return latest.where(F.col("_v").isNotNull()).select(*self.keys, "_v.*")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._latest(spark, batch_id - batch_id % self.every, batch_id)

    def of_rows(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The values from before the batch for the keys that occur in ``rows``; null is a key like any other."""
        present = rows.select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
        return self.before(rows.sparkSession, batch_id).join(present, reduce(and_, same), "left_semi")

    def add(self, changed: DataFrame, batch_id: int, live: Column | None = None) -> None:
        """Keep the batch's new values, one row per key. Keys that are not ``live`` leave with the next full table."""
        def write(rows: DataFrame, name: str) -> None:
            rows.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.folder}/{name}")

        write(changed, f"changed-{batch_id}")
        end = batch_id + 1
        if end % self.every == 0:
            latest = self._latest(changed.sparkSession, end - self.every, end)
            write(latest if live is None else latest.where(live), f"all-{end}")


@contextmanager
def _held(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once for everything that reads it inside the block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None
           ) -> StreamingQuery:
    def cached(batch: DataFrame, batch_id: int) -> None:
        with _held(batch):
            each(batch, batch_id)

    return _trigger(stream.writeStream.foreachBatch(cached).option("checkpointLocation", checkpoint), trigger).start()


def _write(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


EARLIER = -1  # the bucket of what earlier batches left


def _pieces(rows: DataFrame, counts: KeptValues, key: str, order: str, batch_id: int) -> DataFrame:
    """Rows (``_n``) and last place (``last``) per key and bucket of the batch, and each key's count from before it."""
    ones = rows.select(key, BUCKET, F.lit(1).cast("long").alias("_n"), F.col(order).alias("last"))
    stored = counts.of_rows(rows, batch_id).select(key, F.lit(EARLIER), "cnt", "last")
    return ones.union(stored).groupBy(key, BUCKET).agg(F.sum("_n").alias("_n"), F.max("last").alias("last"))


def _count_on(rows: DataFrame, pieces: DataFrame, counts: KeptValues, key: str, order: str, batch_id: int) -> DataFrame:
    """The batch's rows with ``cnt``, the number of the key's rows so far in all batches; keeps the new counts."""
    counts.add(pieces.groupBy(key).agg(F.sum("_n").alias("cnt"), F.max("last").alias("last")), batch_id)
    ones = rows.select(key, order, BUCKET, F.lit(1).cast("long").alias("_n"))
    return running(ones, [key], [order], [("cnt", "sum", "_n")], totals=pieces)


def start_count_changelog(stream: DataFrame, key: str, order: str, output: str, checkpoint: str,
                          trigger: str | None = None, every: int = 16) -> StreamingQuery:
    """Publish the running count per ``key`` as change rows, none skipped or merged, in ``output/changes/batch=<id>``."""
    counts = KeptValues(f"{output}/counts", [key], f"`{key}` string, cnt long, last long", every)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = with_bucket(batch, order)
        with _held(_pieces(rows, counts, key, order, batch_id)) as pieces:
            counted = _count_on(rows, pieces, counts, key, order, batch_id)
            changes = counted.select(order, key, F.explode(count_changes(F.col("cnt"))).alias("_c")).select(
                order, "_c.op_index", "_c.op", key, "_c.cnt")
            _write(changes, f"{output}/changes", batch_id)

    return _start(stream.select(key, order), each, checkpoint, trigger)


def start_leader(stream: DataFrame, key: str, order: str, output: str, checkpoint: str, trigger: str | None = None,
                 every: int = 16) -> StreamingQuery:
    """After each row, the key with the most rows so far and its count, in ``output/leaders/batch=<id>``.

    On a tie the leader stays: the greatest count wins, then the row that reached it first.
    """
    counts = KeptValues(f"{output}/counts", [key], f"`{key}` string, cnt long, last long", every)
    leaders = KeptValues(f"{output}/leader", [], "leader_cnt long, since long, leader string", every)

    def best(cnt: str, at: str, name: str) -> Column:
        return F.struct(F.col(cnt).alias("c"), (-F.col(at)).alias("t"), F.col(name).alias("k")).alias("_b")

    def leader(top: str) -> list[Column]:
        return [F.col(f"{top}.k").alias("leader"), F.col(f"{top}.c").alias("leader_cnt"), (-F.col(f"{top}.t")).alias("since")]

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = with_bucket(batch, order)
        with _held(_pieces(rows, counts, key, order, batch_id)) as pieces:
            counted = _count_on(rows, pieces, counts, key, order, batch_id).select(order, BUCKET, best("cnt", order, key))
            # A key's count is greatest at its last row, so the last rows of the pieces hold the best of every bucket.
            so_far = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)
            ends = pieces.withColumn("cnt", F.sum("_n").over(so_far)).select(BUCKET, best("cnt", "last", key))
            stored = leaders.before(batch.sparkSession, batch_id)
            ends = ends.union(stored.select(F.lit(EARLIER), best("leader_cnt", "since", "leader")))
            top = running(counted, [], [order], [("_top", "max", "_b")], totals=ends)
            _write(top.select(order, *leader("_top")), f"{output}/leaders", batch_id)
            last = ends.agg(F.max("_b").alias("_l")).where("_l IS NOT NULL")
            leaders.add(last.select(*leader("_l")), batch_id)

    return _start(stream.select(key, order), each, checkpoint, trigger)


def start_late_aware_counts(stream: DataFrame, key: str, ts: str, order: str, size_ms: int, delay_ms: int, lateness_ms: int,
                            output: str, checkpoint: str, trigger: str | None = None, every: int = 16) -> StreamingQuery:
    """Counts per ``key`` and tumbling window that late rows correct, in ``output/counts/batch=<id>``.

    Each batch publishes the windows that it changed. The watermark follows the greatest time among all earlier
    arrivals, whatever batch they came in. Rows that come more than ``lateness_ms`` after it passed their window's end go
    unchanged to ``output/late/batch=<id>``. Rows without a time are left out.
    """
    greatest = KeptValues(f"{output}/greatest", [], "greatest long", every)
    open_counts = KeptValues(f"{output}/open", [key, "window_start"], f"`{key}` string, window_start long, cnt long", every)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(ts).isNotNull())
        # The greatest time so far enters as a row without a place, which comes before all others.
        seen = greatest.before(spark, batch_id).first()
        first = spark.range(0, 1, 1, 1).select(F.lit(seen and seen[0]).cast("long").alias(ts), F.lit(None).cast("long").alias(order))
        known = late.with_max_before(rows.withColumn("_new", F.lit(True)).unionByName(first, allowMissingColumns=True),
                                     order, ts, "_m").where("_new")
        judged = late.window_status(known, ts, "_m", size_ms, delay_ms, lateness_ms)
        _write(judged.where(F.col("status") == late.TOO_LATE).select(*batch.columns), f"{output}/late", batch_id)
        # All rows less those set aside: so the rows are put in order and judged only once.
        set_aside = spark.read.schema(batch.schema).parquet(f"{output}/late/batch={batch_id}")
        one = F.lit(1).cast("long")
        signed = rows.select(key, ts, one.alias("_n")).union(set_aside.select(key, ts, -one))
        new = signed.groupBy(key, window_start(ts, size_ms).alias("window_start")).agg(F.sum("_n").alias("cnt")).where("cnt > 0")
        stored = open_counts.of_rows(new, batch_id)
        if seen:  # Windows that closed for good before this batch are not even read.
            stored = stored.where(F.col("window_start") > seen[0] - delay_ms - lateness_ms - size_ms)
        _write(new.unionByName(stored).groupBy(key, "window_start").agg(F.sum("cnt").alias("cnt")), f"{output}/counts", batch_id)
        top = rows.select(ts).union(first.select(ts)).agg(F.max(ts).alias("greatest"))
        greatest.add(top.where("greatest IS NOT NULL"), batch_id)
        # A window that no later row can change need not be kept.
        limit = greatest.before(spark, batch_id + 1).first() if (batch_id + 1) % every == 0 else None
        live = F.col("window_start") + size_ms + lateness_ms > limit[0] - delay_ms if limit else None
        changed = spark.read.parquet(f"{output}/counts/batch={batch_id}")
        open_counts.add(changed.select(key, "window_start", "cnt"), batch_id, live)

    return _start(stream, each, checkpoint, trigger)


def start_trails(stream: DataFrame, key: str, order: str, item: Column, last: str, output: str, checkpoint: str,
                 sep: str = " - ", trigger: str | None = None) -> StreamingQuery:
    """Continue every key's trail of items: each batch publishes the pieces it adds, in ``output/batch=<id>``.

    Earlier pieces are never written again, so a busy key costs no more than its new rows; ``read_trails`` joins them.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        pieces = joined_trail(batch, [key], order, item, sep)
        latest = batch.groupBy(F.col(key).alias("_k")).agg(F.max(F.struct(order, last))[last].alias(last))
        _write(pieces.join(latest, F.col(key).eqNullSafe(F.col("_k"))).drop("_k"), output, batch_id)

    return _start(stream, each, checkpoint, trigger)


def read_trails(spark: SparkSession, output: str, key: str, last: str, sep: str = " - ") -> DataFrame:
    """Every key's trail as it stands: key, trail, the ``last`` value of its last row, and its number of rows."""
    pieces = spark.read.parquet(output)
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("batch", "trail"))), lambda p: p["trail"])
    return pieces.groupBy(key).agg(F.array_join(in_order, sep).alias("trail"), F.max(F.struct("batch", last))[last].alias(last),
                                   F.sum("cnt").alias("cnt"))
