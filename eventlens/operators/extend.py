"""Extension points for user code: incremental aggregates, ordered folds, table functions, window functions,
per-task mapping and keyed processes with state and timers.

Built-in operators never go through these; they exist for logic that has no native expression. Each keeps the
work distributed: aggregates are combined map-side before the shuffle, folds are evaluated piecewise and merged
in order, and window functions see one (key, window) group at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import window_start
from eventlens.operators.grouped import map_groups
from eventlens.operators.scan import BUCKET, with_bucket

#: After so many rows a task passes its accumulators on and begins anew, so that they never outgrow its memory.
FOLD_ROWS = 100_000


class IncrementalAggregate(Protocol):
    """A user aggregate: ``create() -> acc``, ``add(acc, row) -> acc``, ``merge(a, b) -> acc``,
    ``result(acc) -> dict`` (the output columns, in the order of the result schema)."""

    def create(self) -> Any: ...

    def add(self, acc: Any, row: dict) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> dict: ...


def windowed_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, agg: IncrementalAggregate,
                       columns: Sequence[str], result_schema: str) -> DataFrame:
    """Apply a user aggregate per key and tumbling window.

    Like Spark's own aggregates it runs in two phases: every task folds stretches of its rows into one accumulator per
    (key, window) with ``create``/``add`` (``mapInPandas``), the accumulators are shuffled by (key, window),
    and ``merge``/``result`` finish each group (:func:`eventlens.operators.grouped.map_groups`). A hot key sends
    one accumulator per stretch, not its rows.
    ``result_schema`` lists the columns ``result`` returns; keys, ``window_start`` and ``window_end`` are added.
    """
    return merge_accumulators(accumulators(df, keys, ts, size_ms, agg, columns), keys, size_ms, agg, result_schema)


def accumulators(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, agg: IncrementalAggregate,
                 columns: Sequence[str]) -> DataFrame:
    """The first phase: keys, ``window_start`` and the pickled accumulator ``_acc`` of each stretch of a task's rows."""
    staged = df.where(F.col(ts).isNotNull()).withColumn("window_start", window_start(ts, size_ms))
    group = [*keys, "window_start"]
    slim = staged.select(*group, *[c for c in columns if c not in group])
    key_fields = [slim.schema[c] for c in group]
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType())])

    def frame(accs: dict[tuple, Any]) -> pd.DataFrame:
        out = {c: list(v) for c, v in zip(group, zip(*accs))}
        out["_acc"] = [pickle.dumps(a) for a in accs.values()]
        return pd.DataFrame(out)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        folded = 0
        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in group)
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), row)
            folded += len(pdf)
            if folded >= FOLD_ROWS:
                yield frame(accs)
                accs, folded = {}, 0
        if accs:
            yield frame(accs)

    return slim.mapInPandas(partials, partial_schema)


def merge_accumulators(parts: DataFrame, keys: Sequence[str], size_ms: int, agg: IncrementalAggregate,
                       result_schema: str) -> DataFrame:
    """The second phase: one result per key and window from all of its accumulators."""
    group = [*keys, "window_start"]

    def finish(cols: dict) -> list[tuple]:
        blobs = cols["_acc"]
        acc = pickle.loads(blobs[0])
        for blob in blobs[1:]:
            acc = agg.merge(acc, pickle.loads(blob))
        return [(*[cols[c][0] for c in group], *agg.result(acc).values())]

    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in (parts.schema[c] for c in group))
    out = map_groups(parts.select(*group, "_acc"), group, [], finish, f"{key_ddl}, {result_schema}",
                     arrays=True)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def ordered_fold(df: DataFrame, keys: Sequence[str], order: str, row: Column,
                 step: Callable[[Column, Column], Column], buckets: int | None = None) -> DataFrame:
    """Fold each key's rows in ``order`` with an associative ``step(acc, next) -> acc`` over ``row`` structs.

    The step is a Column expression (evaluated natively by ``aggregate``). It need not be commutative, but it
    must be associative: rows are folded per (key, bucket) first and the pieces are then folded in bucket
    order, so a hot key is reduced by many tasks. Returns keys and ``result``.
    """
    staged = with_bucket(df, order, buckets)
    item = F.struct(F.col(order).alias("_o"), row.alias("_v"))

    def fold(arr: Column) -> Column:
        return F.aggregate(F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))), arr[0], step)

    pieces = staged.groupBy(*keys, BUCKET).agg(
        F.transform(F.sort_array(F.collect_list(item)), lambda s: s["_v"]).alias("_rows"))
    pieces = pieces.select(*keys, BUCKET, fold(F.col("_rows")).alias("_part"))
    merged = pieces.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col(BUCKET).alias("_b"), F.col("_part").alias("_v")))),
                    lambda s: s["_v"]).alias("_parts"))
    return merged.select(*keys, fold(F.col("_parts")).alias("result"))


def table_function(df: DataFrame, fn: Callable[[DataFrame], Column], keep: Sequence[str]) -> DataFrame:
    """Turn every row into any number of rows: ``fn`` returns an array of structs per row (a native generator),
    which is exploded next to the ``keep`` columns; an empty array gives no rows."""
    return df.select(*keep, F.explode(fn(df)).alias("_r")).select(*keep, "_r.*")


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                 fn: Callable[[tuple, int, int, Any], Iterable[tuple] | pd.DataFrame], schema: str,
                 columns: Sequence[str], order: Sequence[str] = (), arrays: bool = False) -> DataFrame:
    """Hand all rows of each (key, tumbling window) group, with the window bounds, to ``fn(key, start, end,
    rows)``, which returns any number of result rows in ``schema`` (tuples or a frame). ``rows`` holds the key
    columns, ``window_start`` and ``columns``, sorted by ``order``, as a pandas frame or, with ``arrays``, as a dict of
    NumPy arrays, which takes a small part of the time where windows hold few rows. Groups are bounded by the window size and
    are streamed through :func:`eventlens.operators.grouped.map_groups`."""
    staged = df.where(F.col(ts).isNotNull()).withColumn("window_start", window_start(ts, size_ms))
    slim = staged.select(*keys, "window_start", *[c for c in columns if c not in (*keys, "window_start")])

    def run(rows: Any) -> Iterable[tuple] | pd.DataFrame:
        first = (lambda c: rows[c][0]) if arrays else (lambda c: rows[c].iat[0])
        start = int(first("window_start"))
        return fn(tuple(first(k) for k in keys), start, start + size_ms, rows)

    return map_groups(slim, [*keys, "window_start"], list(order), run, schema, arrays=arrays)


def partition_map(df: DataFrame, setup: Callable[[int], Any], fn: Callable[[Any, int, pd.DataFrame], pd.DataFrame],
                  teardown: Callable[[Any], None], schema: str) -> DataFrame:
    """Map batches of rows with user code that has per-task setup and teardown and knows its task index.

    ``setup(task_index)`` returns a resource, ``fn(resource, task_index, batch)`` maps each Arrow batch, and
    ``teardown(resource)`` always runs when the task ends (also after an error).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx else 0
        resource = setup(index)
        try:
            for pdf in batches:
                yield fn(resource, index, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)
