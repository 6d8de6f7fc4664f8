"""Ordered scans that stay distributed when one key holds a large share of the rows.

A running aggregate ("count so far", "greatest time so far", "previous row") is a window over a whole key, and
Spark evaluates each window partition in a single task. A key holding a third of all rows, or a scan with no key
at all, would therefore run in one task. These helpers cut the scan order into buckets of about equal row counts
(bounds from approximate quantiles, assigned by binary search), evaluate the window inside each (key, bucket)
piece, and combine each piece with a carry computed from the earlier buckets of the same key.

* ``running`` combines associative aggregates (count, sum, max, min; ``max`` over a struct gives "latest by"
  and "greatest by" values) with a carry table of one row per (key, bucket).
* The number of buckets grows with the data (``bucket_rows`` rows each at most, about), so no window task
  sorts more than that many rows of one key however large the input is.
* ``with_halo`` adds, to every (key, bucket) piece, the last rows of the earlier buckets and the first rows of
  the later buckets of the same key, so fixed-size frames (``lag``, ``lead``, ``rowsBetween(-k, 0)``) can be
  evaluated inside the piece.

The carry and halo tables hold at most a few rows per (key, bucket), so even the hottest key contributes only
``buckets`` rows to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import default_buckets

BUCKET = "_bucket"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_rows(spark) -> int:
    """Target rows per order bucket (``spark.eventlens.scanBucketRows``, default 4,000,000): about the most rows
    one window task sorts for one key."""
    return max(1, int(spark.conf.get("spark.eventlens.scanBucketRows", "4000000")))


def quantile_splits(df: DataFrame, column: str, buckets: int | None = None) -> list[float]:
    """Bounds of ``column`` that cut its non-null values into buckets of about equal row counts.

    The bucket count is ``buckets`` if given, else the larger of the default (one per shuffle partition) and
    rows / ``bucket_rows``, so buckets do not grow with the data. One aggregate returns the row count, the range
    and a grid of approximate quantiles (four per default bucket, 64 to 4096). When more buckets than grid
    points are needed, each equal-count grid range is cut into equal-width sub-ranges.
    """
    spark = df.sparkSession
    base = default_buckets(spark)
    grid = min(4096, max(64, 4 * base))
    value = F.col(column).cast("double")
    row = df.agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"),
                 F.percentile_approx(value, [i / grid for i in range(1, grid)], 4 * grid).alias("q")).first()
    rows = int(row["n"] or 0)
    n = min(buckets or max(base, -(-rows // bucket_rows(spark))), rows)
    if n <= 1:
        return []
    points = list(row["q"])
    if n <= grid:
        return sorted(set(points[max(0, round(i * grid / n) - 1)] for i in range(1, n)))
    parts = -(-n // grid)
    edges = [row["lo"], *points, row["hi"]]
    bounds = []
    for lo, hi in zip(edges, edges[1:]):
        bounds += [lo + (hi - lo) * j / parts for j in range(1, parts)] + [hi]
    return sorted(set(bounds[:-1]))


def with_bucket(df: DataFrame, column: str, buckets: int | None = None, out: str = BUCKET,
                splits: list[float] | None = None) -> DataFrame:
    """Add ``out``: a bucket number that never decreases as ``column`` rises (null values go to bucket 0).

    Bounds come from approximate quantiles, so buckets hold about equal row counts however the values are
    spread (bursts of arrivals included). The assignment is a binary search over the bounds.
    """
    bounds = quantile_splits(df, column, buckets) if splits is None else splits
    if not bounds:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    tmp = f"{out}_value"
    staged = df.withColumn(tmp, F.coalesce(F.col(column).cast("double"), F.lit(float("-inf"))))
    bucketizer = Bucketizer(splits=[float("-inf")] + bounds + [float("inf")], inputCol=tmp, outputCol=out + "_d")
    return (bucketizer.transform(staged)
            .withColumn(out, F.col(out + "_d").cast("int"))
            .drop(tmp, out + "_d"))


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Replace nullable keys with (value or default, is-null flag) pairs so joins can use plain equality.

    The pair columns are named after the key and reused when present, so consecutive scans over the same keys
    partition by the very same columns and Spark does not shuffle the rows again. Returns the frame, the pair
    columns and the columns created here.
    """
    out: list[str] = []
    created: list[str] = []
    for k in keys:
        value, flag = f"_k_{k}", f"_kn_{k}"
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            default = F.lit("")
        elif isinstance(dtype, T.NumericType):
            default = F.lit(0).cast(dtype)
        elif isinstance(dtype, T.BooleanType):
            default = F.lit(False)
        elif isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            default = F.lit("1970-01-01").cast(dtype)
        else:
            default = None
        if default is None:
            if value not in df.columns:
                df = df.withColumn(value, F.col(k))
                created.append(value)
            out.append(value)
            continue
        if value not in df.columns or flag not in df.columns:
            df = df.withColumn(value, F.coalesce(F.col(k), default)).withColumn(flag, F.col(k).isNull())
            created += [value, flag]
        out += [value, flag]
    return df, out, created


def split_large_keys(df: DataFrame, keys: Sequence[str], buckets: int, bucket: str = BUCKET, flag: str = "_split",
                     share: int = 10) -> DataFrame:
    """Leave only keys with many rows spread over the buckets; all rows of any other key move to bucket 0.

    A key is large (``flag``) if it has more than one ``share``-th of the mean rows of a bucket. So there are fewer than
    ``share`` large keys a bucket, few enough to broadcast at any size of ``df``. Small keys need no carry and no halo.
    Keeps the internal key columns.
    """
    if not keys:
        return df.withColumn(flag, F.lit(True))
    staged, nk, _ = _non_null_keys(df, keys)
    sizes = staged.groupBy(*nk).agg(F.count(F.lit(1)).alias("_rows"))
    large = sizes.crossJoin(F.broadcast(sizes.agg(F.sum("_rows").alias("_all")))).where(
        F.col("_rows") * F.lit(share * buckets) > F.col("_all")).select(*nk, F.lit(True).alias(flag))
    marked = staged.join(F.broadcast(large), nk, "left").withColumn(flag, F.col(flag).isNotNull())
    return marked.withColumn(bucket, F.when(F.col(flag), F.col(bucket)).otherwise(F.lit(0)))


_KINDS = ("count", "sum", "max", "min")


def _agg(kind: str, c: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def _merge(kind: str, c: Column) -> Column:
    """The aggregate that merges per-bucket partial results of ``kind``."""
    return {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            aggs: Sequence[tuple[str, str, str | Column]], bucket: str = BUCKET,
            inclusive: bool = True, keep_keys: bool = False, totals: DataFrame | None = None) -> DataFrame:
    """Running aggregates per key in ``order``, split by the precomputed ``bucket`` column.

    ``aggs`` lists ``(output, kind, column)`` with kind in count, sum, max, min. With ``inclusive`` the frame
    ends at the current row, otherwise just before it. ``bucket`` must never decrease along ``order``.
    Rows with equal keys keep their values; only the output columns are added. With ``keep_keys`` the internal
    key columns stay, so a following scan over the same keys reuses the partitioning (drop ``_k_*`` columns
    at the end).

    Totals per key and bucket come from a second pass over ``df``, or from ``totals`` where a smaller frame with the
    same keys, bucket and ``aggs`` columns adds up to the same. It may hold lower buckets for what came before ``df``.
    """
    for _, kind, _c in aggs:
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    staged, nk, created = _non_null_keys(df, keys)
    piece = nk + [bucket]
    end = 0 if inclusive else -1
    frame = Window.partitionBy(*piece).orderBy(*[_col(o) for o in order]).rowsBetween(Window.unboundedPreceding, end)
    mark = "_"
    while any(c.startswith((f"{mark}l_", f"{mark}c_")) for c in staged.columns):
        mark += "_"  # the input's own columns stay as they are
    local = staged
    for name, kind, c in aggs:
        local = local.withColumn(f"{mark}l_{name}", _agg(kind, _col(c)).over(frame))

    # Totals per piece: a second pass over the input that only shuffles one partial row per task and piece.
    source = local if totals is None else _non_null_keys(totals, keys)[0]
    totals = source.groupBy(*piece).agg(*[_agg(kind, _col(c)).alias(f"_t_{name}") for name, kind, c in aggs])
    earlier = Window.orderBy(bucket) if not nk else Window.partitionBy(*nk).orderBy(bucket)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*piece, *[_merge(kind, F.col(f"_t_{name}")).over(earlier).alias(f"{mark}c_{name}")
                                   for name, kind, _ in aggs])
    # The row side is already partitioned by (keys, bucket) for its window, so the join does not move it again;
    # adaptive execution broadcasts the carry table instead when its measured size is small.
    joined = local.join(carry, on=piece, how="left")
    for name, kind, _ in aggs:
        joined = joined.withColumn(name, _combine(kind, F.col(f"{mark}c_{name}"), F.col(f"{mark}l_{name}")))
    drop = [c for c in joined.columns if c.startswith((f"{mark}l_", f"{mark}c_")) or (c in created and not keep_keys)]
    return joined.drop(*drop)


def drop_key_columns(df: DataFrame) -> DataFrame:
    """Drop the internal key columns that ``running(..., keep_keys=True)`` kept."""
    return df.drop(*[c for c in df.columns if c.startswith(("_k_", "_kn_"))])


def with_halo(df: DataFrame, keys: Sequence[str], order: Sequence[str], before: int = 0, after: int = 0,
              bucket: str = BUCKET, flag: str = "_halo") -> DataFrame:
    """Add copies of neighbouring rows from other buckets of the same key, flagged by ``flag``.

    Each (key, bucket) piece receives the last ``before`` rows of the key that precede the bucket and the first
    ``after`` rows that follow it (copies carry the piece's bucket number). A window partitioned by key and bucket
    and ordered by ``order`` then sees every row's ``before`` predecessors and ``after`` successors; keep the rows
    whose ``flag`` is false afterwards. ``order`` holds column names, all ascending, and must be unique per key.
    """
    cols = [c for c in df.columns if c != bucket]
    base = df.withColumn(flag, F.lit(False))
    parts = [base]
    staged, nk, _created = _non_null_keys(df, keys)
    piece = nk + [bucket]
    record = F.struct(*[F.col(c) for c in cols])
    key_order = Window.partitionBy(*nk) if nk else Window.partitionBy()
    key_order = key_order.orderBy(bucket, *order)
    if before > 0:
        last_first = Window.partitionBy(*piece).orderBy(*[F.col(o).desc() for o in order])
        tail = staged.withColumn("_r", F.row_number().over(last_first)).where(F.col("_r") <= before)
        tail = (tail.withColumn("_prev", F.collect_list(record).over(key_order.rowsBetween(-before, -1)))
                .withColumn("_top", F.max("_r").over(Window.partitionBy(*piece)))
                .where(F.col("_r") == F.col("_top")))
        halo = tail.select(F.col(bucket), F.explode("_prev").alias("_h")).select("_h.*", bucket)
        parts.append(halo.withColumn(flag, F.lit(True)))
    if after > 0:
        first_first = Window.partitionBy(*piece).orderBy(*[F.col(o).asc() for o in order])
        head = staged.withColumn("_r", F.row_number().over(first_first)).where(F.col("_r") <= after)
        head = (head.withColumn("_next", F.collect_list(record).over(key_order.rowsBetween(1, after)))
                .withColumn("_top", F.max("_r").over(Window.partitionBy(*piece)))
                .where(F.col("_r") == F.col("_top")))
        halo = head.select(F.col(bucket), F.explode("_next").alias("_h")).select("_h.*", bucket)
        parts.append(halo.withColumn(flag, F.lit(True)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*out.columns))
    return out


def prefix_before(df: DataFrame, order: str, value: str, out: str, kind: str = "max",
                  buckets: int | None = None) -> DataFrame:
    """Aggregate of ``value`` over all rows that come strictly before each row in ``order`` (no key).

    Used for watermarks: the greatest event time among earlier arrivals, over the whole input.
    """
    staged = with_bucket(df, order, buckets)
    res = running(staged, [], [order], [(out, kind, value)], inclusive=False)
    return res.drop(BUCKET)
