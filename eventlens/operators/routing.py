"""Projections, filters, routing, repartitioning and unions of click rows.

Routing is a single ``when`` chain (first matching rule wins) giving a route column; each route is then one
filter with its own projection, so the input is read once per output and never collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, out: str = "route") -> DataFrame:
    """Add ``out``: the name of the first rule whose condition holds (a null condition does not hold)."""
    expr = F.lit(default)
    for name, cond in reversed(list(rules)):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def split_routes(routed: DataFrame, shapes: Mapping[str, Sequence[str]], column: str = "route"
                 ) -> dict[str, DataFrame]:
    """One DataFrame per route, each projected to its own columns."""
    return {name: routed.where(F.col(column) == F.lit(name)).select(*cols) for name, cols in shapes.items()}


def branches(df: DataFrame, conditions: Mapping[str, Column]) -> dict[str, DataFrame]:
    """Independent filters: a row lands in every branch whose condition holds (null counts as false)."""
    return {name: df.where(F.coalesce(cond, F.lit(False))) for name, cond in conditions.items()}


def field_rows(df: DataFrame, id_cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per input row and field, in field order: ``pos`` (0-based) and ``value``; nulls are kept."""
    arr = F.array(*[F.col(f).cast("string") for f in fields])
    return df.select(*id_cols, F.posexplode(arr).alias("pos", "value"))


def partition_by_key(df: DataFrame, n: int, keys: Sequence[str], part: str = "part") -> DataFrame:
    """Hash-partition rows by ``keys`` into ``n`` partitions; ``part`` is the partition holding each row."""
    return df.repartition(n, *keys).withColumn(part, F.spark_partition_id())


def redistribute(df: DataFrame, n: int, part: str = "part") -> DataFrame:
    """Spread rows evenly over ``n`` partitions regardless of content (round-robin)."""
    return df.repartition(n).withColumn(part, F.spark_partition_id())


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Multiset union of frames with the same columns, each row tagged with its frame's name."""
    items = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    out = items[0]
    for df in items[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
