"""Top-N per group.

Counts are aggregated first (partial aggregation before the shuffle), then ranked. The ``row_number`` filter is
planned by Spark as a window group limit, which keeps only the top rows of each group on every partition before
the final sort, so a window with millions of distinct URLs never sorts them all in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, group: Sequence[str], item: str, score: str, n: int, rank: str = "rank") -> DataFrame:
    """Keep the ``n`` rows with the highest ``score`` per group; ties broken by ``item`` ascending.

    Adds ``rank`` (1-based, an ``int``). Groups with fewer than ``n`` items keep them all.
    """
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    return counts.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= F.lit(n))


def top_one(counts: DataFrame, group: Sequence[str], item: str, score: str) -> DataFrame:
    """The single highest-scoring item per group (ties: smallest item) as a grouped aggregate, no sort.

    Returns ``group`` columns plus ``item`` and ``score``; rows with a null item do not take part.
    """
    best = F.min(F.when(F.col(item).isNotNull(), F.struct((-F.col(score)).alias("s"), F.col(item).alias("i"))))
    out = counts.groupBy(*group).agg(best.alias("_best"))
    return out.select(*group, F.col("_best.i").alias(item), (-F.col("_best.s")).alias(score))
