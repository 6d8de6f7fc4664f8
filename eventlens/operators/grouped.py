"""Per-group pandas functions without per-group overhead.

``applyInPandas`` starts one Arrow round trip per group, which dominates when there are many small groups
(windows, sessions, runs). :func:`map_groups` instead hash-partitions the rows by the group columns, sorts each
partition by (group, order) and streams the partition's Arrow batches through ``mapInPandas``, handing every
complete group to the function. A group may span batches; only the unfinished last group of a batch is carried
over, so memory holds one batch plus one group. Spark partitions and shuffles the work; pandas only runs
inside the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _group_ids(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Ids of runs of equal values (nulls equal to nulls) in a frame sorted by ``cols``."""
    if len(pdf) == 0:
        return np.zeros(0, dtype=np.int64)
    change = np.zeros(len(pdf), dtype=bool)
    change[0] = True
    for c in cols:
        s = pdf[c]
        prev = s.shift(1)
        both_null = s.isna() & prev.isna()
        differs = (s != prev) & ~both_null
        change |= differs.to_numpy(dtype=bool, na_value=True)
    change[0] = True
    return np.cumsum(change) - 1


def map_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
               fn: Callable[[pd.DataFrame], Iterable[tuple] | pd.DataFrame | None], schema: str,
               partitions: int | None = None, arrays: bool = False, partitioned: bool = False) -> DataFrame:
    """Apply ``fn`` to every group of rows with equal ``group`` values, rows sorted by ``order``.

    ``fn`` receives one group as a pandas frame (all selected columns), or with ``arrays`` as a dict of NumPy
    array views (much cheaper for many small groups), and returns result rows in ``schema``, either as tuples
    in schema order or as a frame. Results of one input batch go back to the JVM together. With
    ``partitioned`` the caller guarantees that equal groups already share a partition (for example after a
    window partitioned by the group columns), and the rows are only sorted, not shuffled again.
    """
    # An explicit partition count: adaptive execution would otherwise merge small shuffle partitions and run
    # all the Python work of a small input in one task.
    if partitioned:
        staged = df.sortWithinPartitions(*group, *order)
    else:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        staged = df.repartition(n, *group).sortWithinPartitions(*group, *order)
    cols = list(group)
    names = [f.strip().split(" ")[0].strip("`") for f in _split_fields(schema)]

    def emit(results: list) -> pd.DataFrame | None:
        frames = [r for r in results if isinstance(r, pd.DataFrame) and len(r)]
        rows = [t for r in results if r is not None and not isinstance(r, pd.DataFrame) for t in r]
        if rows:
            # Object columns keep 64-bit integers exact next to nulls; Arrow converts them to the schema types.
            cols = list(zip(*rows))
            frames.append(pd.DataFrame({n: pd.Series(c, dtype=object) for n, c in zip(names, cols)}))
        if not frames:
            return None
        return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)

    def call(frame: pd.DataFrame, bounds: list[int]) -> list:
        if arrays:
            columns = {c: frame[c].to_numpy() for c in frame.columns}
            return [fn({c: a[i:j] for c, a in columns.items()}) for i, j in zip(bounds, bounds[1:])]
        return [fn(_zero_based(frame.iloc[i:j])) for i, j in zip(bounds, bounds[1:])]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pieces of the group that may go on in the next batch; joined once, when the group ends.
        pieces: list[pd.DataFrame] = []

        def finish() -> list:
            whole = pd.concat(pieces, ignore_index=True)
            return call(whole, [0, len(whole)])

        for pdf in batches:
            if len(pdf) == 0:
                continue
            starts = np.flatnonzero(np.diff(_group_ids(pdf, cols), prepend=-1)).tolist()
            results = []
            if pieces:
                meeting = pd.concat([pieces[-1].iloc[-1:], pdf.iloc[:1]], ignore_index=True)
                if _group_ids(meeting, cols)[1] == 0:
                    pieces.append(pdf.iloc[:starts[1] if len(starts) > 1 else len(pdf)])
                    starts = starts[1:]
                    if not starts:
                        continue
                results += finish()
            results += call(pdf, starts)
            pieces = [pdf.iloc[starts[-1]:]]
            out = emit(results)
            if out is not None:
                yield out
        if pieces:
            out = emit(finish())
            if out is not None:
                yield out

    return staged.mapInPandas(run, schema)


def _zero_based(group: pd.DataFrame) -> pd.DataFrame:
    """A group's rows indexed from 0, as ``applyInPandas`` hands them over (the slice keeps the data)."""
    group.index = pd.RangeIndex(len(group))
    return group


def _split_fields(schema: str) -> list[str]:
    """Top-level fields of a DDL schema string (commas inside ``<...>`` or ``(...)`` do not split)."""
    fields, depth, cur = [], 0, []
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        fields.append("".join(cur))
    return [f.strip() for f in fields]
