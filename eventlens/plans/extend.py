"""Jobs built on the user-extension points, each with an example of the user code it accepts.

* ``custom_aggregate``: views and distinct visitors per URL and 10-second window from a user accumulator.
* ``custom_reduce``: each user's URL trail and last-arrived time from an associative fold in arrival order.
* ``table_function``: every token of every text line with its position and length.
* ``window_apply``: per user and 10-second window, a user function over all rows of the window.
* ``partition_map``: record text per click from a per-task writer with setup, teardown and task index.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import render_event, tokens
from eventlens.operators import extend
from eventlens.sources.tables import read_table

SIZE = 10_000


class ViewsAndVisitors:
    """Accumulator of (views, set of visitors); null visitors count as one visitor."""

    def create(self) -> tuple[int, set]:
        return 0, set()

    def add(self, acc: tuple[int, set], row: dict) -> tuple[int, set]:
        views, users = acc
        users.add(row["user_name"])
        return views + 1, users

    def merge(self, a: tuple[int, set], b: tuple[int, set]) -> tuple[int, set]:
        return a[0] + b[0], a[1] | b[1]

    def result(self, acc: tuple[int, set]) -> dict:
        return {"pv": acc[0], "uv": len(acc[1])}


class MeanTime:
    """Accumulator of (sum of times, rows); the mean is rounded down."""

    def create(self) -> tuple[int, int]:
        return 0, 0

    def add(self, acc: tuple[int, int], row: dict) -> tuple[int, int]:
        return acc[0] + int(row["ts"]), acc[1] + 1

    def merge(self, a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
        return a[0] + b[0], a[1] + b[1]

    def result(self, acc: tuple[int, int]) -> dict:
        return {"avg_ts": acc[0] // acc[1]}


def custom_aggregate(spark: SparkSession, root: str, size_ms: int = SIZE) -> DataFrame:
    """Views and distinct visitors per URL and window, computed by the user accumulator above."""
    clicks = read_table(spark, root, "click_stream", ["user_name", "url", "ts"])
    out = extend.windowed_aggregate(clicks, ["url"], "ts", size_ms, ViewsAndVisitors(), ["user_name"],
                                    "pv bigint, uv bigint")
    return out.select("url", "window_start", "window_end", "pv", "uv")


CUSTOM_AGGREGATE_SQL = """
SELECT url, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end, count(*) AS pv,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def trail_step(acc: Column, nxt: Column) -> Column:
    """Fold step: URLs joined by ' - ' and the time of the later (last-arrived) row."""
    return F.struct(F.concat(acc["trail"], F.lit(" - "), nxt["trail"]).alias("trail"), nxt["ts"].alias("ts"))


def custom_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Each user's URL trail and last-arrived time, by folding the user's clicks in arrival order."""
    clicks = read_table(spark, root, "click_stream", ["seq", "user_name", "url", "ts"])
    row = F.struct(F.coalesce(F.col("url"), F.lit("null")).alias("trail"), F.col("ts").alias("ts"))
    out = extend.ordered_fold(clicks, ["user_name"], "seq", row, trail_step)
    return out.select("user_name", F.col("result.trail").alias("trail"), F.col("result.ts").alias("last_ts"))


CUSTOM_REDUCE_SQL = """
SELECT user_name, string_agg(coalesce(url, 'null'), ' - ' ORDER BY seq) AS trail,
       (list(ts ORDER BY seq DESC))[1] AS last_ts
FROM click_stream GROUP BY user_name
"""


def token_rows(df: DataFrame) -> Column:
    """Generator: one struct per token of ``line`` with its position and length in characters."""
    return F.transform(tokens(df["line"]), lambda w, i: F.struct(i.alias("position"), w.alias("word"),
                                                                 F.length(w).alias("chars")))


def table_function(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every text line, with its position and length, from a per-row generator."""
    out = extend.table_function(read_table(spark, root, "text_lines"), token_rows, ["line_no"])
    return out.select("line_no", F.col("position").cast("int"), "word", F.col("chars").cast("int"))


TABLE_FUNCTION_SQL = r"""
WITH t AS (
  SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM text_lines
), o AS (SELECT line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position, unnest(tokens) AS word FROM t)
SELECT line_no, position, word, CAST(length(word) AS INTEGER) AS chars FROM o
"""


def window_summary(key: tuple, start: int, end: int, rows: dict[str, np.ndarray]) -> list[tuple]:
    """Example window function: row count, distinct non-null URLs and the first URL by arrival (rows come in
    arrival order)."""
    urls = rows["url"]
    return [(key[0], start, end, len(urls), len({u for u in urls if u is not None}), urls[0])]


def window_apply(spark: SparkSession, root: str, size_ms: int = SIZE) -> DataFrame:
    """Per user and window, a user function over all rows of the window with its bounds."""
    clicks = read_table(spark, root, "click_stream", ["seq", "user_name", "url", "ts"])
    schema = "user_name string, window_start bigint, window_end bigint, cnt bigint, urls bigint, first_url string"
    return extend.window_apply(clicks, ["user_name"], "ts", size_ms, window_summary, schema, ["seq", "url"],
                               order=["seq"], arrays=True)


WINDOW_APPLY_SQL = """
SELECT user_name, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end, count(*) AS cnt,
       count(DISTINCT url) AS urls, (list(url ORDER BY seq))[1] AS first_url
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def _open_counter(task_index: int) -> dict[str, Any]:
    return {"task": task_index, "rows": 0}


def _render_batch(state: dict[str, Any], task_index: int, pdf: pd.DataFrame) -> pd.DataFrame:
    n = len(pdf)
    first = state["rows"]
    state["rows"] += n

    def text(v: object) -> str:
        return "null" if v is None or pd.isna(v) else str(v)

    values = [f"Event{{user='{text(u)}', url='{text(l)}', timestamp={text(t)}}}"
              for u, l, t in zip(pdf["user_name"], pdf["url"], pdf["ts"].astype("Int64").astype(object))]
    return pd.DataFrame({"seq": pdf["seq"], "task_index": task_index, "row_in_task": range(first, first + n),
                         "value": values})


def _close_counter(state: dict[str, Any]) -> None:
    state.clear()


def partition_map(spark: SparkSession, root: str) -> DataFrame:
    """Record text of every click from a per-task mapper that counts its rows and knows its task index."""
    clicks = read_table(spark, root, "click_stream", ["seq", "user_name", "url", "ts"])
    return extend.partition_map(clicks, _open_counter, _render_batch, _close_counter,
                                "seq bigint, task_index int, row_in_task bigint, value string")


def partition_map_native(spark: SparkSession, root: str) -> DataFrame:
    """The native equivalent of :func:`partition_map`'s text, for comparison."""
    clicks = read_table(spark, root, "click_stream", ["seq", "user_name", "url", "ts"])
    return clicks.select("seq", render_event("user_name", "url", "ts").alias("value"))
