"""Windowed click reports: per-URL and per-user counts in tumbling, hopping, cumulating, day and session windows,
traffic and session summaries, and top URLs per window.

Each job reads only the columns it needs from ``click_stream`` and counts every row with an event time, however
late it arrived and redeliveries included. The ``*_SQL`` constants state the same results in plain SQL over the
tables (as views named after them); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import event_time_millis, event_time_seconds, window_end, window_start
from eventlens.operators import ranking, windows
from eventlens.sources.tables import read_table

TEN_SECONDS = 10_000
HOUR = 3_600_000
DAY = 86_400_000


def _clicks(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "click_stream", list(cols))


def _null_aware_distinct(c: str) -> F.Column:
    """Distinct values of ``c`` with null counted as one more value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def window_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each click's 10-second tumbling window bounds in epoch ms (null time gives null bounds)."""
    df = _clicks(spark, root, "seq", "ts")
    return df.select("seq", "ts", window_start("ts", TEN_SECONDS).alias("window_start"),
                     window_end("ts", TEN_SECONDS).alias("window_end"))


WINDOW_BOUNDS_SQL = """
SELECT seq, ts, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end
FROM click_stream
"""


def event_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Epoch-ms times as event-time instants, with and without the milliseconds."""
    df = _clicks(spark, root, "seq", "ts")
    return df.select("seq", "ts", event_time_millis("ts").alias("et"), event_time_seconds("ts").alias("et_sec"))


EVENT_TIME_COLUMNS_SQL = """
SELECT seq, ts, epoch_ms(ts) AS et, epoch_ms(floor(ts / 1000)::BIGINT * 1000) AS et_sec FROM click_stream
"""


def url_view_count(spark: SparkSession, root: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views per URL (null URL a group of its own) in tumbling event-time windows, bounds in epoch ms."""
    out = windows.tumbling(_clicks(spark, root, "url", "ts"), ["url"], "ts", size_ms)
    return out.select("url", "cnt", "window_start", "window_end")


URL_VIEW_COUNT_SQL = """
SELECT url, count(*) AS cnt, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 3, 4
"""


def tumbling_user_clicks(spark: SparkSession, root: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Clicks per user in fixed, non-overlapping event-time windows."""
    out = windows.tumbling(_clicks(spark, root, "user_name", "ts"), ["user_name"], "ts", size_ms)
    return out.select("user_name", "window_start", "window_end", "cnt")


TUMBLING_USER_CLICKS_SQL = """
SELECT user_name, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end, count(*) AS cnt
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def window_avg_ts(spark: SparkSession, root: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Integer mean click time per user and window; the sum is exact (decimal), the mean rounded down."""
    aggs = [F.count(F.lit(1)).alias("cnt"), F.sum(F.col("ts").cast("decimal(38,0)")).alias("_sum")]
    out = windows.tumbling(_clicks(spark, root, "user_name", "ts"), ["user_name"], "ts", size_ms, aggs)
    q = F.expr("_sum div cnt")
    avg = F.when(F.col("_sum") - q * F.col("cnt") < 0, q - F.lit(1)).otherwise(q).cast("bigint")
    return out.select("user_name", "window_start", "window_end", "cnt", avg.alias("avg_ts"))


WINDOW_AVG_TS_SQL = """
SELECT user_name, ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end, count(*) AS cnt,
       CAST(floor(sum(CAST(ts AS HUGEINT)) / count(*)) AS BIGINT) AS avg_ts
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def pv_uv_per_window(spark: SparkSession, root: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """Views, distinct visitors (null is one visitor) and views per visitor per window.

    Grouped by the window alone; Spark's distinct aggregation de-duplicates (window, user) pairs in a first
    partial aggregate, so no single task sees all rows of a window.
    """
    aggs = [F.count(F.lit(1)).alias("pv"), _null_aware_distinct("user_name").alias("uv")]
    out = windows.tumbling(_clicks(spark, root, "user_name", "ts"), [], "ts", size_ms, aggs)
    return out.select("window_start", "window_end", "pv", "uv",
                      (F.col("pv") / F.col("uv")).cast("double").alias("avg_pv"))


PV_UV_PER_WINDOW_SQL = """
SELECT ts - (((ts % 10000) + 10000) % 10000) AS window_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS window_end,
       count(*) AS pv,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv,
       count(*) / (count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END)) AS avg_pv
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def hopping_user_clicks(spark: SparkSession, root: str, size_ms: int = TEN_SECONDS,
                        slide_ms: int = 5_000) -> DataFrame:
    """Clicks per user in overlapping windows of ``size_ms`` starting every ``slide_ms``."""
    out = windows.hopping(_clicks(spark, root, "user_name", "ts"), ["user_name"], "ts", size_ms, slide_ms)
    return out.select("user_name", "window_start", "window_end", "cnt")


HOPPING_USER_CLICKS_SQL = """
WITH s AS (
  SELECT user_name, ts - (((ts % 5000) + 5000) % 5000) AS w FROM click_stream WHERE ts IS NOT NULL
  UNION ALL
  SELECT user_name, ts - (((ts % 5000) + 5000) % 5000) - 5000 FROM click_stream WHERE ts IS NOT NULL
)
SELECT user_name, w AS window_start, w + 10000 AS window_end, count(*) AS cnt FROM s GROUP BY 1, 2, 3
"""


def cumulating_user_clicks(spark: SparkSession, root: str, step_ms: int = 5_000,
                           size_ms: int = TEN_SECONDS) -> DataFrame:
    """Clicks per user in windows sharing a start and growing in ``step_ms`` steps up to ``size_ms``."""
    out = windows.cumulating(_clicks(spark, root, "user_name", "ts"), ["user_name"], "ts", step_ms, size_ms)
    return out.select("user_name", "window_start", "window_end", "cnt")


CUMULATING_USER_CLICKS_SQL = """
WITH b AS (SELECT user_name, ts, ts - (((ts % 10000) + 10000) % 10000) AS s FROM click_stream WHERE ts IS NOT NULL),
e AS (
  SELECT user_name, s, s + 10000 AS e FROM b
  UNION ALL
  SELECT user_name, s, s + 5000 FROM b WHERE ts < s + 5000
)
SELECT user_name, s AS window_start, e AS window_end, count(*) AS cnt FROM e GROUP BY 1, 2, 3
"""


def offset_day_clicks(spark: SparkSession, root: str, offset_ms: int = -8 * HOUR) -> DataFrame:
    """Clicks per user per calendar day of UTC+8: day windows shifted by ``offset_ms``."""
    out = windows.tumbling(_clicks(spark, root, "user_name", "ts"), ["user_name"], "ts", DAY, offset_ms=offset_ms)
    return out.select("user_name", "window_start", "window_end", "cnt")


OFFSET_DAY_CLICKS_SQL = """
SELECT user_name, ts - ((((ts + 28800000) % 86400000) + 86400000) % 86400000) AS window_start,
       ts - ((((ts + 28800000) % 86400000) + 86400000) % 86400000) + 86400000 AS window_end, count(*) AS cnt
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def processing_time_clicks(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    """Clicks per user in tumbling windows of the arrival clock ``ingest_ts`` (null event times count too)."""
    return windows.processing_time_tumbling(_clicks(spark, root, "user_name", "ingest_ts"), ["user_name"],
                                            "ingest_ts", size)


PROCESSING_TIME_CLICKS_SQL = """
SELECT user_name, to_timestamp(floor(epoch_us(ingest_ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(ingest_ts) / 10000000) * 10 + 10) AS window_end, count(*) AS cnt
FROM click_stream GROUP BY 1, 2, 3
"""


def user_sessions(spark: SparkSession, root: str, gap_ms: int = TEN_SECONDS) -> DataFrame:
    """Per-user sessions that end ``gap_ms`` after the last click; clicks exactly one gap apart share one."""
    df = _clicks(spark, root, "seq", "user_name", "ts")
    return windows.sessions(df, ["user_name"], "ts", "seq", gap_ms)


USER_SESSIONS_SQL = """
WITH o AS (
  SELECT user_name, ts, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) AS prev
  FROM click_stream WHERE ts IS NOT NULL
), f AS (
  SELECT user_name, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 10000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT user_name, min(ts) AS session_start, max(ts) + 10000 AS session_end, count(*) AS cnt
FROM f GROUP BY user_name, sid
"""


def approx_uv_per_window(spark: SparkSession, root: str, size_ms: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """Hourly views and a HyperLogLog++ estimate of distinct non-null visitors (relative std. error ``rsd``).

    The sketch is merged from per-partition partial sketches, so memory per window stays fixed however many
    visitors it has.
    """
    aggs = [F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("user_name", rsd).alias("uv_approx")]
    out = windows.tumbling(_clicks(spark, root, "user_name", "ts"), [], "ts", size_ms, aggs)
    return out.select("window_start", "window_end", "pv", "uv_approx")


def hourly_traffic_summary(spark: SparkSession, root: str, size_ms: int = HOUR) -> DataFrame:
    """Hourly views, distinct visitors, views per visitor and the most viewed URL with its count.

    URL counts per window are aggregated once; the window totals and the top URL (ties: smallest URL) are both
    grouped aggregates over that table, so there is no sort per window.
    """
    df = _clicks(spark, root, "user_name", "url", "ts")
    users = windows.tumbling(df, [], "ts", size_ms,
                             [F.count(F.lit(1)).alias("pv"), _null_aware_distinct("user_name").alias("uv")])
    urls = windows.tumbling(df.where(F.col("url").isNotNull()), ["url"], "ts", size_ms)
    best = ranking.top_one(urls, ["window_start"], "url", "cnt")
    out = users.join(best, "window_start", "left")
    return out.select("window_start", "window_end", "pv", "uv",
                      (F.col("pv") / F.col("uv")).cast("double").alias("avg_pv"),
                      F.col("url").alias("top_url"), F.col("cnt").alias("top_url_cnt"))


HOURLY_TRAFFIC_SUMMARY_SQL = """
WITH c AS (SELECT *, ts - (((ts % 3600000) + 3600000) % 3600000) AS ws FROM click_stream WHERE ts IS NOT NULL),
t AS (
  SELECT ws, count(*) AS pv,
         count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
  FROM c GROUP BY ws
),
u AS (SELECT ws, url, count(*) AS n FROM c WHERE url IS NOT NULL GROUP BY ws, url),
r AS (SELECT ws, url, n, row_number() OVER (PARTITION BY ws ORDER BY n DESC, url COLLATE "C") AS rk FROM u)
SELECT t.ws AS window_start, t.ws + 3600000 AS window_end, pv, uv, pv / uv AS avg_pv,
       r.url AS top_url, r.n AS top_url_cnt
FROM t LEFT JOIN r ON r.ws = t.ws AND r.rk = 1
"""


def _url_window_counts(spark: SparkSession, root: str, size_ms: int) -> DataFrame:
    df = _clicks(spark, root, "url", "ts").where(F.col("url").isNotNull())
    return windows.tumbling(df, ["url"], "ts", size_ms)


def top_urls_per_window(spark: SparkSession, root: str, n: int = 5, size_ms: int = TEN_SECONDS) -> DataFrame:
    """The ``n`` most viewed URLs of every window with their counts and ranks (ties: URL ascending)."""
    ranked = ranking.top_n(_url_window_counts(spark, root, size_ms), ["window_start"], "url", "cnt", n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "cnt")


TOP_URLS_PER_WINDOW_SQL = """
WITH u AS (
  SELECT ts - (((ts % 10000) + 10000) % 10000) AS window_start, url, count(*) AS cnt
  FROM click_stream WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url COLLATE "C") AS rank FROM u
)
SELECT window_start, window_start + 10000 AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt
FROM r WHERE rank <= 5
"""


def top_2_urls_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The two most viewed URLs of each 10-second window."""
    return top_urls_per_window(spark, root, n=2)


TOP_2_URLS_PER_WINDOW_SQL = TOP_URLS_PER_WINDOW_SQL.replace("rank <= 5", "rank <= 2")


TOP_URLS_QUERY = """
SELECT window_start, window_end, url, cnt, row_num
FROM (
  SELECT window_start, window_start + {size} AS window_end, url, cnt,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url ASC) AS BIGINT) AS row_num
  FROM (
    SELECT ts - pmod(ts, {size}) AS window_start, url, count(*) AS cnt
    FROM {view}
    WHERE ts IS NOT NULL AND url IS NOT NULL
    GROUP BY ts - pmod(ts, {size}), url
  ) counts
) ranked
WHERE row_num <= {n}
"""


def top_urls_sql(spark: SparkSession, root: str, n: int = 3, size_ms: int = TEN_SECONDS,
                 view: str = "clicks") -> DataFrame:
    """Top ``n`` URLs per window with row numbers, as a Spark SQL query over the clicks registered as ``view``."""
    _clicks(spark, root, "url", "ts").createOrReplaceTempView(view)
    return spark.sql(TOP_URLS_QUERY.format(size=size_ms, n=n, view=view))


TOP_URLS_SQL_SQL = """
WITH u AS (
  SELECT ts - (((ts % 10000) + 10000) % 10000) AS window_start, url, count(*) AS cnt
  FROM click_stream WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url COLLATE "C") AS row_num FROM u
)
SELECT window_start, window_start + 10000 AS window_end, url, cnt, CAST(row_num AS BIGINT) AS row_num
FROM r WHERE row_num <= 3
"""


def window_max_url_count(spark: SparkSession, root: str, size_ms: int = TEN_SECONDS) -> DataFrame:
    """The highest single-URL view count of each window."""
    counts = _url_window_counts(spark, root, size_ms)
    return (counts.groupBy("window_start", "window_end").agg(F.max("cnt").alias("max_cnt"))
            .select("window_start", "window_end", "max_cnt"))


WINDOW_MAX_URL_COUNT_SQL = """
SELECT window_start, window_start + 10000 AS window_end, max(cnt) AS max_cnt FROM (
  SELECT ts - (((ts % 10000) + 10000) % 10000) AS window_start, url, count(*) AS cnt
  FROM click_stream WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2
) GROUP BY 1, 2
"""


def delayed_followups(spark: SparkSession, root: str, delay_ms: int = TEN_SECONDS) -> DataFrame:
    """One follow-up per user and firing time ``ts + delay``; equal requests fire once and are counted."""
    df = _clicks(spark, root, "user_name", "ts").where(F.col("ts").isNotNull())
    return (df.groupBy("user_name", (F.col("ts") + F.lit(delay_ms)).alias("fire_ts"))
            .agg(F.count(F.lit(1)).alias("requests")))


DELAYED_FOLLOWUPS_SQL = """
SELECT user_name, ts + 10000 AS fire_ts, count(*) AS requests FROM click_stream
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def processing_time_followups(spark: SparkSession, root: str, delay_us: int = 10_000_000) -> DataFrame:
    """Follow-ups ``delay`` after each click on the arrival clock (``ingest_ts``), once per user and time."""
    df = _clicks(spark, root, "user_name", "ingest_ts")
    fire = F.timestamp_micros(F.unix_micros("ingest_ts") + F.lit(delay_us))
    return df.groupBy("user_name", fire.alias("fire_time")).agg(F.count(F.lit(1)).alias("requests"))


PROCESSING_TIME_FOLLOWUPS_SQL = """
SELECT user_name, make_timestamp(epoch_us(ingest_ts) + 10000000) AS fire_time, count(*) AS requests
FROM click_stream GROUP BY 1, 2
"""


def session_length_summary(spark: SparkSession, root: str, gap_ms: int = TEN_SECONDS) -> DataFrame:
    """Per UTC day of session start: sessions, clicks, mean clicks per session, mean and longest session length
    (last click minus first click, ms). Sessions come from the skew-safe session operator."""
    df = _clicks(spark, root, "seq", "user_name", "ts")
    s = windows.sessions(df, ["user_name"], "ts", "seq", gap_ms)
    length = F.col("session_end") - F.lit(gap_ms) - F.col("session_start")
    per_day = s.withColumn("day_start", window_start("session_start", DAY)).groupBy("day_start").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("cnt").alias("clicks"),
        F.avg(length).alias("avg_length_ms"), F.max(length).alias("max_length_ms"))
    return per_day.select("day_start", "sessions", "clicks",
                          (F.col("clicks") / F.col("sessions")).cast("double").alias("avg_clicks"),
                          F.col("avg_length_ms").cast("double"), "max_length_ms")


SESSION_LENGTH_SUMMARY_SQL = """
WITH o AS (
  SELECT user_name, ts, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) AS prev
  FROM click_stream WHERE ts IS NOT NULL
), f AS (
  SELECT user_name, ts, sum(CASE WHEN prev IS NULL OR ts - prev > 10000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
), s AS (SELECT user_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n FROM f GROUP BY user_name, sid)
SELECT first_ts - (((first_ts % 86400000) + 86400000) % 86400000) AS day_start, count(*) AS sessions,
       sum(n) AS clicks, sum(n) / count(*) AS avg_clicks, avg(last_ts - first_ts) AS avg_length_ms,
       max(last_ts - first_ts) AS max_length_ms
FROM s GROUP BY 1
"""


USER_WINDOW_CLICKS = """
SELECT user_name, count(*) AS cnt, w.start AS w_start, w.end AS w_end
FROM (SELECT user_name, window(timestamp_millis(ts), '10 seconds') AS w FROM clicks_by_window WHERE ts IS NOT NULL)
GROUP BY user_name, w
"""


def user_window_clicks_sql(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user in 10-second windows as a SQL query over the view ``clicks_by_window``, with timestamps as bounds."""
    read_table(spark, root, "click_stream", ["user_name", "ts"]).createOrReplaceTempView("clicks_by_window")
    return spark.sql(USER_WINDOW_CLICKS)


USER_WINDOW_CLICKS_SQL_SQL = """
SELECT user_name, count(*) AS cnt, make_timestamptz((ts - ((ts % 10000) + 10000) % 10000) * 1000) AS w_start,
       make_timestamptz((ts - ((ts % 10000) + 10000) % 10000 + 10000) * 1000) AS w_end
FROM click_stream WHERE ts IS NOT NULL GROUP BY 1, 3, 4
"""
