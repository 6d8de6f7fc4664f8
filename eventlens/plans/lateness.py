"""Watermark and late-data jobs over the recorded arrival order.

Arrival order is ``seq`` for clicks and payments and ``event_id`` for order events. ``M(r)`` is the greatest
event time among rows that arrived before ``r`` over the whole input; every job derives its watermark from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import window_start
from eventlens.operators import lateness as late
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table

SIZE = 10_000
DELAY = 2_000
LATENESS = 60_000


def _clicks(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "click_stream", list(cols) or None)


def _with_m(df: DataFrame, order: str = "seq") -> DataFrame:
    return late.with_max_before(df, order, "ts", "_m")


_M_SQL = "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def watermark_audit(spark: SparkSession, root: str, delay_ms: int = DELAY) -> DataFrame:
    """Every click with the watermark ``M - delay`` in force when it arrived (late rows are kept)."""
    df = _with_m(_clicks(spark, root, "seq", "user_name", "url", "ts").where(F.col("ts").isNotNull()))
    return df.select("seq", "user_name", "url", "ts",
                     late.bounded_watermark("_m", delay_ms, strict=False).alias("watermark"))


WATERMARK_AUDIT_SQL = f"""
SELECT seq, user_name, url, ts, {_M_SQL} - 2000 AS watermark FROM click_stream WHERE ts IS NOT NULL
"""


def late_flags_bounded(spark: SparkSession, root: str, delay_ms: int = DELAY) -> DataFrame:
    """Every click with the bounded-disorder watermark ``M - d - 1`` it met and whether it was behind it."""
    df = _with_m(_clicks(spark, root, "seq", "ts").where(F.col("ts").isNotNull()))
    wm = late.bounded_watermark("_m", delay_ms)
    return df.select("seq", "ts", wm.alias("watermark"), F.coalesce(F.col("ts") <= wm, F.lit(False)).alias("is_late"))


LATE_FLAGS_BOUNDED_SQL = f"""
WITH m AS (SELECT seq, ts, {_M_SQL} - 2001 AS watermark FROM click_stream WHERE ts IS NOT NULL)
SELECT seq, ts, watermark, coalesce(ts <= watermark, false) AS is_late FROM m
"""


def out_of_order_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every click flagged when an earlier arrival had a later event time (zero-tolerance watermark)."""
    df = _with_m(_clicks(spark, root, "seq", "ts").where(F.col("ts").isNotNull()))
    return df.select("seq", "ts", F.coalesce(F.col("ts") < F.col("_m"), F.lit(False)).alias("is_late"))


OUT_OF_ORDER_FLAGS_SQL = f"""
WITH m AS (SELECT seq, ts, {_M_SQL} AS m FROM click_stream WHERE ts IS NOT NULL)
SELECT seq, ts, coalesce(ts < m, false) AS is_late FROM m
"""


def click_stream_with_side_output(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Main output (user, URL and the zero-delay watermark ``M - 1`` per click) and the side output: every
    input row unchanged."""
    source = _clicks(spark, root)
    main = _with_m(source.select("seq", "user_name", "url", "ts"))
    main = main.select("seq", "user_name", "url", late.bounded_watermark("_m", 0).alias("watermark"))
    return main, source


def click_stream_with_watermark(spark: SparkSession, root: str, side_dir: str | None = None) -> DataFrame:
    """Each click's user, URL and current watermark; every click is also copied unchanged to ``side_dir``."""
    main, side = click_stream_with_side_output(spark, root)
    side.write.parquet(side_dir or new_work_dir(spark, "click-copies"))
    return main


CLICK_STREAM_WITH_WATERMARK_SQL = f"SELECT seq, user_name, url, {_M_SQL} - 1 AS watermark FROM click_stream"


def _classified(spark: SparkSession, root: str, size_ms: int, delay_ms: int, lateness_ms: int,
                *cols: str) -> DataFrame:
    df = _with_m(_clicks(spark, root, *cols).where(F.col("ts").isNotNull()))
    return late.window_status(df, "ts", "_m", size_ms, delay_ms, lateness_ms)


def lateness_classification(spark: SparkSession, root: str, size_ms: int = SIZE, delay_ms: int = DELAY,
                            lateness_ms: int = LATENESS) -> DataFrame:
    """How many clicks are on time, late but still counted, or too late."""
    df = _classified(spark, root, size_ms, delay_ms, lateness_ms, "seq", "ts")
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


_STATUS_SQL = f"""
WITH m AS (SELECT *, {_M_SQL} AS m, ts - (((ts % 10000) + 10000) % 10000) + 10000 AS e
           FROM click_stream WHERE ts IS NOT NULL),
s AS (SELECT *, CASE WHEN m IS NULL OR m - 2000 < e THEN 'on_time'
                     WHEN m - 2000 < e + 60000 THEN 'late_counted' ELSE 'too_late' END AS status FROM m)
"""

LATENESS_CLASSIFICATION_SQL = _STATUS_SQL + "SELECT status, count(*) AS cnt FROM s GROUP BY status"


def too_late_clicks(spark: SparkSession, root: str, size_ms: int = SIZE, delay_ms: int = DELAY,
                    lateness_ms: int = LATENESS) -> DataFrame:
    """The clicks that arrive too late for their window even with the allowed lateness, unchanged."""
    df = _classified(spark, root, size_ms, delay_ms, lateness_ms, "seq", "user_name", "url", "ts", "ingest_ts")
    return df.where(F.col("status") == F.lit(late.TOO_LATE)).select("seq", "user_name", "url", "ts", "ingest_ts")


TOO_LATE_CLICKS_SQL = _STATUS_SQL + "SELECT seq, user_name, url, ts, ingest_ts FROM s WHERE status = 'too_late'"


def url_view_count_late_aware_outputs(spark: SparkSession, root: str, size_ms: int = SIZE,
                                      delay_ms: int = DELAY, lateness_ms: int = LATENESS
                                      ) -> tuple[DataFrame, DataFrame]:
    """Per-URL window counts of every row that is not too late, and the too-late rows as a side output."""
    df = _classified(spark, root, size_ms, delay_ms, lateness_ms, "seq", "user_name", "url", "ts", "ingest_ts")
    counted = df.where(F.col("status") != F.lit(late.TOO_LATE)).withColumn("window_start", window_start("ts", size_ms))
    counts = (counted.groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("cnt"))
              .select("url", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "cnt"))
    side = df.where(F.col("status") == F.lit(late.TOO_LATE)).select("seq", "user_name", "url", "ts", "ingest_ts")
    return counts, side


def url_view_count_late_aware(spark: SparkSession, root: str, side_dir: str | None = None) -> DataFrame:
    """Per-URL 10-second counts that accept rows up to one minute late; later rows are written to ``side_dir``."""
    counts, side = url_view_count_late_aware_outputs(spark, root)
    side.write.parquet(side_dir or new_work_dir(spark, "too-late-clicks"))
    return counts


URL_VIEW_COUNT_LATE_AWARE_SQL = _STATUS_SQL + """
SELECT url, e - 10000 AS window_start, e AS window_end, count(*) AS cnt FROM s
WHERE status <> 'too_late' GROUP BY 1, 2, 3
"""


def late_window_firings(spark: SparkSession, root: str, size_ms: int = SIZE, delay_ms: int = DELAY,
                        lateness_ms: int = LATENESS) -> DataFrame:
    """Every result of a late-tolerant per-URL window: the on-time count, then one update per late row."""
    clicks = _clicks(spark, root, "seq", "url", "ts").where(F.col("ts").isNotNull())
    with_m = late.with_max_before(clicks, "seq", "ts", "_m", keep_bucket=True)
    df = late.window_status(with_m, "ts", "_m", size_ms, delay_ms, lateness_ms)
    df = df.withColumn("window_start", window_start("ts", size_ms))
    out = late.late_firings(df, ["url"], "window_start", "seq", "status", size_ms)
    return out.select("url", "window_start", "window_end", F.col("fire_no").cast("int"), "cnt")


LATE_WINDOW_FIRINGS_SQL = _STATUS_SQL + """
, o AS (SELECT url, e - 10000 AS ws, count(*) AS n FROM s WHERE status = 'on_time' GROUP BY 1, 2),
l AS (SELECT url, e - 10000 AS ws, row_number() OVER (PARTITION BY url, e ORDER BY seq) AS k
      FROM s WHERE status = 'late_counted')
SELECT url, ws AS window_start, ws + 10000 AS window_end, CAST(0 AS INTEGER) AS fire_no, n AS cnt FROM o
UNION ALL
SELECT l.url, l.ws, l.ws + 10000, CAST(l.k AS INTEGER), coalesce(o.n, 0) + l.k
FROM l LEFT JOIN o ON o.url IS NOT DISTINCT FROM l.url AND o.ws = l.ws
"""


def late_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Order events that arrive behind the zero-delay watermark (an earlier arrival had a later time)."""
    df = read_table(spark, root, "order_events")
    m = late.with_max_before(df, "event_id", "ts", "_m")
    return m.where(F.col("ts") < F.col("_m")).select("event_id", "user_id", "order_id", "event_type", "ts")


LATE_ORDER_EVENTS_SQL = """
SELECT event_id, user_id, order_id, event_type, ts FROM (
  SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM order_events
) WHERE ts < m
"""


def union_watermark(spark: SparkSession, root: str, delay_ms: int = DELAY) -> DataFrame:
    """The watermark after merging the app and provider payment streams: the lesser of the two."""
    app = read_table(spark, root, "app_payments", ["seq", "ts"])
    provider = read_table(spark, root, "provider_payments", ["seq", "ts"])
    out = late.union_watermark({"app": app, "provider": provider}, "seq", "ts", delay_ms)
    return out.select("source", "seq", "ts", "watermark")


UNION_WATERMARK_SQL = """
WITH u AS (
  SELECT 'app' AS source, 0 AS r, seq, ts FROM app_payments
  UNION ALL SELECT 'provider', 1, seq, ts FROM provider_payments
), m AS (
  SELECT source, seq, ts,
    max(CASE WHEN source = 'app' THEN ts END) OVER w AS ma,
    max(CASE WHEN source = 'provider' THEN ts END) OVER w AS mp
  FROM u WINDOW w AS (ORDER BY seq, r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, seq, ts, CASE WHEN ma IS NULL OR mp IS NULL THEN NULL ELSE least(ma, mp) - 2001 END AS watermark
FROM m
"""
