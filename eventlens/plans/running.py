"""Per-click running reports in arrival order (``seq``): counts so far, latest-by, changelogs, leaders,
expiring counts, per-user trails and histories, count windows and moving averages.

A streaming form of these jobs would emit the same rows micro-batch by micro-batch; the batch jobs here give
the full trace for every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import running as ops
from eventlens.operators import windows
from eventlens.sources.tables import read_table

DAY_US = 86_400_000_000


def _clicks(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "click_stream", list(cols))


def user_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per user over the whole table (null user a key of its own)."""
    return _clicks(spark, root, "user_name").groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))


USER_CLICK_COUNTS_SQL = "SELECT user_name, count(*) AS cnt FROM click_stream GROUP BY user_name"


def running_clicks_per_user(spark: SparkSession, root: str) -> DataFrame:
    """For every click, how many clicks its user has made so far in arrival order."""
    out = ops.running_count(_clicks(spark, root, "seq", "user_name"), ["user_name"], "seq")
    return out.select("seq", "user_name", "cnt")


RUNNING_CLICKS_PER_USER_SQL = """
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM click_stream
"""


def running_user_url_count(spark: SparkSession, root: str) -> DataFrame:
    """For every click, how many times its user has visited that exact URL so far."""
    out = ops.running_count(_clicks(spark, root, "seq", "user_name", "url"), ["user_name", "url"], "seq")
    return out.select("seq", "user_name", "url", "cnt")


RUNNING_USER_URL_COUNT_SQL = """
SELECT seq, user_name, url, count(*) OVER (PARTITION BY user_name, url ORDER BY seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM click_stream
"""


def running_latest_click(spark: SparkSession, root: str) -> DataFrame:
    """For every click, the user's click with the greatest event time so far (earlier arrival wins ties)."""
    df = _clicks(spark, root, "seq", "user_name", "url", "ts").where(F.col("ts").isNotNull())
    best = F.struct(F.col("ts").alias("ts"), (-F.col("seq")).alias("neg_seq"), F.col("url").alias("url"))
    out = ops.running_best(df, ["user_name"], "seq", best, "_best")
    return out.select("seq", "user_name", (-F.col("_best.neg_seq")).alias("best_seq"),
                      F.col("_best.url").alias("url"), F.col("_best.ts").alias("ts"))


RUNNING_LATEST_CLICK_SQL = """
WITH c AS (SELECT * FROM click_stream WHERE ts IS NOT NULL),
b AS (
  SELECT seq, user_name,
         max({'ts': ts, 'neg_seq': -seq, 'url': url}) OVER (PARTITION BY user_name ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM c
)
SELECT seq, user_name, -best.neg_seq AS best_seq, best.url AS url, best.ts AS ts FROM b
"""


def user_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The per-user running count as insert, retract-old and add-new change rows."""
    out = ops.changelog(_clicks(spark, root, "seq", "user_name"), ["user_name"], "seq")
    return out.select("seq", F.col("op_index").cast("int"), "op", "user_name", "cnt")


USER_COUNT_CHANGELOG_SQL = """
WITH c AS (
  SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM click_stream
)
SELECT seq, 0 AS op_index, '+I' AS op, user_name, c AS cnt FROM c WHERE c = 1
UNION ALL SELECT seq, 0, '-U', user_name, c - 1 FROM c WHERE c > 1
UNION ALL SELECT seq, 1, '+U', user_name, c FROM c WHERE c > 1
"""


def most_active_user(spark: SparkSession, root: str) -> DataFrame:
    """After each click, the most active user so far and their count; on a tie the current leader stays."""
    out = ops.leader(_clicks(spark, root, "seq", "user_name"), "user_name", "seq", newcomer_wins=False)
    return out.select("seq", "leader", "leader_cnt")


MOST_ACTIVE_USER_SQL = """
WITH c AS (
  SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM click_stream
), m AS (
  SELECT seq, max({'c': c, 't': -seq, 'k': user_name}) OVER (ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top
  FROM c
)
SELECT seq, top.k AS leader, top.c AS leader_cnt FROM m
"""


def most_active_user_latest_tie(spark: SparkSession, root: str) -> DataFrame:
    """After each click, the most active user so far and their count; on a tie the newcomer leads."""
    out = ops.leader(_clicks(spark, root, "seq", "user_name"), "user_name", "seq", newcomer_wins=True)
    return out.select("seq", "leader", "leader_cnt")


MOST_ACTIVE_USER_LATEST_TIE_SQL = MOST_ACTIVE_USER_SQL.replace("'t': -seq", "'t': seq")


def expiring_click_count(spark: SparkSession, root: str, ttl_us: int = DAY_US) -> DataFrame:
    """Running click count per user that starts over after the user was idle for ``ttl_us`` on the arrival
    clock (``ingest_ts``); every click renews the time to live."""
    df = _clicks(spark, root, "seq", "user_name", "ingest_ts")
    out = ops.restarting_count(df, ["user_name"], "seq", F.unix_micros("ingest_ts"), F.lit(ttl_us))
    return out.select("seq", "user_name", "cnt")


EXPIRING_CLICK_COUNT_SQL = """
WITH p AS (
  SELECT seq, user_name, ingest_ts,
         lag(ingest_ts) OVER (PARTITION BY user_name ORDER BY seq) AS prev,
         row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rn
  FROM click_stream
), f AS (
  SELECT *, max(CASE WHEN prev IS NULL OR epoch_us(ingest_ts) - epoch_us(prev) >= 86400000000 THEN rn END)
            OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM p
)
SELECT seq, user_name, rn - s + 1 AS cnt FROM f
"""


def running_click_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's full click history as a list of (seq, url, ts) in arrival order, with its length."""
    df = _clicks(spark, root, "seq", "user_name", "url", "ts")
    item = F.struct(F.col("seq").alias("seq"), F.col("url").alias("url"), F.col("ts").alias("ts"))
    out = ops.ordered_lists(df, ["user_name"], "seq", item)
    return out.select("user_name", F.col("items").alias("history"), "cnt")


RUNNING_CLICK_HISTORY_SQL = """
SELECT user_name, list({'seq': seq, 'url': url, 'ts': ts} ORDER BY seq) AS history, count(*) AS cnt
FROM click_stream GROUP BY user_name
"""


def _trail(spark: SparkSession, root: str, sep: str) -> DataFrame:
    df = _clicks(spark, root, "seq", "user_name", "url", "ts")
    trail = ops.joined_trail(df, ["user_name"], "seq", F.coalesce(F.col("url"), F.lit("null")), sep)
    last = df.groupBy("user_name").agg(F.max_by("ts", "seq").alias("last_ts"))
    return trail.join(last, trail["user_name"].eqNullSafe(last["user_name"])).select(
        trail["user_name"], "trail", "last_ts", "cnt")


def running_url_trail(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visited URLs in arrival order joined by ' - ', the time of the last-arrived click, count."""
    return _trail(spark, root, " - ")


RUNNING_URL_TRAIL_SQL = """
SELECT user_name, string_agg(coalesce(url, 'null'), ' - ' ORDER BY seq) AS trail,
       list(ts ORDER BY seq DESC)[1] AS last_ts, count(*) AS cnt
FROM click_stream GROUP BY user_name
"""


def running_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-user profile: URL trail joined by ', ', time of the last-arrived click and a never-expiring count."""
    return _trail(spark, root, ", ")


RUNNING_USER_PROFILE_SQL = RUNNING_URL_TRAIL_SQL.replace("' - '", "', '")


def count_window_avg_ts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Integer mean event time of every complete block of ``n`` consecutive clicks (arrival order) per user."""
    df = _clicks(spark, root, "seq", "user_name", "ts").where(F.col("ts").isNotNull())
    blocks = windows.count_blocks(df, ["user_name"], "seq", n, [F.sum(F.col("ts").cast("decimal(38,0)")).alias("_s")])
    return blocks.select("user_name", F.col("block").cast("bigint"),
                         ops.floor_div(F.col("_s"), F.lit(n)).alias("avg_ts"))


COUNT_WINDOW_AVG_TS_SQL = """
WITH n AS (
  SELECT user_name, ts, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rn
  FROM click_stream WHERE ts IS NOT NULL
)
SELECT user_name, CAST((rn - 1) // 5 + 1 AS BIGINT) AS block,
       CAST(floor(sum(CAST(ts AS HUGEINT)) / 5) AS BIGINT) AS avg_ts
FROM n GROUP BY 1, 2 HAVING count(*) = 5
"""


def sliding_count_window_max(spark: SparkSession, root: str, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th click of a user, the latest event time among the user's last ``size`` clicks and
    the URL of the oldest click in that frame."""
    df = _clicks(spark, root, "seq", "user_name", "url", "ts").where(F.col("ts").isNotNull())
    out = windows.sliding_count(df, ["user_name"], "seq", size, slide,
                                {"max_ts": F.max("ts"), "_first_url": F.first("url", ignorenulls=False)})
    return out.select("seq", "user_name", F.col("_first_url").alias("url"), "max_ts")


SLIDING_COUNT_WINDOW_MAX_SQL = """
WITH n AS (
  SELECT seq, user_name, url, ts, row_number() OVER w AS rn,
         max(ts) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS max_ts,
         first(url) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS first_url
  FROM click_stream WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY seq)
)
SELECT seq, user_name, first_url AS url, max_ts FROM n WHERE rn % 2 = 0
"""


def moving_avg_ts(spark: SparkSession, root: str, preceding: int = 2) -> DataFrame:
    """For every click, the integer mean time of the user's latest ``preceding + 1`` clicks in event-time
    order (ties by arrival), up to and including it."""
    df = _clicks(spark, root, "seq", "user_name", "ts").where(F.col("ts").isNotNull())
    out = windows.moving_frame(df, ["user_name"], ["ts", "seq"], preceding,
                               {"_sum": F.sum("ts"), "_n": F.count(F.lit(1))}, bucket_on="ts")
    return out.select("seq", "user_name", "ts", ops.floor_div(F.col("_sum"), F.col("_n")).alias("avg_ts"))


MOVING_AVG_TS_SQL = """
SELECT seq, user_name, ts,
       CAST(floor(sum(CAST(ts AS HUGEINT)) OVER w / count(*) OVER w) AS BIGINT) AS avg_ts
FROM click_stream WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def periodic_user_report(spark: SparkSession, root: str, interval_ms: int = 5_000) -> DataFrame:
    """Per user, a lifetime click count reported ``interval_ms`` after a click that finds no report pending."""
    df = _clicks(spark, root, "seq", "user_name", "ts")
    return ops.periodic_reports(df, ["user_name"], "ts", "seq", interval_ms)


PERIODIC_USER_REPORT_SQL = """
WITH RECURSIVE c AS (
  SELECT user_name, ts, row_number() OVER (PARTITION BY user_name ORDER BY ts, seq) AS rn
  FROM click_stream WHERE ts IS NOT NULL
), r AS (
  SELECT user_name, min(ts) + 5000 AS report_ts FROM c GROUP BY user_name
  UNION ALL
  SELECT r.user_name, (SELECT min(c.ts) FROM c WHERE c.user_name IS NOT DISTINCT FROM r.user_name
                        AND c.ts > r.report_ts) + 5000
  FROM r
  WHERE EXISTS (SELECT 1 FROM c WHERE c.user_name IS NOT DISTINCT FROM r.user_name AND c.ts > r.report_ts)
)
SELECT r.user_name, r.report_ts,
       (SELECT count(*) FROM c WHERE c.user_name IS NOT DISTINCT FROM r.user_name AND c.ts <= r.report_ts) AS cnt
FROM r
"""
