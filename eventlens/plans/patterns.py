"""Pattern jobs: failed-login alerts and timeouts, order payments and unpaid orders.

Logins are matched per ``user_id`` in (ts, login_id) order and orders per ``order_id`` in (ts, event_id) order,
every row counting however late it arrived. Event types compare exactly, so variants such as ``FAIL`` or
``' pay'`` are other events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import patterns
from eventlens.operators.scan import drop_key_columns, running, with_bucket
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table

WITHIN = 10_000
ORDER_WINDOW = 15 * 60_000


def _logins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_events", ["login_id", "user_id", "event_type", "ts"])


def _fail() -> F.Column:
    return F.col("event_type") == F.lit("fail")


def consecutive_login_failures(spark: SparkSession, root: str, n: int = 3, within_ms: int = WITHIN) -> DataFrame:
    """Runs of ``n`` adjacent failed logins of one account within ``within_ms`` (overlapping allowed)."""
    m = patterns.repeated_matches(_logins(spark, root), ["user_id"], "ts", "login_id", _fail(), n, within_ms)
    return m.select("user_id", F.col("login_id").alias("first_login_id"),
                    F.transform("_rows", lambda r: r["ts"]).alias("fail_ts"))


def login_failure_alerts(spark: SparkSession, root: str, within_ms: int = WITHIN) -> DataFrame:
    """Three adjacent failed logins of one account within ``within_ms``: the account and the three times."""
    m = patterns.repeated_matches(_logins(spark, root), ["user_id"], "ts", "login_id", _fail(), 3, within_ms)
    return m.select("user_id", F.col("login_id").alias("first_login_id"), F.col("_rows")[0]["ts"].alias("first_ts"),
                    F.col("_rows")[1]["ts"].alias("second_ts"), F.col("_rows")[2]["ts"].alias("third_ts"))


_LOGIN_LEADS_SQL = """
WITH l AS (
  SELECT login_id, user_id, ts, event_type = 'fail' AS f,
         lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2, lead(ts, 3) OVER w AS t3,
         lead(event_type = 'fail', 1) OVER w AS f1, lead(event_type = 'fail', 2) OVER w AS f2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
)
"""

LOGIN_FAILURE_ALERTS_SQL = _LOGIN_LEADS_SQL + """
SELECT user_id, login_id AS first_login_id, ts AS first_ts, t1 AS second_ts, t2 AS third_ts
FROM l WHERE f AND f1 AND f2 AND t2 - ts < 10000
"""

CONSECUTIVE_LOGIN_FAILURES_SQL = _LOGIN_LEADS_SQL + """
SELECT user_id, login_id AS first_login_id, [ts, t1, t2] AS fail_ts
FROM l WHERE f AND f1 AND f2 AND t2 - ts < 10000
"""


def login_failure_outputs(spark: SparkSession, root: str, n: int = 3, within_ms: int = WITHIN
                          ) -> tuple[DataFrame, DataFrame]:
    """Full matches (main output) and runs of fewer than ``n`` failures that time out (side output)."""
    logins = _logins(spark, root)
    timed = patterns.timed_out_runs(logins, ["user_id"], "ts", "login_id", _fail(), n, within_ms)
    side = timed.select("user_id", F.col("login_id").alias("first_login_id"), F.col("n_rows").cast("int").alias("n_fails"),
                        F.col("ts").alias("first_ts"), "last_ts", "timeout_ts")
    return consecutive_login_failures(spark, root, n, within_ms), side


def login_failure_timeouts(spark: SparkSession, root: str, match_dir: str | None = None) -> DataFrame:
    """Runs of one or two failed logins that time out before reaching three within ten seconds; the full runs of
    three are written to ``match_dir``."""
    matches, timeouts = login_failure_outputs(spark, root)
    matches.write.parquet(match_dir or new_work_dir(spark, "login-failures"))
    return timeouts


LOGIN_FAILURE_TIMEOUTS_SQL = """
WITH l AS (
  SELECT login_id, user_id, ts, event_type = 'fail' AS f,
         lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2, lead(ts, 3) OVER w AS t3,
         lead(event_type = 'fail', 1) OVER w AS f1, lead(event_type = 'fail', 2) OVER w AS f2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
), r AS (
  SELECT *, CASE WHEN coalesce(f1 AND t1 < ts + 10000, false)
                 THEN CASE WHEN coalesce(f2 AND t2 < ts + 10000, false) THEN 3 ELSE 2 END ELSE 1 END AS k
  FROM l WHERE f
)
SELECT user_id, login_id AS first_login_id, CAST(k AS INTEGER) AS n_fails, ts AS first_ts,
       CASE k WHEN 1 THEN ts ELSE t1 END AS last_ts, ts + 10000 AS timeout_ts
FROM r
WHERE k < 3 AND (CASE k WHEN 1 THEN t1 ELSE t2 END IS NULL OR CASE k WHEN 1 THEN t1 ELSE t2 END >= ts + 10000)
"""


def order_payment_outputs(spark: SparkSession, root: str, within_ms: int = ORDER_WINDOW
                          ) -> tuple[DataFrame, DataFrame]:
    """Creates paired with the order's first later payment within ``within_ms`` (main output), and creates
    whose first later payment is missing or too late, reported at their deadline (side output)."""
    df = read_table(spark, root, "order_events").where(F.col("order_id").isNotNull())
    pairs = patterns.followed_by(df, ["order_id"], "ts", "event_id", F.col("event_type") == F.lit("create"),
                                 F.col("event_type") == F.lit("pay"), within_ms)
    matches = pairs.where("matched").select("order_id", "user_id", F.col("event_id").alias("create_id"),
                                            F.col("ts").alias("create_ts"), F.col("_next.k").alias("pay_id"),
                                            F.col("_next.t").alias("pay_ts"))
    timeouts = pairs.where(~F.col("matched")).select(
        "order_id", "user_id", F.col("event_id").alias("create_id"), F.col("ts").alias("create_ts"),
        (F.col("ts") + F.lit(within_ms)).alias("deadline"))
    return matches, timeouts


def order_payment_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each order creation paired with the order's first later payment within fifteen minutes."""
    return order_payment_outputs(spark, root)[0]


def unpaid_order_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """Order creations with no payment within fifteen minutes, at their deadline."""
    return order_payment_outputs(spark, root)[1]


_FIRST_PAY_SQL = """
WITH e AS (SELECT * FROM order_events WHERE order_id IS NOT NULL AND event_type IN ('create', 'pay')),
c AS (SELECT * FROM e WHERE event_type = 'create'),
p AS (SELECT * FROM e WHERE event_type = 'pay'),
f AS (
  SELECT c.order_id, c.user_id, c.event_id AS create_id, c.ts AS create_ts, min({'t': p.ts, 'k': p.event_id}) AS nx
  FROM c LEFT JOIN p ON p.order_id = c.order_id AND (p.ts > c.ts OR (p.ts = c.ts AND p.event_id > c.event_id))
  GROUP BY c.order_id, c.user_id, c.event_id, c.ts
)
"""

ORDER_PAYMENT_MATCHES_SQL = _FIRST_PAY_SQL + """
SELECT order_id, user_id, create_id, create_ts, nx.k AS pay_id, nx.t AS pay_ts FROM f WHERE nx.t - create_ts < 900000
"""

UNPAID_ORDER_TIMEOUTS_SQL = _FIRST_PAY_SQL + """
SELECT order_id, user_id, create_id, create_ts, create_ts + 900000 AS deadline FROM f
WHERE nx.t IS NULL OR nx.t - create_ts >= 900000
"""


def login_breach_suspects(spark: SparkSession, root: str, n: int = 3, within_ms: int = 10_000) -> DataFrame:
    """Successful logins right after ``n`` or more failures, the last ``n`` of them quick: a sign of a guessed password.

    Rows are numbered per account by a bucketed scan. A run of failures lies between two numbers, so its first row and the
    ``n``-th row before the success are found by account and number, and a busy account stays spread over tasks.
    """
    order = ["ts", "login_id"]
    rows = with_bucket(read_table(spark, root, "login_events"), "ts")
    numbered = running(rows, ["user_id"], order, [("no", "count", F.lit(1))], keep_keys=True)
    other = F.when(F.col("event_type") != "fail", F.col("no"))
    known = drop_key_columns(running(numbered, ["user_id"], order, [("other", "max", other)], inclusive=False))
    suspects = (known.select("*", (F.col("no") - 1 - F.coalesce("other", F.lit(0))).alias("failures"))
                .where((F.col("event_type") == "success") & (F.col("failures") >= n)))
    at = lambda name: known.select("user_id", F.col("no").alias(f"{name}_no"), F.col("ts").alias(name))
    found = (suspects.withColumn("quick_no", F.col("no") - n).withColumn("first_fail_ts_no", F.col("no") - F.col("failures"))
             .join(at("quick"), ["user_id", "quick_no"]).join(at("first_fail_ts"), ["user_id", "first_fail_ts_no"]))
    return found.where(F.col("ts") - F.col("quick") < within_ms).select(
        "login_id", "user_id", "ip", "ts", "failures", "first_fail_ts")


LOGIN_BREACH_SUSPECTS_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS no, lag(ts, 3) OVER w AS third FROM login_events
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)),
o AS (SELECT *, coalesce(max(CASE WHEN event_type <> 'fail' THEN no END) OVER (
        PARTITION BY user_id ORDER BY no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS other FROM r)
SELECT s.login_id, s.user_id, s.ip, s.ts, s.no - 1 - s.other AS failures, f.ts AS first_fail_ts
FROM o s JOIN r f ON f.user_id = s.user_id AND f.no = s.other + 1
WHERE s.event_type = 'success' AND s.no - 1 - s.other >= 3 AND s.ts - s.third < 10000
"""
