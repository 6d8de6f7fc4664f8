"""Join jobs: clicks with order events by window and by interval, click-to-order conversion per URL, a daily
view-order-payment funnel, and the reconciliation of the shop app's payments with the provider's confirmations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import window_start
from eventlens.operators import joins
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table

SIZE = 10_000
HORIZON = 10 * 60_000
WAIT = 10_000
HOUR = 3_600_000
DAY = 86_400_000


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_stream", ["seq", "user_name", "url", "ts"])


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_events", ["event_id", "user_id", "event_type", "ts"]).select(
        "event_id", "user_id", "event_type", F.col("ts").alias("order_ts"))


def window_join_clicks_orders(spark: SparkSession, root: str, size_ms: int = SIZE) -> DataFrame:
    """Every click paired with every order event of the same user in the same tumbling window."""
    j = joins.window_join(_clicks(spark, root), _orders(spark, root), "user_name", "user_id", "ts", "order_ts", size_ms)
    return j.select("user_name", "window_start", F.col("seq").alias("click_seq"), "url", F.col("ts").alias("click_ts"),
                    F.col("event_id").alias("order_event_id"), "order_ts")


WINDOW_JOIN_CLICKS_ORDERS_SQL = """
SELECT c.user_name, c.ts - (((c.ts % 10000) + 10000) % 10000) AS window_start, c.seq AS click_seq, c.url,
       c.ts AS click_ts, o.event_id AS order_event_id, o.ts AS order_ts
FROM click_stream c JOIN order_events o
  ON c.user_name = o.user_id
 AND c.ts - (((c.ts % 10000) + 10000) % 10000) = o.ts - (((o.ts % 10000) + 10000) % 10000)
"""


def interval_join_clicks_orders(spark: SparkSession, root: str, lower_ms: int = -SIZE,
                                upper_ms: int = SIZE) -> DataFrame:
    """Every click paired with every order event of the same user within [-10 s, +10 s] of it."""
    j = joins.interval_join(_clicks(spark, root), _orders(spark, root), "user_name", "user_id", "ts", "order_ts",
                            lower_ms, upper_ms)
    return j.select("user_name", F.col("seq").alias("click_seq"), "url", F.col("ts").alias("click_ts"),
                    F.col("event_id").alias("order_event_id"), "order_ts")


INTERVAL_JOIN_CLICKS_ORDERS_SQL = """
SELECT c.user_name, c.seq AS click_seq, c.url, c.ts AS click_ts, o.event_id AS order_event_id, o.ts AS order_ts
FROM click_stream c JOIN order_events o
  ON c.user_name = o.user_id AND o.ts BETWEEN c.ts - 10000 AND c.ts + 10000
"""


def click_to_order_conversion(spark: SparkSession, root: str, horizon_ms: int = HORIZON) -> DataFrame:
    """Per URL, the share of clicks followed by an order creation by the same user within the horizon."""
    clicks = _clicks(spark, root).where(F.col("url").isNotNull() & F.col("ts").isNotNull())
    creates = _orders(spark, root).where(F.col("event_type") == F.lit("create")).select("user_id", "order_ts")
    converted = joins.interval_join(clicks, creates, "user_name", "user_id", "ts", "order_ts", 0, horizon_ms,
                                    how="left_semi")
    totals = clicks.groupBy("url").agg(F.count(F.lit(1)).alias("clicks"))
    conv = converted.groupBy("url").agg(F.count(F.lit(1)).alias("converted"))
    out = totals.join(conv, "url", "left").select(
        "url", "clicks", F.coalesce("converted", F.lit(0)).alias("converted"))
    return out.withColumn("rate", (F.col("converted") / F.col("clicks")).cast("double"))


CLICK_TO_ORDER_CONVERSION_SQL = """
WITH c AS (SELECT * FROM click_stream WHERE url IS NOT NULL AND ts IS NOT NULL),
k AS (
  SELECT c.seq, c.url, EXISTS (SELECT 1 FROM order_events o WHERE o.event_type = 'create'
                              AND o.user_id = c.user_name AND o.ts BETWEEN c.ts AND c.ts + 600000) AS conv
  FROM c
)
SELECT url, count(*) AS clicks, count(*) FILTER (WHERE conv) AS converted,
       (count(*) FILTER (WHERE conv)) / count(*) AS rate
FROM k GROUP BY url
"""


STATUS_NAMES = {"matched": "matched", "right_missing": "provider_missing", "left_missing": "app_missing"}


def _reconciled(app: DataFrame, provider: DataFrame, wait_ms: int) -> DataFrame:
    rec = joins.reconcile(app.where(F.col("event_type") == "pay"), provider, "order_id", "ts", "seq", wait_ms)
    status = F.create_map(*[F.lit(x) for kv in STATUS_NAMES.items() for x in kv])[F.col("status")]
    return rec.select("order_id", status.alias("status"), F.col("left_seq").alias("app_seq"),
                      F.col("right_seq").alias("provider_seq"), "report_ts")


def payment_reconciliation(spark: SparkSession, root: str, wait_ms: int = WAIT, out_dir: str | None = None) -> DataFrame:
    """Every app payment and provider confirmation exactly once: matched pairs and unmatched events.

    The result is worked out once. Matches go to ``out_dir/matched``, unmatched events to ``out_dir/warnings``, and both are
    returned.
    """
    out_dir = out_dir or new_work_dir(spark, "reconciliation")
    found = _reconciled(read_table(spark, root, "app_payments"), read_table(spark, root, "provider_payments"), wait_ms)
    found.write.parquet(f"{out_dir}/all")
    stored = spark.read.schema(found.schema).parquet(f"{out_dir}/all")
    stored.where(F.col("status") == "matched").write.parquet(f"{out_dir}/matched")
    stored.where(F.col("status") != "matched").write.parquet(f"{out_dir}/warnings")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/matched", f"{out_dir}/warnings")


def provider_settlement_report(spark: SparkSession, root: str, wait_ms: int = WAIT) -> DataFrame:
    """Per UTC day and payment platform: confirmations received, how many match a payment of the shop app, and by how many
    milliseconds they follow it on average."""
    app, provider = read_table(spark, root, "app_payments"), read_table(spark, root, "provider_payments")
    matches = _reconciled(app, provider, wait_ms).where(F.col("status") == "matched").select("app_seq", "provider_seq")
    paid = matches.join(app.select(F.col("seq").alias("app_seq"), F.col("ts").alias("app_ts")), "app_seq")
    events = provider.join(paid.select(F.col("provider_seq").alias("seq"), "app_ts"), "seq", "left")
    day = F.expr("date_from_unix_date(floor(ts / 86400000))").alias("day")
    counts = events.groupBy(day, "platform").agg(
        F.count(F.lit(1)).alias("received"), F.count("app_ts").alias("matched"),
        F.avg(F.col("ts") - F.col("app_ts")).alias("avg_delay_ms"))
    return counts.select("day", "platform", "received", "matched", (F.col("received") - F.col("matched")).alias("app_missing"),
                         "avg_delay_ms")


def funnel_conversion(spark: SparkSession, root: str, prefix: str = "/item", horizon_ms: int = HOUR) -> DataFrame:
    """Per UTC day: users who viewed an item page, users who created an order within the horizon after one of
    their item views, and users whose such order was paid within the horizon after its creation.

    Each stage is a semi-join on (key, time bucket), so a user with many views and orders never produces
    view-order pairs; distinct users are counted per day with partial aggregation.
    """
    views = (read_table(spark, root, "click_stream", ["user_name", "url", "ts"])
             .where(F.col("url").startswith(prefix) & F.col("user_name").isNotNull() & F.col("ts").isNotNull()))
    orders = read_table(spark, root, "order_events", ["user_id", "order_id", "event_type", "ts"])
    creates = orders.where((F.col("event_type") == "create") & F.col("user_id").isNotNull())
    pays = orders.where(F.col("event_type") == "pay").select(F.col("order_id").alias("pay_order"),
                                                               F.col("ts").alias("pay_ts"))
    viewed_ts = views.select(F.col("user_name").alias("viewer"), F.col("ts").alias("view_ts"))
    ordered = joins.interval_join(creates, viewed_ts, "user_id", "viewer", "ts", "view_ts", -horizon_ms, 0,
                                  how="left_semi")
    paid = joins.interval_join(ordered.where(F.col("order_id").isNotNull()), pays, "order_id", "pay_order", "ts",
                               "pay_ts", 0, horizon_ms, how="left_semi")

    def per_day(df, user: str, name: str):
        return (df.withColumn("day_start", window_start("ts", DAY)).groupBy("day_start")
                .agg(F.count_distinct(user).alias(name)))

    out = (per_day(views, "user_name", "viewers")
           .join(per_day(ordered, "user_id", "orderers"), "day_start", "full")
           .join(per_day(paid, "user_id", "payers"), "day_start", "full"))
    return out.select("day_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("viewers", "orderers", "payers")])


FUNNEL_CONVERSION_SQL = """
WITH v AS (SELECT user_name, ts FROM click_stream
           WHERE starts_with(url, '/item') AND user_name IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT * FROM order_events WHERE event_type = 'create' AND user_id IS NOT NULL),
o AS (SELECT * FROM c WHERE EXISTS (SELECT 1 FROM v WHERE v.user_name = c.user_id
                                   AND v.ts BETWEEN c.ts - 3600000 AND c.ts)),
p AS (SELECT * FROM o WHERE o.order_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM order_events e WHERE e.event_type = 'pay' AND e.order_id = o.order_id
        AND e.ts BETWEEN o.ts AND o.ts + 3600000)),
dv AS (SELECT ts - (((ts % 86400000) + 86400000) % 86400000) AS d, count(DISTINCT user_name) AS n FROM v GROUP BY 1),
dov AS (SELECT ts - (((ts % 86400000) + 86400000) % 86400000) AS d, count(DISTINCT user_id) AS n FROM o GROUP BY 1),
dp AS (SELECT ts - (((ts % 86400000) + 86400000) % 86400000) AS d, count(DISTINCT user_id) AS n FROM p GROUP BY 1),
days AS (SELECT d FROM dv UNION SELECT d FROM dov UNION SELECT d FROM dp)
SELECT days.d AS day_start, coalesce(dv.n, 0) AS viewers, coalesce(dov.n, 0) AS orderers, coalesce(dp.n, 0) AS payers
FROM days LEFT JOIN dv ON dv.d = days.d LEFT JOIN dov ON dov.d = days.d LEFT JOIN dp ON dp.d = days.d
"""
