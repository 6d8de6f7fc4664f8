"""How visitors move through the shop: the clean click history, the last page before an order, steps from page to page,
and how many visitors come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.scan import BUCKET, running, with_bucket, with_halo
from eventlens.session import new_work_dir
from eventlens.sources.tables import read_table

GAP = 10_000


def first_deliveries(clicks: DataFrame) -> DataFrame:
    """One row per distinct (user_name, url, ts): seq and ingest_ts of its first arrival, and ``copies``."""
    return clicks.groupBy("user_name", "url", "ts").agg(
        F.min("seq").alias("seq"), F.min_by("ingest_ts", "seq").alias("ingest_ts"), F.count(F.lit(1)).alias("copies"))


def clean_click_history(spark: SparkSession, root: str, out_dir: str | None = None, quarantine_dir: str | None = None
                        ) -> DataFrame:
    """Write the clicks without redelivered copies as a table divided by day, and return it read back.

    Clicks without a time go unchanged to the quarantine folder. A second run replaces the days that it writes, so it
    leaves the same table. Raises if copies and quarantined rows do not add up to the input.
    """
    work = new_work_dir(spark, "click-history")
    out_dir, quarantine_dir = out_dir or f"{work}/clicks", quarantine_dir or f"{work}/quarantine"
    clicks = read_table(spark, root, "click_stream")
    clean = first_deliveries(clicks.where(F.col("ts").isNotNull())).select(
        "seq", "user_name", "url", "ts", "ingest_ts", F.expr("CAST(date_from_unix_date(floor(ts / 86400000)) AS DATE)").alias("day"),
        "copies")
    replace = {"partitionOverwriteMode": "dynamic"}
    clean.repartition("day", F.pmod(F.hash("seq"), F.lit(16))).write.mode("overwrite").options(**replace).partitionBy(
        "day").parquet(out_dir)
    clicks.where(F.col("ts").isNull()).write.mode("overwrite").parquet(quarantine_dir)
    history = spark.read.schema(clean.schema).parquet(out_dir).select(*clean.columns)
    kept = (history.agg(F.sum("copies")).first()[0] or 0) + spark.read.parquet(quarantine_dir).count()
    if kept != clicks.count():
        raise RuntimeError(f"{kept} clicks are accounted for, the input has {clicks.count()}")
    return history


CLEAN_CLICK_HISTORY_SQL = """
SELECT min(seq) AS seq, user_name, url, ts, arg_min(ingest_ts, seq) AS ingest_ts,
       CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS copies
FROM click_stream WHERE ts IS NOT NULL GROUP BY user_name, url, ts
"""


def last_click_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Every order creation with its buyer's latest click up to that moment.

    Clicks and orders are put in one order of time, and a running maximum carries the latest click to the orders after it:
    no click is paired with an order, and a busy buyer is split over many tasks.
    """
    clicks = read_table(spark, root, "click_stream", ["seq", "user_name", "url", "ts"]).dropna()
    orders = read_table(spark, root, "order_events").where(F.col("event_type") == "create")
    click = F.struct("ts", "seq", "url")
    rows = clicks.select(F.col("user_name").alias("user_id"), "ts", F.lit(0).alias("kind"), F.col("seq").alias("id"),
                         click.alias("click")).unionByName(
        orders.select("user_id", "ts", F.lit(1).alias("kind"), F.col("event_id").alias("id"), "order_id"), allowMissingColumns=True)
    seen = running(with_bucket(rows, "ts"), ["user_id"], ["ts", "kind", "id"], [("last", "max", "click")])
    return seen.where("kind = 1").select(F.col("id").alias("event_id"), "order_id", "user_id", F.col("ts").alias("order_ts"),
                                         F.col("last.seq").alias("click_seq"), "last.url", F.col("last.ts").alias("click_ts"))


LAST_CLICK_BEFORE_ORDER_SQL = """
WITH c AS (SELECT * FROM click_stream WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT o.event_id, max({'ts': c.ts, 'seq': c.seq, 'url': c.url}) AS l FROM order_events o
      JOIN c ON c.user_name = o.user_id AND c.ts <= o.ts WHERE o.event_type = 'create' GROUP BY 1)
SELECT o.event_id, o.order_id, o.user_id, o.ts AS order_ts, l.seq AS click_seq, l.url AS url, l.ts AS click_ts
FROM order_events o LEFT JOIN m ON m.event_id = o.event_id WHERE o.event_type = 'create'
"""


def page_transition_counts(spark: SparkSession, root: str, gap_ms: int = GAP) -> DataFrame:
    """How often each page directly follows another within ``gap_ms``, with distinct visitors and the share of all
    transitions that leave the first page. Redeliveries count once."""
    clicks = read_table(spark, root, "click_stream", ["seq", "user_name", "url", "ts"]).dropna()
    once = clicks.groupBy("user_name", "url", "ts").agg(F.min("seq").alias("seq"))
    near = with_halo(with_bucket(once, "ts"), ["user_name"], ["ts", "seq"], before=1)
    order = Window.partitionBy("user_name", BUCKET).orderBy("ts", "seq")
    steps = (near.select("*", F.lag("url").over(order).alias("from_url"), F.lag("ts").over(order).alias("from_ts"))
             .where(~F.col("_halo") & (F.col("ts") - F.col("from_ts") <= gap_ms)))
    pairs = steps.groupBy("from_url", F.col("url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_name").alias("visitors"))
    leaving = steps.groupBy("from_url").agg(F.count(F.lit(1)).alias("leaving"))
    return pairs.join(leaving, "from_url").select("from_url", "to_url", "transitions", "visitors",
                                                  (F.col("transitions") / F.col("leaving")).alias("share"))


PAGE_TRANSITION_COUNTS_SQL = """
WITH c AS (SELECT user_name, url, ts, min(seq) AS seq FROM click_stream
           WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT user_name, url AS to_url, ts, lag(url) OVER w AS from_url, lag(ts) OVER w AS p FROM c
      WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq))
SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT user_name) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM s WHERE ts - p <= 10000 GROUP BY from_url, to_url
"""


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Visitors by the day they were first seen, and how many of them click again on each later day."""
    day = F.expr("date_from_unix_date(floor(ts / 86400000))")
    visits = read_table(spark, root, "click_stream", ["user_name", "ts"]).dropna().select("user_name", day.alias("day")).distinct()
    first = visits.groupBy("user_name").agg(F.min("day").alias("cohort_day"))
    counts = (visits.join(first, "user_name").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select("cohort_day", "day_no", "visitors", "cohort_size",
                                                   (F.col("visitors") / F.col("cohort_size")).alias("rate"))


VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT user_name, CAST(epoch_ms(ts) AS DATE) AS d FROM click_stream
           WHERE user_name IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_name, min(d) AS cohort_day FROM v GROUP BY 1),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_day, CAST(v.d - cohort_day AS INTEGER) AS day_no, count(*) AS visitors, cohort_size,
       count(*) / cohort_size AS rate
FROM v JOIN f USING (user_name) JOIN n USING (cohort_day) GROUP BY 1, 2, cohort_size
"""
