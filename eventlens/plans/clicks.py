"""Row-level click jobs: record text, time columns, string hashes, field rows, renames, repartitioning, routing,
branch splits, view queries and unions of click and payment streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import register_string_hash, render_event
from eventlens.operators import routing
from eventlens.session import new_work_dir
from eventlens.sources.lines import parse_click_lines
from eventlens.sources.tables import read_table

PROBE_USER = "relay_probe_07"
PROBE_USER_CASED = "Relay_probe_07"


def _clicks(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "click_stream", list(cols) or None)


def render_click_records(spark: SparkSession, root: str) -> DataFrame:
    """Every click as its record text, for sinks that take plain strings."""
    df = _clicks(spark, root, "seq", "user_name", "url", "ts")
    return df.select("seq", render_event("user_name", "url", "ts").alias("value"))


RENDER_CLICK_RECORDS_SQL = """
SELECT seq, 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timestamp=' || coalesce(CAST(ts AS VARCHAR), 'null') || '}' AS value
FROM click_stream
"""


def processing_time_column(spark: SparkSession, root: str) -> DataFrame:
    """Every click stamped with the job's clock; one value per batch (per micro-batch on a stream)."""
    return _clicks(spark, root, "seq").select("seq", F.current_timestamp().alias("proc_time"))


def string_hash_columns(spark: SparkSession, root: str, function: str = "str_hash") -> DataFrame:
    """The 32-bit base-31 string hash of user and url, computed by a named SQL function."""
    register_string_hash(spark, function)
    df = _clicks(spark, root, "seq", "user_name", "url")
    return spark.sql(f"SELECT seq, {function}(user_name) AS user_hash, {function}(url) AS url_hash FROM {{t}}", t=df)


def click_field_rows(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per click: its user (pos 0), then its URL (pos 1)."""
    out = routing.field_rows(_clicks(spark, root, "seq", "user_name", "url"), ["seq"], ["user_name", "url"])
    return out.select("seq", F.col("pos").cast("int"), "value")


CLICK_FIELD_ROWS_SQL = """
SELECT seq, 0 AS pos, user_name AS value FROM click_stream
UNION ALL SELECT seq, 1, url FROM click_stream
"""


def rename_click_fields(spark: SparkSession, root: str) -> DataFrame:
    """Clicks under new names and order: by name for records (``select``/``alias``) and by position
    for tuples (``toDF``); both give the same frame."""
    by_name = _clicks(spark, root, "seq", "user_name", "url", "ts").select(
        F.col("ts").alias("event_time"), F.col("user_name").alias("uname"), F.col("url").alias("page"),
        F.col("seq").alias("arrival"))
    return by_name.select("event_time", "uname", "page", "arrival").toDF("event_time", "uname", "page", "arrival")


RENAME_CLICK_FIELDS_SQL = "SELECT ts AS event_time, user_name AS uname, url AS page, seq AS arrival FROM click_stream"


def partition_clicks_by_user(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Clicks hash-partitioned by user into ``n`` partitions, with the partition index of each row."""
    return routing.partition_by_key(_clicks(spark, root, "seq", "user_name"), n, ["user_name"]).select(
        "seq", "user_name", "part")


def redistribute_clicks(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Clicks spread evenly (round-robin) over ``n`` partitions, with the partition index of each row."""
    return routing.redistribute(_clicks(spark, root, "seq"), n).select("seq", "part")


def route_click_outputs(spark: SparkSession, root: str, user_a: str = PROBE_USER,
                        user_b: str = PROBE_USER_CASED) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Route clicks by user, first matching rule winning: ``a`` keeps the whole record, ``b`` the triple
    (user_name, url, ts), ``main`` the whole record. Returns the routed frame and one frame per route."""
    df = _clicks(spark, root, "seq", "user_name", "url", "ts")
    routed = routing.route(df, [("a", F.col("user_name") == F.lit(user_a)),
                                ("b", F.col("user_name") == F.lit(user_b))], "main")
    whole = ["seq", "user_name", "url", "ts"]
    return routed, routing.split_routes(routed, {"a": whole, "b": ["user_name", "url", "ts"], "main": whole})


def route_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Route clicks to two side outputs and a main output; each route is written as its own table under a
    fresh folder of the shared work folder, and the routed rows are returned."""
    routed, outputs = route_click_outputs(spark, root)
    out_dir = new_work_dir(spark, "routes")
    for name, frame in outputs.items():
        frame.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return routed.select("route", "seq", "user_name", "url", "ts")


ROUTE_CLICKS_SQL = """
SELECT CASE WHEN user_name = 'relay_probe_07' THEN 'a' WHEN user_name = 'Relay_probe_07' THEN 'b' ELSE 'main' END
       AS route, seq, user_name, url, ts
FROM click_stream
"""


def split_click_outputs(spark: SparkSession, root: str, user_a: str = PROBE_USER,
                        user_b: str = PROBE_USER_CASED) -> dict[str, DataFrame]:
    """Three independent branches: user A, user B, and every row equal to neither (null users included)."""
    df = _clicks(spark, root, "seq", "user_name", "url", "ts")
    user = F.col("user_name")
    return routing.branches(df, {
        "a": user == F.lit(user_a),
        "b": user == F.lit(user_b),
        "rest": ~user.eqNullSafe(F.lit(user_a)) & ~user.eqNullSafe(F.lit(user_b)),
    })


def split_clicks_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Write each branch as its own table under a fresh work folder; return (branch, seq) of every landing."""
    outputs = split_click_outputs(spark, root)
    out_dir = new_work_dir(spark, "branches")
    for name, frame in outputs.items():
        frame.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return routing.union_tagged({n: f.select("seq") for n, f in outputs.items()}, "branch").select("branch", "seq")


SPLIT_CLICKS_BY_USER_SQL = """
SELECT 'a' AS branch, seq FROM click_stream WHERE user_name = 'relay_probe_07'
UNION ALL SELECT 'b', seq FROM click_stream WHERE user_name = 'Relay_probe_07'
UNION ALL SELECT 'rest', seq FROM click_stream
  WHERE user_name IS DISTINCT FROM 'relay_probe_07' AND user_name IS DISTINCT FROM 'Relay_probe_07'
"""


def click_view_queries(spark: SparkSession, root: str, url: str = "/index", user: str = PROBE_USER,
                       view: str = "clicks_by_url") -> DataFrame:
    """Filter clicks by URL with the DataFrame API, register the result as a view, then filter it by user in
    SQL. Both filters reach the Parquet scan as pushed predicates."""
    first = _clicks(spark, root, "seq", "user_name", "url", "ts").where(F.col("url") == F.lit(url))
    first.select("url", "user_name", "ts", "seq").createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, user_name, url, ts FROM {view} WHERE user_name = :user", args={"user": user})


CLICK_VIEW_QUERIES_SQL = """
SELECT seq, user_name, url, ts FROM click_stream WHERE url = '/index' AND user_name = 'relay_probe_07'
"""


def union_click_streams(spark: SparkSession, root: str) -> DataFrame:
    """The typed click table and the parsed raw click lines as one stream, duplicates kept."""
    table = _clicks(spark, root, "user_name", "url", "ts")
    lines, _bad = parse_click_lines(read_table(spark, root, "click_lines"))
    return routing.union_tagged({"table": table, "lines": lines.select("user_name", "url", "ts")})


UNION_CLICK_STREAMS_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM click_lines),
p AS (
  SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM f WHERE len(f) >= 3
)
SELECT user_name, url, ts, 'table' AS source FROM click_stream
UNION ALL
SELECT user_name, url, TRY_CAST(t AS BIGINT), 'lines' FROM p
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""


def merge_payment_streams(spark: SparkSession, root: str) -> DataFrame:
    """The app and provider payment streams, of different shapes, as one stream of one shape."""
    app = read_table(spark, root, "app_payments").withColumn("platform", F.lit(None).cast("string"))
    provider = read_table(spark, root, "provider_payments")
    merged = routing.union_tagged({"app": app, "provider": provider})
    return merged.select("source", "seq", "order_id", "event_type", "platform", "ts")


MERGE_PAYMENT_STREAMS_SQL = """
SELECT 'app' AS source, seq, order_id, event_type, NULL AS platform, ts FROM app_payments
UNION ALL SELECT 'provider', seq, order_id, event_type, platform, ts FROM provider_payments
"""
