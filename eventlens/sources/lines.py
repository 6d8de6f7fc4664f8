"""Click records as raw text lines: parsing, quarantine of bad lines, and headerless CSV.

A click line is meant to be ``user, url, ts``. Parsing is native Spark (``split``, ``regexp_replace``,
``try_cast``), so bad lines never raise; they are routed to a quarantine output instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import parse_long, trim_control

CLICK_CSV_SCHEMA = "user_name STRING, url STRING, ts STRING"


def parse_click_lines(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``line`` at every comma and trim each field of characters up to U+0020.

    A line is valid with at least three fields and a base-10 64-bit integer (optional sign) as the third;
    further fields are ignored. Returns (clicks with ``user_name``, ``url``, ``ts`` and all other input
    columns, invalid input rows unchanged). Every input row lands in exactly one output.
    """
    fields = F.split(F.col(line), ",", -1)
    parsed = (df.withColumn("_f", fields)
              .withColumn("_ts", F.when(F.size("_f") >= 3, parse_long(trim_control(F.col("_f")[2])))))
    valid = parsed.where(F.col("_ts").isNotNull())
    clicks = valid.select(*[c for c in df.columns if c != line],
                          trim_control(F.col("_f")[0]).alias("user_name"),
                          trim_control(F.col("_f")[1]).alias("url"), F.col("_ts").alias("ts"))
    bad = parsed.where(F.col("_ts").isNull()).select(*df.columns)
    return clicks, bad


def csv_clicks(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines read as a headerless, unquoted CSV table ``user, url, ts``.

    A trailing carriage return is not part of a line. String fields keep their spaces exactly; the number is
    read from the third field trimmed of spaces. Lines without exactly three fields or with a third field
    that is not a signed 64-bit integer are skipped.
    """
    text = F.regexp_replace(F.col(line), "\r\\z", "")
    options = {"quote": "\u0000", "escape": "\u0000", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    rows = (df.select(text.alias("_line"))
            .where(F.size(F.split(F.col("_line"), ",", -1)) == 3)
            .select(F.from_csv(F.col("_line"), CLICK_CSV_SCHEMA, options).alias("r")))
    typed = rows.select(F.coalesce(F.col("r.user_name"), F.lit("")).alias("user_name"),
                        F.coalesce(F.col("r.url"), F.lit("")).alias("url"),
                        parse_long(F.trim(F.coalesce(F.col("r.ts"), F.lit("")))).alias("ts"))
    return typed.where(F.col("ts").isNotNull())


def read_text(spark, path: str, stream: bool = False) -> DataFrame:
    """Lines of text files as rows of one string column ``line`` (a batch table or a stream of new files).

    A line ends at a newline only; one carriage return right before it belongs to the line end, any other is text.
    """
    reader = (spark.readStream if stream else spark.read).option("lineSep", "\n")
    return reader.text(path).select(F.regexp_replace("value", "\r\\z", "").alias("line"))


def read_click_csv(spark, path: str, stream: bool = False) -> DataFrame:
    """Headerless CSV files of ``user, url, ts`` as a typed table: string fields keep their spaces, the time
    is trimmed and parsed (a padded number still parses), and unparsable times become null."""
    options = {"header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    reader = (spark.readStream if stream else spark.read).schema(CLICK_CSV_SCHEMA).options(**options)
    raw = reader.csv(path)
    return raw.select("user_name", "url", parse_long(F.trim(F.col("ts"))).alias("ts"))


def topic_csv_table(messages: DataFrame, schema: str = CLICK_CSV_SCHEMA) -> DataFrame:
    """Message values parsed as CSV records into a typed table (all fields read as text, then the time
    trimmed and parsed), for topics that carry CSV."""
    parsed = messages.select(F.from_csv(F.col("value").cast("string"), schema,
                                        {"ignoreLeadingWhiteSpace": "false",
                                         "ignoreTrailingWhiteSpace": "false"}).alias("r")).select("r.*")
    if "ts" in parsed.columns:
        parsed = parsed.withColumn("ts", parse_long(F.trim(F.col("ts"))))
    return parsed


def topic_click_table(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages whose values are CSV click records: (typed rows ``user_name``, ``url``, ``ts``; messages that do not fit).

    Every comma separates fields and no field is quoted. Text keeps its spaces, an empty field is empty text, and one
    trailing carriage return is not part of a record. A record has exactly three fields, the third a signed 64-bit integer.
    """
    record = F.regexp_replace(F.col("value").cast("string"), "\r\\z", "")
    parsed = messages.withColumn("_f", F.split(record, ",", -1)).withColumn(
        "_ts", F.when(F.size("_f") == 3, parse_long(F.trim(F.get("_f", F.lit(2))))))
    rows = parsed.where(F.col("_ts").isNotNull()).select(
        F.get("_f", F.lit(0)).alias("user_name"), F.get("_f", F.lit(1)).alias("url"), F.col("_ts").alias("ts"))
    return rows, parsed.where(F.col("_ts").isNull()).select(*messages.columns)
