"""Word statistics over text lines: tokens per line, word counts, and running counts in reading order.

Tokens are split at single spaces only (see :func:`eventlens.functions.columns.tokens`). The reading order is
``line_no``, then the token's position in its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import tokens
from eventlens.operators.scan import running, with_bucket
from eventlens.sources.lines import read_text
from eventlens.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines", ["line_no", "line"])


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line's list of space-separated tokens."""
    return _lines(spark, root).select("line_no", tokens("line").alias("tokens"))


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_no``, ``position`` (0-based) and ``word``."""
    return lines.select("line_no", F.posexplode(tokens("line")).alias("position", "word"))


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct word over all lines (partial counts are combined before the shuffle)."""
    return word_occurrences(_lines(spark, root)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word in a folder of plain text files."""
    words = read_text(spark, folder).select(F.explode(tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


_TOKENS_SQL = r"""
WITH t AS (
  SELECT line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM text_lines
)
"""

TOKENIZE_LINES_SQL = _TOKENS_SQL + "SELECT line_no, tokens FROM t"

BATCH_WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM t) GROUP BY word"


def running_word_count(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """For every word occurrence in reading order, how often that word has occurred so far.

    A frequent word is a hot key; the count is a bucketed running scan over (line_no, position), so its
    occurrences are counted by many tasks.
    """
    occ = with_bucket(word_occurrences(_lines(spark, root)), "line_no", buckets)
    out = running(occ, ["word"], ["line_no", "position"], [("count", "count", F.lit(1))])
    return out.select("line_no", F.col("position").cast("int"), "word", "count")


RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
, o AS (SELECT line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position, unnest(tokens) AS word FROM t)
SELECT line_no, position, word, count(*) OVER (PARTITION BY word ORDER BY line_no, position
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM o
"""
