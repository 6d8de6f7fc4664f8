"""Native column expressions used across the jobs.

All times are epoch milliseconds (``bigint``) unless a name says otherwise. Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_millis(ts: str | Column) -> Column:
    """Epoch milliseconds to an event-time instant with millisecond precision."""
    return F.timestamp_millis(_c(ts))


def event_time_seconds(ts: str | Column) -> Column:
    """Epoch milliseconds to an instant cut down to the whole second (negative times go to the earlier second)."""
    return F.timestamp_seconds(F.floor(_c(ts) / F.lit(1000)))


def window_start(ts: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window holding ``ts``: windows are ``[start, start + size)`` aligned to the epoch
    plus ``offset_ms``; the remainder is taken non-negative, so times before the epoch work too."""
    t = _c(ts)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def window_end(ts: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    return window_start(ts, size_ms, offset_ms) + F.lit(size_ms)


def string_hash(s: str | Column) -> Column:
    """The classic 32-bit base-31 string hash over UTF-16 code units (as ``java.lang.String.hashCode``).

    h = 31 * h + unit, modulo 2^32, read as a signed 32-bit value. Characters outside the basic plane count as
    two units. Null gives null. Folding modulo 2^32 after every step keeps ANSI mode from raising on overflow.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_c(s), "UTF-16BE")), F.lit("(.{4})"), 1)
    folded = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * F.lit(31) + F.conv(u, 16, 10).cast("bigint"), F.lit(4294967296)),
    )
    signed = F.when(folded >= F.lit(2147483648), folded - F.lit(4294967296)).otherwise(folded).cast("int")
    return F.when(_c(s).isNull(), F.lit(None).cast("int")).otherwise(signed)


_HASH_FOLD_SQL = ("aggregate(regexp_extract_all(hex(encode(s, 'UTF-16BE')), '(.{4})', 1), CAST(0 AS BIGINT), "
                  "(acc, u) -> pmod(acc * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296))")


def register_string_hash(spark: SparkSession, name: str = "str_hash") -> str:
    """Register the string hash as a temporary SQL function ``name(s STRING) RETURNS INT``."""
    h = _HASH_FOLD_SQL
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
        f"CASE WHEN s IS NULL THEN CAST(NULL AS INT) "
        f"ELSE CAST(({h}) - CASE WHEN ({h}) >= 2147483648 THEN 4294967296 ELSE 0 END AS INT) END"
    )
    return name


def tokens(line: str | Column, sep: str = " ") -> Column:
    """Split a line at every ``sep`` character (one character, no regex).

    Leading and inner empty tokens stay; trailing empty tokens are dropped; an empty line gives ``['']`` and a
    line made only of separators gives ``[]``. Tabs, carriage returns and punctuation stay inside tokens.
    """
    c = _c(line)
    pattern = "\\Q" + sep + "\\E"
    trimmed = F.regexp_replace(c, "(" + pattern + ")+\\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, pattern, -1)))


def render_event(user: str | Column, url: str | Column, ts: str | Column) -> Column:
    """A click as its record text ``Event{user='U', url='L', timestamp=T}``; a null is written as ``null``."""
    def txt(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(F.lit("Event{user='"), txt(_c(user)), F.lit("', url='"), txt(_c(url)),
                    F.lit("', timestamp="), txt(_c(ts)), F.lit("}"))


def trim_control(c: str | Column) -> Column:
    """Trim leading and trailing characters with code point at most U+0020 (spaces, tabs, line ends)."""
    return F.regexp_replace(_c(c), "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


LONG_PATTERN = "^[+-]?[0-9]+\\z"


def parse_long(c: str | Column) -> Column:
    """A base-10 integer with an optional sign, or null when the text is not one or does not fit 64 bits."""
    text = _c(c)
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))


def csv_field(c: str | Column) -> Column:
    """One CSV field: null as empty text; quoted, with inner quotes doubled, when it holds a comma, a double
    quote, a line break, or a leading or trailing space; otherwise as is."""
    text = _c(c).cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]|^ | \\z')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_record(*cols: str | Column) -> Column:
    """A CSV record (no header, no line break) of the given columns in order."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
