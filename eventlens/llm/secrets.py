"""Find secrets in text, with Spark's own functions only.

Known forms (assignments, access keys, long hexadecimal strings) are found by pattern. Other random-looking strings
are found by Shannon entropy: a window slides over every candidate string of a character class, its character counts
are updated by the character that enters and the one that leaves, and a window of high entropy marks the string,
unless an allow-list says that such strings are harmless.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import documents, let

#: kind: (pattern, group whose length counts, least length)
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WINDOW = 20
#: kind: (characters of the class, least entropy of a window in bits per character)
CLASSES = {
    "random_hex": ("0-9A-Fa-f", 2.9),
    "random_text": ("A-Za-z0-9+/_=-", 3.7),
}
#: Harmless strings that look random: plain words and numbers, UUIDs, counting runs, samples.
ALLOWED = (
    r"^[A-Za-z+/_=-]+$|^[0-9+/_=-]+$|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
    r"|0123456789|123456789|abcdefgh|ABCDEFGH|(?i:example|sample|placeholder|dummy)"
)
#: Also harmless: words joined by signs, with up to four digits at the end, unless a capital stands inside a word.
JOINED_WORDS, INNER_CAPITAL = r"^[A-Za-z+/_=-]*+[0-9]{0,4}$", r"[A-Za-z][A-Z]"
#: Long strings are measured, and long lists of matches put together, in stretches of this length.
STRETCH = 256
SPAN = "struct<start:int,kind:int,end:int,text:string>"
#: The first code point of the strings that are counted, and how many code points there are up to "z".
FIRST, CODES = 43, 80


def _matches(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches, left to right, in code points: gaps between matches and matches add up to positions."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found"), counted.alias("counted")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), m["found"].alias("found"), F.length(m["counted"]).alias("counted")))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["found"].alias("text"))
        return F.struct(end.alias("at"), F.when(part["counted"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def joined(parts: Column) -> Column:
        def add_stretch(state: Column, first: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
            return let(F.aggregate(F.slice(parts, first, STRETCH), start, add), lambda x: F.struct(
                x["at"].alias("at"), F.concat(state["lists"], F.array(x["spans"])).alias("lists")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("lists"))
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(STRETCH))
        return F.aggregate(firsts, start, add_stretch, lambda s: F.flatten(s["lists"]))

    return let(parts, joined)


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters ("+" to "z").

    One window's entropy is log2(w) - sum(n * log2(n)) / w over its character counts n; a step changes two counts.
    """
    weigh = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c) - FIRST)
    put = lambda counts, at, n: F.concat(F.slice(counts, 1, at), F.array(n), F.slice(counts, at + 2, CODES))

    def step(state: Column, at: Column) -> Column:
        enters, leaves = F.get(state["codes"], at - 1), F.when(at > window, F.get(state["codes"], at - 1 - window)).otherwise(-1)
        more = F.element_at(state["counts"], enters + 1)
        less = F.when(leaves >= 0, F.get(state["counts"], leaves)).otherwise(0)
        same = enters == leaves
        total = state["total"] + F.when(same, 0.0).otherwise(
            weigh(more + 1) - weigh(more) + F.when(leaves >= 0, weigh(less - 1) - weigh(less)).otherwise(0.0))
        grown = put(state["counts"], enters, more + 1)
        counts = F.when(same, state["counts"]).when(leaves < 0, grown).otherwise(let(grown, lambda g: put(g, leaves, less - 1)))
        return F.struct(state["codes"].alias("codes"), counts.alias("counts"), total.alias("total"),
                        F.when(at >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(codes.alias("codes"), F.array_repeat(F.lit(0), CODES).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(window * math.log2(window)).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step,
                       lambda s: F.lit(math.log2(window)) - s["least"] / window)


def has_random_window(text: Column, bits: float, window: int = WINDOW) -> Column:
    """Whether any ``window`` consecutive characters reach ``bits``; the search ends at the first stretch that has some.

    Each stretch goes on into the next one, so that no window is missed, and the cost grows with the length alone.
    """
    def search(stretches: Column) -> Column:
        beyond = lambda i: F.substring(F.coalesce(F.get(stretches, i + 1), F.lit("")), 1, window - 1)
        return F.exists(F.transform(stretches, lambda s, i: F.concat(s, beyond(i))), lambda s: window_entropy(s, window) >= bits)

    return let(F.regexp_extract_all(text, F.lit(f".{{1,{STRETCH}}}"), F.lit(0)), search)


def _random(bits: float) -> Callable[[Column], Column]:
    def test(span: Column) -> Column:
        text = span["text"]
        allowed = text.rlike(ALLOWED) | (text.rlike(JOINED_WORDS) & ~text.rlike(INNER_CAPITAL))
        return ~allowed & has_random_window(text, bits)
    return test


def _of_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def secret_spans(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, text, known (spans of known forms) and random (further spans of high entropy) for every row.

    Spans are in code points, end exclusive. Null texts count as empty. A random span that touches a known one is left
    out. Equal rows get equal spans. Whole texts are searched, however long; the cost grows with their length.
    """
    text = F.col("text")
    none = F.array().cast(f"array<{SPAN}>")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # Cheap tests first: most texts hold none of these.
    may_hold = {"assign": text.rlike("[:=]"), "access": text.contains("AKIA"), "hex": text.rlike("[0-9a-f]{16}")}
    for number, (kind, (pattern, group, least)) in enumerate(KNOWN.items()):
        rows = rows.withColumn(kind, F.when(may_hold[kind], _matches(text, number, pattern, group, least)).otherwise(none))
    for number, (kind, (members, bits)) in enumerate(CLASSES.items(), len(KNOWN)):
        run = f"(?<![{members}])[{members}]{{{WINDOW},}}"
        rows = rows.withColumn(kind, F.when(text.rlike(run), F.filter(_matches(text, number, run), _random(bits))).otherwise(none))
    rows = rows.select("id", "text", F.array_sort(F.concat(*KNOWN)).alias("known"), *CLASSES)
    apart = lambda of: lambda s: ~F.exists(of, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    hexadecimal, other = CLASSES
    rows = rows.withColumn(hexadecimal, F.filter(hexadecimal, apart(F.col("known"))))
    return rows.select("id", "text", "known", F.concat(hexadecimal, F.filter(
        other, apart(F.concat("known", hexadecimal)))).alias("random"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, [*KNOWN, *CLASSES]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_root: str) -> DataFrame:
    """Count the secrets of every document by form and list where they and other random strings stand."""
    spans = secret_spans(documents(spark, tables_root))
    counts = [F.size(F.filter("known", _of_kind(n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(KNOWN)]
    return spans.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"))
