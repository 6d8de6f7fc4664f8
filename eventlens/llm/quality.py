"""Quality rules whose thresholds follow each language and source.

Measures of every document (symbols, repeated lines and passages, word length, capitals) go into mergeable quantile
sketches per language and source. A sketch counts values in bins of equal relative width. Counts add up to the same sums
in any order, so a text gets the same verdict in every run. Fences far outside the middle half of a group replace fixed
cutoffs; the smaller a group, the more it borrows from the merged sketches of its language. The fences are joined back to
the documents and filter them.

Null languages and sources are groups like any other. Repeated rows count, and are judged, each for themselves; a value on a
fence passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.frames import batch, documents, staged
from eventlens.llm.words import Texts, space_words, span_hashes, text_pieces, window_hashes

#: measure: (numerator, denominator, least distance of a fence from the median). Only high values count against a
#: text, except for the word length, where low ones do too.
MEASURES = {
    "symbol_share": ("n_symbols", "n_words", 0.15),
    "repeated_line_share": ("n_dup_lines", "n_lines", 0.25),
    "repeated_word_share": ("n_repeat_words", "n_words", 0.2),
    "capital_share": ("n_capitals", "word_chars", 0.35),
    "word_length": ("word_chars", "n_words", 3.0),
}
#: A fence lies this many times the middle half's width beyond it.
REACH = 6.0
#: A group of fewer texts takes its quartiles from its language in proportion to what it lacks.
SMALL_GROUP = 50
#: Each bin of a sketch ends at this multiple of its beginning, so a quantile is off by a hundredth of itself at most.
STEP = 1.02
#: The bin of zero.
ZERO = -(1 << 20)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def _repeats(owner: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For values grouped by text: whether each equals an earlier one, and any other one, of its text."""
    key = hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    later, any_other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return later, any_other


def measure(texts: Texts, window: int = 8) -> dict[str, np.ndarray]:
    """The counts of each text, by name."""
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[texts.offsets])
    starts, ends, counts = texts.cut(space_words())
    inside = space_words()[texts.data]
    first_byte = (texts.data & 0xC0) != 0x80
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True
    # Words in a window of words that the text has more than once.
    owner = np.repeat(np.arange(texts.count), counts)
    windows = window_hashes(span_hashes(texts.data, starts, ends), window)
    whole = np.flatnonzero(owner[:len(windows)] == owner[len(owner) - len(windows):])
    _, twice = _repeats(owner[whole], windows[whole], texts.count)
    edge = np.zeros(len(owner) + 1, np.int64)
    edge[whole[twice]] += 1
    edge[whole[twice] + window] -= 1
    repeated = np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=texts.count)
    # Lines with a word, compared byte by byte.
    not_break = np.ones(256, bool)
    not_break[10] = False
    line_start, line_end, lines = texts.cut(not_break)
    words_before = np.searchsorted(starts, line_start)
    full = np.searchsorted(starts, line_end) > words_before
    line_owner = np.repeat(np.arange(texts.count), lines)[full]
    later, _ = _repeats(line_owner, span_hashes(texts.data, line_start, line_end)[full], texts.count)
    return {"n_words": counts, "word_chars": per_text(inside & first_byte), "n_symbols": per_text(symbols[texts.data]),
            "n_lines": np.bincount(line_owner, minlength=texts.count),
            "n_dup_lines": np.bincount(line_owner[later], minlength=texts.count), "n_repeat_words": repeated,
            "n_capitals": per_text((texts.data >= 65) & (texts.data <= 90))}


def measured(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
             group_columns: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """id, lang, source and the counts of every row; a null text has none of anything."""
    rows = docs.select(F.col(id_column).alias("id"), *(F.col(c).cast("string").alias(n) for c, n in zip(
        group_columns, ("lang", "source"), strict=True)), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for texts in text_pieces(part.column(3)):
                found = measure(texts)
                own = part.slice(texts.first, texts.count)
                yield batch(["id", "lang", "source", *COUNTS], [*own.columns[:3], *(found[c].astype(np.int64) for c in COUNTS)])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang string, source string, "
                           + ", ".join(f"{c} long" for c in COUNTS))


def _share(name: str) -> Column:
    part, whole, _ = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def sketches(counts: DataFrame) -> DataFrame:
    """For each lang, source and measure (by number): how many texts ``n`` have a value in each ``bin``."""
    values = counts.where("n_words > 0").select("lang", "source", F.posexplode(F.array(*map(_share, MEASURES))).alias("measure", "value"))
    place = F.ceil(F.log("value") / math.log(STEP)).cast("int")
    return values.groupBy("lang", "source", "measure", F.when(F.col("value") > 0, place).otherwise(ZERO).alias("bin")).agg(
        F.count("*").alias("n"))


def quartiles(sketch: DataFrame, *keys: str) -> DataFrame:
    """The number of texts ``size`` and their quartiles ``low``, ``middle`` and ``high`` for each of the keys and measure."""
    group = Window.partitionBy(*keys, "measure")
    value = F.when(F.col("bin") == ZERO, 0.0).otherwise(F.pow(F.lit(STEP), F.col("bin")) * (2 / (1 + STEP)))
    counted = sketch.select(*keys, "measure", value.alias("value"), F.sum("n").over(group).alias("size"),
                            F.sum("n").over(group.orderBy("bin")).alias("up_to"))
    return counted.groupBy(*keys, "measure").agg(F.max("size").alias("size"), *(
        F.min(F.when(F.col("up_to") >= q * F.col("size"), F.col("value"))).alias(name)
        for name, q in (("low", 0.25), ("middle", 0.5), ("high", 0.75))))


def fences(counts: DataFrame) -> DataFrame:
    """For each (lang, source): an array per measure with its lowest and highest accepted value."""
    sketch = staged(sketches(counts), "sketches")
    merged = sketch.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n"))
    own, language = quartiles(sketch, "lang", "source").alias("own"), quartiles(merged, "lang").alias("language")
    joined = own.join(language, F.col("own.lang").eqNullSafe(F.col("language.lang"))
                      & (F.col("own.measure") == F.col("language.measure")))
    part = F.least(F.col("own.size") / SMALL_GROUP, F.lit(1.0))
    limits = joined.select("own.lang", "own.source", "own.measure", *(
        (part * F.col(f"own.{q}") + (1 - part) * F.col(f"language.{q}")).alias(q) for q in ("low", "middle", "high")))
    out = []
    for i, (m, (_, _, least)) in enumerate(MEASURES.items()):
        reach = F.greatest((F.col("high") - F.col("low")) * REACH, F.lit(least))
        lowest = F.col("middle") - reach if m == "word_length" else F.lit(float("-inf"))
        out.append(F.max(F.when(F.col("measure") == i, F.array(lowest, F.col("middle") + reach))).alias(f"fence_{m}"))
    return limits.groupBy("lang", "source").agg(*out)


def judged(counts: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or too much repeated) and ``kept`` (passes that and its group's fences)."""
    limits = fences(counts).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    rows = counts.join(limits, counts["lang"].eqNullSafe(limits["of_lang"])
                       & counts["source"].eqNullSafe(limits["of_source"]), "left")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    inside = [_share(m).between(F.get(f"fence_{m}", F.lit(0)), F.get(f"fence_{m}", F.lit(1))) for m in MEASURES]
    verdict = inside[0]
    for one in inside[1:]:
        verdict = verdict & one
    return rows.select(*counts.columns, failed.alias("base_failed"), (~failed & F.coalesce(verdict, F.lit(False))).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Measure every document and say whether it passes the rules of its language and source."""
    counts = staged(measured(documents(spark, tables_root)), "measures")
    return judged(counts).select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                 "n_repeat_words", "base_failed", "kept")
