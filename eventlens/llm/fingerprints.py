"""Fingerprint documents by their paragraphs, and find what differs between two versions, with Spark's functions only.

A fingerprint is an invertible Bloom lookup table. Every paragraph's digest is added to one cell in each of three
groups of cells; a cell keeps a count and sums. Subtracting two fingerprints cancels what both texts share. A cell
left with copies of one digest gives that digest away; taking it out of its other cells opens more of them, until
nothing is left. A difference too large for that is tried again with more cells: the digests are split by hash over
several tables, each peeled as a row of its own, so a text of any length needs no large array of cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.frames import documents, let, staged
from eventlens.operators.scan import quantile_splits

GROUPS, SLOTS = 3, 10
CELLS = GROUPS * SLOTS
#: A paragraph is a line; a line of more than 100 characters goes on as a new paragraph after the next sentence end.
PARAGRAPH = r"[^\n]{1,100}+[^\n.!?]*+[.!?]*+"
#: Digests are kept in parts of 31 bits, so that sums over all paragraphs of any text fit in 64.
PART = (1 << 31) - 1
FIELDS = ("n", "a", "b", "check")
#: A failed table is split over at most this many.
MOST_PARTS = 64


def _whole(x: Column, n: Column) -> Column:
    return F.call_function("div", x, n)


def paragraph_digests(text: Column) -> Column:
    """64-bit digests of a text's paragraphs, repeats included; blank ones do not count, null has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.transform(F.filter(pieces, lambda p: p.rlike(r"[^\x20\x09-\x0D]")), lambda p: F.xxhash64(p))


def _check(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b).bitwiseAND(PART)


def _entry(a: Column, b: Column, n: Column) -> Column:
    """n copies of a digest, with its check and its cell in each group."""
    cells = [(F.pmod(F.xxhash64(F.lit(g), a, b), F.lit(SLOTS)) + g * SLOTS).cast("int").alias(f"cell{g}") for g in range(GROUPS)]
    return F.struct(a.alias("a"), b.alias("b"), n.alias("n"), _check(a, b).alias("check"), *cells)


def sketch(digests: Column) -> Column:
    """The cells that hold an array of digests."""
    def entry(digest: Column) -> Column:
        return _entry(digest.bitwiseAND(PART), F.shiftright(digest, 32).bitwiseAND(PART), F.lit(1).cast("long"))

    def add(cell: Column, e: Column) -> Column:
        return F.struct((cell["n"] + 1).alias("n"), *[(cell[f] + e[f]).alias(f) for f in FIELDS[1:]])

    empty = F.struct(*[F.lit(0).cast("long").alias(f) for f in FIELDS])

    def group(entries: Column, g: int) -> Column:
        return F.transform(F.sequence(F.lit(g * SLOTS), F.lit((g + 1) * SLOTS - 1)),
                           lambda i: F.aggregate(F.filter(entries, lambda e: e[f"cell{g}"] == i), empty, add))

    return let(F.transform(digests, entry), lambda entries: F.concat(*[group(entries, g) for g in range(GROUPS)]))


def as_text(cells: Column) -> Column:
    """A sketch as text: hexadecimal numbers, cells apart by a dot, empty cells as nothing."""
    return F.array_join(F.transform(cells, lambda c: F.when(c["n"] == 0, "").otherwise(
        F.concat_ws("-", *[F.lower(F.hex(c[f])) for f in FIELDS]))), ".")


def from_text(text: Column) -> Column:
    """The sketch that ``as_text`` wrote, so that stored fingerprints can be compared without their texts."""
    number = lambda parts, i: F.coalesce(F.conv(F.get(parts, F.lit(i)), 16, 10).cast("long"), F.lit(0).cast("long"))
    return F.transform(F.split(text, r"\.", -1), lambda c: let(F.split(c, "-"), lambda parts: F.struct(
        *[F.when(c == "", F.lit(0).cast("long")).otherwise(number(parts, i)).alias(f) for i, f in enumerate(FIELDS)])))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: F.struct(*[(x[f] - y[f]).alias(f) for f in FIELDS]))


def peel(cells: Column) -> Column:
    """struct(found, rest) of a difference: digests (a, b) with their counts n, below 0 where only the right text has
    them, and the cells that could not be resolved."""
    def single(x: Column) -> Column:
        # n copies of one digest: every sum is a multiple of n, and the digest's check fits.
        n = x["n"]
        return F.when(n == 0, False).otherwise((x["a"] % n == 0) & (x["b"] % n == 0) & (
            _check(_whole(x["a"], n), _whole(x["b"], n)) * n == x["check"]))

    def digest(x: Column) -> Column:
        return F.struct(_whole(x["a"], x["n"]).alias("a"), _whole(x["b"], x["n"]).alias("b"), x["n"].alias("n"))

    def without(cell: Column, e: Column) -> Column:
        return F.struct((cell["n"] - e["n"]).alias("n"), *[(cell[f] - e[f] * e["n"]).alias(f) for f in FIELDS[1:]])

    def take(state: Column, found: Column) -> Column:
        entries = F.transform(found, lambda x: _entry(x["a"], x["b"], x["n"]))
        here = lambda e, i: (e["cell0"] == i) | (e["cell1"] == i) | (e["cell2"] == i)
        rest = let(entries, lambda entries: F.transform(state["rest"], lambda cell, i: F.aggregate(
            F.filter(entries, lambda e: here(e, i)), cell, without)))
        return F.struct(F.concat(state["found"], found).alias("found"), rest.alias("rest"), (F.size(found) == 0).alias("ended"))

    def step(state: Column, _: Column) -> Column:
        # One digest may stand alone in several cells.
        found = F.array_distinct(F.transform(F.filter(state["rest"], single), digest))
        return F.when(state["ended"], state).otherwise(let(found, lambda found: take(state, found)))

    start = F.struct(F.array().cast("array<struct<a:bigint,b:bigint,n:bigint>>").alias("found"), cells.alias("rest"),
                     F.lit(False).alias("ended"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(CELLS)), start, step)


def differing_paragraphs(pairs: DataFrame, *, tries: int = 30) -> DataFrame:
    """key and ``differing``: how many paragraphs only one text of a pair has, repeats counted.

    ``pairs`` holds a key and the paragraph digests ``left`` and ``right`` of two texts. A table that does not peel is
    split over more of them, and only those go on to the next try. Keys that occur more than once are summed.
    """
    def outcome(peeled: Column) -> Column:
        differing = F.aggregate(peeled["found"], F.lit(0).cast("long"), lambda s, x: s + F.abs(x["n"]))
        left_over = F.exists(peeled["rest"], lambda x: (x["n"] != 0) | (x["a"] != 0) | (x["b"] != 0))
        return F.struct(differing.alias("differing"), left_over.alias("failed"))

    def kept(o: Column) -> Column:
        return F.struct(o["differing"], o["failed"], *[F.when(o["failed"], F.col(s)).alias(s) for s in ("left", "right")])

    results, tables = [], pairs.select("key", "left", "right")
    for turn in range(tries):
        peeled = let(let(peel(subtract(sketch(F.col("left")), sketch(F.col("right")))), outcome), kept)
        # As a generated row the outcome is worked out once, however many columns are read from it.
        tried = staged(tables.select("key", F.inline(F.array(peeled))), "differences")
        results.append(tried.where("NOT failed").select("key", "differing"))
        failed = tried.where("failed")
        if failed.isEmpty():
            return reduce(DataFrame.union, results).groupBy("key").agg(F.sum("differing").alias("differing"))
        parts = F.greatest(F.lit(4), F.least(F.lit(MOST_PARTS), F.ceil((F.size("left") + F.size("right")) / 8)))
        own = lambda side: F.filter(side, lambda d: F.pmod(F.xxhash64(F.lit(turn), d), F.col("parts")) == F.col("part"))
        tables = (failed.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select("key", own("left").alias("left"), own("right").alias("right")))
    raise RuntimeError(f"some differences did not peel in {tries} tries")


def likeness(n_left: Column, n_right: Column, differing: Column) -> Column:
    """Shared paragraphs as a share of all that either text has; 1 for two texts without any."""
    shared = (n_left + n_right - differing) / 2
    return F.when(n_left + n_right == 0, 1.0).otherwise(shared / (n_left + n_right - shared))


def with_next(table: DataFrame, *, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Add ``next``, the text of the row with the next higher id; the last row gets the first row's text.

    ``table`` has the columns id (a number) and text. Null ids come first, rows of one id in the order of their texts.
    Rows are cut into ranges of ids, and the first row of each range is copied into the range before it.
    """
    place = F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63)))
    rows = table.select("*", place.alias("place"))
    total = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bounds = quantile_splits(rows, "place", int(total // bucket_bytes) + 1)
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b < F.col("place")))
    rows = rows.select("*", bucket.alias("bucket"))
    # One id for each range: as many numbers as there are ranges reach the driver.
    firsts = sorted(tuple(r) for r in rows.groupBy("bucket").agg(F.min("place")).collect())
    if not firsts:
        return table.select("*", F.col("text").alias("next"))
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    wraps = firsts[0][1]
    back = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair]), F.col("place"))
    heads = (rows.where(F.col("place").isin(list(before))).groupBy("place").agg(F.min("text").alias("text"))
             .select(F.lit(None).cast(table.schema["id"].dataType).alias("id"), "text",
                     # After every row of its range, also where there is one range only.
                     F.lit((1 << 63) - 1).alias("place"), back.cast("int").alias("bucket"), F.lit(True).alias("copied")))
    order = Window.partitionBy("bucket").orderBy("copied", "place", "text")
    every = rows.select("id", "text", "place", "bucket", F.lit(False).alias("copied")).union(heads)
    return every.withColumn("next", F.lead("text").over(order)).where("NOT copied").select("id", "text", "next")


def edited_fingerprints(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, whose second half is the beginning of the next document.

    Reports how like the document's fingerprint is to that of the edited text and to that of the next document.
    """
    rows = documents(spark, tables_root).select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next"), F.lit(1), half))
    texts = with_next(rows).select("id", length.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next")
    held = staged(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(c)).alias(c) for c in ("text", "edited", "next")]), "digests")
    pair = lambda other, n: held.select((F.col("row") * 2 + n).alias("key"), F.col("text").alias("left"), F.col(other).alias("right"))
    found = differing_paragraphs(pair("edited", 0).union(pair("next", 1)))
    found = found.groupBy(F.shiftright("key", 1).alias("row")).agg(
        *[F.max(F.when(F.col("key") % 2 == n, F.col("differing"))).alias(c) for n, c in enumerate(("d_edited", "d_next"))])
    near = lambda other: likeness(F.size("text"), F.size(other), F.col(f"d_{other}")).alias(f"near_{other}")
    return held.join(found, "row").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", as_text(sketch(F.col("text"))).alias("fingerprint"),
        as_text(sketch(F.col("edited"))).alias("edited_fingerprint"), near("edited"), near("next"))
