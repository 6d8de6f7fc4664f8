"""Mix sources to target weights, with Spark's own functions only.

Documents of a source are permuted into blocks. A source's target says how many blocks the mix takes from it,
repeats included. A splitting tree deals these blocks to the output shards: at every node a random half of all
blocks goes left, so the numbers of blocks by source are multivariate hypergeometric draws and every quota is kept
exactly. Each shard then shuffles its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.frames import documents, packed, row_key, staged

#: A word, for the size of a document.
WORD = r"[^\x20\x09-\x0D]+"
#: A source repeats at most this often.
MOST_REPEATS = 3
#: Passes that fill the last words of a target with documents that still fit.
FILLS = 5


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """source, source_size, target: share all words by weight, no source above ``MOST_REPEATS`` times its size.

    ``sizes`` has one row (source, source_size) per source. Weights repeat over the sources by code point, null
    last. What a source cannot take is shared again by weight: sources are met in the order in which a rising level
    fills them, and the first level that leaves its own source room is the final one; later levels are lower.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(MOST_REPEATS))
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    return (sizes.withColumn("weight", weight).withColumn("most", most).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target")))


def _deal(tickets: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard``: split the tickets in two random halves again and again, in proportion to the shards below."""
    first, count = F.lit(0), F.lit(shards)
    tickets = tickets.select("*", first.alias("first"), count.alias("below"))
    level = 0
    while 1 << level < shards:
        draw = F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "copy")
        node = Window.partitionBy("first")
        place = F.row_number().over(node.orderBy(draw, "source", "block", "copy"))
        left = F.ceil(F.col("below") / 2)
        goes_left = (F.col("below") == 1) | (F.col("place") <= F.round(F.col("all") * left / F.col("below")))
        tickets = (tickets.withColumn("place", place).withColumn("all", F.count("*").over(node))
                   .withColumn("goes_left", goes_left).withColumn("left", left)
                   .withColumn("first", F.when(F.col("goes_left"), F.col("first")).otherwise(F.col("first") + F.col("left")))
                   .withColumn("below", F.when(F.col("below") == 1, 1).when(F.col("goes_left"), F.col("left"))
                               .otherwise(F.col("below") - F.col("left")))
                   .drop("place", "all", "goes_left", "left"))
        level += 1
    return tickets.withColumn("shard", F.col("first").cast("int")).drop("first", "below")


def _null_safe(name: str) -> Column:
    """A source as a join key: null and every text stay apart."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("")).alias("source_key")


def draw_mixture(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source", weights: tuple[int, ...] = (1, 2, 3), shards: int = 16,
                 block_words: int = 1_000_000, most_blocks: int = 200_000, seed: int = 20,
                 with_rows: bool = True) -> DataFrame:
    """For every document its size, its source's size and target, and ``shards``: one entry for each time it is taken.

    The original row is the struct ``row`` (``with_rows``) or just the id. Each source's taken words miss its target
    by less than a small document. Null and empty texts have size 0 and are taken as often as their block. Blocks
    grow beyond ``block_words`` where more than ``most_blocks`` would be needed. Reruns agree: all draws are hashes
    of the seed and the row; equal rows are interchangeable. No rows give no rows.
    """
    key = row_key(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    source = F.col(source_column).cast("string")
    sized = docs.select(*key, source.alias("source"), size.alias("size"), F.col(id_column).alias("id"))
    if not with_rows:
        sized = staged(sized, "sizes")
        rows = sized.select(F.struct(F.col("id").alias(id_column)).alias("row"), "key_a", "key_b", "source", "size")
    else:
        rows = docs.select(packed(docs), *key, source.alias("source"), size.alias("size"))
    targets = staged(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    widest = F.greatest(F.lit(block_words), F.sum("source_size").over(Window.partitionBy(F.lit(0))) / most_blocks)
    plan = targets.select("*", _null_safe("source"), F.ceil(F.greatest(F.col("source_size") / widest, F.lit(1))).alias("blocks")).drop("source")

    def blocked(frame: DataFrame) -> DataFrame:
        draw = F.xxhash64(F.lit(seed), "key_a", "key_b")
        return (frame.select("*", _null_safe("source")).join(plan, "source_key")
                .withColumn("draw", draw).withColumn("block", F.pmod("draw", "blocks")))

    # Whole rounds over the source, then whole blocks in order, then part of one block.
    in_order = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    blocks = (blocked(sized).groupBy("source_key", "block")
              .agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
              .withColumn("rounds", rounds)
              .withColumn("room", F.col("target") - F.col("rounds") * F.col("source_size")
                          - F.coalesce(F.sum("words").over(in_order), F.lit(0)))
              .withColumn("room", F.when(F.col("source_size") > 0, F.col("room")).otherwise(0)))
    tickets = blocks.select(F.col("source_key").alias("source"), "block", "room", "words", F.explode(
        F.sequence(F.lit(1), (F.col("rounds") + 1).cast("int"))).alias("copy"), "rounds")
    tickets = tickets.where((F.col("copy") <= F.col("rounds")) | (F.col("room") > 0))
    dealt = (_deal(tickets, shards, seed).groupBy(F.col("source").alias("source_key"), "block")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda t: t["shard"]).alias("dealt"),
                  F.first("rounds").alias("rounds"), F.first("room").alias("room")))
    dealt = staged(dealt, "blocks")

    # Fill the room left in a source's last block with documents in permuted order, as long as they fit.
    block = Window.partitionBy("source_key", "block")
    order = block.orderBy("draw", "key_a", "key_b").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (blocked(rows).join(dealt, ["source_key", "block"], "left")
             .withColumn("extra", F.lit(False)).withColumn("room", F.greatest(F.coalesce("room", F.lit(0.0)), F.lit(0.0))))
    for _ in range(FILLS):
        fits = ~F.col("extra") & (F.col("size") <= F.col("room"))
        drawn = (drawn.withColumn("sum", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(order))
                 .withColumn("now", fits & (F.col("sum") <= F.col("room")))
                 .withColumn("room", F.col("room") - F.coalesce(F.max(F.when(F.col("now"), F.col("sum"))).over(block), F.lit(0)))
                 .withColumn("extra", F.col("extra") | F.col("now")))
    taken = F.coalesce(F.col("rounds"), F.lit(0)) + F.col("extra").cast("int")
    return drawn.select("row", "size", "source_size", "target", "draw",
                        F.slice(F.coalesce("dealt", F.array().cast("array<int>")), F.lit(1), taken.cast("int")).alias("shards"))


def source_mixture(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 takes, repeats counted."""
    drawn = draw_mixture(documents(spark, tables_root).select("doc_id", "text", "source"), with_rows=False)
    return drawn.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed_rows(docs: DataFrame, *, seed: int = 20, **options) -> DataFrame:
    """The mix itself: each row as often as it is taken, with its own columns, shard by shard in shuffled order."""
    drawn = draw_mixture(docs, seed=seed, **options).select("row", "draw", F.posexplode("shards").alias("copy", "shard"))
    place = F.xxhash64(F.lit(seed + 1), "draw", "copy")
    return (drawn.withColumn("place", place).repartition("shard", F.pmod("place", F.lit(64)))
            .sortWithinPartitions("shard", "place").select("row.*"))
