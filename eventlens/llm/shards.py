"""Write documents into shuffled shards in two passes, with Spark's own functions only.

The first pass scatters rows by seeded hashes into buckets that fit in memory; the second shuffles each bucket with
Fisher-Yates and appends it to its shard. A row's shard depends on its id and the number of shards alone: the shard
whose hash with the id is largest. A further shard therefore takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.frames import documents, packed, row_key
from eventlens.session import new_work_dir


def shard_of(id_column: Column, shards: int, *, seed: int = 8) -> Column:
    """The shard from 0 to shards - 1 of an id; null ids share one."""
    name = F.coalesce(id_column.cast("string"), F.lit("\x00null"))
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), name).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffled_shards(docs: DataFrame, shards: int, *, id_column: str = "doc_id", text_column: str = "text",
                    bucket_bytes: int = 8 << 20, seed: int = 8) -> DataFrame:
    """All rows with ``shard`` and ``slot``, the row's place in the shard (0 on, without gaps).

    Input columns that have these names are kept as ``input_shard`` and ``input_slot``. A row's size is its text's
    UTF-8 bytes plus 1 (null: none). Repeated ids share a shard but spread over buckets by their text.
    """
    renamed = docs.withColumnsRenamed({c: f"input_{c}" for c in ("shard", "slot") if c in docs.columns})
    key = row_key(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 1)).first()[0] or 0
    buckets = int(total // (bucket_bytes * shards) + 1)
    place = [shard_of(F.col(id_column), shards, seed=seed).alias("shard"),
             F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(buckets)).alias("bucket")]
    counts = docs.select(*place).groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    scattered = (renamed.select(packed(renamed), *place, F.xxhash64(F.lit(seed), F.lit(1), *key).alias("draw"))
                 .repartition(buckets * shards, "shard", "bucket").sortWithinPartitions("shard", "bucket", "draw"))
    # A bucket holds about ``bucket_bytes``, so its rows fit in memory as one array.
    gathered = scattered.groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows")).select(
        "shard", "bucket", F.shuffle("rows", seed).alias("rows"))
    return (gathered.join(offsets, ["shard", "bucket"]).select("shard", "offset", F.posexplode("rows").alias("at", "row"))
            .select("row.*", "shard", (F.col("offset") + F.col("at")).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str, **options) -> DataFrame:
    """Write the shards as folders ``shard=0``, ``shard=1``, ... of Parquet files in slot order, and read them back."""
    rows = shuffled_shards(docs, shards, **options)
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def document_shards(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write all documents into 16 shuffled shards; report each row's place, and its shard if there were one more."""
    written = write_shards(documents(spark, tables_root).select("doc_id", "text"), 16, new_work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
                          shard_of(F.col("doc_id"), 17).alias("grown_shard"))
