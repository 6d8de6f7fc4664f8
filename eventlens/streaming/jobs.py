"""Structured Streaming jobs: topic relay with dead letters, keyed upserts, restartable counts, filtered
messages and rolling text files.

Every job takes its source stream (or source folder) and sinks as arguments and keeps its progress and state in
a checkpoint folder, so it resumes after a stop without losing or repeating input. Jobs that write through
``foreachBatch`` are idempotent per batch id for folder sinks and at least once for Kafka and JDBC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.columns import csv_record, render_event
from eventlens.operators import extend
from eventlens.sources.lines import parse_click_lines, topic_click_table
from eventlens.sources.sinks import Topic, publish_batch, read_topic, write_rolling_text
from eventlens.sources.tables import SCHEMAS


def _trigger(writer, trigger: str | None):
    """``None`` or ``"available_now"`` processes what is there and stops; otherwise a processing-time interval."""
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """One event table in ``folder`` as a stream: the file ``<table>.parquet``, or all part files in a folder of
    that name. Other tables whose names begin alike are left out."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches the one path: a stream takes a plain path for a folder, even where it is a file.
    return reader.parquet(f"{folder}/{table}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Parquet files of one event table arriving anywhere under ``folder`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# ------------------------------------------------------------------------------------------------ relay


def relay_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse message values as click lines: (published ``key``/``value`` messages with each click's record
    text, dead letters holding the unparsable lines unchanged)."""
    lines = messages.select(F.col("value").cast("string").alias("line"))
    clicks, bad = parse_click_lines(lines)
    published = clicks.select(F.lit(None).cast("binary").alias("key"),
                              render_event("user_name", "url", "ts").cast("binary").alias("value"))
    dead = bad.select(F.lit(None).cast("binary").alias("key"), F.col("line").cast("binary").alias("value"))
    return published, dead


def start_relay(messages: DataFrame, target: Topic, dead_letter: Topic, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Relay a message stream of click lines to ``target``, unparsable lines to ``dead_letter``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            published, dead = relay_messages(batch)
            publish_batch(published, target, batch_id)
            publish_batch(dead, dead_letter, batch_id)
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_topic_table(messages: DataFrame, output: str, dead_letter: Topic, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Keep a topic of CSV click records as a typed table in ``output/batch=<id>``; other messages go to ``dead_letter``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows, dead = topic_click_table(batch.select("key", "value"))
            rows.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
            publish_batch(dead, dead_letter, batch_id)
        finally:
            batch.unpersist()

    return _trigger(messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()


# ----------------------------------------------------------------------------------------------- upsert


def count_upserts(clicks: DataFrame, key: str = "user_name") -> DataFrame:
    """Running count per key as upsert messages: CSV key ``user``, CSV value ``user,count``.

    A null user is empty text and an empty user two double quotes, so that each has a key of its own.
    """
    counts = clicks.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    name = F.when(F.col(key) == "", '""').otherwise(csv_record(key))
    return counts.select(name.cast("binary").alias("key"), F.concat_ws(",", name, "cnt").cast("binary").alias("value"))


def start_upsert(clicks: DataFrame, topic: Topic, checkpoint: str, key: str = "user_name",
                 trigger: str | None = None) -> StreamingQuery:
    """Publish updated counts per key each micro-batch (update mode): every count a key reaches, rising."""
    messages = count_upserts(clicks, key)
    writer = messages.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if topic.is_kafka:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name)
        for k, v in topic.options:
            writer = writer.option(k, v)
    else:
        writer = writer.foreachBatch(lambda batch, batch_id: publish_batch(batch, topic, batch_id))
    return _trigger(writer, trigger).start()


def latest_counts(spark: SparkSession, topic: Topic) -> DataFrame:
    """The latest upsert per key of a folder topic, parsed back to (``user_name``, ``cnt``)."""
    msgs = read_topic(spark, topic)
    latest = msgs.groupBy("key").agg(F.max_by("value", "batch").alias("value"))
    parsed = latest.select(F.from_csv(F.col("value").cast("string"), "user_name string, cnt bigint",
                                      {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false"}).alias("r"))
    return parsed.select("r.user_name", "r.cnt")


# ------------------------------------------------------------------------------------------ restartable


def start_restartable_count(source: DataFrame, keys: Sequence[str], output: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Count rows per key; each micro-batch appends the keys it changed to ``output/batch=<id>``.

    Progress (offsets) and the counts (state) live in ``checkpoint``, so a stopped query resumes where it
    left off. A replayed batch overwrites its own folder, so no count is written twice.
    """
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_restartable_counts(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The final count per key: the one written by the latest batch that changed the key."""
    raw = spark.read.parquet(output)
    return raw.groupBy(*keys).agg(F.max_by("cnt", "batch").alias("cnt"))


# -------------------------------------------------------------------------------------- filtered topic


def filtered_messages(clicks: DataFrame, user: str) -> DataFrame:
    """One user's clicks as messages: key = the click's ``seq``, value = CSV record url, user_name, ts."""
    kept = clicks.where(F.col("user_name") == F.lit(user))
    return kept.select(F.col("seq").cast("string").cast("binary").alias("key"),
                       csv_record("url", "user_name", "ts").cast("binary").alias("value"))


def start_filtered_messages(clicks: DataFrame, user: str, topic: Topic, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    messages = filtered_messages(clicks, user)
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if topic.is_kafka:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name)
    else:
        writer = writer.foreachBatch(lambda batch, batch_id: publish_batch(batch, topic, batch_id))
    return _trigger(writer, trigger).start()


# ----------------------------------------------------------------------------------------- rolling files


def start_rolling_text(lines: DataFrame, line_col: str, folder: str, checkpoint: str, max_bytes: int = 1 << 30,
                       max_age: str = "15 minutes", trigger: str | None = None) -> StreamingQuery:
    """Write a stream of lines into rolling part files: at most ``max_bytes`` per file (plus one line), and
    every file closes at the end of its micro-batch, so with a trigger of ``max_age`` none stays open
    longer while rows arrive."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_rolling_text(batch, line_col, f"{folder}/batch={batch_id}", max_bytes, mode="overwrite")

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger if trigger is not None else max_age).start()


# ----------------------------------------------------------------------------------- database and hash sinks


def start_jdbc_append(stream: DataFrame, url: str, table: str, checkpoint: str,
                      properties: dict[str, str] | None = None, trigger: str | None = None) -> StreamingQuery:
    """Append every micro-batch to a database table (at least once: a replayed batch is appended again)."""
    from eventlens.sources.sinks import jdbc_append

    writer = stream.writeStream.foreachBatch(lambda batch, _id: jdbc_append(batch, url, table, properties))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def start_latest_value_hash(stream: DataFrame, key: str, value: str, order: str, name: str, store,
                            checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the latest ``value`` per ``key`` (greatest ``order``) in a key-value hash, batch by batch.

    Each micro-batch is reduced to one row per key before writing, and batches are written in order, so the
    hash ends with the last-arrived value of every key.
    """
    from eventlens.sources.sinks import write_hash

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(value, order).alias(value))
        write_hash(latest, key, value, name, store, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------------------------------------ word count


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Running count per word over a stream of text lines (tokens split at single spaces)."""
    from eventlens.functions.columns import tokens

    return lines.select(F.explode(tokens(line)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_counts(lines: DataFrame, output: str, checkpoint: str, line: str = "line",
                      trigger: str | None = None) -> StreamingQuery:
    """Publish updated word counts each micro-batch (update mode) to ``output/batch=<id>``; the latest batch
    that changed a word holds its count so far."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = word_counts(lines, line).writeStream.outputMode("update").foreachBatch(each)
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


# ------------------------------------------------------------------------------------------ keyed aggregates


def start_keyed_aggregates(stream: DataFrame, keys: Sequence[str], aggs: Sequence, output: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Aggregates per key kept up to date on a stream (update mode): running counts and sums, or the latest
    record by some order with ``max(struct(order..., value))``. Each micro-batch writes the keys it changed to
    ``output/batch=<id>``; the latest batch that changed a key holds its current values."""
    updated = stream.groupBy(*keys).agg(*aggs)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = updated.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_keyed_aggregates(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The current values per key written by :func:`start_keyed_aggregates`."""
    raw = spark.read.parquet(output)
    values = [c for c in raw.columns if c not in (*keys, "batch")]
    latest = raw.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, "_v.*")


def start_windowed_aggregate(stream: DataFrame, keys: Sequence[str], ts: str, size_ms: int, agg: extend.IncrementalAggregate,
                             columns: Sequence[str], output: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """A user aggregate per key and tumbling window on a stream, rows of any lateness included.

    Each micro-batch adds its accumulators in ``output/batch=<id>``; one that runs again replaces its own.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        parts = extend.accumulators(batch, keys, ts, size_ms, agg, columns)
        parts.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return _trigger(stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()


def read_windowed_aggregate(spark: SparkSession, output: str, keys: Sequence[str], size_ms: int,
                            agg: extend.IncrementalAggregate, result_schema: str) -> DataFrame:
    """The results as they stand, merged from what :func:`start_windowed_aggregate` has written."""
    return extend.merge_accumulators(spark.read.parquet(output), keys, size_ms, agg, result_schema)
