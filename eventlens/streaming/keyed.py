"""Keyed processes with state and timers on Structured Streaming (``transformWithStateInPandas``).

User code is a ``StatefulProcessor``: it receives the rows of one key per micro-batch, keeps value, list or map
state per key in the state store (RocksDB) and registers event-time or processing-time timers. Two inputs are
handled by tagging and unioning them first (see :func:`tagged_union`). Spark partitions the keys over tasks and
checkpoints the state, so a job survives a restart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventlens.streaming.ordered import OrderedBuffer

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keyed processes keep their state in RocksDB; set the provider unless the session chose one already."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if current != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def tagged_union(inputs: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Two (or more) inputs of different shapes as one stream: missing columns are null, ``tag`` names the
    input each row came from."""
    frames = [df.withColumn(tag, F.lit(name)) for name, df in inputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def keyed_process(stream: DataFrame, keys: Sequence[str], processor: StatefulProcessor, output_schema: str,
                  time_mode: str = "EventTime", event_time: str | None = None, delay: str = "0 seconds",
                  output_mode: str = "append", shards: int = 1_024) -> DataFrame:
    """Run ``processor`` per key over ``stream``.

    With ``time_mode="EventTime"`` the stream gets a watermark on ``event_time`` with ``delay``; rows behind the
    watermark are dropped before user code, and event-time timers fire once the watermark passes them. With
    ``"ProcessingTime"`` timers follow the wall clock.

    An :class:`~eventlens.streaming.ordered.OrderedBuffer` keeps the state of many keys together. For it the keys are
    dealt into ``shards``, a number that has to stay the same for as long as a checkpoint is used.
    """
    if time_mode == "EventTime":
        if event_time is None:
            raise ValueError("an event-time keyed process needs an event_time column")
        stream = stream.withWatermark(event_time, delay)
    if isinstance(processor, OrderedBuffer):
        processor = copy(processor)
        processor.keys = list(keys)
        stream, keys = stream.withColumn("_shard", F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("int")), ["_shard"]
    return stream.groupBy(*keys).transformWithStateInPandas(processor, output_schema, output_mode, time_mode)


class FollowUpTimers(OrderedBuffer):
    """For every row, a follow-up ``delay_ms`` after its time; one per key and firing time, with the number
    of rows that asked for it.

    A row waits in the buffer until the watermark passes its follow-up; no later row can then ask for the same one.
    """

    def __init__(self, key: str, ts: str, delay_ms: int) -> None:
        super().__init__(ts, ts, [])
        self.delay_ms = delay_ms
        self.output_columns = (key, "fire_ts", "requests")

    def _sorted_rows(self, frames):
        timed = [pdf.dropna(subset=[self.ts]) for pdf in frames]
        return [(t + self.delay_ms, t, key) for t, _, key in super()._sorted_rows(timed)]

    def release(self, key, state, rows):
        return state, [(key[0], fire, n) for fire, n in Counter(r[self.ts] + self.delay_ms for r in rows).items()]
