"""State of keyed processes that many keys share."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.session import new_work_dir
from eventlens.streaming import keyed, ordered

FAR = 4_102_444_800_000


def _run(spark, keys, rows, processor, schema):
    """Two deliveries, each spread over the whole time, the second with a closing row; returns output and rows of state."""
    keyed.use_rocksdb_state_store(spark)
    work = new_work_dir(spark, "test-shared-state")
    columns = "user_name string, ts long, seq long"
    waiting = 0
    for i, part in enumerate([rows[::2], [*rows[1::2], ("closing", FAR, 0)]]):
        spark.createDataFrame(part, columns).write.parquet(f"{work}/in/{i}")
        stream = spark.readStream.schema(columns).option("recursiveFileLookup", "true").parquet(f"{work}/in")
        out = keyed.keyed_process(stream.withColumn("et", F.timestamp_millis("ts")), keys, processor, schema, event_time="et",
                                  delay="10 days", shards=4)
        query = (out.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        waiting = max([waiting, *(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])])
    return {tuple(r) for r in spark.read.parquet(f"{work}/out").where("user_name != 'closing'").collect()}, waiting


def _rows():
    """A busy user whose rows fill several blocks, and many users with one row each."""
    return [("busy", 1_000 * (i * 7_919 % 5_000 + 1), i) for i in range(5_000)] + [(f"u{i}", i + 1, i) for i in range(600)]


def test_moving_averages_share_state_and_keep_time_order(spark):
    rows = _rows()
    got, waiting = _run(spark, ["user_name"], rows, ordered.MovingAverage(), "seq long, user_name string, ts long, avg_ts long")
    mean = {1_000: 1_000, 2_000: 1_500}
    want = {(seq, name, ts, mean.get(ts, ts - 1_000) if name == "busy" else ts) for name, ts, seq in rows}
    assert got == want
    assert waiting < 100


class _Store:
    """A state store in memory that counts its calls."""

    def __init__(self):
        self.calls, self.timers = 0, []

    def getMapState(self, *_):
        return _Values(self)

    getValueState = getMapState

    def registerTimer(self, at):
        self.calls += 1
        self.timers.append(at)


class _Values:
    def __init__(self, store):
        self.store, self.held = store, {}

    def getValue(self, key=()):
        self.store.calls += 1
        return self.held[key]

    def updateValue(self, key, value):
        self.store.calls += 1
        self.held[key] = value

    def removeKey(self, key):
        self.store.calls += 1
        del self.held[key]

    def exists(self):
        self.store.calls += 1
        return () in self.held

    get = getValue

    def update(self, value):
        self.updateValue((), value)


class _Time:
    getCurrentWatermarkInMs = getExpiryTimeInMs = lambda self: FAR


@pytest.mark.parametrize("processor", [
    ordered.MovingAverage(tie="id"),
    ordered.PeriodicReport(),
    ordered.OneToOneMatcher("key", 10),
    keyed.FollowUpTimers("key", "ts", 10),
    ordered.FirstFollower(tie="id"),
    ordered.FailureTimeouts(tie="id"),
    ordered.RepeatedFailures(n=1, tie="id"),
])
def test_calls_to_the_state_store_do_not_grow_with_the_keys(processor):
    store = _Store()
    processor.keys = ["key"]
    processor.init(store)
    rows = pd.DataFrame({"key": [f"k{i}" for i in range(500)] * 2, "ts": range(1_000), "id": range(1_000), "seq": range(1_000),
                         "event_type": ["fail", "create"] * 500, "user_id": "u", "side": 0})
    list(processor.handleInputRows((0,), iter([rows]), _Time()))
    found = pd.concat(processor.handleExpiredTimer((0,), _Time(), _Time()))
    assert len(found) >= 500
    assert store.calls < 20
