"""Scans carried on from micro-batch to micro-batch, against the same work over the whole table."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.operators.extend import windowed_aggregate
from eventlens.operators.running import changelog, leader
from eventlens.plans.extend import ViewsAndVisitors
from eventlens.sources.tables import CLICK_STREAM
from eventlens.streaming import carried, jobs

BATCHES = 7


@pytest.fixture(scope="module")
def clicks(spark):
    users = ["a", "b", None, "A", "a", "a"]
    rows = [(i, users[i * i % 6], f"/{i % 3}" if i % 11 else None, None if i % 17 == 0 else (i - (i % 5 == 0) * 40) * 4_000, None)
            for i in range(140)]
    return spark.createDataFrame(rows, CLICK_STREAM).cache()


def _arrive(spark, clicks, folder, run):
    """Deliver the rows in order, a few at a time, and stop and restart the job after each delivery."""
    for part in range(BATCHES):
        clicks.where(F.floor(F.col("seq") / 20) == part).coalesce(1).write.parquet(f"{folder}/in/part-{part}")
        run(jobs.folder_stream(spark, f"{folder}/in", "click_stream")).awaitTermination()


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("every", [2])
def test_changes_and_leaders_equal_one_scan(spark, clicks, tmp_path, every):
    out = str(tmp_path)
    _arrive(spark, clicks, out, lambda s: carried.start_count_changelog(
        s, "user_name", "seq", f"{out}/log", f"{out}/ck1", every=every))
    columns = ["seq", "op_index", "op", "user_name", "cnt"]
    assert _rows(spark.read.parquet(f"{out}/log/changes"), *columns) == _rows(changelog(clicks, ["user_name"], "seq"), *columns)
    carried.start_leader(jobs.folder_stream(spark, f"{out}/in", "click_stream", 1), "user_name", "seq", f"{out}/top",
                         f"{out}/ck2", every=every).awaitTermination()
    columns = ["seq", "leader", "leader_cnt"]
    assert _rows(spark.read.parquet(f"{out}/top/leaders"), *columns) == _rows(leader(clicks, "user_name", "seq", False), *columns)


def _inputs_of_writes(monkeypatch):
    """What the plans of everything that the jobs write from now on read, by the name of its folder."""
    inputs, write = {}, carried._write

    def noted(rows, folder, batch_id):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        inputs[folder.rsplit("/", 1)[-1]] = [leaves.apply(i).nodeName() for i in range(leaves.size())]
        write(rows, folder, batch_id)

    monkeypatch.setattr(carried, "_write", noted)
    return inputs


def test_leaders_scan_a_batch_once(spark, tmp_path, monkeypatch):
    inputs, out = _inputs_of_writes(monkeypatch), str(tmp_path)
    # Users that are missing or empty, a row that came twice, and a user who comes back in a later batch.
    users = [None, "", None, "b", "b", "", None, "b", "b", "b"]
    places = [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    rows = spark.createDataFrame([(i, u, None, None, None) for i, u in zip(places, users)], CLICK_STREAM)
    for part in (rows.where("seq < 5"), rows.where("seq >= 5"), rows.where("seq > 100")):
        part.coalesce(1).write.mode("append").parquet(f"{out}/in")
        carried.start_leader(jobs.folder_stream(spark, f"{out}/in", "click_stream"), "user_name", "seq", f"{out}/top",
                             f"{out}/ck").awaitTermination()
    got = _rows(spark.read.parquet(f"{out}/top/leaders"), "seq", "leader", "leader_cnt")
    assert got == Counter([(0, None, 1), (1, None, 1), (2, None, 2), (3, None, 2), (3, None, 2), (4, None, 2), (5, None, 3),
                           (6, None, 3), (7, "b", 4), (8, "b", 5)])
    # The batch itself, and its pieces for the totals of the two scans.
    assert inputs["leaders"].count("InMemoryRelation") == 3


@pytest.mark.parametrize("every", [2])
def test_late_rows_correct_their_window_or_are_set_aside(spark, clicks, tmp_path, every):
    out = str(tmp_path)
    _arrive(spark, clicks, out, lambda s: carried.start_late_aware_counts(
        s, "url", "ts", "seq", 10_000, 2_000, 60_000, f"{out}/out", f"{out}/ck", every=every))
    counts, late, greatest = Counter(), set(), None
    for r in clicks.orderBy("seq").collect():
        if r.ts is None:
            continue
        start = r.ts // 10_000 * 10_000
        if greatest is not None and greatest - 2_000 >= start + 70_000:
            late.add(r.seq)
        else:
            counts[r.url, start] += 1
        greatest = r.ts if greatest is None else max(greatest, r.ts)
    got = jobs.read_keyed_aggregates(spark, f"{out}/out/counts", ["url", "window_start"]).collect()
    assert {(r.url, r.window_start): r.cnt for r in got} == counts
    assert late and {r.seq for r in spark.read.parquet(f"{out}/out/late").collect()} == late


def test_late_rows_of_later_batches_judge_rows_once(spark, tmp_path, monkeypatch):
    inputs, out = _inputs_of_writes(monkeypatch), str(tmp_path)
    # The window that starts at 0 takes rows until a time of 72 seconds has been seen; one row came twice.
    batches = [[(0, "a", 5_000), (1, None, 5_000), (1, None, 5_000), (2, "a", None)], [(3, "a", 71_999)],
               [(4, "a", 6_000), (5, "b", 72_000)], [(6, None, 7_000)]]
    for rows in batches:
        part = spark.createDataFrame([(seq, "u", url, ts, None) for seq, url, ts in rows], CLICK_STREAM)
        part.coalesce(1).write.mode("append").parquet(f"{out}/in")
        carried.start_late_aware_counts(jobs.folder_stream(spark, f"{out}/in", "click_stream"), "url", "ts", "seq", 10_000, 2_000,
                                        60_000, f"{out}/out", f"{out}/ck").awaitTermination()
    got = jobs.read_keyed_aggregates(spark, f"{out}/out/counts", ["url", "window_start"])
    assert _rows(got, "url", "window_start", "cnt") == Counter([("a", 0, 2), (None, 0, 2), ("a", 70_000, 1), ("b", 70_000, 1)])
    assert _rows(spark.read.parquet(f"{out}/out/late"), "seq", "url", "ts") == Counter([(6, None, 7_000)])
    # The counts and the windows to look up each group the batch's rows, without another ordered scan.
    assert inputs["counts"].count("InMemoryRelation") == 2


def test_a_repeated_batch_replaces_its_own_values(spark, tmp_path):
    kept = carried.KeptValues(str(tmp_path), ["k"], "k string, v long", every=2)
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v long")
    kept.add(rows(("a", 1), (None, 2)), 0)
    for _ in range(2):
        kept.add(rows(("a", 3)), 1)
    assert {tuple(r) for r in kept.before(spark, 1).collect()} == {("a", 1), (None, 2)}
    assert {tuple(r) for r in kept.before(spark, 2).collect()} == {("a", 3), (None, 2)}
    assert {tuple(r) for r in kept.of_rows(rows((None, 0)), 2).collect()} == {(None, 2)}


def test_trails_grow_by_pieces(spark, clicks, tmp_path):
    out = str(tmp_path)
    url = F.coalesce("url", F.lit("null"))
    _arrive(spark, clicks, out, lambda s: carried.start_trails(s, "user_name", "seq", url, "ts", f"{out}/out", f"{out}/ck"))
    want = {}
    for r in clicks.orderBy("seq").collect():
        trail, _, n = want.get(r.user_name, ([], None, 0))
        want[r.user_name] = ([*trail, r.url or "null"], r.ts, n + 1)
    got = carried.read_trails(spark, f"{out}/out", "user_name", "ts").collect()
    assert {r.user_name: (r.trail.split(" - "), r.ts, r.cnt) for r in got} == want
    assert spark.read.parquet(f"{out}/out").groupBy("batch").count().count() == BATCHES


def test_user_aggregates_merge_across_batches(spark, clicks, tmp_path):
    out, agg = str(tmp_path), ViewsAndVisitors()
    _arrive(spark, clicks, out, lambda s: jobs.start_windowed_aggregate(
        s, ["url"], "ts", 10_000, agg, ["user_name"], f"{out}/out", f"{out}/ck"))
    got = jobs.read_windowed_aggregate(spark, f"{out}/out", ["url"], 10_000, agg, "pv bigint, uv bigint")
    want = Counter((r.url, r.ts // 10_000 * 10_000) for r in clicks.collect() if r.ts is not None)
    assert {(r.url, r.window_start): r.pv for r in got.collect()} == want
    whole = windowed_aggregate(clicks, ["url"], "ts", 10_000, agg, ["user_name"], "pv bigint, uv bigint")
    columns = ["url", "window_start", "window_end", "pv", "uv"]
    assert _rows(got, *columns) == _rows(whole, *columns)
