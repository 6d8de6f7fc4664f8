"""Patterns, joins and reconciliation on small built inputs, checked against plain-Python folds."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import joins, patterns

LOGIN_SCHEMA = "login_id bigint, user_id string, event_type string, ts bigint"


def _logins(spark, rows):
    return spark.createDataFrame(rows, LOGIN_SCHEMA)


def test_overlapping_failures_and_variants(spark):
    # Made-up login attempts: four quick failures, then variants that are not exact failures.
    rows = [(1, "u", "fail", 1000), (2, "u", "fail", 2000), (3, "u", "fail", 3000), (4, "u", "fail", 4000),
            (5, "v", "fail", 1000), (6, "v", "FAIL", 1500), (7, "v", "fail", 2000), (8, "v", "fail ", 2500),
            (9, "w", "fail", 0), (10, "w", "fail", 5000), (11, "w", "fail", 10_000)]
    m = patterns.repeated_matches(_logins(spark, rows), ["user_id"], "ts", "login_id",
                                  F.col("event_type") == "fail", 3, 10_000)
    assert sorted(r["login_id"] for r in m.collect()) == [1, 2]


def test_success_breaks_a_run_and_timeouts(spark):
    # Made-up login attempts: a run broken by a success, a run that times out, and a run ending the input.
    rows = [(1, "u", "fail", 1000), (2, "u", "success", 1500), (3, "u", "fail", 2000),
            (4, "x", "fail", 0), (5, "x", "fail", 3000), (6, "x", "fail", 20_000),
            (7, "y", "fail", 100)]
    t = patterns.timed_out_runs(_logins(spark, rows), ["user_id"], "ts", "login_id",
                                F.col("event_type") == "fail", 3, 10_000)
    got = sorted((r["login_id"], r["n_rows"], r["last_ts"]) for r in t.collect())
    # login 1 is broken by the success inside its window; 3 times out alone; 4 and 5 time out; 6 and 7 end.
    assert got == [(3, 1, 2000), (4, 2, 3000), (5, 1, 3000), (6, 1, 20_000), (7, 1, 100)]


def test_followed_by_first_later_payment(spark):
    rows = [(1, "u", "o1", "create", 0), (2, "u", "o1", "modify", 10), (3, "u", "o1", "create", 20),
            (4, "u", "o1", "pay", 30), (5, "u", "o1", "pay", 40), (6, "u", "o2", "create", 0),
            (7, "u", "o2", "pay", 900_000), (8, "u", "o3", "PAY", 5), (9, "u", "o3", "create", 1)]
    df = spark.createDataFrame(rows, "event_id bigint, user_id string, order_id string, event_type string, ts bigint")
    out = patterns.followed_by(df, ["order_id"], "ts", "event_id", F.col("event_type") == "create",
                               F.col("event_type") == "pay", 900_000)
    got = sorted((r["event_id"], r["_next"]["k"] if r["_next"] else None, r["matched"]) for r in out.collect())
    assert got == [(1, 4, True), (3, 4, True), (6, 7, False), (9, None, False)]


def test_interval_join_bounds_are_inclusive(spark):
    left = spark.createDataFrame([(1, "u", 10_000), (2, "v", 0), (3, None, 0)], "id bigint, k string, t bigint")
    right = spark.createDataFrame([(10, "u", 0), (11, "u", 20_000), (12, "u", 20_001), (13, "v", -10_000),
                                   (14, None, 0)], "rid bigint, rk string, rt bigint")
    out = joins.interval_join(left, right, "k", "rk", "t", "rt", -10_000, 10_000)
    assert sorted((r["id"], r["rid"]) for r in out.collect()) == [(1, 10), (1, 11), (2, 13)]
    semi = joins.interval_join(left, right, "k", "rk", "t", "rt", -10_000, 10_000, how="left_semi")
    assert sorted(r["id"] for r in semi.collect()) == [1, 2]


def _fold(events, wait):
    """Plain-Python statement of the reconciliation rules."""
    by = collections.defaultdict(list)
    for key, t, side, s in events:
        by[key].append((t, side, s))
    out = collections.Counter()
    for key, evs in by.items():
        evs.sort()
        queues = ([], [])

        def unmatched(side, t, s):
            out[(key, "right_missing", s, None, t + wait) if side == 0 else (key, "left_missing", None, s, t + wait)] += 1

        for t, side, s in evs:
            other = queues[1 - side]
            for ot, os_ in [x for x in other if x[0] + wait < t]:
                other.remove((ot, os_))
                unmatched(1 - side, ot, os_)
            if other:
                ot, os_ = other.pop(0)
                out[(key, "matched", s if side == 0 else os_, os_ if side == 0 else s, max(t, ot))] += 1
            else:
                queues[side].append((t, s))
        for side in (0, 1):
            for t, s in queues[side]:
                unmatched(side, t, s)
    return out


events_strategy = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.sampled_from([0, 1])),
                           min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy)
def test_reconcile_matches_fold(spark, events):
    rows = [(k, t * 1000, side, i) for i, (k, t, side) in enumerate(events)]
    left = spark.createDataFrame([(k, t, s) for k, t, side, s in rows if side == 0] or [("z", 0, -1)],
                                 "order_id string, ts bigint, seq bigint").where("seq >= 0")
    right = spark.createDataFrame([(k, t, s) for k, t, side, s in rows if side == 1] or [("z", 0, -1)],
                                  "order_id string, ts bigint, seq bigint").where("seq >= 0")
    got = collections.Counter(tuple(r) for r in joins.reconcile(left, right, "order_id", "ts", "seq", 10_000,
                                                                buckets=3)
                              .select("order_id", "status", "left_seq", "right_seq", "report_ts").collect())
    assert got == _fold(rows, 10_000)
