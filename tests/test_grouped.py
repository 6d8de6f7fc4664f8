"""Per-group pandas functions see every group whole, also when a group spans several Arrow batches."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from eventlens.operators.grouped import map_groups


@pytest.mark.parametrize("arrays", [False, True])
def test_groups_spanning_batches_are_whole(spark, arrays):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.randint(0, 30), i, rng.randint(-5, 5)) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, g bigint, seq bigint, v bigint")

    def summarise(group):
        seq = list(group["seq"])
        return [(group["k"][0], int(group["g"][0]), len(seq), int(sum(group["v"])), seq == sorted(seq))]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = map_groups(df, ["k", "g"], ["seq"], summarise,
                         "k string, g bigint, n bigint, total bigint, ordered boolean", partitions=3, arrays=arrays)
        got = sorted((r["k"] or "", r["g"], r["n"], r["total"], r["ordered"]) for r in out.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    pdf = pd.DataFrame(rows, columns=["k", "g", "seq", "v"]).fillna({"k": ""})
    want = sorted((k, g, len(x), int(x["v"].sum()), True) for (k, g), x in pdf.groupby(["k", "g"]))
    assert got == want
