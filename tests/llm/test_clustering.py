"""Centroid clustering against a plain search with Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from eventlens.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows, k, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted((hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in points)
    centroids = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict = {}
        for _, v in points:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[j]) for x in zip(*groups[j], strict=True)] if j in groups else c
                     for j, c in enumerate(centroids)]
    return sorted(((i if i is not None else -1, *nearest(v)[::-1]) for i, v in points)), centroids


@pytest.mark.parametrize(("count", "k"), [(300, 7), (3, 16)])
def test_clusters_match_a_plain_search(spark, count, k):
    rng = random.Random(count)
    # Coarse values make ties between centroids likely.
    rows = [(i, [float(np.float32(rng.choice([-1, 0, 0.5, 1.25]))) for _ in range(4)]) for i in range(count)]
    rows += [rows[0], (None, rows[1][1])]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got, centroids = clustering.cluster_vectors(table, size=4, k=k)
    want, want_centroids = _plain(rows, k, 3)
    assert centroids.tolist() == want_centroids
    assert sorted((r[0] if r[0] is not None else -1, r[1], r[2]) for r in got.collect()) == want


def test_no_vectors_give_no_clusters(spark):
    got, centroids = clustering.cluster_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert got.count() == 0
    assert len(centroids) == 0


def test_large_components_stay_exact_or_are_refused():
    far = clustering.Bisectors(np.array([[1 << 24, 0], [(1 << 24) + 1, 0]]))
    assert far.nearest(np.array([[(1 << 24) + 1, 3]]))[0].tolist() == [1]
    with pytest.raises(ValueError, match="too large"):
        far.nearest(np.array([[1 << 27, 0]]))


def test_query_reports_sums_and_names(spark, tmp_path):
    rows = [(i, [((i * j) % 7) / 7 for j in range(64)], "x") for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = clustering.embedding_clusters(spark, str(tmp_path)).collect()
    want, centroids = _plain([r[:2] for r in rows], 16, 3)
    totals: dict = {}
    for _, cluster, distance in want:
        totals[cluster] = totals.get(cluster, 0) + distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert sorted(tuple(r) for r in got) == [(i, c, d, totals[c], sum(totals.values()), names[c]) for i, c, d in want]
