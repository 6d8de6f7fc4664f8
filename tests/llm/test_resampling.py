"""Importance resampling against a plain count of n-grams."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from eventlens.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, score string, place string"


def _features(text, longest, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def _plain(rows, target, longest, buckets, percent, least):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(_features(text, longest, buckets)[1])
    for text in target:
        wanted.update(_features(text, longest, buckets)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
            for b in range(buckets)]
    scored = []
    for i, text in rows:
        words, found = _features(text, longest, buckets)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    ranked = sorted((r for r in scored if r[4] >= least), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = len(ranked) * percent // 100
    return Counter([(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(ranked)]
                   + [(*r[:4], None) for r in scored if r[4] < least])


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_plain_count(spark, longest):
    texts = [f"Line {i % 5} of été\nshared line here\n\nword{i} AND {'x' * (i * 9)} 漢字 end" for i in range(60)]
    rows = [*enumerate(texts), (60, None), (61, ""), (62, " \n-"), (63, "one"), (3, texts[3]), (None, texts[4])]
    target = ["shared line again", "漢字 end\nof line", None]
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA).repartition(3)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest,
                              buckets=97, percent=40, least_words=5)
    assert Counter(tuple(r) for r in got.collect()) == _plain(rows, target, longest, 97, 40, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b c", None, None)], SCHEMA)
    assert [r["rank"] for r in resampling.resample(one, none, percent=100, least_words=1).collect()] == [1]


def test_query_has_its_columns(spark, tmp_path):
    spark.createDataFrame([(i, "ab " * 30, "", "") for i in range(20)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", "ab")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = resampling.benchmark_like_documents(spark, str(tmp_path))
    assert got.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert sorted(r["rank"] for r in got.collect() if r["rank"]) == [1, 2]
