"""Paragraph fingerprints against a plain comparison of paragraphs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventlens.llm import fingerprints

PIECE = re.compile(fingerprints.PARAGRAPH)


def _paragraphs(text):
    return Counter(p for p in PIECE.findall(text or "") if re.search(r"[^\x20\x09-\x0D]", p))


def _pairs(spark, pairs):
    digests = [fingerprints.paragraph_digests(F.col(c)).alias(c) for c in ("left", "right")]
    return spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "key long, left string, right string").select(
        "key", *digests)


def test_differences_match_a_plain_comparison(spark):
    rng = random.Random(3)
    lines = lambda n: [f"line {rng.randrange(400)}" for _ in range(n)]
    some = lines(30)
    pairs = [("\n".join(some), "\n".join(some[:20] + lines(5))), ("\n".join(lines(60)), "\n".join(lines(90))),
             ("same", "same"), ("", None), (None, "x"), ("a\n" * 500, "a\n" * 3 + " \n\nb"),
             ("\n".join(lines(3000)), "\n".join(lines(2000)))]
    got = {r[0]: r[1] for r in fingerprints.differing_paragraphs(_pairs(spark, pairs)).collect()}
    for i, (left, right) in enumerate(pairs):
        a, b = _paragraphs(left), _paragraphs(right)
        assert got[i] == sum(((a - b) + (b - a)).values()), i


def test_stored_fingerprints_give_the_changed_digests(spark):
    frame = _pairs(spark, [("one\ntwo\ntwo\nthree", "one\ntwo\nfour")])
    stored = frame.select(*[fingerprints.as_text(fingerprints.sketch(F.col(c))).alias(c) for c in ("left", "right")])
    cells = fingerprints.subtract(*[fingerprints.from_text(F.col(c)) for c in ("left", "right")])
    found = stored.select(F.explode(fingerprints.peel(cells)["found"]).alias("x")).select("x.*").collect()
    digest = dict(spark.createDataFrame([("two",), ("three",), ("four",)], "p string").select("p", F.xxhash64("p")).collect())
    part = fingerprints.PART
    want = {(digest[p] & part, digest[p] >> 32 & part, n) for p, n in (("two", 1), ("three", 1), ("four", -1))}
    assert {tuple(r) for r in found} == want


def test_next_text_follows_the_id(spark):
    rows = [(i * 3, f"t{i}") for i in range(50)] + [(None, "first"), (6, "a"), (6, "t2")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "id long, text string").repartition(4)
    ordered = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    want = Counter((*r, ordered[(i + 1) % len(ordered)][1]) for i, r in enumerate(ordered))
    for size in (1, 40, 1 << 20):
        assert Counter(tuple(r) for r in fingerprints.with_next(table, bucket_bytes=size).collect()) == want
    assert fingerprints.with_next(table.limit(0)).count() == 0
    assert [r["next"] for r in fingerprints.with_next(table.where("text = 'first'")).collect()] == ["first"]


def test_query_on_odd_rows(spark, tmp_path):
    long = " ".join(f"Sentence number {i}." for i in range(4000))
    rows = [(1, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (3, None), (4, ""), (5, long), (6, "漢字 été"), (6, "漢字 été")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(fingerprints.edited_fingerprints(spark, str(tmp_path)).collect())
    texts = [r[1] or "" for r in rows]
    for i, r in enumerate(got):
        following = texts[(i + 1) % len(texts)]
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + following[:half]
        assert (r.doc_id, r.n_chars) == (rows[i][0], len(texts[i]))
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in ((r.near_edited, edited), (r.near_next, following)):
            a, b = _paragraphs(texts[i]), _paragraphs(other)
            every = sum((a | b).values())
            assert abs(near - (sum((a & b).values()) / every if every else 1)) < 1e-9
    assert got[0].fingerprint == got[1].fingerprint != got[4].fingerprint
    assert got[0].near_next == 1
    assert got[4].near_edited > 0.3
