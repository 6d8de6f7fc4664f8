"""Secret spans against a plain search, and on very long strings. All credentials are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

from eventlens.llm import secrets

KNOWN = [("assign", re.compile(secrets.KNOWN["assign"][0]), 2, 12),
         ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]


def _entropy(text):
    windows = (text[i:i + 20] for i in range(len(text) - 19))
    return max(-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values()) for w in windows)


def _harmless(text):
    words = re.fullmatch(r"[A-Z]?[a-z]*([_/+=-]+[A-Z]?[a-z]*)*[0-9]{0,4}", text)
    return bool(words or re.search(secrets.ALLOWED, text))


def _plain(text):
    known = sorted((m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(KNOWN)
                   for m in pattern.finditer(text) if len(m[group]) >= least)
    spans = [(a, i, kind, b) for a, i, kind, b in known]
    taken = [(a, b) for a, _, _, b in known]
    for i, (kind, (members, bits)) in enumerate(secrets.CLASSES.items(), 3):
        for m in re.finditer(f"(?<![{members}])[{members}]{{20,}}", text):
            apart = all(b <= m.start() or a >= m.end() for a, b in taken)
            if apart and not _harmless(m[0]) and _entropy(m[0]) >= bits:
                spans.append((m.start(), i, kind, m.end()))
        taken = [(a, b) for a, _, _, b in spans]
    listed = lambda rows: ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in rows)
    return [sum(k == kind for _, _, k, _ in known) for kind, *_ in KNOWN], listed(known), listed(sorted(spans))


def test_query_matches_a_plain_search(spark, tmp_path):
    rng = random.Random(11)
    pieces = ["password=", "Secret : '", "token\":\"", "AKIA", "api_key = ", " ", " ", "\n", "é", "漢", "word_of_ten-", "-", "="]

    def run():
        members = rng.choice(["0123456789abcdef", "0123456789ABCDEF", "abcXYZ019+/_=-", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLM0123456789"])
        return "".join(rng.choices(members, k=rng.randrange(5, 60)))

    texts = ["".join(rng.choice(pieces) if rng.random() < 0.6 else run() for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", " ".join(f"{rng.getrandbits(128):032x}" for _ in range(700))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in secrets.document_secrets(spark, str(tmp_path)).collect():
        counts, known, spans = _plain(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == counts, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(known.encode()).hexdigest()
        assert r.spans == spans, texts[r.doc_id]


def test_very_long_strings(spark):
    texts = [base64.b64encode(random.Random(1).randbytes(200_000)).decode(), "a-b_" * 25_000 + "9x", "aa1b" * 25_000]
    got = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["id"]: len(r["random"]) for r in got} == {0: 1, 1: 0, 2: 0}


def test_a_window_across_two_stretches_is_found(spark):
    # Only 20 characters in the middle of an even string are random.
    text = "ab1-" * 61 + "Zq8Lm3Xv7Rt2Kp9Wd5Hs" + "ab1-" * 80
    assert text.index("Zq8") < secrets.STRETCH < text.index("Hs") + 2
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(secrets.has_random_window(secrets.F.col("t"), 4.3)).first()[0]
    assert not frame.select(secrets.has_random_window(secrets.F.col("t"), 4.33)).first()[0]
