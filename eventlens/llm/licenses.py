"""Find licence notices in text with a trained paragraph classifier.

A logistic regression over hashed word n-grams names the licence family of a paragraph or says that it is none. It is
trained on notices written from templates, varied at random, and on the ordinary text of the whole corpus, whose share of
each gradient Spark adds up. Its temperature and the least confidence for a family are set on held-back examples, so that
doubtful paragraphs fall into the unknown class.
A prediction stands only if the paragraph also matches a template of that family.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import batch, broadcast_value, documents, staged
from eventlens.llm.words import Texts, letter_words, lower_ascii, mix, span_hashes, text_pieces

#: Short notices by which each family of licences is declared.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "Released under the MIT License.",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "creative_commons": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Available under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
    ),
}
FAMILIES = ("none", *TEMPLATES)
#: Paragraphs are cut into stretches of at most this many words, so that a notice inside a long one still stands out.
STRETCH = 24
#: Words in more than this share of ordinary paragraphs do not hint at a notice, unless they name a licence.
COMMON = 0.005
NAMES = "apache mit bsd gnu gpl mpl mozilla creative commons cc license licensed spdx"
#: A paragraph with one of these may be a notice, so it is no example of ordinary text.
MENTIONS = "licen[sc]e|redistribut|spdx|hereby granted"
#: What the calibration chooses from.
TEMPERATURES, BARS = (0.25, 0.5, 0.7, 1, 1.4, 2), np.arange(0.4, 0.96, 0.05)
#: Steps on the notices and some paragraphs, and further ones on the notices and the whole corpus.
STEPS, CORPUS_STEPS = 60, 20


@dataclass
class LicenseModel:
    """Weights by hashed n-gram and family; the corpus words that can begin to matter; the calibration."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float
    template_terms: list[np.ndarray]
    cues: np.ndarray

    def probabilities(self, owner: np.ndarray, grams: np.ndarray, count: int) -> np.ndarray:
        slots = (grams % np.uint64(len(self.weights))).astype(np.int64)
        size = np.maximum(np.bincount(owner, minlength=count), 1)[:, None]
        score = np.stack([np.bincount(owner, self.weights[slots, f], count) for f in range(len(self.bias))], axis=1)
        score = (score / np.sqrt(size) + self.bias) / self.temperature
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def _grams(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of one to three consecutive words of a stretch, with the stretch of each."""
    grams, owners = [words], [owner]
    run = words
    for n in (2, 3):
        run = mix(run[:-1] * np.uint64(31) + words[n - 1:]) if len(run) > 1 else run[:0]
        same = owner[:len(run)] == owner[len(owner) - len(run):]
        grams.append(run[same])
        owners.append(owner[:len(run)][same])
    return np.concatenate(owners), np.concatenate(grams)


def _words(text: str) -> np.ndarray:
    data = lower_ascii(np.frombuffer(text.encode(), np.uint8))
    texts = Texts(data, np.array([0, len(data)]), 0)
    starts, ends, _ = texts.cut(letter_words())
    return span_hashes(data, starts, ends)


def _varied(words: list[str], filler: np.ndarray, rng: np.random.Generator) -> str:
    """A notice as people write it: sometimes cut short, words changed or lost, other text around it."""
    size = len(words)
    if size > 10 and rng.random() < 0.5:
        begin = rng.integers(0, size - 9)
        words = words[begin:begin + rng.integers(9, size - begin + 1)]
    other = lambda n: filler[rng.integers(0, len(filler), n)].tolist()
    words = [other(1)[0] if rng.random() < 0.04 else w for w in words if rng.random() > 0.03]
    around = [other(rng.integers(0, 12)) for _ in range(2)]
    return " ".join([*around[0], *words, *around[1]])


def _soft(score: np.ndarray) -> np.ndarray:
    e = np.exp(score - score.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class Stretches:
    """Examples by their n-grams: the slots of all in a row, and how many each example has."""

    slot: np.ndarray
    size: np.ndarray

    def __post_init__(self):
        self.owner = np.repeat(np.arange(len(self.size)), self.size)
        self.value = 1 / np.sqrt(np.maximum(1, self.size))[self.owner]

    def scores(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.owner, self.value * weights[self.slot, f], len(self.size))
                         for f in range(len(bias))], axis=1) + bias

    def slope(self, error: np.ndarray, slots: int) -> np.ndarray:
        """The gradient by slot and family; the last row is that of the bias."""
        by_slot = [np.bincount(self.slot, self.value * error[self.owner, f], slots) for f in range(error.shape[1])]
        return np.vstack([np.stack(by_slot, axis=1), error.sum(axis=0)])


def _judged(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each temperature the loss, then for each bar how many examples are named, then how many of them wrongly."""
    out = np.zeros((len(TEMPERATURES), 1 + 2 * len(BARS)))
    for row, t in zip(out, TEMPERATURES, strict=True):
        found = _soft(score / t)
        row[0] = -(weight * np.log(found[np.arange(len(found)), label] + 1e-12)).sum()
        best, reached = found.argmax(axis=1), np.searchsorted(BARS, found.max(axis=1), "right")
        counts = [np.bincount(reached[some], weight[some], len(BARS) + 1) for some in (best > 0, (best > 0) & (best != label))]
        row[1:] = np.concatenate([n[::-1].cumsum()[::-1][1:] for n in counts])
    return out


def train(paragraphs: list[str], *, docs: DataFrame | None = None, text_column: str = "text", copies: int = 150,
          slots: int = 1 << 14, seed: int = 1) -> LicenseModel:
    """Fit the classifier on varied templates and on ordinary text.

    ``paragraphs`` (a bounded list) lends the words put around and into the notices, and is where the fit begins. With
    ``docs`` it is finished on every stretch of their ordinary text, which together weigh as much as ``paragraphs`` did;
    which words are telling and the calibration come from all of that text too.
    """
    rng = np.random.default_rng(seed)
    filler = np.array([w for p in paragraphs for w in p.split()] or ["text"], dtype=object)
    text, label = [], []
    for family, notices in enumerate(TEMPLATES.values(), 1):
        for notice in notices:
            text += [_varied(notice.split(), filler, rng) for _ in range(copies)]
            label += [family] * copies
    notice_words = [w for notices in TEMPLATES.values() for n in notices for w in n.split()]
    plain = [p for p in paragraphs if p.strip() and not re.search(MENTIONS, p, re.IGNORECASE)]
    cues = np.unique(np.concatenate([_words(n) for notices in TEMPLATES.values() for n in notices]))
    if docs is None:
        held, lines = np.zeros(len(cues)), len(plain)
        for p in plain:
            held += np.isin(cues, _words(p))
    else:
        held, lines = lines_with(docs, cues, text_column=text_column)
    cues = np.union1d(cues[held <= max(2, lines * COMMON)], _words(NAMES))
    # Ordinary text, and ordinary text that uses some of the notices' words.
    begun = np.arange(len(text), len(text) + len(plain))
    pool = np.concatenate([filler[rng.integers(0, len(filler), len(notice_words))], np.array(notice_words, dtype=object)])
    plain += [" ".join(pool[rng.integers(0, len(pool), rng.integers(3, 20))]) for _ in range(2 * copies)]
    text, label = text + plain, np.array(label + [0] * len(plain))
    parts = [_grams(w := _words(t), np.zeros(len(w)))[1] for t in text]
    examples = Stretches((np.concatenate(parts) % np.uint64(slots)).astype(np.int64), np.array([len(p) for p in parts]))
    held, weight = rng.random(len(text)) < 0.25, np.ones(len(text))
    goal = np.eye(len(FAMILIES))[label]
    weights, bias = np.zeros((slots, len(FAMILIES))), np.zeros(len(FAMILIES))
    squares = np.full((slots, len(FAMILIES)), 1e-8)
    corpus = None if docs is None else ordinary_stretches(docs, cues, slots, text_column=text_column)
    count = corpus.agg(F.sum("count")).first()[0] if corpus else None
    each = max(1, len(begun)) / count if count else 0.0

    for step in range(STEPS + CORPUS_STEPS * bool(count)):
        if step == STEPS:
            weight[begun] = 0  # the whole corpus takes their place
        error = (_soft(examples.scores(weights, bias)) - goal) * (weight * ~held)[:, None]
        slope = examples.slope(error, slots)
        if step >= STEPS:
            slope += each * _summed(corpus, _ordinary_slope, weights, bias).reshape(slope.shape)
        slope /= len(text)
        by_slot = slope[:-1] + 1e-6 * weights
        squares += by_slot ** 2
        weights = weights - 0.5 * by_slot / np.sqrt(squares)
        bias = bias - 2 * slope[-1]
    judged = _judged(examples.scores(weights, bias)[held], label[held], weight[held])
    if count:
        judged += each * _summed(corpus, _ordinary_judged, weights, bias).reshape(judged.shape)
    best = int(judged[:, 0].argmin())
    # The least confidence at which no more than 1 in 200 named families is wrong.
    named, wrong = judged[best, 1:].reshape(2, -1)
    least = next((c for c, n, w in zip(BARS, named, wrong, strict=True) if n and w <= 0.005 * n), 0.95)
    terms = [[_grams(w := _words(n), np.zeros(len(w)))[1] for n in notices] for notices in TEMPLATES.values()]
    return LicenseModel(weights, bias, TEMPERATURES[best], float(least), [[], *terms], cues)


def _ordinary(texts: Texts) -> Texts:
    """The texts in lower case, with every paragraph that may be a notice blanked out."""
    data = lower_ascii(texts.data)
    edges = np.union1d(np.flatnonzero((data[:-1] == 10) & (data[1:] == 10)), texts.offsets)
    hits = [m.start() for m in re.finditer(MENTIONS.encode(), data.tobytes())]
    for i in np.unique(np.searchsorted(edges, np.array(hits, np.int64), "right")):
        data[edges[i - 1] + 1:edges[i]] = data[edges[i - 1]] = 32
    return Texts(data, texts.offsets, texts.first)


def lines_with(docs: DataFrame, words: np.ndarray, *, text_column: str = "text") -> tuple[np.ndarray, int]:
    """In how many lines of ordinary text each of the word hashes (sorted) occurs, and how many lines there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for part in batches:
            for texts in map(_ordinary, text_pieces(part.column(0))):
                starts, ends, counts = texts.cut(letter_words())
                if len(starts):
                    line = np.searchsorted(np.flatnonzero(texts.data == 10), starts) + np.repeat(np.arange(texts.count), counts)
                    hashes = span_hashes(texts.data, starts, ends)
                    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                    hit = words[at] == hashes
                    total += np.bincount(np.unique(line[hit] * len(words) + at[hit]) % len(words), minlength=len(total))
                    total[-1] += len(np.unique(line))
        yield batch(["at", "n"], [np.arange(len(total)), total])

    found = docs.select(text_column).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(words) + 1, np.int64)
    for row in found:
        total[row["at"]] = row["n"]
    return total[:-1], int(total[-1])


def ordinary_stretches(docs: DataFrame, cues: np.ndarray, slots: int, *, text_column: str = "text") -> DataFrame:
    """Every stretch of ordinary text that the classifier would have to judge, as n-gram slots; a row holds many."""
    kind = np.min_scalar_type(slots - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for texts in map(_ordinary, text_pieces(part.column(0))):
                for _, _, _, owner, grams in _stretches(texts, cues, (0,)):
                    order = np.argsort(owner, kind="stable")
                    size = np.bincount(owner).astype(np.int32)
                    slot = (grams[order] % np.uint64(slots)).astype(kind)
                    yield batch(["count", "size", "slot"], [[len(size)], *(pa.array([x.tobytes()], pa.binary()) for x in (size, slot))])

    return staged(docs.select(text_column).mapInArrow(cut, "count long, size binary, slot binary"), "ordinary")


def _summed(corpus: DataFrame, use: Callable, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The sum of ``use(stretches, held, weights, bias)`` over the whole corpus; a quarter of the stretches is held back.

    However large the corpus, a few long tasks read it and return one array each.
    """
    kind = np.min_scalar_type(len(weights) - 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in batches:
            for size, slot in zip(*(part.column(c).to_pylist() for c in (1, 2)), strict=True):
                some = Stretches(np.frombuffer(slot, kind).astype(np.int64), np.frombuffer(size, np.int32))
                # Equal stretches are on the same side.
                held = np.bincount(some.owner, some.slot, len(some.size)).astype(np.int64) % 4 == 0
                own = use(some, held, weights, bias)
                total = own if total is None else total + own
        if total is not None:
            yield batch(["total"], [pa.array([total.tobytes()], pa.binary())])

    tasks = min(32, corpus.sparkSession.sparkContext.defaultParallelism)
    return sum(np.frombuffer(r["total"]) for r in corpus.coalesce(tasks).mapInArrow(add, "total binary").collect())


def _ordinary_slope(some: Stretches, held: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    error = _soft(some.scores(weights, bias))
    error[:, 0] -= 1
    return some.slope(error * ~held[:, None], len(weights))


def _ordinary_judged(some: Stretches, held: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    score = some.scores(weights, bias)[held]
    return _judged(score, np.zeros(len(score), np.int64), np.ones(len(score)))


def _confirmed(model: LicenseModel, family: int, grams: np.ndarray, least: float = 0.5) -> float:
    """The best share of a template's n-grams that the text has, counting only as much as the text could hold."""
    shares = [np.isin(t, grams).sum() / min(len(t), max(6, len(grams))) for t in model.template_terms[family]]
    return min(1.0, max(shares)) if max(shares) >= least else 0.0


def license_notices(docs: DataFrame, model: LicenseModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and notices (line, family, confidence, match) for every row.

    ``family`` is "unknown" where a notice is likely but no family is sure or its templates do not confirm it. Null and
    empty texts have no notices. Equal texts get equal results.
    """
    get = broadcast_value(docs.sparkSession, model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = get()
        for part in batches:
            for texts in text_pieces(part.column(1)):
                found: list[list[dict]] = [[] for _ in range(texts.count)]
                for text, line, family, sure, match in _notices(texts, model):
                    found[text].append({"line": line, "family": family, "confidence": sure, "match": match})
                yield batch(["id", "notices"], [part.column(0).slice(texts.first, texts.count), pa.array(found, pa.list_(
                    pa.struct([("line", pa.int32()), ("family", pa.string()), ("confidence", pa.float64()), ("match", pa.float64())])))])

    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, "
                                 "notices array<struct<line:int,family:string,confidence:double,match:double>>")


def _stretches(texts: Texts, cues: np.ndarray, shifts: tuple[int, ...] = (0, STRETCH // 2)) -> Iterator[tuple[np.ndarray, ...]]:
    """Up to STRETCH words of one line each, those that hold a cue: for each shift the stretches' text, line and whether
    an earlier shift had it with more words, then the stretch and the hash of each n-gram."""
    data = lower_ascii(texts.data)
    starts, ends, counts = texts.cut(letter_words(), data)
    if not len(starts):
        return
    words = span_hashes(data, starts, ends)
    text = np.repeat(np.arange(texts.count), counts)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    edge = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    inner = np.arange(len(words)) - np.repeat(edge, np.diff(np.append(edge, len(words))))
    # A stretch without any telling word of the notices cannot be one and needs no scores.
    telling = np.isin(words, cues)
    for shift in shifts:
        stretch = np.cumsum((inner == 0) | ((inner - shift) % STRETCH == 0)) - 1
        likely = (np.bincount(stretch[telling], minlength=stretch[-1] + 1) >= 1)[stretch]
        if not likely.any():
            continue
        number, own = np.unique(stretch[likely], return_inverse=True)
        at = np.flatnonzero(np.diff(stretch, prepend=-1))[number]
        in_text = line[at] - np.searchsorted(breaks, texts.offsets[text[at]])
        yield text[at], in_text, (inner[at] == 0) & (shift > 0), *_grams(words[likely], own)


def _notices(texts: Texts, model: LicenseModel) -> Iterator[tuple[int, int, str, float, float]]:
    # Each stretch is also met half-way into the next.
    for text, line, met, owner, grams in _stretches(texts, model.cues):
        chance = model.probabilities(owner, grams, len(text))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(text) + 1))
        for i in np.flatnonzero((chance[:, 0] < 0.5) & ~met):
            family = int(chance[i, 1:].argmax()) + 1
            match = _confirmed(model, family, grams[order[cuts[i]:cuts[i + 1]]])
            if match or chance[i, 0] < 0.1:
                named = chance[i, family] >= model.least and match
                yield int(text[i]), int(line[i]), FAMILIES[family] if named else "unknown", float(chance[i, family]), float(match)


def sample_paragraphs(docs: DataFrame, *, text_column: str = "text", paragraphs: int = 3_000) -> list[str]:
    """Up to ``paragraphs`` lines, one from each of as many texts, picked by hash: words to vary the notices with."""
    line = F.substring_index(F.col(text_column), "\n", 1)
    picked = docs.where(F.length(line) > 0).select(F.xxhash64(text_column).alias("draw"), F.substring(line, 1, 400).alias("line"))
    # Written before it is read, so that the driver receives the sample and not every task's share of candidates.
    sample = staged(picked.orderBy("draw", "line").limit(paragraphs), "paragraphs")
    return sorted(r["line"] for r in sample.collect())


def document_licenses(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document with the licence families its notices name, and the notices themselves."""
    docs = documents(spark, tables_root)
    found = license_notices(docs, train(sample_paragraphs(docs), docs=docs))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return found.select(F.col("id").alias("doc_id"), families.alias("families"), "notices")
