"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over all words and word beginnings of the examples; terms that lean to toxic examples weigh
more, and no term is left out. The nearest examples by cosine are exact. Terms of few examples are added up from
inverted lists. Those of many are dense blocks of similar examples: the largest weight of each term in a block bounds
what the block can reach, and blocks that cannot come near the k-th best are skipped. The neighbours vote with weights
that fall with distance; leave-one-out votes of the examples calibrate the score.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.frames import (
    batch, broadcast_bytes, crc32_remainder, documents, one_core_products, packed, staged,
)
from eventlens.llm.words import Texts, letter_words, lower_ascii, mix, ranges, span_hashes, text_pieces

PREFIXES = (3, 4, 5, 6)
#: Weights are multiples of 1 / GRID, so that 32-bit sums of their products are exact in any order.
GRID = 2048
#: So many blocks are searched before the others have to reach the k-th best found in them.
FIRST_BLOCKS = 1
#: So many texts are compared with a block at once.
CHUNK = 256
#: So many inverted lists are added up at once; few enough for their entries to stay in a core's cache.
LISTS = 64
#: The vocabulary and the example index travel in pieces of this many bytes.
PIECE = 8 << 20
#: So many entries of the inverted lists are packed at once.
PART = 1 << 20


def _terms(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, term hash) of every word and of the first bytes of longer words."""
    data = lower_ascii(texts.data)
    starts, ends, counts = texts.cut(letter_words(), data)
    owner = np.repeat(np.arange(texts.count), counts)
    yield owner, span_hashes(data, starts, ends)
    long = ends - starts > PREFIXES[0]
    owner, starts, size = owner[long], starts[long], (ends - starts)[long]
    value = np.zeros(len(starts), np.uint64)
    for i in range(PREFIXES[-1]):
        if i >= PREFIXES[0]:
            keep = size > i
            owner, starts, size, value = owner[keep], starts[keep], size[keep], value[keep]
        value = (value << np.uint64(8)) | data[starts + i]
        if i + 1 in PREFIXES:
            longer = size > i + 1
            yield owner[longer], mix(value[longer] + np.uint64((i + 1) << 56))


@dataclass
class Vocabulary:
    """Sorted term hashes with their weights."""

    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        # Where the terms of each leading bit pattern begin; a pattern has one or two terms at most times.
        self.shift = np.uint64(64 - max(1, len(self.terms)).bit_length())
        self.first = np.searchsorted(self.terms, np.arange(1 << int(64 - self.shift), dtype=np.uint64) << self.shift)

    def packed(self) -> bytes:
        return self.terms.astype(np.uint64).tobytes() + self.weights.astype(np.float64).tobytes()

    @classmethod
    def unpacked(cls, data: bytes) -> Vocabulary:
        half = len(data) // 16
        return cls(np.frombuffer(data, np.uint64, half), np.frombuffer(data, np.float64, half, half * 8))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of the first term that is not below each hash, as ``np.searchsorted`` finds it."""
        at = self.first[hashes >> self.shift]
        left = np.flatnonzero(at < len(self.terms))
        while len(left):
            left = left[self.terms[at[left]] < hashes[left]]
            at[left] += 1
            left = left[at[left] < len(self.terms)]
        return at

    def vectors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors: text number, term number and weight of each entry, by text and term."""
        found = []
        for owner, hashes in _terms(texts):
            at = np.minimum(self.find(hashes), max(0, len(self.terms) - 1))
            hit = self.terms[at] == hashes if len(self.terms) else np.zeros(0, bool)
            found.append(owner[hit] * len(self.terms) + at[hit])
        entries, n = np.unique(np.concatenate(found), return_counts=True)
        owner, term = np.divmod(entries, max(1, len(self.terms)))
        weight = (1 + np.log(n)) * self.weights[term]
        norm = np.sqrt(np.bincount(owner, weight ** 2, texts.count))
        return owner, term, (np.round(weight / norm[owner] * GRID) / GRID).astype(np.float32)


def alike(rows: np.ndarray, groups: int = 24, turns: int = 6) -> np.ndarray:
    """A group number for each row, by direction (k-means from rows at even distances)."""
    rows = rows / (np.linalg.norm(rows, axis=1, keepdims=True) + 1e-9)
    centres = rows[np.linspace(0, len(rows) - 1, groups).astype(int)]
    for _ in range(turns):
        group = np.argmax(rows @ centres.T, axis=1)
        for i in np.unique(group):
            total = rows[group == i].sum(axis=0)
            centres[i] = total / (np.linalg.norm(total) + 1e-9)
    return group


class ExampleIndex:
    """Example vectors: inverted lists of rarer terms, and blocks of similar examples for terms of ``often`` or more."""

    def __init__(self, n_terms: int, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, labels: np.ndarray,
                 ids: np.ndarray, block: int = 128, often: int = 600):
        held = np.bincount(term, minlength=n_terms)
        # The most common terms tell languages and subjects apart.
        column = np.full(n_terms, -1)
        common = np.argsort(-held, kind="stable")[:256]
        column[common] = np.arange(len(common))
        known = column[term] >= 0
        sketch = np.zeros((len(labels), len(common)), np.float32)
        sketch[owner[known], column[term[known]]] = weight[known]
        self.place = place = np.argsort(alike(sketch), kind="stable")
        self.rank = np.empty(len(place), np.int64)
        self.rank[place] = np.arange(len(place))
        self.labels, self.ids, self.block = labels[place].astype(float), ids[place], block
        example = self.rank.astype(np.min_scalar_type(len(labels)))[owner]

        frequent = np.flatnonzero(held >= often)
        self.column = np.full(n_terms, -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        dense = self.column[term] >= 0
        order = np.flatnonzero(~dense)[np.argsort(term[~dense], kind="stable")]
        # Example number and weight stand side by side, so that a list is copied in one go.
        self.lists = np.stack([example[order], weight[order]], axis=1, dtype=np.promote_types(weight.dtype, np.float32),
                              casting="unsafe")
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        order = np.flatnonzero(dense)[np.argsort(example[dense], kind="stable")]
        firsts = np.arange(0, len(labels), block)
        cuts = np.searchsorted(example[order], np.append(firsts, len(labels)))
        self.largest = np.zeros((len(frequent), len(firsts)), np.promote_types(weight.dtype, np.float32))
        self.blocks = []
        for b, first in enumerate(firsts):
            own = order[cuts[b]:cuts[b + 1]]
            columns, at = np.unique(self.column[term[own]], return_inverse=True)
            rows = np.zeros((len(columns), min(block, len(labels) - first)), self.largest.dtype)
            rows[at, example[own].astype(np.int64) - first] = weight[own]
            self.largest[columns, b] = rows.max(axis=1)
            self.blocks.append((columns, rows))

    def packed(self) -> bytes:
        """The index as bytes, compressed while they are written, list by list and block by block: no second copy of it
        is ever held."""
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as out:
            small = {k: v for k, v in self.__dict__.items() if k not in ("lists", "blocks")}
            pickle.dump((small, len(self.lists), len(self.blocks)), out, 5)
            for i in range(0, len(self.lists), PART):
                part = self.lists[i:i + PART]
                pickle.dump((part[:, 0].astype(np.int32), part[:, 1].astype(np.float16)), out, 5)
            for columns, rows in self.blocks:
                pickle.dump((columns, rows.astype(np.float16)), out, 5)
        return sink.getvalue().to_pybytes()

    @classmethod
    def unpacked(cls, data: bytes) -> ExampleIndex:
        """The index again; weights that are multiples of 1 / GRID lose nothing on the way."""
        index = cls.__new__(cls)
        with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as held:
            small, entries, blocks = pickle.load(held)
            index.__dict__.update(small)
            index.lists = np.empty((entries, 2), np.float32)
            for i in range(0, entries, PART):
                index.lists[i:i + PART, 0], index.lists[i:i + PART, 1] = pickle.load(held)
            index.blocks = [(columns, rows.astype(np.float32)) for columns, rows in (pickle.load(held) for _ in range(blocks))]
        return index

    def _add_blocks(self, sums: np.ndarray, vectors: np.ndarray, wanted: np.ndarray) -> None:
        """Add the frequent terms' share of the cosines, for the pairs of vector and block that are wanted."""
        for b, (columns, rows) in enumerate(self.blocks):
            own = np.flatnonzero(wanted[:, b])
            if len(own) and len(columns):
                sums[own, b * self.block:(b + 1) * self.block] += vectors[own].take(columns, axis=1, mode="clip") @ rows

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above 0 (ties: the first given), exactly."""
        best, cosine = (x[0] for x in self.nearest_of_each(np.zeros(len(terms), np.int64), terms, weights, 1, k))
        return best[cosine > 0], cosine[cosine > 0]

    def nearest_of_each(self, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, count: int, k: int,
                        without: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples of ``count`` vectors, best first; 0 marks a place not filled.

        ``without`` pairs vectors with the positions of examples that do not count for them.
        """
        n, kind = len(self.labels), self.largest.dtype
        k = min(k, n)
        sums = np.empty((count, n), kind)
        column = self.column[term]
        dense = column >= 0
        vectors = np.zeros((count, len(self.largest)), kind)
        vectors[owner[dense], column[dense]] = weight[dense]
        owner, term, weight = owner[~dense], term[~dense], weight[~dense]
        starts, ends = self.start[term], self.start[term + 1]
        cuts = np.searchsorted(owner, np.arange(count + 1))
        sizes = ends - starts
        for i in range(count):
            total = np.zeros(n)
            for first in range(cuts[i], cuts[i + 1], LISTS):
                part = slice(first, min(first + LISTS, cuts[i + 1]))
                held = np.concatenate([self.lists[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist(), strict=True)])
                gains = np.repeat(weight[part].astype(kind), sizes[part])
                gains *= held[:, 1]
                total += np.bincount(held[:, 0].astype(np.int64), gains, n)
            sums[i] = total
        if without is not None:
            sums[without] = -np.inf
        firsts = np.arange(0, n, self.block)
        reach = vectors @ self.largest + np.maximum.reduceat(sums, firsts, axis=1)
        # The most promising blocks of each vector come first. What is still to come is never negative, so the k-th best
        # among them is a bar that the true k-th best reaches, and only blocks that may reach it are added too.
        top = np.argpartition(-reach, min(FIRST_BLOCKS, len(firsts)) - 1, axis=1)[:, :FIRST_BLOCKS]
        first = np.zeros(reach.shape, bool)
        np.put_along_axis(first, top, True, axis=1)
        self._add_blocks(sums, vectors, first)
        seen = (top[:, :, None] * self.block + np.arange(self.block)).reshape(count, -1)
        bar = np.where(seen < n, np.take_along_axis(sums, np.minimum(seen, n - 1), axis=1), -np.inf)
        place = max(0, bar.shape[1] - k)
        bar = np.partition(bar, place, axis=1)[:, place] if bar.shape[1] >= k else np.full(count, -np.inf)
        self._add_blocks(sums, vectors, ~first & (reach >= bar[:, None] - 1e-5))
        best, cosine = np.empty((count, k), np.int64), np.empty((count, k))
        least = np.partition(sums, n - k, axis=1)[:, n - k]
        for i in range(count):
            near = np.flatnonzero(sums[i] >= least[i])
            best[i] = near[np.lexsort((self.place[near], -sums[i, near]))[:k]]
            cosine[i] = sums[i, best[i]]
        return best, np.maximum(cosine, 0)


@dataclass
class ToxicityModel:
    """``examples`` gives the vocabulary and the index, sent to the tasks once; None where there is nothing to learn."""

    examples: Callable[[], tuple[Vocabulary, ExampleIndex]] | None
    k: int
    base_rate: float
    knots: np.ndarray
    levels: np.ndarray

    def votes(self, texts: Texts, ids: list | None = None) -> tuple[np.ndarray, list[list]]:
        """The share of toxic votes, each weighted by squared cosine, and the ids of the nearest examples.

        Thin support draws the share to the base rate. With ``ids``, examples of a text's own id have no vote.
        """
        one_core_products()
        vocabulary, index = self.examples()
        owner, term, weight = vocabulary.vectors(texts)
        own: dict = {}
        for place, name in enumerate(index.ids if ids is not None else ()):
            own.setdefault(name, []).append(place)
        count = texts.count
        raw, evidence = np.empty(count), []
        for i in range(0, count, CHUNK):
            n = min(CHUNK, count - i)
            part = slice(*np.searchsorted(owner, [i, i + n]))
            without = np.array([(j, x) for j in range(n) for x in own.get(ids[i + j], ())], np.int64) if own else None
            near, cosine = index.nearest_of_each(owner[part] - i, term[part], weight[part], n, self.k,
                                                 None if without is None else tuple(without.reshape(-1, 2).T))
            pull = cosine ** 2
            raw[i:i + n] = ((pull * index.labels[near]).sum(axis=1) + 0.01 * self.base_rate) / (pull.sum(axis=1) + 0.01)
            evidence += [index.ids[x[c > 0][:5]].tolist() for x, c in zip(near, cosine, strict=True)]
        return raw, evidence

    def score(self, texts: Texts) -> tuple[np.ndarray, list[list]]:
        """Calibrated scores and, as evidence, the ids of the nearest examples."""
        if self.examples is None:
            return np.full(texts.count, self.calibrated(self.base_rate)), [[] for _ in range(texts.count)]
        raw, evidence = self.votes(texts)
        return self.calibrated(raw), evidence

    def calibrated(self, raw):
        return np.interp(raw, self.knots, self.levels) if len(self.knots) else raw


def rising_means(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function nearest to the labels, as (mean raw value, level) of each step."""
    order = np.argsort(raw, kind="stable")
    steps: list[list[float]] = []
    for x, y in zip(raw[order], labels[order], strict=True):
        steps.append([x, y, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            x2, y2, n2 = steps.pop()
            steps[-1] = [steps[-1][0] + x2, steps[-1][1] + y2, steps[-1][2] + n2]
    array = np.array(steps).reshape(-1, 3)
    return array[:, 0] / array[:, 2], array[:, 1] / array[:, 2]


def _pieces(data: bytes) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(data), PIECE):
        yield batch(["at", "piece"], [[at], [data[at:at + PIECE]]])


def train(labelled: DataFrame, *, k: int = 15) -> ToxicityModel:
    """Learn from the columns id, text and label (0 or 1) of a bounded frame; see ``sample_labelled``.

    The vocabulary is every term of the frame, counted by Spark. A term weighs its inverse document frequency, times
    (1 + lean) squared: lean is the log odds of label 1 among the examples with the term, where above the average. One
    task each builds the vocabulary and the index, which the bound on the examples bounds too; the driver only passes on
    their bytes.
    """
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            labels = rows.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            for texts in text_pieces(rows.column(1)):
                label = labels[texts.first:texts.first + texts.count]
                for owner, hashes in _terms(texts):
                    term, at = np.unique(hashes, return_inverse=True)
                    at, owner = np.divmod(np.unique(at * texts.count + owner), texts.count)
                    toxic = np.bincount(at, label[owner], len(term)).astype(np.int64)
                    yield batch(["term", "n", "toxic"], [term.view(np.int64), np.bincount(at, minlength=len(term)), toxic])

    labelled = staged(labelled, "examples")
    sizes = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = sizes["n"], int(sizes["toxic"] or 0)
    if not n or not toxic or toxic == n:
        return ToxicityModel(None, k, toxic / n if n else 0.0, np.empty(0), np.empty(0))
    seen = labelled.mapInArrow(count_terms, "term long, n long, toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.stack([c.to_numpy() for c in rows.columns]) for rows in batches]
        term, held, bad = np.concatenate([np.empty((3, 0), np.int64), *columns], axis=1)
        # Five average examples are added to each term, so that a single one says little.
        share = (bad + 5 * toxic / n) / (held + 5)
        lean = np.maximum(0, np.log(share / (1 - share) * (n - toxic) / toxic))
        order = np.argsort(term.view(np.uint64))
        weights = (np.log((n + 1) / (held + 1)) + 1) * (1 + lean) ** 2
        yield from _pieces(Vocabulary(term.view(np.uint64)[order], weights[order]).packed())

    def sent(built: DataFrame, read: Callable[[bytes], Any]) -> Callable[[], Any]:
        return broadcast_bytes(labelled.sparkSession, [piece for _, piece in sorted(built.toLocalIterator())], read)

    vocabulary = sent(seen.repartition(1).mapInArrow(weigh, "at long, piece binary"), Vocabulary.unpacked)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for texts in text_pieces(rows.column(1)):
                owner, term, weight = vocabulary().vectors(texts)
                cuts = np.searchsorted(owner, np.arange(texts.count + 1)).astype(np.int32)
                part = rows.slice(texts.first, texts.count)
                # Multiples of 1 / GRID keep their value in 16 bits.
                yield batch(["id", "label", "term", "weight"], [part.column(0), part.column(2), *(
                    pa.Array.from_buffers(pa.binary(), texts.count, [None, pa.py_buffer(cuts * x.itemsize), pa.py_buffer(x)])
                    for x in (term.astype(np.int32), weight.astype(np.float16)))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for rows in batches:
            ids += rows.column(0).to_pylist()
            term, weight = (b"".join(rows.column(c).to_pylist()) for c in (2, 3))
            sizes = pc.binary_length(rows.column(2)).to_numpy() // 4
            parts.append((rows.column(1).to_numpy(), sizes, np.frombuffer(term, np.int32), np.frombuffer(weight, np.float16)))
            del rows
        labels, sizes, term, weight = map(np.concatenate, zip(*parts, strict=True))
        parts.clear()
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        data = ExampleIndex(len(vocabulary().terms), owner, term, weight, labels, np.array(ids, dtype=object)).packed()
        del owner, term, weight
        yield from _pieces(data)

    rows = labelled.mapInArrow(vectors, f"id {labelled.schema['id'].dataType.simpleString()}, label int, "
                                        "term binary, weight binary")
    built = rows.repartition(1).sortWithinPartitions("id").mapInArrow(build, "at long, piece binary")
    index = sent(built, ExampleIndex.unpacked)
    model = ToxicityModel(lambda: (vocabulary(), index()), k, toxic / n, np.empty(0), np.empty(0))

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for texts in text_pieces(rows.column(1)):
                part = rows.slice(texts.first, texts.count)
                raw, _ = model.votes(texts, part.column(0).to_pylist())
                yield batch(["raw", "label"], [raw, part.column(2)])

    votes = labelled.mapInArrow(leave_one_out, "raw double, label int").toArrow()
    raw, label = votes["raw"].to_numpy(), votes["label"].to_numpy()
    order = np.lexsort((label, raw))
    model.knots, model.levels = rising_means(raw[order], label[order])
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", examples: int = 12_000, example_bytes: int = 256 << 20) -> DataFrame:
    """At most ``examples`` labelled texts of ``example_bytes`` in all, picked by a hash of the id: the documented bound
    of what is learned from. Texts are taken whole.

    Rows with crc32(id) mod 3 = 1 are held out. Null labels and ids are left out. An id labelled twice takes the larger
    label; one with several texts gives the first of them in order. Null texts count as empty.
    """
    wanted = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()
                           & (crc32_remainder(id_column, 3) != 1))
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(examples))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # Bounded by ``examples`` rows of an id and two numbers.
    sizes = (texts.select("id", F.octet_length("text").cast("long").alias("size")).join(F.broadcast(wanted), "id")
             .groupBy("id").agg(F.max("size").alias("size"), F.first("label").alias("label")))
    chosen = sizes.withColumn("up_to", F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id")))
    chosen = chosen.where(F.col("up_to") <= example_bytes).select("id", "label")
    return texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label"))


def score_documents(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text") -> DataFrame:
    """Each row as the struct ``row``, with ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples).

    Null and empty texts get the rate of all examples. Equal texts get equal scores.
    """
    rows = docs.select(packed(docs), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    keep = rows.schema["row"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for texts in text_pieces(part.column(1)):
                scores, evidence = model.score(texts)
                yield batch(["row", "score", "evidence"], [
                    part.column(0).slice(texts.first, texts.count), scores,
                    pa.array([[str(x) for x in e] for e in evidence], pa.list_(pa.string()))])

    return rows.mapInArrow(score, f"row {keep.simpleString()}, score double, evidence array<string>")


def toxicity_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """Score every document; ``labels.toxic`` of the rows that are not held out is what the model learns from."""
    docs = documents(spark, tables_root).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_root}/labels.parquet")
    model = train(sample_labelled(docs, labels))
    scored = score_documents(docs, model)
    return scored.select("row.doc_id", (crc32_remainder(F.col("row.doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def without_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """The rows whose score stays below ``threshold``, with their own columns."""
    scored = score_documents(docs, train(sample_labelled(docs, labels)))
    return scored.where(F.col("score") < threshold).select("row.*")
