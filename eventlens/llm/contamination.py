"""Find benchmark passages in training text through a positional inverted index.

Spark cuts the documents into blocks and stores, for each block, the word positions of every term. A phrase is
looked up in a block from its rarest term on: that term's positions, moved back by its place in the phrase, are
intersected with the moved positions of the next rarest, and so on until none is left or all terms agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import batch, broadcast_value, documents, packed, row_key, staged
from eventlens.llm.words import Texts, letter_words, lower_ascii, ranges, span_hashes, text_pieces

BLOCK_BYTES = 4 << 20
#: Benchmark text is read and sent to the tasks in slices of about this size.
SLICE_BYTES = 32 << 20
#: How many places a word may stand from where a phrase has it and still count as near.
SLACK = 2
#: Unused positions between documents. Two neighbouring words of a phrase may each move towards the other document, so the
#: gap is wider than both moves together.
GAP = 2 * SLACK + 1


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of the words in order, and the number of words in each text."""
    data = lower_ascii(texts.data)
    starts, ends, counts = texts.cut(letter_words(), data)
    return span_hashes(data, starts, ends), counts


def pack_positions(positions: np.ndarray) -> bytes:
    """Differences of uint32 positions, all first bytes before all second bytes and so on, which compress well."""
    steps = np.diff(positions.astype(np.uint32), prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_positions(packed_bytes: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed_bytes, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32).astype(np.int64)


def build_index(rows: DataFrame) -> DataFrame:
    """Store an index over the columns ``row`` (any struct that names a document) and ``text``.

    Each stored line is a block: the rows and word counts of its documents, its terms in ascending order, how often
    each occurs, and their packed positions. ``GAP`` unused positions part neighbouring documents, so that no phrase runs
    across, not even a near one. Null texts have no words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for texts in text_pieces(part.column(1), BLOCK_BYTES):
                terms, counts = _terms(texts)
                positions = np.arange(len(terms)) + np.repeat(np.arange(texts.count) * GAP, counts)
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                first = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
                own = part.column(0).slice(texts.first, texts.count)
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield batch(["rows", "n_words", "terms", "sizes", "positions"], [
                    whole(own), whole(pa.array(counts.astype(np.int32))), whole(pa.array(terms[first].view(np.int64))),
                    whole(pa.array(np.diff(first, append=len(terms)).astype(np.int32))),
                    pa.array([pack_positions(positions[order])], pa.binary())])

    kind = rows.schema["row"].dataType.simpleString()
    return staged(rows.select("row", "text").mapInArrow(
        index, f"rows array<{kind}>, n_words array<int>, terms array<long>, sizes array<int>, positions binary"),
        "positions", compression="zstd")


class Phrases:
    """Windows of consecutive item words: term numbers (-1 past the end of a short item) and the item of each."""

    def __init__(self, items: list[str], texts: pa.Array, size: int):
        windows, owners = [np.empty((0, size), np.int64)], [np.empty(0, np.int64)]
        all_terms = []
        for piece in text_pieces(texts):
            terms, counts = _terms(piece)
            all_terms.append((terms, counts, piece.first))
        self.terms = np.unique(np.concatenate([np.empty(0, np.uint64), *(t for t, _, _ in all_terms)]))
        for terms, counts, first in all_terms:
            number = np.append(np.searchsorted(self.terms, terms), np.full(size, -1))
            n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
            word = np.cumsum(counts) - counts
            start, owner = ranges(word, n), np.repeat(np.arange(len(counts)), n)
            places = start[:, None] + np.arange(size)
            windows.append(np.where(places < (word + counts)[owner][:, None], number[places], -1))
            owners.append(owner + first)
        self.windows, self.owners, self.items = np.concatenate(windows), np.concatenate(owners), items
        self.length = (self.windows >= 0).sum(axis=1)


class Block:
    """One stored block of the index, opened for look-ups."""

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, positions: bytes):
        self.terms, self.sizes = terms, np.append(sizes, 0)
        self.positions = unpack_positions(positions) if len(positions) else np.empty(0, np.int64)
        self.ends = np.append(np.cumsum(sizes), 0)

    def find(self, phrases: Phrases, slack: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """(window number, start positions) of the windows that occur.

        With ``slack`` each word may stand up to that many places from where the phrase has it (proximity).
        """
        at = np.searchsorted(self.terms, phrases.terms)
        at[(at == len(self.terms)) | (self.terms[np.minimum(at, len(self.terms) - 1)] != phrases.terms)] = -1
        slot = np.append(at, -1)[phrases.windows]
        sizes = np.where(phrases.windows >= 0, self.sizes[slot], np.iinfo(np.int32).max)
        for w in np.flatnonzero(sizes.min(axis=1) > 0):
            starts = None
            for place in np.argsort(sizes[w], kind="stable")[:phrases.length[w]]:
                end = self.ends[slot[w, place]]
                posting = self.positions[end - sizes[w, place]:end]
                if starts is None:
                    starts = posting - place
                    continue
                # The first posting not before the earliest place allowed must not lie behind the last one allowed.
                next_at = np.searchsorted(posting, starts + place - slack)
                reach = np.append(posting, np.iinfo(np.int64).max)[next_at]
                starts = starts[reach <= starts + place + slack]
                if not len(starts):
                    break
            if len(starts):
                yield int(w), starts


def load_phrases(benchmark: DataFrame, size: int, *, id_column: str = "item_id", text_column: str = "text") -> list:
    """The benchmark's windows as broadcast slices; each slice holds the items of one hash range."""
    spark = benchmark.sparkSession
    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // SLICE_BYTES + 1
    sent = []
    for i in range(slices):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == i).toArrow().combine_chunks()
        text = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        sent.append(broadcast_value(spark, Phrases(part["item"].to_pylist(), text, size)))
    return sent


def find_phrases(index: DataFrame, phrases: list, *, slack: int = SLACK) -> DataFrame:
    """For each indexed document: row, n_words, spans, items and near_items.

    ``spans`` are the merged word ranges (start, end exclusive) that benchmark windows cover, ``items`` the ids of
    the items with an exact window, ``near_items`` those with a window whose words stand within ``slack`` places,
    at most ``SLACK``.
    """
    if not 0 <= slack <= SLACK:
        raise ValueError(f"slack must lie between 0 and {SLACK}, the width that documents are parted for")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for i in range(part.num_rows):
                rows, counts, terms, sizes = (part.column(c)[i].values for c in range(4))
                counts = counts.to_numpy().astype(np.int64)
                block = Block(terms.to_numpy().view(np.uint64), sizes.to_numpy().astype(np.int64),
                              part.column(4)[i].as_py())
                first = np.cumsum(counts + GAP) - counts - GAP
                edge = np.zeros(int((counts + GAP).sum()) + 1, np.int64)
                exact: list[set] = [set() for _ in counts]
                near: list[set] = [set() for _ in counts]
                for get in phrases if len(block.terms) else ():
                    wanted = get()
                    for found, distance in ((exact, 0), (near, slack)):
                        for w, starts in block.find(wanted, distance):
                            # A near phrase whose first words moved back may begin before its document does.
                            docs = np.searchsorted(first, starts + distance, "right") - 1
                            for d in np.unique(docs):
                                found[d].add(wanted.items[wanted.owners[w]])
                            if not distance:
                                np.add.at(edge, starts, 1)
                                np.add.at(edge, starts + wanted.length[w], -1)
                covered = np.cumsum(edge) > 0
                start = np.flatnonzero(covered & ~np.roll(covered, 1))
                end = np.flatnonzero(covered & ~np.roll(covered, -1)) + 1
                owner = np.searchsorted(first, start, "right") - 1
                cuts = pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32))
                spans = pa.StructArray.from_arrays(
                    [pa.array((x - first[owner]).astype(np.int32)) for x in (start, end)], ["start", "end"])
                texts = pa.list_(pa.string())
                yield batch(["row", "n_words", "spans", "items", "near_items"], [
                    rows, counts, pa.ListArray.from_arrays(cuts, spans), pa.array([sorted(x) for x in exact], texts),
                    pa.array([sorted(x) for x in near], texts)])

    kind = index.schema["rows"].dataType.elementType.simpleString()
    return index.mapInArrow(look_up, f"row {kind}, n_words long, spans array<struct<start:int,end:int>>, "
                                     "items array<string>, near_items array<string>")


def covered_words(spans: str | Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def benchmark_overlap(spark: SparkSession, tables_root: str) -> DataFrame:
    """Which words of every document lie in a 10-word passage of a benchmark item, and of which items."""
    docs = documents(spark, tables_root)
    index = build_index(docs.select(F.struct("doc_id").alias("row"), "text"))
    found = find_phrases(index, load_phrases(spark.read.parquet(f"{tables_root}/benchmark.parquet"), 10))
    hit = covered_words("spans")
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      size: int = 10) -> DataFrame:
    """The rows that hold no ``size``-word passage of the benchmark, with their own columns."""
    key = row_key(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    index = build_index(docs.select(F.struct(*key).alias("row"), F.col(text_column).alias("text")))
    found = find_phrases(index, load_phrases(benchmark, size)).where(F.size("spans") > 0)
    return docs.select(packed(docs), *key).join(
        found.select("row.*").distinct(), ["key_a", "key_b"], "left_anti").select("row.*")
