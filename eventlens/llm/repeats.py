"""Cut passages that occur elsewhere in the corpus, by relative Lempel-Ziv parsing against indexed reference blocks.

Every text is both parsed and reference. Content-defined seeds (the least word run in each stretch of a window) cut
texts into short factor candidates, and all candidates with one seed go to the same reference block, so a text meets
exactly the blocks that can hold a match. A block indexes the windows filed under its seeds; a candidate is factored
greedily into the longest runs of windows that the block has from another place. Windows that cross the end of a
factor are checked on their own, so a repeated window is found wherever the parse happens to break.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import batch, documents, row_key
from eventlens.llm.words import Texts, ranges, space_words, span_hashes, text_pieces, window_hashes

#: Words in a seed.
SEED = 8
#: Texts factored together before anything is shuffled; repeats inside such a piece are settled there.
PIECE = 4 << 20
#: Bytes of a window's hash that are shuffled; the seed adds 64 more bits to what tells windows apart.
HASH_BYTES = 6


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the (first) smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    best = np.arange(len(values))
    span = 1
    while span < width:
        move = min(span, width - span)
        left, right = best[:len(best) - move], best[move:]
        best = np.where(values[right] < values[left], right, left)
        span += move
    return best[:n]


class Windows:
    """All windows of some texts: start word, hash, and the seed each is filed under."""

    def __init__(self, texts: Texts, size: int):
        self.word_start, self.word_end, self.counts = texts.cut(space_words())
        words = span_hashes(texts.data, self.word_start, self.word_end)
        self.first_word = np.cumsum(self.counts) - self.counts
        owner = np.repeat(np.arange(texts.count, dtype=np.int32), self.counts)
        hashes = window_hashes(words, size)
        self.start = np.flatnonzero(owner[:len(hashes)] == owner[len(owner) - len(hashes):])
        self.owner, self.hash = owner[self.start], hashes[self.start]
        if len(self.start):
            runs = window_hashes(words, SEED)
            self.seed = runs[_least_of(runs, size - SEED + 1)[self.start]]
        else:
            self.seed = np.empty(0, np.uint64)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Edges of the runs in which all keys stay the same."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    change = np.zeros(len(keys[0]) - 1, bool)
    for key in keys:
        change |= np.diff(key) != 0
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(keys[0])]])


def _shared(values: np.ndarray, *groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does an equal one exist in its group, and is it the first of its kind there?"""
    order = np.lexsort((values, *groups))
    same = np.diff(values[order]) == 0
    for group in groups:
        same &= np.diff(group[order]) == 0
    shared, first = np.zeros(len(values), bool), np.ones(len(values), bool)
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    first[order[1:]] = ~same
    return shared, first


def _candidates(rows: DataFrame, size: int) -> DataFrame:
    """One row for each run of windows with one seed: where it starts and the hashes of its windows.

    A run whose windows all occur earlier in the same piece has nothing new for the index and is not sent. Windows
    found more than once in a piece are reported as finished factors (n windows, no hashes). This keeps small what a
    passage in very many texts sends to its block.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for texts in text_pieces(part.column(2), PIECE):
                w = Windows(texts, size)
                if not len(w.start):
                    continue
                shared, first = _shared(w.hash)
                place = (w.start - w.first_word[w.owner]).astype(np.int32)
                raw = np.ascontiguousarray(w.hash.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                keys = [part.column(c).slice(texts.first, texts.count) for c in (0, 1)]
                edges = _runs(w.owner, w.seed)
                new = np.add.reduceat(first, edges[:-1], dtype=np.int64) > 0
                begin, length = edges[:-1][new], np.diff(edges)[new]
                inside = np.flatnonzero(shared)
                edges = _runs(w.owner[inside], w.start[inside] - np.arange(len(inside)))
                known, found = inside[edges[:-1]] if len(inside) else inside, np.diff(edges)
                run = np.concatenate([begin, known])
                ends = np.concatenate([[0], np.cumsum(length), np.full(len(known), length.sum())]) * HASH_BYTES
                hashes = pa.Array.from_buffers(pa.binary(), len(run), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw[ranges(begin, length)].tobytes())])
                text = pa.array(w.owner[run])
                yield batch(["key_a", "key_b", "place", "seed", "n", "hashes"], [
                    keys[0].take(text), keys[1].take(text), place[run], w.seed[run].view(np.int64),
                    np.concatenate([np.zeros(len(begin), np.int32), found.astype(np.int32)]), hashes])

    return rows.mapInArrow(cut, "key_a long, key_b long, place int, seed long, n int, hashes binary")


def _factors(candidates: DataFrame) -> DataFrame:
    """key_a, key_b, place, n: runs of n windows that also start elsewhere, found by each reference block."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for part in _then_none(batches):
            if part is not None:
                new = pa.Table.from_batches([part])
                held = new if held is None else pa.concat_tables([held, new])
            if held is None or not held.num_rows:
                continue
            seed = held["seed"].to_numpy()
            # The last seed's group may go on in the next batch.
            whole = held.num_rows if part is None else int(np.searchsorted(seed, seed[-1]))
            if not whole:
                continue
            block, held = held.slice(0, whole).combine_chunks(), held.slice(whole)
            key_a, key_b, place, known = (block[c].to_numpy() for c in ("key_a", "key_b", "place", "n"))
            hashes = pa.concat_arrays(block["hashes"].chunks)
            ends = np.frombuffer(hashes.buffers()[1], np.int32)[hashes.offset:hashes.offset + whole + 1].astype(np.int64)
            raw = np.frombuffer(hashes.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].reshape(-1, HASH_BYTES)
            ends = (ends - ends[0]) // HASH_BYTES
            value = np.zeros((len(raw), 8), np.uint8)
            value[:, :HASH_BYTES] = raw
            run = np.repeat(np.arange(whole), np.diff(ends))
            shared, _ = _shared(value.view(np.uint64).ravel(), seed[:whole][run])
            found = np.flatnonzero(shared)
            edges = _runs(run[found], found - np.arange(len(found)))
            start = found[edges[:-1]] if len(found) else found
            owner = np.concatenate([run[start], np.flatnonzero(known)])
            at = np.concatenate([place[run[start]] + start - ends[run[start]], place[known > 0]])
            yield batch(["key_a", "key_b", "place", "n"], [
                key_a[owner], key_b[owner], at.astype(np.int32),
                np.concatenate([np.diff(edges), known[known > 0]]).astype(np.int32)])

    return candidates.repartition("seed").sortWithinPartitions("seed").mapInArrow(
        parse, "key_a long, key_b long, place int, n int")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def repeated_spans(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", size: int = 35) -> DataFrame:
    """key_a, key_b, spans: word ranges (start, length) covered by windows of ``size`` words that start elsewhere too.

    The keys are those of ``row_key``. Equal rows count as each other's repeats. Texts of fewer than ``size`` words,
    null and empty ones have no spans and no row.
    """
    key = row_key(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    return _factors(_candidates(docs.select(*key, F.col(text_column).alias("text")), size)).groupBy("key_a", "key_b").agg(F.collect_list(
        F.struct(F.col("place").alias("start"), (F.col("n") + size - 1).alias("length"))).alias("spans"))


def without_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", size: int = 35) -> DataFrame:
    """id, n_words, n_removed and ``kept`` (the words left, joined by one space) for every row.

    Repeats are judged on the input, so all copies of a passage go. Null texts have no words.
    """
    key = row_key(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *key)
    rows = rows.join(repeated_spans(docs, id_column=id_column, text_column=text_column, size=size), ["key_a", "key_b"],
                     "left").select("id", "text", "spans.start", "spans.length")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for texts in text_pieces(part.column(1)):
                own = part.slice(texts.first, texts.count)
                starts, ends, counts = texts.cut(space_words())
                first = np.cumsum(counts) - counts
                start, length = own.column(2), own.column(3)
                text = np.repeat(np.arange(texts.count), [0 if x is None else len(x) for x in start.to_pylist()])
                begin = start.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + first[text]
                edge = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + length.flatten().to_numpy(zero_copy_only=False).astype(np.int64), -1)
                stays = np.cumsum(edge[:-1]) == 0
                # Keep the bytes of the words that stay, with a space after each but a text's last.
                left = np.diff(np.searchsorted(np.flatnonzero(stays), np.append(first, len(starts))))
                size_of = (ends - starts + 1)[stays]
                data = np.append(texts.data, np.uint8(32))[ranges(starts[stays], size_of)]
                word_ends = np.cumsum(size_of)
                data[word_ends - 1] = 32
                last = np.cumsum(left)[left > 0] - 1
                keep = np.ones(len(data), bool)
                keep[word_ends[last] - 1] = False
                bytes_of = np.diff(np.concatenate([[0], word_ends])[np.concatenate([[0], np.cumsum(left)])]) - (left > 0)
                offsets = np.concatenate([[0], np.cumsum(bytes_of)]).astype(np.int32)
                kept = pa.Array.from_buffers(pa.string(), texts.count, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep].tobytes())])
                yield batch(["id", "n_words", "n_removed", "kept"], [own.column(0), counts, counts - left, kept])

    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Remove from every document the words of 35-word passages that also stand elsewhere."""
    return without_repeats(documents(spark, tables_root)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
