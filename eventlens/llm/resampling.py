"""Pick documents that resemble a target collection, by importance resampling over hashed word n-grams.

Every n-gram falls into a bucket. A bucket's gain is the log ratio of its share in the target to its share in the
corpus; a document weighs the sum of its gains, and random noise of the right shape turns the highest scores into a
draw without replacement. Corpus counts come from distinct lines: Spark groups equal lines first, each line's n-grams
are counted once and multiplied by how often the line occurs, and n-grams that run across lines are added separately.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import batch, documents, staged
from eventlens.llm.words import Texts, letter_words, lower_ascii, text_pieces
from eventlens.operators.scan import running, with_bucket

#: Words up to this many bytes are hashed side by side, longer ones each on its own.
SIDE_BY_SIDE = 48
_ONES = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    """What crc32 (polynomial 0xEDB88320) makes of each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """crc32 of each text so far followed by data[start:end], given the crc32 of each text so far."""
    table, state, size = _crc_table(), crc ^ _ONES, ends - starts
    left = np.flatnonzero((size > 0) & (size <= SIDE_BY_SIDE))
    step = 0
    while len(left):
        now = state[left]
        state[left] = table[(now ^ data[starts[left] + step]) & np.uint32(255)] ^ (now >> np.uint32(8))
        step += 1
        left = left[size[left] > step]
    state ^= _ONES
    for i in np.flatnonzero(size > SIDE_BY_SIDE):
        state[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes(), int(crc[i]))
    return state


def feature_buckets(texts: Texts, longest: int, buckets: int, *, across_lines: bool = False
                    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of all runs of 1 to ``longest`` words; with ``across_lines`` only runs that hold a line end.

    Words are lower-cased (A to Z) runs of digits, letters a to z and characters beyond ASCII; a run joins its words by
    one space.
    """
    data = lower_ascii(texts.data)
    starts, ends, counts = texts.cut(letter_words(), data)
    owner = np.repeat(np.arange(texts.count), counts)
    line = np.searchsorted(np.flatnonzero(data == 10), starts) if across_lines else None
    space = np.array([32], np.uint8)
    crc = np.zeros(len(starts), np.uint32)
    for n in range(1, longest + 1):
        runs = len(starts) - n + 1
        if runs <= 0:
            return
        crc = crc[:runs]
        if n > 1:
            crc = extend_crc(crc, space, np.zeros(runs, np.int64), np.ones(runs, np.int64))
        crc = extend_crc(crc, data, starts[n - 1:], ends[n - 1:])
        keep = owner[:runs] == owner[n - 1:]
        if across_lines:
            keep &= line[:runs] < line[n - 1:]
        yield owner[:runs][keep], (crc[keep] % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, *, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of the only column fall into each bucket; the driver gets one number for each bucket."""
    def count(across_lines: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(buckets, np.int64)
            for rows in batches:
                times = rows.column(1).to_numpy()
                for part in text_pieces(rows.column(0)):
                    own = times[part.first:part.first + part.count]
                    for owner, bucket in feature_buckets(part, longest, buckets, across_lines=across_lines):
                        # Doubles hold whole numbers exactly up to 2 ** 53, far above what one batch can reach.
                        total += np.bincount(bucket, own[owner], buckets).astype(np.int64)
            held = np.flatnonzero(total)
            yield batch(["bucket", "n"], [held, total[held]])
        return run

    text = F.col(texts.columns[0])
    lines = texts.select(F.explode(F.split(text, "\n", -1)).alias("line")).where("line <> ''").groupBy("line").count()
    found = lines.mapInArrow(count(False), "bucket long, n long")
    if longest > 1:
        found = found.union(texts.where(text.contains("\n")).select(text, F.lit(1).cast("long"))
                            .mapInArrow(count(True), "bucket long, n long"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its share in the target to its share in the corpus, in thousandths, rounded down."""
    size, corpus_all, target_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (corpus_all + size) / ((s + 1) * (target_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text", longest: int = 1, buckets: int = 10_000, percent: int = 10,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """id, n_features, weight, score and rank of every row; the drawn ones are ranked from 1, the others have no rank.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded down: those of highest
    score, ties to the smaller id. The noise depends on the seed and the id, so reruns agree, and repeated ids with
    equal texts tie in full and are interchangeable. Null and empty texts have no features and weight 0. A null id
    counts as empty text. An empty target favours rare words, no rows give no rows. Other columns play no part.
    """
    corpus = bucket_counts(docs.select(text_column), longest=longest, buckets=buckets)
    gains = bucket_gains(corpus, bucket_counts(target.select(target_column), longest=longest, buckets=buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in text_pieces(rows.column(1)):
                words = features = weight = np.zeros(part.count, np.int64)
                for n, (owner, bucket) in enumerate(feature_buckets(part, longest, buckets)):
                    held = np.bincount(owner, minlength=part.count)
                    words, features = (held if n == 0 else words), features + held
                    weight = weight + np.bincount(owner, gains[bucket], part.count).astype(np.int64)
                yield batch(["id", "n_words", "n_features", "weight"],
                            [rows.column(0).slice(part.first, part.count), words, features, weight])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    kind = docs.schema[id_column].dataType.simpleString()
    weighed = docs.select(id_column, text_column).mapInArrow(
        weigh, f"id {kind}, n_words long, n_features long, weight long")
    scored = staged(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))), "weights")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    # Rows are cut into ranges of the score, each range is ranked on its own, and counts of the higher ranges are added.
    ranged = with_bucket(scored.withColumn("down", -F.col("score")), "down")
    ranked = running(ranged, [], ["down", "id"], [("place", "count", F.when(enough, 1))])
    return ranked.select("id", "n_features", "weight", "score",
                         F.when(enough & (F.col("place") <= drawn), F.col("place")).cast("long").alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more so that their words resemble those of the benchmark."""
    drawn = resample(documents(spark, tables_root), spark.read.parquet(f"{tables_root}/benchmark.parquet"))
    return drawn.withColumnRenamed("id", "doc_id")
