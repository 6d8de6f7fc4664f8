"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared through a generalised pigeonhole index. Correlated bits are grouped into partitions; if
two fingerprints differ in at most ``distance`` bits, some partition must differ in no more than its own threshold
whenever the thresholds plus one sum to more than ``distance``. Thresholds are chosen by dynamic programming on the
number of candidates that the measured bit statistics predict. Candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.components import components
from eventlens.llm.frames import batch, documents, packed, row_key, staged
from eventlens.llm.words import Texts, lower_ascii, space_words, text_pieces

#: Relative cost of shuffling one index key and of comparing one candidate pair.
KEY_COST, PAIR_COST = 500.0, 1.0
#: Buckets up to this size are compared all at once, larger ones by a search from member to member.
SMALL_BUCKET = 256


def fingerprints(texts: Texts, shingle: int, seed: int) -> np.ndarray:
    """64-bit SimHash of each text over its lower-cased word shingles; no words give 0."""
    starts, ends, counts = texts.cut(space_words())
    out = np.zeros(texts.count, np.uint64)
    if not len(starts):
        return out
    # Words joined by one space: keep word bytes and one byte before each word.
    keep = space_words()[texts.data]
    text = np.where(keep, lower_ascii(texts.data), np.uint8(32))
    keep[starts[starts > 0] - 1] = True
    place = np.cumsum(keep) - 1
    joined = text[keep].tobytes()
    n_shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first_word = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(texts.count), n_shingles)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + first_word[owner]
    end = np.minimum(begin + shingle, (first_word + counts)[owner]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], seed) for i, j in zip(
        place[starts[begin]].tolist(), (place[ends[end] - 1] + 1).tolist(), strict=True)), np.uint64, len(owner))
    # Count set bits in runs of at most 255 rows, which fit a byte, then add the runs of each text.
    has = np.flatnonzero(n_shingles)
    size = n_shingles[has]
    runs = -(-size // 255)
    run_owner = np.repeat(np.arange(len(has)), runs)
    run_first = np.cumsum(runs) - runs
    cuts = (np.cumsum(size) - size)[run_owner] + 255 * (np.arange(len(run_owner)) - run_first[run_owner])
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    totals = np.add.reduceat(np.add.reduceat(bits, cuts, axis=0, dtype=np.uint8).astype(np.int64), run_first, axis=0)
    out[has] = np.packbits(2 * totals > size[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprint_rows(rows: DataFrame, *, shingle: int, seed: int = 42) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint`` (long); other columns pass through."""
    others = [c for c in rows.columns if c != "text"]
    at = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            prints = [fingerprints(t, shingle, seed) for t in text_pieces(part.column(at))]
            yield batch([*others, "fingerprint"], [*(part.column(c) for c in others),
                                                   np.concatenate([np.empty(0, np.uint64), *prints]).view(np.int64)])

    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others), "fingerprint long"])
    return rows.mapInArrow(run, schema)


@dataclass
class Partition:
    """Some bits of the fingerprint. Keys flip up to ``radius`` of them, so partitions within 2 * radius meet."""

    bits: list[int]
    radius: int


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set, for all i and j."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((64, 64)), 0
        for part in batches:
            values = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield batch(["pair", "n"], [np.arange(4097, dtype=np.int32), np.append(total.ravel(), n).astype(np.int64)])

    got = prints.select("fingerprint").mapInArrow(count, "pair int, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).orderBy("pair").toPandas()["n"].to_numpy()
    return (int(got[-1]), got[:-1].reshape(64, 64).astype(float)) if len(got) else (0, np.zeros((64, 64)))


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[Partition]:
    """Group correlated bits and choose each group's threshold so that the predicted work is least."""
    n = max(n, 1)
    one = np.diag(both) / n
    joint = both / n
    states = np.stack([joint, one[:, None] - joint, one[None, :] - joint, 1 - one[:, None] - one[None, :] + joint])
    pair_match = (np.clip(states, 0, 1) ** 2).sum(axis=0)  # two random fingerprints agree in both bits
    match = one ** 2 + (1 - one) ** 2
    spread = np.sqrt(np.clip(one * (1 - one), 1e-9, None))
    correlation = np.abs(joint - one[:, None] * one[None, :]) / spread[:, None] / spread[None, :]
    best_cost, best = np.inf, []
    for parts in range(1, distance + 2):
        left, groups, chance = set(range(64)), [], []
        for p in range(parts):
            width = len(left) // (parts - p)
            group = [min(left, key=lambda b: (match[b], b))]
            left.discard(group[0])
            agree = match[group[0]]
            while len(group) < width:
                nxt = max(left, key=lambda b: (correlation[b, group].max(), -b))
                near = group[int(np.argmax(correlation[nxt, group]))]
                agree *= min(1.0, pair_match[nxt, near] / match[near])
                group.append(nxt)
                left.discard(nxt)
            groups.append(sorted(group))
            chance.append(agree)
        # table[covered] = (cost, radii): each radius r covers 2r + 1 of the distance + 1 needed; -1 leaves a group out.
        table = {0: (0.0, [])}
        for group, agree in zip(groups, chance, strict=True):
            after: dict[int, tuple[float, list[int]]] = {}
            for covered, (cost, radii) in table.items():
                for radius in range(-1, distance // 2 + 1):
                    keys = n * sum(len(list(combinations(group, r))) if r < 2 else len(group) * (len(group) - 1) // 2
                                   for r in range(radius + 1))
                    total = cost + KEY_COST * keys + PAIR_COST * keys * keys * agree / 2
                    to = min(distance + 1, covered + max(0, 2 * radius + 1))
                    if to not in after or total < after[to][0]:
                        after[to] = (total, [*radii, radius])
            table = after
        if distance + 1 in table and table[distance + 1][0] < best_cost:
            best_cost, radii = table[distance + 1]
            best = [Partition(g, r) for g, r in zip(groups, radii, strict=True) if r >= 0]
    return best


def index_keys(prints: np.ndarray, plan: list[Partition]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every (partition, key, fingerprint) under which fingerprints are filed and looked up."""
    out = []
    for number, part in enumerate(plan):
        mask = sum(1 << b for b in part.bits)
        flips = [sum(1 << b for b in c) for r in range(part.radius + 1) for c in combinations(part.bits, r)]
        own = prints & np.uint64(mask)
        for flip in flips:
            out.append((np.full(len(prints), number, np.int32), own ^ np.uint64(flip), prints))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the pairs that connect what earlier pairs have not connected."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[p] = q
            kept.append((x, y))
    return kept


def bucket_links(values: np.ndarray, cuts: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all values of a bucket (cuts[i] to cuts[i + 1]) that chains of near values connect."""
    size = np.diff(cuts)
    links: list[tuple[int, int]] = []
    small = np.flatnonzero((size > 1) & (size <= SMALL_BUCKET))
    step = max(1, (1 << 21) // SMALL_BUCKET ** 2 * 8)
    for i in range(0, len(small), step):
        chosen = small[i:i + step]
        ends = np.repeat(cuts[chosen + 1], size[chosen])
        first = np.concatenate([np.arange(cuts[c], cuts[c + 1]) for c in chosen])
        count = ends - first - 1
        left = np.repeat(first, count)
        right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + left + 1
        near = np.bitwise_count(values[left] ^ values[right]) <= distance
        near &= values[left] != values[right]
        links += _spanning(values[left[near]], values[right[near]])
    for c in np.flatnonzero(size > SMALL_BUCKET):
        rest = np.unique(values[cuts[c]:cuts[c + 1]])
        while len(rest) > 1:
            front, rest = rest[:1], rest[1:]
            while len(front) and len(rest):
                some, front = front[:64], front[64:]
                near = np.bitwise_count(some[:, None] ^ rest[None, :]) <= distance
                hit = near.any(axis=0)
                links += zip(some[near[:, hit].argmax(axis=0)].tolist(), rest[hit].tolist(), strict=True)
                front, rest = np.concatenate([front, rest[hit]]), rest[~hit]
    return links


def near_links(prints: DataFrame, *, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints: as many as connect all that are within ``distance`` bits.

    A bucket's own links form a forest, so a group of many near copies gives one link a member, not all pairs.
    """
    plan = plan_partitions(*bit_statistics(prints), distance)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                values = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                number, key, value = index_keys(values, plan)
                yield batch(["part", "key", "value"], [number, key.view(np.int64), value.view(np.int64)])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for part in _with_end(batches):
            if part is not None:
                held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, part.columns, strict=True)]
            number, key, value = held
            change = np.flatnonzero((np.diff(number) != 0) | (np.diff(key) != 0)) + 1
            # The last bucket may go on in the next batch.
            cuts = np.concatenate([[0], change, [len(key)] if part is None else []]).astype(np.int64)
            if len(cuts) > 1:
                links = bucket_links(value[:cuts[-1]].view(np.uint64), cuts, distance)
                if links:
                    pairs = np.array(links, np.uint64).view(np.int64)
                    yield batch(["a", "b"], [pairs[:, 0].copy(), pairs[:, 1].copy()])
                held = [h[cuts[-1]:] for h in held]

    filed = prints.select("fingerprint").mapInArrow(keys, "part int, key long, value long")
    return (filed.repartition("part", "key").sortWithinPartitions("part", "key")
            .mapInArrow(verify, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_groups(prints: DataFrame, *, distance: int) -> DataFrame:
    """fingerprint, root: every distinct fingerprint with the smallest one that chains of near ones reach."""
    distinct = staged(prints.select("fingerprint").distinct(), "fingerprints")
    roots = components(near_links(distinct, distance=distance))
    return distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest id of the document's group) for every row.

    Null texts count as empty; texts without words have fingerprint 0 and link like any other. Null ids keep their
    row but never name a group: a group of null ids only has a null component_id. No rows give no rows.
    """
    prints = staged(fingerprint_rows(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")),
                                     shingle=shingle), "simhash")
    groups = fingerprint_groups(prints, distance=distance)
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = staged(groups.join(least, "fingerprint"), "groups")
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows left when each group of near duplicates keeps only its row of smallest id (null ids come last)."""
    key = row_key(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *key)
    prints = staged(fingerprint_rows(keyed, shingle=shingle), "simhash")
    groups = fingerprint_groups(prints, distance=distance)
    order = F.struct(F.col("id").isNull(), "id", "key_a", "key_b")
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    chosen = groups.join(first, "fingerprint").groupBy("root").agg(F.min("first").alias("first")).select(
        "first.key_a", "first.key_b")
    rows = docs.select(packed(docs), *key).join(chosen, ["key_a", "key_b"])
    copy = F.row_number().over(Window.partitionBy("key_a", "key_b").orderBy("key_a"))
    return rows.withColumn("copy", copy).where("copy = 1").select("row.*")


def simhash_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Group the documents whose fingerprints of 4-word shingles differ in at most 4 bits."""
    return near_duplicate_groups(documents(spark, tables_root))
