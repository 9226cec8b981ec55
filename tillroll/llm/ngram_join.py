"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

All n-grams have one global order, rare ones first, which is cut into
fragments.  For a pair of documents the n-grams shared in each fragment are
counted separately, and the partial counts are summed.

Which pairs to count follows from the same order: of two similar sets, the
rarest fifth of each has an n-gram in common.  Documents that share such an
n-gram are first compared with one of them, the most central; links join them
into components, and only pairs from different components remain to compare.
So a large group of near copies costs about one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components, stored
from tillroll.llm.text import WHITE_SPACE, byte_set, chunks, hash_spans, mix, order_by_text, spans, utf8
from tillroll.sources.tables import table_path

WORDS = 5  # in an n-gram
FRAGMENTS = 8

# The frequencies of n-grams are counted by the first bits of their hashes: about eight n-grams for each
# counter, so that what is shared stands out, and at most 2 ** 26 counters, which are broadcast as a byte each.
COUNTER_BITS = 26
PART_BITS = 8  # of these, for the part of the counters that one task adds up
COUNTED_AT_ONCE = 1 << 22

# Up to so many ids (8 MB) of documents to compare are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1 << 20


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text, and where each text's begin (and the last end).

    A text with fewer words has one n-gram of all of them; without words, none.
    """
    data, offsets = utf8(texts)
    start, end, text = spans(data, offsets, byte_set(WHITE_SPACE))
    words = hash_spans(data, start, end)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    left = bounds[text + 1] - np.arange(len(words))
    begin = np.flatnonzero((left >= WORDS) | (bounds[text] == np.arange(len(words))))
    hashes = np.zeros(len(begin), np.uint64)
    for i in range(WORDS):
        more = left[begin] > i
        hashes[more] = mix(hashes[more] * np.uint64(5) + words[begin[more] + i])
    order = order_by_text(text[begin], hashes)
    hashes, text = hashes[order], text[begin][order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def pack_positions(positions: np.ndarray) -> bytes:
    """Ascending ``positions`` as gaps of one byte each; 255 stands for a step of 255 without a position."""
    gaps = np.diff(positions, prepend=0)
    ends = np.cumsum(gaps // 255 + 1)
    packed = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    packed[ends - 1] = gaps % 255
    return packed.tobytes()


def unpack_positions(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _summaries(documents: DataFrame) -> DataFrame:
    """The size and set id of each document, and in other rows the counters that the n-grams fall on, by part."""
    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        positions = np.sort(np.concatenate(hashes)).astype(np.int64)
        size = 1 << (COUNTER_BITS - PART_BITS)
        parts = np.unique(positions // size)
        cuts = np.searchsorted(positions, np.append(parts, 1 << PART_BITS) * size)
        none = pa.nulls(len(parts), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(parts),
             pa.array([pack_positions(positions[a:b] - p * size) for p, a, b in zip(parts, cuts, cuts[1:], strict=False)], pa.binary())],
            ["doc_id", "n", "set_id", "part", "positions"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in chunks(batches):
            hashes, bounds = shingle_sets(batch.column("text"))
            waiting.append((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.uint32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(set_ids(hashes, bounds)),
                 pa.nulls(batch.num_rows, pa.int64()), pa.nulls(batch.num_rows, pa.binary())],
                ["doc_id", "n", "set_id", "part", "positions"])
            if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    return stored(documents.mapInArrow(read, "doc_id long, n long, set_id long, part long, positions binary"), "shingle-sets")


class GlobalOrder:
    """The order of all n-grams: by how common their counter is, then by hash."""

    def __init__(self, ranks: np.ndarray):
        self.ranks = ranks
        self.shift = np.uint64(64 - (len(ranks).bit_length() - 1))
        # Fragments hold equally many n-grams; within a rank, hashes are spread evenly.
        each = np.bincount(ranks, minlength=128) * (2 ** (np.arange(128) / 2) - 1)
        before = np.cumsum(each) - each
        wanted = np.arange(1, FRAGMENTS) * each.sum() / FRAGMENTS
        rank = np.searchsorted(before, wanted, side="right") - 1
        share = (wanted - before[rank]) / np.maximum(each[rank], 1)
        self.cuts = ((rank + np.clip(share, 0, 1)) * 2.0 ** 56).astype(np.int64)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        rank = self.ranks[(hashes >> self.shift).astype(np.int64)].astype(np.uint64)
        return ((rank << np.uint64(56)) | (hashes >> np.uint64(8))).view(np.int64)


def _global_order(summaries: DataFrame) -> Broadcast[GlobalOrder]:
    total = summaries.agg(F.sum("n")).first()[0] or 0
    bits = min(max((total // 8).bit_length(), PART_BITS), COUNTER_BITS)
    size = 1 << (bits - PART_BITS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            part = batch.column("part")[:1]
            for packed in batch.column("positions"):
                counts += np.bincount(unpack_positions(packed.as_py()) >> (COUNTER_BITS - bits), minlength=size)
        ranks = np.minimum(np.log2(counts + 1) * 2, 127).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([part, pa.array([ranks.tobytes()])], ["part", "ranks"])

    ranks = np.zeros((1 << PART_BITS, size), np.uint8)
    for row in (summaries.where("part is not null").select("part", "positions").groupBy("part")
                .applyInArrow(add, "part long, ranks binary").toLocalIterator()):
        ranks[row.part] = np.frombuffer(row.ranks, np.uint8)
    return summaries.sparkSession.sparkContext.broadcast(GlobalOrder(ranks.ravel()))


def _ordered_sets(batch: pa.RecordBatch, order: GlobalOrder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's n-grams as keys of the global order, ascending; where each text's begin; set ids."""
    hashes, bounds = shingle_sets(batch.column("text"))
    keys = order.keys(hashes)
    text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    return keys[order_by_text(text, keys)], bounds, set_ids(hashes, bounds)


def _rare_count(n: Column) -> Column:
    """How many n-grams of a set of ``n`` are its rare ones."""
    return F.floor(n / 5) + 1


def _rare_keys(documents: DataFrame, order: Broadcast[GlobalOrder]) -> DataFrame:
    """The rarest fifth of each different set: ``key``, ``set_id``, size ``n`` and ``place`` in the order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of this partition
        for batch in chunks(batches):
            keys, bounds, ids = _ordered_sets(batch, order.value)
            n = np.diff(bounds)
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            new &= ~np.fromiter((i in seen for i in ids.tolist()), bool, len(ids))
            seen.update(ids.tolist())
            place = np.arange(len(keys)) - np.repeat(bounds[:-1], n)
            rare = np.flatnonzero(np.repeat(new, n) & (place < np.repeat(n // 5 + 1, n)))
            text = np.searchsorted(bounds, rare, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rare]), pa.array(ids[text]), pa.array(n[text].astype(np.int32)), pa.array(place[rare].astype(np.int32))],
                ["key", "set_id", "n", "place"])

    return documents.select("text").mapInArrow(read, "key long, set_id long, n int, place int")


def _fragments(documents: DataFrame, order: Broadcast[GlobalOrder]) -> DataFrame:
    """The sets of ``documents``, cut at the fragments' borders: ``set_id``, ``fragment``, ``keys``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, bounds, ids = _ordered_sets(batch, order.value)
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            cell = text * FRAGMENTS + np.searchsorted(order.value.cuts, keys, side="right")
            cells, begin = np.unique(cell, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[cells // FRAGMENTS]), pa.array(cells % FRAGMENTS),
                 pa.ListArray.from_arrays(pa.array(np.append(begin, len(keys)).astype(np.int32)), pa.array(keys))],
                ["set_id", "fragment", "keys"])

    return documents.select("text").mapInArrow(read, "set_id long, fragment long, keys array<long>")


def _may_link(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether two sets can reach the similarity if this is the first n-gram that they share.

    9 * shared >= 4 * (n + other_n) is a Jaccard similarity of 0.8.
    """
    return 9 * F.least(n - place, other_n - other_place) >= 4 * (n + other_n)


def _still_possible(pairs: DataFrame, rare: DataFrame) -> DataFrame:
    """Drops ``pairs`` that cannot reach the similarity any more, going by their rare n-grams.

    ``rare`` holds for each set the rare n-grams that others have too, and the
    last rare one in any case.  Of the set whose last one comes first, all
    n-grams up to there are either among the other's rare ones or missing in it.
    """
    def side(name: str) -> DataFrame:
        return rare.select(F.col("set_id").alias(name), F.col("keys").alias(f"{name}_keys"), F.col("last").alias(f"{name}_last"))

    left = F.when(F.col("a_last.key") <= F.col("b_last.key"), F.col("na") - F.col("a_last.place")).otherwise(
        F.col("nb") - F.col("b_last.place")) - 1
    shared = F.size(F.array_intersect("a_keys", "b_keys"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        9 * (shared + left) >= 4 * (F.col("na") + F.col("nb"))).select("a", "b", "na", "nb")


def _linked(pairs: DataFrame, rare: DataFrame, documents: DataFrame, sets: DataFrame, order: Broadcast[GlobalOrder]) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``, ``na``, ``nb``) whose partial overlaps sum to the similarity."""
    pairs = stored(_still_possible(pairs, rare), "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # Any document of a set shows its n-grams.
    shown = stored(sets.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "compared-documents").select("doc_id")
    if shown.count() <= BROADCAST_IDS:
        shown = F.broadcast(shown)
    fragments = stored(_fragments(documents.join(shown, "doc_id", "left_semi"), order), "shingle-fragments")
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("keys").alias("left"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("keys").alias("right"))
    partial = F.size(F.array_intersect("left", "right"))
    return stored(
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .groupBy("a", "b", "na", "nb", "fragment").agg(F.max(partial).alias("shared"))  # repeated rows repeat fragments
        .groupBy("a", "b", "na", "nb").agg(F.sum("shared").alias("shared"))
        .where(9 * F.col("shared") >= 4 * (F.col("na") + F.col("nb"))).select("a", "b"), "similar-sets")


def _pair(first: str, second: str) -> list[Column]:
    return [F.col(f"{first}.set_id").alias("a"), F.col(f"{second}.set_id").alias("b"),
            F.col(f"{first}.n").alias("na"), F.col(f"{second}.n").alias("nb")]


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link when their sets of distinct 5-word n-grams (A-Z
    lower-cased, words divided by white space) have a Jaccard similarity of
    0.8 or more; ``component_id`` is the smallest ``doc_id`` reachable by
    links.  A text of fewer words is one n-gram; null and wordless texts have
    none and link with nothing, as do rows without an id.  Repeated rows are
    kept and link; an empty table gives no rows; other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summaries = _summaries(documents)
    order = _global_order(summaries)
    by_key = Window.partitionBy("key")
    in_order = by_key.orderBy("place", "n", "set_id")
    # Equal sets from different partitions follow each other; one of them is enough.
    postings = (_rare_keys(documents.where("doc_id is not null"), order)
                .withColumn("leader", F.first(F.struct("set_id", "n", "place")).over(in_order))
                .withColumn("previous", F.lag("set_id").over(in_order))
                .withColumn("shared", F.min("set_id").over(by_key) < F.max("set_id").over(by_key))
                .where((F.col("shared") | (F.col("place") + 1 == _rare_count(F.col("n")))) & ~F.col("set_id").eqNullSafe(F.col("previous")))
                .drop("previous", "shared"))
    postings = stored(postings, "rare-shingles")

    first = (postings.where((F.col("set_id") != F.col("leader.set_id"))
                            & _may_link(F.col("n"), F.col("place"), F.col("leader.n"), F.col("leader.place")))
             .select(F.col("leader.set_id").alias("a"), F.col("set_id").alias("b"), F.col("leader.n").alias("na"), F.col("n").alias("nb"))
             .distinct())
    rare = stored(postings.groupBy("set_id").agg(F.collect_set("key").alias("keys"), F.max(F.struct("key", "place")).alias("last")),
                  "rare-shingles-by-set")
    sets = summaries.where("part is null").select("doc_id", "n", "set_id")
    known_sets = sets.where("doc_id is not null")
    links = _linked(first, rare, documents, known_sets, order)
    components = connected_components(links)

    known = postings.drop("leader").join(components, F.col("set_id") == F.col("id"), "left").select(
        "key", "set_id", "n", "place", F.coalesce("component", "set_id").alias("component"))
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    rest = stored(known.join(mixed, "key", "left_semi"), "open-shingles")
    x, y = rest.alias("x"), rest.alias("y")
    pairs = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
                    & _may_link(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place")))
             .select(*_pair("x", "y")).distinct())
    components = connected_components(links.unionByName(_linked(pairs, rare, documents, known_sets, order)))

    joined = stored(sets.join(components, F.col("set_id") == F.col("id"), "left").select(
        "doc_id", "n", F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "set_id")).alias("component")), "similar-documents")
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, that no similar document with a smaller id precedes."""
    similar = stored(similar_documents(documents).where("doc_id <> component_id").select(F.col("doc_id").alias("similar_doc_id")).distinct(),
                     "similar-documents")
    if similar.count() <= BROADCAST_IDS:
        similar = F.broadcast(similar)
    return documents.join(similar, documents["doc_id"] == F.col("similar_doc_id"), "left_anti")


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among the stored ``documents``."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
