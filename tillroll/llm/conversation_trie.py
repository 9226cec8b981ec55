"""A trie of the prefixes that conversations share, with totals over its subtrees.

A node stands for all conversations that start with the same turns, and is
named by the smallest of them and its depth.  Nodes with the same members form a
chain, and only chains are summed up: large subtrees are cut where the number
of members passes fixed bounds, and each piece is summed by centroid
decomposition.  No step gathers a conversation, a node's members or its children in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.components import stored

PIECE = 4096  # members of the largest subtree that one task sums up at once
IDS_AT_ONCE = 4096  # ids joined in one string

# A prefix is known by two sums of its turns' hashes, each times a power of its odd factor.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_WRAP = (1 << 64) - 1

# What a row adds up to with all rows before it in its conversation.
SUMS = ["place", "first", "second", "size"]


def _powers(factor: int, exponents: np.ndarray) -> np.ndarray:
    result, square = np.ones(len(exponents), np.uint64), factor
    bits = exponents.astype(np.int64)
    while bits.any():
        result = np.where(bits & 1, result * np.uint64(square), result)
        square, bits = square * square & _WRAP, bits >> 1
    return result


def _after(before: tuple[int, ...], sums: list[np.ndarray]) -> list[np.ndarray]:
    """Sums of rows that follow others, whose own sums are ``before``."""
    place, *hashes, size = before
    moved = [own * np.uint64(pow(factor, place, 1 << 64)) + np.uint64(start)
             for own, factor, start in zip(sums[1:3], FACTORS, hashes, strict=True)]
    return [sums[0] + place, *moved, sums[3] + size]


def running_sums(turns: DataFrame, order: list[str]) -> DataFrame:
    """Rows with ``conv_id``, ``one``, ``two`` (hashes) and ``bytes``, and ``SUMS`` over each conversation up to them.

    Rows are dealt by ranges, so one conversation may spread over many tasks:
    each sums up its own rows, and what comes before them in other tasks is
    added afterwards.  The driver receives one row a task.
    """
    schema = T.StructType([*turns.schema.fields, T.StructField("part", T.IntegerType()),
                           *(T.StructField(name, T.LongType()) for name in SUMS)])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, current, before = TaskContext.get().partitionId(), None, (0, 0, 0, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            begin = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            length = np.diff(np.append(begin, len(ids)))
            place = np.arange(len(ids)) - np.repeat(begin, length) + 1
            sums = [place]
            for name, factor in zip(("one", "two"), FACTORS, strict=True):
                total = np.cumsum(batch.column(name).to_numpy().view(np.uint64) * _powers(factor, place), dtype=np.uint64)
                sums.append(total - np.repeat(np.append(np.uint64(0), total[begin[1:] - 1]), length))
            total = np.cumsum(batch.column("bytes").to_numpy())
            sums.append(total - np.repeat(np.append(0, total[begin[1:] - 1]), length))
            if ids[0] == current:
                for column, moved in zip(sums, _after(before, [s[:length[0]] for s in sums]), strict=True):
                    column[:length[0]] = moved
            current, before = ids[-1], tuple(int(s[-1]) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(ids), part, np.int32)), *(pa.array(s.view(np.int64)) for s in sums)],
                schema.names)

    # The row number parts equal rows, of which there may be very many.
    dealt = turns.withColumn("row", F.monotonically_increasing_id())
    keys = ["conv_id", *order, "row"]
    sorted_rows = dealt.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*turns.columns)
    rows = stored(sorted_rows.mapInArrow(sum_up, schema), "running-sums")
    last = F.max(F.struct("conv_id", "place", "first", "second", "size")).alias("last")
    before, current, known = {}, None, (0, 0, 0, 0)
    for part in rows.groupBy("part").agg(F.min("conv_id").alias("start"), last).orderBy("part").collect():
        own = [part.last.place, part.last.first & _WRAP, part.last.second & _WRAP, part.last.size]
        if part.start == current:
            before[part.part] = (current, known)
            if part.last.conv_id == current:
                own = [int(s[0]) for s in _after(known, [np.array([v], t) for v, t in zip(
                    own, (np.int64, np.uint64, np.uint64, np.int64), strict=True)])]
        current, known = part.last.conv_id, tuple(own)
    shared = turns.sparkSession.sparkContext.broadcast(before)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("conv_id").to_numpy(), batch.column("part").to_numpy()
            sums = [batch.column(c).to_numpy().view(t).copy() for c, t in zip(
                SUMS, (np.int64, np.uint64, np.uint64, np.int64), strict=True)]
            for part in np.unique(parts):
                if int(part) in shared.value:
                    conv_id, known = shared.value[int(part)]
                    own = np.flatnonzero((parts == part) & (ids == conv_id))
                    for column, moved in zip(sums, _after(known, [s[own] for s in sums]), strict=True):
                        column[own] = moved
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-len(SUMS)], *(pa.array(s.view(np.int64)) for s in sums)], batch.schema.names)

    return rows.mapInArrow(carry, schema).drop("part")


def _turns(conversations: DataFrame, *more: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    return rows.select("conv_id", "turn", *more, F.xxhash64("role", "text").alias("one"),
                       F.xxhash64(F.lit(1), "text", "role").alias("two"), F.octet_length("text").cast("long").alias("bytes"))


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of all turns, in the order of ``turn``, then role and text.

    Nulls come first; null roles and texts are empty; rows without a
    ``conv_id`` are left out; repeated rows are repeated turns.
    """
    return running_sums(_turns(conversations, "role", "text"), ["turn", "role", "text"]).select(
        "conv_id", "place", "role", "text")


def prefix_members(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the keys of its prefix, and the bytes of its last text and of all."""
    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            above = [pa.array((batch.column(key).to_numpy().view(np.uint64) - batch.column(turn).to_numpy().view(np.uint64)
                               * _powers(factor, place)).view(np.int64))
                     for key, turn, factor in zip(("first", "second"), ("one", "two"), FACTORS, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("conv_id", "place", "first", "second")] + above + [batch.column("bytes"), batch.column("size")],
                ["conv_id", "depth", "first", "second", "above_first", "above_second", "bytes", "size"])

    schema = ("conv_id long, depth long, first long, second long, above_first long, above_second long, "
              "bytes long, size long")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = conv_ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return running_sums(_turns(conversations), ["turn", "one"]).mapInArrow(before, schema).unionByName(roots.select(
        "conv_id", *[zero.alias(c) for c in ("depth", "first", "second")], none.alias("above_first"),
        none.alias("above_second"), zero.alias("bytes"), zero.alias("size")))


def centroid_totals(parent: list[int], totals: np.ndarray) -> None:
    """Replaces the values in ``totals`` by sums over the subtrees of a forest.

    Parents come before their children, and ``parent`` is -1 for tops.  Each tree
    is divided at its centroid, whose removal leaves parts of half the size
    at most, and so is each part.  A centroid's total is then added on the way up to the top of its part.
    """
    size, part = [0] * len(parent), [0] * len(parent)

    def divide(nodes: list[int]) -> None:
        top = nodes[0]
        if len(nodes) == 1:
            return
        for v in nodes:
            size[v] = 1
        for v in reversed(nodes[1:]):
            size[parent[v]] += size[v]
        centroid = min((v for v in nodes if 2 * size[v] >= len(nodes)), key=size.__getitem__)
        parts: dict[int, list[int]] = {}
        for v in nodes:
            if v != centroid:
                part[v] = v if v == top or parent[v] == centroid else part[parent[v]]
                parts.setdefault(part[v], []).append(v)
        for own in parts.values():
            divide(own)
        for first in parts:
            if first != top:
                totals[centroid] += totals[first]
        v = centroid
        while v != top:
            v = parent[v]
            totals[v] += totals[centroid]

    trees: dict[int, list[int]] = {}
    for v, above in enumerate(parent):
        part[v] = v if above < 0 else part[above]
        trees.setdefault(part[v], []).append(v)
    for nodes in trees.values():
        divide(nodes)


def _level(members: Column, piece: int) -> Column:
    """How many of the bounds ``piece``, its square, its cube, ... a number of members passes."""
    bounds, bound = [], piece
    while bound < 1 << 62:
        bounds.append(bound)
        bound *= piece
    return sum((members > b).cast("int") for b in bounds)


CHAIN = "conv_id long, n_convs long, above_id long, above_n long, top_id long, top_n long, leaves long, saved long"


def _sum_pieces(chains: DataFrame) -> DataFrame:
    """Chains with ``leaves`` and ``saved`` summed over their subtrees within their piece (``top_id``, ``top_n``)."""

    def total(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).sort_by([("n_convs", "descending")]).combine_chunks()
        own, above, top = (list(zip(*(table[c].to_pylist() for c in names), strict=True))
                           for names in (("conv_id", "n_convs"), ("above_id", "above_n"), ("top_id", "top_n")))
        number = {chain: i for i, chain in enumerate(own)}
        totals = np.stack([table["leaves"].to_numpy(), table["saved"].to_numpy()], axis=1)
        centroid_totals([-1 if chain == first else number[up] for chain, up, first in zip(own, above, top, strict=True)], totals)
        return pa.RecordBatch.from_arrays([*(table[c].combine_chunks() for c in table.column_names[:-2]),
                                           pa.array(totals[:, 0]), pa.array(totals[:, 1])], table.column_names)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            top = np.stack([batch.column("top_id").to_numpy(), batch.column("top_n").to_numpy()], axis=1)
            # Where the last piece of the batch starts, which may go on in the next one.
            other = np.flatnonzero((top != top[-1]).any(axis=1))
            cut = int(other[-1]) + 1 if len(other) else 0
            if waiting and (cut or (waiting[-1].column("top_id")[-1].as_py(), waiting[-1].column("top_n")[-1].as_py()) != tuple(top[0])):
                yield total([*waiting, batch.slice(0, cut)])
                waiting = []
            elif cut:
                yield total([batch.slice(0, cut)])
            waiting.append(batch.slice(cut))
        if waiting:
            yield total(waiting)

    return (chains.repartition("top_id", "top_n").sortWithinPartitions("top_id", "top_n")
            .mapInArrow(pieces, CHAIN))


def _subtree_totals(chains: DataFrame, piece: int) -> DataFrame:
    """``leaves`` and ``saved`` of each chain (``conv_id``, ``n_convs``), summed over its subtree.

    Pieces with fewer members come first, and their totals are added to the
    chains they hang on before the next larger ones are summed up.
    """
    names = [field.split()[0] for field in CHAIN.split(", ")]
    results = None
    for (level,) in chains.select("level").distinct().orderBy("level").collect():
        rows = chains.where(F.col("level") == level).select(*names)
        if results is not None:
            hanging = (results.where("conv_id = top_id and n_convs = top_n").where(_level(F.col("above_n"), piece) == level)
                       .groupBy(F.col("above_id").alias("conv_id"), F.col("above_n").alias("n_convs"))
                       .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
            rows = rows.join(hanging, ["conv_id", "n_convs"], "left").select(
                *names[:-2], (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
        summed = stored(_sum_pieces(rows), "trie-pieces")
        results = summed if results is None else results.unionByName(summed)
    return results.select("conv_id", "n_convs", "leaves", "saved")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("node_id", "depth", "ids")), strict=True)

        found = []
        for (node, depth), strings in groupby(rows(), key=lambda row: row[:2]):
            state = hashlib.sha256(next(strings)[2].encode())
            for _, _, ids in strings:
                state.update(f",{ids}".encode())
            found.append((node, depth, state.hexdigest()))
            if len(found) == 10_000:
                yield _digest_batch(found)
                found = []
        if found:
            yield _digest_batch(found)

    # Ids are distinct, so a string holds at most IDS_AT_ONCE of them.
    block = F.floor(F.col("conv_id") / IDS_AT_ONCE)
    strings = ends.groupBy("node_id", "depth", block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (strings.repartition("node_id", "depth").sortWithinPartitions("node_id", "depth", "block")
            .select("node_id", "depth", "ids").mapInArrow(digest, "node_id long, depth long, ends_sha256 string"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["node_id", "depth", "ends_sha256"])


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """One row for each distinct prefix of the ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, the smallest conversation that starts with the
    prefix; ``depth``, its turns (0: the root); ``parent_conv_id`` (null for the root);
    ``n_convs``, how many conversations start with it; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the UTF-8
    bytes that need not be stored or computed again when the subtree's nodes are shared;
    ``ends_sha256``, a digest of the ids that end there, in order.

    ``conv_ids`` may name conversations without turns too.  Turns are compared
    by 128-bit hashes.  Turns without a number come first, those with equal
    numbers in an order that their contents decide; null roles and texts are empty;
    repeated rows are repeated turns; rows without a ``conv_id`` are ignored; without
    any conversation there is no row; other columns are not read.
    """
    members = stored(prefix_members(conversations, conversations if conv_ids is None else conv_ids), "trie-members")
    key = ["depth", "first", "second"]
    nodes = stored(members.groupBy(*key).agg(
        F.min("conv_id").alias("node_id"), F.count("*").alias("n_convs"),
        F.min(F.struct("above_first", "above_second", "bytes", "size")).alias("last")).select(*key, "node_id", "n_convs", "last.*"), "trie-nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("first").alias("above_first"), F.col("second").alias("above_second"),
                         F.col("node_id").alias("above_id"), F.col("n_convs").alias("above_n"))
    linked = stored(nodes.join(above, ["depth", "above_first", "above_second"], "left").select(
        "node_id", "depth", "n_convs", "bytes", "size", "above_id", "above_n"), "trie-links")
    children = (linked.where("depth > 0").groupBy(F.col("above_id").alias("node_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    linked = linked.join(children, ["node_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # Each conversation's last node, and the topmost chain on its way with so many members.
    levels = [r[0] for r in nodes.select(_level(F.col("n_convs"), piece)).distinct().orderBy(_level(F.col("n_convs"), piece)).collect()]
    ways = members.join(nodes.select(*key, "node_id", "n_convs"), key).groupBy("conv_id").agg(
        F.max(F.struct("depth", "node_id")).alias("end"),
        F.array(*[F.struct(F.lit(level).alias("level"), F.max(F.when(
            _level(F.col("n_convs"), piece) == level, F.struct("n_convs", "node_id"))).alias("top")) for level in levels]).alias("tops"))
    ways = stored(ways, "trie-ways") if levels else None
    if ways is None:
        return members.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, "
                                                        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    tops = ways.select("conv_id", F.inline("tops")).select(
        "conv_id", "level", F.col("top.node_id").alias("top_id"), F.col("top.n_convs").alias("top_n"))

    chains = linked.groupBy(F.col("node_id").alias("conv_id"), "n_convs").agg(
        F.min(F.struct("depth", "above_id", "above_n")).alias("up"), F.count_if(F.col("n_children") == 0).alias("leaves"),
        F.max("size").alias("end_size"), F.min(F.col("size") - F.col("bytes")).alias("start_size"))
    chains = stored(chains.withColumn("level", _level(F.col("n_convs"), piece)).join(tops, ["conv_id", "level"]).select(
        "conv_id", "n_convs", "up.above_id", "up.above_n", "top_id", "top_n", "leaves", "start_size", "level",
        ((F.col("n_convs") - 1) * (F.col("end_size") - F.col("start_size"))).alias("saved")), "trie-chains")
    totals = chains.select("conv_id", "n_convs", "start_size").join(_subtree_totals(chains, piece), ["conv_id", "n_convs"])

    digests = _end_digests(ways.select("conv_id", "end.node_id", "end.depth"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    # A chain's total holds the nodes above this one in the chain too.
    higher = (F.col("n_convs") - 1) * (F.col("size") - F.col("bytes") - F.col("start_size"))
    return (linked.join(totals.withColumnRenamed("conv_id", "node_id"), ["node_id", "n_convs"]).join(digests, ["node_id", "depth"], "left")
            .select(F.col("node_id").alias("conv_id"), "depth", F.col("above_id").alias("parent_conv_id"), "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), (F.col("saved") - higher).alias("saved_tokens"),
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
