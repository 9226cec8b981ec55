"""Finding near-duplicate vectors by sorted projection passes.

Each pass sorts the vectors by their label and a string of random hash bits,
so that similar vectors tend to lie side by side, and compares every vector
with a bounded number of neighbours.  The more vectors a label has, the more
lie between two similar ones, so larger labels get more passes.  Links found
in any pass join vectors into components.  Inside a component all links are
then counted, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components, stored
from tillroll.sources.tables import table_path

MIN_COSINE = 0.93
LEAST_PASSES = 10
MISSED = 0.01  # of the pairs that are only just similar, whatever the number of vectors
HASH_BITS = 48
NEIGHBOURS = 24
BLOCK = 2048


def _usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, from an array column whose rows are equally long."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _runs(key: np.ndarray) -> Iterator[slice]:
    """Stretches of equal rows in a sorted array."""
    edges = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
    for a, b in zip([0, *edges], [*edges, len(key)], strict=True):
        if a < b:
            yield slice(int(a), int(b))


def passes_for(rows: int, min_cosine: float = MIN_COSINE, neighbours: int = NEIGHBOURS) -> int:
    """How many passes find all but ``MISSED`` of the isolated pairs of ``min_cosine`` among ``rows`` vectors.

    Two vectors are compared in a pass if they agree on as many leading hash
    bits as it takes to leave ``neighbours`` rows together.
    """
    if rows <= neighbours:
        return LEAST_PASSES
    same_bit = 1 - math.acos(min_cosine) / math.pi
    found = same_bit ** math.log2(rows / neighbours)
    return max(LEAST_PASSES, math.ceil(math.log(MISSED) / math.log(1 - found)))


def _hash_keys(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """A row for each vector and pass, with the hash bits of that pass as one number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(HASH_BITS, dtype=np.int64)
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                own = batch.filter(pa.array(dims == size))
                rows = _matrix(own.column("embedding"))
                for number in range(passes):
                    planes = np.random.default_rng((seed, number, int(size))).normal(size=(int(size), HASH_BITS))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number)), pa.array((rows @ planes > 0) @ powers), *own.columns],
                        ["pass", "key", *own.schema.names])

    return vectors.mapInArrow(hashed, "pass long, key long, id long, label string, dims int, embedding array<float>, copies long")


def _in_overlapping_blocks(rows: DataFrame, neighbours: int) -> DataFrame:
    """Sorted rows in blocks of bounded size, each with the first ``neighbours`` rows of the next one."""
    order = ["pass", "label", "dims", "key", "id"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "sorted-vectors")
    part = F.shiftright("row", 33)
    sizes, before = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}, []
    for number in sorted(sizes):
        before.append((number, sum(sizes[n] for n in sizes if n < number)))
    offsets = rows.sparkSession.createDataFrame(before, "part long, before long")
    placed = rows.join(F.broadcast(offsets), part == F.col("part")).withColumn(
        "place", F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)).drop("row", "part", "before")
    block = F.floor(F.col("place") / BLOCK)
    own = placed.withColumn("block", block)
    return own.unionByName(own.where((F.col("place") % BLOCK < neighbours) & (block > 0)).withColumn("block", F.col("block") - 1))


def link_neighbours(vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int | None = None,
                    neighbours: int = NEIGHBOURS, seed: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join what the passes find similar, at most one per vector, pass and block.

    Without ``passes``, the largest group of comparable vectors decides how many there are.
    """
    if passes is None:
        largest = vectors.groupBy("label", "dims").count().agg(F.max("count")).first()[0]
        passes = passes_for(largest or 0, min_cosine, neighbours)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("place")
        ids, found = table["id"].to_numpy(), []
        labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        for run in _runs(np.stack([table["pass"].to_numpy(), labels, table["dims"].to_numpy()], axis=1)):
            rows, own = _matrix(table["embedding"].combine_chunks()[run.start:run.stop]), ids[run]
            near = [(np.flatnonzero(np.einsum("ij,ij->i", rows[:-d], rows[d:]) >= min_cosine), d)
                    for d in range(1, min(neighbours, len(rows) - 1) + 1)]
            left = np.concatenate([at for at, _ in near]) if near else np.zeros(0, int)
            right = np.concatenate([at + d for at, d in near]) if near else left
            root, changed = own.copy(), len(left) > 0
            while changed:  # the smallest id spreads over all that is linked in this run
                old = root.copy()
                np.minimum.at(root, left, old[right])
                np.minimum.at(root, right, old[left])
                changed = (root != old).any()
            found.append(np.stack([own, root])[:, root != own])
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})

    blocks = _in_overlapping_blocks(_hash_keys(vectors, passes, seed), neighbours)
    return blocks.groupBy("block").applyInArrow(compare, "a long, b long")


def count_links(vectors: DataFrame, components: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id`` and ``n_links``: how many vectors of the same component are similar to each.

    A component is divided into parts of about ``BLOCK`` vectors, and each
    task compares two parts, so no task holds more of a large component.
    """
    members = vectors.join(components, "id").drop("label", "dims")
    parts = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = members.select("*", every.alias("other")).withColumn("side", F.lit(0)).withColumn("i", F.col("part")).withColumn("j", F.col("other"))
    right = members.select("*", every.alias("other")).withColumn("side", F.lit(1)).withColumn("i", F.col("other")).withColumn("j", F.col("part"))

    def count(table: pa.Table) -> pa.Table:
        sides = [table.filter(pa.array(table["side"].to_numpy() == s)).combine_chunks() for s in (0, 1)]
        if not all(s.num_rows for s in sides):
            return pa.table({"id": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
        a, b = (_matrix(s["embedding"].combine_chunks()) for s in sides)
        similar = a @ b.T >= min_cosine
        similar &= sides[0]["id"].to_numpy()[:, None] != sides[1]["id"].to_numpy()
        return pa.table({"id": sides[0]["id"].to_numpy(), "n": similar @ sides[1]["copies"].to_numpy()})

    return (left.unionByName(right).select("component", "i", "j", "side", "id", "copies", "embedding")
            .groupBy("component", "i", "j").applyInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n_links")))


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Columns: ``vec_id``, ``n_links`` (other vectors of the same label linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable by links)
    and ``kept`` (whether that is the vector itself).  Equal vectors are
    compared once.  Vectors that are null, zero or hold null or non-finite
    components, and those without a label or id, link with nothing.  Rows that
    repeat a ``vec_id`` count as vectors of their own.  An empty table gives
    no rows; other columns are not read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"),
                             F.col("label").cast("string").alias("label"))
    usable = F.coalesce(_usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    good = rows.where(usable).withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0).cast("float")))
    classes = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .select("id", "label", F.size("embedding").alias("dims"), "embedding", "copies"), "vector-classes")
    components = stored(connected_components(link_neighbours(classes, min_cosine)), "vector-components")
    counted = count_links(classes, components, min_cosine)
    found = (classes.join(components, "id", "left").join(counted, "id", "left")
             .select("label", "embedding", F.coalesce("component", "id").alias("component_id"),
                     (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    columns = ["vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")]
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return good.join(found, ["label", "embedding"]).select(*columns).unionByName(
        alone.select(*columns[:3], F.lit(True).alias("kept")))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among the stored ``embeddings``."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")))
