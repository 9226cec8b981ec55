"""Finding benchmark questions and answers inside training documents.

Benchmark items are cut into windows of ten words; all windows go into one
Aho-Corasick automaton, which passes over each normalised document once.
Matches carry word numbers, from which the place in the original text follows.
"""

from __future__ import annotations

import bisect
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import byte_set, spans, utf8
from tillroll.sources.tables import table_path

WINDOW_WORDS = 10

# The benchmark text one automaton may hold. A larger benchmark is scanned for in several passes.
MAX_ITEM_BYTES = 32 << 20

# A-Z becomes a-z; ASCII digits, letters and all bytes of longer characters stay; the rest separates words.
WORD_BYTES = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in WORD_BYTES else 0x20 for b in range(256))

HITS_SCHEMA = """doc_id long, n_words long, hits array<struct<first_word: long, last_word: long>>,
    spans array<struct<start: long, end: long>>, item_ids array<string>"""


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def item_windows(items: list[tuple[str | None, str | None]]) -> dict[str, list[str]]:
    """Each window, as it looks in a normalised text, with the ids of the items it comes from."""
    windows: dict[str, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            window = b" ".join([b"", *words[i:i + WINDOW_WORDS], b""]).decode("latin-1")
            windows[window] |= {item_id} if item_id is not None else set()
    return {window: sorted(ids) for window, ids in windows.items()}


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str | None], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, ids in item_windows(list(items)).items():
        automaton.add_word(window, (len(window), window.count(" ") - 1, ids))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def find_windows(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """The number of words, the merged ranges of words that are hit, and the items found."""
    words = normal_words(text)
    ranges: list[tuple[int, int]] = []
    items: set[str] = set()
    if words and len(automaton):
        normal = b" ".join([b"", *words, b""]).decode("latin-1")
        starts: list[int] = []  # of each word's leading space, made at the first match
        for end, (length, n_words, ids) in automaton.iter(normal):
            if not starts:
                starts = [i for i, c in enumerate(normal) if c == " "]
            first = bisect.bisect_left(starts, end + 1 - length)
            ranges.append((first, first + n_words))
            items.update(ids)
    return len(words), merge_ranges(ranges), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def byte_places(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where ranges of words lie in the UTF-8 bytes of the original text."""
    start, end, _ = spans(*utf8(pa.array([text], pa.string())), ~byte_set(WORD_BYTES))
    return [(int(start[a]), int(end[b - 1])) for a, b in ranges]


def _item_groups(benchmark: DataFrame, max_bytes: int) -> Iterator[tuple[tuple[str | None, str | None], ...]]:
    """The benchmark's items in groups of at most ``max_bytes`` of text (one longer item: alone)."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    group, size = [], 0
    for item_id, text in rows.toLocalIterator():
        if group and size + len(text) > max_bytes:
            yield tuple(group)
            group, size = [], 0
        group.append((item_id, text))
        size += len(text)
    yield tuple(group)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, max_item_bytes: int = MAX_ITEM_BYTES) -> DataFrame:
    """Where benchmark items occur in documents: one row per row of ``documents``.

    ``hits`` are merged ranges of words (the last one excluded), ``spans`` the
    same ranges in bytes of the original text, ``item_ids`` the items found.
    Null and wordless texts have no words and no hits; null and wordless items
    are never found; an item without an id marks words but isn't listed.
    Repeated rows are kept. With a benchmark of more than ``max_item_bytes``
    the documents are read once for each part of it, and ``doc_id`` must then
    be unique, as the parts of a document's result are joined by it.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def scan(items) -> DataFrame:
        shared = context.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared.value)
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    text = text.as_py()
                    n_words, hits, ids = find_windows(text, automaton)
                    rows.append((doc_id, n_words, hits, byte_places(text, hits) if hits else [], sorted(ids)))
                yield _hit_batch(rows)

        return texts.mapInArrow(find, HITS_SCHEMA)

    parts = [scan(items) for items in _item_groups(benchmark, max_item_bytes)]
    return parts[0] if len(parts) == 1 else _join_parts(parts)


def _hit_batch(rows: list[tuple]) -> pa.RecordBatch:
    def pair(a: str, b: str) -> pa.DataType:
        return pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())]))

    doc_ids, n_words, hits, places, ids = zip(*rows, strict=True) if rows else ((),) * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(n_words, pa.int64()),
         pa.array([[{"first_word": a, "last_word": b} for a, b in x] for x in hits], pair("first_word", "last_word")),
         pa.array([[{"start": a, "end": b} for a, b in x] for x in places], pair("start", "end")),
         pa.array(ids, pa.list_(pa.string()))], ["doc_id", "n_words", "hits", "spans", "item_ids"])


def _join_parts(parts: list[DataFrame]) -> DataFrame:
    """Unites what several passes found in the same documents."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)

    def merged(column: str, start: str, end: str):
        """Sorted ranges, joined where they touch, within SQL's higher-order functions."""
        return F.expr(f"""aggregate(array_sort({column}), cast(array() as array<struct<{start}: long, {end}: long>>),
            (done, x) -> if(size(done) > 0 and x.{start} <= element_at(done, -1).{end},
                concat(slice(done, 1, size(done) - 1), array(named_struct('{start}', element_at(done, -1).{start},
                    '{end}', greatest(x.{end}, element_at(done, -1).{end})))),
                concat(done, array(x))))""").alias(column)

    return (every.groupBy("doc_id")
            .agg(F.first("n_words").alias("n_words"),
                 *[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "spans", "item_ids")])
            .select("doc_id", "n_words", merged("hits", "first_word", "last_word"), merged("spans", "start", "end"),
                    F.array_sort(F.array_distinct("item_ids")).alias("item_ids")))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many words benchmark items cover, and a digest of the items found."""
    hits = benchmark_hits(documents, benchmark)
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x.last_word - x.first_word)
    return hits.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), "spans")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item occurs, with all their columns."""
    shared = [documents.sparkSession.sparkContext.broadcast(x) for x in _item_groups(benchmark, MAX_ITEM_BYTES)]
    text = next(i for i, c in enumerate(documents.columns) if c.lower() == "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for items in shared:
                automaton = _automaton(items.value)
                clean &= [not find_windows(t.as_py(), automaton)[1] for t in batch.column(text)]
            yield batch.filter(pa.array(clean))

    return documents.mapInArrow(keep, documents.schema)


def run_contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the stored ``documents``."""
    return contamination_report(spark.read.parquet(table_path(data_dir, "documents")),
                                spark.read.parquet(table_path(data_dir, "benchmark")))
