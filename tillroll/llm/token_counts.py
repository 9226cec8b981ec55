"""Counting the tokens of documents under a byte-level BPE vocabulary.

Only the number of tokens is wanted, so no identifier is looked up: a word of
n bytes starts as n symbols, and each merge removes one.  Adjacent pairs wait
in a heap by merge rank, and a linked list keeps the neighbours of what has
been merged.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vocabularies import vocabulary_file
from tillroll.sources.tables import table_path

# How byte-level BPE vocabularies split a text before merging.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

CACHED_WORDS = 1 << 20
CACHED_LENGTH = 64

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class TokenCounter(dict):
    """Counts tokens; as a dictionary it remembers the counts of short words."""

    def __init__(self, vocabulary: str):
        super().__init__()
        content = json.loads(vocabulary)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.symbols = byte_symbols()
        special = [regex.escape(t["content"]) for t in content["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def merged_length(self, word: str) -> int:
        """The number of symbols left once no adjacent pair of ``word`` can merge."""
        ranks = self.ranks
        parts: list[str | None] = [self.symbols[b] for b in word.encode()]
        n = left = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or parts[i] is None or ranks.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been merged meanwhile
            parts[i] += parts[j]
            parts[j] = None
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            h = before[i]
            if h >= 0 and (rank := ranks.get((parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return left

    def __missing__(self, word: str) -> int:
        count = self.merged_length(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of ``text``; each special string of the vocabulary in it is one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORD_PATTERN.findall(part))) for part in parts)


_counters: dict[str, TokenCounter] = {}


def _counter(vocabulary: str) -> TokenCounter:
    """The counter of this worker process, kept from task to task."""
    if vocabulary not in _counters:
        _counters.clear()
        _counters[vocabulary] = TokenCounter(vocabulary)
    return _counters[vocabulary]


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``) with its sizes.

    Columns: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more tokens than ``limit``).  A null text counts as empty, with no bytes
    and no tokens; repeated rows and null ids are counted like any other; an
    empty table gives no rows.  Other columns are not read.

    ``vocabulary_path`` names a byte-level BPE file of the ``tokenizers``
    library that the driver can read; its content travels with the job.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            texts = batch.column("text")
            tokens = pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, SCHEMA)


def run_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of the stored ``documents`` under the ``byte_bpe_50k`` vocabulary."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")),
                        vocabulary_path or vocabulary_file("byte_bpe_50k.json"))
