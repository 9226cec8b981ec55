"""Packing tokenised documents into sequences of bounded length.

Documents keep their order.  Each run of them is one stream of tokens, and
dynamic programming picks where to cut it: at ends of documents, ends of
sentences or, at a higher price, in between.  The price of a sequence is its
padding plus the penalty of the cut behind it.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.text import WHITE_SPACE, byte_set, chunks, hash_spans, spans, take_ragged, utf8
from tillroll.llm.vocabularies import vocabulary_file
from tillroll.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_ID = 1

# What a cut costs, in tokens of padding.
SENTENCE_PENALTY = 8
WORD_PENALTY = 64

SENTENCE_ENDS = b".!?"

# Between a letter or digit and one of these marks, a word can be cut without changing its tokens.
MARKS = b".,;:!?"
LETTERS = bytes([*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

KNOWN_WORDS = 2 << 20
ENCODED_AT_ONCE = 4096
RUN_BYTES = 2 << 20


class WordEncoder:
    """Encodes words, and remembers them by their hashes in a few flat arrays.

    After ``KNOWN_WORDS`` different words it forgets all and starts again.
    """

    def __init__(self, vocabulary: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        """Leaves the end id alone, at the start of ``ids``."""
        self.hashes = np.zeros(0, np.uint64)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.array([self.end_id], np.uint32)

    def fold_case(self, data: np.ndarray) -> np.ndarray:
        """Lower-cases A-Z, as the vocabulary does anyway, unless that could complete a special string."""
        folded = LOWER_CASE[data]
        text = folded.tobytes()
        return data if any(s in text for s in self.special) else folded

    def encode(self, hashes: np.ndarray, words: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the ids of each word start, and how many they are.

        ``hashes`` are ascending; ``words`` gives the words at some of their positions.
        """
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[place] != hashes)
        encoded = [e.ids for i in range(0, len(new), ENCODED_AT_ONCE)
                   for e in self.tokenizer.encode_batch_fast(words(new[i:i + ENCODED_AT_ONCE]), add_special_tokens=False)]
        length = np.fromiter(map(len, encoded), np.int32, len(encoded))
        start = len(self.ids) + np.cumsum(length, dtype=np.int64) - length
        self.ids = np.concatenate([self.ids, np.fromiter(chain(*encoded), np.uint32)])
        self.hashes = np.insert(self.hashes, place[new], hashes[new])
        self.start = np.insert(self.start, place[new], start)
        self.length = np.insert(self.length, place[new], length)
        place = np.searchsorted(self.hashes, hashes)
        return self.start[place], self.length[place]


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _encoder(vocabulary: str, end_id: int) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    if (vocabulary, end_id) not in _encoders:
        _encoders.clear()
        _encoders[vocabulary, end_id] = WordEncoder(vocabulary, end_id)
    return _encoders[vocabulary, end_id]


def encode_texts(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in one array, each text closed by the end id; where texts end; where sentences end.

    The vocabulary must ignore case and drop white space, so that words can be
    encoded apart: each different word of the batch is encoded once.
    """
    data, offsets = utf8(texts)
    data = encoder.fold_case(data)
    marks = np.flatnonzero(byte_set(LETTERS)[data[:-1]] & byte_set(MARKS)[data[1:]]) + 1
    start, end, text = spans(data, offsets, byte_set(WHITE_SPACE), marks)
    hashes, first, word = np.unique(hash_spans(data, start, end, fold_case=False), return_index=True, return_inverse=True)
    first_start, first_end, raw = start[first], end[first], data.tobytes()
    id_start, id_length = encoder.encode(hashes, lambda new: [
        raw[a:b].decode() for a, b in zip(first_start[new].tolist(), first_end[new].tolist(), strict=True)])

    close = np.searchsorted(text, np.arange(len(texts)), side="right")  # words before each text's end
    length = np.insert(id_length[word], close, 1)
    tokens = take_ragged(encoder.ids, np.insert(id_start[word], close, 0), length)
    ends = np.cumsum(length, dtype=np.int64)
    sentence = np.insert(byte_set(SENTENCE_ENDS)[data[end - 1]], close, False)
    return tokens, ends[close + np.arange(len(texts))], ends[sentence]


def possible_cuts(text_ends: np.ndarray, sentence_ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Token positions at which the stream may be cut, ascending from 0, and the penalty of each."""
    cuts = np.unique(np.concatenate([[0], text_ends, sentence_ends]))
    step = max(1, size // 8)
    gaps = (np.diff(cuts) - 1) // step  # long stretches without an end get cuts in between
    between = np.repeat(cuts[:-1], gaps) + step * (take_ragged(np.arange(gaps.max(initial=0)), np.zeros_like(gaps), gaps) + 1)
    every = np.union1d(cuts, between)
    penalty = np.full(len(every), WORD_PENALTY)
    penalty[np.searchsorted(every, sentence_ends)] = SENTENCE_PENALTY
    penalty[np.searchsorted(every, text_ends)] = 0
    return every, penalty


def best_cuts(cuts: np.ndarray, penalty: np.ndarray, size: int) -> np.ndarray:
    """The ends of sequences of at most ``size`` tokens with the least padding plus penalties.

    With ``cost[j]`` for the stream up to cut j, the best start i of the last
    sequence minimises ``cost[i] + cuts[i]`` among those within ``size``.  The
    queue holds the starts that may still become best, in ascending order of
    that sum, so each cut enters and leaves it once.
    """
    place, price = cuts.tolist(), penalty.tolist()
    previous = [0] * len(place)
    queue = deque([(0, 0, 0)])  # cost[i] + cuts[i], cuts[i], i
    for j in range(1, len(place)):
        at = place[j]
        while queue[0][1] < at - size:
            queue.popleft()
        total, _, previous[j] = queue[0]
        total += size + price[j]  # cost[j] + cuts[j]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, at, j))
    chosen, j = [], len(place) - 1
    while j > 0:
        chosen.append(place[j])
        j = previous[j]
    return np.array(chosen[::-1], np.int64)


def pack_documents(documents: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Packs ``documents`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    One row per piece of a document: ``start`` (tokens of the document before
    it), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` in that sequence.  Every
    token is in exactly one piece.  A null or empty text is its end id alone;
    repeated rows and null ids are packed like any other; an empty table gives
    no rows; other columns are not read.

    ``vocabulary_path`` names a file of the ``tokenizers`` library that drops
    white space; its content travels with the job.  Documents follow each
    other as they lie in a partition, about 2 MB of text at a time, and only
    the last sequence of such a run may be far from full.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value, end_id)
        sequences = TaskContext.get().partitionId() << 33
        for batch in chunks(batches, size=RUN_BYTES):
            tokens, text_ends, sentence_ends = encode_texts(batch.column("text"), encoder)
            ends = best_cuts(*possible_cuts(text_ends, sentence_ends, size), size)
            stop = np.union1d(text_ends, ends)
            start = np.concatenate([[0], stop[:-1]])
            text, sequence = np.searchsorted(text_ends, start, side="right"), np.searchsorted(ends, start, side="right")
            text_start, sequence_start = np.concatenate([[0], text_ends]), np.concatenate([[0], ends])
            places = pa.py_buffer((4 * np.append(start, stop[-1])).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(stop), [None, places, pa.py_buffer(tokens.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(start - text_start[text]), pa.array(stop - start),
                 ids, pa.array(np.diff(text_start)[text]), pa.array(sequences + sequence),
                 pa.array(start - sequence_start[sequence])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += len(ends)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def packing_report(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def run_packing_report(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The stored ``documents`` packed into sequences of 2048 ``word_bpe_49k`` tokens."""
    return packing_report(pack_documents(spark.read.parquet(table_path(data_dir, "documents")),
                                         vocabulary_path or vocabulary_file("word_bpe_49k.json")))
