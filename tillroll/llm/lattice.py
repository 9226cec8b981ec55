"""Scoring texts with a subword lattice language model.

The pieces of an existing vocabulary divide a word in many ways.  The model
gives a word the sum of the probabilities of all of them, so no single
segmentation has to be right.  Piece weights start from the vocabulary's
scores and are then fitted to the training documents' word counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import WHITE_SPACE, byte_set, chunks, hash_spans, spans, take_ragged, utf8
from tillroll.llm.vocabularies import vocabulary_file
from tillroll.session import fresh_dir
from tillroll.sources.tables import table_path

FITTING_ROUNDS = 2

# So many of the most frequent words travel to every task; the counts of all others are joined.
FREQUENT_WORDS = 1 << 19

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a vocabulary file and their first weights.

    A space marks the beginning of a word.  Each single byte is a piece too,
    so that every word can be divided.  The scores of the vocabulary are
    negative ranks, which Zipf's law turns into frequencies.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or b" " in piece[1:]):
            weights[piece] = 1 / (10 - model.get_score(i))
    return list(weights), np.array(list(weights.values())) / sum(weights.values())


@dataclass
class PieceModel:
    pieces: list[bytes]
    log_weights: np.ndarray  # natural logarithms

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "log_weights": self.log_weights}

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        length = np.array([len(p) for p in self.pieces])
        end = np.cumsum(length)
        hashes = hash_spans(np.frombuffer(b"".join(self.pieces), np.uint8), end - length, end, fold_case=False)
        order = np.argsort(hashes)
        present = np.zeros(1 << 20, bool)
        present[(hashes & np.uint64(len(present) - 1)).astype(np.int64)] = True
        return hashes[order], order, present, int(length.max())

    def edges(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that occur in the words: where each begins and ends, and which it is."""
        hashes, order, present, longest = self._index
        place = take_ragged(np.arange(len(data)), start, end - start)
        left = np.repeat(end, end - start) - place
        found = []
        for length in range(1, min(longest, int(left.max(initial=0))) + 1):
            fits = left >= length
            place, left = place[fits], left[fits]
            own = hash_spans(data, place, place + length, fold_case=False)
            maybe = np.flatnonzero(present[(own & np.uint64(len(present) - 1)).astype(np.int64)])
            at = np.minimum(np.searchsorted(hashes, own[maybe]), len(hashes) - 1)
            same = hashes[at] == own[maybe]
            begin = place[maybe[same]]
            found.append((begin, begin + length, order[at[same]]))
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 3

    def word_log_likelihoods(self, words: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The log-probability of each word, over all its divisions into pieces.

        With ``counts`` of the words, also the expected number of times each
        piece is used in them (else zeros).
        """
        length = np.array([len(w) + 1 for w in words], np.int64)
        # A space opens each word; one more position behind it holds the word's total.
        data = np.frombuffer(b"".join(b" " + w + b"\0" for w in words), np.uint8)
        start = np.cumsum(length + 1) - length - 1
        begin, end, piece = self.edges(data, start, start + length)
        weight = self.log_weights[piece]
        word_start = np.repeat(start, length + 1)
        total = _sum_paths(begin, end, weight, start, end - word_start[begin], len(data))
        likelihood = total[start + length]
        used = np.zeros(len(self.pieces))
        if counts is not None:
            word_end = np.repeat(start + length, length + 1)
            rest = _sum_paths(end, begin, weight, start + length, word_end[begin] - begin, len(data))
            share = np.exp(total[begin] + weight + rest[end] - total[word_end[begin]])
            used = np.bincount(piece, share * np.repeat(counts, length + 1)[begin], len(self.pieces))
        return likelihood, used


def _sum_paths(source: np.ndarray, target: np.ndarray, weight: np.ndarray, origins: np.ndarray, depth: np.ndarray,
               size: int) -> np.ndarray:
    """Log-space recursion: for each position, the sum over all paths that lead there from an origin.

    ``depth`` is the distance of each edge's target from its origin; edges of
    one depth, in all words at once, are summed in one step.
    """
    order = np.lexsort((target, depth))
    source, target, weight = source[order], target[order], weight[order]
    total = np.full(size, -np.inf)
    total[origins] = 0
    steps = np.concatenate([[0], np.cumsum(np.bincount(depth))])
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
        if a < b:
            ends = target[a:b]
            first = np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1]]))
            total[ends[first]] = np.logaddexp.reduceat(total[source[a:b]] + weight[a:b], first)
    return total


@dataclass
class CorpusModel:
    """What was learned: piece weights, totals, and the table of word counts."""

    pieces: PieceModel
    words: DataFrame  # hash, word, n
    train_tokens: int
    distinct_tokens: int
    documents: int
    log_end: float


def find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts; start, end, text number and hash of each word in them."""
    data, offsets = utf8(texts)
    data = LOWER_CASE[data]
    start, end, text = spans(data, offsets, byte_set(WHITE_SPACE))
    return data, start, end, text, hash_spans(data, start, end, fold_case=False).view(np.int64)


def _words_at(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    raw = data.tobytes()
    return [raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]


def count_words(documents: DataFrame) -> DataFrame:
    """``hash``, ``word`` and ``n`` for all words of all texts, A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, start, end, _, hashes = find_words(batch.column("text"))
            hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(_words_at(data, start[first], end[first]), pa.binary()), pa.array(n)],
                ["hash", "word", "n"])

    return (documents.select(F.col("text").cast("string")).mapInArrow(count, "hash long, word binary, n long")
            .groupBy("hash", "word").agg(F.sum("n").alias("n")))


def fit(documents: DataFrame, vocabulary_path: str, rounds: int = FITTING_ROUNDS) -> CorpusModel:
    """Learns from all ``documents`` (``text``).

    Word counts are written to a new folder below the session's shared one.
    Each round sends one number per piece and task to the driver.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "word-counts")
    count_words(documents).write.parquet(folder)
    words = spark.read.schema("hash long, word binary, n long").parquet(folder)
    n_documents = documents.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pieces, weights = read_pieces(vocabulary_path)
    model, used = PieceModel(pieces, np.log(weights)), np.ones(len(pieces))
    for _ in range(rounds):
        used = _expected_use(words, model) + 0.01
        model = PieceModel(pieces, np.log(used / used.sum()))
    # After each piece the text may end: one more outcome besides the pieces.
    log_end = math.log((n_documents + 1) / (n_documents + 1 + used.sum()))
    model.log_weights = model.log_weights + math.log1p(-math.exp(log_end))
    return CorpusModel(model, words, n_words + n_documents, distinct + (n_documents > 0), n_documents, log_end)


def _expected_use(words: DataFrame, model: PieceModel) -> np.ndarray:
    shared = words.sparkSession.sparkContext.broadcast(model)

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.pieces))
        for batch in batches:
            counts = batch.column("n").to_numpy()
            total += shared.value.word_log_likelihoods(batch.column("word").to_pylist(), counts)[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "used"])

    rows = (words.select("word", "n").mapInArrow(use, "piece long, used double")
            .groupBy("piece").agg(F.sum("used").alias("used")).toArrow())
    total = np.zeros(len(model.pieces))
    total[rows["piece"].to_numpy()] = rows["used"].to_numpy()
    return total


def _frequent(words: DataFrame, most: int) -> tuple[DataFrame, int]:
    """Up to ``most`` of the most frequent words, and the count from which on a word is among them."""
    size = F.floor(F.log2("n") * 8).cast("int")
    sizes = words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, 1 << 30
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    return words.where(size >= least), least


def score(documents: DataFrame, model: CorpusModel, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``) with its log10 probabilities.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    in the training documents), ``train_tokens``, ``base_score`` (smoothed word
    frequencies) and ``score`` (the lattice model).  A null or empty text is an
    end alone; repeated rows and null ids are scored like any other; an empty
    table gives no rows; other columns are not read.
    """
    spark = documents.sparkSession
    frequent, least = _frequent(model.words, frequent_words)
    head = frequent.select("hash", "n").toArrow()
    order = np.argsort(head["hash"].to_numpy())
    shared = spark.sparkContext.broadcast((head["hash"].to_numpy()[order], np.log10(head["n"].to_numpy()[order] + 1.0), model.pieces))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_counts, pieces = shared.value
        known_likelihood = np.full(len(known), np.nan)  # filled as words are met
        for batch in chunks(batches):
            n = batch.num_rows
            data, start, end, text, hashes = find_words(batch.column("text"))
            hashes, first, word = np.unique(hashes, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            is_known = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            likelihood = np.full(len(hashes), np.nan)
            likelihood[is_known] = known_likelihood[at[is_known]]
            new = np.flatnonzero(np.isnan(likelihood))
            for part in np.array_split(new, len(new) // 20_000 + 1):
                likelihood[part] = pieces.word_log_likelihoods(_words_at(data, start[first[part]], end[first[part]]))[0]
            known_likelihood[at[is_known]] = likelihood[is_known]

            log_count = np.where(is_known, log_counts[at] if len(known) else 0, 0)
            rare = np.flatnonzero(~is_known[word])
            pair, times = np.unique(np.stack([text[rare], word[rare]]), axis=1, return_counts=True)
            per_text = np.searchsorted(pair[0], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(text, minlength=n)),
                 pa.array(np.bincount(text, is_known[word], n).astype(np.int64)),
                 pa.array(np.bincount(text, log_count[word], n)), pa.array(np.bincount(text, likelihood[word], n)),
                 pa.ListArray.from_arrays(pa.array(per_text), pa.array(hashes[pair[1]])),
                 pa.ListArray.from_arrays(pa.array(per_text), pa.array(times))],
                ["doc_id", "n_words", "n_known", "log_counts", "likelihood", "rare", "times"])

    columns = "doc_id long, n_words long, n_known long, log_counts double, likelihood double, rare array<long>, times array<long>"
    folder = fresh_dir(spark, "text-scores")
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, columns)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    texts = spark.read.schema(f"{columns}, row long").parquet(folder)

    others = model.words.where(F.floor(F.log2("n") * 8) < least).select("hash", "n")
    rare = texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("hash"), "x.times")
    found = (rare.join(others, "hash").groupBy("row")
             .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log_counts")))

    def with_rest(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    tokens = F.col("n_words") + 1
    size = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return texts.join(found, "row", "left").select(
        "doc_id", tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(model.documents > 0)).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (with_rest("log_counts") + math.log10(model.documents + 1) - tokens * size).alias("base_score"),
        ((F.col("likelihood") + model.log_end) / math.log(10)).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """A seventh of all documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def run_text_scores(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Scores of the stored ``documents``, learned from those that aren't held out."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit(documents.where(~is_held_out(F.col("doc_id"))), vocabulary_path or vocabulary_file("piece_bpe_32k.model"))
    scores = score(documents, model)
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         *[c for c in scores.columns if c != "doc_id"])
