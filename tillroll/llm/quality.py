"""Scoring document quality with a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it.  Learned filters
slide over the bytes of a chunk, each filter keeps its strongest response
there, and the mean of these over all chunks gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import chunks, utf8
from tillroll.sources.tables import table_path

CHUNK = 512
OVERLAP = 32
WIDTH = 8  # bytes under a filter
STEP = 4  # bytes between two places of a filter
EMBEDDING = 4
FILTERS = 24

PLACES = np.arange(0, CHUNK - WIDTH + 1, STEP)[:, None] + np.arange(WIDTH)

# Training reads at most so many labelled documents, and so many chunks of each.
MAX_LABELLED = 4000
SAMPLED_CHUNKS = 8
TRAINING_STEPS = 500
BATCH = 64

KEEP_SCORE = 0.7


@dataclass
class QualityModel:
    embedding: np.ndarray  # byte x value
    filters: np.ndarray  # WIDTH * EMBEDDING x filter
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityModel:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(normal(256, EMBEDDING, scale=1), normal(WIDTH * EMBEDDING, FILTERS, scale=0.2),
                   np.zeros(FILTERS, np.float32), normal(FILTERS, scale=0.2), np.zeros(1, np.float32))

    def responses(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For chunks (n x CHUNK bytes): the bytes under each filter place, embedded; all responses."""
        under = self.embedding[pieces[:, PLACES]].reshape(len(pieces), len(PLACES), -1)
        return under, under @ self.filters

    def pooled(self, pieces: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each chunk, never below 0."""
        return np.maximum(self.responses(pieces)[1].max(axis=1) + self.bias, 0)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features.astype(np.float64) @ self.weights + self.intercept)))


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks covering every text, and the text of each; a text has one at least.

    What a chunk lacks at the end of its text is filled with zero bytes.
    """
    length = np.diff(offsets)
    count = np.maximum(1, -(-(length - OVERLAP) // (CHUNK - OVERLAP)))
    text = np.repeat(np.arange(len(length)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = number * (CHUNK - OVERLAP)
    place = start[:, None] + np.arange(CHUNK)
    padded = np.append(data, np.uint8(0))
    return padded[np.where(place < length[text][:, None], offsets[text][:, None] + place, len(data))], text


def score_texts(texts: pa.Array, model: QualityModel, block: int = 256) -> np.ndarray:
    pieces, text = cut_chunks(*utf8(texts))
    pooled = np.concatenate([model.pooled(pieces[i:i + block]) for i in range(0, len(pieces), block)])
    sums = np.add.reduceat(pooled, np.searchsorted(text, np.arange(len(texts))), axis=0)
    return model.probability(sums / np.bincount(text)[:, None])


def train(pieces: np.ndarray, document: np.ndarray, quality: np.ndarray, steps: int = TRAINING_STEPS,
          seed: int = 1) -> QualityModel:
    """Fits a model by gradient descent (Adam) on chunks of labelled documents.

    ``document`` numbers the document of each chunk, ascending from 0, and
    ``quality`` holds the documents' labels.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    if not len(quality):
        return model
    names = [f.name for f in fields(model)]
    first = {n: np.zeros_like(getattr(model, n)) for n in names}
    second = {n: np.zeros_like(getattr(model, n)) for n in names}
    begin, count = np.searchsorted(document, np.arange(len(quality))), np.bincount(document, minlength=len(quality))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(quality), BATCH)
        rows = (begin[chosen][:, None] + rng.integers(0, 1 << 30, (BATCH, 2)) % count[chosen][:, None]).ravel()
        for name, slope in _gradient(model, pieces[rows], quality[chosen]).items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope ** 2 - second[name])
            rate = 0.01 * (1 - step / (steps + 1))
            change = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            getattr(model, name)[...] -= rate * change
    return model


def _gradient(model: QualityModel, pieces: np.ndarray, quality: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss over documents, each given by as many chunks in a row."""
    each = len(pieces) // len(quality)
    under, responses = model.responses(pieces)
    best = responses.argmax(axis=1)  # chunk x filter: the place of the strongest response
    pooled = np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + model.bias, 0)
    features = pooled.reshape(len(quality), each, -1).mean(axis=1)
    error = ((model.probability(features) - quality) / len(quality)).astype(np.float32)
    back = np.repeat(error[:, None] * model.weights / each, each, axis=0) * (pooled > 0)
    chosen = np.take_along_axis(under, best[:, :, None], axis=1)  # chunk x filter x input
    to_input = back[:, :, None] * model.filters.T
    touched = np.take_along_axis(pieces, PLACES[best].reshape(len(pieces), -1), axis=1).ravel()
    embedding = np.zeros_like(model.embedding)
    np.add.at(embedding, touched, to_input.reshape(-1, EMBEDDING))
    return {"embedding": embedding, "filters": np.einsum("cf,cfi->if", back, chosen), "bias": back.sum(axis=0),
            "weights": features.T @ error, "intercept": error.sum(keepdims=True)}


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learns from labelled documents that aren't held out.

    Of more than ``max_labelled`` such labels, those whose ids hash lowest are
    used, and up to ``SAMPLED_CHUNKS`` chunks spread over each text, so the
    driver receives at most 16 MB.  Labels other than 0 and 1, and labels
    without a document, are ignored.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
             .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_labelled))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for row in range(batch.num_rows):
                pieces, _ = cut_chunks(*utf8(batch.column("text").slice(row, 1)))
                spread = np.unique(np.linspace(0, len(pieces) - 1, SAMPLED_CHUNKS).astype(int))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("labelled_id").slice(row, 1), batch.column("label").slice(row, 1),
                     pa.array([pieces[spread].tobytes()])], ["labelled_id", "label", "pieces"])

    texts = documents.select("doc_id", F.col("text").cast("string"))
    rows = (texts.join(F.broadcast(known), texts.doc_id == known.labelled_id).select("labelled_id", "label", "text")
            .mapInArrow(sample, "labelled_id long, label int, pieces binary").collect())
    rows.sort(key=lambda r: (r.labelled_id, r.label, bytes(r.pieces)))
    pieces = [np.frombuffer(r.pieces, np.uint8).reshape(-1, CHUNK) for r in rows]
    return train(np.concatenate(pieces) if rows else np.zeros((0, CHUNK), np.uint8),
                 np.repeat(np.arange(len(rows)), [len(p) for p in pieces]), np.array([r.label for r in rows]))


def score_quality(documents: DataFrame, model: QualityModel, keep_score: float = KEEP_SCORE) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``predicted`` is 1 from ``keep_score`` on.  Null and empty texts get the
    score of a chunk of padding; repeated rows and null ids are scored like
    any other; an empty table gives no rows; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score_texts(batch.column("text"), shared.value), pa.float64())],
                ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= keep_score).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, model: QualityModel, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``documents`` that score ``keep_score`` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = next(c for c in documents.columns if c.lower() == "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            yield batch.filter(pa.array(score_texts(batch.column(text), shared.value) >= keep_score))

    return documents.mapInArrow(keep, documents.schema)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the stored ``documents``, learned from the stored ``labels``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return score_quality(documents, fit_quality_model(documents, spark.read.parquet(table_path(data_dir, "labels"))))
