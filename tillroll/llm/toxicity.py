"""Scoring toxicity with a subsequence string kernel and a support vector machine.

Two words are similar when they share many subsequences of three letters,
each counting less the further it is spread.  So an insult is still found with
a letter put in or left out, with another ending, or as ``i.d.i.o.t``.  A word is
described by its similarities to learned landmark words, in the coordinates that
the landmarks' own similarities define (the Nyström method).  A linear support
vector machine judges words; a sentence, and so a document, is as toxic as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import stored
from tillroll.llm.text import chunks, utf8
from tillroll.sources.tables import table_path

DECAY = 0.6  # weight of each place that a subsequence spans
SPAN = 5  # a subsequence of three letters spans at most so many bytes
FLOOR = 0.6  # words less similar than this to every landmark count as unlike them all
SHARPNESS = 4

LANDMARKS = 128
FEW = 8  # landmarks that share a bound
LEAST_GAIN = 9.0  # of a landmark word, in nats over all toxic documents that have it
COVER = 6  # landmark words in a toxic document from which on it asks for no more
LEAST_RATIO = 8.0  # how many times more often toxic documents have a landmark word than clean ones
# Training reads the whole texts of at most so many labelled documents.
MAX_LABELLED = 10_000
WITNESS_ROUNDS = 4

FLAG_SCORE = 0.7

# Letters and digits have codes below GAP, the bytes of other letters share the rest.
# Punctuation is a gap inside a word, and white space ends a word.
START, GAP, SPACE = 61, 62, 63
WORD = r"[^\x20\x09-\x0D]+"


def _letter_codes() -> np.ndarray:
    codes = np.full(256, GAP, np.int32)
    codes[ord("a"):ord("z") + 1] = codes[ord("A"):ord("Z") + 1] = np.arange(26)
    codes[ord("0"):ord("9") + 1] = np.arange(26, 36)
    codes[128:] = 36 + np.arange(128) % 25
    codes[[9, 10, 11, 12, 13, 32]] = SPACE
    return codes


CODES = _letter_codes()
_SPREADS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


class Words:
    """The words of texts that each end with white space; a word includes the white space after it.

    Letters that stand alone between single spaces, as in ``i d i o t``, form one word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        codes = CODES[data]
        space = codes == SPACE
        lone = ~space  # a letter between two spaces
        lone[1:] &= space[:-1]
        lone[:-1] &= space[1:]
        joins = np.zeros(len(codes), bool)
        joins[1:-1] = space[1:-1] & lone[:-2] & lone[2:]
        joins[offsets[1:] - 1] = False
        codes[joins] = GAP
        last = np.flatnonzero(codes == SPACE)
        self.first = np.append(0, last[:-1] + 1)
        length = last + 1 - self.first
        self.number = np.repeat(np.arange(len(last)), length)
        self.left = np.repeat(last, length) - np.arange(len(codes))  # places of the word after this one
        self.codes = np.concatenate([codes, np.full(SPAN, GAP, np.int32)])

    def subsequences(self, chosen: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Places, keys and weight of all subsequences of three letters that span up to ``SPAN`` places.

        The start and the end of the word count as letters.
        """
        codes, letter = self.codes, self.codes < GAP
        at = np.flatnonzero(letter[:len(self.left)] if chosen is None else letter[:len(self.left)] & chosen)
        left = self.left[at]
        for i, j in _SPREADS:
            inside = at[(left >= j) & letter[at + i] & (codes[at + j] != GAP)]
            yield inside, codes[inside] << 12 | codes[inside + i] << 6 | codes[inside + j], DECAY ** (j + 1)
        first = self.first if chosen is None else self.first[chosen[self.first]]
        yield from self._at_start(first)

    def _at_start(self, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Subsequences whose first letter is the start of the word, one place before it."""
        left = self.left[first]
        for i, j in _SPREADS:
            one, two = self.codes[first + i - 1], self.codes[first + j - 1]
            inside = (left >= j - 1) & (one < GAP) & (two != GAP)
            yield first[inside], START << 12 | one[inside] << 6 | two[inside], DECAY ** (j + 1)

    def rough_overlap(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word, its subsequences' weights times ``table[key]``, summed, and a norm that is never too large."""
        n = len(self.left)
        letter, end = self.codes < GAP, self.codes != GAP
        high, middle = self.codes[:n] << 12, self.codes << 6
        total, square = np.zeros(n, np.float32), np.zeros(n, np.float32)
        for i, j in _SPREADS:
            whole = (self.left >= j) & letter[:n]
            whole &= letter[i:n + i]
            whole &= end[j:n + j]
            key = high | middle[i:n + i]
            key |= self.codes[j:n + j]
            found = table.take(key)
            found *= whole
            found *= np.float32(DECAY ** (j + 1))
            total += found
            square += whole * np.float32(DECAY ** (2 * j + 2))
        for first, key, weight in self._at_start(self.first):
            total[first] += weight * table[key]
            square[first] += weight * weight
        return np.add.reduceat(total, self.first), np.sqrt(np.add.reduceat(square, self.first))

    def profiles(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word number, key and summed weight of the subsequences of some words, each word's scaled to length 1."""
        found = list(self.subsequences(chosen[self.number]))
        word = self.number[np.concatenate([at for at, _, _ in found])]
        pair, place = np.unique(word << 18 | np.concatenate([key for _, key, _ in found]), return_inverse=True)
        weight = np.bincount(place, np.concatenate([np.full(len(at), w) for at, _, w in found]), len(pair))
        word = pair >> 18
        norm = np.sqrt(np.bincount(word, weight ** 2, len(chosen)))
        return word, pair & (1 << 18) - 1, weight / norm[word]


def word_table(words: Sequence[str]) -> Words:
    data, offsets = utf8(pa.array([f"{w} " for w in words], pa.string()))
    return Words(data, offsets)


class Landmarks:
    """Landmark words: the weight of each subsequence in each of them."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        self.row = np.full(1 << 18, -1, np.int32)  # of each key in ``weight``
        self.nearest = np.zeros(1 << 18, np.float32)  # the largest weight of each key
        self.weight = np.zeros((0, len(self.words)))
        if self.words:
            word, key, weight = word_table(self.words).profiles(np.ones(len(self.words), bool))
            known, row = np.unique(key, return_inverse=True)
            self.weight = np.zeros((len(known), len(self.words)), np.float32)
            self.weight[row, word] = weight
            self.row[known] = np.arange(len(known))
            self.nearest[known] = self.weight.max(axis=1, initial=0)
        # The largest weight of each key among every few landmarks in a row.
        self.nearest_few = np.maximum.reduceat(self.weight, np.arange(0, len(self.words), FEW), axis=1) if self.words else self.weight

    def similarity(self) -> np.ndarray:
        return _sharpen(self.weight.T @ self.weight)

    def similar_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words that are similar to some landmark, and their similarities to all.

        Most words are ruled out by bounds: the closest landmark for each
        subsequence by itself, first of all landmarks, then of a few at a time.
        """
        none = np.zeros(0, np.int64), np.zeros((0, len(self.words)))
        if not len(words.first) or not self.words:
            return none
        shared, norm = words.rough_overlap(self.nearest)
        word, key, weight = words.profiles(shared > 0.99 * FLOOR * norm)
        known = self.row[key] >= 0
        word = word[known]
        if not len(word):
            return none
        row, weight = self.row[key[known]], weight[known, None].astype(np.float32)
        begin = np.flatnonzero(np.diff(word, prepend=-1))
        close = (np.add.reduceat(self.nearest_few[row] * weight, begin) > 0.99 * FLOOR).any(axis=1)
        kept = np.repeat(close, np.diff(np.append(begin, len(word))))
        word, row, weight = word[kept], row[kept], weight[kept]
        if not len(word):
            return none
        begin = np.flatnonzero(np.diff(word, prepend=-1))
        similar = np.add.reduceat(self.weight[row] * weight, begin)
        near = (similar >= FLOOR).any(axis=1)
        return word[begin][near], _sharpen(similar[near])


def _sharpen(similar: np.ndarray) -> np.ndarray:
    """A power of a kernel is a kernel too; it sets close words further apart from the rest."""
    return similar ** SHARPNESS


def blocks(data: np.ndarray, size: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Cuts texts into blocks of about ``size`` bytes, each ending with white space before a word of several letters."""
    start = 0
    while start < len(data):
        end, look = len(data), start + size
        while look < len(data):
            space = CODES[data[look:look + size + 2]] == SPACE
            cuts = np.flatnonzero(space[:-2] & ~space[1:-1] & ~space[2:])
            if len(cuts):
                end = look + int(cuts[0]) + 1
                break
            look += size
        yield start, end
        start = end


def near_words(texts: pa.Array, landmarks: Landmarks) -> tuple[np.ndarray, np.ndarray]:
    """Text number and similarities of all words like a landmark, in texts that each end with white space."""
    data, offsets = utf8(texts)
    ends = offsets[1:]
    found = [(np.zeros(0, np.int64), np.zeros((0, len(landmarks.words)), np.float32))]
    for start, end in blocks(data):
        words = Words(data[start:end], ends[(ends > start) & (ends <= end)] - start)
        number, similar = landmarks.similar_words(words)
        found.append((np.searchsorted(ends, words.first[number] + start, side="right"), similar))
    return np.concatenate([text for text, _ in found]), np.concatenate([similar for _, similar in found])


def prepared(text: Column) -> Column:
    """Lower-case text with a space at its end (null: empty)."""
    return F.concat(F.coalesce(F.lower(text.cast("string")), F.lit("")), F.lit(" "))


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray  # of the similarities to the landmarks
    intercept: float
    slope: float = 1.0  # a document's margin times slope, plus shift, are its log odds
    shift: float = 0.0

    def margins(self, similar: np.ndarray) -> np.ndarray:
        return similar @ self.weights + self.intercept

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margins * self.slope + self.shift, -500, 500)))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic, by its worst word."""
        text, similar = near_words(texts, self.landmarks)
        worst = np.full(len(texts), self.intercept)  # of a word unlike every landmark
        np.maximum.at(worst, text, self.margins(similar))
        return self.probability(worst)


def fit_machine(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights of a linear support vector machine, the last one its intercept; all examples weigh the same.

    Minimises the squared hinge loss by Newton steps on the rows inside the margin.
    """
    rows = np.hstack([features, np.ones((len(features), 1))])
    sign = np.where(toxic, 1.0, -1.0)
    weights = np.zeros(rows.shape[1])
    ridge = penalty * np.eye(len(weights))
    ridge[-1, -1] = 1e-9
    inside = np.ones(len(rows), bool)
    for _ in range(steps):
        scaled = rows[inside] / len(rows)
        target = np.linalg.solve(ridge + scaled.T @ rows[inside], scaled.T @ sign[inside])
        weights = weights + (target - weights) * 0.7
        now = sign * (rows @ weights) < 1
        if (now == inside).all() and np.abs(target - weights).max(initial=0) < 1e-8:
            break
        inside = now
    return weights


def fit_odds(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds, by logistic regression with a slight pull towards 0."""
    rows, target = np.stack([margins, np.ones(len(margins))], axis=1), toxic.astype(float)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -500, 500)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag([0.1, 1e-6])
        step = np.linalg.solve(curve, rows.T @ (target - p) - np.array([0.1, 1e-6]) * line)
        line += np.clip(step, -2, 2)
    return float(max(line[0], 0)), float(line[1])


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``labelled_id``, ``toxic`` and prepared ``text`` of labelled documents that aren't held out.

    Of more than ``max_labelled`` such labels, those whose ids hash lowest are
    used; so few can be broadcast, and no text is shuffled.  Labels other
    than 0 and 1, and labels without a document, are ignored.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .select(F.col("doc_id").alias("labelled_id"), (F.col("toxic") == 1).alias("toxic")).distinct()
             .orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(max_labelled))
    texts = documents.select("doc_id", prepared(F.col("text")).alias("text"))
    return texts.join(F.broadcast(known), texts.doc_id == known.labelled_id).select("labelled_id", "toxic", "text")


def choose_landmarks(labelled: DataFrame, count: int = LANDMARKS) -> list[str]:
    """The words that tell toxic documents apart best, no two of them nearly the same.

    A word counts once for each document.  Words are taken by how much more
    often toxic documents have them than by chance, counting only documents that have fewer
    than ``COVER`` of those taken before.  So the other words of a text with many copies aren't taken for insults.
    """
    words = (labelled.select("labelled_id", "toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        "text", F.lit(WORD), F.lit(0)))).alias("word"))
        .select("labelled_id", "toxic", F.regexp_replace("word", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "").alias("word"))
        .where(F.length("word").between(3, 40)))
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    ratio = (F.col("bad") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("good") + 0.5)
    best = (counts.where((F.col("bad") > 1) & (ratio >= LEAST_RATIO)).select("word", F.log(ratio).alias("gain"), "bad")
            .where(F.col("gain") * F.col("bad") >= LEAST_GAIN).orderBy(F.desc(F.col("gain") * F.col("bad")), "word").limit(20 * count))
    rows = best.collect()
    if not rows:
        return []
    number = {r.word: i for i, r in enumerate(rows)}
    table = Landmarks([r.word for r in rows])
    alike = table.weight.T @ table.weight
    # Which toxic documents have which of these words: at most max_labelled lists.
    found = words.where("toxic").join(F.broadcast(best.select("word")), "word").groupBy("labelled_id").agg(F.collect_set("word").alias("words"))
    has = np.zeros((toxic, len(rows)), bool)
    for document, r in enumerate(found.orderBy("labelled_id").collect()):
        has[document, [number[w] for w in r.words]] = True
    gain, covered, taken = np.array([r.gain for r in rows]), np.zeros(toxic, int), []
    usable = alike.diagonal() > 0.5
    while len(taken) < count:
        worth = np.where(usable, gain * has[covered < COVER].sum(axis=0), 0)
        word = int(worth.argmax())
        if worth[word] < LEAST_GAIN:
            break
        taken.append(word)
        covered += has[:, word]
        usable &= alike[word] < 0.95
    return sorted(rows[i].word for i in taken)  # so that words with one stem share a bound


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                       landmarks: int = LANDMARKS) -> ToxicityModel:
    """Learns landmark words and a machine from labelled documents that aren't held out.

    A label only says that something in a document is toxic, so each is represented by the word that the machine of the round
    before finds worst; what clean documents were once represented by stays.
    The driver receives one row a document and round.
    """
    labelled = stored(labelled_texts(documents, labels, max_labelled), "labelled-texts")
    chosen = Landmarks(choose_landmarks(labelled, landmarks))
    # Coordinates in which dot products are the kernel's values between landmarks.
    values, vectors = np.linalg.eigh(chosen.similarity().astype(np.float64))
    to_space = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    names = ["labelled_id", "toxic"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            text, similar = near_words(batch.column("text"), chosen)
            # Documents without a word like a landmark are represented by a word unlike them all.
            text = np.concatenate([text, np.arange(batch.num_rows)])
            similar = np.concatenate([similar, np.zeros((batch.num_rows, len(chosen.words)), np.float32)])
            known = batch.select(names).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([*known.columns, pa.array(list(similar), pa.list_(pa.float32()))],
                                             [*names, "similar"])

    words = stored(labelled.select(*names, "text").mapInArrow(
        describe, "labelled_id long, toxic boolean, similar array<float>"), "labelled-words")
    model = ToxicityModel(chosen, np.ones(len(chosen.words)), 0.0)
    clean: list[np.ndarray] = []
    for _ in range(WITNESS_ROUNDS):
        weights = F.array(*[F.lit(float(w)) for w in model.weights]).cast("array<double>")
        margin = F.aggregate(F.zip_with("similar", weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        rows = (words.groupBy(*names).agg(F.max(F.struct(margin.alias("margin"), "similar")).alias("worst"))
                .select(*names, "worst.similar").orderBy(*names).collect())
        toxic = np.array([r.toxic for r in rows], bool)
        if toxic.all() or not toxic.any() or not chosen.words:  # nothing to tell apart
            shift = np.log((toxic.sum() + 0.01) / ((~toxic).sum() + 1))
            return ToxicityModel(chosen, np.zeros(len(chosen.words)), 0.0, 1.0, float(shift))
        similar = np.array([r.similar for r in rows], np.float64)
        clean.append(similar[~toxic])
        examples = np.concatenate([similar[toxic], *clean])
        *found, intercept = fit_machine(examples @ to_space, np.arange(len(examples)) < toxic.sum())
        model = ToxicityModel(chosen, to_space @ np.array(found), float(intercept))
        model.slope, model.shift = fit_odds(model.margins(similar), toxic)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, flag_score: float = FLAG_SCORE) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``predicted`` is 1 from ``flag_score`` on.  Null and empty texts score like a
    text without any word like a landmark; repeated rows and null ids are
    scored like any other; an empty table gives no rows; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score_texts(batch.column("text")), pa.float64())],
                ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), prepared(F.col("text")).alias("text")).mapInArrow(
        score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= flag_score).cast("int").alias("predicted"))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the stored ``documents``, learned from the stored ``labels``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return score_toxicity(documents, fit_toxicity_model(documents, spark.read.parquet(table_path(data_dir, "labels"))))
