import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm.lattice import PieceModel, fit, run_text_scores, score
from tillroll.llm.vocabularies import vocabulary_file

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def path():
    return vocabulary_file("piece_bpe_32k.model")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_words_sum_over_all_divisions():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab", b"ba"]
    weights = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))
    model = PieceModel(pieces, np.log(weights))

    def divisions(word):
        if not word:
            yield []
        for i, p in enumerate(pieces):
            if word.startswith(p):
                yield from ([i, *rest] for rest in divisions(word[len(p):]))

    words, counts = [b"a", b"ab", b"abba", b"babab"], np.array([3, 1, 2, 5])
    likelihood, used = model.word_log_likelihoods(words, counts)
    expected = np.zeros(len(pieces))
    for word, n, log_p in zip(words, counts, likelihood, strict=True):
        ways = {tuple(d): np.prod(weights[d]) for d in divisions(b" " + word)}
        assert log_p == pytest.approx(math.log(sum(ways.values())))
        for way, p in ways.items():
            np.add.at(expected, list(way), n * p / sum(ways.values()))
    assert np.allclose(used, expected)


def check_base(rows, documents, learned):
    counts = Counter(t for text in learned for t in tokens(text))
    counts["\n"] = len(learned)  # stands for the end of a text
    size = sum(counts.values())
    for row in rows:
        own = [*tokens(documents[row.doc_id]), "\n"]
        base = sum(math.log10((counts[t] + 1) / (size + 1 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), size)
        assert row.base_score == pytest.approx(base, rel=1e-9)


def test_stored_documents(spark, sf_small):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = run_text_scores(spark, sf_small).collect()
    held_out = {i for i in documents if zlib.crc32(str(i).encode()) % 7 == 2}
    assert {r.doc_id for r in rows if r.held_out} == held_out and len(rows) == len(documents)
    check_base(rows, documents, [t for i, t in documents.items() if i not in held_out])


def test_fitting_helps_on_new_texts(spark, sf_small, path):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    learned, new = documents.where("doc_id % 5 > 0"), documents.where("doc_id % 5 = 0")
    totals = [score(new, fit(learned, path, rounds)).agg({"score": "sum"}).first()[0] for rounds in (1, 2)]
    start = score(new, fit(learned.limit(0), path, 0)).agg({"score": "sum"}).first()[0]
    assert 1.1 * totals[1] > start and totals[1] > totals[0]


def test_odd_rows_and_joined_counts(make_documents, odd_rows, path):
    rows = [(i, t) for i, t in odd_rows if t != "repeated id"]
    documents = make_documents(rows)
    model = fit(documents, path, rounds=1)
    few = score(documents, model, frequent_words=3).collect()
    check_base(few, dict(rows), [t for _, t in rows])
    assert all(math.isfinite(r.score) and r.score < 0 for r in few)
    assert {r.doc_id: round(r.score, 6) for r in few} == {r.doc_id: round(r.score, 6) for r in score(documents, model).collect()}


def test_nothing_to_learn_from(make_documents, path):
    model = fit(make_documents([]), path)
    assert score(make_documents([]), model).collect() == []
    row, = score(make_documents([(1, "new words")]), model).collect()
    assert row.n_known == 0 and math.isfinite(row.score) and row.base_score == 0
