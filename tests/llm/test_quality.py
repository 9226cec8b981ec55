import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.quality import (
    CHUNK,
    OVERLAP,
    QualityModel,
    _gradient,
    cut_chunks,
    fit_quality_model,
    keep_good,
    run_quality_scores,
    score_quality,
    score_texts,
)
from tillroll.llm.text import utf8


@pytest.fixture(scope="module")
def model():
    return QualityModel.untrained(np.random.default_rng(5))


def test_chunks_cover_whole_texts():
    texts = ["", "ab", "x" * CHUNK, "0123456789" * 300, None]
    pieces, text = cut_chunks(*utf8(pa.array(texts)))
    for i, t in enumerate(texts):
        own = pieces[text == i]
        whole = b"".join([own[0].tobytes(), *(p[OVERLAP:].tobytes() for p in own[1:])])
        assert whole.rstrip(b"\0") == (t or "").encode()


def test_slopes_match_small_steps(model):
    rng = np.random.default_rng(0)
    pieces, quality = rng.integers(32, 120, (8, CHUNK), dtype=np.uint8), np.array([0, 1, 1, 0])

    def loss():
        p = model.probability(model.pooled(pieces).reshape(4, 2, -1).mean(axis=1))
        return -np.mean(np.log(np.where(quality, p, 1 - p)))

    slopes = _gradient(model, pieces, quality)
    for name, place in (("weights", 3), ("bias", 2), ("intercept", 0), ("filters", (5, 1)), ("embedding", (70, 1))):
        values = getattr(model, name)
        old = values[place].copy()
        values[place] = old + 1e-3
        above = loss()
        values[place] = old - 1e-3
        below = loss()
        values[place] = old
        assert (above - below) / 2e-3 == pytest.approx(float(slopes[name][place]), abs=2e-3)


def test_scores_do_not_depend_on_neighbours(model):
    texts = pa.array(["one text", None, "two " * 500, ""])
    together = score_texts(texts, model)
    assert np.allclose(together, [score_texts(texts.slice(i, 1), model)[0] for i in range(4)])
    assert together[1] == together[3]


def test_held_out_documents_are_judged_well(spark, sf_small):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    rows = run_quality_scores(spark, sf_small).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    right = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean(right) > 0.93


def test_odd_rows_and_missing_labels(spark, make_documents, odd_rows, model):
    documents = make_documents(odd_rows)
    scored = score_quality(documents, model).collect()
    assert sorted(str(r.doc_id) for r in scored) == sorted(str(i) for i, _ in odd_rows)
    assert len({r.score for r in scored if r.doc_id in (0, 1)}) == 1
    kept = keep_good(documents, model, keep_score=0)
    assert kept.columns == documents.columns and kept.count() == len(odd_rows)
    labels = spark.createDataFrame([(None, 1), (1, None), (99, 1)], "doc_id long, quality int")
    assert score_quality(make_documents([]), fit_quality_model(documents, labels)).collect() == []
