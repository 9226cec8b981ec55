import itertools

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.toxicity import (
    DECAY,
    FLOOR,
    SHARPNESS,
    SPAN,
    Landmarks,
    ToxicityModel,
    blocks,
    fit_toxicity_model,
    near_words,
    run_toxicity_scores,
    score_toxicity,
)


def plain_similarity(one, other):
    """The kernel by its definition: every choice of three letters, the word's ends included."""

    def profile(word):
        letters = ["^", *word, "$"]
        weights = {}
        for places in itertools.combinations(range(len(letters)), 3):
            chosen = [letters[p] for p in places]
            if places[2] - places[0] < SPAN and all(c.isalnum() or c in "^$" for c in chosen):
                weights["".join(chosen)] = weights.get("".join(chosen), 0) + DECAY ** (places[2] - places[0] + 1)
        return weights

    a, b = profile(one), profile(other)
    length = np.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values()))
    return sum(w * b.get(k, 0) for k, w in a.items()) / length if length else 0.0


def test_similarities_follow_the_definition():
    rng = np.random.default_rng(3)
    marks = ["idiot", "worthless", "abcabcab"]
    words = ["idiot", "id.iot", "i.d.i.o.t", "idiots", "iidiot", "idot", "worthles", "w0rthless", "abc", "ab", "x", "--",
             *("".join(rng.choice(list("abc-idot"), rng.integers(1, 12))) for _ in range(300))]
    text, similar = near_words(pa.array([f"{w} " for w in words]), Landmarks(marks))
    found = dict(zip(text.tolist(), similar, strict=True))
    for number, word in enumerate(words):
        expected = np.array([plain_similarity(word, mark) for mark in marks])
        if expected.max() > FLOOR + 1e-6:
            assert found[number] == pytest.approx(expected ** SHARPNESS, abs=1e-5), word
        elif expected.max() < FLOOR - 1e-6:
            assert number not in found, word
    assert {0, 1, 2, 3, 4, 5, 6} <= set(found)


def test_spaced_letters_are_one_word():
    text, _ = near_words(pa.array(["you i d i o t there ", "i ", "d i o t ", "a i d "]), Landmarks(["idiot"]))
    assert 0 in text and 1 not in text and 3 not in text


def test_blocks_change_nothing():
    texts = pa.array(["an idiot and a i d i o t there. " * 50, " ", "x" * 900 + " idiot "])
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    cut = list(blocks(data, 100))
    assert len(cut) > 10 and cut[0][0] == 0 and cut[-1][1] == len(data)
    assert all(a[1] == b[0] for a, b in itertools.pairwise(cut))
    model = ToxicityModel(Landmarks(["idiot"]), np.ones(1), -0.5)
    assert model.score_texts(texts)[0] == model.score_texts(texts)[2] > model.score_texts(texts)[1]


def test_held_out_documents_are_judged_well(spark, sf_small):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    rows = run_toxicity_scores(spark, sf_small).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    toxic = [p for label, p in judged if label]
    clean = [p for label, p in judged if not label]
    assert np.mean(toxic) >= 0.7 and np.mean(clean) <= 0.02  # of 18 and 95 documents, after 266 labelled ones


def test_odd_rows_and_missing_labels(spark, make_documents, odd_rows):
    documents = make_documents(odd_rows)
    labels = spark.createDataFrame([(None, 1), (1, None), (99, 1), (2, 7)], "doc_id long, toxic int")
    model = fit_toxicity_model(documents, labels)  # nothing to learn from
    scored = score_toxicity(documents, model).collect()
    assert sorted(str(r.doc_id) for r in scored) == sorted(str(i) for i, _ in odd_rows)
    assert all(0 <= r.score < 0.7 for r in scored)
    assert score_toxicity(make_documents([]), model).collect() == []
