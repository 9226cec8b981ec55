import numpy as np

from tests.test_components import plain
from tillroll.llm.embeddings import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def brute_force(rows):
    """Links between all pairs of equal labels, in double precision."""
    links = []
    for i, (a, u, x, _) in enumerate(rows):
        for b, v, y, _ in rows[i + 1:]:
            if x is not None and x == y and all(w and None not in w and np.isfinite(w).all() and any(w) for w in (u, v)) and len(u) == len(v):
                u64, v64 = (np.array(np.float32(w), np.float64) for w in (u, v))
                if u64 @ v64 / np.linalg.norm(u64) / np.linalg.norm(v64) >= 0.93:
                    links.append((a, b))
    return links


def test_clusters_are_found(spark):
    rng = np.random.default_rng(0)
    rows = []
    for size in (60, 9, 2, 2, *[1] * 300):
        center = rng.normal(size=32)
        rows += [(center + rng.normal(size=32) * 0.1).tolist() for _ in range(size)]
    rows = [(i, v, i % 2 if i > 80 else 1, "x") for i, v in enumerate(rows)] + [(900 + i, rows[70], 1, "x") for i in range(5)]
    links = brute_force(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found) >= 0.9 * 2 * len(links)
    expected = plain(links)
    right = [r.component_id == expected.get(r.vec_id, r.vec_id) for r in found]
    assert np.mean(right) > 0.97 and all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_isolated_pairs_are_found_in_a_large_label(spark):
    rng = np.random.default_rng(1)
    u, w = rng.normal(size=(2, 20_000, 16))
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    w -= (w * u).sum(axis=1, keepdims=True) * u
    w /= np.linalg.norm(w, axis=1, keepdims=True)
    vectors = np.concatenate([u, 0.932 * u + (1 - 0.932 ** 2) ** 0.5 * w]).astype(np.float32)
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors.tolist())]
    found = {r.vec_id: r.n_links for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = np.arange(0, len(unit), 20)
    links = (unit[asked] @ unit.T >= 0.93).sum(axis=1) - 1
    assert sum(found[i] for i in asked.tolist()) >= 0.98 * links.sum()


def test_odd_vectors(spark):
    # Made up: vectors without a direction, of other lengths, and repeats.
    rows = [(1, [1.0, 0.0], 1, ""), (2, [2.0, 0.0], 1, ""), (3, [1.0, 0.0], None, ""), (4, None, 1, ""), (5, [0.0, 0.0], 1, ""),
            (6, [None, 1.0], 1, ""), (7, [float("nan"), 1.0], 1, ""), (8, [float("inf"), 1.0], 1, ""), (9, [1.0, 0.0, 0.0], 1, ""),
            (10, [1.0, -0.0], 1, ""), (11, [], 1, ""), (12, [3e38, 1e38], 2, ""), (13, [3e38, 1e38], 2, "")]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    linked = {1: (2, 1), 2: (2, 1), 10: (2, 1), 12: (1, 12), 13: (1, 12)}
    assert found == {r[0]: linked.get(r[0], (0, r[0])) for r in rows}


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
