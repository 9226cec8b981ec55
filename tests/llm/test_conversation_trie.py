import hashlib
import random

import numpy as np
import pytest

from tillroll.llm.conversation_trie import centroid_totals, conversation_trie, number_turns

CONVERSATIONS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(turns, ids):
    """The same rows from a dictionary of prefixes."""
    by_id = {i: [] for i in ids}
    for conv_id, *turn in turns:
        by_id[conv_id].append(turn)
    paths = {i: [(role or "", text or "") for _, role, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0))] for i, rows in by_id.items()}
    members = {}
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(i)
    expected = set()
    for prefix, ids_here in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        ends = ",".join(str(i) for i in sorted(i for i in ids_here if len(paths[i]) == len(prefix)))
        expected.add((
            min(ids_here), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids_here),
            sum(len(p) == len(prefix) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return expected


def made_up_turns(seed, conversations, longest):
    """Short made-up turns, so that many conversations start alike."""
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "assistant"]) if t > 1 else "user", rng.choice(["a", "é", "ab", ""]))
            for c in range(3, 3 + conversations) for t in range(rng.randrange(longest))]


@pytest.mark.parametrize("piece", [3, 4096])
def test_matches_a_plain_trie(spark, piece):
    turns = made_up_turns(piece, 120, 6)
    turns += [(900 + c, t, "user", "same") for c in range(20) for t in range(c)]  # a comb
    turns += [(950 + c, t, "user", f"own {c}") for c in range(30) for t in range(2)]  # a star
    ids = {t[0] for t in turns} | {1, 2}
    table = spark.createDataFrame([(*t, "clash") for t in turns], CONVERSATIONS).repartition(7)
    found = conversation_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"), piece).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == plain_trie(turns, ids)


def test_one_conversation_in_many_tasks(spark):
    turns = [(7, t // 2, "user", "x") for t in range(3000)] + [(8, t, "user", "x") for t in range(2000)] + [(9, 0, "user", "y")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], CONVERSATIONS).repartition(9)
    places = [r.place for r in number_turns(table).where("conv_id = 7").collect()]
    assert sorted(places) == list(range(1, 3001))
    found = {(r.conv_id, r.depth): r for r in conversation_trie(table).collect()}
    assert len(found) == 3002
    assert found[7, 1].n_convs == 2 and found[7, 1].saved_tokens == 2000 and found[7, 2000].saved_tokens == 1
    assert found[7, 2001].n_convs == 1 and found[7, 2001].parent_conv_id == 7 and found[7, 0].n_leaves == 2


def test_odd_rows(spark):
    turns = [(1, None, "user", "first"), (1, 0, None, None), (2, None, "user", "first"), (2, 5, "", ""), (2, 5, "", "")]
    table = spark.createDataFrame([(*t, "clash") for t in [*turns, (None, 1, "user", "nobody's")]], CONVERSATIONS)
    assert {tuple(r) for r in conversation_trie(table).collect()} == plain_trie(turns, {1, 2})
    assert conversation_trie(table.limit(0)).collect() == []


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_centroid_totals(shape):
    rng = random.Random(5)
    parent = [-1, -1] + [{"path": i - 1, "star": 1, "random": rng.randrange(i)}[shape] for i in range(2, 700)]
    values = np.array([[rng.randrange(9), 1] for _ in parent])
    expected, found = values.copy(), values.copy()
    for v in range(len(parent) - 1, -1, -1):
        if parent[v] >= 0:
            expected[parent[v]] += expected[v]
    centroid_totals(parent, found)
    assert (found == expected).all()
