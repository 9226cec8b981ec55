from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import best_cuts, pack_documents, possible_cuts, run_packing_report
from tillroll.llm.vocabularies import vocabulary_file


@pytest.fixture(scope="module")
def path():
    return vocabulary_file("word_bpe_49k.json")


def check_sequences(pieces, size):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= size
    return len(sequences)


def test_pieces_hold_every_id_once(make_documents, odd_rows, path):
    reference = Tokenizer.from_file(path)
    pieces = pack_documents(make_documents(odd_rows), path, size=64).collect()
    check_sequences(pieces, 64)
    documents = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        documents[p.doc_id].append(np.frombuffer(p.ids, "<u4").tolist())
    for doc_id, text in odd_rows:
        if doc_id != 3:  # that id is held by two documents
            assert sum(documents[doc_id], []) == [*reference.encode(text or "", add_special_tokens=False).ids, 1]


def test_stored_documents_fill_their_sequences(spark, sf_small):
    pieces = run_packing_report(spark, sf_small).collect()
    sequences = check_sequences(pieces, 2048)
    tokens = sum(p.length for p in pieces)
    assert tokens == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert tokens / (2048 * sequences) > 0.95


def test_cuts_cost_as_little_as_any(path):
    rng = np.random.default_rng(0)
    for _ in range(50):
        cuts = np.concatenate([[0], np.unique(rng.integers(1, 40, 9))])
        cuts = np.unique(np.concatenate([cuts, np.arange(0, cuts[-1], 9)]))
        penalty = rng.integers(0, 5, len(cuts))

        def cost(chosen):
            ends = [0, *chosen]
            lengths = np.diff(ends)
            if (lengths > 10).any():
                return 10 ** 6
            return sum(10 - n for n in lengths) + sum(penalty[np.searchsorted(cuts, list(chosen))])

        ways = product([0, 1], repeat=len(cuts) - 2)
        least = min(cost([*cuts[1:-1][np.array(way, bool)], cuts[-1]]) for way in ways)
        assert cost(best_cuts(cuts, penalty, 10)) == least


def test_long_stretches_get_cuts():
    cuts, _ = possible_cuts(np.array([5000]), np.array([10]), 2048)
    assert np.diff(cuts).max() <= 256 and cuts[-1] == 5000


def test_no_documents(make_documents, path):
    assert pack_documents(make_documents([]), path).collect() == []
