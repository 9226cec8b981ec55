import numpy as np
import pyarrow as pa

from tillroll.llm.text import WHITE_SPACE, byte_set, chunks, hash_spans, spans, take_ragged, utf8


def words_of(texts):
    data, offsets = utf8(pa.array(texts, pa.string()))
    start, end, text = spans(data, offsets, byte_set(WHITE_SPACE))
    return data, start, end, text


def test_spans_are_the_words_of_each_text():
    texts = ["a bc", None, "", " d", "e", "\tf g\n", "ü x"]
    data, start, end, text = words_of(texts)
    found = [(int(t), data[a:b].tobytes().decode()) for a, b, t in zip(start, end, text, strict=True)]
    assert found == [(i, w) for i, t in enumerate(texts) for w in (t or "").split()]


def test_equal_words_hash_alike_anywhere_and_others_differ():
    data, start, end, _ = words_of(["the cat", "xx THE tac", "act the"])
    hashes = hash_spans(data, start, end)
    assert hashes[0] == hashes[3] == hashes[6]
    assert len(set(hashes.tolist())) == 5
    assert len(set(hash_spans(data, start, end, fold_case=False).tolist())) == 6


def test_sliced_arrays_keep_their_texts():
    data, offsets = utf8(pa.array(["ab", "cde", None, "f"])[1:])
    assert data.tobytes() == b"cdef" and offsets.tolist() == [0, 3, 3, 4]


def test_chunks_divide_between_rows_only():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * n for n in (5, 5, 30, 1, 1)] + [None]})
    assert [c.num_rows for c in chunks(iter([batch]), size=10)] == [2, 1, 3]


def test_take_ragged():
    assert take_ragged(np.arange(10), np.array([7, 0, 3]), np.array([2, 0, 3])).tolist() == [7, 8, 3, 4, 5]
