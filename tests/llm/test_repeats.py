import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.repeats import SORTED_BYTES, _segments, _shared_anchors, repeated_passages, run_repeat_report, sort_suffixes, without_repeats


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 12))) for _ in range(40)]
    length = np.array([len(t) for t in texts])
    segment, position, common = sort_suffixes(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum(length) - length, length)
    suffixes = [texts[s][p:] for s, p in zip(segment, position, strict=True)]
    assert suffixes == sorted(t[i:] for t in texts for i in range(len(t) + 1))
    for a, b, n in zip(suffixes[:-1], suffixes[1:], common[1:], strict=True):
        assert n == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def brute_force(rows):
    smallest = {}
    for doc_id, text in sorted((d, (t or "").encode()) for d, t in rows):
        for i in range(len(text) - 49):
            smallest.setdefault(text[i:i + 50], doc_id)
    out = []
    for doc_id, text in rows:
        text = (text or "").encode()
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if smallest[text[i:i + 50]] < doc_id:
                gone[i:i + 50] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        out.append((doc_id, len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def report(df):
    return sorted((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect())


def test_made_up_passages(make_documents, odd_rows):
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passages = [text(n) for n in (49, 50, 51, 120, 400)] + ["x" * 300, "ab" * 100]
    rows = [(i, t) for i, t in odd_rows if i is not None and t != "repeated id"]
    rows += [(100 + i, "".join(rng.choice([text(rng.randrange(80)), rng.choice(passages)]) for _ in range(6))) for i in range(60)]
    rows += [(200 + i, t) for i, (_, t) in enumerate(rows[-20:])]
    documents = make_documents(rows, 3)
    assert report(without_repeats(documents, repeated_passages(documents))) == brute_force(rows)


def test_a_passage_in_very_many_documents(make_documents):
    rng = random.Random(4)

    def text(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    passage, other = text(150), text(90)
    rows = [(i, text(40) + passage + text(30) + (other if i % 300 == 7 else "")) for i in range(1200)]
    documents = make_documents(rows, 3)
    assert report(without_repeats(documents, repeated_passages(documents))) == brute_force(rows)
    # All segments with one anchor are sorted together: they must fit one block.
    texts = documents.withColumn("text_id", F.col("doc_id"))
    asked = _shared_anchors(texts, 1).where("not common").groupBy("text_id").agg(F.collect_list("anchor").alias("anchors"))
    sizes = {}
    for row in _segments(texts.join(asked, "text_id"), 1).collect():
        for anchor, length in zip(np.frombuffer(row.anchors, np.int64).tolist(), np.frombuffer(row.lengths, np.int64).tolist(), strict=True):
            sizes[anchor] = sizes.get(anchor, 0) + length
    assert sizes and max(sizes.values()) <= SORTED_BYTES


def test_stored_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, run_repeat_report(spark, sf_small).collect())) == brute_force(rows)


def test_no_documents(make_documents):
    for documents in (make_documents([]), make_documents([(1, None), (2, "")])):
        assert len(report(without_repeats(documents, repeated_passages(documents)))) == documents.count()
