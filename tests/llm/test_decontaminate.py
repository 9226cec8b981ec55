import hashlib
import re

import pytest

from tillroll.llm.decontaminate import benchmark_hits, contamination_report, drop_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up for these tests.
ITEMS = [
    ("q1", "One two three four five six seven eight nine ten eleven twelve"),
    ("q2", "Short answer"), ("q3", "été"), ("q4", None), ("q5", "?!"), ("q2", "another short one"), (None, "nameless item"),
    ("q9", "three four five six seven eight nine ten eleven twelve"),
]
DOCUMENTS = [
    (1, "zero One, TWO three\nfour five six seven-eight nine ten eleven twelve thirteen"),
    (2, "one two three four five six seven eight nine"), (3, "a SHORT answer: short answer"), (4, "shorts answer"),
    (5, None), (6, ""), (7, "Été été étés"), (8, "the nameless item"), (None, "short answer"), (3, "another short one"),
    (10, "x " * 20_000 + "short answer" + " y" * 20_000),
]


def plain_report(doc_id, text):
    words = WORD.findall((text or "").translate(LOWER))
    hit, items = set(), set()
    for item_id, item in ITEMS:
        wanted = WORD.findall((item or "").translate(LOWER))
        size = min(10, len(wanted))
        for w in ({tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else ()):
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == w:
                    hit.update(range(i, i + size))
                    items |= {item_id} - {None}
    digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    return str(doc_id), len(words), len(hit), len(items), digest, bool(hit)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id string, text string")


def test_report_equals_a_plain_search(make_documents, benchmark):
    found = contamination_report(make_documents(DOCUMENTS), benchmark).drop("spans").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(plain_report(*d) for d in DOCUMENTS)


def test_several_passes_find_the_same(make_documents, benchmark):
    documents = make_documents([d for d in DOCUMENTS if d[0] is not None and d[1] != "another short one"])
    once = benchmark_hits(documents, benchmark).collect()
    assert sorted(benchmark_hits(documents, benchmark, max_item_bytes=40).collect()) == sorted(once)


def test_spans_point_into_the_original(make_documents, benchmark):
    texts = {1: DOCUMENTS[0][1], 7: "Été été étés"}
    found = {r.doc_id: [texts[r.doc_id].encode()[s.start:s.end].decode() for s in r.spans]
             for r in benchmark_hits(make_documents(texts.items()), benchmark).collect()}
    assert found == {1: ["One, TWO three\nfour five six seven-eight nine ten eleven twelve"], 7: ["été"]}


def test_clean_documents_stay_whole(make_documents, benchmark):
    documents = make_documents(DOCUMENTS)
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d[0]) for d in DOCUMENTS if not plain_report(*d)[5])


def test_empty_tables(make_documents, benchmark):
    assert contamination_report(make_documents([]), benchmark).collect() == []
    assert not any(r.contaminated for r in contamination_report(make_documents(DOCUMENTS), benchmark.limit(0)).collect())
