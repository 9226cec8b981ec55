import random
import re

from tests.test_components import plain
from tillroll.llm.ngram_join import run_similar_documents, similar_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) if d is not None else set() for d, t in rows]
    by_shingle = {}
    for i, s in enumerate(sets):
        for g in s:
            by_shingle.setdefault(g, []).append(i)
    pairs = {(a, b) for group in by_shingle.values() for k, a in enumerate(group) for b in group[k + 1:]}
    roots = plain([(i, i) for i in range(len(rows))] + [
        (a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[roots[i]] = min(doc_id, smallest.get(roots[i], doc_id))
    return sorted((str(d), len(shingles(t)), smallest.get(roots[i]) if sets[i] else d) for i, (d, t) in enumerate(rows))


def found(df):
    return sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in df.collect())


def test_made_up_copies(make_documents, odd_rows):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = list(odd_rows)
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 60, 200]))]
        for _ in range(rng.choice([1, 5, 25])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(copy).title() if group % 2 else "\n".join(copy)))
    rows += rows[-30:]
    assert found(similar_documents(make_documents(rows, 3))) == brute_force(rows)


def test_stored_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert found(run_similar_documents(spark, sf_small)) == brute_force(rows)


def test_no_documents(make_documents):
    assert similar_documents(make_documents([])).collect() == []
    assert found(similar_documents(make_documents([(1, None), (2, " ")]))) == [("1", 0, 1), ("2", 0, 2)]
