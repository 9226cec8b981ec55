import pytest
from tokenizers import Tokenizer

from tillroll.llm.token_counts import TokenCounter, count_tokens, run_token_counts
from tillroll.llm.vocabularies import vocabulary_file


@pytest.fixture(scope="module")
def path():
    return vocabulary_file("byte_bpe_50k.json")


def test_counts_equal_the_tokenizer_library(make_documents, odd_rows, path):
    reference = Tokenizer.from_file(path)
    found = count_tokens(make_documents(odd_rows), path, limit=5).collect()
    expected = sorted((str(i), len((t or "").encode()), n := len(reference.encode(t or "").ids), n > 5)
                      for i, t in odd_rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in found) == expected


def test_stored_documents(spark, sf_small, path):
    reference = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = run_token_counts(spark, sf_small).collect()
    assert len(found) == len(texts)
    assert all(r.n_tokens == len(reference.encode(texts[r.doc_id] or "").ids) for r in found)


def test_no_documents(make_documents, path):
    assert count_tokens(make_documents([]), path).collect() == []


def test_merging_a_very_long_word(path):
    with open(path) as file:
        counter = TokenCounter(file.read())
    assert counter.count("ab" * 20_000) == len(Tokenizer.from_file(path).encode("ab" * 20_000).ids)
