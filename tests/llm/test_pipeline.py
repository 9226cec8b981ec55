import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), name)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert all(0.7 * a < b <= a for a, b in zip(sizes, sizes[1:], strict=False)) and sizes[-1] < sizes[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert pieces.select("doc_id").distinct().count() == sizes[-1]


def test_odd_rows_pass_every_stage(spark, make_documents, odd_rows, sf_small):
    for rows in (odd_rows, []):
        docs = make_documents(rows)
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, sf_small)
            assert result.count() <= len(rows) if name != "packing" else result.count() >= len(rows)
            assert name == "packing" or result.columns == docs.columns
