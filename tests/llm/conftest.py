import pytest

DOCUMENTS = "doc_id long, text string, score string, n_tokens string"  # two names that results use too


@pytest.fixture(scope="session")
def make_documents(spark):
    """Builds a documents table from (id, text) pairs, with extra columns whose names clash."""

    def make(rows, partitions=2):
        return spark.createDataFrame([(*row, "kept", "kept") for row in rows], DOCUMENTS).repartition(partitions)

    return make


# Made up for these tests: nulls, blanks, repeats, white space of all kinds and special strings.
ODD_TEXTS = [
    None, "", " ", "\n\n\nfoo", "a", "a  b \n\n x  y 's don't 1234,5  ", "Crème brûlée, ÇA VA?  ok",
    "left<|endoftext|>right <|ENDOFTEXT|>.", "aaaa" * 40, "same text. same text.", "same text. same text.",
    "日本語のテキスト。 with words", "Σας ΣΑΣ. A.B!!c  '.s", "word " * 3000,
]


@pytest.fixture(scope="session")
def odd_rows():
    return [*enumerate(ODD_TEXTS), (None, "no id"), (3, "repeated id")]
