import os

import pytest

TEXT = "doc_id long, text string, source string, n_words int, mix int, size int"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with columns whose names the operators also use."""

    def build(texts, source="a"):
        rows = [(i, t, source, 7, 8, 9) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, TEXT)

    return build


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
