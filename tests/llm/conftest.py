import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, with ids in order and columns named like those of operators."""

    def make(texts, sources=None):
        rows = [(i, t, sources[i] if sources else "s", "kept", "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, key string")

    return make
