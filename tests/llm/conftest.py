import pytest
from pyspark.sql import Row

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts or (doc_id, text) pairs."""

    def build(*rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in pairs], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def sample_rows(spark, sf001):
    """Rows of a table at a small scale, as a list."""

    def read(name: str) -> list[Row]:
        return spark.read.parquet(f"{sf001}/{name}.parquet").collect()

    return read
