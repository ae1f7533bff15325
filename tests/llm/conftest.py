import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Documents made up for a test, with odd rows among them."""

    def make(rows, schema="doc_id bigint, text string, lang string, source string, n_chars bigint"):
        return spark.createDataFrame([tuple(r) for r in rows], schema)

    return make
