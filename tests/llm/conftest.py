import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, lang, source) rows.

    Extra columns carry names that the operators use for their own work.
    """
    def make(rows):
        full = [(*r, *("en", "web")[len(r) - 2:], 1, "kept") for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, `row` string")
    return make
