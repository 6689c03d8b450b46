import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a small table of documents with a clashing extra column."""
    def make(texts, first_id=0):
        rows = [(first_id + i, text, "en", f"s{i % 3}" if i % 7 else None, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")
    return make


# Made up for the tests: nothing, white space, ties, repeated rows and a very long text.
ODD = [None, "", " \n\t", "a", "a", "Zwölf Boxkämpfer jagen Viktor. " * 3, "word " * 60_000, "x" * 300_000]


@pytest.fixture(params=["odd", "empty"])
def odd_documents(request, documents):
    return documents(ODD if request.param == "odd" else [])
