import pytest

#: Columns of the documents table, and two whose names the operators use inside.
DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars int, "
             "fingerprint string, kept int")

PROSE = ("The harbour lay quiet while the last boats came home. Nobody on the quay spoke, and "
         "the lamps were lit one after another until the whole town shone on the water.")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang) rows, with columns of clashing names."""

    def make(*rows):
        full = [(row[0], row[1], row[2] if len(row) > 2 else "en", "made up",
                 len(row[1] or ""), "mine", 7) for row in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Texts made up for the tests: missing, empty, blank, very long, repeated, without an id."""
    return make_docs((1, None), (2, ""), (3, " \n\t "), (4, PROSE), (4, PROSE), (5, PROSE),
                     (None, PROSE), (6, "word " * 60_000), (7, PROSE.upper(), None),
                     (8, "日本語のテキスト🙂 \x85 é"), (9, "a" * 100_000))
