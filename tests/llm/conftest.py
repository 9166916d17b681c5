"""Documents with everything that goes wrong in real ones."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id long, text_hash string, fingerprint string, row string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from ``(doc_id, text, lang)``, with more columns named like the operators' own."""

    def make(rows):
        return spark.createDataFrame([(i, t, lang, "web", len(t or ""), 1, "a", "b", "c", "d") for i, t, lang in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls, empty and very long texts, repeated rows and repeated ids."""
    return [
        (None, "A text without an id, and some more words in it.", "en"),
        (1, None, "en"),
        (2, "", None),
        (3, "12 34 !!", "en"),
        (4, "The same line stands here twice.\nThe same line stands here twice.", "en"),
        (4, "The same line stands here twice.\nThe same line stands here twice.", "en"),
        (5, "Another text under a repeated id, written for this test.", "en"),
        (5, "Un autre texte avec un identifiant qui revient une fois.", "fr"),
        (6, "word " * 30_000, "en"),
        (7, "ohneleerzeichen" * 500, "de"),
    ]
