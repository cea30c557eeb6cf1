"""Small tables with odd rows for the language-model operators; all texts are made up."""

from __future__ import annotations

import os

import pytest

from trackflow.llm.tokens import default_tokenizer

LONG = "endless river " * 4000

# nulls in any column, empty and blank texts, a very long one, repeated rows and ties
DOCUMENTS = [
    (1, "The cat sat on the mat and looked at the bird in the tree.", "en", "a"),
    (2, "The cat sat on the mat and looked at the bird in the tree.", "en", "a"),
    (3, "the cat SAT on the mat and looked at\tthe bird in the tree.", "en", None),
    (4, "Der Hund lief über die Straße und bellte den Briefträger an.", "de", "b"),
    (5, "", "en", "b"), (6, None, None, "b"), (7, "  \n \t ", "de", None), (8, "123 456", "en", "a"),
    (9, LONG, "en", "c"), (10, "word", "en", "c"), (11, "two words", "en", "c"),
    (12, "Ein Satz mit Wörtern, den niemand sonst so schreiben würde.", "de", "a"),
    (12, "Ein Satz mit Wörtern, den niemand sonst so schreiben würde.", "de", "a"),
    (None, "A document that nobody gave an id to, with words of its own.", "en", "a"),
]
COLUMNS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with further columns whose names operators might use themselves."""
    rows = [row + (1, "x", 2) for row in DOCUMENTS]
    return spark.createDataFrame(rows, COLUMNS + ", row int, rank string, template int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return default_tokenizer()
