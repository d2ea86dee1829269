"""Rows that the tests of the corpus operators share. All texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, source string, size string, copies int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, null ids, and extra columns with clashing names."""
    long_text = "\n".join(f"Line {i} speaks of thing number {i * 7}." for i in range(3000))
    rows = [
        (1, "one two three four five six. seven eight", "a", "x", 1), (1, "one two three four five six. seven eight", "a", "x", 1),
        (2, None, "a", None, None), (3, "", "b", "x", 2), (4, "  \n\t ", None, "x", 3), (None, "no id at all", None, "x", 4),
        (5, long_text, "b", "x", 5), (6, "x" * 50_000, "b", "x", 6), (7, "ünï 漢字 <|endoftext|>   tail", "", "x", 7),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
