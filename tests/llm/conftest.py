"""Fixtures of the corpus tests: documents with odd rows, and vocabulary files."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null ids, texts and labels, empty and long texts, repeated rows, and columns named like results. All made up."""
    prose = "The quick brown fox jumps over the lazy dog near the old river bank. "
    rows = [
        (1, prose * 3, "en", "a", "x"),
        (1, prose * 3, "en", "a", "x"),
        (2, None, "en", "a", None),
        (3, "", None, None, "y"),
        (4, " \n\t ", "en", "b", "y"),
        (5, "123 456 !!", "xx", "b", "y"),
        (6, prose.upper() * 3, "en", "b", "z"),
        (7, "word " * 40_000, "en", "b", "z"),
        (8, "é" * 30_000, "fr", "b", "z"),
        (None, "a row without an id", "en", None, None),
        (9, "can't <|endoftext|> stop \x00 here", "en", "a", None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string").selectExpr("*", "1 AS score", "2 AS c0", "3 AS copies", "4 AS place", "5 AS dropped_id", "6 AS dropped_text", "7 AS sample_id", "8 AS term")
