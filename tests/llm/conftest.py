"""Fixtures of the text-operator tests."""

from __future__ import annotations

import os

import pytest

#: Made up for the tests: texts that are hard to tokenize, fold or cut.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello, World! It's 42 o'clock; they'Ll don't.",
    "a<|endoftext|>b <|startoftext|> <|x|>",
    "J̌ and ǰ, É and É, İstanbul ΣΑΣ",
    "日本語の文章 と emoji 👩‍👩‍👧 !!",
    "non breaking space\x1cand\x0bvertical\x85next",
    "x" * 5000,
    "word " * 3000,
    "tabs\tand\r\nlines",
]


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, one repeated, under ids with gaps, with columns whose names clash with those of results."""
    rows = [(i * 7 - 3, t, "en", None if i % 3 else "a", 5) for i, t in enumerate([*ODD_TEXTS, ODD_TEXTS[3]])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens long").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
