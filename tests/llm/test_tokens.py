"""Token counts and token files against the tokenizer library itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelens.llm import elias_fano, token_counts, token_files
from estatelens.llm.common import new_folder


@pytest.fixture(scope="module")
def library(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(odd_documents, tokenizer_path, library):
    got = {r.doc_id: r for r in token_counts.count_tokens(odd_documents, tokenizer_path).collect()}
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        n = len(library(text))
        assert (got[doc_id].n_tokens, got[doc_id].n_bytes, got[doc_id].over_limit) == (n, len((text or "").encode()), n > 2048)


def test_files_give_back_the_library_ids_in_order(spark, odd_documents, tokenizer_path, library):
    path = new_folder(spark, "test")
    token_files.write_token_files(odd_documents, path, tokenizer_path, block_tokens=50)
    got = sorted(token_files.read_documents(spark, path).collect())
    start = 0
    for row, doc in zip(got, sorted(odd_documents.collect(), key=lambda r: r.doc_id), strict=True):
        ids = np.array([*library(doc.text), 1], dtype="<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark, no_documents, tokenizer_path):
    assert token_counts.count_tokens(no_documents, tokenizer_path).count() == 0
    path = new_folder(spark, "test")
    token_files.write_token_files(no_documents, path, tokenizer_path)
    assert token_files.read_documents(spark, path).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=700))
def test_elias_fano_selects_every_value(gaps):
    values = np.cumsum(gaps, dtype=np.int64) if gaps else np.zeros(0, np.int64)
    code = elias_fano.EliasFano(len(values), *elias_fano.encode(values))
    assert code.all().tolist() == values.tolist()
    assert [code[k] for k in range(0, len(values), 37)] == values[::37].tolist()
