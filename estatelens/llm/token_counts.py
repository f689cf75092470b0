"""Token counts of texts without their token ids.

The pieces of a pre-token are counted once per distinct pre-token; those
counts are joined to the pre-tokens of each document and summed.
The join runs inside the tasks, on a table of pre-tokens that each worker
builds as it meets them: a document's pre-tokens are nearly all distinct, so a
join between machines would move more bytes than the texts have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.llm.common import map_texts, table

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    No begin, end or other added tokens; special strings inside a text count as the tokenizer's library counts them.
    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids stay as they are; other columns are left out.
    """

    def open_worker():
        from estatelens.llm.word_pieces import word_pieces

        pieces = word_pieces(tokenizer_path, len)

        def count(texts):
            tokens = [sum(found) for found in pieces.measures([t.split() for t in texts])]
            return [len(t) for t in texts], tokens, [n > limit for n in tokens]

        return count

    return map_texts(docs, [id_col], "n_bytes long, n_tokens long, over_limit boolean", open_worker, text_col)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, to plan context lengths and token budgets."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
