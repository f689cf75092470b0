"""Results of a public tokenizer per word, computed once per distinct pre-token.

The tokenizer must treat white space as a boundary that leaves no trace, so the
ids of a text are those of its words, one after the other. ``WordPieces``
checks that when it opens the file. Words are cut further into pre-tokens by
the split pattern that the file itself holds.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

#: Distinct words, and distinct pre-tokens, that a worker remembers between batches (about 40 MB each at most).
REMEMBERED = 250_000
#: Longer words are looked up anew in each batch.
REMEMBERED_BYTES = 48
#: Pre-tokens encoded by one call of the tokenizer library.
ENCODED_AT_ONCE = 4_000
#: Below this code point every Unicode version agrees on what is a letter.
LATIN_END = "ƀ"

_open: dict[tuple[str, str], "WordPieces"] = {}


def _fill(known: dict, wanted: set, make: Callable[[list], Iterable]) -> tuple[dict, list]:
    """``known`` with all of ``wanted``, and the keys to forget again after use."""
    new = list(wanted.difference(known))
    room = REMEMBERED - len(known)
    known.update(zip(new, make(new)))
    return known, [k for i, k in enumerate(new) if i >= room or len(k) > REMEMBERED_BYTES]


class WordPieces:
    """Maps words (UTF-8, free of ASCII white space) to the sum of ``measure(ids)`` over their pre-tokens."""

    def __init__(self, path: str, measure: Callable[[list[int]], object]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import json

        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.measure = measure
        self.words: dict[bytes, object] = {}
        self.pretokens: dict[str, object] = {}
        splits = (json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}).get("pretokenizers", [])
        patterns = [s["pattern"]["Regex"] for s in splits if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]]
        self.split = regex.compile(patterns[0]).findall if patterns else None
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        ids = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("ab", "c1", " ab \n\t c1 ")]
        if ids[0] + ids[1] != ids[2]:
            raise ValueError(f"{path}: white space changes the pieces of the words beside it")

    def _cut(self, word: bytes) -> list[str]:
        text = word.decode("utf-8", "replace")
        if self.split is None or max(text) >= LATIN_END or any(s in text for s in self.special):
            return [text]
        return self.split(text.lower())

    def _encode(self, pretokens: list[str]) -> Iterable:
        for at in range(0, len(pretokens), ENCODED_AT_ONCE):
            for found in self.tokenizer.encode_batch_fast(pretokens[at : at + ENCODED_AT_ONCE], add_special_tokens=False):
                yield self.measure(found.ids)

    def _measure(self, words: list[bytes]) -> Iterable:
        cut = [self._cut(w) for w in words]
        known, forget = _fill(self.pretokens, set().union(*cut), self._encode)
        none = self.measure([])
        for pretokens in cut:
            total = none
            for p in pretokens:
                total = total + known[p]
            yield total
        for p in forget:
            del known[p]

    def measures(self, documents: list[list[bytes]]) -> Iterable[list]:
        """For each document, given as its words, the measure of each word."""
        known, forget = _fill(self.words, set().union(*documents), self._measure)
        for words in documents:
            yield list(map(known.__getitem__, words))
        for w in forget:
            del known[w]


def word_pieces(path: str, measure: Callable[[list[int]], object]) -> WordPieces:
    """This worker's own table for a file and a measure, kept between tasks."""
    key = (path, measure.__qualname__)
    if key not in _open:
        _open[key] = WordPieces(path, measure)
    return _open[key]
