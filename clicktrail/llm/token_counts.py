"""Counting tokens without encoding every text."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text into words before it merges their bytes.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The letter that stands for each byte in a byte-level vocabulary: itself if it
#: can be printed, else the next one from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LETTERS = dict(zip(sorted(set(range(256)) - {*_PRINTED}), range(0x100, 0x200)))

#: Merged words that a Python worker remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 40


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The vocabulary's strings that are one word and encode as one token.

    Having an entry isn't enough: merges may never lead to it. Only encoding
    the string shows what becomes of it.
    """
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return {s for i, (s, e) in enumerate(zip(strings, encoded, strict=True)) if e.ids == [i] and _WORDS.fullmatch(s)}


class _Lengths(dict):
    """Tokens of each word: one for whole tokens, merged and kept for others."""

    def __init__(self, tokenizer: Tokenizer, whole: set[str]) -> None:
        super().__init__(dict.fromkeys(whole, 1))
        self.merges = tokenizer.model
        self.room = REMEMBERED

    def __missing__(self, word: str) -> int:
        n = len(self.merges.tokenize(word.encode().decode("latin-1").translate(_LETTERS)))
        if self.room and len(word) <= REMEMBERED_LENGTH:
            self.room -= 1
            self[word] = n
        return n


class TokenCounter:
    """Counts the tokens of texts exactly as ``tokenizer`` encodes them."""

    def __init__(self, tokenizer: Tokenizer, whole: set[str]) -> None:
        self.tokenizer = tokenizer
        self.lengths = _Lengths(tokenizer, whole)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.same: set[str] = set()
        self.other: set[str] = set()

    def _cut_alike(self, text: str) -> bool:
        """Whether the tokenizer cuts at the same places as ``_WORDS``.

        The two may know different versions of Unicode, so each new character
        is tried once beside a letter, a digit, a sign and a space.
        """
        for c in set(text) - self.same - self.other:
            trial = f"a{c}1{c}! {c}{c}a"
            cuts = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(trial)]
            (self.same if cuts == [m.span() for m in _WORDS.finditer(trial)] else self.other).add(c)
        return self.other.isdisjoint(text)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special) or not (text.isascii() or self._cut_alike(text)):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.lengths.__getitem__, _WORDS.findall(text)))


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str, whole: frozenset[str]) -> TokenCounter:
    """One for all tasks of a Python worker, so that merged words are kept."""
    return TokenCounter(Tokenizer.from_file(tokenizer_file), whole)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text, as a long; 0 for a null or empty text.

    The tokenizer file describes byte-level BPE. Before the job, every string
    of the vocabulary is encoded to see which ones are one token. Tasks cut
    texts into words, count such words directly and merge only the others.
    A text with a special token's string, or with a character that the
    tokenizer's cutting treats differently, is encoded as a whole.
    """
    whole = frozenset(whole_tokens(Tokenizer.from_file(tokenizer_file)))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_file, whole)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return counted(text)
