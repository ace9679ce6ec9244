"""Token ids of whole texts, with every distinct word encoded once per worker.

A byte-pair tokenizer splits a text into words first and merges inside a word
only. Text can therefore be cut at certain places without changing its ids:
at a single space between two other characters, and between a letter and a
sign or digit. The ids of the parts are kept, so running text costs a look-up
a word.
"""

from __future__ import annotations

import json
import re
import struct

from tokenizers import Tokenizer

#: Latin letters that stay single letters in lower case.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Neither an apostrophe (it may start a contraction) nor two blanks in a row (they may form one word).
DIVISIBLE = re.compile(rf"(?!.*\s\s) ?[\n!-&(-~{LETTERS}]*", re.DOTALL)
PART = re.compile(rf" ?[{LETTERS}]+| ?[^ {LETTERS}]+")
WORD = re.compile(rf" ?[{LETTERS}]+")
WORD_AND_SIGNS = re.compile(rf"( ?)([{LETTERS}]+)([!-&(-/:-@[-`{{-~]+)")  # the commonest of the divisible parts


class _Forms(dict):
    """Characters as the tokenizer's merges spell them."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, char: str) -> str:
        plain = self.tokenizer.normalizer.normalize_str(char) if self.tokenizer.normalizer else char
        found = self[char] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return found


class _Ids(dict):
    """Ids of words as little-endian 32-bit bytes, made when first asked for."""

    def __init__(self, encoder: TextEncoder, before: str):
        super().__init__()
        self.encoder, self.before = encoder, before

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.encoder.encode_part(self.before + word)
        return found


class TextEncoder:
    """Encodes texts as the tokenizer does, without adding special tokens.

    ``most_words`` bounds the words kept in memory; beyond it the encoder starts afresh.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 1_200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Such a string becomes one id wherever it stands, so texts that hold one are not cut.
        special = [re.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)", re.IGNORECASE)
        self.model, self.forms = self.tokenizer.model, _Forms(self.tokenizer)
        self.most_words = most_words
        self.first, self.later = _Ids(self, ""), _Ids(self, " ")

    def encode_part(self, part: str) -> bytes:
        if WORD.fullmatch(part):  # one word to the tokenizer, so its merges can be asked at once
            ids = [t.id for t in self.model.tokenize("".join([self.forms[c] for c in part]))]
        elif found := WORD_AND_SIGNS.fullmatch(part):
            blank, word, signs = found.groups()
            return (self.later if blank else self.first)[word] + self.first[signs]
        elif DIVISIBLE.fullmatch(part) and len(parts := PART.findall(part)) > 1:
            return b"".join([self.later[p[1:]] if p[0] == " " else self.first[p] for p in parts])
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return self._packed(ids)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if self.special.search(text):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.first) + len(self.later) > self.most_words:
            self.first.clear()
            self.later.clear()
        first, *later = SINGLE_SPACE.split(text) if "  " in text else text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


_ENCODERS: dict[int, TextEncoder] = {}


def encoder_for(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder, kept from task to task with the words it has met."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
