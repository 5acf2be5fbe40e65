"""Encode text to token ids using a ``tokenizers`` definition, caching frequent words."""

import re
import struct

from tokenizers import Tokenizer

from innledger.llm.workers import BoundedCache

TOKEN_ID_BYTES = 4

_WORD_CACHE_SIZE = 600_000
_PUNCTUATION = b".,;:!?"
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD_PATTERN = re.compile(f"[{_LETTERS}]+")
_SPACING_PROBE = "It's  a test,\tof 12\r\n wörds .\x0b\x0cThe  end \n".encode()


class TextEncoder:
    """Encodes text as little-endian 32-bit token ids, without special tokens.

    There are two fast paths, each enabled only if it matches the tokenizer's output on probe
    inputs. If whitespace is discarded, words are independent and can be cached. If letters are
    normalised individually, a word of Latin-1 letters can go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._symbols = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        per_word_ids = b"".join(map(self._ids, _SPACING_PROBE.split()))
        self._by_word = per_word_ids == self._ids(_SPACING_PROBE)
        self._words = BoundedCache(self._word_ids, _WORD_CACHE_SIZE)
        probes = (
            f"{letter}a{letter}{letter}".encode() + _PUNCTUATION for letter in _LETTERS
        )
        if any(self._words[probe] != self._ids(probe) for probe in probes):
            self._words = BoundedCache(self._ids, _WORD_CACHE_SIZE)

    def encode(self, text: bytes) -> bytes:
        if self._by_word:
            return b"".join(map(self._words.__getitem__, text.split()))
        return self._ids(text)

    def _ids(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _pack_token_ids(encoding.ids)

    def _word_ids(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        if not _PLAIN_WORD_PATTERN.fullmatch(
            letters := stripped.decode(errors="replace")
        ):
            return self._ids(word)
        if stripped != word:
            return self._words[stripped] + self._words[word[len(stripped) :]]
        tokens = self._model.tokenize(letters.translate(self._symbols))
        return _pack_token_ids([token.id for token in tokens])

    def _prepared(self, letter: str) -> str:
        """Normalise and pre-tokenise a letter into the form the model receives."""
        if normaliser := self._tokenizer.normalizer:
            letter = normaliser.normalize_str(letter)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
