"""Byte-level BPE ids of whole texts, with a cache of words."""

from __future__ import annotations

from array import array

import tiktoken
from tokenizers import Tokenizer

# How the tokenizer cuts a text before merging bytes.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_WORDS = 400_000
LONGEST_WORD = 200


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for: printable
    bytes stand for themselves, the others follow from character 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class NotAWord(Exception):
    """Text that may join with its neighbours, such as white space."""


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit numbers.

    No token crosses from a word into the single space after it, so the words
    between spaces are looked up one by one and each new one is encoded once.
    A text with white space next to a space, or with the name of an added token,
    is encoded as a whole.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        alphabet, special = byte_alphabet(), self.whole.get_added_tokens_decoder()
        self.added = [token.content for token in special.values()]
        ranks = {bytes(map(alphabet.__getitem__, word)): i for word, i in self.whole.get_vocab().items()
                 if i not in special}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        encoder = self

        class Words(dict):
            """Ids of words that follow a space."""

            def __missing__(self, word: str) -> bytes:
                if not word or word[0].isspace() or word[-1].isspace() or len(word) > LONGEST_WORD:
                    raise NotAWord
                if len(self) >= CACHED_WORDS:
                    self.clear()
                self[word] = ids = array("I", encoder.words.encode_ordinary(" " + word)).tobytes()
                return ids

        self.cache = Words()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            if any(name in text for name in self.added):
                raise NotAWord
            if not first or first[-1].isspace() or len(first) > LONGEST_WORD:
                raise NotAWord
            return array("I", self.words.encode_ordinary(first)).tobytes() + b"".join(
                map(self.cache.__getitem__, words))
        except NotAWord:
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
