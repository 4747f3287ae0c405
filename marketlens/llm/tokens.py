"""Token ids of texts under the word-level and the byte-level tokenizer."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

from tiktoken import Encoding
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
# Control characters that ``str.split`` takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
VISIBLE = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")


def word_tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


# Words of ASCII and small western letters, and where the tokenizer cuts them.
PLAIN = re.compile("[!-~ß-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
WORD_END = "</w>"     # how the vocabulary marks tokens that end a part


class WordTokens(dict):
    """Token ids of words as little-endian bytes, made on first use.

    This tokenizer treats white space as a boundary only, so the ids of a text
    are those of its words in a row. Words met again cost a look-up. At most
    ``keep`` words are held; the ones not used for longest go first.

    New words of common letters go through a quicker encoder with the same
    vocabulary, the others through the tokenizer itself.
    """

    def __init__(self, path: str, keep: int = 100_000):
        super().__init__()
        self.path = path
        self.keep = keep
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self._encode(word)
        if 2 * len(self) >= self.keep:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        small = word.lower()
        if PLAIN.fullmatch(small) and "<|" not in small:
            # A part and the space after it are one piece to the encoder.
            ids = _quick_parts(self.path).encode_ordinary(" ".join(PARTS.findall(small)) + " ")
        else:
            ids = _tokenizer(self.path).encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def of_text(self, text: str) -> bytes:
        """All ids of a text, four bytes each."""
        if text.isascii() and "<|" not in text:
            text = text.lower()  # as the tokenizer does; fewer different words
        return b"".join(map(self.__getitem__, (
            VISIBLE.findall(text) if any(c in text for c in SEPARATORS) else text.split())))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _quick_parts(path: str) -> Encoding:
    """The same vocabulary for parts that each end in a space.

    Its numbers rise in the order in which bytes are merged. Those of a byte
    that ends a part, here the byte and a space, come before all merges.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    as_byte = _bytes_by_letter()
    ranks = {}
    for token, rank in vocabulary.items():
        part = token.removesuffix(WORD_END)
        ranks[bytes(map(as_byte.__getitem__, part)) + b" " * (part != token)] = rank
    return Encoding("parts", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


BYTE_TOKENIZER = "byte_bpe_50k.json"
# Where the byte-level tokenizer starts a new token at the latest.
SPLITS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)


class ByteTokens:
    """Token ids of texts under the byte-level tokenizer, as little-endian bytes.

    Most texts go through a quicker encoder with the same vocabulary; texts with
    a control token of the tokenizer take the tokenizer itself.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.control = [t.content for t in self.exact.get_added_tokens_decoder().values()]
        as_byte = _bytes_by_letter()
        ranks = {bytes(map(as_byte.__getitem__, token)): rank
                 for token, rank in self.exact.get_vocab(with_added_tokens=False).items()
                 if token not in self.control}
        self.quick = Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})

    def of_text(self, text: str) -> bytes:
        """All ids of a text, four bytes each."""
        if any(c in text for c in self.control):
            ids = self.exact.encode(text, add_special_tokens=False).ids
        else:
            ids = self.quick.encode_ordinary(text)
        return array("I", ids).tobytes()


def _bytes_by_letter() -> dict[str, int]:
    """The vocabulary writes visible Latin-1 bytes as themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(others)}}
