"""Token ids of many texts at once, with every distinct piece of text encoded only once.

A tokenizer splits a text into words before it looks them up, so the ids of a text are those of its
pieces, provided that the text is cut where the tokenizer always cuts.  ``IdTable`` remembers
the ids of pieces by a 64-bit hash; only pieces that it hasn't met are given to the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pandas as pd

from newsloom.llm.words import hash_ranges, within

_BYTES = np.arange(256)
LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
#: White space for every tokenizer, and control characters that some of them count as such.
BLANK = np.isin(_BYTES, [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
MARK = (_BYTES > 32) & (_BYTES < 127) & ~LETTER


def load_tokenizer(path: str):
    """The tokenizer of a file, without its truncation and padding, encoding in the calling thread."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def inner_bytes(tokenizer) -> np.ndarray:
    """Bytes at which no text may be cut, as they stand inside special tokens."""
    inside = np.zeros(256, bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        inside[list(token.content.encode()[1:])] = True
    return inside & ~LETTER


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Where a letter of ASCII or Latin-1 ends."""
    letters = LETTER[data]
    second = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letters[1:] |= second
    return letters


class PieceEncoder:
    """Gives pieces to a tokenizer; plain words take a shorter way to the same ids.

    ``plain`` matches words that the tokenizer leaves as they are; ``blank`` is its own sign for a blank before them.
    """

    def __init__(self, tokenizer, plain: str, blank: str = " "):
        self.tokenizer, self.plain, self.blank = tokenizer, re.compile(plain).fullmatch, blank
        # The stand-ins that byte-level tokenizers use for the bytes of letters outside ASCII.
        self.letters = {b: tokenizer.pre_tokenizer.pre_tokenize_str(chr(b))[0][0]
                        for b in range(0xC0, 0x100) if b not in (0xD7, 0xF7)}

    def __call__(self, piece: str) -> list[int]:
        if self.plain(piece):
            word = piece if piece.isascii() else piece.translate(self.letters)
            return [t.id for t in self.tokenizer.model.tokenize(word.replace(" ", self.blank))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids


class IdTable:
    """Ids of pieces of text by hash.  It is emptied when it holds over ``most`` pieces."""

    def __init__(self, most: int = 1_500_000):
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.begin, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, np.int32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                learn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of every piece begin in ``ids``, and how many there are.

        ``learn`` gets the starts and stops of new pieces, each different, and returns the ids of all
        of them in a row, and how many each has.
        """
        if len(self.keys) > self.most:
            self._clear()
        code, keys = pd.factorize(hash_ranges(data, starts, stops))
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            one = np.empty(len(keys), np.int64)
            one[code] = np.arange(len(code))  # any place where the piece stands
            new = np.flatnonzero(~known)
            new = new[np.argsort(one[new])]
            ids, sizes = learn(starts[one[new]], stops[one[new]])
            begin = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids])
            order = np.argsort(keys[new])
            place = at[new][order]
            self.keys = np.insert(self.keys, place, keys[new][order])
            self.begin = np.insert(self.begin, place, begin[order])
            self.size = np.insert(self.size, place, sizes[order])
            at = np.searchsorted(self.keys, keys)
        return self.begin[at][code], self.size[at][code]


class WordTable(IdTable):
    """Ids of words, learnt from a tokenizer."""

    def __init__(self, encode: Callable[[str], list[int]], most: int = 1_500_000):
        super().__init__(most)
        self.encode = encode

    def words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        begin, sizes = self.look_up(data, starts, stops, lambda a, b: self._learn(data, a, b))
        return self.ids[within(begin, sizes)], sizes

    def _learn(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        found = [self.encode(raw[a:b].decode("utf-8", "replace")) for a, b in zip(starts.tolist(), stops.tolist())]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum())), sizes
