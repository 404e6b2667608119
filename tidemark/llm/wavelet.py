"""A wavelet matrix over the character classes of UTF-8 text: counts and finds units by rank.

Each byte belongs to one class. Three levels of bits, each with running counts, answer how many
bytes of a class stand before any position, in time that does not depend on the text's length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidemark.llm.tokens import SPACE

# A byte continues a character, or it is the first byte of a newline, of other white space, of the
# first character of a word, or of a later character of a word.
INSIDE, NEWLINE, BLANK, WORD_START, WORD_REST = range(5)
LEVELS = (4, 2, 1)

# Units that text can be cut into, by the classes of the bytes that begin one.
UNITS = {"char": (NEWLINE, BLANK, WORD_START, WORD_REST), "word": (WORD_START,), "line": (NEWLINE,)}


def classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte; ``offsets`` are where documents begin, where a word starts anew."""
    space = SPACE[data]
    after_space = np.ones(len(data), bool)
    after_space[1:] = space[:-1]
    after_space[offsets[offsets < len(data)]] = True
    found = np.where(after_space, np.uint8(WORD_START), np.uint8(WORD_REST))
    found[space] = BLANK
    found[data == 10] = NEWLINE
    found[(data & 0xC0) == 0x80] = INSIDE
    return found


class Bits(NamedTuple):
    """Bits in words of 64, with the number of ones before each word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def packed(cls, bits: np.ndarray) -> Bits:
        data = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed = np.packbits(bits, bitorder="little")
        data[: len(packed)] = packed
        words = data.view(np.uint64)
        return cls(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each of ``ends``."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    def __init__(self, symbols: np.ndarray):
        self.length, self.levels = len(symbols), []
        for value in LEVELS:
            ones = (symbols & value) > 0
            self.levels.append((Bits.packed(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of ``ends``."""
        low, high = np.zeros_like(ends), ends
        for value, (bits, zeros) in zip(LEVELS, self.levels):
            if symbol & value:
                low, high = zeros + bits.ones(low), zeros + bits.ones(high)
            else:
                low, high = low - bits.ones(low), high - bits.ones(high)
        return high - low

    def units(self, unit: str, ends: np.ndarray) -> np.ndarray:
        """How many units begin before each of ``ends``: the ranks of their classes together."""
        return sum(self.rank(symbol, ends) for symbol in UNITS[unit])

    def locate(self, unit: str, counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The last position in ``low`` to ``high`` with no more than ``counts`` units before it.

        Found by bisection on ranks, for all documents at once.
        """
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.units(unit, middle) <= counts
            low, high = np.where(fits, middle, low), np.where(fits, high, np.maximum(middle - 1, low))
        return low
