"""Binary Golay code (23, 12): fuzzy hashing of 23-bit words.

The code is perfect: every word lies within 3 bits of exactly one codeword. So
two words that differ in one bit share a codeword: the one nearest to the first
word is within 4 bits of the second, among those nearest to its neighbours.
"""

from __future__ import annotations

import numpy as np

GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words on division by the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _error_table() -> np.ndarray:
    """For each remainder, the one word of at most 3 bits that leaves it."""
    bits = 1 << np.arange(23)
    low = [0, *bits]
    words = np.unique([a | b | c for a in low for b in low for c in low])
    table = np.zeros(1 << 11, np.int64)
    table[_remainder(words)] = words
    return table


_HIGH = _remainder(np.arange(1 << 12) << 11)
_ERROR = _error_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ _ERROR[_HIGH[words >> 11] ^ (words & 0x7FF)]) >> 11


def fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """One row of codeword indices per word; words that differ in one bit share at least one.

    A word with an even number of bits gives its own codeword only. One with an odd
    number gives those of all its 23 neighbours, one of which is the even word.
    Repeated indices are -1.
    """
    out = np.full((len(words), 23), -1, np.int64)
    odd = (np.bitwise_count(words) & 1).astype(bool)
    out[~odd, 0] = decode(words[~odd])
    near = np.sort(decode(words[odd, None] ^ (1 << np.arange(23))), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    out[odd] = near
    return out
