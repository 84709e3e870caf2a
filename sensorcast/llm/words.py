"""Whole texts as flat byte arrays of words, for vectorised work inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
# Numpy temporaries take several bytes per byte of text, so batches are worked
# through in pieces of about this size; a longer text is one piece.
PIECE_BYTES = 4 << 20


def _byte_table(is_word) -> np.ndarray:
    """Byte -> lower-cased byte, or a space where the byte separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[b for b in range(256) if not is_word(b)]] = SPACE
    return table


# Words of letters, digits and non-ASCII characters.
ALNUM = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
# Words of anything but ASCII white space.
VISIBLE = _byte_table(lambda b: b not in b" \t\n\x0b\x0c\r")


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array, each of about ``size`` bytes; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array without nulls, and the offsets of its texts in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a piece, each followed by one space.

    Returns the bytes, the position of the space after each word, and the
    number of words before each text (one more entry than texts).
    """
    data, offsets = raw_bytes(pc.binary_join_element_wise(texts, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())))
    data = table[data]
    gap = data == SPACE
    keep = np.ones(len(gap), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    if len(gap):
        keep[0] = not gap[0]
    first = np.searchsorted(np.flatnonzero(keep & gap), offsets)
    flat = data[keep]
    return flat, np.flatnonzero(flat == SPACE), first


def lanes(data: np.ndarray, spare: int = 8) -> np.ndarray:
    """For each byte position, the eight bytes from there as one number (zeros beyond the end)."""
    padded = np.zeros(len(data) + spare + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray(shape=(len(data) + spare,), dtype="<u8", buffer=padded, strides=(1,))
