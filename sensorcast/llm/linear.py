"""Linear models over hashed byte sequences of whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorcast.llm.words import lanes, pieces, raw_bytes

GRAM = 4  # bytes
BITS = 11  # of the hash
PIECE_BYTES = 1 << 20  # of text scored at a time; each byte takes a row of weights
_MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the byte sequence at every byte of a piece, and the offsets of its texts."""
    pad = GRAM - 1
    data, offsets = raw_bytes(pc.binary_join_element_wise(texts, pa.scalar(" " * pad, pa.large_string()), pa.scalar("", pa.large_string())))
    hashed = ((lanes(data)[: len(data)] & np.uint64((1 << 8 * GRAM) - 1)) * _MIX >> np.uint64(64 - BITS)).astype(np.int32)
    return hashed, offsets


def gram_shares(texts: pa.Array) -> np.ndarray:
    """Share of each bucket among a text's byte sequences, one row per text."""
    rows = [np.zeros((0, 1 << BITS), np.float32)]
    for piece in pieces(texts, PIECE_BYTES):
        hashed, offsets = hashed_grams(piece)
        for a, b in zip(offsets[:-1], offsets[1:]):
            rows.append((np.bincount(hashed[a:b], minlength=1 << BITS) / max(b - a, 1)).astype(np.float32)[None])
    return np.concatenate(rows)


@dataclass
class LinearModel:
    """Class scores: bias + mean weight of the text's byte sequences + weights of further features."""

    grams: np.ndarray  # bucket x class
    extra: np.ndarray  # further feature x class
    bias: np.ndarray

    def posteriors(self, texts: pa.Array, extra: np.ndarray | None = None) -> np.ndarray:
        """Probability of each class (column) for each text (row)."""
        out = [np.zeros((0, len(self.bias)))]
        for piece in pieces(texts, PIECE_BYTES):
            hashed, offsets = hashed_grams(piece)
            total = np.add.reduceat(self.grams[hashed], offsets[:-1], axis=0, dtype=np.float64)
            out.append(total / np.diff(offsets)[:, None])
        scores = np.concatenate(out) + self.bias
        if extra is not None:
            scores += extra @ self.extra
        return _softmax(scores)


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_linear(shares: np.ndarray, labels: np.ndarray, extra: np.ndarray | None = None, steps: int = 400, decay: float = 1e-4) -> LinearModel:
    """Softmax regression on soft labels (rows that sum to 1), by Adam on all rows at once."""
    extra = np.zeros((len(shares), 0)) if extra is None else extra
    scale = 1 / np.sqrt(shares.mean(axis=0) + 1e-5)  # rare sequences count for more
    x = np.concatenate([shares * scale, extra, np.ones((len(shares), 1))], axis=1).astype(np.float32)
    labels = labels.astype(np.float32)
    w = np.zeros((x.shape[1], labels.shape[1]), np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        gradient = x.T @ (_softmax(x @ w) - labels) / len(x) + decay * w
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    n = shares.shape[1]
    return LinearModel((w[:n] * scale[:, None]).astype(np.float32), w[n:-1].astype(float), w[-1].astype(float))
