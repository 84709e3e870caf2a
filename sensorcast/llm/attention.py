"""A small causal self-attention model in numpy, over classes of subword ids.

Position i sees the class before its token and attends to the classes of up to
``WINDOW`` positions before it. Windows overlap: each scores its last ``STRIDE``
positions, so every token is scored once, with at least ``WINDOW - STRIDE`` classes
of context where the text has them. What lies before a text is padding that gets no
attention.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

WINDOW, STRIDE = 48, 32
WIDTH = 16  # of queries, keys and values
BATCH = 32  # windows worked on at a time; they fit in a core's cache


@dataclass
class Attention:
    """Weights. Tables have one row per class; the last row is padding.

    ``last`` stays as it is given: it comes from exact counts. The others are trained.
    """

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray  # bias by distance
    out: np.ndarray  # value -> logits
    last: np.ndarray  # class before -> logits

    @classmethod
    def start(cls, last: np.ndarray, seed: int = 0) -> Attention:
        """Small random weights on top of the logits that follow from the class before."""
        n = last.shape[1]
        some = np.random.default_rng(seed)
        table = lambda rows, columns: (0.1 * some.standard_normal((rows, columns))).astype(np.float32)
        return cls(table(n + 1, WIDTH), table(n + 1, WIDTH), table(n + 1, WIDTH), np.zeros(WINDOW, np.float32), table(WIDTH, n), last.astype(np.float32))

    def flat(self) -> np.ndarray:
        """The trained weights in one array."""
        return np.concatenate([getattr(self, name).ravel() for name in TRAINED])

    def like(self, flat: np.ndarray) -> Attention:
        """The same model with trained weights from one array."""
        parts, at = {}, 0
        for name in TRAINED:
            mine = getattr(self, name)
            parts[name] = flat[at : at + mine.size].reshape(mine.shape).astype(np.float32)
            at += mine.size
        return replace(self, **parts)


TRAINED = ("query", "key", "value", "distance", "out")


# Row i of a window is its position WINDOW - STRIDE + i; column j is position j.
_BACK = np.arange(WINDOW - STRIDE, WINDOW)[:, None] - np.arange(WINDOW)[None, :]


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text of each window, and the position in the text of its first scored token."""
    n = -(-lengths // STRIDE)
    text = np.repeat(np.arange(len(lengths)), n)
    return text, (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRIDE


class Texts:
    """Classes of texts that follow each other, laid out so that any window is one slice.

    Each text gets padding and the end class in front; reading past its end only
    touches positions that are not scored.
    """

    def __init__(self, classes: np.ndarray, lengths: np.ndarray, n_classes: int):
        front = WINDOW - STRIDE + 1
        self.lengths = lengths
        self.offsets = np.cumsum(lengths + front) - lengths - front
        self.flat = np.full(lengths.sum() + front * len(lengths) + WINDOW, n_classes, np.int32)
        self.flat[self.offsets + front - 1] = n_classes - 1
        self.flat[np.arange(len(classes)) + np.repeat(np.arange(1, len(lengths) + 1) * front, lengths)] = classes

    def windows(self, text: np.ndarray, at: np.ndarray):
        """The classes before each position, the classes to predict, and which of those exist."""
        start = (self.offsets[text] + at)[:, None]
        target = self.flat[start + WINDOW - STRIDE + 1 + np.arange(STRIDE)]
        real = at[:, None] + np.arange(STRIDE) < self.lengths[text][:, None]
        return self.flat[start + np.arange(WINDOW)], np.where(real, target, 0), real


def _attend(model: Attention, before: np.ndarray, exp):
    """Logits of the scored positions, with what the gradient needs."""
    # Values end in a one, which sums up the weights; padding has zeros only.
    values = np.concatenate([model.value, np.ones((len(model.value), 1), np.float32)], axis=1)
    values[-1] = 0
    now = before[:, WINDOW - STRIDE :]
    q, k, v = model.query[now], model.key[before], values[before]
    weight = q @ k.transpose(0, 2, 1)
    weight += np.where(_BACK >= 0, model.distance[np.maximum(_BACK, 0)], np.float32(-80))
    weight = exp(np.clip(weight, -80, 60, out=weight))
    weight *= _BACK >= 0
    mixed = weight @ v
    total = mixed[:, :, -1:]
    head = mixed[:, :, :-1] / total
    logits = model.last.take(now, axis=0)
    logits += (head.reshape(-1, WIDTH) @ model.out).reshape(logits.shape)
    return logits, (q, k, v, weight, total, head)


def _power(x: np.ndarray) -> np.ndarray:
    """exp(x), with straight lines between powers of two: written into the bits of the numbers, overwriting ``x``.

    Any positive function gives probabilities that sum to one; this one is several
    times as fast as exp.
    """
    x *= np.float32(2**23 / np.log(2))
    x += np.float32(127 * 2**23)
    return x.astype(np.int32).view(np.float32)


def text_scores(model: Attention, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each text's classes. Texts follow each other; each ends with the end class."""
    n_classes = model.last.shape[1]
    texts = Texts(classes, lengths, n_classes)
    text, at = windows(lengths)
    scores = np.zeros(len(text))
    ones = np.ones(n_classes, np.float32)
    for i in range(0, len(text), BATCH):
        mine = slice(i, i + BATCH)
        before, target, real = texts.windows(text[mine], at[mine])
        logits, _ = _attend(model, before, _power)
        odds = _power(np.clip(logits, -80, 60, out=logits)).reshape(-1, n_classes)
        share = odds[np.arange(len(odds)), target.ravel()] / (odds @ ones)
        scores[mine] = (np.log(share).reshape(real.shape) * real).sum(axis=1, dtype=np.float64)
    return np.bincount(text, scores, minlength=len(lengths))


def gradient(model: Attention, before: np.ndarray, target: np.ndarray, real: np.ndarray) -> Attention:
    """Gradient of the mean negative log probability of the scored positions, by the trained weights."""
    logits, (q, k, v, weight, total, head) = _attend(model, before, np.exp)
    n_classes = logits.shape[2]
    logits -= logits.max(axis=2, keepdims=True)
    p = np.exp(logits, out=logits)
    part = (real / np.float32(max(real.sum(), 1)))[:, :, None]
    p *= part / (p.reshape(-1, n_classes) @ np.ones(n_classes, np.float32)).reshape(part.shape)
    np.put_along_axis(p, target[:, :, None], np.take_along_axis(p, target[:, :, None], axis=2) - part, axis=2)
    v, known = v[:, :, :-1], v[:, :, -1:]
    share = weight * known.transpose(0, 2, 1) / total
    d_head = p @ model.out.T
    d_share = d_head @ v.transpose(0, 2, 1)
    d_weight = share * (d_share - (d_share * share).sum(axis=2, keepdims=True))

    def by_class(rows: np.ndarray, *parts: np.ndarray) -> np.ndarray:
        """Sums of the parts' rows by class, side by side."""
        order = np.argsort(rows.ravel(), kind="stable")
        present, first = np.unique(rows.ravel()[order], return_index=True)
        sums = np.zeros((n_classes + 1, WIDTH * len(parts)), np.float32)
        sums[present] = np.add.reduceat(np.concatenate([d.reshape(-1, WIDTH) for d in parts], axis=1)[order], first, axis=0)
        return sums

    keys_values = by_class(before, d_weight.transpose(0, 2, 1) @ q, share.transpose(0, 2, 1) @ d_head)
    return replace(
        model,
        query=by_class(before[:, WINDOW - STRIDE :], d_weight @ k),
        key=keys_values[:, :WIDTH],
        value=keys_values[:, WIDTH:],
        distance=np.bincount(np.maximum(_BACK, 0).ravel(), d_weight.sum(axis=0).ravel(), minlength=WINDOW),
        out=head.reshape(-1, WIDTH).T @ p.reshape(-1, n_classes),
    )


class Trainer:
    """Adam steps on batches of windows."""

    def __init__(self, model: Attention, rate: float = 0.01):
        self.model, self.weights, self.rate, self.steps = model, model.flat(), rate, 0
        self.mean, self.square = np.zeros_like(self.weights), np.zeros_like(self.weights)

    def step(self, before: np.ndarray, target: np.ndarray, real: np.ndarray) -> None:
        g = gradient(self.model, before, target, real).flat()
        self.steps += 1
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.01 * (g * g - self.square)
        move = (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)
        self.weights = self.weights - self.rate * move
        self.model = self.model.like(self.weights)
