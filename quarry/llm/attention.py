"""A small causal self-attention language model in NumPy.

One attention layer and one hidden layer predict the class of the next token.  Which input
row and which class a token has is up to the caller; the last of each is the edge of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WIDTH = 24
HIDDEN = 32
CONTEXT = 16
STEP = 32
BATCH = 48


def new_weights(rows: int, start: np.ndarray) -> list[np.ndarray]:
    """Token rows, places, query, key, value, hidden layer in and out, class weights and shifts.

    ``start`` has the log share of each class, which the model gives before it has learned."""
    rng = np.random.default_rng(8)
    shapes = [(rows, WIDTH), (CONTEXT + STEP, WIDTH), (WIDTH, WIDTH), (WIDTH, WIDTH), (WIDTH, WIDTH),
              (WIDTH, HIDDEN), (HIDDEN, WIDTH)]
    weights = [(rng.normal(size=s) / np.sqrt(WIDTH)).astype(np.float32) for s in shapes]
    return [*weights, np.zeros((WIDTH, len(start)), np.float32), start.astype(np.float32)]


class Windows(NamedTuple):
    """Windows of ``CONTEXT + STEP`` tokens over texts; the last ``STEP`` places predict.

    Every token of every text, and its end, is predicted in exactly one window.
    """

    inputs: np.ndarray    # position in the stream
    real: np.ndarray      # False before the start of a text
    targets: np.ndarray   # position in the stream
    scored: np.ndarray    # False after the end of a text
    text: np.ndarray


def cut_windows(lengths: np.ndarray) -> Windows:
    """Windows over a stream in which text i has ``lengths[i]`` tokens after one edge, and an
    edge ends the stream."""
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])
    per_text = -(-(lengths + 1) // STEP)
    text = np.repeat(np.arange(len(lengths)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    inputs = (begin[text] + number * STEP)[:, None] + np.arange(-CONTEXT, STEP)
    targets = inputs[:, CONTEXT:] + 1
    return Windows(np.clip(inputs, 0, begin[-1]), (inputs >= begin[text][:, None]) & (inputs < begin[text + 1][:, None]),
                   np.minimum(targets, begin[-1]), targets <= begin[text + 1][:, None], text)


_AHEAD = np.triu(np.full((CONTEXT + STEP, CONTEXT + STEP), -1e9, np.float32), 1)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` as a single product, not one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _exponentials(x: np.ndarray) -> None:
    """Exponentials in place. Scores stay far below the limit, which only keeps sums finite."""
    np.minimum(x, 60, out=x)
    np.exp(x, out=x)


def _forward(weights: list[np.ndarray], rows: np.ndarray, real: np.ndarray) -> tuple:
    tokens, places, query, key, value, inner, outer, classes, shift = weights
    x = tokens[rows] + places
    last = np.ascontiguousarray(x[:, CONTEXT:])
    q, k, v = _times(last, query * np.float32(WIDTH ** -0.5)), _times(x, key), _times(x, value)
    near = q @ k.transpose(0, 2, 1)
    near += _AHEAD[CONTEXT:]
    near += np.where(real, np.float32(0), np.float32(-1e9))[:, None]
    _exponentials(near)
    near /= _times(near, np.ones((CONTEXT + STEP, 1), np.float32))
    seen = last + near @ v
    hidden = np.maximum(_times(seen, inner), 0)
    out = seen + _times(hidden, outer)
    logits = out.reshape(-1, WIDTH) @ classes
    logits += shift
    return x, q, k, v, near, seen, hidden, out, logits


def log_probabilities(weights: list[np.ndarray], rows: np.ndarray, groups: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each token's class after the tokens before it in its
    text. ``rows`` and ``groups`` are a stream with an edge before each text and at the end.
    The first edge has 0; later edges end a text."""
    cut = cut_windows(lengths)
    found = np.zeros(len(rows), np.float32)
    for at in range(0, len(cut.text), BATCH):
        part = slice(at, at + BATCH)
        logits = _forward(weights, rows[cut.inputs[part]], cut.real[part])[-1]
        to, scored = cut.targets[part].ravel(), cut.scored[part].ravel()
        chosen = np.minimum(logits[np.arange(len(logits)), groups[to]], 60)
        _exponentials(logits)
        chosen -= np.log(logits @ np.ones(logits.shape[1], np.float32))
        found[to[scored]] = chosen[scored]
    return found


class Trainer:
    """Adam over batches of windows."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights = [w.copy() for w in weights]
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]
        self.steps, self.rate = 0, rate

    def learn(self, rows: np.ndarray, groups: np.ndarray, lengths: np.ndarray) -> None:
        cut = cut_windows(lengths)
        for at in range(0, len(cut.text), BATCH):
            part = slice(at, at + BATCH)
            self._step(self._slopes(rows[cut.inputs[part]], cut.real[part], groups[cut.targets[part]].ravel(),
                                    cut.scored[part].ravel()))

    def _slopes(self, rows: np.ndarray, real: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> list[np.ndarray]:
        tokens, places, query, key, value, inner, outer, classes, shift = self.weights
        x, q, k, v, near, seen, hidden, out, error = _forward(self.weights, rows, real)
        _exponentials(error)
        error /= _times(error, np.ones((error.shape[1], 1), np.float32))
        error[np.arange(len(error)), targets] -= 1
        error *= (scored / max(scored.sum(), 1)).astype(np.float32)[:, None]
        flat = lambda a: a.reshape(-1, a.shape[-1])
        d_out = (error @ classes.T).reshape(out.shape)
        d_hidden = _times(d_out, outer.T) * (hidden > 0)
        d_seen = d_out + _times(d_hidden, inner.T)
        d_near = d_seen @ v.transpose(0, 2, 1)
        d_near -= np.einsum("ijk,ijk->ij", d_near, near)[..., None]
        d_near *= near
        d_q, d_k, d_v = d_near @ k * np.float32(WIDTH ** -0.5), d_near.transpose(0, 2, 1) @ q, near.transpose(0, 2, 1) @ d_seen
        d_x = _times(d_k, key.T) + _times(d_v, value.T)
        d_x[:, CONTEXT:] += d_seen + _times(d_q, query.T)
        d_tokens = np.stack([np.bincount(rows.ravel(), flat(d_x)[:, i], len(tokens)) for i in range(WIDTH)], 1)
        return [d_tokens.astype(np.float32), d_x.sum(0), flat(x[:, CONTEXT:]).T @ flat(d_q), flat(x).T @ flat(d_k),
                flat(x).T @ flat(d_v), flat(seen).T @ flat(d_hidden), flat(hidden).T @ flat(d_out),
                flat(out).T @ error, error.sum(0)]

    def _step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.99 ** self.steps)) + 1e-8)
