"""A gapped string kernel on words and a support vector machine on its landmarks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LETTERS = 32  # classes: 0 nothing, 1-26 a-z, 27-30 other letters, 31 start of a word
LONGEST = 24  # letters of a word that a row of codes holds; longer words take several rows
DECAY = 0.5
# Places of the second and third letter after the first one: up to two letters may lie between them.
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]


def codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of lower-case words, ``LONGEST`` per row, and each row's word.
    Rows of one word overlap by four letters, so that no subsequence is lost."""
    text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    length = np.fromiter(map(len, words), np.int64, len(words))
    step = LONGEST - 5
    rows = np.maximum(1, -(-(length - 4) // step))
    of = np.repeat(np.arange(len(words)), rows)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(rows) - rows, rows)
    start = (np.cumsum(length) - length)[of] + nth * step
    at = start[:, None] + np.arange(LONGEST - 1)
    inside = at < np.cumsum(length)[of][:, None]
    small = np.where((text >= 97) & (text <= 122), text - 96, 27 + text % 4)
    found = np.where(inside, small[np.minimum(at, max(0, len(text) - 1))], 0) if len(text) else np.zeros(at.shape, np.int64)
    return np.concatenate([np.where(nth == 0, 31, 0)[:, None], found], axis=1), of


def subsequences(table: np.ndarray):
    """For each way to pick three letters with gaps: their number in base 32 at
    every place, -1 where a letter is missing, and the weight of the gap."""
    for second, third in GAPS:
        a, b, c = table[:, :-third], table[:, second:second - third], table[:, third:]
        yield np.where((a > 0) & (b > 0) & (c > 0), (a * LETTERS + b) * LETTERS + c, -1), DECAY ** (third - 2)


def match(words: list[str], weights: np.ndarray, at_once: int = 10_000) -> np.ndarray:
    """Sum of the weights of all subsequences of each word; ``weights`` has a row
    for each subsequence and a last one for none.  Words are taken in portions, so
    that memory doesn't grow with their number."""
    out = np.zeros((len(words),) + weights.shape[1:], np.float32)
    for start in range(0, len(words), at_once):
        table, of = codes(words[start:start + at_once])
        total = np.zeros((len(table),) + weights.shape[1:], np.float32)
        for found, weight in subsequences(table):
            for place in found.T:
                total += np.float32(weight) * weights[place]
        np.add.at(out, of + start, total)
    return out


def profiles(words: list[str]) -> np.ndarray:
    """Feature vectors of the kernel, one column per word."""
    table, of = codes(words)
    out = np.zeros((LETTERS**3 + 1, len(words)), np.float32)
    for found, weight in subsequences(table):
        np.add.at(out, (found, of[:, None]), np.float32(weight))
    out[-1] = 0
    return out


@dataclass(frozen=True)
class WordScorer:
    """The decision function of a kernel machine.  It is linear in the kernel's
    features, so the landmarks add up to one weight per subsequence."""

    weights: np.ndarray
    bias: float

    def __call__(self, words: list[str]) -> np.ndarray:
        return match(words, self.weights) + self.bias


class Landmarks:
    """Nystroem map: words as vectors whose products approximate the kernel."""

    def __init__(self, words: list[str]):
        columns = profiles(words)
        values, vectors = np.linalg.eigh((columns.T @ columns).astype(np.float64))
        keep = values > values.max() * 1e-6
        self.project = vectors[:, keep] / np.sqrt(values[keep])
        self.table = (columns @ self.project).astype(np.float32)

    def __call__(self, words: list[str]) -> np.ndarray:
        return match(words, self.table).astype(np.float64)

    def scorer(self, direction: np.ndarray, bias: float) -> WordScorer:
        return WordScorer((self.table @ direction).astype(np.float32), float(bias))


def fit_svm(x: np.ndarray, positive: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 30):
    """Linear support vector machine with squared hinge loss, by Newton steps over
    the examples within the margin."""
    x, sign = np.column_stack([x, np.ones(len(x))]), np.where(positive, 1.0, -1.0)
    ridge, w = np.full(x.shape[1], penalty), np.zeros(x.shape[1])
    ridge[-1] = 1e-9
    weight, active = weight / weight.sum(), None
    for _ in range(steps):
        inside = sign * (x @ w) < 1
        if active is not None and (inside == active).all():
            break
        active, part = inside, x[inside]
        scaled = part * weight[inside, None]
        w = np.linalg.solve(part.T @ scaled + np.diag(ridge), scaled.T @ sign[inside])
    return w[:-1], w[-1]
