"""Counts of character and word kinds over stretches of a text."""

from __future__ import annotations

import numpy as np

KINDS = 7
SPACE, LOWER, UPPER, DIGIT, SYMBOL, MARK, OTHER = range(KINDS)


def _kinds() -> np.ndarray:
    kinds = np.full(256, MARK, np.uint8)
    for kind, members in ((SPACE, " \t\n\r\x0b\x0c"), (SYMBOL, "#*$%&|<>"), (DIGIT, "0123456789")):
        kinds[[ord(c) for c in members]] = kind
    kinds[[c for c in range(256) if chr(c).islower()]] = LOWER
    kinds[[c for c in range(256) if chr(c).isupper()]] = UPPER
    kinds[255] = OTHER
    return kinds


KIND_OF = _kinds()


def kind_counts(text: str, starts: np.ndarray) -> np.ndarray:
    """Characters of each kind in the stretches that begin at `starts`; one row a stretch.

    Characters beyond Latin-1 count as one kind. No stretch may be empty.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = KIND_OF[np.minimum(points, 255)]
    stretch = np.zeros(len(points), np.int64)
    stretch[starts[1:]] = KINDS
    return np.bincount(np.cumsum(stretch) + kinds, minlength=KINDS * len(starts)).reshape(-1, KINDS)


def describe(counts: np.ndarray, n_words: np.ndarray, n_distinct: np.ndarray) -> np.ndarray:
    """Features between about 0 and 1 from the counts of characters, words and distinct words."""
    ink = np.maximum(counts[:, 1:].sum(axis=1), 1)
    n = np.maximum(n_words, 1)
    shares = counts[:, 1:] / ink[:, None]
    return np.column_stack([
        np.ones(len(counts)), shares, np.minimum(shares * 8, 1), n_distinct / n, np.minimum(ink / n / 12, 1), np.log1p(n_words) / 8, (n_words > 3) * (n_distinct / n < 0.5),
    ])


FEATURES = describe(np.zeros((1, KINDS), np.int64), np.zeros(1), np.zeros(1)).shape[1]
