"""Quality rules: length and repetition limits, then content lines found by a conditional random field."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from crashscope.llm.shared import labelled_texts, words
from crashscope.llm.text_features import FEATURES, SYMBOL, describe, kind_counts

RULES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, content_lines array<int>"
)


def apply_line_rules(documents: DataFrame, labels: DataFrame, least_content: float = 0.5, fit_documents: int = 1500) -> DataFrame:
    """Quality counts of every text and whether the document is kept.

    A text fails the base rules with under 50 words, or when over half of its words lie in three-word
    windows that it repeats. Otherwise Viterbi decoding marks each line as content or boilerplate, and
    the text is kept if content lines hold at least `least_content` of its words. `content_lines` lists
    the content lines, from 0. The field is fitted to at most `fit_documents` documents with a quality
    label; without any, every line counts as content. A null text has no words and fails.
    """
    field = fit_line_field(labelled_texts(documents, labels, "quality", fit_documents))

    def rule(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *text_rules(text, field, least_content)) for doc_id, text in zip(batch["doc_id"].array, batch["text"])]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RULES.split(", ")]).astype({"doc_id": "Int64"})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(rule, RULES)


def text_rules(text: str, field: LineField, least_content: float) -> tuple:
    lines = text.split("\n")
    per_line = [words(line) for line in lines]
    every = [word for line in per_line for word in line]
    filled = [line for line, found in zip(lines, per_line) if found]
    repeated = repeated_window_words(every)
    features, kinds = line_features(text, lines, per_line)
    failed = len(every) < 50 or 100 * repeated > 50 * len(every)
    content = field.decode(features)
    share = sum(len(found) for found, is_content in zip(per_line, content) if is_content) / max(len(every), 1)
    return (
        len(every), sum(map(len, every)), int(kinds[:, SYMBOL].sum()), len(filled) - len(set(filled)), repeated,
        failed, not failed and share >= least_content, share, [i for i, is_content in enumerate(content) if is_content and per_line[i]],
    )


def repeated_window_words(every: list[str]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = list(zip(every, every[1:], every[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def line_features(text: str, lines: list[str], per_line: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Features and character counts of each line; its line break belongs to it."""
    starts = np.cumsum([0] + [len(line) + 1 for line in lines[:-1]])
    kinds = kind_counts(text + "\n", starts)
    return describe(kinds, np.array([len(x) for x in per_line]), np.array([len(set(x)) for x in per_line])), kinds


class LineField:
    """A linear-chain conditional random field over lines with states boilerplate (0) and content (1)."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps  # score of content over boilerplate a feature; [from, to]

    def decode(self, features: np.ndarray) -> list[bool]:
        """The likeliest states of the lines of one text; ties go to content."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        boiler, content, back = 0.0, 0.0, []
        for score in (features @ self.weights).tolist():
            from_content = (boiler + s00 < content + s10, boiler + s01 <= content + s11)
            back.append(from_content)
            boiler, content = max(boiler + s00, content + s10), max(boiler + s01, content + s11) + score
        state, states = content >= boiler, []
        for from_content in reversed(back):
            states.append(state)
            state = from_content[state]
        return states[::-1]


def fit_line_field(labelled: list[tuple[str, int]], sweeps: int = 2, steps: int = 50) -> LineField:
    """Fit the field to whole texts labelled good (1) or poor (0).

    Lines of good texts start as content, those of poor texts as boilerplate. After each sweep of
    gradient ascent on the conditional likelihood, lines of poor texts that decode as content become so:
    a poor text may hold good lines.
    """
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    if len({label for _, label in labelled}) < 2:
        return field
    features, states = [], []
    for text, label in labelled:
        lines = text.split("\n")
        features.append(line_features(text, lines, [words(line) for line in lines])[0])
        states.append(np.full(len(lines), label))
    longest = max(map(len, features))
    x = np.zeros((len(features), longest, FEATURES))
    there = np.zeros((len(features), longest), bool)
    for i, rows in enumerate(features):
        x[i, : len(rows)], there[i, : len(rows)] = rows, True
    good = np.array([label for _, label in labelled])
    weight = np.where(good == 1, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))  # both kinds count alike
    for _ in range(sweeps):
        y = np.zeros((len(features), longest), np.int64)
        for i, rows in enumerate(states):
            y[i, : len(rows)] = rows
        field = _ascend(field, x, there, y, weight, steps)
        states = [old if label else np.array(field.decode(rows), np.int64) for rows, old, label in zip(features, states, good)]
    return field


def _ascend(field: LineField, x: np.ndarray, there: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int) -> LineField:
    """Gradient ascent with momentum; forward and backward sums run over all texts at once."""
    w, t = field.weights.copy(), field.steps.copy()
    speed_w, speed_t = np.zeros_like(w), np.zeros_like(t)
    n, longest = there.shape
    per_line = (weight / there.sum(axis=1))[:, None]
    for _ in range(steps):
        score = np.stack([np.zeros((n, longest)), x @ w], axis=2)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for i in range(1, longest):
            ahead[:, i] = score[:, i] + np.logaddexp(ahead[:, i - 1, :1] + t[0], ahead[:, i - 1, 1:] + t[1])
            j = longest - 1 - i
            next_up = score[:, j + 1] + behind[:, j + 1]
            step = np.logaddexp(t[:, 0] + next_up[:, :1], t[:, 1] + next_up[:, 1:])
            behind[:, j] = np.where(there[:, j + 1, None], step, 0)
        total = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)[:, None]
        content = np.exp(np.where(there, ahead[:, :, 1] + behind[:, :, 1] - total, -np.inf))
        gain_w = np.einsum("nl,nlf->f", np.where(there, y - content, 0) * per_line, x) - 1e-4 * w
        gain_t = np.zeros((2, 2))
        both = there[:, 1:] * per_line
        for a in range(2):
            for b in range(2):
                seen = (y[:, :-1] == a) & (y[:, 1:] == b)
                likely = np.exp(np.where(there[:, 1:], ahead[:, :-1, a] + t[a, b] + score[:, 1:, b] + behind[:, 1:, b] - total, -np.inf))
                gain_t[a, b] = (both * (seen - likely)).sum() - 1e-2 * t[a, b]
        speed_w, speed_t = 0.9 * speed_w + 2.0 * gain_w, 0.9 * speed_t + 2.0 * gain_t
        w, t = w + speed_w, t + speed_t
    return LineField(w, t)
