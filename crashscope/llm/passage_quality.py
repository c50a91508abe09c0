"""A quality classifier that weighs a document's passages by learned attention."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crashscope.llm.shared import labelled_texts
from crashscope.llm.text_features import FEATURES, describe, kind_counts


def score_quality(documents: DataFrame, labels: DataFrame, fit_documents: int = 2000, passage: int = 800) -> DataFrame:
    """Columns doc_id and score (0 to 1; higher: good quality is likelier) for every document.

    The model is fitted to at most `fit_documents` documents that `labels` marks by quality; only their
    texts are its input. A text is encoded in passages of about `passage` characters, all of them. An empty or
    null text is one passage without features. Without labels of both kinds every score is 0.5.
    """
    model = fit_passages([(encode_passages(text, passage), label) for text, label in labelled_texts(documents, labels, "quality", fit_documents)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = [encode_passages(text, passage) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(encoded) if encoded else []})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")


def keep_good(documents: DataFrame, labels: DataFrame, least_score: float = 0.5, fit_documents: int = 2000, passage: int = 800) -> DataFrame:
    """The rows of `documents` whose own text scores `least_score` or more, by the model of `score_quality`."""
    model = fit_passages([(encode_passages(text, passage), label) for text, label in labelled_texts(documents, labels, "quality", fit_documents)])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score([encode_passages(text or "", passage) for text in batch.column("text").to_pylist()])
                yield batch.filter(pa.array(scores >= least_score))

    return documents.mapInArrow(keep, documents.schema)


def encode_passages(text: str, passage: int) -> np.ndarray:
    """One row of features a passage; a passage ends at the first space after `passage` characters."""
    starts, end = [0], text.find(" ", passage)
    while end >= 0 and end + 1 < len(text):
        starts.append(end + 1)
        end = text.find(" ", end + 1 + passage)
    parts = [text[a:b].split() for a, b in zip(starts, [*starts[1:], None])]
    counts = kind_counts(text or " ", np.array(starts))
    return describe(counts, np.array([len(x) for x in parts]), np.array([len(set(x)) for x in parts]))


class PassageModel:
    """Gated attention over encoded passages.

    h = tanh(x E); attention = softmax over passages of (tanh(h V) * sigmoid(h U)) a; the score is the
    logistic function of the attention-weighted mean of h.
    """

    def __init__(self, hidden: int = 12, gates: int = 8, seed: int = 3) -> None:
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "E": draw(0, 0.5, (FEATURES, hidden)), "V": draw(0, 0.5, (hidden, gates)), "U": draw(0, 0.5, (hidden, gates)),
            "a": np.zeros(gates), "c": np.zeros(hidden), "b": np.zeros(1),
        }

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for passages `x` of documents that begin at `starts`."""
        w, sizes = self.weights, np.diff(starts, append=len(x))
        h = np.tanh(x @ w["E"])
        left, gate = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["U"])))
        raw = (left * gate) @ w["a"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(pooled @ w["c"] + w["b"][0])))
        return {"h": h, "left": left, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        return self.forward(*_joined(documents))["score"]


def _joined(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(documents), np.cumsum([0] + [len(x) for x in documents[:-1]])


def fit_passages(labelled: list[tuple[np.ndarray, int]], steps: int = 250, rate: float = 0.04) -> PassageModel:
    """Fit by Adam on the mean log-loss, with good and poor documents weighing alike."""
    model = PassageModel()
    y = np.array([label for _, label in labelled], float)
    if len(set(y.tolist())) < 2:
        return model
    x, starts = _joined([rows for rows, _ in labelled])
    sizes = np.diff(starts, append=len(x))
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    w, first, second = model.weights, {}, {}
    for step in range(1, steps + 1):
        f = model.forward(x, starts)
        error = weight * (f["score"] - y)
        to_pooled = np.repeat(error[:, None] * w["c"], sizes, axis=0)
        to_attention = (to_pooled * f["h"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["attention"] * to_attention, starts), sizes)
        to_raw = (f["attention"] * (to_attention - mean))[:, None]
        to_left = to_raw * w["a"] * f["gate"] * (1 - f["left"] ** 2)
        to_gate = to_raw * w["a"] * f["left"] * f["gate"] * (1 - f["gate"])
        to_h = f["attention"][:, None] * to_pooled + to_left @ w["V"].T + to_gate @ w["U"].T
        slopes = {
            "E": x.T @ (to_h * (1 - f["h"] ** 2)), "V": f["h"].T @ to_left, "U": f["h"].T @ to_gate,
            "a": (to_raw * f["left"] * f["gate"]).sum(axis=0), "c": f["pooled"].T @ error, "b": np.array([error.sum()]),
        }
        for name, slope in slopes.items():
            slope = slope + 1e-4 * w[name]
            first[name] = 0.9 * first.get(name, 0) + 0.1 * slope
            second[name] = 0.999 * second.get(name, 0) + 0.001 * slope**2
            w[name] = w[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model
