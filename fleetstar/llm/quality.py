"""Document quality: hashed word n-gram logistic regression with follow-the-regularised-leader updates.

A text's features are its words, pairs of neighbouring words, and the same two
over word shapes (letters, capitals, digits and punctuation only), hashed into
2**BITS weights. The model is fitted on a bounded sample of labelled documents
and sent to every task, whose work is one sparse dot product per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.llm.texts import columns_of, follow, hash_words, ids_and_bytes, labelled_sample, mix

BITS = 20
MAX_LABELLED = 16_000

_SHAPES = bytearray(range(256))
_SHAPES[ord("a") : ord("z") + 1] = b"x" * 26
_SHAPES[ord("A") : ord("Z") + 1] = b"X" * 26
_SHAPES[ord("0") : ord("9") + 1] = b"9" * 10
_SHAPES[128:] = b"x" * 128
_SHAPES = bytes(_SHAPES)


def features(text: bytes) -> np.ndarray:
    """Distinct feature numbers of a text; 0, the bias, is always among them."""
    parts = []
    for salt, words in enumerate((text.lower().split(), text.translate(_SHAPES).split())):
        h = hash_words(words) + np.uint64(salt)
        pairs = follow(h[:-1], h[1:])
        if not salt:  # a word said twice in a row is one feature, whatever the word
            pairs[h[:-1] == h[1:]] = 1
        parts += [mix(h), pairs]
    found = np.unique(np.concatenate(parts) >> np.uint64(64 - BITS))
    return np.concatenate([[0], found[found > 0]]).astype(np.int32)


@dataclass(frozen=True)
class LeaderRates:
    """Step size, and the L1 and L2 strengths that keep rare features at zero."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 3


def fit(examples: list[tuple[np.ndarray, int]], rates: LeaderRates = LeaderRates()) -> np.ndarray:
    """Weights after `passes` over the examples, each used as soon as it is seen."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - rates.l1, 0)
        return -shrunk / ((rates.beta + np.sqrt(ni)) / rates.alpha + rates.l2)

    for _ in range(rates.passes):
        for at, label in examples:
            value = 1 / np.sqrt(len(at))
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            slope = (1 / (1 + np.exp(-np.clip(w.sum() * value, -30, 30))) - label) * value
            grown = ni + slope * slope
            z[at] = zi + slope - (np.sqrt(grown) - np.sqrt(ni)) / rates.alpha * w
            n[at] = grown
    return weights(z, n).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> np.ndarray:
    """Weights learnt from `labels.quality` (0 or 1) over at most `max_rows` labelled documents.

    Without any labelled document every weight is 0 and every score 0.5.
    """

    def extract(batches):
        for ids, texts, marks in columns_of(batches, "doc_id", "text", "label"):
            found = pa.array([features(t) for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), found, pa.array(marks, pa.int32())], ["doc_id", "at", "label"]
            )

    sample = labelled_sample(docs, labels, "quality", max_rows)
    rows = sample.mapInArrow(extract, "doc_id long, at array<int>, label int").toArrow().sort_by("doc_id")
    marks = rows.column("label").to_pylist()
    examples = [(np.asarray(at.values), mark) for at, mark in zip(rows.column("at"), marks)]
    # Updates depend on the order of the examples: shuffled, but alike at every run.
    return fit([examples[i] for i in np.random.default_rng(7).permutation(len(examples))])


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 at `threshold` or above) for every row.

    A NULL or empty text is scored by the bias alone. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB, set by BITS

    def scored(batches):
        w = shared.value
        for ids, texts in columns_of(batches, "doc_id", "text"):
            found = [features(t) for t in texts]
            raw = np.array([w[at].sum() / np.sqrt(len(at)) for at in found], float)
            out = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out)], ["doc_id", "score"])

    out = ids_and_bytes(docs).mapInArrow(scored, "doc_id long, score double")
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
