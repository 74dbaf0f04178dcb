"""Toxicity: cumulative-link ordinal regression over the words of a text.

Features are the distinct words and their beginnings, so that an inflected insult
counts as one. Severity has ordered grades 0 to 3. One weight per feature is shared by
all thresholds, so P(grade >= k) = sigmoid(features . weights - threshold k), and the
reported severity is the sum of these chances. Grade 0 is a document labelled
harmless. Labelled toxic documents are graded by how many distinct words typical of
toxic documents they hold: 1, then GRADE_STEPS.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.llm.texts import columns_of, give_memory_back, ids_and_bytes, labelled_sample, whole_text

MAX_LABELLED = 20_000
PREFIXES = (5, 7)
# Chi-square that a feature's tie to the label must reach; below it, chance explains most of them.
CLEAR = 12
GRADE_STEPS = (2, 4)
_EDGES = bytes(c for c in range(33, 127) if not chr(c).isalnum())


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[bytes, float] = field(default_factory=dict)
    thresholds: tuple[float, ...] = (9.0, 10.0, 11.0)

    def chances(self, text: bytes) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ..."""
        known = self.weights
        total = sum(known[f] for f in features(text) if f in known)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - total, -30, 30)))


def distinct_words(text: bytes) -> set[bytes]:
    return {w.strip(_EDGES) for w in set(text.lower().split())} - {b""}


def parts(word: bytes) -> list[bytes]:
    """The word and its beginnings, each marked with its length."""
    return [word, *(word[:n] + b"*%d" % n for n in PREFIXES if len(word) >= n)]


def features(text: bytes) -> set[bytes]:
    return {f for w in distinct_words(text) for f in parts(w)}


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, l2: float = 3e-5, steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by full-batch adaptive gradient descent.

    (rows, columns) are the set cells of a 0/1 matrix with one row per grade.
    """
    levels = 3
    shared, first, gaps = np.zeros(width), 2.0, np.zeros(levels - 1)
    moments = [np.zeros(width + levels), np.zeros(width + levels)]
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        total = np.bincount(rows, shared[columns], len(grades))
        passed = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -30, 30)))
        # P(grade = g) is the drop between neighbouring thresholds; its log's slope by the total is below.
        chance = np.hstack([np.ones((len(grades), 1)), passed, np.zeros((len(grades), 1))])
        at = np.arange(len(grades))
        upper, lower = chance[at, grades], chance[at, grades + 1]
        gap = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / gap, lower * (1 - lower) / gap
        by_threshold = np.zeros((len(grades), levels + 2))
        by_threshold[at, grades] += up
        by_threshold[at, grades + 1] -= down
        by_threshold = by_threshold[:, 1:-1].sum(0) / len(grades)
        slope = np.concatenate(
            [
                np.bincount(columns, (down - up)[rows], width) / len(grades) + l2 * shared,
                [by_threshold.sum()],
                np.exp(gaps) * by_threshold[::-1].cumsum()[::-1][1:],
            ]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        shared, first, gaps = shared - move[:width], first - move[width], gaps - move[width + 1 :]
    return shared, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> SeverityModel:
    """Learns from `labels.toxic` (0 or 1) over at most `max_rows` labelled documents.

    The features used are all that are clearly tied to the label in these documents.
    Without labelled toxic documents nothing is learnt and every severity is near 0.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows).select("text", "label")

    def split(batches):
        for texts, marks in columns_of(batches, "text", "label"):
            found = pa.array([list(features(t)) for t in texts], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([found, pa.array(marks, pa.int32())], ["features", "label"])

    present = sample.mapInArrow(split, "features array<binary>, label int")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return SeverityModel()
    rate = (F.col("bad") + 0.1) / (toxic + 0.2)
    usual = (F.col("good") + 0.1) / (clean + 0.2)
    expected = (F.col("bad") + F.col("good")) * toxic / (toxic + clean)
    surplus = F.col("bad") - expected
    tells = (
        present.select(F.explode("features").alias("feature"), "label")
        .groupBy("feature")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .where((F.col("bad") + F.col("good") >= 3) & (surplus * surplus >= CLEAR * expected))
        .select("feature", "bad", F.log(rate / usual).alias("odds"))
        .orderBy("feature")
        .collect()
    )
    place = {bytes(r["feature"]): i for i, r in enumerate(tells)}
    typical = {bytes(r["feature"]) for r in tells if r["bad"] >= 3 and r["odds"] > 2.5}

    def grade(text: bytes) -> int:
        """Of a document labelled toxic."""
        insults = sum(not typical.isdisjoint(parts(w)) for w in distinct_words(text))
        return 1 + sum(insults >= step for step in GRADE_STEPS)

    def known(batches):
        for texts, marks in columns_of(batches, "text", "label"):
            found = [sorted(place[f] for f in features(t) if f in place) for t in texts]
            grades = [grade(t) if m else 0 for t, m in zip(texts, marks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), pa.array(grades, pa.int32())], ["at", "grade"]
            )

    rows = sample.mapInArrow(known, "at array<int>, grade int").toArrow()
    found, grades = rows.column("at").to_pylist(), np.array(rows.column("grade").to_pylist())
    owners = np.repeat(np.arange(len(found)), [len(at) for at in found])
    columns = np.array([c for at in found for c in at], int)
    weights, thresholds = fit_ordinal(owners, columns, grades, len(place))
    return SeverityModel({w: float(weights[i]) for w, i in place.items()}, tuple(map(float, thresholds)))


def score_toxicity(docs: DataFrame, model: SeverityModel, reject_at: float = 0.5) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3), toxic_chance and toxic (chance at `reject_at` or above) per row.

    NULL and empty texts have no words and so the lowest severity. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # it came from `max_rows` documents

    def scored(batches):
        for ids, texts in columns_of(batches, "doc_id", "text"):
            chances = np.array([shared.value.chances(t) for t in texts]).reshape(len(texts), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(chances.sum(1)), pa.array(chances[:, 0])],
                ["doc_id", "severity", "toxic_chance"],
            )

    out = ids_and_bytes(docs).mapInArrow(scored, "doc_id long, severity double, toxic_chance double")
    return out.withColumn("toxic", F.col("toxic_chance") >= reject_at)


def drop_toxic(docs: DataFrame, model: SeverityModel, reject_at: float = 0.5) -> DataFrame:
    """`docs`, with all its columns, less the rows whose text is rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def harmless(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One text at a time: a batch of long texts takes much room as it is.
        for texts in batches:
            yield pa.array([bool(shared.value.chances(t.as_py())[0] < reject_at) for t in texts], pa.bool_())
        give_memory_back()

    return docs.where(harmless(whole_text().cast("binary")))
