"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by how often they occur. Each of SAMPLES samples
draws, for every word, a position from gamma and uniform variables that depend
only on the word and the sample's number, and keeps the word with the smallest. Two texts keep
the same word at the same level with a chance equal to their generalised Jaccard
likeness (sum of smaller weights over sum of larger), so the share of equal cells
in two fingerprints estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.llm.texts import MIX, hash_words, mix, whole_text

SAMPLES = 64
# Text handled by one task of the neighbour comparison, in characters.
BUCKET_CHARS = 4_000_000
_STEPS = 1 << 16


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of gamma(2, 1), whose distribution function is 1 - exp(-x)(1 + x), at the middle of each step."""
    x = np.concatenate([np.geomspace(1e-6, 1e-2, 20_000), np.linspace(1e-2, 30, 400_000)[1:]])
    return np.interp((np.arange(_STEPS) + 0.5) / _STEPS, -np.expm1(-x) - x * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)
_SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * MIX)
_LOW = np.uint64(_STEPS - 1)


def fingerprint(text: bytes) -> np.ndarray:
    """SAMPLES cells of 16 bits; all zero for a text without words."""
    words, weights = np.unique(hash_words(text.lower().split()), return_counts=True)
    best = np.full(SAMPLES, np.inf, np.float32)
    cells = np.zeros(SAMPLES, np.uint16)
    for at in range(0, len(words), 4096):  # a very long text takes no more memory than 4096 words
        part = words[at : at + 4096, None]
        draw = mix(part ^ _SALTS)
        rate = _GAMMA[draw & _LOW]
        shift = ((draw >> np.uint64(16)) & _LOW).astype(np.float32) / _STEPS
        level = np.floor(np.log(weights[at : at + 4096, None]).astype(np.float32) / rate + shift)
        height = _LOG_GAMMA[(draw >> np.uint64(32)) & _LOW] - rate * (level - shift + 1)
        lowest = height.argmin(0)
        here = np.arange(SAMPLES)
        better = height[lowest, here] < best
        best[better] = height[lowest, here][better]
        kept = mix(draw[lowest, here] + level[lowest, here].astype(np.int64).astype(np.uint64) * MIX)
        cells[better] = (kept >> np.uint64(48)).astype(np.uint16)[better]
    return cells


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.mean(a == b))


def _edited(text: str, following: str) -> str:
    """The last quarter of the text replaced by the first characters of the following one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compare(rows: Iterable[tuple[int, bool, int | None, str]]) -> Iterator[tuple]:
    """Rows (bucket, ghost, id, text) sorted by bucket, ghost, id: each real row against the one that follows it."""
    last = None
    for bucket, ghost, doc_id, text in rows:
        data = text.encode("utf-8", "replace")
        own = fingerprint(data)
        if last and last[0] == bucket:
            yield _compared(*last[1:], text, own)
            last = None
        if not ghost:
            last = (bucket, doc_id, text, own)
        elif last is None:
            continue  # further ghosts of the same bucket


def _compared(doc_id, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    edited = _edited(text, following).encode("utf-8", "replace")
    edited_own = fingerprint(edited)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited).hexdigest(),
        own.astype(">u2").tobytes().hex(),
        edited_own.astype(">u2").tobytes().hex(),
        likeness(own, edited_own),
        likeness(own, next_own),
    )


SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, which ends like the next document begins.

    Documents follow each other by ascending id, the first one after the last. A NULL text
    is empty; two texts without words are wholly alike. Rows that share an id follow each
    other by text; rows without an id come first.

    The order is cut into buckets at ids that exist. A bucket's first row is sent to the
    bucket before it as well, as a ghost, so every task finds all neighbours it needs.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), whole_text().alias("text"))
    buckets = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS
    shares = [i / buckets for i in range(buckets)]
    found = rows.agg(F.min("id"), F.percentile_approx("id", shares, 20 * buckets)).first()
    starts = np.array(sorted({found[0], *found[1]}) if found[0] is not None else [0], np.int64)

    @F.pandas_udf("array<int>")
    def placed(ids):
        at = np.searchsorted(starts, ids.to_numpy(np.int64), "right") - 1
        first = starts[at] == ids.to_numpy(np.int64)
        before = (at - 1) % len(starts)
        return pd.Series([[a, -1 - b] if f else [a] for a, b, f in zip(at, before, first)])

    def compared(batches):
        def each():
            for b in batches:
                yield from zip(*(b.column(c).to_pylist() for c in ("bucket", "ghost", "id", "text")))

        out = []
        for row in _compare(each()):
            out.append((None if row[0] == -(2**63) else row[0], *row[1:]))
            if len(out) == 2000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    place = F.col("place")
    return (
        rows.withColumn("place", F.explode(placed("id")))
        .select(F.when(place < 0, -1 - place).otherwise(place).alias("bucket"), (place < 0).alias("ghost"), "id", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "ghost", "id", "text")
        .mapInArrow(compared, SCHEMA)
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [part.split()[0] for part in SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
