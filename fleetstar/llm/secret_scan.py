"""Finding keys and passwords in texts: by how they are announced, and by how random they look.

Known forms are found by pattern. Any other long run of letters and digits is read in the smallest encoding that has all its
characters, and tested for what random keys have: every letter of the alphabet alike often (chi-squared), as many
runs above and below the alphabet's middle as chance gives, and no correlation between neighbours. Fisher's
method makes one number of the three.

Words and numbers that people write fail these tests, the more clearly the longer they are. How they do at each length
is drawn from the corpus's own letter frequencies, which gives each run the chance that something written looks as random.
These chances pass the Benjamini-Hochberg procedure over the whole corpus, longer runs weighing more because
they tell more, so that about FALSE_SHARE of the runs reported are mistakes, however many texts are searched.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import lru_cache
from math import erfc, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstar.llm.texts import columns_of, ids_and_bytes

FALSE_SHARE = 0.01
# Kinds with a known form: pattern, and the group that must have so many characters. A match that falls short is skipped whole.
FORMS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
        ),
        1,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
# Shorter runs can't be told from words.
MIN_RUN = 20
# Runs weigh in proportion to their length up to this one.
FULL_WEIGHT = 64
_RUN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RUN},}}")
_DIGITS, _LOWER, _UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "url base64": _UPPER + _LOWER + _DIGITS + "-_",
}
LENGTHS = np.array([20, 24, 32, 48, 64, 96, 160, 256, 512])
DRAWN = 2000


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that has a known form, by start, then in the order of FORMS."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def encoding_of(run: str) -> str | None:
    """The smallest encoding with all characters of the run; none for digits alone, which are no keys, or mixed alphabets."""
    letters = set(run)
    return None if letters <= set(_DIGITS) else next((name for name, a in ENCODINGS.items() if letters <= set(a)), None)


def _upper_tail(z: np.ndarray) -> np.ndarray:
    """Chance that a standard normal value exceeds z."""
    return np.array([erfc(v / sqrt(2)) / 2 for v in z])


def oddness(codes: np.ndarray, size: int) -> np.ndarray:
    """How unlike chance each row of `codes` (0 to size - 1) is, by Fisher's method; about 6 for random rows, more for others."""
    rows, n = codes.shape
    counts = np.bincount((codes + np.arange(rows)[:, None] * size).ravel(), minlength=rows * size).reshape(rows, size)
    # Wilson and Hilferty's cube root brings chi-squared close to a normal value.
    spread = ((counts**2).sum(1) * size / n - n) / (size - 1)
    uniform = (np.cbrt(spread) - 1 + 2 / (9 * (size - 1))) / sqrt(2 / (9 * (size - 1)))
    high = codes >= size / 2
    up = high.sum(1)
    down = n - up
    expected = 2 * up * down / n
    deviation = np.sqrt(np.maximum(expected * (expected - 1) / (n - 1), 1e-9))
    runs = np.abs((high[:, 1:] != high[:, :-1]).sum(1) - expected) / deviation
    centred = codes - codes.mean(1, keepdims=True)
    serial = (centred[:, 1:] * centred[:, :-1]).sum(1) / np.maximum((centred**2).sum(1), 1e-9)
    serial = np.abs(serial + 1 / n) * sqrt(n)
    # All on one side: the chance of that stands for the runs test.
    by_runs = np.where(up * down > 0, 2 * _upper_tail(runs), 2.0 ** (1 - n))
    chances = _upper_tail(uniform), by_runs, 2 * _upper_tail(serial)
    return -2 * sum(np.log(np.maximum(c, 1e-300)) for c in chances)


@lru_cache(maxsize=None)
def _places(encoding: str) -> dict[str, int]:
    return {letter: i for i, letter in enumerate(ENCODINGS[encoding])}


def run_oddness(run: str, encoding: str) -> float:
    places = _places(encoding)
    return float(oddness(np.array([[places[c] for c in run]]), len(places))[0])


@dataclass(frozen=True)
class WrittenText:
    """Log oddness of written text, for each encoding at each of LENGTHS: its median, and its deviation below that."""

    medians: dict[str, np.ndarray]
    deviations: dict[str, np.ndarray]

    @classmethod
    def from_letters(cls, counts: np.ndarray) -> WrittenText:
        """`counts`: how often each byte occurs in the corpus. Each letter counts once more, so that none is impossible."""
        drawn, medians, deviations = np.random.default_rng(1), {}, {}
        for name, alphabet in ENCODINGS.items():
            shares = counts[[ord(c) for c in alphabet]] + 1.0
            rows = [drawn.choice(len(alphabet), (DRAWN, n), p=shares / shares.sum()) for n in LENGTHS]
            medians[name], low = np.quantile([np.log(oddness(r, len(alphabet))) for r in rows], [0.5, 0.01], axis=1)
            deviations[name] = (medians[name] - low) / 2.326  # a normal value is this far below its median once in a hundred
        return cls(medians, deviations)

    def chance(self, odd: float, encoding: str, length: int) -> float:
        """Chance that written text of this length looks as random or more."""
        at = np.log(LENGTHS)
        median, deviation = (np.interp(log(length), at, d[encoding]) for d in (self.medians, self.deviations))
        return erfc((median - log(max(odd, 1e-9))) / deviation / sqrt(2)) / 2


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte occurs in all texts."""

    def counted(batches):
        sums = np.zeros(256, np.int64)
        for (texts,) in columns_of(batches, "text"):
            for text in texts:
                sums += np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(sums)], ["byte", "times"])

    rows = ids_and_bytes(docs).select("text").mapInArrow(counted, "byte long, times long").groupBy("byte").agg(F.sum("times")).collect()
    out = np.zeros(256)
    for byte, times in rows:
        out[byte] = times
    return out


def weighted_limit(groups: list[tuple[int, int, int]], false_share: float) -> tuple[float, float]:
    """(limit, mean weight) by Benjamini-Hochberg: a run is reported if its chance is at most limit * weight / mean weight.

    `groups` holds (weight, tenths of the chance's log10, rounded up, number of runs).
    """
    total = sum(n for *_, n in groups)
    if not total:
        return 0.0, 1.0
    mean = sum(w * n for w, _, n in groups) / total
    limit, so_far = 0.0, 0
    for chance, n in sorted((10 ** (tenths / 10) * mean / w, n) for w, tenths, n in groups):
        so_far += n
        if chance * total <= false_share * so_far:
            limit = chance
    return limit, mean


SPAN = "start: long, rank: int, kind: string, end: long"


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """doc_id, known, random for every row of `docs`: arrays of (start, rank, kind, end) in characters, by start.

    `known` holds what has a known form, `random` other runs that look like keys; these never overlap the first.
    NULL and empty texts have none. Repeated rows are searched and counted each.
    """
    usual = docs.sparkSession.sparkContext.broadcast(WrittenText.from_letters(letter_counts(docs)))  # a few hundred numbers
    span = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])
    run = pa.struct([*span, ("weight", pa.int32()), ("tenths", pa.int32())])

    def searched(batches):
        ranks = {kind: i for i, kind in enumerate(FORMS)}
        for ids, texts in columns_of(batches, "doc_id", "text"):
            known, other = [], []
            for data in texts:
                text = data.decode("utf-8", "replace")
                forms = known_forms(text)
                known.append([(start, ranks[kind], kind, end) for kind, start, end in forms])
                other.append([])
                for m in _RUN.finditer(text):
                    encoding = encoding_of(m[0])
                    if encoding and not any(start < m.end() and m.start() < end for _, start, end in forms):
                        chance = usual.value.chance(run_oddness(m[0], encoding), encoding, len(m[0]))
                        tenths = int(np.ceil(10 * np.log10(max(chance, exp(-700)))))
                        other[-1].append((m.start(), len(ranks), "random", m.end(), min(len(m[0]), FULL_WEIGHT), tenths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(known, pa.list_(span)), pa.array(other, pa.list_(run))],
                ["doc_id", "known", "other"],
            )

    schema = f"doc_id long, known array<struct<{SPAN}>>, other array<struct<{SPAN}, weight: int, tenths: int>>"
    found = ids_and_bytes(docs).mapInArrow(searched, schema).checkpoint()
    # At most FULL_WEIGHT weights and 3,041 chances, however large the corpus.
    groups = found.select(F.explode("other").alias("run")).groupBy("run.weight", "run.tenths").count().collect()
    limit, mean = weighted_limit([tuple(g) for g in groups], false_share)

    def reported(r: Column) -> Column:
        return F.pow(F.lit(10.0), r["tenths"] / 10) <= F.lit(limit / mean * (1 + 1e-9)) * r["weight"]

    spans = F.transform(F.filter("other", reported), lambda r: F.struct(r["start"], r["rank"], r["kind"], r["end"]))
    return found.select("doc_id", "known", spans.alias("random"))


def written_spans(spans: Column) -> Column:
    """kind:start:end of each, comma-joined, by start, then kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span (kind, start, end) replaced by its kind in angle brackets; of overlapping ones by the first."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
