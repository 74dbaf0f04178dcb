"""Fill-in-the-middle: texts cut in three at unit ends and reordered, so a model learns to write the middle.

Where a text's n-th unit (a line, say) ends is held by a learned index: straight segments over the ranks of all
unit ends, each within MAX_ERROR of every offset, and the small difference left at each rank. A cut is predicted by
its segment and put right by the stored difference, so offsets are exact. The index takes a byte or less for each
unit and can be stored: other seeds then cut the same texts again without splitting them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetstar.llm.texts import columns_of, ids_and_bytes

LINES = r"[^\n]*\n|[^\n]+"
# Differences up to this fit into one signed byte.
MAX_ERROR = 127
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class RankIndex:
    """Offsets of a text's unit ends by their rank; rank 0 is the text's beginning."""

    first: np.ndarray  # first rank of each segment
    offset: np.ndarray  # offset predicted there
    slope: np.ndarray
    residual: np.ndarray  # one signed byte for each rank

    @classmethod
    def fit(cls, offsets: list[int]) -> RankIndex:
        """Segments are drawn as long as one line can pass within MAX_ERROR of all their offsets."""
        firsts, starts, slopes = [0], [offsets[0]], []
        low, high = 0.0, np.inf
        for rank, offset in enumerate(offsets):
            run = rank - firsts[-1]
            if not run:
                continue
            rise = offset - starts[-1]
            # Half a character is kept for rounding.
            least, most = (rise - MAX_ERROR + 0.5) / run, (rise + MAX_ERROR - 0.5) / run
            if max(low, least) <= min(high, most):
                low, high = max(low, least), min(high, most)
            else:
                slopes.append((low + high) / 2 if high < np.inf else 0.0)
                firsts.append(rank)
                starts.append(offset)
                low, high = 0.0, np.inf
        slopes.append((low + high) / 2 if high < np.inf else 0.0)
        index = cls(np.array(firsts), np.array(starts), np.array(slopes), np.zeros(len(offsets), np.int8))
        rest = np.array(offsets) - index.find(np.arange(len(offsets)))
        return cls(index.first, index.offset, index.slope, rest.astype(np.int8))

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of each rank."""
        at = np.searchsorted(self.first, ranks, "right") - 1
        predicted = self.offset[at] + np.rint(self.slope[at] * (ranks - self.first[at])).astype(np.int64)
        return predicted + self.residual[ranks]


def unit_ends(text: str, unit: re.Pattern) -> list[int]:
    """0 and the end of each unit, in characters."""
    return list(accumulate(map(len, unit.findall(text)), initial=0))


@dataclass(frozen=True)
class Rule:
    """Which part of the texts is cut, and which part of those begins with the suffix; in percent."""

    seed: int = 7
    cut: int = 100
    suffix_first: int = 50
    unit: str = LINES

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers that depend on nothing but the seed and the id."""
        drawn = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]


def transform(text: str, index: RankIndex, draws: list[int], rule: Rule) -> tuple[str, str, int | None, int | None]:
    """Form (plain, psm or spm), output, and the lengths of prefix and middle (None if plain)."""
    if not text or draws[2] % 100 >= rule.cut or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", text, None, None
    start, end = index.find(np.sort(np.array(draws[:2]) % len(index.residual))).tolist()
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < rule.suffix_first:
        return "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle, start, end - start
    return "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle, start, end - start


def restore(output: str, form: str) -> str:
    """The text that `transform` was given."""
    if form == "plain":
        return output
    marks = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    first, rest = output[len(marks[0]) :].split(marks[1], 1)
    second, middle = rest.split(MIDDLE, 1)
    return first + middle + second if form == "psm" else second + middle + first


def _transformed(texts: Iterable[tuple[int | None, bytes]], rule: Rule):
    """(id, number of units, form, output, length of prefix, of middle) for each text."""
    unit = re.compile(rule.unit)
    for doc_id, data in texts:
        text = data.decode("utf-8", "replace")
        ends = unit_ends(text, unit)
        yield doc_id, len(ends) - 1, *transform(text, RankIndex.fit(ends), rule.draws(doc_id), rule)


def _batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], [n for n, _ in fields])


def fill_in_middle(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """doc_id, n (units), form, output, prefix_chars, middle_chars for every row of `docs`.

    The cuts depend on the id alone, so reruns and repeated rows agree; rows without an id share one draw. NULL and
    empty texts, and texts that already hold a mark, stay as they are (form plain).
    """
    schema = "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long"

    def changed(batches):
        for rows in columns_of(batches, "doc_id", "text"):
            if rows[0]:
                yield _batch(_transformed(zip(*rows), rule), schema)

    return ids_and_bytes(docs).mapInArrow(changed, schema)


def fill_in_middle_digests(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """As `fill_in_middle`, with the SHA-256 of the output and of the text restored from it instead of the output."""
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"

    def digests(row: tuple) -> tuple:
        doc_id, n, form, output, prefix, middle = row
        return doc_id, n, form, prefix, middle, *(
            hashlib.sha256(t.encode()).hexdigest() for t in (output, restore(output, form))
        )

    def digested(batches):
        for rows in columns_of(batches, "doc_id", "text"):
            if rows[0]:
                yield _batch(map(digests, _transformed(zip(*rows), rule)), schema)

    return ids_and_bytes(docs).mapInArrow(digested, schema)
