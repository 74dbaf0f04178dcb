"""Reading text tables, and the word hashing that the text operators share.

Words are runs of anything but ASCII white space, with A-Z lower-cased: exactly
what `bytes.lower().split()` gives on UTF-8, so texts travel to Python as bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetstar.sources.tables import table_path

MIX = np.uint64(0x9E3779B97F4A7C15)
# Text that a Python worker turns into words and numbers at one time.
PIECE_BYTES = 2_000_000
_IS_WHITE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])


def read_text_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def whole_text(name: str = "text") -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ids_and_bytes(docs: DataFrame) -> DataFrame:
    """Only `doc_id` (long) and the text as UTF-8 bytes, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))


def id_remainder(modulus: int, name: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo `modulus`: a split of the rows that never changes (NULL id: 0)."""
    return F.coalesce(F.crc32(F.col(name).cast("string")) % modulus, F.lit(0)).cast("int")


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of the result can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def salt(number: int) -> np.uint64:
    """A 64-bit number that differs in many bits from that of the next number."""
    return np.uint64(number * int(MIX) % 2**64)


def follow(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs in order: (a, b) and (b, a) differ."""
    return mix(first * MIX + second)


def distinct_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The distinct words of some texts, each closed by a space, which of them each word is, and how many each text has.

    Each white space character closes a word, an empty one after another white space, and so does the end of a text.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    white = _IS_WHITE[data]
    stops = np.append(0, np.flatnonzero(white) + 1).astype(np.int32)
    counts = np.diff(np.searchsorted(stops, np.cumsum([len(t) + 1 for t in texts], dtype=int)), prepend=0)
    found = distinct_parts(np.where(white, np.uint8(32), data), stops)
    return *found, counts


def distinct_parts(data: np.ndarray, stops: np.ndarray, between: bytes = b"") -> tuple[bytes, np.ndarray]:
    """The distinct parts of some bytes cut at `stops` (32-bit, from 0 on), joined, and which of them each part is."""
    buffers = [None, pa.py_buffer(stops), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.binary(), len(stops) - 1, buffers).dictionary_encode()
    distinct = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(parts.dictionary)], pa.int32()), parts.dictionary), between)
    return distinct[0].as_py(), parts.indices.to_numpy()


def joined_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its size says, one range after another."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - (stops - sizes), sizes)


def columns_of(batches: Iterable[pa.RecordBatch], *names: str, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[list, ...]]:
    """The named columns as lists, for as many rows at a time as fit in `piece_bytes` (one at least)."""
    for batch in batches:
        step = max(1, batch.num_rows * piece_bytes // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            piece = batch.slice(at, step)
            yield tuple(piece.column(n).to_pylist() for n in names)
    give_memory_back()


def give_memory_back() -> None:
    """Return what a finished task has freed to the system; the allocators would keep it for as long as the worker lives."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc's
        trim(0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled documents (doc_id, text bytes, label), the same ones at every run.

    Ids are ranked by a hash, so the sample is spread evenly over the table. Rows
    without an id or a label are left out; an id labelled twice takes its larger label.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The side sent to every task holds at most max_rows pairs of numbers.
    return ids_and_bytes(docs).join(F.broadcast(chosen), "doc_id")
