"""Removing passages that repeat across documents.

From every sentence a run grows, forwards and backwards, until it has MIN_WORDS, so each whole sentence
of a repeated passage with that many words lies in a run that fits into the passage. Long sentences are
also cut after words chosen by their hash, so that a passage which begins or ends inside one, or a text
without full stops, is found by runs of those parts. Runs are hashed, and equal ones are found by one
global join of those that repeat. The first, by document id and place, stays; what any later copy covers is cut.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetstar.llm.texts import columns_of, whole_text

# Shorter runs ("Yes. Of course.") recur by chance and stay.
MIN_WORDS = 10
# The same for runs that begin or end inside a sentence, where shorter phrases are common.
MIN_PART_WORDS = 25
# One bit for each value that the hashes of repeated runs are reduced to.
BITMAP_BITS = 2**27
# Text whose runs a task holds at one time; they take about twenty times its room.
HELD_BYTES = 500_000
# The most frequent runs, whose first places every task knows.
HOT_SPANS = 1000
# Line ends and the full stops of Latin, East Asian, Indian, Arabic, Armenian, Ethiopic, Burmese and Khmer texts.
_ENDS = ".!?\n\u3002\uff01\uff1f\uff0e\uff61\u0964\u0965\u061f\u06d4\u0589\u1362\u104b\u17d4"
_SENTENCE = re.compile(rf"[^{_ENDS}]+[{_ENDS}]*\s*|[{_ENDS}]+\s*")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: written without spaces, about two to a word.
_LETTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{_LETTERS}]")
_WORD = re.compile(rf"[{_LETTERS}]\s*|[^\s{_LETTERS}]+\s*|\s+")


def sentences(text: str) -> list[str]:
    """The text cut after each full stop, exclamation or question mark and line end; joined, they give the text."""
    return _SENTENCE.findall(text)


def parts(sentence: str) -> list[str]:
    """The sentence cut after about every fourth word, at the same words wherever they stand, and between equal words."""
    out, start, last = [], 0, None
    for found in _WORD.finditer(sentence):
        word = found[0].strip().lower()
        if word == last or crc32(word.encode()) % 4 == 0:
            out.append(sentence[start : found.end()])
            start = found.end()
        last = word
    return [*out, sentence[start:]]


def _measured(pieces: list[str], start: int) -> list[tuple[int, int, str, int]]:
    """(start, end, words, number of words) of the pieces that have words; the first begins at `start`."""
    out = []
    for piece in pieces:
        words = " ".join(piece.lower().split())
        if words:
            size = words.count(" ") + 1 + (0 if words.isascii() else len(_UNSPACED.findall(words)) // 2)
            out.append((start, start + len(piece), words, size))
        start += len(piece)
    return out


def _runs(pieces: list[tuple[int, int, str, int]], min_words: int, backwards: bool) -> list[tuple[int, int, int]]:
    """(start, end, hash) of the shortest runs of `min_words` from each piece on, and back from each if asked."""
    before = list(accumulate((p[3] for p in pieces), initial=0))
    runs = {(at, bisect_left(before, before[at] + min_words)) for at in range(len(pieces))}
    if backwards:
        runs |= {(bisect_right(before, before[end] - min_words) - 1, end) for end in range(1, len(before))}
    return [
        (pieces[a][0], pieces[b - 1][1], xxh3_64_intdigest(" ".join(p[2] for p in pieces[a:b]).encode()) - 2**63)
        for a, b in sorted(runs)
        if 0 <= a and b <= len(pieces)
    ]


def span_hashes(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, end, hash) of each run, in characters; case and white space don't matter."""
    whole = _measured(sentences(text), 0)
    out = _runs(whole, min_words, True)
    for start, end, _, size in whole:
        if size > MIN_PART_WORDS:
            out += _runs(_measured(parts(text[start:end]), start), max(min_words, MIN_PART_WORDS), False)
    return out


def cut(text: str, runs) -> str:
    """The text without the characters that `runs` cover."""
    out, done = [], 0
    for start, end in sorted((r["start"], r["end"]) for r in runs):
        out.append(text[done:start])
        done = max(done, end)
    return "".join([*out, text[done:]])


def _keyed(docs: DataFrame) -> DataFrame:
    """id, key, row: rows named by id and text, so that those which share an id but not the text are told apart."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(doc_id.alias("id"), F.xxhash64(whole_text()).alias("key"), F.struct(*docs.columns).alias("row"))


def _bitmap(spans: DataFrame) -> bytes:
    """BITMAP_BITS bits, of which those that any span falls on are set. What reaches the driver never exceeds them."""
    place = F.pmod("span", F.lit(BITMAP_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = spans.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    found, out = words.toArrow(), np.zeros(BITMAP_BITS // 64, np.int64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out.astype("<i8").tobytes()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, hot_spans: int = HOT_SPANS) -> DataFrame:
    """id, key, runs (start, end): the places of later copies of runs, for documents that have any.

    The texts are read twice: first to find which runs repeat and where each stands first, then for the places of
    those alone. A run found in a large part of all documents is resolved where it is read, so no task gathers its places.
    """
    kinds = {"id": pa.int64(), "key": pa.int64(), "start": pa.int32(), "end": pa.int32(), "span": pa.int64()}
    texts = _keyed(docs).select("id", "key", whole_text("row.text").cast("binary").alias("text"))

    def batch(found: list[tuple], more: dict | None = None) -> pa.RecordBatch:
        every = kinds | (more or {})
        columns = zip(*found) if found else [()] * len(every)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, every.values())], list(every))

    def spans(batches):
        for ids, keys, found in columns_of(batches, "id", "key", "text", piece_bytes=HELD_BYTES):
            yield batch([(i, k, *run) for i, k, t in zip(ids, keys, found) for run in span_hashes(t.decode("utf-8", "replace"), min_words)])

    place = F.struct("id", "key", "start", "end")
    # Counted per task before the shuffle: a passage in every document costs one row per task.
    repeated = (
        texts.mapInArrow(spans, "id long, key long, start int, end int, span long")
        .groupBy("span")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .checkpoint()
    )
    hot = {r.span: tuple(r.first) for r in repeated.orderBy(F.desc("copies"), "span").limit(hot_spans).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((_bitmap(repeated), hot))  # of fixed size
    where = {"first_id": pa.int64(), "first_key": pa.int64(), "first_start": pa.int32(), "first_end": pa.int32()}

    def places(batches):
        bitmap, known = shared.value
        for ids, keys, found in columns_of(batches, "id", "key", "text", piece_bytes=HELD_BYTES):
            out = []
            for i, k, t in zip(ids, keys, found):
                for start, end, span in span_hashes(t.decode("utf-8", "replace"), min_words):
                    if first := known.get(span):
                        # Its rows need no partner in the join, so any key will do that spreads them.
                        out.append((i, k, start, end, k ^ start, *first))
                    elif bitmap[span % BITMAP_BITS >> 3] >> (span & 7) & 1:
                        out.append((i, k, start, end, span, None, None, None, None))
            yield batch(out, where)

    schema = "id long, key long, start int, end int, span long, first_id long, first_key long, first_start int, first_end int"
    known = F.struct(*[F.col(c).alias(c.removeprefix("first_")) for c in where])
    first = F.when(F.col("first_id").isNotNull(), known).otherwise(F.col("first"))
    same = (F.col("id") == F.col("first.id")) & (F.col("key") == F.col("first.key"))
    return (
        texts.mapInArrow(places, schema)
        .join(repeated.select("span", "first"), "span", "left")
        .select("id", "key", "start", "end", first.alias("first"))
        .where(place > F.col("first"))
        # A run that overlaps the first, as in one word said over and over, leaves the first whole.
        .withColumn("start", F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")))
        .where("start < end")
        .groupBy("id", "key")
        .agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with all its columns; `text` lacks repeated sentences and `n_chars`, where present, is its new length.

    No row is dropped: a document made of repeats only ends up with an empty text. A NULL text
    stays NULL. Rows that repeat both id and text share one result. Rows without an id come first.
    """

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut(t, r) for t, r in zip(texts, runs)], dtype=object)

    joined = _keyed(docs).join(repeated_runs(docs, min_words), ["id", "key"], "left")
    # Only texts that lose something go through Python.
    losing = F.when(F.col("runs").isNotNull(), F.col("row.text"))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(shortened(losing, "runs"))
    joined = joined.select("row", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return joined.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
