"""Aligning the tokens that two tokenizers make of the same text.

Rows are gathered by their full text, so each distinct text is tokenised and aligned once, however many
rows hold it; its links count as often as the text occurs. Measures are joined back to the
documents at the end.

Tokens are laid over the bytes of the text, with a space before it. Where tokens of both end, a group of each
side's tokens is closed. A link is a pair of tokens, one of each side, whose bytes overlap.

Counts of linked id pairs cover the whole corpus. The most frequent FREQUENT_PAIRS are sent to every task; texts
ask for the counts of all others by a join.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetstar.llm.bpe import PATTERN, ByteBpe, byte_letters
from fleetstar.llm.texts import columns_of, distinct_parts, joined_ranges, whole_text
from fleetstar.session import new_run_folder

# Pairs sent to every task, at 17 bytes each.
FREQUENT_PAIRS = 500_000
# Distinct pairs that a task adds up before it passes them on.
PAIRS_HELD = 1_000_000
MAX_CACHED = 200_000
# Texts or ids that a task aligns at one time; links take up to fifty times their room.
ALIGNED_BYTES = 2_000_000
_UNIT = re.compile(" +[^ ]*")
# Stands between parts of texts. No part holds it, since texts are cut before the space, and it can't overlap itself.
_BETWEEN = "| ~"
# Letters that may be merged byte by byte: at most two bytes each.
_SHORT = "\n" + "".join(map(chr, [*range(33, 127), *range(0xA1, 0x250)]))
_BYTE = re.compile("<0x([0-9A-F]{2})>")
_NONE = np.zeros(0, np.int64)


class TokenizerPair:
    """A: byte-level BPE from the text of a JSON file. B: a sentencepiece model whose pieces have spaces only in front.

    Neither joins anything across a space that follows a word, so texts are cut there and each distinct part is encoded
    once. Where B merges its pieces by their scores, parts of plain letters are encoded by byte ranks, much faster.
    """

    def __init__(self, source: str, model: bytes):
        self.source = source
        spec, letters = json.loads(source), byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.between = max(spec["model"]["vocab"].values()) + 1
        self.first = tiktoken.Encoding(
            "first", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={_BETWEEN: self.between}
        )
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(b[1], 16)]) if (b := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = list(map(len, ranks))
        self.sizes_b = np.array(list(map(len, self.pieces)))
        self.space = self.second.piece_to_id("▁")
        self.known: dict[str, bytes | None] = {}
        self._rank_pieces()
        a, b = len(self.sizes_a), len(self.sizes_b)
        # Each id as it is written: inside a group's side and at its end.
        self.written = [b"%d%c" % (i, end) for n, ends in ((a, b",|"), (b, b",;")) for end in ends for i in range(n)]

    def _rank_pieces(self) -> None:
        """B as byte ranks: bytes, then letters of two bytes, then longer pieces by their scores; `odd` finds what they don't suit."""
        size = self.second.get_piece_size()
        usual = [i for i in range(size) if not (self.second.is_control(i) or self.second.is_unknown(i) or self.second.is_byte(i))]
        of_byte = {self.pieces[i]: i for i in range(size) if self.second.is_byte(i)}
        of_byte |= {self.pieces[i]: i for i in usual if len(self.pieces[i]) == 1}
        letters = [i for i in usual if len(self.pieces[i]) == 2 and len(self.pieces[i].decode()) == 1]
        longer = sorted(set(usual) - set(letters) - set(of_byte.values()), key=lambda i: (-self.second.get_score(i), i))
        self.odd = re.compile("")
        if len(of_byte) < 256:
            return
        ranked = dict.fromkeys([*of_byte.values(), *letters, *longer])
        self.of_rank = np.array([*ranked, -1])
        ranks = {self.pieces[i]: rank for rank, i in enumerate(ranked)}
        self.quick = tiktoken.Encoding(
            "second", pat_str=_UNIT.pattern, mergeable_ranks=ranks, special_tokens={_BETWEEN: len(ranked)}
        )
        plain = "".join(c for c in _SHORT if self._agree([f" a{c}a", f" {c}"]))
        odd = re.compile(f"[^ {re.escape(plain)}]")
        words = [p for p in (self.pieces[i].decode() for i in usual) if not odd.search(p)]
        if self._agree([" " + (a + b).strip() for a, b in zip(words, words[1:]) if (a + b).strip()]):
            self.odd = odd

    def _agree(self, units: list[str]) -> bool:
        """Whether byte ranks give the model's own ids."""
        ranks = self.quick.encode_to_numpy(_BETWEEN.join(units), allowed_special="all")
        own = self.second.encode([u[1:] for u in units], num_threads=1)
        return self.of_rank[ranks].tolist() == [i for ids in own for i in [*ids, -1]][:-1]

    def encode_all(self, texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        """What `encode` gives for each text, as little-endian 32-bit numbers."""
        data = np.frombuffer(b"".join([b" " + t if t else t for t in texts]), np.uint8)
        if not len(data):
            return [b""] * len(texts), [b""] * len(texts)
        text_stops = np.cumsum([len(t) + bool(t) for t in texts], dtype=int)
        # A space after a printable letter; of the longer ones, those of two bytes from U+00C0 on are never white space.
        last, before = data[1:-1], data[:-2]
        ends_word = ((last > 32) & (last < 127)) | ((last >= 128) & (before >= 0xC3) & (before < 0xE0))
        cuts = np.flatnonzero((data[2:] == 32) & ends_word) + 2
        stops = np.union1d(np.append(0, text_stops), cuts).astype(np.int32)
        joined, index = distinct_parts(data, stops, _BETWEEN.encode())
        parts = joined.decode("utf-8", "replace")
        units = parts.split(_BETWEEN)
        try:
            ids = self.first.encode_to_numpy(parts, allowed_special="all")
            first = _cut_at(ids, ids == self.between)
        except ValueError:
            found = [self._first_ids(u) for u in units]
            first = np.concatenate(found), np.array(list(map(len, found)))
        odd = [i for i, u in enumerate(units) if self.odd.search(u)] if self.odd.search(parts) else []
        found = [self._second_ids(units[i]) for i in odd]
        for i in odd:
            units[i] = ""
        ids = self.of_rank[self.quick.encode_to_numpy(_BETWEEN.join(units), allowed_special="all")] if len(odd) < len(units) else np.full(len(odd) - 1, -1)
        ids, sizes = _cut_at(ids, ids == -1)
        starts = np.cumsum(sizes) - sizes
        starts[odd] = len(ids) + np.cumsum([0, *(len(f or b"") // 4 for f in found)], dtype=int)[:-1]
        sizes[odd] = [len(f or b"") // 4 for f in found]
        ids = np.concatenate([ids, np.frombuffer(b"".join(f or b"" for f in found), "<u4")])
        lost = np.zeros(len(units), int)
        lost[odd] = [f is None for f in found]
        edges = np.searchsorted(stops, text_stops)
        whole = np.diff(np.append(0, np.cumsum(lost[index]))[edges], prepend=0) == 0
        sides = (first[0], np.cumsum(first[1]) - first[1], first[1]), (ids, starts, sizes)
        return tuple(_texts_of(*side, index, edges, whole) for side in sides)

    def _second_ids(self, part: str) -> bytes | None:
        """The model's own ids of a part of a text; None where they don't give the same bytes."""
        units, known = _UNIT.findall(part), self.known
        if len(known) > MAX_CACHED:
            known.clear()
        if fresh := list({u for u in units if u not in known}):
            self._learn(fresh)
        found = [known[u] for u in units]
        return None if None in found else b"".join(found)

    def _learn(self, units: list[str]) -> None:
        """Ids of words with the spaces before them; None where their pieces don't give the same bytes."""
        for unit, ids in zip(units, self.second.encode([u[1:] for u in units], num_threads=1)):
            ids = ids if len(unit) > 1 else [self.space]
            same = b"".join(map(self.pieces.__getitem__, ids)) == unit.encode()
            self.known[unit] = np.array(ids, "<u4").tobytes() if same else None

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none for an empty text or where the tokens' bytes differ from those of the text."""
        if not text:
            return _NONE, _NONE
        second = self._second_ids(" " + text)
        return (_NONE, _NONE) if second is None else (self._first_ids(" " + text), np.frombuffer(second, "<u4"))

    def _first_ids(self, text: str) -> np.ndarray:
        try:
            return self.first.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # Its pattern engine gives up on white space of very many characters.
            return np.concatenate(ByteBpe(self.source).merge([w.encode() for w in PATTERN.findall(text)]))


def _cut_at(ids: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids without those in between, and how many lie before, between and after these."""
    places = np.flatnonzero(between)
    return ids[~between], np.diff(np.append(places, len(ids)), prepend=-1) - 1


def _texts_of(ids, starts, sizes, index: np.ndarray, edges: np.ndarray, whole: np.ndarray) -> list[bytes]:
    """The ids of each text from those of its parts; none for texts that aren't whole."""
    data = ids[joined_ranges(starts[index], sizes[index])].astype("<u4").tobytes()
    stops = (4 * np.append(0, np.cumsum(sizes[index]))[edges]).tolist()
    return [data[a:b] if kept else b"" for a, b, kept in zip([0, *stops], stops, whole.tolist())]


@dataclass
class Alignment:
    """Links between the tokens of several texts, in order: tokens of each side, which links end a token, whose text they are."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, a: list[np.ndarray], b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
        """`a`, `b`: the ids of each text; `sizes_a`, `sizes_b`: bytes that each id stands for."""
        a, b, lengths = np.concatenate([*a, _NONE]).astype(int), np.concatenate([*b, _NONE]).astype(int), list(map(len, a))
        stops_a, stops_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
        ends_a, ends_b = np.zeros((2, max(stops_a.max(initial=0), stops_b.max(initial=0)) + 1), bool)
        ends_a[stops_a], ends_b[stops_b] = True, True
        stops = np.flatnonzero(ends_a | ends_b)
        ends_a, ends_b = ends_a[stops], ends_b[stops]
        at_a, at_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        text_stops = np.append(0, stops_a)[np.cumsum(lengths, dtype=int)]
        return cls(a[at_a], b[at_b], ends_a, ends_b, np.searchsorted(stops, text_stops, "right"))

    def texts(self) -> np.ndarray:
        """The text of each link."""
        return np.repeat(np.arange(len(self.text_ends)), np.diff(self.text_ends, prepend=0))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value for each link, exact for whole numbers."""
        sums = np.append(0, np.cumsum(values))[self.text_ends]
        return np.diff(sums, prepend=0)

    def written_groups(self, written: list[bytes], count_a: int, count_b: int) -> list[bytes]:
        """Each text's groups, like `a1,a2|b1;a3|b2,b3`; `written` holds the ids of both sides with what follows them."""
        both = self.ends_a & self.ends_b
        group = np.cumsum(both) - both
        group_a, group_b = group[self.ends_a], group[self.ends_b]
        many_a, many_b = (np.bincount(g, minlength=int(both.sum())) for g in (group_a, group_b))
        order = np.empty(len(group_a) + len(group_b), int)
        order[np.arange(len(group_a)) + (np.cumsum(many_b) - many_b)[group_a]] = self.a[self.ends_a] + count_a * both[self.ends_a]
        order[np.arange(len(group_b)) + np.cumsum(many_a)[group_b]] = 2 * count_a + self.b[self.ends_b] + count_b * both[self.ends_b]
        stops = np.cumsum(self.per_text(self.ends_a.astype(int) + self.ends_b)).tolist()
        return [b"".join(map(written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip([0, *stops], stops)]


_LOADED: dict[int, TokenizerPair] = {}


def loaded(source: str, model: bytes) -> TokenizerPair:
    """Both tokenizers, built once per Python worker."""
    key = hash((source, model))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = TokenizerPair(source, model)
    return _LOADED[key]


def _digest(text: str):
    return F.unhex(F.sha2(text, 256))


def _table(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, [n for n, _ in fields])


def _counted_per_text(texts: np.ndarray, pairs: np.ndarray, number: int) -> pa.ListArray:
    """For each of `number` texts its distinct pairs, each with how often it has it."""
    width = int(pairs.max(initial=0)) + 1
    keys, many = np.unique(texts * width + pairs, return_counts=True)
    edges = np.searchsorted(keys // width, np.arange(number + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([keys % width, many], ["pair", "many"]))


def _aligned(batches, pair: TokenizerPair, *more: str):
    """The stored ids of some texts at a time, aligned, and further columns."""
    for a, b, *others in columns_of(batches, "a", "b", *more, piece_bytes=ALIGNED_BYTES):
        sides = ([np.frombuffer(ids, "<u4") for ids in side] for side in (a, b))
        yield Alignment.of(*sides, pair.sizes_a, pair.sizes_b), *others


def align_documents(docs: DataFrame, first_file: str, second_file: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256 for every row of `docs`.

    n_best counts links whose pair is the most frequent one of its B id, ties included; count_sum adds up the
    corpus-wide counts of all links' pairs. NULL and empty texts, and those that a tokenizer can't give back byte by
    byte, have zeros and an empty groups_sha256. Repeated rows each count; other columns don't matter.
    """
    spark = docs.sparkSession
    with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
        # Two files of fixed size.
        files = spark.sparkContext.broadcast((first.read(), second.read()))
    ids = "digest binary, copies long, a binary, b binary"

    def tokenized(batches):
        pair = loaded(*files.value)
        for texts, digests, copies in columns_of(batches, "text", "digest", "copies", piece_bytes=ALIGNED_BYTES):
            yield _table(ids, digests, copies, *pair.encode_all(texts))

    distinct = docs.select(whole_text().alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    folder = os.path.join(new_run_folder(spark, "alignment"), "tokens")
    distinct.select(F.col("text").cast("binary").alias("text"), _digest("text").alias("digest"), "copies").mapInArrow(
        tokenized, ids
    ).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)

    def counted(batches):
        pair = loaded(*files.value)
        width, keys, sums = len(pair.sizes_b), _NONE, _NONE
        for found, copies in _aligned(batches, pair, "copies"):
            every = np.concatenate([keys, found.a * width + found.b])
            keys, at = np.unique(every, return_inverse=True)
            weights = np.concatenate([sums, np.array(copies)[found.texts()]])
            sums = np.bincount(at, weights, len(keys)).astype(np.int64)
            if len(keys) > PAIRS_HELD:
                yield _table("pair long, links long", keys, sums)
                keys, sums = _NONE, _NONE
        yield _table("pair long, links long", keys, sums)

    width = SentencePieceProcessor(model_proto=files.value[1]).get_piece_size()
    counts = tokens.mapInArrow(counted, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).checkpoint()
    second_id = F.col("pair") % width
    highest = counts.groupBy(second_id.alias("second_id")).agg(F.max("links").alias("highest"))
    # One row at most for each id of the second vocabulary.
    counts = counts.join(F.broadcast(highest), second_id == F.col("second_id")).select(
        "pair", "links", (F.col("links") == F.col("highest")).cast("long").alias("best")
    )
    # The lowest power of two from which on there are no more than `frequent_pairs`.
    sizes = counts.groupBy(F.floor(F.log2("links")).cast("int").alias("power")).count().collect()  # 63 rows at most
    frequent_from, room = 63, frequent_pairs
    for power, size in sorted(sizes, reverse=True):
        room -= size
        if room < 0:
            break
        frequent_from = power
    frequent = F.log2("links") >= frequent_from
    top = counts.where(frequent).toArrow().sort_by("pair")
    top = spark.sparkContext.broadcast([top.column(c).to_numpy() for c in ("pair", "links", "best")])

    measures = (
        "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, "
        "others array<struct<pair:long,many:long>>"
    )

    def measured(batches):
        pair, (keys, *facts) = loaded(*files.value), top.value
        for found, digests in _aligned(batches, pair, "digest"):
            pairs = found.a * width + found.b
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            hit = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            values = [found.ends_a, found.ends_b, found.ends_a & found.ends_b, np.ones(len(hit), int)]
            values += [np.where(hit, fact[at] if len(keys) else 0, 0) for fact in reversed(facts)]
            groups = found.written_groups(pair.written, len(pair.sizes_a), len(pair.sizes_b))
            shas = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
            others = _counted_per_text(found.texts()[~hit], pairs[~hit], len(digests))
            yield _table(measures, digests, *(found.per_text(v.astype(np.int64)) for v in values), shas, others)

    by_text = tokens.mapInArrow(measured, measures).checkpoint()
    rest = (
        by_text.select("digest", F.explode("others").alias("other"))
        .select("digest", "other.pair", "other.many")
        .join(counts.where(~frequent), "pair")
        .groupBy("digest")
        .agg(F.sum(F.col("many") * F.col("best")).alias("more_best"), F.sum(F.col("many") * F.col("links")).alias("more_sum"))
    )
    # Stored, so that the last join is free to split the rows of a text that a third of the documents share.
    by_text = by_text.drop("others").join(rest, "digest", "left").checkpoint()
    numbers = {c: F.col(c) for c in ("n_a", "n_b", "n_groups", "n_links")}
    numbers["n_best"] = F.col("n_best") + F.coalesce("more_best", F.lit(0))
    numbers["count_sum"] = F.col("count_sum") + F.coalesce("more_sum", F.lit(0))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
        .select("doc_id", _digest("text").alias("digest"))
        .join(by_text, "digest", "left")
        .select(
            "doc_id",
            *[F.coalesce(value, F.lit(0)).alias(name) for name, value in numbers.items()],
            F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
        )
    )
