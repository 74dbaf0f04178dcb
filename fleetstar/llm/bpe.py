"""Byte-level BPE: batched merge rounds over many words at once, and decoding.

The symbols of all unseen words of a batch lie in one flat array. In each round
every neighbouring pair is looked up by binary search among the sorted pair keys,
and each word merges its pair of the lowest rank, until no word has a known pair.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fleetstar.llm.texts import columns_of, ids_and_bytes

# How a text is cut into words before merging; a leading space belongs to its word.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

MAX_CACHED = 400_000
_NEVER = np.int64(2**62)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one vocabulary, read from the text of a `tokenizers` JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.width = np.int64(max(self.pieces) + 1)
        keys = np.array([vocabulary[a] * int(self.width) + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each (non-empty) word."""
        done: list[np.ndarray] = [None] * len(words)
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], _NEVER)
            rank = np.append(rank, _NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            over = lowest == _NEVER
            for s, n in zip(starts[over], lengths[over]):
                done[owner[s]] = symbols[s : s + n]
            take = (rank == np.repeat(lowest, lengths)) & (rank != _NEVER)
            # In a run of overlapping pairs (a a a) every other one merges, from the left.
            places = np.flatnonzero(take)
            run = np.flatnonzero(np.append(True, np.diff(places) != 1)) if len(places) else places
            offset = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[offset % 2 == 0]
            symbols = symbols.copy()
            symbols[places] = self.merged[rank[places]]
            stay = ~np.repeat(over, lengths)
            stay[places + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return done

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text; the strings of special tokens become their ids."""
        cut, unseen = [], {}
        known = self.known
        for text in texts:
            words = []
            for i, part in enumerate(self.split.split(text) if self.split else [text]):
                words += [part] if i % 2 else PATTERN.findall(part)
            cut.append(words)
            unseen.update(dict.fromkeys(w for w in words if w not in known))
        fresh = [w for w in unseen if w not in self.special]
        found = {w: np.array([i], "<u4").tobytes() for w, i in self.special.items()}
        found |= {w: ids.astype("<u4").tobytes() for w, ids in zip(fresh, self.merge([w.encode() for w in fresh]))}
        known.update(found)
        out = [np.frombuffer(b"".join([known[w] for w in words]), "<u4") for words in cut]
        if len(known) > MAX_CACHED:
            known.clear()
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


_LOADED: dict[int, ByteBpe] = {}


def loaded(source: str) -> ByteBpe:
    """The vocabulary, built once per Python worker."""
    key = hash(source)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(source)
    return _LOADED[key]


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, ids (int array) for every row; NULL and empty texts have no ids."""
    shared = _share(docs, vocabulary_file)

    def encoded(batches):
        bpe = loaded(shared.value)
        for ids, texts in columns_of(batches, "doc_id", "text"):
            found = bpe.encode([t.decode("utf-8", "replace") for t in texts])
            tokens = pa.array([f.astype(np.int32) for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), tokens], ["doc_id", "ids"])

    return ids_and_bytes(docs).mapInArrow(encoded, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: encodes each whole text, then decodes the ids.

    ids_sha256 is over the ids as little-endian unsigned 32-bit integers. NULL counts as empty.
    """
    shared = _share(docs, vocabulary_file)

    def digested(batches):
        bpe = loaded(shared.value)
        for ids, texts in columns_of(batches, "doc_id", "text"):
            found = bpe.encode([t.decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([len(f) for f in found], pa.int64()),
                    pa.array([hashlib.sha256(f.tobytes()).hexdigest() for f in found]),
                    pa.array([hashlib.sha256(bpe.decode(f).encode()).hexdigest() for f in found]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return ids_and_bytes(docs).mapInArrow(digested, schema)


def _share(docs: DataFrame, vocabulary_file: str):
    """The vocabulary file's text for every task: one file of fixed size, which only the driver has to reach."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())
