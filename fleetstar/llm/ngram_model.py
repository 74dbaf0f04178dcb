"""Scoring texts with a language model held in a log-frequency Bloom filter.

Counts of word pairs are quantised to powers of two. A pair of class q was seen at least 2**(q-1)
times and is stored as q entries of a Bloom filter, (pair, 1) to (pair, q), so its class is
found by probing until an entry is missing. All pairs are held this way, also those seen once; single
words keep their exact counts.

The model is a table with one row per shard of the hash space, and grows with the corpus. No task
needs more than one row: texts are scored in parts, each part asks every shard once for the words and
pairs it holds, and the answers are joined back to its texts. The corpus is counted in the same
shards. Tasks send packed arrays of hashes and counts, already summed over the texts they hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.llm.texts import columns_of, follow, hash_words, ids_and_bytes, mix, salt, whole_text

ENTRY_BITS = 10
# Shards at least; text counted by one shard, in characters.
SHARDS = 256
SHARD_CHARS = 250_000_000
# Text counted before a task passes its sums on.
COUNTED_BYTES = 8_000_000
# Text scored as one part, in characters, on average.
PART_CHARS = 4_000_000
# Part of a probability that comes from the pair; the rest comes from the single word.
PAIR_SHARE = 0.25
# Bits kept of a pair's hash: mistaken pairs stay far rarer than the filter's own errors, also among a billion.
PAIR_BITS = np.uint64(2**64 - 2**24)
END = np.uint64(0x5851F42D4C957F2D)


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words and of the end, which counts as a token."""
    return np.append(hash_words(text.lower().split()), END)


def joined_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts in one array, where each text begins, and its number of tokens."""
    found = [token_hashes(t) for t in texts]
    sizes = np.array([len(f) for f in found])
    return np.concatenate(found), np.cumsum(sizes) - sizes, sizes


def pair_hashes(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token together with the one before it; a text's first follows an end. `starts`: where texts begin."""
    before = np.append(END, tokens[:-1])
    before[starts] = END
    return follow(before, tokens) & PAIR_BITS


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes, first all their highest bytes, then the next: these repeat, so Spark compresses them well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_keys(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits shards begins in the sorted keys, and the end."""
    return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def _sharded(keys: np.ndarray, kind: str, bits: int) -> list[tuple]:
    """Distinct keys and their counts, packed into one row per shard, of which there are 2**bits."""
    keys, counts = np.unique(keys, return_counts=True)
    edges = _edges(keys, bits)
    counts = counts.astype(np.uint32)
    return [
        (shard, kind, packed_keys(keys[a:b]), counts[a:b].tobytes())
        for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:]))
        if a < b
    ]


PACKED = "shard int, kind string, keys binary, counts binary"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.string(), pa.binary(), pa.binary())
    columns = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "kind", "keys", "counts"])


def _entries(keys: np.ndarray, level: int, shard_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word of the filter and the four bits of each (key, level)."""
    drawn = mix(keys + salt(level))
    bits = np.uint64(0)
    for shift in (0, 6, 12, 18):
        bits = bits | (np.uint64(1) << ((drawn >> np.uint64(shift)) & np.uint64(63)))
    return ((drawn >> np.uint64(24)) % np.uint64(shard_words)).astype(np.int64), bits


def filter_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter over `keys`: levels 1 to the key's class, with the same room for each entry however many there are."""
    classes = np.log2(np.maximum(counts, 1)).astype(int)
    out = np.zeros(64 + int(classes.sum()) * ENTRY_BITS // 64, np.uint64)
    for level in range(1, int(classes.max(initial=0)) + 1):
        at, bits = _entries(keys[classes >= level], level, len(out))
        np.bitwise_or.at(out, at, bits)
    return out


def stored_classes(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's class, 0 where the filter `held` lacks it: found by probing level after level."""
    out = np.zeros(len(keys), np.uint8)
    left, level = np.arange(len(keys)), 1
    while len(left):
        at, bits = _entries(keys[left], level, len(held))
        left = left[held[at] & bits == bits]
        out[left] = level
        level += 1
    return out


MODEL = "shard int, words binary, seen binary, pairs binary, total long, distinct long"


def _fit_shard(packs: pa.Table) -> pa.Table:
    """Exact counts of one shard's words, and the filter over all its pairs."""
    sums = {}
    for kind in ("word", "pair"):
        rows = packs.filter(pc.equal(packs.column("kind"), kind))
        keys = np.concatenate([np.zeros(0, np.uint64), *map(unpacked_keys, rows.column("keys").to_pylist())])
        counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint32)
        keys, at = np.unique(keys, return_inverse=True)
        sums[kind] = keys, np.bincount(at, counts, len(keys)).astype(np.int64)
    (words, seen), (pairs, times) = sums["word"], sums["pair"]
    return pa.table(
        {
            "shard": pa.array([packs.column("shard")[0].as_py()], pa.int32()),
            "words": pa.array([words.tobytes()], pa.binary()),
            "seen": pa.array([seen.tobytes()], pa.binary()),
            "pairs": pa.array([filter_shard(pairs, 2 * times).tobytes()], pa.binary()),
            "total": pa.array([int(seen.sum())], pa.int64()),
            "distinct": pa.array([len(words)], pa.int64()),
        }
    )


def fit_ngrams(docs: DataFrame, bits: int = 8) -> DataFrame:
    """The model of `docs` in 2**bits shards, one row each; shards without words or pairs have none."""

    def packed(batches):
        for (texts,) in columns_of(batches, "text", piece_bytes=COUNTED_BYTES):
            if texts:
                tokens, starts, _ = joined_tokens(texts)
                yield _batch(_sharded(tokens, "word", bits) + _sharded(pair_hashes(tokens, starts), "pair", bits))

    return ids_and_bytes(docs).select("text").mapInArrow(packed, PACKED).groupBy("shard").applyInArrow(_fit_shard, MODEL)


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """Counts of the words and classes of the pairs that each part of the texts asks one shard for."""
    row = model.to_pylist()[0] if model.num_rows else {"words": b"", "seen": b"", "pairs": bytes(8)}
    # The last entry stands for words that are larger than all others.
    words = np.append(np.frombuffer(row["words"], np.uint64), np.uint64(0))
    counts = np.append(np.frombuffer(row["seen"], np.int64), 0)
    held = np.frombuffer(row["pairs"], np.uint64)
    seen, classes = [], []
    for wanted, pairs in zip(asked.column("words"), asked.column("pairs")):
        keys = unpacked_keys(wanted.as_py())
        at = np.searchsorted(words[:-1], keys)
        seen.append(np.where(words[at] == keys, counts[at], 0).tobytes())
        classes.append(stored_classes(held, unpacked_keys(pairs.as_py())).tobytes())
    return pa.table(
        {
            "part": asked.column("part"),
            "shard": asked.column("shard"),
            "seen": pa.array(seen, pa.binary()),
            "classes": pa.array(classes, pa.binary()),
        }
    )


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score for every row of `docs`.

    Words are lower-cased (A-Z); a NULL text is an end alone. `score` is the model's log10
    probability of the text. `base_score` is that of single words with exact counts, each count
    raised by one; n_known counts tokens that occur in `training`.
    """
    chars, learnt = (d.agg(F.sum(F.length(whole_text()))).first()[0] or 0 for d in (docs, training))
    bits = 8 + (max(chars, learnt) // (SHARD_CHARS * SHARDS)).bit_length()
    model = fit_ngrams(training, bits).checkpoint()
    sums = model.agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = sums[0] or 0, sums[1] or 0

    def ask(texts: pa.Table) -> pa.Table:
        """The distinct words and pairs of one part, one row per shard."""
        tokens, starts, _ = joined_tokens(texts.column("text").to_pylist())
        columns = []
        for keys in (np.unique(tokens), np.unique(pair_hashes(tokens, starts))):
            edges = _edges(keys, bits)
            columns.append(pa.array([packed_keys(keys[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()))
        part = pa.array(np.full(1 << bits, texts.column("part")[0].as_py(), np.int64))
        return pa.table([part, pa.array(np.arange(1 << bits, dtype=np.int32)), *columns], ["part", "shard", "words", "pairs"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The answers, in the order of their shards, belong to the part's words and pairs in the order of their hashes."""
        tokens, starts, sizes = joined_tokens(texts.column("text").to_pylist())
        answers = answers.sort_by("shard")
        _, at = np.unique(tokens, return_inverse=True)
        seen = np.frombuffer(b"".join(answers.column("seen").to_pylist()), np.int64)[at]
        _, at = np.unique(pair_hashes(tokens, starts), return_inverse=True)
        classes = np.frombuffer(b"".join(answers.column("classes").to_pylist()), np.uint8)[at]
        alone = (seen + 1) / (total + distinct + 1)
        # Every text ends with END, which also comes before its first word.
        context = np.append(seen[-1], seen[:-1])
        # The least count of each class, so that the chances of all next words add up to 1 at most.
        together = np.minimum(np.where(classes > 0, 2.0 ** (classes - 1.0), 0), context)
        share = np.where(context > 0, PAIR_SHARE, 0.0)
        logs = np.log10(share * together / np.maximum(context, 1) + (1 - share) * alone)
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
                "base_score": pa.array(np.add.reduceat(np.log10(alone), starts)),
                "score": pa.array(np.add.reduceat(logs, starts)),
            }
        )

    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + chars // PART_CHARS)).alias("part")
    rows = ids_and_bytes(docs).select("doc_id", "text", part)
    asked = rows.groupBy("part").applyInArrow(ask, "part long, shard int, words binary, pairs binary")
    answers = (
        asked.groupBy("shard")
        .cogroup(model.groupBy("shard"))
        .applyInArrow(_answer, "part long, shard int, seen binary, classes binary")
    )
    return (
        rows.groupBy("part")
        .cogroup(answers.groupBy("part"))
        .applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
