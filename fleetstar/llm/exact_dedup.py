"""Exact deduplication against an index of everything seen before.

The digests of earlier documents are held in minimal perfect hashes, one for each
shard of the digest space. A slot stores the full digest and where its winner is,
so a looked-up digest is compared byte by byte and a stranger that lands in a slot
is never taken for a copy. Digests that the index lacks are grouped on their own.

Copies are counted before anything is shuffled by digest, so a text that makes up a
third of all rows costs one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstar.llm.texts import mix, salt, whole_text
from fleetstar.operators.zones import bounded_broadcast

# Distinct digests held by one shard of the index, on average.
SHARD_DIGESTS = 500_000


class PerfectHash:
    """Numbers n distinct keys 0 to n-1 without storing them; a key is a row of 64-bit words.

    Each level is a bit array twice as long as the keys that reach it; a key that
    has a bit to itself stops there, the others try the next level, which looks at their next word.
    A key's number is the count of bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.cumsum(bits) - bits + start for bits, start in zip(levels, self._starts())]

    def _starts(self):
        return np.cumsum([0] + [int(bits.sum()) for bits in self.levels[:-1]]) if self.levels else []

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, level % keys.shape[1]] + salt(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls._places(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was never stored gets -1 or any number."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = self._places(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = before[at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def from_bytes(cls, stored: list[bytes]) -> PerfectHash:
        return cls(
            [
                np.unpackbits(np.frombuffer(s, np.uint8, offset=8), count=int.from_bytes(s[:8], "little")).astype(bool)
                for s in stored
            ]
        )


def _fixed(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as an (n, 4) array of 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _longs(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64)


INDEX_SCHEMA = "shard int, levels array<binary>, digests binary, winners binary, copies binary"
# Stands for a group whose rows all lack an id.
NO_ID = -(2**63)


def _index_shard(groups: pa.Table) -> pa.Table:
    digests = _fixed(groups.column("digest"))
    hashed = PerfectHash.build(digests)
    order = np.argsort(hashed.find(digests))
    return pa.table(
        {
            "shard": pa.array([groups.column("shard")[0].as_py()], pa.int32()),
            "levels": pa.array([hashed.to_bytes()], pa.list_(pa.binary())),
            "digests": pa.array([digests[order].tobytes()], pa.binary()),
            "winners": pa.array([_longs(groups.column("winner"))[order].tobytes()], pa.binary()),
            "copies": pa.array([_longs(groups.column("copies"))[order].tobytes()], pa.binary()),
        }
    )


def _merge_shard(index: pa.Table, groups: pa.Table) -> pa.Table:
    """Every digest of the shard, old or new, with its winner and number of copies over both."""
    digests, winners, copies = _fixed(groups.column("digest")), *(_longs(groups.column(c)) for c in ("winner", "copies"))
    if index.num_rows:
        row = index.to_pylist()[0]
        old = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        old_winners, old_copies = (np.frombuffer(row[c], np.int64).copy() for c in ("winners", "copies"))
        slot = PerfectHash.from_bytes(row["levels"]).find(digests)
        member = (slot >= 0) & (old[slot] == digests).all(1)
        np.maximum.at(old_winners, slot[member], winners[member])
        np.add.at(old_copies, slot[member], copies[member])
        digests = np.concatenate([old, digests[~member]])
        winners = np.concatenate([old_winners, winners[~member]])
        copies = np.concatenate([old_copies, copies[~member]])
    raw = digests.tobytes()
    return pa.table(
        {
            "digest": pa.array([raw[i : i + 32] for i in range(0, len(raw), 32)], pa.binary()),
            "winner": pa.array(winners),
            "copies": pa.array(copies),
        }
    )


def digest_groups(digests: DataFrame, shards: int) -> DataFrame:
    """One row per distinct digest: its shard, largest id and number of rows."""
    return (
        digests.groupBy("digest")
        .agg(F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("winner"), F.count("*").alias("copies"))
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))
    )


def build_index(groups: DataFrame) -> DataFrame:
    """The perfect-hash index of `digest_groups`, one row per shard, ready to be stored."""
    return groups.groupBy("shard").applyInArrow(_index_shard, INDEX_SCHEMA)


def look_up(index: DataFrame, groups: DataFrame) -> DataFrame:
    """digest, winner, copies over the index and the new `digest_groups` (made with the same number of shards)."""
    return (
        index.groupBy("shard")
        .cogroup(groups.groupBy("shard"))
        .applyInArrow(_merge_shard, "digest binary, winner long, copies long")
    )


def text_digest() -> Column:
    """SHA-256 of the whole text; NULL counts as empty."""
    return F.unhex(F.sha2(whole_text().cast("binary"), 256))


def winners_of(docs: DataFrame) -> DataFrame:
    """digest, winner, copies for every distinct text.

    The lower half of the id range is taken as what was indexed before, the upper half
    as the new delivery.
    """
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"))
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    earlier = F.coalesce(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2, F.lit(False))
    shards = 1 + rows // SHARD_DIGESTS
    index = build_index(digest_groups(digests.where(earlier), shards))
    return look_up(index, digest_groups(digests.where(~earlier), shards))


def find_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256: one row per row of `docs`, dropped ones too.

    Of equal texts the row with the largest id is kept. Rows without an id lose
    to rows that have one; a group made only of them has no keep_id, and all stay.
    Rows that repeat both id and text share one fate.
    """
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"))
    # The side of the documents may hold a hot digest; adaptive execution splits its partition.
    return (
        digests.join(winners_of(docs), "digest")
        .withColumn("keep_id", F.nullif("winner", F.lit(NO_ID)))
        .select(
            "doc_id",
            "keep_id",
            F.col("copies").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs`, with all its columns, less the rows that `find_copies` doesn't keep. Rows without an id stay."""
    losers = find_copies(docs.select("doc_id", "text")).where(~F.col("kept"))
    losers = losers.select("doc_id", F.unhex("text_sha256").alias("digest")).distinct().checkpoint()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"), F.struct(*docs.columns).alias("row")
    )
    # Texts are shuffled only where there are too many copies to name them to every task.
    left = rows.join(bounded_broadcast(losers), ["doc_id", "digest"], "left_anti")
    return left.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
