"""Linking documents whose word shingles overlap, and the groups that the links form.

Two documents link when the Jaccard likeness of their shingle sets reaches a threshold. No link
is lost; documents that can have none are set aside by counting first:

1. Equal sets are joined into one.
2. A set that shares too few of its shingles with any other set can't have a link. This is
   counted on a quarter of the shingles, then on all shingles of the sets that remain.
3. Linked sets differ in at most k shingles. Dealt into more than k parts by hash, they agree in one
   part at least, so only sets with an equal part are compared. Empty parts count only for the few
   sets that fill no more than k.
4. Within such a group all sets are first compared with its most ordinary member. Groups that then hang
   together are done; of the others, sets not yet connected are compared with each other.

Comparing one set with many is a T-occurrence search: the inverted lists of its
shingles are divided into short ones, merged through a heap, and long ones, probed by
binary search for the sets that were seen often enough in the short lists.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetstar.operators.zones import bounded_broadcast
from fleetstar.llm.texts import columns_of, follow, hash_words, ids_and_bytes, mix

# Shingles of the sets that one task compares with another set at a time.
BLOCK_SHINGLES = 250_000


@dataclass(frozen=True)
class Rule:
    """Sets of runs of `words` words link from a Jaccard likeness of like/of up; whole numbers, so ties are exact."""

    words: int = 5
    like: int = 8
    of: int = 10

    def needed(self, a, b):
        """Shingles that two sets of sizes a and b must share to link."""
        return -(-self.like * (a + b) // (self.like + self.of))

    def may_lack(self) -> Column:
        """Shingles of a set of `size` that a linked one may not hold."""
        return F.expr(f"size * {self.of - self.like} div {self.of}")

    def enough(self, size, other_size, shared) -> Column:
        """Whether a set that shares `shared` shingles with anyone can link with one of `other_size`."""
        return self.like * (F.col(size) + F.col(other_size)) <= (self.like + self.of) * shared

    def fit(self, size, other_size) -> Column:
        """Whether sets of these sizes can link at all."""
        return self.like * F.greatest(size, other_size) <= self.of * F.least(size, other_size)

    def first_sizes(self, up_to: int = 2**31) -> np.ndarray:
        """First size of each size class; sizes that can link lie in the same class or the next."""
        starts = [1]
        while starts[-1] <= up_to:
            starts.append(starts[-1] * self.of // self.like + 1)
        return np.array(starts)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words; a shorter text is one run, an empty one none."""
    found = hash_words(text.lower().split())
    if not len(found):
        return found
    runs = found[: max(1, len(found) - words + 1)]
    for i in range(1, min(words, len(found))):
        runs = follow(runs, found[i : i + len(runs)])
    return np.unique(runs)


def set_key(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens.tobytes()) - 2**63 if len(tokens) else 0


def divide_skip(query: np.ndarray, members: list[np.ndarray], rule: Rule) -> list[int]:
    """Places of the members that share enough shingles with the query, by inverted lists."""
    sizes = np.array([len(m) for m in members])
    least = rule.needed(len(query), sizes)
    tokens, owners = np.concatenate(members), np.repeat(np.arange(len(members)), sizes)
    at = np.minimum(np.searchsorted(query, tokens), len(query) - 1)
    hit = query[at] == tokens
    at, owners = at[hit], owners[hit]
    order = np.lexsort((owners, at))
    lists = np.split(owners[order], np.flatnonzero(np.diff(at[order])) + 1)
    lists = sorted((x.tolist() for x in lists), key=len)
    # With as many lists set aside as a member may miss, it still shows up in the short ones.
    aside = min(int(least.min()) - 1, len(lists))
    short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
    seen: dict[int, int] = {}
    for member in merge(*short):
        seen[member] = seen.get(member, 0) + 1
    found = []
    for member, count in seen.items():
        want = int(least[member])
        for done, entries in enumerate(long):
            if count >= want or count + len(long) - done < want:
                break
            place = bisect_left(entries, member)
            count += place < len(entries) and entries[place] == member
        if count >= want:
            found.append(member)
    return sorted(found)


def part_keys(tokens: np.ndarray, rule: Rule, first_sizes: np.ndarray) -> np.ndarray:
    """A key for each part of a set, for its size class and the one below; linked sets have one in common."""
    level = int(np.searchsorted(first_sizes, len(tokens), "right")) - 1
    out = []
    for index in (level, level - 1):
        if index >= 0:
            differ = int(first_sizes[index + 1] - 1) * (rule.of - rule.like) // rule.like
            parts = differ + 2 + differ // 8
            sums = np.zeros(parts, np.uint64)
            scrambled = mix(tokens + np.uint64(index + 1))
            places = (scrambled % np.uint64(parts)).astype(np.int64)
            np.add.at(sums, places, scrambled)
            keys = mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64(index << 32)))
            # Unrelated sets share empty parts. With more filled parts than linked sets differ in, a filled one is equal in both.
            filled = np.bincount(places, minlength=parts) > 0
            out.append(keys[filled] if filled.sum() > differ else keys)
    return np.concatenate(out).view(np.int64)


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _numbers(column) -> Iterator[np.ndarray]:
    for value in column:
        yield np.asarray(value.values).view(np.uint64)


def _own_counts(held: DataFrame, *group: str) -> DataFrame:
    """key, own: how many tokens (key, token) of each set no other set of its group holds; sets without any are left out."""
    holders = held.groupBy(*group, "token").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    return holders.where("key = last").groupBy(*group, "key").agg(F.count("*").alias("own"))


def shingle_sets(docs: DataFrame, rule: Rule) -> DataFrame:
    """doc_id, size, key: the number of distinct shingles and a key that equal sets share (0: empty)."""

    def measured(batches):
        for ids, texts in columns_of(batches, "doc_id", "text"):
            found = [shingles(t, rule.words) for t in texts]
            columns = [pa.array(ids, pa.int64()), pa.array(map(len, found), pa.int64()), pa.array(map(set_key, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "key"])

    return ids_and_bytes(docs).mapInArrow(measured, "doc_id long, size long, key long")


def _tokens(texts: DataFrame, rule: Rule, every: int = 1) -> DataFrame:
    """key, size, tokens of each text; only the tokens whose hash is a multiple of `every`."""

    def listed(batches):
        for (texts,) in columns_of(batches, "text"):
            found = [shingles(t, rule.words) for t in texts]
            kept = [f if every == 1 else f[f % np.uint64(every) == 0] for f in found]
            columns = [pa.array(map(set_key, found), pa.int64()), pa.array(map(len, found), pa.int64()), _long_lists(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "tokens"])

    return texts.select("text").mapInArrow(listed, "key long, size long, tokens array<long>")


def possible_sets(docs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """key, size, shared, tokens: one row for each distinct set that may have a link."""
    distinct = sets.where("size > 0").groupBy("key").agg(F.first("size").alias("size"), F.min("doc_id").alias("doc_id"))
    sampled = _tokens(ids_and_bytes(docs), rule, 4).select("key", F.explode("tokens").alias("token"))
    own = F.coalesce("own", F.lit(0))
    left = distinct.join(_own_counts(sampled), "key", "left").where(own <= rule.may_lack()).select("doc_id").checkpoint()
    texts = ids_and_bytes(docs).join(bounded_broadcast(left), "doc_id")
    # Read several times below; a row repeated under one id counts once.
    tokens = _tokens(texts, rule).dropDuplicates(["key"]).checkpoint()
    counts = _own_counts(tokens.select("key", F.explode("tokens").alias("token")))
    return (
        tokens.join(counts, "key", "left")
        .where(own <= rule.may_lack())
        .select("key", "size", (F.col("size") - own).alias("shared"), "tokens")
    )


def linked(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Those of the candidate `pairs` (query, member) that link, as (a, b)."""

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        """One query against one block of members."""
        query = next(_numbers(queries.column("wanted")))
        found = divide_skip(query, list(_numbers(members.column("tokens"))), rule) if members.num_rows else []
        a = queries.column("centre").slice(0, 1).to_pylist() * len(found)
        return pa.table({"a": pa.array(a, pa.int64()), "b": members.column("member").take(pa.array(found, pa.int64()))})

    pairs = pairs.checkpoint()  # read twice
    sizes = sets.select(F.col("key").alias("query"), F.col("size").alias("wanted_size"))
    shingles_met = F.col("members") * F.col("wanted_size")
    blocks = (
        pairs.groupBy("query")
        .agg(F.count("*").alias("members"))
        .join(sizes, "query")
        .select("query", "wanted_size", (1 + F.floor(shingles_met / BLOCK_SHINGLES)).cast("int").alias("blocks"))
        .checkpoint()
    )
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int").alias("block")
    members = (
        pairs.join(blocks, "query")
        .select("query", "member", "wanted_size", block)
        .join(sets.select(F.col("key").alias("member"), "size", "tokens"), "member")
        .where(rule.fit("size", "wanted_size"))
        .select("query", "block", "member", "tokens")
    )
    queries = blocks.join(sets.select(F.col("key").alias("query"), "tokens"), "query").select(
        F.col("query").alias("centre"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.col("tokens").alias("wanted"),
    )
    return (
        queries.groupBy("centre", "part")
        .cogroup(members.groupBy("query", "block"))
        .applyInArrow(search, "a long, b long")
    )


def components(edges: DataFrame) -> DataFrame:
    """key, label for every key on an edge (a, b): the label is the smallest key that can be reached.

    Each round takes the smallest label next door, then the label of that label, so long
    chains shrink fast. Rounds end when no label changes.
    """
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.min("a")).alias("label"))
    while True:
        near = (
            edges.join(labels.withColumnRenamed("key", "b"), "b")
            .groupBy(F.col("a").alias("key"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "key").select("key", F.least("label", "near").alias("step"), F.col("label").alias("old"))
        jump = labels.select(F.col("key").alias("step"), F.col("label").alias("far"))
        moved = lower.join(jump, "step", "left").select("key", F.least("step", "far").alias("label"), "old").checkpoint()
        labels = moved.select("key", "label")
        if moved.where("label < old").isEmpty():
            return labels


def with_labels(every: DataFrame, known: DataFrame) -> DataFrame:
    """part, centre, key, size, smallest, label, around: the labels of the set and of its part's centre, their own keys if they have none."""
    named = known.select(F.col("key").alias("centre"), F.col("label").alias("around"))
    return (
        every.select("part", "centre", "key", "size", "smallest")
        .join(known, "key", "left")
        .join(named, "centre", "left")
        .withColumns({"label": F.coalesce("label", "key"), "around": F.coalesce("around", "centre")})
    )


def not_connected(met: DataFrame, known: DataFrame) -> DataFrame:
    """The rows (centre, key) of `met` whose two sets don't have the same label."""
    named = known.select(F.col("key").alias("centre"), F.col("label").alias("around"))
    apart = F.coalesce("label", "key") != F.coalesce("around", "centre")
    return met.join(known, "key", "left").join(named, "centre", "left").where(apart).select("centre", "key")


def still_open(rows: DataFrame) -> DataFrame:
    """The rows of those parts whose sets don't all have the same label yet."""
    parts = rows.groupBy("part").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    return rows.join(parts.select("part"), "part")


def link_sets(sets: DataFrame, rule: Rule) -> DataFrame:
    """key, label for every set of `possible_sets` that has a link."""
    first_sizes = rule.first_sizes()

    def parts(batches):
        for batch in batches:
            for key, size, shared, tokens in zip(
                *(batch.column(c).to_pylist() for c in ("key", "size", "shared")), _numbers(batch.column("tokens"))
            ):
                found = part_keys(tokens, rule, first_sizes)
                columns = [pa.array(found)] + [pa.array(np.full(len(found), v, np.int64)) for v in (key, size, shared)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "key", "size", "shared"])

    every = sets.mapInArrow(parts, "part long, key long, size long, shared long")
    # The most ordinary member shares most of its shingles. As one number (ties go by the key's lower bits) it is found by
    # hashing alone; these rows are too many to sort.
    rank = F.shiftleft(F.col("size") - F.col("shared"), 40) + F.col("key").bitwiseAND(F.lit(2**40 - 1))
    groups = (
        every.groupBy("part")
        .agg(
            F.min_by("key", rank).alias("centre"),
            F.min(rank).alias("rank"),
            F.min("size").alias("smallest"),
            F.count("*").alias("members"),
        )
        .where("members > 1")
        .drop("members")
    )
    # Rows of groups with several members, less those that even the smallest member is too large for.
    every = every.join(groups, "part").where(rule.enough("size", "smallest", F.col("shared"))).checkpoint()
    # Each set against one centre, the most ordinary of those it meets; then against the centres it isn't connected with.
    stars = (
        every.groupBy("key")
        .agg(F.min_by("centre", "rank").alias("query"))
        .select("query", F.col("key").alias("member"))
        .where("query <> member")
    )
    met = every.select("centre", "key").distinct().checkpoint()
    edges = linked(stars, sets, rule).checkpoint()
    others = not_connected(met, components(edges)).select(F.col("centre").alias("query"), F.col("key").alias("member"))
    edges = edges.union(linked(others, sets, rule)).checkpoint()
    labels = components(edges)
    # Few sets are left unconnected with a centre, so only their parts are looked at again.
    apart = not_connected(met, labels).checkpoint()
    parts_left = every.join(bounded_broadcast(apart), ["centre", "key"], "left_semi").select("part").distinct().checkpoint()
    rows = still_open(with_labels(every.join(bounded_broadcast(parts_left), "part"), labels)).checkpoint()
    # Sets with a part in common have its centre in common, so what counts now is sharing among the sets around one
    # centre or others linked to it.
    members = rows.select("around", "key").distinct().join(sets.select("key", F.explode("tokens").alias("token")), "key")
    own = F.coalesce("own", F.lit(0))
    rows = still_open(
        rows.join(_own_counts(members, "around"), ["around", "key"], "left")
        .withColumn("shared", F.col("size") - own)
        .where(rule.enough("size", "smallest", F.col("shared")))
        .select("part", "key", "size", "label", "shared")
        .checkpoint()
    )
    # Sets that share several parts are paired in the first of them only.
    rows = rows.join(rows.groupBy("key").agg(F.collect_set("part").alias("parts")), "key").checkpoint()
    first = F.array_min(F.array_intersect("parts", "parts_2")) == F.col("part")
    other = rows.select("part", *[F.col(c).alias(f"{c}_2") for c in ("key", "size", "shared", "label", "parts")])
    # Both must share enough shingles with anyone at all to share them with each other.
    enough = rule.enough("size", "size_2", F.least("shared", "shared_2"))
    pairs = (
        rows.join(other, "part")
        .where((F.col("key") < F.col("key_2")) & (F.col("label") != F.col("label_2")) & enough & first)
        .select(F.col("key").alias("query"), F.col("key_2").alias("member"))
    )
    return components(edges.union(linked(pairs, sets, rule)))


def link_documents(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of `docs`.

    component_id is the smallest doc_id that can be reached over links, the document's own
    included. Texts without words (NULL ones too) link with nothing. Rows without an id get the
    smallest id of their group, NULL if it has none.
    """
    sets = shingle_sets(docs, rule).checkpoint()
    labels = link_sets(possible_sets(docs, sets, rule).checkpoint(), rule)
    smallest = sets.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("smallest"))
    named = smallest.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    groups = named.groupBy("label").agg(F.min("smallest").alias("component_id"))
    by_key = named.join(groups, "label").select("key", "component_id")
    # A set that a third of the rows share makes one large partition, which adaptive execution splits.
    full = sets.where("size > 0").join(by_key, "key").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    empty = sets.where("size = 0").select("doc_id", "size", "doc_id")
    return full.union(empty)


def keep_one_of_each_group(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """`docs` without the near copies of a document with a smaller id. Documents without words or id stay."""
    losers = link_documents(docs.select("doc_id", "text"), rule).where("doc_id > component_id").select("doc_id")
    # Texts are shuffled only where there are too many copies to name them to every task.
    return docs.join(bounded_broadcast(losers.distinct().checkpoint()), "doc_id", "left_anti").select(*docs.columns)
