"""Packing tokenised documents into training sequences that keep the mixture of sources.

Documents are dealt to bins. In each bin every source has a queue, and deficit
round-robin fills one window after another: on its turn a source earns its share of a
window and sends tokens once it has earned a piece worth sending. What a source is
owed is carried to the next window. What it is owed over all earlier bins it gets in equal parts over the windows of the
next bin.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetstar.llm.bpe import byte_letters
from fleetstar.llm.texts import columns_of, distinct_words, give_memory_back, joined_ranges, whole_text

WINDOW = 2048
# A source waits until it may send this many tokens, so windows aren't cut into crumbs.
MIN_PIECE = 256
BIN_TOKENS = 4_000_000
MAX_CACHED = 100_000
# Ends each piece of a word, in place of the vocabulary's own suffix; then what stands for the end of a word and for an odd word.
_MARK, _WORD_END, _ODD_WORD, _SUFFIX = "\x01", "\x02", "\x03", "</w>"
# The rule for cutting words that `piece_ends` follows.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Printable letters whose lower case and composition need no rules; a vertical bar is part of special tokens.
_SIMPLE = regex.compile("[!-{}~\xa1-\u012f\u0131-\u024f]")
_WHITE, _LETTER, _NUMBER, _OTHER, _ODD = range(5)
_BEYOND = 0x250


def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of each letter below _BEYOND; the last row holds for all others."""
    kinds, lower = np.full(_BEYOND + 1, _ODD, np.uint8), np.arange(_BEYOND + 1, dtype="<u4")
    for letter in map(chr, range(_BEYOND)):
        if letter in " \t\n\v\f\r":
            kinds[ord(letter)] = _WHITE
        elif _SIMPLE.match(letter):
            kinds[ord(letter)] = _LETTER if regex.match(r"\p{L}", letter) else _NUMBER if regex.match(r"\p{N}", letter) else _OTHER
            lower[ord(letter)] = ord(letter.lower())
    return kinds, lower


def piece_ends(kinds: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Which letters end a piece: a run of letters, a single number, a run of others, or a short form such as 's or 'll.

    `letters` are lower-case code points; quotes are never the last.
    """
    ends = (kinds != np.append(kinds[1:], _WHITE)) | (kinds == _NUMBER)
    ends &= kinds != _WHITE
    quotes = np.flatnonzero((letters == ord("'")) & (kinds == _OTHER))
    quotes = quotes[kinds[quotes - 1] != _OTHER]
    first, second = letters[quotes + 1], letters[np.minimum(quotes + 2, len(letters) - 1)]
    short = np.isin(first, [*b"stmd"])
    long = ((second == ord("e")) & np.isin(first, [*b"rv"])) | ((second == ord("l")) & (first == ord("l")))
    ends[quotes[short | long]] = False
    ends[quotes[short] + 1] = True
    ends[quotes[long] + 2] = True
    return ends


class WordTokenizer:
    """Ids of whole texts through a vocabulary that never joins across white space and whose ids ascend in the order of their merges.

    Such a vocabulary can also be read as byte ranks, where the suffix that ends a word is one more byte. The distinct
    words of some texts are cut into pieces by array operations and go through the ranks in one call. Odd words, with
    letters that need the library's rules, go to the library and are cached.
    """

    def __init__(self, source: str, end: int):
        self.source, self.end, self.known = source, end, {}
        spec, letters = json.loads(source), byte_letters()
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merged = [vocabulary[a + b] for a, b in merges]
        if spec["model"]["end_of_word_suffix"] != _SUFFIX or merged != list(range(len(vocabulary) - len(merges), len(vocabulary))):
            raise ValueError("the vocabulary's ids don't follow its merges")
        ranks = {}
        for token, i in vocabulary.items():
            word = token.removesuffix(_SUFFIX)
            ranks[bytes(letters[c] for c in word) + (_MARK.encode() if word != token else b"")] = i
        self.ranks = tiktoken.Encoding("words", pat_str=f"[^{_MARK}]*{_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.word_end, self.odd_word = (ranks[(c + _MARK).encode()] for c in (_WORD_END, _ODD_WORD))
        self.kinds, self.lower = _letter_tables()
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if split != _SPLIT:
            self.kinds[self.kinds != _WHITE] = _ODD

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own, for odd words; it takes about 100 MB."""
        made = Tokenizer.from_str(self.source)
        made.no_padding()
        made.no_truncation()
        return made

    def _odd_ids(self, words: list[str]) -> list[bytes]:
        known = self.known
        fresh = list({w for w in words if w not in known})
        # One call for many words costs far less than a call for each.
        for at in range(0, len(fresh), 1000):
            part = fresh[at : at + 1000]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in part])
            edges = np.searchsorted([start for start, _ in found.offsets], begins).tolist()
            ids = np.array(found.ids, "<u2").tobytes()
            known.update((w, ids[2 * a : 2 * b]) for w, a, b in zip(part, edges, edges[1:]))
        out = [known[w] for w in words]
        if len(known) > MAX_CACHED:
            known.clear()
        return out

    def _word_ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that white space closes, one letter each, and where each word's ids end."""
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), _BEYOND)
        kinds, letters = self.kinds[codes], self.lower[codes]
        white = np.flatnonzero(kinds == _WHITE)
        # Each odd word gives way to one letter that stands for it.
        after = np.unique(np.searchsorted(white, np.flatnonzero(kinds == _ODD)))
        starts, words = np.append(0, white + 1)[after], []
        for start, stop in zip(starts.tolist(), white[after].tolist()):
            words.append(text[start:stop])
            kinds[start:stop] = _WHITE
        kinds[starts], letters[starts] = _NUMBER, ord(_ODD_WORD)
        kinds[white], letters[white] = _NUMBER, ord(_WORD_END)
        ends = piece_ends(kinds, letters)
        room = (kinds != _WHITE).astype(np.uint8) + ends
        marked = np.repeat(letters, room)
        marked[np.cumsum(room, dtype=int)[ends] - 1] = ord(_MARK)
        ids = self.ranks.encode_to_numpy(marked.tobytes().decode("utf-32-le"), disallowed_special=()).astype("<u2")
        lengths = np.ones(len(ids), int)
        closed = ids == self.word_end
        lengths[closed] = 0
        found, at = self._odd_ids(words), ids == self.odd_word
        lengths[at] = [len(f) // 2 for f in found]
        ids, at = np.repeat(ids, lengths), np.repeat(at, lengths)
        ids[at] = np.frombuffer(b"".join(found), "<u2")
        return ids, np.cumsum(lengths)[closed]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids as little-endian 16-bit numbers, each text closed by the end id."""
        words, index, counts = distinct_words(texts)
        ids, stops = self._word_ids(words.decode("utf-8", "replace"))
        # One more word, which is the end id, closes each text.
        ids, stops = np.append(ids, np.array([self.end], "<u2")), np.append(stops, len(ids) + 1).astype(int)
        sizes, closing = np.diff(stops, prepend=0), np.cumsum(counts)
        index = np.insert(index, closing, len(stops) - 1)
        data = ids[joined_ranges((stops - sizes)[index], sizes[index])].tobytes()
        edges = 2 * np.cumsum(sizes[index])[closing + np.arange(len(texts))]
        return [data[a:b] for a, b in zip([0, *edges.tolist()], edges.tolist())]


def tokenize(docs: DataFrame, vocabulary_file: str, end: int) -> DataFrame:
    """doc_id, source, tokens, ids (16-bit) per row. NULL texts are empty and NULL sources are one source.

    For vocabularies of at most 65,536 ids whose words never span white space.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # one file of fixed size

    def encoded(batches):
        tokenizer = WordTokenizer(shared.value, end)
        for ids, sources, texts in columns_of(batches, "doc_id", "source", "text"):
            found = tokenizer.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(sources, pa.string()),
                    pa.array([len(f) // 2 for f in found], pa.int64()),
                    pa.array(found, pa.binary()),
                ],
                ["doc_id", "source", "tokens", "ids"],
            )
        # The worker goes on to other jobs, which need the room.
        del tokenizer
        give_memory_back()

    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"), whole_text().cast("binary").alias("text")
    )
    return rows.mapInArrow(encoded, "doc_id long, source string, tokens long, ids binary")


def windows(total: int) -> Iterator[int]:
    """Lengths of the sequences that hold `total` tokens without padding: full windows, then powers of two."""
    yield from [WINDOW] * (total // WINDOW)
    rest = total % WINDOW
    yield from (1 << bit for bit in range(WINDOW.bit_length() - 2, -1, -1) if rest >> bit & 1)


def deal(
    queues: dict[str, list[int]], shares: dict[str, float], owed: dict[str, float]
) -> Iterator[tuple[str, int, int, int, int, int]]:
    """Pieces (source, document's place in its queue, start, length, sequence, offset), by deficit round-robin.

    `queues` holds document lengths by source, `shares` the part of a window that each
    source is due, `owed` the tokens it is due from before, spread over all windows.
    """
    left = {s: sum(lengths) for s, lengths in queues.items()}
    number = max(1, sum(left.values()) / WINDOW)
    earns = {s: max(shares.get(s, 0.0) * WINDOW + owed.get(s, 0.0) / number, 1e-4 * WINDOW) for s in queues}
    credit = dict.fromkeys(queues, 0.0)
    at = {s: [0, 0] for s in queues}  # document, and how much of it is gone
    turns = deque(sorted(s for s in queues if left[s]))
    earned = False
    for sequence, room in enumerate(windows(sum(left.values()))):
        offset = 0
        while offset < room:
            source = turns[0]
            if not earned:
                credit[source] += earns[source]
                earned = True
            take = min(int(credit[source]), left[source], room - offset)
            if credit[source] >= min(MIN_PIECE, left[source]) and take > 0:
                credit[source] -= take
                left[source] -= take
                while take:
                    doc, start = at[source]
                    size = min(take, queues[source][doc] - start)
                    yield source, doc, start, size, sequence, offset
                    at[source] = [doc, start + size] if start + size < queues[source][doc] else [doc + 1, 0]
                    take, offset = take - size, offset + size
                if offset == room and credit[source] >= 1 and left[source]:
                    continue  # the window is full; the source goes on in the next one
            turns.popleft()
            if left[source]:
                turns.append(source)
            earned = False


SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, source string, ids binary"
)


def _pack_bin(docs: pa.Table, mix: pa.Table) -> pa.Table:
    """`docs`: the documents of one bin; `mix`: each source's share and what it is owed."""
    rows = docs.sort_by([("doc_id", "ascending"), ("tokens", "ascending")])
    ids, sources = rows.column("doc_id").to_pylist(), rows.column("source").to_pylist()
    lengths, tokens = rows.column("tokens").to_pylist(), rows.column("ids").to_pylist()
    queues: dict[str, list[int]] = {}
    places: dict[str, list[int]] = {}
    for row, (source, length) in enumerate(zip(sources, lengths)):
        queues.setdefault(source, []).append(length)
        places.setdefault(source, []).append(row)
    due = {r["queue"]: r for r in mix.to_pylist()}
    first = docs.column("bin")[0].as_py() << 32
    out = []
    for source, doc, start, size, sequence, offset in deal(
        queues, {s: r["share"] for s, r in due.items()}, {s: r["owed"] for s, r in due.items()}
    ):
        row = places[source][doc]
        piece = np.frombuffer(tokens[row], "<u2", size, 2 * start).astype("<u4").tobytes()
        out.append((ids[row], start, size, lengths[row], first + sequence, offset, source, piece))
    give_memory_back()
    kinds = [pa.int64()] * 6 + [pa.string(), pa.binary()]
    names = [part.split()[0] for part in SCHEMA.split(",")]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)


def pack(docs: DataFrame, vocabulary_file: str, end: int = 1) -> DataFrame:
    """One row per piece: where it comes from, where it lies, and its ids (little-endian, 32 bits each).

    Every token of every row, the closing `end` id included, lies in exactly one piece. Sequences
    hold WINDOW tokens; the last few of each bin are shorter powers of two, so none needs padding.
    Sources are mixed in proportion to their tokens in the whole table.
    """
    # Read three times below; tokenised once.
    tokens = tokenize(docs, vocabulary_file, end).checkpoint()
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    bins = 1 + total // BIN_TOKENS
    tokens = tokens.withColumn("bin", F.pmod(F.xxhash64("doc_id"), F.lit(bins)))
    found = tokens.groupBy("bin", "source").agg(F.sum("tokens").alias("tokens"))
    share = found.groupBy("source").agg((F.sum("tokens") / F.lit(max(total, 1))).alias("share"))
    # Owed from earlier bins: the source's share of all they hold (bins are even), less what it had in them.
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    had = F.coalesce(F.sum("tokens").over(before), F.lit(0))
    owed = F.col("share") * F.col("bin") * F.lit(total / bins) - had
    mix = found.join(share, "source").select(F.col("bin").alias("for_bin"), F.col("source").alias("queue"), "share", owed.alias("owed"))
    return tokens.groupBy("bin").cogroup(mix.groupBy("for_bin")).applyInArrow(_pack_bin, SCHEMA)
