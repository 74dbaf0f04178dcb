"""Token alignment against one that compares every pair of tokens, on small texts made here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetstar.llm import alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
FILES = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None,
    "",
    " ",
    "\n",
    "The cat sat on the mat.",
    "The cat sat on the mat.",
    "the  cat   sat\n\n on the mat ",
    "Straßenbahnhaltestelle, naïve façade, 漢字 and 😀 don't count 12345",
    "A lower block ▁ is taken for a space",
    "<|endoftext|> <s> </s> <0x41>",
    "tab\tand\x00null\x1c\xa0",
    "word " * 300,
]
COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for piece in pieces:
        out.append((at, at + len(piece)))
        at += len(piece)
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    found = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        raw_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        raw_b = [second.id_to_piece(i) for i in b]
        raw_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, raw_b)]
        if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            a, b, raw_a, raw_b = [], [], [], []
        found.append((a, b, spans(raw_a), spans(raw_b)))
    linked = [
        [(x, y) for x, (i, j) in zip(a, at) for y, (k, m) in zip(b, bt) if max(i, k) < min(j, m)] for a, b, at, bt in found
    ]
    counts = Counter(pair for pairs in linked for pair in pairs)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    rows = []
    for number, ((a, b, at, bt), pairs) in enumerate(zip(found, linked)):
        stops = sorted({j for _, j in at} & {j for _, j in bt})
        groups = [
            ",".join(str(x) for x, (i, j) in zip(a, at) if low < j <= high)
            + "|"
            + ",".join(str(y) for y, (i, j) in zip(b, bt) if low < j <= high)
            for low, high in zip([0, *stops], stops)
        ]
        best = sum(counts[p] == highest[p[1]] for p in pairs)
        sha = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        rows.append((number, len(a), len(b), len(groups), len(pairs), best, sum(counts[p] for p in pairs), sha))
    return rows


@pytest.mark.parametrize("frequent", [0, 20, 500_000])
def test_alignment_equals_comparing_all_tokens(spark, frequent):
    """However many pair counts are sent to every task, the others come by the join."""
    docs = spark.createDataFrame(
        [(i, t, "digest", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string, copies int"
    )
    out = alignment.align_documents(docs, *FILES, frequent_pairs=frequent)
    assert sorted(map(tuple, out.select(*COLUMNS).collect())) == expected(TEXTS)


def test_no_documents_and_no_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(none, *FILES).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    rows = alignment.align_documents(odd, *FILES).collect()
    assert [(r.doc_id, r.n_a, r.count_sum) for r in rows] == [(None, 2, 4)] * 2


def test_long_white_space():
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        pair = alignment.TokenizerPair(first.read(), second.read())
    text = "a" + "\n" * 400_000 + " b"
    a, b = pair.encode(text)
    assert pair.sizes_a[a].sum() == pair.sizes_b[b].sum() == len(text) + 1
    assert a.tolist()[-3:] == Tokenizer.from_file(FILES[0]).encode("\n\n\n\n b").ids[-3:]


def test_texts_encoded_together_equal_single_ones():
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        pair = alignment.TokenizerPair(first.read(), second.read())
    assert not pair.odd.search("Plain letters, 12 naïve façades\n")
    letters, chosen = "abet rin'  \n\n\t.|~-<>\x1c\x85\xa0\x00½ßé漢éΣ▁\u3000😀", random.Random(5)
    # Made up of letters that are easily cut at the wrong place.
    texts = ["".join(chosen.choices(letters[: chosen.choice([10, 20, 99])], k=chosen.randrange(60))) for _ in range(3000)]
    texts += ["a | ~ b", "a | ", "| ~", "", " ", "word " * 300]
    together = zip(*pair.encode_all([t.encode() for t in texts]))
    for text, sides in zip(texts, together):
        assert sides == tuple(ids.astype("<u4").tobytes() for ids in pair.encode(text)), text
