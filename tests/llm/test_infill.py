"""Cuts for filling in the middle: exact offsets, and texts restored from what was made of them."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from fleetstar.llm import infill

TEXTS = [
    None,
    "",
    "\n",
    "one line",
    "a\nb\nc",
    "a\nb\n\n\nc\n",
    "holds <M> itself\nand more",
    "ends like a mark <\n<S\n<P\nM>\n>",
    "\r\n\x0b\x85  only line feeds end lines \n é 漢字 😀\n" * 40,
    "x" * 100_000 + "\n" + "short\n" * 3000 + "y" * 5000,
]


@pytest.mark.parametrize("seed", range(6))
def test_index_is_exact_and_small(seed):
    drawn = np.random.default_rng(seed)
    lengths = [drawn.integers(1, 90, 5000), drawn.geometric(0.01, 5000), np.full(5000, 7), drawn.pareto(1, 5000).astype(int) + 1]
    for sizes in lengths:
        ends = [0, *np.cumsum(sizes).tolist()]
        index = infill.RankIndex.fit(ends)
        assert index.find(np.arange(len(ends))).tolist() == ends
        assert index.residual.dtype == np.int8
    assert len(infill.RankIndex.fit(list(range(0, 70_000, 7))).first) == 1


def by_hand(doc_id, text):
    """The same transformation with plain lists of lines."""
    text = text or ""
    lines = re.findall(infill.LINES, text)
    hexed = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(hexed[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or "<M>" in text:
        return doc_id, len(lines), "plain", text, None, None
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return doc_id, len(lines), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_documents_are_cut_by_hand_alike_and_restored(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = sorted(map(tuple, infill.fill_in_middle(docs).collect()))
    assert made == [by_hand(i, t) for i, t, _ in rows]
    assert {m[2] for m in made} == {"plain", "psm", "spm"}
    for row in infill.fill_in_middle_digests(docs).collect():
        text = rows[row.doc_id][1] or ""
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(made[row.doc_id][3].encode()).hexdigest()


def test_part_of_the_texts_stays_plain_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(400)], "doc_id long, text string")
    forms = [r.form for r in infill.fill_in_middle(docs, infill.Rule(cut=30)).collect()]
    assert 0.6 < forms.count("plain") / 400 < 0.8
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
    no_id = spark.createDataFrame([(None, "a\nb")], "doc_id long, text string").transform(infill.fill_in_middle).first()
    assert no_id.doc_id is None and infill.restore(no_id.output, no_id.form) == "a\nb"
