"""The text jobs as they are called: on stored tables made here, against plain Python."""

from __future__ import annotations

import hashlib
import os
from zlib import crc32

import pytest

from fleetstar.llm import queries

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The key is made up for this test and was never valid.
TEXTS = [None, "", "one line", "a b\nc d\n" * 5, "token = 'abcdef0123456789abcdef0123456789' ok", "one line"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_secrets_found(spark, stored):
    rows = {r.doc_id: r for r in queries.secrets_found(spark, stored).collect()}
    assert rows[4][1:] == (1, 0, 1, sha("assign:0:41,hex:9:41"), "assign:0:41,hex:9:41")
    assert all(rows[i][1:] == (0, 0, 0, sha(""), "") for i in (0, 1, 2, 3, 5))


def test_cut_for_infilling(spark, stored):
    for row in queries.cut_for_infilling(spark, stored).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.restored_sha256 == sha(text) and row.n == len(text.splitlines())
        assert (row.form == "plain") == (not text) == (row.prefix_chars is None)


@needs_tokenizers
def test_aligned_tokens(spark, stored):
    rows = {r.doc_id: r for r in queries.aligned_tokens(spark, stored).collect()}
    assert rows[2][1:] == rows[5][1:] and rows[2].n_groups == rows[2].n_links == 2 and rows[2].count_sum == 8 - 4
    assert rows[0][1:] == rows[1][1:] == (0, 0, 0, 0, 0, 0, "")


@needs_tokenizers
def test_packed_sequences_carry_the_checksum_of_their_ids(spark, stored):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    for row in queries.packed_sequences(spark, stored).collect():
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        piece = ids[row.start : row.start + row.length]
        assert row.ids_crc32 == crc32(b"".join(i.to_bytes(4, "little") for i in piece)) and row.doc_tokens == len(ids)


def test_language_scores_hold_out_a_seventh(spark, stored):
    for row in queries.language_scores(spark, stored).collect():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 7 == 2)
