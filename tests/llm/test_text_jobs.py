"""Each text job against a brute-force version or an exact round trip, on small rows made here, odd ones included."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetstar.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    ngram_join,
    ngram_model,
    packing,
    quality,
    repeated_spans,
    reputation,
    toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
# An extra column whose name the jobs use themselves must not disturb them.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def words(seed: int, n: int, vocabulary: int = 3000) -> str:
    """Made-up prose: sentences of ten words."""
    drawn = np.random.default_rng(seed).integers(0, vocabulary, n)
    return " ".join(f"w{w}" + ("." if i % 10 == 9 else "") for i, w in enumerate(drawn))


@pytest.fixture(scope="module")
def texts() -> list:
    base = words(1, 200)
    changed = base.split(" ")
    changed[100] = "changed"
    return [
        None,
        "",
        " \n\t ",
        "one",
        "Two words",
        base,
        base,
        " ".join(changed),
        words(2, 120),
        words(2, 120) + " A tail that differs.",
        words(3, 9000),
        "don't  stop\n\n  aaaaaaaaa 12345 ñandú 漢字 <|endoftext|> x\x1cy é ...",
        base.upper(),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None, f"s{i % 3}" if i else None, 7, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(docs, texts):
    found = by_id(exact_dedup.find_copies(docs))
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(t or "", []).append(i * 3)
    for i, t in enumerate(texts):
        r, group = found[i * 3], same[t or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), i * 3 == max(group))
        assert r["text_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {max(g) for g in same.values()}


def test_dropping_copies_leaves_other_columns_alone(spark):
    """Whatever they are called, and however many copies there are."""
    rows = [(i, f"text {i // 3}", f"d{i}", f"r{i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, digest string, row string")
    left = exact_dedup.drop_copies(docs)
    assert left.schema == docs.schema and sorted(map(tuple, left.collect())) == rows[2::3]


def test_exact_copies_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (4, "a"), (None, "b"), (None, "b"), (9, "c"), (9, "c")], "doc_id long, text string")
    found = sorted(map(str, [(r[0], r[1], r[2], r[3]) for r in exact_dedup.find_copies(rows).collect()]))
    assert found == sorted(
        map(str, [(None, 4, 2, False), (4, 4, 2, True), *[(None, None, 2, True)] * 2, *[(9, 9, 2, True)] * 2])
    )


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    keys[:100, 0] = 7  # digests that begin alike
    hashed = exact_dedup.PerfectHash.from_bytes(exact_dedup.PerfectHash.build(keys).to_bytes())
    assert sorted(hashed.find(keys)) == list(range(len(keys)))


def brute_components(texts, rule: ngram_join.Rule) -> list[int]:
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        n = min(rule.words, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and rule.of * len(a & b) >= rule.like * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("rule", [ngram_join.Rule(3, 9, 10), ngram_join.Rule()])
def test_near_copies_lose_no_link(spark, texts, rule):
    # A hot group: copies of one text with more and more words changed, so that links form chains.
    rng, base = np.random.default_rng(5), words(9, 150).split(" ")
    many = list(texts)
    for changes in [0, 1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 12]:
        copy = list(base)
        for at in rng.choice(len(base), changes, replace=False):
            copy[at] = f"new{rng.integers(1e9)}"
        many.append(" ".join(copy))
    many += [" ".join(base[:n]) for n in (149, 140, 130, 120, 12, 11, 10, 9)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(many)], "doc_id long, text string").repartition(4)
    found = by_id(ngram_join.link_documents(rows, rule))
    assert [found[i]["component_id"] for i in range(len(many))] == brute_components(many, rule)


def test_divide_skip_equals_intersections():
    rng, rule = np.random.default_rng(3), ngram_join.Rule(3, 9, 10)
    query = np.unique(rng.integers(0, 10**6, 200).astype(np.uint64))
    members = []
    for lost in rng.integers(0, 25, 60):
        kept = rng.choice(query, len(query) - lost, replace=False)
        members.append(np.unique(np.append(kept, rng.integers(10**6, 10**7, lost // 2).astype(np.uint64))))
    expected = [i for i, m in enumerate(members) if 10 * len(np.intersect1d(query, m)) >= 9 * len(np.union1d(query, m))]
    assert ngram_join.divide_skip(query, members, rule) == expected and 0 < len(expected) < 60


@needs_tokenizers
@pytest.mark.parametrize("rule", [ngram_join.Rule(3, 9, 10), ngram_join.Rule()])
def test_linked_sets_have_a_part_in_common(rule):
    """Sets as far apart as a link allows, of all sizes, meet in one part at least."""
    rng, sizes = np.random.default_rng(11), rule.first_sizes()
    for size in [*range(1, 60), 250, 1000] * 10:
        differing = size * (rule.of - rule.like) // rule.of
        tokens = rng.integers(0, 2**64, size, np.uint64)
        added = int(rng.integers(0, differing + 1))
        # `added` shingles are only in one set, the others only in the other; together they are a tenth or a fifth of the union.
        a, b = np.unique(tokens[added:]), np.unique(tokens[: size - (differing - added)])
        assert len(np.intersect1d(a, b)) * rule.of >= rule.like * size
        assert set(ngram_join.part_keys(a, rule, sizes)) & set(ngram_join.part_keys(b, rule, sizes))


def test_bpe_equals_the_tokenizers_library(docs, texts):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    reference, found = Tokenizer.from_file(path), by_id(bpe.token_digests(docs, path))
    encoded = by_id(bpe.encode_documents(docs, path))
    for i, t in enumerate(texts):
        ids = reference.encode(t or "", add_special_tokens=False).ids
        assert encoded[i * 3]["ids"] == ids
        assert found[i * 3]["n_tokens"] == len(ids)
        assert found[i * 3]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i * 3]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()


@needs_tokenizers
def test_packing_loses_no_token(docs, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).collect()
    joined, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        joined[r["doc_id"]] = joined.get(r["doc_id"], b"") + r["ids"]
        assert len(joined[r["doc_id"]]) == 4 * (r["start"] + r["length"])
    for i, t in enumerate(texts):
        ids = reference.encode(t or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(joined[i * 3], "<u4").tolist() == ids
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in sequences.values())


def test_windows_keep_the_mixture():
    queues = {"a": [500] * 400, "b": [3000] * 40, "c": [40_000] * 2}
    shares = {"a": 0.5, "b": 0.3, "c": 0.2}
    filled: dict[int, Counter] = {}
    for source, _, _, length, sequence, _ in packing.deal(queues, shares, {"a": 900.0, "b": -900.0}):
        filled.setdefault(sequence, Counter())[source] += length
    for sequence in range(1, 150):
        for source, share in shares.items():
            so_far = sum(filled[s][source] for s in range(sequence + 1))
            assert abs(so_far - share * packing.WINDOW * (sequence + 1)) < 2 * packing.WINDOW


def test_large_debts_are_repaid_over_all_windows():
    """A source that is owed 50,000 tokens is ahead by a part of them that grows window by window."""
    queues, shares = {"a": [500] * 1200, "b": [700] * 900}, {"a": 0.5, "b": 0.5}
    ahead, windows = Counter(), 600_000 // packing.WINDOW
    for source, _, _, length, sequence, _ in packing.deal(queues, shares, {"a": 50_000.0, "b": -50_000.0}):
        ahead[sequence] += length if source == "a" else -length
    for part in (0.25, 0.5, 0.75):
        at = int(windows * part)
        expected = 100_000 * at * packing.WINDOW / (1200 * 500 + 900 * 700)
        assert abs(sum(ahead[s] for s in range(at)) - expected) < 3 * packing.WINDOW


def test_quick_ids_equal_those_of_the_library():
    if not TOKENIZERS:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        made = packing.WordTokenizer(file.read(), 1)
    odd = "don't it's'LL 12ab3 --!! Straße ÀÉ </w> x</w> a|b <|endoftext|> \x01 a\x01b \x7f ΑΣ ŉ'S İx ''s naïve \xa0x 漢字 e\u0301".split(" ")
    every = odd + words(9, 3000, 10_000).split()
    found = made.encode([w.encode() for w in every])
    for word, ids in zip(every, found):
        assert np.frombuffer(ids, "<u2").tolist() == [*made.tokenizer.encode(word, add_special_tokens=False).ids, 1], word


@needs_tokenizers
def test_repeated_words_are_encoded_once():
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        made = packing.WordTokenizer(file.read(), 1)
    seen, ranks = [], made.ranks

    class Recorder:
        def encode_to_numpy(self, text, **options):
            seen.append(text)
            return ranks.encode_to_numpy(text, **options)

    made.ranks = Recorder()
    first, second = made.encode([b"salt and pepper " * 5000, b"pepper\n\nand salt"])
    assert len(first) == 2 * (3 * 5000 + 1) and first[:6] == second[4:6] + second[2:4] + second[:2]
    assert len(seen) == 1 and seen[0].count("pepper") == 1


def test_language_scores(docs, texts):
    rows = docs.where("doc_id <> 24")
    found = by_id(ngram_model.score_texts(docs, rows))
    cut = {i * 3: (t or "").encode().lower().split() + ["end"] for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in cut.items() if i != 24 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    for i, ws in cut.items():
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in seen for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws))
        assert r["score"] < 0
    assert found[15]["score"] > found[15]["base_score"]  # a text seen three times


def test_scores_know_rare_words_of_a_large_vocabulary(spark):
    """Every word and pair occurs once; the scored text shares one pair with them, its first word at a text's start."""
    n = 300_000
    rows = [(i, " ".join(f"w{w}" for w in range(i, n, 10))) for i in range(10)] + [(10, "w7 w8 never")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = by_id(ngram_model.score_texts(docs, docs.where("doc_id < 10")))[10]
    size = (n + 10) + (n + 1) + 1
    alone = [2 / size, 2 / size, 1 / size, 11 / size]  # the last is the end, seen ten times
    # A word never seen says nothing about the next one.
    first = np.log10(0.25 * 1 / 10 + 0.75 * alone[0])
    expected = first + sum(np.log10(0.75 * p) for p in alone[1:3]) + np.log10(alone[3])
    assert found["n_known"] == 3 and found["score"] == pytest.approx(expected)


def test_scores_learn_from_every_pair(spark):
    """Pairs seen once count as well, and all that can follow a word has a chance of 1 together at most."""
    rows = [(i, t) for i, t in enumerate(["c a", "c a", "c b", "c b", "c d", "a c", "b d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = [["end", *t.split(), "end"] for _, t in rows]
    seen, before = Counter(w for ws in cut for w in ws[1:]), Counter(w for ws in cut for w in ws[:-1])
    pairs = Counter(p for ws in cut for p in zip(ws, ws[1:]))
    assert pairs["c", "d"] == 1 and seen == before

    def chance(word: str, after: str) -> float:
        count = pairs[after, word]
        least = 2 ** (count.bit_length() - 1) if count else 0
        return 0.25 * least / seen[after] + 0.75 * (seen[word] + 1) / (seen.total() + len(seen) + 1)

    found = by_id(ngram_model.score_texts(docs, docs))
    for (i, _), ws in zip(rows, cut):
        assert found[i]["score"] == pytest.approx(sum(np.log10(chance(w, p)) for p, w in zip(ws, ws[1:])))
    assert all(sum(chance(w, after) for w in seen) <= 1 for after in seen)


def test_filter_returns_count_classes():
    keys = np.random.default_rng(1).integers(0, 2**56, 4000).astype(np.uint64)  # all in the first row
    counts = np.random.default_rng(2).integers(2, 500, 4000)
    found = 2.0 ** ngram_model.stored_classes(ngram_model.filter_shard(keys, counts), keys)
    assert (found >= 2.0 ** np.floor(np.log2(counts))).all()  # never below the class
    assert np.mean(found == 2.0 ** np.floor(np.log2(counts))) > 0.95


def test_fingerprints_estimate_likeness(docs, texts):
    found = by_id(fingerprints.fingerprint_neighbours(docs))
    errors = []
    for i, t in enumerate(texts):
        t, after, r = t or "", texts[(i + 1) % len(texts)] or "", found[i * 3]
        quarter = len(t) // 4
        edited = t[: len(t) - quarter] + after[:quarter]
        assert r["n_chars"] == len(t) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, r["near_edited"]), (after, r["near_next"])):
            a, b = (Counter(x.encode().lower().split()) for x in (t, other))
            errors.append(near - (sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0))
    assert found[15]["fingerprint"] == found[18]["fingerprint"] and found[15]["near_next"] == 1
    assert max(map(abs, errors)) < 0.3 and abs(np.mean(errors)) < 0.05


def test_repeated_passages_are_cut_once(spark, docs):
    passage = words(20, 60)
    rows = [(i, words(30 + i, 50) + " " + passage + " " + words(60 + i, 40), 1) for i in range(5)] + [(9, None, None)]
    out = by_id(repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")))
    assert out[0]["text"] == rows[0][1] and out[9]["text"] is None
    for i in range(1, 5):
        assert out[i]["text"] == words(30 + i, 50) + " " + words(60 + i, 40)
        assert out[i]["n_chars"] == len(out[i]["text"])
    assert repeated_spans.remove_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("hot", [0, 3, 1000])
def test_repeats_equal_comparing_all_runs(spark, hot):
    """Texts of few sentences, so most runs repeat; columns are named like those the job uses itself."""
    draw = np.random.default_rng(11)
    known = [words(200 + i, 10) for i in range(12)]
    rows = [(i // 2, " ".join(known[k] for k in draw.integers(0, 12, 6)), "kept", i) for i in range(40)] + [(None, known[0], "kept", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, key long")
    expected, first = {}, {}
    ordered = [r for r in docs.select("*", F.xxhash64("text").alias("hash")).collect()]
    for r in sorted(ordered, key=lambda r: (-(2**63) if r.doc_id is None else r.doc_id, r.hash)):
        covered = set()
        for start, end, span in sorted(repeated_spans.span_hashes(r.text)):
            place = first.setdefault(span, (r.doc_id, r.hash, start, end))
            if place != (r.doc_id, r.hash, start, end):
                covered.update(range(max(start, place[3]) if place[:2] == (r.doc_id, r.hash) else start, end))
        expected[r.key] = "".join(c for at, c in enumerate(r.text) if at not in covered)
    found = repeated_spans.repeated_runs(docs, hot_spans=hot).collect()
    by_place = {(r.id, r.key): r.runs for r in found}
    for r in ordered:
        runs = by_place.get((-(2**63) if r.doc_id is None else r.doc_id, r.hash), [])
        assert repeated_spans.cut(r.text, runs) == expected[r.key]
    out = repeated_spans.remove_repeats(docs).collect()
    assert {r.key: r.text for r in out} == expected and {r.runs for r in out} == {"kept"}


def test_passages_without_two_whole_sentences_are_cut(spark):
    """Made-up texts: every pair shares a passage, set in different surroundings."""
    draw = np.random.default_rng(7)
    plain = words(80, 60).replace(".", "")
    han = "".join(map(chr, draw.integers(0x4E00, 0x9000, 90)))
    passages = {
        "one long sentence": plain + ". ",
        "short lines": "".join(f"{a} {b}\n" for a, b in zip(plain.split()[::2], plain.split()[1::2])),
        "Chinese": f"{han[:40]}。{han[40:]}。",
        "Hindi": "".join(f"{words(81 + i, 12, 90).replace('.', '')}। " for i in range(5)),
    }
    rows = []
    for i, passage in enumerate(passages.values()):
        rows += [(2 * i, f"First {i}. {passage}Tail {i}."), (2 * i + 1, f"Other {i}. {passage}End {i}.")]
    # The passage begins and ends inside a sentence.
    inside = words(90, 80).replace(".", "")
    rows += [(20 + i, f"{words(91 + i, 9)} {inside} {words(95 + i, 9)}") for i in range(2)]
    # Short phrases and a text that only repeats its own words stay.
    rows += [(30, "Yes. Of course. Right."), (31, "No. Yes. Of course. Fine."), (32, "la " * 30)]
    out = by_id(repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, name in enumerate(passages):
        assert out[2 * i]["text"] == rows[2 * i][1], name
        assert out[2 * i + 1]["text"] == f"Other {i}. End {i}.", name
    assert out[20]["text"] == rows[8][1]
    assert len(set(out[21]["text"].split()) & set(inside.split())) < 25
    assert [out[i]["text"] for i in (30, 31)] == [rows[10][1], rows[11][1]]
    assert out[32]["text"].split().count("la") >= 25


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: good ones, shouted ones (quality 0), and ones with an insult (toxic 1)."""
    rows, marks = [], []
    for i in range(600):
        text, bad, toxic = words(1000 + i, 60, 400), i % 5 == 0, i % 7 == 0
        text = text.upper().replace(" ", "!! ") if bad else text
        rows.append((i, text + (" you blockhead." if toxic else "")))
        marks.append((i, int(not bad), int(toxic)))
    rows.append((600, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    found = by_id(quality.score_quality(docs, quality.fit_quality(docs, labels.where("doc_id % 3 > 0"))))
    assert len(found) == 601 and 0 <= found[600]["score"] <= 1
    assert np.mean([found[i]["predicted"] == (i % 5 > 0) for i in range(0, 600, 3)]) > 0.95


def test_toxicity_on_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_severity(docs, labels.where("doc_id % 3 > 0"))
    found = by_id(toxicity.score_toxicity(docs, model))
    assert list(model.thresholds) == sorted(model.thresholds)
    assert np.mean([found[i]["toxic"] == (i % 7 == 0) for i in range(0, 600, 3)]) > 0.98
    assert not found[600]["toxic"]
    assert toxicity.drop_toxic(docs, model).count() == sum(not r["toxic"] for r in found.values())
    none = toxicity.fit_severity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, none).where("toxic").count() == 0


def test_urls(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notcom/fr/": ("notcom", "/fr/", None, "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://org?a=/b": ("org", "", None, "allow"),
        "no scheme/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://bad.site.net/1": ("bad.site.net", "/1", None, "block"),
        "http://good.site.net/1": ("good.site.net", "/1", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    outcomes = [("bad.site.net", 1)] * 40 + [("good.site.net", 0)] * 40 + [(f"h{i}.org", i % 2) for i in range(9)]
    found = reputation.filter_urls(pages, spark.createDataFrame(outcomes, "host string, bad int")).collect()
    assert {tuple(r)[:5] for r in found} == {(i, *v) for i, v in enumerate(cases.values())}


def test_reputation_shrinks_small_hosts(spark):
    rows = [("big.a.com", int(i < 90)) for i in range(100)] + [("small.b.com", 1)] + [(f"x{i}.c.com", 0) for i in range(50)]
    found = {r["host"]: r for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert 0.9 > found["big.a.com"]["mean"] > found["small.b.com"]["mean"] > found["x1.c.com"]["mean"] > 0
    assert found["big.a.com"]["lower"] > 0.8 > 0.5 > found["small.b.com"]["lower"]  # one page proves little


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    outcomes = [(f"h{i}.bad.net", 1) for i in range(8) for _ in range(20)]
    outcomes += [(f"h{i}.good{i}.net", 0) for i in range(30) for _ in range(20)]
    outcomes += [(f"h{i}.site{i}.xyz", 1) for i in range(20) for _ in range(20)]
    cases = {"new.bad.net": "block", "new.good1.net": "allow", "new.unknown.net": "allow", "new.unknown.xyz": "block", "a.b.c": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(cases)], "page_id long, url string")
    found = reputation.filter_urls(pages, spark.createDataFrame(outcomes, "host string, bad int"), rules=()).collect()
    assert {r["host"]: r["verdict"] for r in found} == cases
    assert all(r["bad_share_lower"] is not None for r in found)


def test_empty_tables(empty):
    labels = empty.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert exact_dedup.find_copies(empty).count() == 0
    assert ngram_join.link_documents(empty).count() == 0
    assert fingerprints.fingerprint_neighbours(empty).count() == 0
    assert repeated_spans.remove_repeats(empty).count() == 0
    assert ngram_model.score_texts(empty, empty).count() == 0
    assert quality.score_quality(empty, quality.fit_quality(empty, labels)).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.fit_severity(empty, labels)).count() == 0
    if TOKENIZERS:
        assert packing.pack(empty, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0


@needs_tokenizers
def test_pipeline_over_odd_rows(spark, odd):
    import corpus_pipeline

    docs = kept = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd).checkpoint()
        assert kept.columns == docs.columns
    last = corpus_pipeline.STAGES[-1][1](spark, kept, odd)
    assert last.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count() > 0
    sums = last.agg(F.sum("length"), F.sum(F.length("ids"))).first()
    assert sums[1] == 4 * sums[0]
