"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from finpulse.llm import exact_dedup, simhash, substring_dedup
from finpulse.llm.common import word_hashes
from finpulse.llm.components import component_roots

SCHEMA = "doc_id long, text string, mark string, name string, side string"


def frame(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "m", "n", "s") for r in rows], SCHEMA)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


ODD = [(1, "a" * 100), (2, "a" * 100), (3, None), (4, ""), (4, ""), (None, "a" * 100), (None, "b" * 64), (5, "a" * 64 + "b" * 36),
       (6, "a" * 64), (7, "é" * 40), (8, "é" * 40), (9, "x" * 300), (9, "x" * 300), (9, "x" * 299), (10, "x" * 300)]


def test_exact_groups(spark):
    by_text = defaultdict(list)
    for doc_id, text in ODD:
        by_text[text or ""].append(doc_id)
    want = set()
    for text, ids in by_text.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {(i, keep, len(ids), i == keep, digest(text)) for i in ids}
    found = exact_dedup.text_groups(frame(spark, ODD), block_bytes=32).drop("copies")
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)


def test_one_row_of_each_text_stays(spark):
    kept = exact_dedup.one_of_each_text(frame(spark, ODD))
    assert kept.columns == ["doc_id", "text", "mark", "name", "side"]
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ODD})


def test_fingerprints(spark):
    rows = [(1, "The cat SAT on the mat, the end"), (2, "one two"), (3, None), (4, " \t\n"), (5, "É a b c d e f g")]
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(frame(spark, rows)).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id] % 2**64 == want


def connected(values, distance):
    """Sets of connected values, by comparing all pairs."""
    values = np.array(values, np.uint64)
    label = np.arange(len(values))
    for i in range(len(values)):
        near = np.bitwise_count(values ^ values[i]) <= distance
        label[np.isin(label, label[near])] = label[near].min()
    return {frozenset(values[label == x].tolist()) for x in set(label)}


def test_links_connect_all_near_fingerprints(spark):
    rng = np.random.default_rng(1)
    flip = lambda v, k: v ^ sum(1 << int(b) for b in set(rng.integers(0, 64, k)))
    values = [int(v) for v in rng.integers(0, 2**63, 300)]
    values += [flip(values[0], 4) for _ in range(700)]  # a dense ball
    for _ in range(100):
        values.append(flip(values[-1], 4))  # a long chain
    values = sorted(set(values))
    table = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long")
    root = {r.node % 2**64: r.root for r in component_roots(simhash.near_links(table, 4)).collect()}
    found = defaultdict(set)
    for v in values:
        found[root.get(v, v)].add(v)
    assert {frozenset(s) for s in found.values()} == connected(values, 4)


def test_near_copies_of_one_group_leave_one(spark):
    base = " ".join(random.Random(2).choices("abcdefghijklmnop", k=3000))
    rows = [(3, base), (1, base + " z"), (2, base), (7, "other text entirely, of a few words"), (None, None), (8, "")]
    kept = {r.doc_id for r in simhash.one_of_each_group(frame(spark, rows)).collect()}
    assert kept == {1, 7, 8}


def test_stages_leave_one_row_of_each_group(spark):
    """Repeated and missing ids; null beside empty texts. All rows are made up."""
    rng = random.Random(4)
    one, two, three = (" ".join(rng.choices("abcdefghijklmnop", k=3000)) for _ in range(3))
    near = [(5, one), (5, one + " z"), (5, two), (3, two + " z"), (None, three), (None, three + " z"), (None, three), (6, None), (6, "")]
    left = [(r.doc_id, (r.text or "")[:40]) for r in simhash.one_of_each_group(frame(spark, near)).collect()]
    assert sorted(left, key=str) == sorted([(5, one[:40]), (3, two[:40]), (None, three[:40]), (6, "")], key=str)
    equal = [(4, None), (4, ""), (5, "x"), (5, "x"), (None, "y"), (None, "y")]
    left = [(r.doc_id, r.text or "") for r in exact_dedup.one_of_each_text(frame(spark, equal)).collect()]
    assert sorted(left, key=str) == [(4, ""), (5, "x"), (None, "y")]


def kept_words(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            content = tuple(words[i : i + window])
            if content in seen:
                gone.update(range(i, i + window))
            seen.add(content)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


@pytest.mark.parametrize("most", [substring_dedup.MOST_ANCHOR_WORDS, 500, 0])
def test_repeated_passages(spark, monkeypatch, most):
    monkeypatch.setattr(substring_dedup, "MOST_ANCHOR_WORDS", most)
    rng = random.Random(3)
    passages = [rng.choices("abcde", k=30) for _ in range(4)]
    text = lambda: " ".join(sum((rng.choice(passages) if rng.random() < 0.5 else rng.choices("abcde", k=rng.randint(1, 25)) for _ in range(rng.randint(0, 5))), []))
    rows = [(i, text()) for i in range(120)] + [(None, "a " * 70), (500, "a " * 50), (501, None), (502, "")]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.with_kept_words(frame(spark, rows)).collect()}
    want = kept_words(rows, 20)
    assert found == want and sum(w[1] for w in want.values()) > 1000
    cut = {r.doc_id: r for r in substring_dedup.without_repeats(frame(spark, rows)).collect()}
    assert {i: " ".join((r.text or "").split()) for i, r in cut.items()} == {i: w[2] for i, w in want.items()}
    assert cut[501].text is None and cut[1].side == "s"


def test_surroundings_of_a_common_passage_are_not_indexed_together(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aeioustrnl", k=6))
    passage = [word() for _ in range(30)]
    rows = [(i, " ".join([*(word() for _ in range(15)), *passage, *(word() for _ in range(15))])) for i in range(3000)]
    docs = frame(spark, rows)
    sizes = defaultdict(int)
    for r in substring_dedup.candidates(docs, 20).collect():
        for s in r.segments:
            sizes[s.anchor] += 0 if s.large else s.windows + 19
    assert max(sizes.values()) <= 50_000
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.with_kept_words(docs).collect()}
    assert found == kept_words(rows, 20) and found[0][1] == 0 and all(found[i][1] >= 30 for i in range(1, 3000))


def test_very_many_equal_rows_are_one_document(spark):
    rng = random.Random(9)
    text = " ".join("".join(rng.choices("aeioustrnl", k=6)) for _ in range(600))
    other = " ".join(text.split()[100:140])
    docs = spark.range(10_000).select(F.lit(7).cast("long").alias("doc_id"), F.lit(text).alias("text"))
    docs = docs.union(spark.createDataFrame([(8, other), (8, other), (None, other)], "doc_id long, text string"))
    cut = substring_dedup.candidates(docs, 20).collect()
    assert len(cut) == 3 and max(len({s.start for s in r.segments}) for r in cut) == max(len(r.segments) for r in cut)
    found = substring_dedup.with_kept_words(docs).groupBy("doc_id", "n_words", "n_removed").count().collect()
    assert {tuple(r) for r in found} == {(None, 40, 0, 1), (7, 600, 40, 10_000), (8, 40, 40, 2)}


def test_word_hashes():
    words = [f"{i:x}é".encode() for i in range(300_000)] + [b"\xff", b"a", b"A"]
    found = word_hashes(words * 2)
    assert found.dtype == np.uint64 and len(set(found.tolist())) == len(words)
    assert (found[: len(words)] == found[len(words) :]).all() and not len(word_hashes([]))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.text_groups(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.with_kept_words(none).count() == 0
