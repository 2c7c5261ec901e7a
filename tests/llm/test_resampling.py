"""Resampling against a plain count of all runs of words."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from finpulse.llm import resampling


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target, percent, seed):
    corpus, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1.0) * (s + 10_000.0) / ((corpus[b] + 1.0) * (t + 10_000.0))))
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * percent // 100]):
        row[5] = rank + 1
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("n", [0, 400])
def test_weights_and_draw_equal_a_plain_count(spark, n):
    rng = random.Random(3)
    # Made-up words: a few frequent ones, rare ones, capitals, other scripts and one beyond the head's length.
    words = ["the", "The", "of", "Épée", "été", "日本", "x1", "a-b", "\x7f", "İ", "w" * 70, *(f"rare{i}" for i in range(500))]
    text = lambda k: " ".join(rng.choices(words, [90, 40, 60, 9, 9, 9, 9, 9, 9, 9, 9, *[1] * 500], k=k))
    docs = [(i, text(rng.choice([0, 1, 2, 19, 20, 60]))) for i in range(n)]
    if n:
        docs += [(n, None), (n + 1, ""), (None, text(30)), (7, docs[7][1]), (n + 2, text(40_000))]
    target = [text(50), None, "", "the of the of"]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, rank string, weight int").repartition(3)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resampled(table, goal, percent=30, seed=5)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, 30, 5)


def test_head_changes_no_bucket():
    texts = [b"the of the rare of the", b"", b"of", b"rare the", b"the of"]
    heads = [resampling.Head(words, paired) for words, paired in (([], 0), ([b"the"], 1), ([b"the", b"of"], 1), ([b"the", b"of"], 2))]
    found = [[x.tolist() for x in resampling.feature_buckets(texts, head)[1]] for head in heads]
    assert all(x == found[0] for x in found)
