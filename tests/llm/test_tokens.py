"""Encoding, decoding and packing against the tokenizers library and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from finpulse.llm import bpe, packing

PARTS = ["a", "the", "'s", "'", "  ", " ", "\n", "\t", "é", "123", "<|endoftext|>", "\x1c", "\x85", "　", "。", "!?", "😀", "\r\n", "ªa"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def texts():
    # Made-up mixes of letters, white space and special tokens.
    rng = random.Random(1)
    return [None, "", "x" * 5000, "word " * 3000, *("".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(800))]


def test_ids_and_round_trip(spark, library, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs)).collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")


def test_packing_places_every_token_once(spark, library, texts):
    docs = spark.createDataFrame([*enumerate(texts), (0, None)], "doc_id long, text string").where("doc_id > 0")
    pieces = packing.packed(docs, window=64).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID], np.uint32)
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() == len(ids)
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    by_place = pieces.sort_values(["sequence_id", "offset"])
    assert (by_place.groupby("sequence_id").length.cumsum() - by_place.length == by_place.offset).all()
    used = pieces.groupby("sequence_id").length.sum()
    assert used.max() <= 64 and used.sum() > 0.97 * 64 * len(used)


def test_plan_uses_each_piece_once():
    rng = np.random.default_rng(0)
    for histogram in (rng.integers(0, 40, 257), np.bincount([5] * 1000, minlength=257), np.zeros(257, int)):
        histogram[0] = 0
        runs = packing.plan(histogram, 256)
        placed = np.bincount(runs[:, 0], runs[:, 2] * runs[:, 3], 257).astype(int)
        assert (placed == histogram).all()
        assert all(o + n * k <= 256 for n, _, k, _, _, o in runs)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(none).count() == 0 and bpe.encode(none).count() == 0
