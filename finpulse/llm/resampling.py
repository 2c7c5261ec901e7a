"""Draws the documents that are most like a target set, by importance resampling.

A text's features are all runs of one to three words; CRC-32 puts each into a bucket. How
much likelier a bucket is in the target texts than in all documents is its gain. A
document's weight is the sum of its features' gains, and noise of the Gumbel distribution
on top makes the highest scores a random draw in proportion to the weights.

Nearly all runs consist of few frequent words. Their vocabulary's head is broadcast: the
CRC-32 state after each frequent word, and after each pair of the most frequent ones, from
which longer runs go on. All other features, the tail, are hashed from their bytes. Both ways
give the same buckets, so the head decides only the time taken, never a result.
Texts are read three times (frequent words, bucket totals, weights), and only word counts,
bucket totals and one short row per document are shuffled.

Words are runs of lower-case letters, digits and all characters beyond ASCII, after A-Z were
lower-cased. Null and empty texts have no features and weight 0. Rows with the same id are
documents of their own; null ids come first among equal scores. An empty table gives an
empty result, and an empty target set makes all buckets equally likely there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import read_documents, stored, texts_of, whole_text
from finpulse.llm.numbering import numbered
from finpulse.sources.tables import table_path

BUCKETS = 10_000
LONGEST_RUN = 3
#: Words in the head, the most frequent of them whose pairs are in it too, and the bytes of its longest word. The head takes 8 MB at most.
HEAD_WORDS = 65_536
PAIRED_WORDS = 1_024
HEAD_WORD_BYTES = 32
#: Characters outside words, and A-Z.
GAPS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same for bytes of UTF-8: lower-cases A-Z and turns the gaps into spaces.
WORD_BYTES = bytes(c if c > 127 or chr(c) in LOWER + "0123456789" else c + 32 if chr(c) in UPPER else 32 for c in range(256))
#: Texts whose features are looked up together.
TEXTS_AT_ONCE = 500


def frequent_words(docs: DataFrame, most: int = HEAD_WORDS) -> list[bytes]:
    """The words that make up at least one in ``most`` of all words, most frequent first.
    There can't be more than ``most`` of them, so they fit the driver whatever the corpus holds."""
    words = docs.select(F.explode(F.split(F.translate("text", UPPER, LOWER), GAPS)).alias("word"))
    words = words.where(F.octet_length("word").between(1, HEAD_WORD_BYTES))
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") * most >= total).collect()
    return [row.word.encode() for row in sorted(found, key=lambda row: (-row.n, row.word))]


class Head:
    """CRC-32 states after frequent words and after pairs of the most frequent ones."""

    def __init__(self, words: list[bytes], paired: int = PAIRED_WORDS):
        self.number = {word: i for i, word in enumerate(words)}
        self.states = np.array([*map(crc32, words), 0], np.uint32)
        self.paired = min(paired, len(words))
        after = [b" " + word for word in words[: self.paired]]
        self.pair_states = np.array([[crc32(second, first) for second in after] for first in self.states[: self.paired].tolist()], np.uint32)


def feature_buckets(texts: list[bytes], head: Head, buckets: int = BUCKETS) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of words of each text; and for runs of one, two and three words the bucket of the run
    that starts at each word, ``buckets`` where the text ends before the run does."""
    split = [text.translate(WORD_BYTES).split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    words = [word for text in split for word in text]
    tail = len(head.number)
    numbers = np.fromiter(map(head.number.get, words, repeat(tail)), np.int64, len(words))
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))  # words from here to the end of the text

    states = head.states[numbers]
    unseen = np.flatnonzero(numbers == tail)
    states[unseen] = np.fromiter(map(crc32, map(words.__getitem__, unseen.tolist())), np.uint32, len(unseen))
    found = [states % buckets]
    after = [b" " + word for word in words]
    for run in range(2, LONGEST_RUN + 1):
        longer = np.zeros(len(words), np.uint32)
        direct = left >= run
        if run == 2 and head.paired:
            both = np.flatnonzero((numbers[:-1] < head.paired) & (numbers[1:] < head.paired) & direct[:-1])
            longer[both] = head.pair_states[numbers[both], numbers[both + 1]]
            direct[both] = False
        at = np.flatnonzero(direct)
        last = map(after.__getitem__, (at + run - 1).tolist())
        longer[at] = np.fromiter(map(crc32, last, states[at].tolist()), np.uint32, len(at))
        states = longer
        found.append(np.where(left >= run, states % buckets, buckets))
    return lengths, found


def bucket_totals(docs: DataFrame, head, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all documents are in each bucket. ``head`` is a broadcast :class:`Head`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            texts = texts_of(batch["text"])
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                for found in feature_buckets(texts[at : at + TEXTS_AT_ONCE], head.value, buckets)[1]:
                    totals += np.bincount(found, minlength=buckets + 1)
        filled = np.flatnonzero(totals[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(buckets, np.int64)  # one number per bucket, whatever the size of the corpus
    for row in rows:
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target set and in the corpus."""
    n = float(len(corpus))
    all_corpus, all_target = float(corpus.sum()), float(target.sum())
    ratio = [(t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)


def weighted(docs: DataFrame, target: DataFrame, head_words: int = HEAD_WORDS) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document, given the texts of ``target``."""
    context = docs.sparkSession.sparkContext
    head = context.broadcast(Head(frequent_words(docs, head_words)))
    gains = context.broadcast(np.append(bucket_gains(bucket_totals(docs, head), bucket_totals(target, head)), 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                lengths, found = feature_buckets(texts_of(some["text"]), head.value)
                ends = np.cumsum(lengths)
                sums = np.append(0, np.cumsum(sum(gains.value[x] for x in found)))
                features = sum(np.maximum(lengths - more, 0) for more in range(LONGEST_RUN))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(lengths), pa.array(features), pa.array(sums[ends] - sums[ends - lengths])],
                    names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20) -> DataFrame:
    """Draws ``percent`` % of the documents with ``least_words`` words or more, without putting any back.

    Returns every document: doc_id, n_words, n_features, weight, score and rank, which is null
    for those not drawn. The noise of a document depends on ``seed`` and its id alone.
    """
    mark = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(mark.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    enough = F.col("n_words") >= least_words
    scored = stored(weighted(docs, target).withColumn("score", F.col("weight") + noise), "scores")
    drawn = scored.where(enough).count() * percent // 100
    placed = numbered(scored, [F.desc(enough), F.desc("score"), F.col("doc_id")])
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(enough & (F.col("place") < drawn), F.col("place") + 1).alias("rank"))


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws 5 % of the documents, those most like the benchmark's texts first."""
    target = spark.read.parquet(table_path(data_dir, "benchmark"))
    return resampled(read_documents(spark, data_dir), target, percent=5, seed=42).drop("n_words")
