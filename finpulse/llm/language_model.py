"""Text scores by an n-gram language model with deleted interpolation.

The probability of a word after others mixes several estimates: how often the word follows the
last words of its context, for runs of up to ``LONGEST`` words, how often it occurs at all, and an
even share. The mixture weights depend on how often the context was seen, in
buckets that double in size. They are learned by expectation-maximisation: a
part of the training documents is deleted from the counts, and the weights are
those that make this part likeliest.

Counts cover the whole corpus and grow with it, so no task can hold them all.
Documents are dealt into blocks. Each block counts its distinct runs of words, the counts of
equal runs are summed over all blocks, and each block gets back the totals of its runs. Between
these steps runs don't travel one by one: a row holds all runs of a block whose hashes begin
alike. The smaller the blocks, the fewer bits have to be alike, so the rows grow with the text,
not with the number of blocks. The blocks then score their documents.

Letters A-Z are lower-cased. A text's tokens are its words and one end, which also stands
before the first word. A null text is only an end. Runs are told apart by 60-bit hashes.
Rows that repeat, with null ids or not, count and are scored each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import crc_slice, mix, read_documents, shuffle_partitions, stored, texts_of, whole_text, word_hashes

SLICES = 10
HELD_OUT_SLICE = 0
TUNING_SLICE = 1
EVEN_SHARE = 0.1
#: Words in the longest runs that are counted.
LONGEST = 2
#: Context counts have fewer bits than this.
BUCKETS = 64
#: Steps for each doubling of an estimate when weights are learned.
STEPS = 4
#: Bytes of text for each range of keys that a block sends together, and the most bits that tell ranges apart.
RANGE_BYTES = 256
MOST_RANGE_BITS = 16
END = np.uint64(0x5851F42D4C957F2D)


def tokens_of(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the (compressed) texts, and the number of tokens of each."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    found, sizes = [np.array([], np.uint64)], []
    for at in range(0, len(packed), 500):
        texts = [unpack(text).lower().split() for text in packed[at : at + 500]]
        words = [len(text) for text in texts]
        found.append(np.insert(word_hashes([w for text in texts for w in text]), np.cumsum(words), END))
        sizes += words
    return np.concatenate(found), np.array(sizes, dtype=np.int64) + 1


def runs_of(tokens: np.ndarray, longest: int) -> list[np.ndarray]:
    """Keys of the runs of 1, 2 and at most 3 tokens that end at each token: two bits for the length, a hash
    and two free bits. Texts stand one after another; no run reaches back beyond the end that stands
    before its text."""
    key = lambda hashes, length: np.uint64(length << 62) | hashes >> np.uint64(4) << np.uint64(2)
    found, first = [key(tokens, 1)], np.append(True, tokens[:-1] == END)[: len(tokens)]
    for length in range(2, longest + 1):
        before = np.where(first, END, np.roll(found[-1], 1))
        found.append(key(mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), length))
    return found


def dealt(docs: DataFrame, blocks: int) -> DataFrame:
    """doc_id, slice, block and the text, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(map(pack, texts_of(batch["text"])), pa.binary())], names=["doc_id", "slice", "block", "packed"])

    rows = docs.select("doc_id", crc_slice("doc_id", SLICES).cast("int").alias("slice"),
                       F.pmod(F.xxhash64("doc_id", F.hash(whole_text())), F.lit(blocks)).cast("int").alias("block"), whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, slice int, block int, packed binary")


def numbers(lists: pa.ChunkedArray) -> np.ndarray:
    """All numbers of a column of lists, in order."""
    return pa.compute.list_flatten(lists).to_numpy()


def range_bits(docs: DataFrame, blocks: int) -> int:
    """How many leading bits the keys in one row have in common."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_RANGE_BITS, max(1, (size // blocks // RANGE_BYTES).bit_length()))


def totals(rows: DataFrame, longest: int, bits: int) -> DataFrame:
    """How often the runs of each block occur in all blocks: block, range, training (a count for each of the
    block's distinct runs in this range, by key) and rest (the same without the tuning slice, only for runs in
    the block's own tuning texts). Keys with the same first ``bits`` bits are a range.

    The columns trained, tuned (tokens), types and types_left (distinct words, in all training texts
    and without the tuning slice) are to be summed over all rows.
    """

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(table["packed"].to_pylist())
        part = np.repeat(table["slice"].to_numpy(), sizes)
        # The free bits say what a run counts for: 1 for training and tuning, 2 for training only.
        use = np.where(part == HELD_OUT_SLICE, 0, np.where(part == TUNING_SLICE, 1, 2)).astype(np.uint64)
        keys = np.sort(np.concatenate([keys | use for keys in runs_of(tokens, longest)]))
        use, keys = keys & np.uint64(3), keys & ~np.uint64(3)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        count = lambda chosen: np.add.reduceat(chosen, starts, dtype=np.int32)
        keys = keys[starts]
        ranges = (keys >> np.uint64(64 - bits)).astype(np.int32)
        cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        lists = lambda values: pa.ListArray.from_arrays(np.append(cuts, len(keys)).astype(np.int32), values)
        return pa.table({"block": np.full(len(cuts), key[0].as_py(), np.int32), "range": ranges[cuts],
                         "keys": lists(keys.view(np.int64)), "own": lists(count(use > 0)), "own_tuning": lists(count(use == 1))})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        distinct, place = np.unique(numbers(table["keys"]).view(np.uint64), return_inverse=True)
        own_tuning = numbers(table["own_tuning"])
        training, tuning = (np.bincount(place, n, len(distinct)).astype(np.int64) for n in (numbers(table["own"]), own_tuning))
        rest, words = training - tuning, distinct >> np.uint64(62) == 1
        ends = np.cumsum(np.append(0, pa.compute.list_value_length(table["keys"]).to_numpy()))
        asked = np.append(0, np.cumsum(own_tuning > 0))
        once = lambda n: np.append(n, np.zeros(table.num_rows - 1, np.int64))
        found = pa.table({
            "block": table["block"], "range": table["range"], "training": pa.ListArray.from_arrays(ends.astype(np.int32), training[place]),
            "rest": pa.ListArray.from_arrays(asked[ends].astype(np.int32), rest[place[own_tuning > 0]]),
            "trained": once(training[words].sum()), "tuned": once(tuning[words].sum()),
            "types": once((training[words] > 0).sum()), "types_left": once((rest[words] > 0).sum())})
        yield from found.to_batches(max_chunksize=5_000)

    asked = rows.groupBy("block").applyInArrow(ask, "block int, range int, keys array<long>, own array<int>, own_tuning array<int>")
    return asked.repartition(shuffle_partitions(rows.sparkSession), "range").mapInArrow(
        add_up, "block int, range int, training array<long>, rest array<long>, trained long, tuned long, types long, types_left long")


def estimates(tokens: np.ndarray, answers: pa.Table, longest: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each token: its count, the bucket of its context, and its share after contexts of
    ``longest`` - 1 words down to one. ``answers`` has the counts of all distinct runs of ``tokens``, by range."""
    counts, told = [], numbers(answers.sort_by("range")["counts"])
    for keys in runs_of(tokens, longest):
        distinct, place = np.unique(keys, return_inverse=True)
        counts.append(told[: len(distinct)][place])
        told = told[len(distinct) :]
    first = np.append(True, tokens[:-1] == END)
    texts = counts[0][tokens == END][0]  # every text has an end, and a text's first token follows one
    bucket, shares = np.zeros(len(tokens), np.int64), []
    for level, (context, count) in enumerate(zip(counts, counts[1:])):
        context = np.where(first, texts, np.roll(context, 1))
        bucket = np.where(context > 0, BUCKETS * level + np.log2(context + 1).astype(np.int64), bucket)
        shares.insert(0, count / np.maximum(context, 1))
    return counts[0], bucket, shares


def tuned_weights(bucket: np.ndarray, shares: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Mixture weights of the estimates for each bucket by expectation-maximisation.

    ``shares``: one row of estimates for each of ``bucket``; ``n``: how many tuning tokens have them.
    """
    size, kinds = int(bucket.max(initial=0)) + 1, shares.shape[1]
    weights = np.full((size, kinds), 1 / kinds)
    for _ in range(rounds):
        part = weights[bucket] * shares
        part *= (n / part.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, part[:, i], size) for i in range(kinds)], axis=1) + 0.01
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def scored(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10) of every text."""
    blocks = shuffle_partitions(docs.sparkSession)
    rows = dealt(docs, blocks)
    answers = stored(totals(rows, longest, range_bits(docs, blocks)), "word-counts")
    trained, tuned, types, types_left = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("trained", "tuned", "types", "types_left"))).first()
    told = lambda counts: answers.where(F.size(counts) > 0).select("block", "range", F.col(counts).alias("counts"))
    names = [f"share_{i}" for i in range(longest)]

    def cells(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, _ = tokens_of(texts["packed"].to_pylist())
        word, bucket, shares = estimates(tokens, answers, longest)
        # In steps of a power of two, so the number of cells is bounded; 1 stands for zero.
        coarse = lambda p: np.where(p > 0, np.round(STEPS * np.log2(np.where(p > 0, p, 1))), 1).astype(np.int64)
        found, n = np.unique(np.stack([bucket, *map(coarse, [*shares, word / max(trained - tuned, 1)])]), axis=1, return_counts=True)
        return pa.table(dict(zip(["bucket", *names, "n"], [*found, n])))

    tuning = rows.where(F.col("slice") == TUNING_SLICE).groupBy("block").cogroup(told("rest").groupBy("block"))
    grid = tuning.applyInArrow(cells, ", ".join(f"{c} long" for c in ["bucket", *names, "n"])).groupBy("bucket", *names).agg(F.sum("n").alias("n")).toPandas()
    steps = grid[names].to_numpy(dtype=float)
    shares = np.column_stack([np.where(steps == 1, 0.0, 2.0 ** (steps / STEPS)), np.full(len(grid), 1 / (types_left + 1))])
    tuned_for = tuned_weights(grid["bucket"].to_numpy(dtype=np.int64), shares, grid["n"].to_numpy(dtype=float))
    # Contexts more frequent than any in the tuning slice have the estimates weigh alike.
    weights = np.full((BUCKETS * longest, longest + 1), 1 / (longest + 1))
    weights[: len(tuned_for)] = tuned_for

    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(texts["packed"].to_pylist())
        held_out = texts["slice"].to_numpy() == HELD_OUT_SLICE
        word, bucket, shares = estimates(tokens, answers, longest)
        model = np.log10(sum(weights[bucket, i] * share for i, share in enumerate([*shares, word / max(trained, 1), 1 / (types + 1)])))
        base = np.log10((word + EVEN_SHARE) / (trained + EVEN_SHARE * (types + 1)))
        starts = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x, starts)
        return pa.table({"doc_id": texts["doc_id"], "held_out": pa.array(held_out), "n_tokens": sizes,
                         "n_known": add((word > 0).astype(np.int64)), "train_tokens": np.full(len(sizes), trained), "base_score": add(base), "score": add(model)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("block").cogroup(told("training").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus, to find unusual text."""
    return scored(read_documents(spark, data_dir))
