"""Packing token sequences into fixed windows with little padding.

Documents longer than the window are cut into full windows and a rest, so a
document keeps as few cuts as it can. How often each rest length occurs is a
histogram of at most ``window`` numbers, whatever the size of the corpus. On
it, all combinations of up to three lengths that fill a window exactly are
enumerated, and non-negative least squares finds how often to use each so that
the histogram is met. The counts are rounded, and what is left over is packed
greedily into the fullest window that has room. Pieces then get their places by
their rank among the pieces of their length; only the histogram and the plan
pass through the driver, never the pieces.

A null text is an empty document: its end id alone. Repeated rows are packed
each for itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finpulse.llm.bpe import PIECE, Encoder, Vocabulary, vocabulary_text
from finpulse.llm.common import read_documents, stored, whole_text

WINDOW = 2048
END_ID = 1


def token_pieces(docs: DataFrame, window: int = WINDOW, end_id: int = END_ID, folder: str | None = None) -> DataFrame:
    """Every document's ids with ``end_id`` last, cut into pieces of at most ``window``.

    Columns: doc_id, start (ids before the piece), length, doc_tokens, ids (binary,
    little-endian unsigned 32-bit), part and rank (see :func:`pack`).
    """
    file_text = docs.sparkSession.sparkContext.broadcast(vocabulary_text(folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        vocabulary = Vocabulary(file_text.value)
        order = [*vocabulary.of_byte, *vocabulary.merged]  # single bytes, then merges by rank
        ranks = {vocabulary.strings[i]: rank for rank, i in enumerate(order)}
        merges = tiktoken.Encoding("vocabulary", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        encode, id_of = merges.encode_ordinary, order.__getitem__
        encoder = Encoder(vocabulary.special, lambda chunk: map(id_of, encode(chunk)))
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                rows, starts, lengths, totals, ranks_, ids = [], [], [], [], [], []
                for row, text in enumerate(some["text"].to_pylist()):
                    whole = encoder(text) + end
                    total = len(whole) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(total)
                        ranks_.append(seen[length])
                        ids.append(whole[4 * start : 4 * (start + length)])
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(ids, pa.binary()), pa.array([part] * len(rows), pa.int64()), pa.array(ranks_, pa.int64())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids", "part", "rank"])

    rows = docs.select("doc_id", whole_text().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, part long, rank long")


def full_combinations(window: int) -> np.ndarray:
    """All a >= b >= c >= 0 with b > 0 that add up to ``window``."""
    a, b = np.meshgrid(np.arange(1, window), np.arange(1, window), indexing="ij")
    c = window - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, rounds: int = 120) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the lengths used
    come close to ``histogram`` (indexed by length; entry 0 is ignored). Accelerated projected
    gradient steps."""
    size = len(histogram)
    used = lambda x: np.bincount(combinations.ravel(), np.repeat(x, 3), size)
    # Only lengths that occur can be used, which keeps the problem small for small inputs.
    wanted = histogram.astype(float)
    wanted[0] = 0
    step = 1 / (3 * np.bincount(combinations.ravel(), minlength=size)[1:].max())
    x = y = np.zeros(len(combinations))
    t = 1.0
    for _ in range(rounds):
        gap = used(y) - wanted
        gap[0] = 0
        new = np.maximum(0, y - step * gap[combinations].sum(axis=1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def plan(histogram: np.ndarray, window: int) -> np.ndarray:
    """Where the pieces of each length go, as runs of equal windows.

    Returns rows (length, first_rank, copies, windows, first_window, offset): from rank
    ``first_rank`` on, each of ``windows`` windows takes ``copies`` pieces one after another,
    the first at ``offset``.
    """
    left = histogram.astype(np.int64).copy()
    groups: list[tuple[int, list[tuple[int, int]]]] = []  # (windows, [(length, copies)])
    if left[window]:
        groups.append((int(left[window]), [(window, 1)]))
        left[window] = 0
    possible = full_combinations(window)
    possible = possible[np.all((left[possible] > 0) | (possible == 0), axis=1)]
    if len(possible):
        x = repeat_counts(possible, left[:window])
        for k in np.argsort(-x, kind="stable")[: int((x >= 0.5).sum())]:
            lengths, copies = np.unique(possible[k][possible[k] > 0], return_counts=True)
            n = min(int(np.rint(x[k])), int((left[lengths] // copies).min()))
            if n > 0:
                left[lengths] -= n * copies
                groups.append((n, list(zip(lengths.tolist(), copies.tolist()))))
    room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for length in range(window - 1, 0, -1):
        n = int(left[length])
        while n:
            space = min((s for s, found in room.items() if found and s >= length), default=window)
            windows, members = room[space].pop() if room[space] else (n, [])
            copies = min(space // length, n)
            filled = min(windows, n // copies)
            if windows > filled and members:
                room[space].append((windows - filled, members))
            room[space - copies * length].append((filled, [*members, (length, copies)]))
            n -= filled * copies
    groups += [group for space in sorted(room) for group in room[space]]
    runs, first_window, ranks = [], 0, defaultdict(int)
    for windows, members in groups:
        offset = 0
        for length, copies in members:
            runs.append((length, ranks[length], copies, windows, first_window, offset))
            ranks[length] += copies * windows
            offset += copies * length
        first_window += windows
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 6)


def place(pieces: DataFrame, runs: np.ndarray) -> DataFrame:
    """Adds sequence_id and offset to pieces that carry their overall ``rank`` in their length."""
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        longest = 1 << 44  # ranks stay below it, so (length, rank) sorts as one number
        keys = table[:, 0] * longest + table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            of = table[np.searchsorted(keys, length * longest + rank, side="right") - 1]
            at = rank - of[:, 1]
            where = {"sequence_id": of[:, 4] + at // of[:, 2], "offset": of[:, 5] + at % of[:, 2] * length}
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, where.values())], names=[*batch.schema.names, *where])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give each piece a window (``sequence_id``) and an ``offset`` in it, without gaps.

    ``pieces`` needs ``length`` (1 to ``window``), ``part`` and ``rank``: the piece's number,
    from 0, among those of its length in its part. It is read more than once, so it must
    be stored. Columns other than part and rank are passed on.
    """
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most ``window`` rows
        histogram[length] = n
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("first"))
    return place(ranked.drop("first", "part"), plan(histogram, window)).drop("rank")


def packed(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece with the CRC-32 of its ids."""
    pieces = token_pieces(docs, window).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), window).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens: where each piece of each document goes."""
    return packed(read_documents(spark, data_dir))
