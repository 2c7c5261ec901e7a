"""Removal of passages that occur earlier in the corpus.

A window is a fixed number of consecutive words. A word goes if a window that
covers it occurs earlier: in a document with a smaller id, or further up in the same one.

Comparing all documents with an index of all others would grow with the square
of the corpus. Windows are dealt out by content instead: a window's anchor is the
smallest hash of the short word groups inside it, so equal windows have
equal anchors, and neighbouring windows mostly share theirs and stay together
as a segment. Then:

1. Anchors are counted. Most occur once, and their segments are left alone.
2. Segments of repeated anchors are cut from the texts. In each task, segments with
   the same words are sent on once, for the earliest; the others are repeats.
3. Each shard of anchors gets a compressed FM-index of its segments. The
   segments are streamed through it by backward search, which
   finds the windows held at least twice and where they occur first.
   The surroundings of a very common passage differ in each document but share an anchor. Anchors
   of more than ``MOST_ANCHOR_WORDS`` words are therefore split further, by each whole window,
   whose first place is a minimum. So no anchor has to fit in one task.
4. The stretches found go back to their documents, and their words are removed.

Words are compared by 64-bit hashes. Null texts have no words. Rows that repeat
both id and text are one document, and each gets its result; rows with the same
id and other texts are documents of their own. Null ids come first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import join_groups, mix, read_documents, shuffle_partitions, stored, texts_of, whole_text, word_hashes
from finpulse.llm.fm_index import FmIndex

WINDOW_WORDS = 20
GROUP_WORDS = 5
#: Words indexed at once, not counting the last anchor's.
SHARD_WORDS = 1_000_000
#: Words in all segments of an anchor, at most, for them to be indexed together.
MOST_ANCHOR_WORDS = 50_000


def segments_of(hashes: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor, for texts of ``sizes`` words that follow one another:
    text number, first window, number of windows, anchor, and 2 where the anchor's word group
    occurs again inside the run (which can then repeat itself), else 1."""
    group = min(GROUP_WORDS, window)
    n = len(hashes) - group + 1
    if len(hashes) < window:
        return (np.array([], np.int64),) * 5
    found = np.zeros(n, dtype=np.uint64)
    for i in range(group):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    found, width, want = mix(found), 1, window - group + 1
    # The place stands in the low bits, so that the first of equal groups is the smallest.
    bits = np.uint64(int(n).bit_length())
    least = (found >> bits << bits) | np.arange(n, dtype=np.uint64)
    while width < want:  # minimum over ``want`` groups, by doubling
        step = min(width, want - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    count = np.maximum(0, sizes - window + 1)
    text = np.repeat(np.arange(len(sizes)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = (least[np.repeat(np.cumsum(sizes) - sizes, count) + at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    anchors = found[place]
    starts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])[: len(text)])
    windows = np.diff(np.append(starts, len(text)))
    again = place[starts] != place[starts + windows - 1]
    return text[starts], at[starts], windows, anchors[starts].view(np.int64), 1 + again


def merged(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """Union of intervals, in order."""
    a, b = [], []
    for start, end in sorted(zip(starts, ends)):
        if b and start <= b[-1]:
            b[-1] = max(b[-1], end)
        else:
            a.append(start)
            b.append(end)
    return a, b


def earlier_windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``texts`` that occur earlier in them, as runs: text number, first window, end.
    Texts come in the order of their places."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    numbers = np.unique(word_hashes([w for some in words for w in some]), return_inverse=True)[1]
    # Each text ends with a number of its own, below all words; the last has the smallest.
    ends = np.cumsum(sizes + 1) - 1
    joined = np.zeros(int(sizes.sum()) + len(texts), dtype=np.int64)
    is_word = np.ones(len(joined), dtype=bool)
    is_word[ends] = False
    joined[is_word] = numbers + len(texts)
    joined[ends] = np.arange(len(texts))[::-1]
    index = FmIndex(joined, int(joined.max()) + 1)

    first = ends - sizes
    count = np.maximum(0, sizes - window + 1)
    of = np.repeat(np.arange(len(texts)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts = first[of] + at
    who, low, high = index.repeated(joined, starts + window - 1, window)
    if not len(who):
        return (np.array([], np.int64),) * 3
    # Intervals of different windows are disjoint, so each one's first place takes one pass.
    low, place = np.unique(low, return_inverse=True)
    high = np.unique(high)
    bounds = np.stack([low, high], axis=1).ravel()
    earliest = np.minimum.reduceat(np.append(index.order, len(joined)), bounds)[::2]
    late = who[earliest[place] < starts[who]]
    new = np.flatnonzero(np.concatenate([[True], (of[late][1:] != of[late][:-1]) | (at[late][1:] != at[late][:-1] + 1)])) if len(late) else late
    return of[late][new], at[late][new], at[late][np.append(new[1:], len(late)) - 1] + 1 if len(late) else late


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, mark (tells rows with the same id apart) and the text, compressed for shuffling."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["mark"], pa.array(map(pack, texts_of(batch["text"])), pa.binary())], names=["doc_id", "mark", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked(docs).mapInArrow(run, f"doc_id {kind}, mark int, packed binary")


def marked(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.hash(whole_text()).alias("mark"), whole_text().alias("text"))


def document() -> Column:
    """What tells documents apart; structs are equal where their parts are, nulls too."""
    return F.struct("doc_id", "mark").alias("document")


def same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.mark") == F.col(f"{b}.mark"))


def candidates(docs: DataFrame, window: int) -> DataFrame:
    """document (doc_id and mark), segments (array of start, windows, anchor, large) whose anchors occur
    more than once; large ones are of anchors with too many words to be indexed together. Rows
    that repeat give one row, with each segment once."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                words = [text.split() for text in texts_of(part["text"])]
                sizes = np.array([len(w) for w in words], dtype=np.int64)
                row, start, windows, anchor, times = segments_of(word_hashes([w for some in words for w in some]), sizes, window)
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(row), part["mark"].take(row), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(times.astype(np.int32))],
                    names=["doc_id", "mark", "start", "windows", "anchor", "times"])

    segments = marked(docs).mapInArrow(run, f"doc_id {kind}, mark int, start int, windows int, anchor long, times int")
    words = F.sum(F.col("windows") + F.lit(window - 1).cast("long"))
    repeated = segments.groupBy("anchor").agg(F.sum("times").alias("times"), (words > MOST_ANCHOR_WORDS).alias("large")).where("times > 1").select("anchor", "large")
    return join_groups(segments.drop("times"), repeated, ["anchor"], "inner").groupBy(document()).agg(
        F.collect_set(F.struct("start", "windows", "anchor", "large")).alias("segments"))


def in_order(table: pa.Table) -> pa.Table:
    """Segments in the order of their places, those with null ids first."""
    table = table.sort_by([(c, "ascending") for c in ("doc_id", "mark", "start")])
    return pa.concat_tables([table.filter(table["doc_id"].is_null()), table.filter(table["doc_id"].is_valid())])


def repeats_by_window(segments: DataFrame, window: int) -> DataFrame:
    """doc_id, mark, start and end of stretches of windows in ``segments`` that occur earlier in them."""
    kind = segments.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first place of each window in a batch; later ones as stretches, without content."""
        for batch in batches:
            if not batch.num_rows:
                continue
            table = in_order(pa.Table.from_batches([batch])).combine_chunks()
            count = table["windows"].to_numpy().astype(np.int64)
            words = word_hashes([w for text in table["words"].to_pylist() for w in text.split()])
            found = np.zeros(len(words) - window + 1, dtype=np.uint64)
            for i in range(window):
                found = found * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(found)]
            row = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            content = mix(found[np.arange(len(row)) + row * (window - 1)]).view(np.int64)
            new = np.zeros(len(row), dtype=bool)
            new[np.unique(content, return_index=True)[1]] = True
            late = np.flatnonzero(~new)
            breaks = np.flatnonzero((np.diff(late) != 1) | (np.diff(row[late]) != 0)) + 1 if len(late) else late
            low, high = (late[np.append(0, breaks)], late[np.append(breaks - 1, len(late) - 1)]) if len(late) else (late, late)
            low, high = np.append(np.flatnonzero(new), low), np.append(np.flatnonzero(new), high)
            of, is_new = pa.array(row[low]), np.arange(len(low)) < new.sum()
            start = table["start"].to_numpy()[row[low]]
            columns = [table[c].take(of).combine_chunks() for c in ("doc_id", "mark", "anchor")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array((start + at[low]).astype(np.int32)), pa.array((start + at[high] + window).astype(np.int32)), pa.array(content[low], mask=~is_new)],
                names=["doc_id", "mark", "anchor", "start", "end", "content"])

    found = stored(segments.mapInArrow(run, f"doc_id {kind}, mark int, anchor long, start int, end int, content long"), "windows")
    windows, place = found.where("content is not null"), F.struct("doc_id", "mark", "start")
    first = windows.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    late = join_groups(windows, first, ["anchor", "content"], "inner").where(~place.eqNullSafe(F.col("first")))
    columns = ["doc_id", "mark", "start", "end"]
    return found.where("content is null").select(columns).unionByName(late.select(columns))


def repeated_stretches(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, mark, start and end of stretches of words (end excluded) that occur earlier."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    # One row for each document, however often it repeats.
    texts = packed_texts(docs).groupBy(document()).agg(F.first("packed").alias("packed"))
    texts = texts.join(candidates(docs, window), "document").select("document.*", "packed", "segments")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments with their words; those met again in this task without words, as repeats."""
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        first: dict[bytes, tuple] = {}
        names = ["doc_id", "mark", "start", "windows", "anchor", "large", "words"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type, pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)

        id_type = None
        for batch in batches:
            id_type, late = batch["doc_id"].type, []
            for doc_id, mark, packed, segments in zip(*(batch[c].to_pylist() for c in ("doc_id", "mark", "packed", "segments"))):
                words = unpack(packed).split()
                for s in segments:
                    text = b" ".join(words[s["start"] : s["start"] + s["windows"] + window - 1])
                    new = ((doc_id is not None, doc_id, mark, s["start"]), s["windows"], s["anchor"], s["large"], text)
                    key = hashlib.blake2b(text, digest_size=16).digest()
                    old = first.get(key)
                    if old is None:
                        first[key] = new
                    elif old[0] != new[0]:
                        if new[0] < old[0]:
                            first[key], new = new, old
                        late.append((*new[0][1:], new[1], None, None, None))
            if late:
                yield batch_of(late)
        rows = [(*place[1:], *rest) for place, *rest in first.values()]
        for at in range(0, len(rows), 20_000):
            yield batch_of(rows[at : at + 20_000])

    segments = stored(texts.mapInArrow(cut, f"doc_id {kind}, mark int, start int, windows int, anchor long, large boolean, words binary"), "segments")
    shards = segments.where("not large").drop("large").repartition(shuffle_partitions(spark), "anchor").sortWithinPartitions("anchor", "doc_id", "mark", "start")

    def search(table: pa.Table) -> pa.RecordBatch:
        table = in_order(table)
        texts, numbers = table["words"].to_pylist(), {}
        for i, text in enumerate(texts):
            numbers.setdefault(text, i)
        new = np.fromiter(numbers.values(), np.int64, len(numbers))
        old = np.setdiff1d(np.arange(len(texts)), new)  # the same words as an earlier segment: repeats in full
        of, start, end = earlier_windows(list(numbers), window)
        of, start = np.append(new[of], old), np.append(start, np.zeros(len(old), np.int64))
        end = np.append(end, table["windows"].to_numpy()[old])
        found = table.select(["doc_id", "mark", "start"]).take(pa.array(of)).combine_chunks()
        base = found["start"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [found["doc_id"].combine_chunks(), found["mark"].combine_chunks(), pa.array((base + start).astype(np.int32)), pa.array((base + end + window - 1).astype(np.int32))],
            names=["doc_id", "mark", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch["anchor"].to_numpy()
            if size > SHARD_WORDS:
                cuts = np.flatnonzero(np.concatenate([[anchors[0] != last], anchors[1:] != anchors[:-1]]))
                if len(cuts):
                    yield search(pa.Table.from_batches([*waiting, batch.slice(0, cuts[0])]))
                    batch, waiting, size = batch.slice(cuts[0]), [], 0
            last = anchors[-1]
            waiting.append(batch)
            size += int(pa.compute.sum(batch["windows"]).as_py() or 0) + window * batch.num_rows
        if waiting:
            yield search(pa.Table.from_batches(waiting))

    found = shards.mapInArrow(run, f"doc_id {kind}, mark int, start int, end int")
    whole = segments.where("anchor is null").select("doc_id", "mark", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))
    return found.unionByName(whole).unionByName(repeats_by_window(segments.where("large"), window))


def with_kept_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, mark, n_words, n_removed and kept_text: the words that stay, joined by one space."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    stretches = repeated_stretches(docs, window).groupBy("doc_id", "mark").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    joined = packed_texts(docs).alias("t").join(stretches.alias("s"), same_document("t", "s"), "left").select("t.*", "s.starts", "s.ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                sizes, removed, texts = [], [], []
                for packed, starts, ends in zip(*(part[c].to_pylist() for c in ("packed", "starts", "ends"))):
                    words = unpack(packed).split()
                    sizes.append(len(words))
                    for start, end in reversed(list(zip(*merged(starts or [], ends or [])))):
                        del words[start:end]
                    removed.append(sizes[-1] - len(words))
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["mark"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "mark", "n_words", "n_removed", "kept_text"])

    return joined.mapInArrow(run, f"doc_id {kind}, mark int, n_words long, n_removed long, kept_text string")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All rows of ``docs`` with repeated passages cut out of ``text``; the rest of a text keeps
    its line breaks and spaces. ``n_chars``, where there is one, follows the text."""
    stretches = repeated_stretches(docs, window).groupBy("doc_id", "mark").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    rows = docs.select("doc_id", F.hash(whole_text()).alias("mark"), F.struct("*").alias("row"))
    joined = rows.alias("t").join(stretches.alias("s"), same_document("t", "s"), "left").select("t.row", "s.starts", "s.ends")
    fields = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
        for batch in batches:
            columns = dict(zip(fields, batch["row"].flatten()))
            texts = columns["text"].cast(pa.binary()).to_pylist()
            for i, (starts, ends) in enumerate(zip(batch["starts"].to_pylist(), batch["ends"].to_pylist())):
                if starts:
                    places = [m.span() for m in word.finditer(texts[i])]
                    for start, end in reversed(list(zip(*merged(starts, ends)))):
                        texts[i] = texts[i][: places[start][0]] + texts[i][places[end - 1][1] :]
            columns["text"] = pa.array(texts, pa.binary()).cast(columns["text"].type)
            if "n_chars" in columns:
                length = pa.compute.utf8_length(columns["text"]).cast(columns["n_chars"].type)
                columns["n_chars"] = pa.compute.if_else(batch["starts"].is_valid(), length, columns["n_chars"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=fields)

    return joined.mapInArrow(run, docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages of at least 20 words, and a
    digest of what is left."""
    found = with_kept_words(read_documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
