"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A text is split into chunks (words with their leading space, runs of white
space). The symbols of a chunk form a doubly linked list, and a priority queue
holds the merge rank of each neighbouring pair. The lowest rank is merged
first; entries whose pair has changed since they were queued are skipped.
Decoding joins the byte strings of the ids.

The vocabulary file is read once where the job starts and broadcast (a few MB,
whatever the size of the corpus), so it need not exist on every machine.

Null texts encode like empty ones, to no ids. Special tokens written out in a
text become their own id. Repeated rows are encoded each for itself.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import read_documents, whole_text

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Unicode white space, as the split pattern's \s has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Parts that no token crosses: text with at most one leading space, or white space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The vocabulary's split pattern.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand
    for themselves, the others take the letters from 256 on in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    for n, b in enumerate(b for b in range(256) if b not in set(shown)):
        letters[chr(256 + n)] = b
    return letters


class Vocabulary:
    """Merge ranks, byte strings and special tokens of a vocabulary file's text."""

    def __init__(self, file_text: str):
        found = json.loads(file_text)
        letters = byte_letters()
        ids = found["model"]["vocab"]
        self.size = max(ids.values()) + 1
        self.special = {t["content"]: t["id"] for t in found.get("added_tokens") or []}
        self.size = max([self.size, *(i + 1 for i in self.special.values())])
        self.strings = [b""] * self.size
        for text, i in ids.items():
            self.strings[i] = bytes(letters[c] for c in text) if text not in self.special else text.encode()
        for text, i in self.special.items():
            self.strings[i] = text.encode()
        self.of_byte = [0] * 256
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(found["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[ids[left] * self.size + ids[right]] = rank
            self.merged.append(ids[left + right])

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        symbols = [self.of_byte[b] for b in piece]
        size, rank_of, merged = self.size, self.rank, self.merged
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = []
        for i in range(end - 1):
            rank = rank_of.get(symbols[i] * size + symbols[i + 1])
            if rank is not None:
                queue.append((rank, i))
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if symbols[i] < 0 or j >= end or rank_of.get(symbols[i] * size + symbols[j]) != rank:
                continue  # the pair has changed since it was queued
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                rank = rank_of.get(symbols[i] * size + symbols[k])
                if rank is not None:
                    heapq.heappush(queue, (rank, i))
            h = before[i]
            if h >= 0:
                rank = rank_of.get(symbols[h] * size + symbols[i])
                if rank is not None:
                    heapq.heappush(queue, (rank, h))
        return [s for s in symbols if s >= 0]


def merging(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Encodes a chunk by merging the symbols of each of its pieces."""
    import regex

    split = regex.compile(PIECE).findall
    return lambda chunk: [i for piece in split(chunk) for i in vocabulary.merge(piece.encode())]


class Encoder:
    """Ids of whole texts. ``chunk_ids`` encodes a chunk; chunks met recently are looked up instead."""

    def __init__(self, special: dict[str, int], chunk_ids: Callable[[str], Iterable[int]], limit: int = 500_000):
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.chunk_ids = chunk_ids
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def ordinary(self, text: str) -> bytes:
        chunks = CHUNK.findall(text)
        known = self.known
        found = list(map(known.get, chunks))
        if None in found:
            if len(known) > self.limit:
                known.clear()
            for i, value in enumerate(found):
                if value is None:
                    chunk = chunks[i]
                    value = known.get(chunk)
                    if value is None:
                        value = array("I", self.chunk_ids(chunk)).tobytes()
                        if len(chunk) <= 100:
                            known[chunk] = value
                    found[i] = value
        return b"".join(found)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.at_special is None or not self.at_special.search(text):
            return self.ordinary(text)
        parts = self.at_special.split(text)
        return b"".join(self.special[p] if i % 2 else self.ordinary(p) for i, p in enumerate(parts))


def vocabulary_text(folder: str | None = None) -> str:
    """Text of the vocabulary file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text."""
    file_text = docs.sparkSession.sparkContext.broadcast(vocabulary_text(folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(file_text.value)
        encoder = Encoder(vocabulary.special, merging(vocabulary))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [encoder(text) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], names=["doc_id", "ids"])

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Adds ``decoded``: the text of each row's ``ids``. Bytes that are not UTF-8, which only
    cut or made-up id lists give, become the replacement character."""
    file_text = encoded.sparkSession.sparkContext.broadcast(vocabulary_text(folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(Vocabulary(file_text.value).strings, pa.binary())
        for batch in batches:
            texts = []
            for ids in batch["ids"]:
                joined = strings.take(ids.values) if ids.is_valid else strings[:0]
                size = np.frombuffer(joined.buffers()[1], np.int32)[[joined.offset, joined.offset + len(joined)]]
                texts.append(joined.buffers()[2].to_pybytes()[size[0]:size[1]].decode("utf-8", "replace") if len(joined) else "")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, decoded string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 of its ids (decimal, comma-separated) and of
    the text decoded from them. Equal digests prove a round trip without storing the ids."""
    both = decode(encode(read_documents(spark, data_dir)))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
