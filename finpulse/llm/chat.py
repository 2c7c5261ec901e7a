"""Formats conversations into training windows of a limited number of tokens.

Each turn is written between marks, ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Marks inside texts are escaped, so that no text can pose as another turn, and
:func:`turns_in` undoes that exactly. Prefix sums of the turns' tokens choose how many whole turns
fit into a window. Every window after the first repeats the system turn and some turns of
history in front, and its loss mask covers only what it has new from the assistant. So each
assistant text is learned once, with its context.

A conversation of any length is worked on in segments of some hundred turns; each gets a
copy of the system turn and of the last turns before it, so no task holds a whole conversation.

Odd input: null texts and roles count as empty; null turn numbers come first, and rows
of the same turn all stay, in order of role and text; conversations without an id are one
conversation. A turn is never cut: one that is longer than the window alone shares its window
only with the system turn, with ``n_tokens`` above the limit. Only a first turn of role "system" is repeated.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finpulse.llm.bpe import vocabulary_text
from finpulse.llm.numbering import numbered

WINDOW_TOKENS = 2048
#: Most tokens and most turns of history that a window repeats.
HISTORY_TOKENS = 512
HISTORY_TURNS = 8
SEGMENT_TURNS = 256
#: Strings that tokenizers or templates of common chat models read as control marks.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: A control string, with any number of backslashes after its first character.
MARK = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
WINDOW_COLUMNS = "first_turn long, n_turns int, repeated int, n_tokens long, text string, loss array<struct<start:int,length:int>>"
DIGEST_COLUMNS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: str) -> str:
    """Puts one more backslash into each control string."""
    return MARK.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescaped(text: str) -> str:
    return MARK.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def header(role: str) -> str:
    """The role on one line."""
    line = role.replace("\\", "\\\\").replace("\n", "\\n")
    return "<|im_start|>" + escaped(line) + "\n"


def formatted(role: str, text: str) -> str:
    return f"{header(role)}{escaped(text)}<|im_end|>\n"


def turns_in(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    line = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
    return [(line(role), unescaped(said)) for role, said in TURN.findall(text)]


def with_tokens(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """Adds ``tokens``: how many tokens each formatted turn has."""
    file_text = turns.sparkSession.sparkContext.broadcast(vocabulary_text(folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(file_text.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                written = list(map(formatted, some["role"].to_pylist(), some["text"].to_pylist()))
                counts = [len(x.ids) for x in library.encode_batch_fast(written, add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(counts, pa.int64())], names=[*some.schema.names, "tokens"])

    return turns.mapInArrow(run, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in turns.schema)}, tokens long")


def spans(tokens: list[int], new: int, system: int, most: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Windows over turns of so many ``tokens``: first turn, first new turn and end. ``new`` turns
    in front were in earlier windows already; each window also holds ``system`` tokens."""
    sums = np.concatenate([[0], np.cumsum(tokens)])
    while new < len(tokens):
        room = min(history, most - system - tokens[new])
        first = max(int(np.searchsorted(sums, sums[new] - room)), new - HISTORY_TURNS) if room > 0 else new
        end = max(int(np.searchsorted(sums, sums[first] + most - system, "right")) - 1, new + 1)
        yield first, new, end
        new = end


def window(turns: list[tuple[str, str]], repeated: int) -> tuple[str, list[dict]]:
    """Formatted text of the turns, and where it has assistant texts that are not repeated, in characters."""
    parts, loss, length = [], [], 0
    for i, (role, text) in enumerate(turns):
        part = formatted(role, text)
        if role == "assistant" and i >= repeated:
            start = len(header(role))
            loss.append({"start": length + start, "length": len(part) - start - len("<|im_end|>\n")})
        parts.append(part)
        length += len(part)
    return "".join(parts), loss


def mapped(table: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], key: str, columns: str) -> DataFrame:
    """Streams the rows of each partition through ``function``, whose rows have ``key`` and ``columns``."""
    schema = StructType([table.schema[key], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, 1000) for batch in batches for at in range(0, batch.num_rows, 1000))
        rows = function(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        while some := list(islice(rows, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(zip(*some), arrow.types)], schema=arrow)

    return table.mapInArrow(run, schema)


def windows(conversations: DataFrame, most: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS, segment_turns: int = SEGMENT_TURNS,
            folder: str | None = None) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as windows of at most ``most`` tokens.

    Columns: conv_id, first_turn (place of the first new turn), n_turns, repeated (turns in front
    that earlier windows have), n_tokens, text, and loss (character ranges of ``text`` to learn).
    """
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = numbered(conversations.select("conv_id", "turn", *texts), ["turn", "role", F.substring("text", 1, 64), F.xxhash64("text")], "conv_id")
    turns = with_tokens(turns.select("conv_id", "first", "place", "size", "role", "text"), folder)

    # Each turn goes to its own segment, the last ones to the next segment too, a system turn to all.
    own, last = F.floor(F.col("place") / segment_turns), F.floor((F.col("size") - 1) / segment_turns)
    also = F.least(F.floor((F.col("place") + HISTORY_TURNS) / segment_turns), last)
    until = F.when((F.col("place") == 0) & (F.col("role") == "system"), last).otherwise(also)
    copies = turns.select("first", F.explode(F.sequence(own, until)).alias("segment"), "place", "conv_id", "role", "text", "tokens")

    def segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, segment), own_rows in groupby(rows, lambda row: row[:2]):
            found = list(own_rows)  # segment_turns and the copies at most
            system = found[:1] if found[0][2] == 0 and found[0][4] == "system" else []
            found, cost = found[len(system):], sum(row[6] for row in system)
            before = sum(row[2] < segment * segment_turns for row in found)
            for first, new, end in spans([row[6] for row in found], before, cost, most, history) if found else [(0, 0, 0)]:
                repeated = new - first + (len(system) if segment or new else 0)
                chosen = [*system, *found[first:end]]
                text, loss = window([row[4:6] for row in chosen], repeated)
                yield chosen[0][3], chosen[repeated][2], len(chosen), repeated, sum(row[6] for row in chosen), text, loss

    dealt = copies.repartition("first", "segment").sortWithinPartitions("first", "segment", "place")
    return mapped(dealt, segments, "conv_id", WINDOW_COLUMNS)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a model would get from the windows, per conversation, to prove that nothing is lost or doubled.

    Columns: conv_id, n_turns, turns_sha256 (role and text of each turn, a line break after both),
    loss_chars and loss_sha256 (the text under the loss masks) and formatted_chars. A digest
    needs a conversation's windows one after another; they stream through, so the task holds one at a time.
    """
    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, lambda row: row[0]):
            turns, said, n_turns, n_said, n_all = sha256(), sha256(), 0, 0, 0
            for _, _, repeated, text, loss in own:
                for role, words in turns_in(text)[repeated:]:
                    turns.update(f"{role}\n{words}\n".encode())
                    n_turns += 1
                for span in loss:
                    learned = unescaped(text[span["start"] : span["start"] + span["length"]])
                    said.update(learned.encode())
                    n_said += len(learned)
                n_all += len(text)
            yield conv_id, n_turns, turns.hexdigest(), n_said, said.hexdigest(), n_all

    dealt = formatted.select("conv_id", "first_turn", "repeated", "text", "loss").repartition("conv_id")
    return mapped(dealt.sortWithinPartitions("conv_id", "first_turn"), digests, "conv_id", DIGEST_COLUMNS)
