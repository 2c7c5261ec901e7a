"""Quality rules for web text: clean line by line first, then judge the document.

Each line is checked for running text (a finished sentence, or enough words of one that goes on in the next
line), for being navigation (menu items behind separators) and for boilerplate. Lines that fail are removed. A document
that loses more than ``MOST_LOST`` of its text in this way, boilerplate included, is rejected, as are
those with few words or with much repetition. Only built-in Spark functions are used.

Repeated passages are found by hashing each window of five words and sorting
the hashes of a text; equal neighbours are repeats. All work on a document is done in
its own row, so nothing is shuffled.

Null texts count as having no words. Rows that repeat are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import WORD_GAPS, read_documents, whole_text

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
MOST_LOST = 0.5
SYMBOLS = "#*$%&|<>"

#: The end of a sentence: an end mark and perhaps closing quotes, before a gap or the line's end. After the marks of
#: Chinese and Japanese there is no gap. The others are Latin, Arabic and Urdu, Indic, Armenian, Ethiopic, Burmese, Khmer and Tibetan.
FINISHED = r"""[。！？｡]|[.!?:;…؟۔।॥։።။។།]["'”’»)\]]*([\x20\x09-\x0D]|$)"""
#: Least words of a line that ends within a sentence, as text with fixed line lengths has them. Menus
#: without separators are told apart by their capitals, which at most this share of the words may have.
WRAPPED_WORDS = 6
MOST_CAPITALS = 0.5
CAPITALISED = r"^\P{L}*\p{Lu}"
#: Least letters of such a line in scripts without capitals, some of which have no gaps between words.
WRAPPED_LETTERS = 30
CASELESS = r"\p{Lo}"
#: Most symbols in a line of running text, as a share of its characters.
MOST_SYMBOLS = 0.1
#: Separators between menu items.
SEPARATORS = "|»›•·"
#: Phrases of notices that stand around content.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|(use|uses|accept) cookies|enable javascript|javascript is (disabled|required)|"
    r"(released|licensed) under|click here|sign up for|subscribe to our|share this (page|article)|back to top|powered by|lorem ipsum)\b|©"
)

#: Words of a line for each such phrase in it, at most, for the line to be a notice. Longer lines are text that mentions one.
NOTICE_WORDS = 15


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAPS), lambda word: word != "")


def windows_of(words: Column) -> Column:
    """A hash of each window of words; none for texts that are shorter."""
    def windows(hashes: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(hashes)), lambda i: i <= F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))

    return once(F.transform(words, lambda word: F.xxhash64(word)), windows)


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more."""
    def covered(places: Column) -> Column:
        new = F.transform(places, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW_WORDS))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def places(found: Column) -> Column:
        """``found``: (window, at) in order, so repeats are neighbours."""
        same = lambda x, k: F.coalesce(F.get(found, k)["window"] == x["window"], F.lit(False))
        again = F.filter(found, lambda x, k: same(x, k + 1) | F.when(k > 0, same(x, k - 1)).otherwise(False))
        return once(F.array_sort(F.transform(again, lambda x: x["at"])), covered)

    ordered = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), once(ordered, places)).otherwise(0)


def has_words(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def notice(line: Column) -> Column:
    """Whether phrases of notices make up much of a line."""
    short = F.size(words_of(line)) <= NOTICE_WORDS * F.regexp_count(line, F.lit(BOILERPLATE))
    return F.when(line.rlike(BOILERPLATE), short).otherwise(False)


def count_of(marks: str, text: Column) -> Column:
    """How many characters of ``text`` are among ``marks``; everything between them is cut in long runs."""
    return F.length(F.regexp_replace(text, f"[^{marks}]++", ""))


def wrapped(line: Column) -> Column:
    """Whether a line is part of a sentence that goes on in the next."""
    def by_word(words: Column) -> Column:
        capitals = F.size(F.filter(words, lambda word: word.rlike(CAPITALISED)))
        return (F.size(words) >= WRAPPED_WORDS) & (capitals <= MOST_CAPITALS * F.size(words))

    return F.when(line.rlike(CASELESS), F.regexp_count(line, F.lit(CASELESS)) >= WRAPPED_LETTERS).otherwise(once(words_of(line), by_word))


def running_text(line: Column) -> Column:
    """Whether a line has a finished sentence or a good part of one, few symbols and no row of menu items."""
    return F.when(line.rlike(FINISHED), True).otherwise(wrapped(line)) & (count_of(SEPARATORS, line) < 2) & (count_of(SYMBOLS, line) <= MOST_SYMBOLS * F.length(line))


def fails(line: Column) -> Column:
    return notice(line) | ~running_text(line)


def cleaned(docs: DataFrame) -> DataFrame:
    """doc_id and clean_text: the lines that pass, in order."""
    lines = F.filter(F.split(whole_text(), "\n"), lambda line: has_words(line) & ~fails(line))
    return docs.select("doc_id", F.array_join(lines, "\n").alias("clean_text"))


def word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, WORD_GAPS, "")).cast("long")


def judged(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and lost_share (word characters in lines that fail, as a
    share of all)."""
    text = F.col("text")

    def by_line(lines: Column) -> Column:
        # Few lines fail, so their characters are counted, not the others'.
        return F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            word_chars(F.array_join(F.filter(lines, fails), " ")).alias("lost_chars"))

    def by_word(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"), once(windows_of(words), repeated_words).cast("long").alias("n_repeat_words"))

    # Exploding a single value makes it a column that later steps read instead of working it out again.
    rows = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", count_of(SYMBOLS, text).cast("long").alias("n_symbols"),
        F.explode(F.array(F.struct(once(F.filter(F.split(text, "\n"), has_words), by_line).alias("lines"), once(words_of(text), by_word).alias("words")))).alias("found"))
    found = rows.select("doc_id", "n_symbols", "found.lines.*", "found.words.*")
    lost = F.when(F.col("word_chars") > 0, F.col("lost_chars") / F.col("word_chars")).otherwise(1.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & (lost <= MOST_LOST)).alias("kept"), lost.alias("lost_share"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether it is fit for training."""
    return judged(read_documents(spark, data_dir))
