"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents serves as examples. The terms that mark
toxic examples (whole words and word beginnings, so that endings don't matter)
are chosen by a chi-square test. Each document is compared with the examples by
the exact cosine of TF-IDF weights over these terms, and the nearest ones vote,
closer ones more. A logistic curve, fitted on the examples' own leave-one-out
votes at the labels' true proportions, turns votes into probabilities.

The examples are searched through an inverted index whose posting lists are
cut in blocks. The greatest weight of each term in each block bounds what the block can
score, so blocks that cannot reach the nearest ones found are skipped.

Only the sample is bounded (``examples_per_class``); terms, weights and the
index follow from it and are broadcast. Every document is scored over its
whole text, and no join moves the texts.

A document without any of the terms has no neighbours; it gets the share of
toxic ones among labelled documents that lack them too. Null texts count as
empty. Labels with a null id or value are ignored; an id labelled twice counts as
toxic if one label says so. Without labels of both classes every score is the
share of toxic labels, zero if there are none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpulse.llm.common import crc_slice, read_documents, stored, whole_text
from finpulse.sources.tables import table_path

EXAMPLES_PER_CLASS = 4000
MOST_TERMS = 4096
LEAST_CHI_SQUARE = 20.0
LEAST_RATIO = 4.0  # of the shares of toxic and of clean examples that have a term
LEAST_SHARE = 0.01  # of toxic examples that have a term; keeps out the wording of a few near copies
NEIGHBOURS = 15
BLOCK = 128
EDGES = ".,;:!?\"'()[]{}<>*_-"


def terms_of(word: str) -> list[str]:
    """The word and its beginnings of 4 to 6 letters (marked as such)."""
    word = word.strip(EDGES)
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)] if word else []


class TermIds(dict):
    """Ids of the chosen terms in a word, worked out when the word is first met."""

    def __init__(self, ids: dict[str, int], limit: int = 400_000):
        super().__init__()
        self.ids, self.limit = ids, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > self.limit:
            self.clear()
        self[word] = found = tuple(i for t in terms_of(word) if (i := self.ids.get(t)) is not None)
        return found

    def counts(self, text: str) -> Counter:
        return Counter(i for found in map(self.__getitem__, text.lower().split()) if found for i in found)


@dataclass
class Examples:
    """Block-max inverted index over unit TF-IDF vectors."""

    idf: np.ndarray
    toxic: np.ndarray
    doc_ids: list
    posts: np.ndarray  # example numbers, by term and in order
    weights: np.ndarray
    cuts: np.ndarray  # term x block: where the block's postings start
    most: np.ndarray  # term x block: greatest weight

    @classmethod
    def build(cls, counts: list[dict[int, int]], toxic: np.ndarray, doc_ids: list, n_terms: int) -> Examples:
        n, blocks = len(counts), max(1, -(-len(counts) // BLOCK))
        doc = np.repeat(np.arange(n), [len(c) for c in counts])
        term = np.array([t for c in counts for t in c], dtype=np.int64)
        tf = np.array([x for c in counts for x in c.values()], dtype=float)
        idf = np.log((1 + n) / (1 + np.bincount(term, minlength=n_terms))) + 1
        weight = (1 + np.log(tf)) * idf[term]
        weight /= np.sqrt(np.bincount(doc, weight**2, n))[doc]
        order = np.lexsort((doc, term))
        doc, term, weight = doc[order], term[order], weight[order]
        cuts = np.searchsorted(term * (blocks + 1) + doc // BLOCK, np.arange(n_terms * (blocks + 1))).reshape(n_terms, blocks + 1)
        most = np.zeros((n_terms, blocks))
        np.maximum.at(most, (term, doc // BLOCK), weight)
        return cls(idf, toxic, doc_ids, doc, weight, cuts, most)

    def nearest(self, counts: dict[int, int], k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples that share a term, nearest first;
        of equally near ones those numbered first."""
        terms = np.fromiter(counts, np.int64, len(counts))
        query = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[terms]
        query /= np.sqrt((query**2).sum())
        bound = query @ self.most[terms] + 1e-9
        order = np.argsort(-bound, kind="stable")
        who, score = np.array([], np.int64), np.array([])
        for block in order:
            if bound[block] <= 1e-9 or len(who) == k and bound[block] < score[-1]:
                break
            found = np.zeros(BLOCK)
            for t, q in zip(terms, query):
                a, b = self.cuts[t, block], self.cuts[t, block + 1]
                found[self.posts[a:b] - block * BLOCK] += q * self.weights[a:b]
            at = np.flatnonzero(found)
            at = at[at + block * BLOCK != without]
            who, score = np.append(who, at + block * BLOCK), np.append(score, found[at])
            best = np.lexsort((who, -score.round(12)))[:k]
            who, score = who[best], score[best]
        return who, score

    def vote(self, who: np.ndarray, score: np.ndarray) -> float:
        """Share of toxic ones among the neighbours, each counting by its cosine. Neighbours that
        are far off leave the rest of their vote to the clean side."""
        return float((score * self.toxic[who]).sum() / len(who))


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression of y on x by Newton steps, lightly held towards zero."""
    rows, found = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ found))
        slope = rows.T @ (weight * (y - p)) - 0.1 * found
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        found += np.clip(np.linalg.solve(curve, slope), -3, 3)
    return found


@dataclass
class Model:
    terms: dict[str, int]
    examples: Examples | None
    curve: np.ndarray
    alone: float  # the probability without any term

    def score(self, counts: dict[int, int]) -> tuple[float, list]:
        """Probability of being toxic, and the ids of the examples it rests on."""
        if not counts or self.examples is None:
            return self.alone, []
        who, near = self.examples.nearest(counts, NEIGHBOURS)
        if not len(who):
            return self.alone, []
        p = 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * self.examples.vote(who, near))))
        return float(p), [self.examples.doc_ids[i] for i in who]


def chosen_terms(sample: DataFrame, sizes: dict[int, int]) -> dict[str, int]:
    """Numbers the terms that are more frequent in toxic examples beyond chance, strongest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[toxic].update({t for w in set(text.lower().split()) for t in terms_of(w)})
        terms = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"term": terms, "clean": [found[0][t] for t in terms], "toxic": [found[1][t] for t in terms]})

    toxic, clean = float(sizes[1]), float(sizes[0])
    typical = (F.col("toxic") / toxic >= LEAST_RATIO * F.col("clean") / clean) & (F.col("toxic") >= max(3.0, LEAST_SHARE * toxic))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    gap = F.col("toxic") / toxic - F.col("clean") / clean
    strength = gap * gap / (share * (1 - share) * (1 / toxic + 1 / clean))
    counts = sample.mapInArrow(run, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = counts.where(typical & (strength >= LEAST_CHI_SQUARE)).orderBy(strength.desc(), "term").limit(MOST_TERMS).select("term").collect()
    return {row.term: i for i, row in enumerate(found)}


def fit(docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS) -> Model:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of documents in ``docs``."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = stored(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels")
    all_sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not all_sizes.get(0) or not all_sizes.get(1):
        return Model({}, None, np.zeros(2), 1.0 if all_sizes.get(1) else 0.0)
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples_per_class) for c in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))  # at most two rows per example
    # Copies of an example would make its wording look typical, so each text is an example once.
    texts = docs.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id")
    sample = stored(texts.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "text", "toxic"), "examples")
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    terms = chosen_terms(sample, sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TermIds(terms)
        for batch in batches:
            found = [ids.counts(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array([list(c) for c in found], pa.list_(pa.int32())), pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))],
                names=["doc_id", "toxic", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(run, f"doc_id {kind}, toxic int, terms array<int>, counts array<int>").collect(), key=lambda r: (r.doc_id, r.terms))
    toxic = np.array([r.toxic for r in rows], dtype=float)
    weight = np.where(toxic == 1, all_sizes[1] / sizes[1], all_sizes[0] / sizes[0])
    bare = np.array([not r.terms for r in rows])
    alone = float((weight * toxic)[bare].sum() + 0.1) / float(weight[bare].sum() + 1)
    kept = [r for r in rows if r.terms]
    if not kept:
        return Model(terms, None, np.zeros(2), alone)
    examples = Examples.build([dict(zip(r.terms, r.counts)) for r in kept], toxic[~bare], [r.doc_id for r in kept], len(terms))
    votes = np.full(len(kept), -1.0)
    for i, r in enumerate(kept):
        who, near = examples.nearest(dict(zip(r.terms, r.counts)), NEIGHBOURS, without=i)
        if len(who):
            votes[i] = examples.vote(who, near)
    has = votes >= 0
    return Model(terms, examples, logistic(votes[has], toxic[~bare][has], weight[~bare][has]), alone)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (probability of being toxic) and evidence (ids of the examples that voted)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        ids = TermIds(model.terms)
        for batch in batches:
            found = [model.score(ids.counts(text)) for text in batch["text"].to_pylist()]
            evidence = pa.array([e for _, e in found], pa.list_(batch["doc_id"].type))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), evidence], names=["doc_id", "score", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {kind}, score double, evidence array<{kind}>")


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score is below ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        ids = TermIds(model.terms)
        for batch in batches:
            yield batch.filter(pa.array([model.score(ids.counts(text or ""))[0] < least for text in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels to learn from: those of four in five documents, by a checksum of the id."""
    return spark.read.parquet(table_path(data_dir, "labels")).where(crc_slice("doc_id", 5) != 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, to filter or to review; labels of held-out
    documents are not learned from, so they can tell how good the scores are."""
    docs = read_documents(spark, data_dir)
    found = scored(docs, fit(docs, training_labels(spark, data_dir)))
    return found.select("doc_id", (crc_slice("doc_id", 5) == 0).alias("held_out"), "score",
                        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "evidence")
