"""Ranked lexical search: the documents whose words best match a set of queries, exactly.

A document is a vector of impacts, one for each word that a query has: how much the word's
repeats count in a text of that length. A query is a vector of word weights, so a score is an
inner product. Documents are ordered by the length of their vectors and cut into buckets.
Once a query has its k documents, a bucket whose longest vector can't reach the last of them
is skipped (Cauchy-Schwarz). Inside a bucket the query's heaviest words are looked up, and
what the others can add is bounded in the same way. The survivors are scored in integers.

Each task searches its own documents for all queries and returns k of them for each, so only
those are shuffled. Queries are taken in blocks, each of which reads the documents twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.tables import read

#: Queries that are searched for in one go.
QUERIES = 5000
#: Documents in a bucket.
BUCKET = 1024
#: Share of a query's squared length that its heaviest words make up.
HEAVY_SHARE = 0.9
#: Repeats of a word count less and less; a text's length counts by LENGTH_SHARE percent.
SCALE, LENGTH_SHARE = 1_000_000_000, 75
#: What `benchmark_matches` returns, as SQL.
RANKED_DOCUMENTS_SQL = (Path(__file__).parent / "ranked_documents.sql").read_text()


@dataclass
class Queries:
    """Queries as a matrix of their words: of query i those from first[i] to first[i + 1]."""

    ids: list
    vocabulary: np.ndarray  # sorted hashes of all words
    first: np.ndarray
    terms: np.ndarray  # places in the vocabulary
    times: np.ndarray


@dataclass
class Vectors:
    """Documents that have a word of the vocabulary: of row i the words from first[i] to first[i + 1]."""

    rows: np.ndarray
    sizes: np.ndarray  # words of the whole text
    first: np.ndarray
    terms: np.ndarray
    times: np.ndarray


def queries_of(ids: list, texts: list[str | None]) -> Queries:
    """The matrix of some queries."""
    hashes = [np.zeros(0, np.uint64)] * len(texts)
    for part in words.words(pa.array(texts, pa.string()), words.ALPHANUMERIC):
        for i in range(len(part.first) - 1):
            hashes[part.row + i] = part.hashes[part.first[i]:part.first[i + 1]]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    each = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
    first = np.concatenate([[0], np.cumsum([len(t) for t, _ in each])]).astype(np.int64)
    none = np.zeros(0, np.int64)
    return Queries(ids, vocabulary, first, np.concatenate([none, *(t for t, _ in each)]), np.concatenate([none, *(n for _, n in each)]))


def vectors_of(column: pa.Array, vocabulary: np.ndarray) -> Iterator[Vectors]:
    """The vectors of a text column, and the sizes of all its texts that have a word."""
    for part in words.words(column, words.ALPHANUMERIC):
        sizes = np.diff(part.first)
        at = np.minimum(np.searchsorted(vocabulary, part.hashes), max(len(vocabulary) - 1, 0))
        known = np.flatnonzero(vocabulary[at] == part.hashes) if len(vocabulary) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)[known]
        entry, times = np.unique(row * len(vocabulary) + at[known], return_counts=True)
        row, term = np.divmod(entry, max(len(vocabulary), 1))
        some = np.flatnonzero(sizes)
        yield Vectors(part.row + some, sizes[some], np.append(np.searchsorted(row, some), len(row)), term, times)


def _statistics(vocabulary: np.ndarray):
    """Counts by word: in how many documents it stands; at -1 all documents with a word, at -2 all their words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, size = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in vectors_of(batch.column(0), vocabulary):
                found += np.bincount(part.terms, minlength=len(vocabulary))
                documents, size = documents + len(part.rows), size + int(part.sizes.sum())
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(found[seen], [documents, size]))], ["term", "n"])
    return count


class Best:
    """The k best documents of one query so far: highest score first, then least id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_bucket(ids: np.ndarray, first: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray,
                  queries: Queries, weights: np.ndarray, best: list[Best]) -> int:
    """Add a bucket's documents to the queries' best ones; returns how many were scored.

    `weights` are those of the queries' words, in the order of queries.terms.
    """
    rows = np.repeat(np.arange(len(ids)), np.diff(first))
    by_term = np.argsort(terms, kind="stable")
    postings = np.searchsorted(terms[by_term], np.arange(len(queries.vocabulary) + 1))
    of_row, of_impact = rows[by_term], impacts[by_term].astype(float)
    longest, scored, whole = lengths.max(initial=0.0), 0, np.zeros(len(queries.vocabulary), np.int64)
    for q, found in enumerate(best):
        own = slice(queries.first[q], queries.first[q + 1])
        term, weight = queries.terms[own], weights[own]
        squares = weight.astype(float) ** 2
        if not len(term) or math.sqrt(squares.sum()) * longest * (1 + 1e-9) < found.least:
            continue
        order = np.argsort(-squares, kind="stable")
        heavy = order[:np.searchsorted(np.cumsum(squares[order]), HEAVY_SHARE * squares.sum()) + 1]
        bound = math.sqrt(max(squares.sum() - squares[heavy].sum(), 0.0)) * lengths
        for i in heavy:
            place = slice(postings[term[i]], postings[term[i] + 1])
            bound[of_row[place]] += weight[i] * of_impact[place]
        some = np.flatnonzero((bound * (1 + 1e-9) >= found.least) & (first[1:] > first[:-1]))
        if not len(some):
            continue
        size = first[some + 1] - first[some]
        begin = np.cumsum(size) - size
        entries = np.repeat(first[some] - begin, size) + np.arange(size.sum())
        whole[term] = weight
        scores = np.add.reduceat(whole[terms[entries]] * impacts[entries], begin)
        whole[term] = 0
        scored += len(some)
        enough = scores >= found.least
        found.add(scores[enough], ids[some][enough])
    return scored


def _search(queries: Queries, frequency: np.ndarray, documents: int, size: int, k: int):
    # Rare words weigh more.
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    weights = weights[queries.terms] * queries.times

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), list(vectors_of(batch.column(1), queries.vocabulary))
            if not sum(len(p.rows) for p in parts):
                continue
            rows, sizes, terms, times = (np.concatenate([getattr(p, c) for p in parts]) for c in ("rows", "sizes", "terms", "times"))
            counts = np.concatenate([np.diff(p.first) for p in parts])
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // size
            impacts = SCALE * times // (1000 * times + 8 * np.repeat(norm, counts))
            first = np.concatenate([[0], np.cumsum(counts)])
            lengths = np.sqrt(np.diff(np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])[first]).clip(0))
            order = np.argsort(-lengths, kind="stable")
            for i in range(0, len(order), BUCKET):
                some = order[i:i + BUCKET]
                own = np.concatenate([np.arange(first[r], first[r + 1]) for r in some])
                search_bucket(ids[rows[some]], np.concatenate([[0], np.cumsum(counts[some])]), terms[own], impacts[own],
                              lengths[some] * (1 + 1e-6), queries, weights, best)
        for query_id, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), query_id)), pa.array(found.ids), pa.array(found.scores)], ["query", "doc_id", "score"])
    return search


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, at_once: int = QUERIES) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of `docs` (doc_id, text) that score highest for each item.

    Words are runs of letters, digits and characters beyond ASCII, without regard to the case of
    A-Z. Only scores above 0 count; equal ones are ordered by doc_id. `items` (item_id, text) are
    the queries; of an item_id with several texts the least counts, one without a word finds
    nothing. Documents without an id can't be named and are left out, rows that repeat one are
    documents of their own. Null texts have no words. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    items = items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = -(-items.count() // at_once)
    found = spark.createDataFrame([], "query int, doc_id long, score long").select(F.lit(None).cast(kind).alias("item_id"), "doc_id", "score")
    for n in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n).orderBy("item_id").collect()
        queries = queries_of([r.item_id for r in block], [r.text for r in block])
        counts = docs.select("text").mapInArrow(_statistics(queries.vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = {r.term: r.n for r in counts.collect()}
        if not counts.get(-2):
            continue
        frequency = np.array([counts.get(t, 0) for t in range(len(queries.vocabulary))], np.int64)
        best = docs.mapInArrow(_search(queries, frequency, counts[-1], counts[-2], k), "query long, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {kind.simpleString()}")
        found = found.union(best.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    highest = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten stored documents that score highest for each item of the stored benchmark."""
    return ranked(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
