"""Approximate nearest neighbours with a permutation index.

A few hundred vectors serve as pivots. Each vector is represented by its nearest pivots
in order, and posted in the inverted file of each of them together with the pivot's place
in that order. A query reads the files of its own nearest pivots and sums up how little
the places differ (the footrule distance; a pivot in only one of the two orders counts as
last). The best by that distance are ranked again by their true inner products.

Inner products grow with a vector's length, nearness to pivots doesn't. So each vector
gets a further component that brings all of them to one length, and queries get a zero
there: among vectors of one length, the nearest have the largest inner products.

The index is cut into blocks of rows. Every query meets every block, and the best of all
blocks are merged, so a task holds one block and one batch of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.tables import read, sample_by_id
from transitlens.plans.storage import shared_root

PIVOTS = 256
#: Nearest pivots that represent a vector.
PLACES = 128
BLOCK_ROWS = 8192
#: Rows of a block that are ranked again, in geometric means of k and the block's rows. The fewer rows
#: there are, the more of them are among the k nearest, and the less sharply the distance tells them apart.
RANKED = 3.0
#: Share of a block's rows that may be longer than the common length; they are always ranked again.
LONGEST_SHARE = 0.01


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): finite vectors that are not zero, of the most frequent length; one for each id."""
    value = F.col("embedding")
    sound = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>").alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual.length if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def places(vectors: np.ndarray, pivots: np.ndarray, n: int) -> np.ndarray:
    """For each vector its n nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :n]


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with a further component that makes shorter ones as long as `length`."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(axis=1), 0))])


def _search(pivots: np.ndarray, k: int, n_places: int, effort: float):
    def search(table: pa.Table) -> pa.Table:
        asked = table.column("is_query").to_numpy()
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("vector"))
        rows, row_ids, queries, query_ids = vectors[~asked], ids[~asked], vectors[asked], ids[asked]
        found = []
        if len(rows) and len(queries):
            lengths = np.linalg.norm(rows, axis=1)
            length = np.quantile(lengths, 1 - LONGEST_SHARE)
            marks = lifted(pivots, length)
            marks /= np.linalg.norm(marks, axis=1, keepdims=True)
            # Each pivot's inverted file: its place in the order of every row, the last if it is in none.
            files = np.full((len(pivots), len(rows)), n_places, np.int16)
            files[places(lifted(rows, length), marks, n_places), np.arange(len(rows))[:, None]] = np.arange(n_places)
            ranked = min(len(rows), math.ceil(effort * math.sqrt(k * len(rows))))
            own_places = np.arange(n_places, dtype=np.int16)[:, None]
            for query_id, query, nearest in zip(query_ids, queries, places(queries, marks[:, :-1], n_places)):
                apart = np.abs(files[nearest] - own_places).sum(axis=0, dtype=np.int16 if n_places <= 181 else np.int64)
                # Rows as close as the last one that is ranked are ranked too.
                some = np.flatnonzero((apart <= np.partition(apart, ranked - 1)[ranked - 1]) | (lengths > length))
                some = some[row_ids[some] != query_id]
                if len(some) > 4 * k:
                    some = some[np.argpartition(-(rows[some] @ query), 4 * k)[:4 * k]]
                score = (rows[some] * query).sum(axis=1)  # sums up equal vectors alike, wherever they stand
                best = np.lexsort((row_ids[some], -score))[:k]
                found.append((np.full(len(best), query_id), row_ids[some][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, pivots: int = PIVOTS, n_places: int = PLACES,
            effort: float = RANKED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of `vectors` (vec_id, embedding) with the largest inner products.

    Queries are the rows for which `is_query` (a condition on vec_id) holds; a query's own id is
    no candidate. Ties go to the smaller vec_id. Vectors that are null, zero, of an unusual length
    or hold null or non-finite components take no part; of rows that repeat an id the least vector
    does. Other columns are ignored. The pivots are a fixed sample of the rows; every row is indexed.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = usable(vectors).checkpoint()
    sample = sample_by_id(rows, "vec_id", pivots).orderBy(F.xxhash64("vec_id"), "vec_id").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = np.array([r.vector for r in sample])
    queries = rows.where(is_query)
    blocks, batches = (-(-df.count() // block_rows) or 1 for df in (rows, queries))
    # Of equal vectors only the first k + 1 can be among the nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    different = rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["vec_id", "vector", "is_query", "block", "batch"]
    both = (different.withColumns({"is_query": F.lit(False), "block": own(blocks)}).withColumn("batch", every(batches)).select(columns)
            .union(queries.withColumns({"is_query": F.lit(True), "batch": own(batches)}).withColumn("block", every(blocks)).select(columns)))
    found = both.groupBy("block", "batch").applyInArrow(
        _search(chosen, k, min(n_places, len(chosen)), effort), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    return nearest(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
