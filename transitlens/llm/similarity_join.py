"""Similarity join of documents on the Jaccard similarity of their word shingles.

The join is a sparse product of the document by n-gram incidence matrix with
itself, in blocks of rows. Two rows need a common block only if they can reach
the threshold: each document's shingle hashes fall into equal ranges, the least
hash of each range is taken, and documents that agree on a few neighbouring
ranges (a band) must meet. A pair at the threshold shares no band with a chance
under `MISS`. All documents of a band meet where its first one, the hub, does, so
near copies, which share many bands, meet in few places. Inside a block the
overlap counts of a row are accumulated column by column, and pairs below the
bound that their two sizes set are discarded. What leaves a block is one link for
each linked document, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import words
from transitlens.llm.tables import broadcast_up_to, read
from transitlens.plans.storage import shared_root

#: Chance that a pair exactly at the threshold never meets.
MISS = 1e-9
#: Shingles in a block of rows (8 bytes each).
BLOCK_SHINGLES = 1_000_000


def band_shape(threshold: float) -> tuple[int, int]:
    """(bands, hash ranges in each) that keep the chance of missing a pair under `MISS`."""
    width = 4 if threshold >= 0.85 else 3
    return math.ceil(math.log(MISS) / math.log(1 - threshold**width)), width


def band_keys(sets: list[np.ndarray], bands: int, width: int) -> list[np.ndarray]:
    """For each sorted shingle set the keys of its non-empty bands."""
    ranges = bands * width
    low = np.array([i * (1 << 64) // ranges for i in range(ranges)], np.uint64)
    high = np.append(low[1:], np.uint64((1 << 64) - 1))
    least = np.zeros((len(sets), ranges), np.uint64)
    for row, own in zip(least, sets):
        if len(own):
            at = np.searchsorted(own, low)
            first = own[np.minimum(at, len(own) - 1)]
            row[:] = np.where((at < len(own)) & (first <= high), first, 0)
    least = least.reshape(len(sets), bands, width)
    filled = least.any(axis=2)
    keys = np.zeros(filled.shape, np.uint64)
    for i in range(width):
        keys = words.mix(keys + least[:, :, i])
    keys = words.mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
    return [k[f] for k, f in zip(keys, filled)]


def _summaries(k: int, bands: int, width: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, squares, keys, some = [], [], [], [], []

            def flush():
                keys.extend(band_keys(some, bands, width))
                some.clear()

            for own in words.shingle_sets(batch.column(1), k):
                sizes.append(len(own))
                sums.append(own.sum(dtype=np.uint64))
                squares.append((own * own).sum(dtype=np.uint64))
                some.append(own)
                if len(some) == 256:
                    flush()
            flush()
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(squares, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
                names=["doc_id", "n_shingles", "sum", "squares", "bands"])
    return summarise


def linked_rows(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each row of an incidence matrix the first row that links lead to (itself if there are none).

    Rows link when intersection size >= threshold * union size. One row of the product at a
    time is accumulated from its columns' postings, and rows that belong to a group leave them.
    So a large group of near copies costs little more than one row of its product.
    """
    at_least = Fraction(str(threshold))
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, per_column = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_inverse=True, return_counts=True)
    shared = per_column[columns] > 1
    rows, columns = rows[shared], columns[shared]
    first = np.searchsorted(rows, np.arange(len(sets) + 1))
    label, free = np.full(len(sets), -1), np.ones(len(sets), bool)
    left, indexed, postings, begin = len(sets), 2 * len(sets) + 1, None, None
    for seed in range(len(sets)):
        if not free[seed]:
            continue
        free[seed], label[seed], group = False, seed, [seed]
        left -= 1
        while group and left:
            if left < indexed / 2:
                some = free[rows]
                order = np.argsort(columns[some], kind="stable")
                postings, indexed = rows[some][order], left
                begin = np.searchsorted(columns[some][order], np.arange(len(per_column) + 1))
            row = group.pop()
            own = columns[first[row]:first[row + 1]]
            length = begin[own + 1] - begin[own]
            where = np.repeat(begin[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
            overlap = np.bincount(postings[where], minlength=len(sets))
            met = np.flatnonzero(free & (overlap > 0))
            overlap = overlap[met]
            # What two rows must share follows from their sizes.
            found = met[overlap * (at_least.denominator + at_least.numerator) >= (sizes[met] + sizes[row]) * at_least.numerator]
            free[found], label[found] = False, seed
            left -= len(found)
            group.extend(found.tolist())
    return label


LINKED = "star long, blocks int, a long, b long, with_hub boolean"


def _block_links(k: int, threshold: float):
    def product(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids, star = block.column("doc_id").to_numpy(), block.column("star")[0].as_py()
        label = linked_rows(list(words.shingle_sets(block.column("text"), k)), threshold)
        hub = np.searchsorted(ids, star)
        with_hub = label == label[hub] if hub < len(ids) and ids[hub] == star else np.zeros(len(ids), bool)
        return pa.table({"star": block.column("star"), "blocks": block.column("blocks"), "a": pa.array(ids, pa.int64()),
                         "b": pa.array(ids[label], pa.int64()), "with_hub": pa.array(with_hub)})
    return product


def _links(docs: DataFrame, stars: DataFrame, k: int, threshold: float) -> DataFrame:
    """Links (a, b) that span every group of different texts.

    `stars` (star, doc_id, n_shingles) has the texts that must meet, the text `star` (the hub)
    among them. A large star is cut into blocks, each of which gets the hub. Texts that link with
    the hub need no further comparison with each other; the rest then meets all other blocks.
    """
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    blocks = stars.groupBy("star").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = stars.join(blocks, "star").withColumn("block", own).checkpoint()
    every = F.explode(F.when(F.col("doc_id") == F.col("star"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    with_text = docs.join(broadcast_up_to(members), "doc_id")
    found = with_text.withColumn("part", every).select("doc_id", "text", "star", "blocks", "part").groupBy("star", "part").applyInArrow(
        _block_links(k, threshold), LINKED).checkpoint()
    links = found.where("a != b").select("a", "b")
    rest = found.where("blocks > 1 and not with_hub").select("star", F.col("a").alias("doc_id")).distinct()
    if rest.isEmpty():
        return links
    sizes = stars.join(rest, ["star", "doc_id"]).groupBy("star").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("rests"))
    # Every block of the rest meets every block of its star.
    one = members.join(rest, ["star", "doc_id"]).join(sizes, "star").select(
        "doc_id", "star", "blocks", F.pmod(F.xxhash64("doc_id"), "rests").cast("int").alias("one"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("two"))
    two = members.join(sizes, "star").select(
        "doc_id", "star", "blocks", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("one"), F.col("block").alias("two"))
    pairs = docs.join(one.union(two).distinct(), "doc_id").groupBy("star", "one", "two").applyInArrow(_block_links(k, threshold), LINKED)
    return links.union(pairs.where("a != b").select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component_id): for each end of `links` (a, b) the least node that they lead to.

    In each round every node joins the neighbour that comes first in a random order, if that comes before
    itself. The links between what is left get fewer by a good part each time, chains too.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("to"))
    links, joined = links.where("a != b").distinct().checkpoint(), None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        moves = both.groupBy("a").agg(F.min(order("b")).alias("first")).select(
            F.col("a").alias("node"), F.least("first", order("a"))["to"].alias("to")).checkpoint()
        if joined is None:
            joined = moves
        else:
            joined = joined.join(moves.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select(
                "node", F.coalesce("next", "to").alias("to"))
        ends = [moves.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b")]
        links = links.join(ends[0], "a").join(ends[1], "b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a != b").distinct().checkpoint()
    if joined is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return joined.join(joined.groupBy("to").agg(F.min("node").alias("component_id")), "to").select("node", "component_id")


def similar_groups(docs: DataFrame, k: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of every document of `docs` (doc_id, text).

    Words are runs of anything but white space, without regard to the case of A-Z;
    a document is the set of its k-word shingles, or its whole word sequence if
    that is shorter. component_id is the least doc_id that links of at least
    `threshold` lead to, the document's own included. Documents without words (or
    text) link with nothing. An id that stands in several rows is one document,
    which links as each of its texts do. Rows without an id can't be named and are
    left out; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    bands, width = band_shape(threshold)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    rows = docs.mapInArrow(_summaries(k, bands, width),
                           "doc_id long, n_shingles long, sum long, squares long, bands array<long>").checkpoint()
    same = ["n_shingles", "sum", "squares"]
    texts = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("text_id"), F.any_value("bands").alias("bands"))
    # Only the first document of each text goes on. An id can stand for several texts, which are linked below.
    keyed = texts.select("text_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("text_id").alias("star"), F.max("text_id").alias("last")).where("star < last").drop("last")
    stars = keyed.join(hubs, "band").groupBy("star", F.col("text_id").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles")).checkpoint()
    links = _links(docs, stars, k, threshold)
    named = rows.drop("bands").join(texts.drop("bands"), same, "left").select("doc_id", "n_shingles", "text_id").checkpoint()
    each = named.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("text_id").alias("node"), F.max("text_id").alias("last"))
    several = named.join(each.where("node < last").select("doc_id", "node"), "doc_id").select("node", "text_id")
    return each.join(components(links.union(several)), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "node", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of the stored documents at 90 % of their three-word shingles."""
    return similar_groups(read(spark, tables, "documents"), k=3, threshold=0.9)
