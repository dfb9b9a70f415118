"""A Merkle manifest of a dataset: one hash that any changed, missing or moved row would change.

Every row is a leaf. The leaves of each source form a tree, in which three neighbours have one
parent, and the sources' roots form another. Trees are stored in aligned subtrees of `HEIGHT`
levels; the roots of those are the leaves of the next tier of subtrees, and so on. Inside a
subtree the nodes lie in van Emde Boas order: the upper half of the levels first, then each
lower half on its own, both split again in the same way. So the nodes on a path lie near each
other, whatever the size of a disk block or a cache line, and a node's place follows from its
level and number alone. The same addresses serve to build a subtree and to find the siblings
that prove a row.

A task holds one subtree at a time. What a proof needs from above its subtree is worked out
once for each subtree, from the top down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.tables import broadcast_up_to
from transitlens.plans.storage import new_run_folder, shared_root, write_table

#: Children of a node.
FAN = 3
#: Levels above the leaves in a full subtree.
HEIGHT = 8
DIGEST_BYTES = 32
#: Columns of a leaf, in the order in which they are hashed.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

SUBTREES = "tree string, block long, height int, leaves int, nodes binary, root string"
#: A path lists for each level, from below, the siblings before and after a node.
PATHS = "tree string, node long, before array<string>, after array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its number of UTF-8 bytes, a colon and its text; a null is a dash."""
    texts = (f.cast("string") for f in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """For each level of a full subtree, from its root down, the places of its nodes in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    size = lambda part: sum(map(len, part))
    begin = size(upper) + size(lower) * np.arange(FAN ** len(upper))
    return *upper, *((begin[:, None] + level).ravel() for level in lower)


class Subtree:
    """The nodes of one subtree, read and written by level and number; level 0 is the root."""

    def __init__(self, height: int, leaves: int, nodes: bytes | None = None):
        self.places = addresses(height + 1)
        self.counts = [-(-leaves // FAN ** (height - level)) for level in range(height + 1)]
        self.nodes = bytearray(nodes or DIGEST_BYTES * sum(map(len, self.places)))

    def read(self, level: int, first: int, last: int) -> str:
        """Neighbouring nodes from `first` to before `last`, as far as there are any."""
        places = self.places[level][first:min(last, self.counts[level])].tolist()
        return "".join([self.nodes[DIGEST_BYTES * p:DIGEST_BYTES * (p + 1)].hex() for p in places])

    def write(self, level: int, number: int, value: str) -> None:
        place = DIGEST_BYTES * int(self.places[level][number])
        self.nodes[place:place + DIGEST_BYTES] = bytes.fromhex(value)

    def build(self, leaves: list[str]) -> str:
        """Write all nodes and return the root."""
        level = len(self.counts) - 1
        for i, value in enumerate(leaves):
            self.write(level, i, value)
        for level in range(level - 1, -1, -1):
            for i in range(self.counts[level]):
                self.write(level, i, digest(self.read(level + 1, FAN * i, FAN * i + FAN)))
        return self.read(0, 0, 1)

    def siblings(self, leaf: int) -> tuple[list[str], list[str]]:
        """Those before and after each node on the way from a leaf to the root."""
        before, after = [], []
        for level in range(len(self.counts) - 1, 0, -1):
            run = leaf - leaf % FAN
            before.append(self.read(level, run, leaf))
            after.append(self.read(level, leaf + 1, run + FAN))
            leaf //= FAN
        return before, after


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    height, leaves = rows.column("height")[0].as_py(), rows.column("digest").to_pylist()
    subtree = Subtree(height, len(leaves))
    root = subtree.build(leaves)
    return pa.table({"tree": rows.column("tree")[:1], "block": rows.column("block")[:1], "height": pa.array([height], pa.int32()),
                     "leaves": pa.array([len(leaves)], pa.int32()), "nodes": pa.array([bytes(subtree.nodes)]), "root": [root]})


def _blocked(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, node, total) with their subtree, their place in it, and its height: full, unless one subtree holds the whole tree."""
    height = F.lit(HEIGHT)
    for levels in range(HEIGHT - 1, -1, -1):
        height = F.when(F.col("total") <= FAN ** levels, levels).otherwise(height)
    size = FAN ** HEIGHT
    return nodes.withColumns({"block": F.expr(f"node div {size}"), "place": F.expr(f"int(node % {size})"), "height": height.cast("int")})


def store(leaves: DataFrame, folder: str) -> list[str]:
    """Write the subtrees over `leaves` (tree, node, total, digest) below `folder`, and return the path of each tier.

    node counts the leaves of a tree from 0, total is their number. The subtrees of the last
    tier, one for each tree, have the trees' roots.
    """
    spark, tiers = leaves.sparkSession, []
    while True:
        built = _blocked(leaves).groupBy("tree", "block").applyInArrow(_build, SUBTREES)
        tiers.append(write_table(built, f"{folder}/tier-{len(tiers)}"))
        blocks = spark.read.parquet(tiers[-1]).select("tree", "block", "root")
        if blocks.where("block > 0").isEmpty():
            return tiers
        totals = blocks.groupBy("tree").agg(F.max("block").alias("last"))
        leaves = blocks.join(broadcast_up_to(totals), "tree").select(
            "tree", F.col("block").alias("node"), (F.col("last") + 1).alias("total"), F.col("root").alias("digest"))


def _descend(subtrees: DataFrame, above: DataFrame) -> DataFrame:
    """Paths of all leaves of `subtrees`, from those of their roots (`above`: tree, node)."""
    size = FAN ** HEIGHT

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                subtree = Subtree(row["height"], row["leaves"], row["nodes"])
                for first in range(0, row["leaves"], 500):
                    own = range(first, min(first + 500, row["leaves"]))
                    before, after = zip(*map(subtree.siblings, own))
                    yield pa.RecordBatch.from_pydict({
                        "tree": [row["tree"]] * len(own), "node": [row["block"] * size + i for i in own],
                        "before": [b + row["before"] for b in before], "after": [a + row["after"] for a in after]})
    joined = subtrees.join(above.withColumnRenamed("node", "block"), ["tree", "block"])
    return joined.select("tree", "block", "height", "leaves", "nodes", "before", "after").mapInArrow(extend, PATHS)


def paths_to_subtrees(spark, tiers: list[str], above: DataFrame) -> DataFrame:
    """Paths of the lowest tier's subtrees, from those of the trees' roots (`above`: tree, before, after)."""
    found = above.select("tree", F.lit(0).cast("long").alias("node"), "before", "after")
    for tier in reversed(tiers[1:]):
        found = _descend(spark.read.parquet(tier), found)
    return found


def _prove(rows: pa.Table, subtrees: pa.Table) -> pa.Table:
    """Proofs of the leaves of one subtree: their siblings, and the root that the received leaves lead to."""
    top = subtrees.to_pylist()[0]
    subtree, folded, proofs = Subtree(top["height"], top["leaves"], top["nodes"]), [], []
    known: dict[tuple, str] = {}  # neighbours share most of their way up
    for place, received in zip(rows.column("place").to_pylist(), rows.column("received").to_pylist()):
        before, after = subtree.siblings(place)
        value = received
        for step in zip(before + top["before"], after + top["after"]):
            key = (value, *step)
            if key not in known:
                known[key] = digest(step[0] + value + step[1])
            value = known[key]
        folded.append(value)
        proofs.append(digest("".join([b + a for b, a in zip(before + top["before"], after + top["after"])])))
    return pa.table({"doc_id": rows.column("doc_id"), "tree": rows.column("tree"), "leaf": rows.column("digest"),
                     "proof_sha256": proofs, "folded_root": folded})


def _numbered(leaves: DataFrame) -> DataFrame:
    """`leaves` (tree, doc_id, digest, ...) with `node`, their place in the tree by doc_id, and its `total`."""
    order = ["tree", "doc_id", "digest"]
    at = F.monotonically_increasing_id()  # a task's number, then the row's within it
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).select("*", at.alias("at")).withColumn(
        "task", F.shiftright("at", 33)).checkpoint()
    # A few rows for each task: only the first and last tree of a task can stand in others too.
    runs = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")).checkpoint()
    return rows.join(broadcast_up_to(runs), ["tree", "task"]).withColumn("node", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def verified(docs: DataFrame, received: Column | None = None, fields: tuple[str, ...] = FIELDS, folder: str | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row of `docs` (the `fields`).

    The manifest is written below `folder`, a new one. `received`, a leaf hash over the columns
    of `docs`, is what came back for each row, the row's own leaf if it isn't given: folded_root is
    the root that it and the original siblings lead to, `verified` whether that is the manifest's.
    proof_sha256 is the hash of these siblings. Leaves stand in the order of doc_id (null
    first), then of their hashes, so rows that repeat an id are leaves of their own. A null source is
    a source. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    folder = folder or new_run_folder(spark, "manifest")
    leaf = leaf_hash(*map(F.col, fields))
    tree = F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))
    leaves = _numbered(docs.select("doc_id", tree.alias("tree"), leaf.alias("digest"),
                                   (leaf if received is None else received).alias("received"))).checkpoint()
    tiers = store(leaves.select("tree", "node", "total", "digest"), f"{folder}/rows")
    # One row for each source.
    subroots = spark.read.parquet(tiers[-1]).select("tree", F.col("root").alias("subroot"))
    everyone = Window.partitionBy()
    sources = subroots.withColumns({"node": F.row_number().over(Window.orderBy("tree")).cast("long") - 1, "total": F.count("*").over(everyone)}).checkpoint()
    upper = store(sources.select(F.lit("").alias("tree"), "node", "total", F.col("subroot").alias("digest")), f"{folder}/sources")
    none = F.array().cast("array<string>")
    top = spark.read.parquet(upper[-1]).select("tree", "root", none.alias("before"), none.alias("after"))
    of_source = _descend(spark.read.parquet(upper[0]), paths_to_subtrees(spark, upper, top)).drop("tree")
    of_source = of_source.join(sources, "node").select("tree", "before", "after")
    subtrees = spark.read.parquet(tiers[0]).join(
        paths_to_subtrees(spark, tiers, of_source).withColumnRenamed("node", "block"), ["tree", "block"])
    keys = ["tree", "block"]
    proved = _blocked(leaves).groupBy(keys).cogroup(subtrees.groupBy(keys)).applyInArrow(
        _prove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tree string, leaf string, proof_sha256 string, folded_root string")
    roots = sources.select("tree", "subroot").crossJoin(F.broadcast(top.select("root")))  # `top` is a single row
    return proved.join(broadcast_up_to(roots), "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
