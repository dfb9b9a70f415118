"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed hashes a few words and ignores those between them, so a passage with
replaced words still shares seeds with its original. The seeds of every position of
every document are joined with those of the benchmark; each hit says how the two
texts would lie on each other, and there the words are compared one by one. Items
too short for seeds are looked for word by word.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.tables import broadcast_up_to, read
from transitlens.plans.storage import shared_root

#: Word offsets that each seed hashes; between them, any word will do.
MASKS = ((0, 1, 3, 5), (0, 1, 4, 6))
#: Share of an item's words that a document must hold, in their places.
LEAST_SHARE = 0.8
#: Items of fewer words must stand in a document as they are.
LEAST_WORDS = 8
#: Words of an overlap that counts by itself, however long the item is, and how many of them must be equal.
OVERLAP, LEAST_EQUAL = 13, 11
#: Words put in or left out between two parts of one passage.
LARGEST_SHIFT = 3


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: runs of letters, digits and characters beyond ASCII, in lower case."""
    parts = F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, *keep: str) -> DataFrame:
    """(keep..., seed, at): every seed of the column `words`, with the position of its first word."""
    def masked(n: int) -> Column:
        return F.transform("words", lambda word, at: F.xxhash64(F.lit(n), word, *(F.get("words", at + o) for o in MASKS[n][1:])))

    every = F.concat(*map(masked, range(len(MASKS))))
    each = rows.select(*keep, F.size("words").alias("n"), F.posexplode(every).alias("at", "seed"))
    return each.select(*keep, "seed", (F.col("at") % F.col("n")).alias("at"))


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, share): items (item_id, words) that stand in `docs` word for word."""
    sizes = [r.n for r in items.select(F.size("words").alias("n")).distinct().collect()]
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    wanted = items.select("item_id", F.xxhash64("words").alias("run"))
    found = wanted.limit(0).select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "item_id", F.lit(0).alias("start"))
    for n in sizes:
        runs = F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda at: F.xxhash64(F.slice("words", at + 1, n)))
        each = texts.where(F.size("words") >= n).select("doc_id", F.posexplode(runs).alias("start", "run"))
        found = found.union(each.join(broadcast_up_to(wanted), "run").select("doc_id", "item_id", "start"))
    return found.groupBy("doc_id", "item_id").agg(F.min("start").alias("start")).withColumn("share", F.lit(1.0))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, start, share): benchmark items that stand in `docs` (doc_id, text), whole or in part.

    A row says that the document holds at least `least_share` of the words of the item
    (item_id, text), in their places, from its word `start` on; or else a part of it in which
    11 of 13 words in a row are equal, the first such part from `start` on. `share` is the share
    of the whole item; of several places the best one counts. Items of fewer than eight words
    must stand there word for word. Documents without any have no row, nor have null texts and
    items without a word. Rows without a doc_id can't be named and are left out, rows that
    repeat one are one document; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    worded = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    short = worded.where(F.size("words").between(1, LEAST_WORDS - 1))
    items = (worded.where(F.size("words") >= LEAST_WORDS)
             .withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"]).checkpoint())
    seeds = _seeds(items, "item").withColumnRenamed("at", "item_at")
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    hits = _seeds(texts, "doc_id").join(broadcast_up_to(seeds), "seed").select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = hits.groupBy("doc_id").agg(F.collect_set(F.struct("item", "shift")).alias("hits")).checkpoint()
    held = docs.join(broadcast_up_to(hits), "doc_id").select("doc_id", "hits", word_hashes(F.col("text")).alias("words"))
    spots = held.select("doc_id", "words", F.inline("hits")).join(
        broadcast_up_to(items.withColumnRenamed("words", "item_words")), "item")
    # Positions of the item whose word stands at the same place of the document.
    there = F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), lambda i: F.coalesce(
        (i + F.col("shift") >= 0) & (F.get("item_words", i) == F.get("words", i + F.col("shift"))), F.lit(False)))
    spots = spots.select("doc_id", "item_id", "item", "shift", F.size("item_words").alias("n"), there.alias("there"))
    near = Window.partitionBy("doc_id", "item").orderBy("shift").rangeBetween(0, LARGEST_SHIFT)
    spots = spots.withColumn("held", F.array_sort(F.array_distinct(F.flatten(F.collect_list("there").over(near)))))
    share = F.size("held") / F.col("n")
    # The first word of each part that is long enough by itself.
    parts = F.filter("held", lambda at, i: F.coalesce(F.get("held", i + LEAST_EQUAL - 1) - at < OVERLAP, F.lit(False)))
    spots = spots.select("doc_id", "item_id", "shift", share.alias("share"), F.when(share >= least_share, 0).otherwise(F.get(parts, F.lit(0))).alias("part"))
    best = F.max_by(F.struct(F.greatest(F.col("shift") + F.col("part"), F.lit(0)).alias("start"), "share"), F.struct("share", -F.col("shift")))
    found = spots.where("part is not null").groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.start", "best.share")
    return found if short.isEmpty() else found.union(_short_items(docs, short))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents that hold items of the stored benchmark."""
    return contaminated(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
