"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times that the mix should take it. Of all rates
that give every source its target number of words, those nearest to 1 in relative entropy
are the exponentials of a source's tilt times the document's size, up to the most copies
allowed. The tilts solve a convex dual problem, by Newton steps whose sums run over all
documents, counted by source and size. The rates are then rounded into copies so that the
errors of neighbouring sizes cancel. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.tables import broadcast_up_to, read
from transitlens.plans.storage import shared_root

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Times that a document can be taken at most.
MOST_COPIES = 3
#: Relative error of a source's words at which its tilt is settled, and the most Newton steps.
SETTLED, MOST_STEPS = 1e-7, 60
#: Documents of one source and size that are numbered in one task.
NUMBERED_ROWS = 100_000
#: Single copies that each source may get or lose after rounding, to come nearer to its target.
CORRECTIONS = 4


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """`sources` (source, source_size) with `target`: its weight's share of all sizes, at most `most` times its own.

    What a source can't use goes to the others by their weights. `weights` are dealt to the
    sources in the order of their names, null last.
    """
    # These windows see one row for each source.
    everyone, nth = Window.partitionBy(), F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = sources.withColumns({
        "weight": F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (nth - 1) % len(weights) + 1),
        "limit": F.col("source_size") * float(most)})
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), "weight", "limit")
    full = F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    # Words for each unit of weight, if the sources before this one are full. The right number is the greatest.
    rows = rows.withColumn("unit", (F.sum("source_size").over(everyone) - full) / open_weight)
    rows = rows.withColumn("unit", F.max("unit").over(everyone))
    return rows.withColumn("target", F.least("limit", F.col("unit") * F.col("weight"))).drop("limit", "unit")


def tilts(groups: DataFrame, sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """(key, tilt) for each source: its documents' rates least(most, exp(tilt * relative)) give its target.

    `groups` (key, words, relative) has the words of all documents of one size, `sources`
    (key, source_size, target) the constraints. A source whose target is all it can give
    has an infinite tilt.
    """
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("relative")))
    unlimited = F.col("target") >= F.col("source_size") * float(most)
    state = sources.where("source_size > 0").select(
        "key", "target", F.when(unlimited, F.lit(float("inf"))).otherwise(0.0).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(False).alias("settled"))
    for _ in range(MOST_STEPS):
        reached = groups.join(state, "key").groupBy("key").agg(
            *(F.first(c).alias(c) for c in ("target", "tilt", "low", "high")), F.sum(F.col("words") * rate).alias("reached"),
            F.sum(F.when(rate < most, F.col("words") * F.col("relative") * rate)).alias("slope"))
        over, settled = F.col("reached") > F.col("target"), F.abs(F.col("reached") / F.col("target") - 1) <= SETTLED
        reached = reached.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("tilt")),
                                       "high": F.when(over, F.col("tilt")).otherwise(F.col("high"))})
        # Newton's step on the logarithm of the words; where it leaves the known interval, its middle, or further out.
        step = F.col("tilt") + F.col("reached") * F.log(F.col("target") / F.col("reached")) / F.col("slope")
        inside = step.isNotNull() & F.coalesce(step > F.col("low"), F.lit(True)) & F.coalesce(step < F.col("high"), F.lit(True))
        middle = F.coalesce((F.col("low") + F.col("high")) / 2, 2 * F.col("tilt") + F.when(over, -1.0).otherwise(1.0))
        # Rounded, so that the order in which sums are taken doesn't show.
        following = F.round(F.when(inside, step).otherwise(middle), 10)
        state = reached.select("key", "target", F.when(settled, F.col("tilt")).otherwise(following).alias("tilt"),
                               "low", "high", settled.alias("settled")).checkpoint()
        if state.where("not settled").isEmpty():
            break
    return state.select("key", "tilt")


def _rounded(groups: DataFrame) -> DataFrame:
    """`groups` (key, size, part, n, rate, target) with `copies`, the whole number that its n documents get together."""
    # Longest first: what one size is over, the next is under, so a source errs by about one document.
    order = Window.partitionBy("key").orderBy(F.desc("size"), "part")
    up_to = F.floor(F.round(F.sum(F.col("n") * F.col("rate")).over(order.rowsBetween(Window.unboundedPreceding, 0)), 6) + 0.5)
    groups = groups.withColumn("up_to", up_to)
    groups = groups.withColumn("copies", F.col("up_to") - F.coalesce(F.lag("up_to").over(order), F.lit(0))).drop("up_to")
    # One document more or less, of the size that fits the error best.
    for _ in range(CORRECTIONS):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("key"))
        groups = groups.withColumn("missing", missing)
        free = F.when(F.col("missing") > 0, F.col("copies") < F.col("n") * F.col("most")).otherwise(F.col("copies") > 0)
        left = F.when(free, F.abs(F.abs("missing") - F.col("size")))
        best = F.row_number().over(Window.partitionBy("key").orderBy(left.asc_nulls_last(), "size", "part")) == 1
        better = best & F.coalesce(left < F.abs("missing"), F.lit(False))
        groups = groups.withColumn("copies", F.col("copies") + F.when(better, F.signum("missing").cast("long")).otherwise(0))
    return groups.drop("missing")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, rate, copies, taken) for each row of `docs` (doc_id, source, text).

    size is the text's number of words, target what its source should give to a mix as large
    as all documents, and taken the words that `copies` times this document give. A null text
    has size 0 and is never taken; a null source is one of its own. Rows that repeat an id, or
    lack one, count as documents of their own. The same rows give the same mix, in whatever
    order they come. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit(":"), "source"), F.lit(""))
    rows = docs.select("doc_id", "source", key.alias("key"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").alias("order")).checkpoint()
    sizes = rows.groupBy("key", "size").agg(F.first("source").alias("source"), F.count("*").alias("n")).checkpoint()
    words = F.col("n") * F.col("size")
    sources = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum(words).alias("source_size"),
                                       F.try_divide(F.sum(words * F.col("size")), F.sum(words)).alias("usual"))
    sources = source_targets(sources, weights, most).checkpoint()
    # Sizes relative to the one that the source's usual word stands in, so that tilts are of a like scale.
    groups = sizes.where("size > 0").join(sources.select("key", "usual", "target"), "key").select(
        "key", "size", "n", "target", words.cast("double").alias("words"), (F.col("size") / F.col("usual")).alias("relative"))
    groups = groups.checkpoint()
    found = groups.join(tilts(groups.select("key", "words", "relative"), sources, most), "key")
    found = found.withColumn("rate", F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("relative"))))
    # A size that very many documents have is dealt to several tasks.
    many = sizes.where(F.col("n") > NUMBERED_ROWS).select("key", "size", F.ceil(F.col("n") / NUMBERED_ROWS).cast("int").alias("parts"))
    rows = rows.join(broadcast_up_to(many), ["key", "size"], "left").withColumn(
        "part", F.pmod("order", F.coalesce("parts", F.lit(1))).cast("int")).drop("parts")
    counted = rows.where("size > 0").groupBy("key", "size", "part").agg(F.count("*").alias("n"))
    rounded = _rounded(counted.join(found.select("key", "size", "target", "rate"), ["key", "size"]).withColumn("most", F.lit(most)))
    number = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("order", "doc_id"))
    each = rows.withColumn("number", F.when(F.col("size") > 0, number)).join(
        rounded.select("key", "size", "part", "n", "rate", "copies"), ["key", "size", "part"], "left")
    copies = F.expr("copies div n") + (F.col("number") <= F.expr("copies % n")).cast("long")
    each = each.withColumn("own", F.coalesce(copies, F.lit(0)))
    return each.join(broadcast_up_to(sources.select("key", "source_size", "target")), "key").select(
        "doc_id", "size", "source_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"),
        F.col("own").alias("copies"), (F.col("own") * F.col("size")).alias("taken"))


def repeated(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of `docs` as often as `mixed` takes them; every doc_id must stand in one row."""
    copies = mixed.where("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The stored documents mixed by the weights of their sources."""
    return mix(read(spark, tables, "documents"))
