"""Lines that recur across documents, such as notices and menus, dropped by template.

Lines are sorted into a tree of fixed depth, as log parsers do it: by their number of
tokens, then by their leading tokens, tokens with digits counting as variable. In each
leaf that enough texts reach, a token is constant if it recurs at its place, and variable
else. Common words recur too, and in a large leaf so does every value of a field. So the
line's commonest tokens alone are constant, as many as a template needs, if each of them
makes up a good part of the leaf at its place. Lines with the same constants are one
template; a template that recurs across documents is dropped from all of them but the first.

Long lines hardly recur by chance, so a second text that has one word for word is enough.
Short ones, such as menu entries, are compared word for word too, but must stand in more
texts. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import broadcast_up_to, read
from transitlens.plans.storage import shared_root

#: Leading tokens that choose a line's leaf.
DEPTH = 3
#: Different texts in which a template must stand to be dropped.
LEAST_TEXTS = 10
#: Tokens from which on a line is long, and different texts in which it must stand as it is to be dropped.
LONG_LINE, LEAST_TEXTS_LONG = 50, 2
#: Different texts in which a line of fewer than `DEPTH` tokens must stand to be dropped.
LEAST_TEXTS_SHORT = 20
#: Share of a template's tokens that must be constant.
LEAST_CONSTANT = 0.7
#: Share of a leaf's lines that must have a token at its place for rarer tokens to count as variable.
LEAST_COMMON = 0.1
VARIABLE = "<*>"


def _lines(docs: DataFrame) -> DataFrame:
    """Each text's different lines, with their number of tokens and their leaf."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    blanks = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    leading = F.regexp_replace(F.substring_index("line", " ", DEPTH), r"[^ ]*[0-9][^ ]*", VARIABLE)
    return lines.withColumns({"tokens": blanks + 1, "leaf": F.xxhash64(blanks, leading)})


def _recurring(rows: DataFrame, key: str, least_texts: int | Column) -> DataFrame:
    """Keys that stand in enough different texts, with the first document that has each."""
    texts = rows.groupBy(key, "text_id").agg(F.min("doc_id").alias("first"))
    return texts.groupBy(key).agg(F.count("*").alias("texts"), F.min("first").alias("first")).where(F.col("texts") >= least_texts)


def _repeated(docs: DataFrame) -> DataFrame:
    """Long and short lines that recur as they are, each its own template; columns as in `recurring_lines`."""
    long, short = F.col("tokens") >= LONG_LINE, (F.col("tokens") < DEPTH) & F.col("line").rlike(r"\p{L}")
    lines = _lines(docs).where(long | short).withColumn("key", F.struct(F.xxhash64("line").alias("line_id"), long.alias("long")))
    found = _recurring(lines, "key", F.when(F.col("key.long"), LEAST_TEXTS_LONG).otherwise(LEAST_TEXTS_SHORT)).checkpoint()
    return lines.join(broadcast_up_to(found), "key").select("doc_id", "line", F.col("line").alias("template"), "texts", "first")


def recurring_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """(doc_id, line, template, texts, first): lines of recurring templates, and the first document of each.

    A long line has a second row if it recurs both as it is and as one of a template.
    """
    lines = _lines(docs).where(F.col("tokens") >= DEPTH).drop("tokens")
    leaves = _recurring(lines, "leaf", least_texts).select("leaf").checkpoint()
    reached = lines.join(broadcast_up_to(leaves), "leaf").checkpoint()
    different = reached.groupBy("leaf", "line").agg(F.count("*").alias("n"))
    token = F.when(F.col("token").rlike("[0-9]"), VARIABLE).otherwise(F.col("token")).alias("token")
    tokens = different.select("leaf", "line", "n", F.posexplode(F.split("line", " ")).alias("at", "token")).select(
        "leaf", F.xxhash64("line").alias("line_id"), "n", "at", token)
    times = tokens.groupBy("leaf", "at", "token").agg(F.sum("n").alias("times")).where(F.col("times") >= least_texts)
    fields = tokens.drop("n").join(times, ["leaf", "at", "token"], "left").groupBy("leaf", "line_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "token", "times"))).alias("fields"))
    constants = F.filter("fields", lambda f: (f.token != VARIABLE) & f.times.isNotNull())
    # How often the rarest of the tokens that a template needs stands at its place.
    needed = F.get(F.sort_array(F.transform(constants, lambda f: f.times), asc=False), F.ceil(F.size("fields") * LEAST_CONSTANT).cast("int") - 1)
    # All lines of a leaf have the same first token.
    least = F.when(needed >= LEAST_COMMON * F.get("fields", F.lit(0)).times, needed).otherwise(least_texts)
    # An array of one element, so that `least` is worked out once a line and not once a token.
    template = F.transform(F.array(F.struct(least.alias("least"), "fields")), lambda line: F.array_join(F.transform(
        line.fields, lambda f: F.when((f.token != VARIABLE) & (f.times >= line.least), f.token).otherwise(VARIABLE)), " "))
    templates = fields.where(needed.isNotNull()).select("leaf", "line_id", template[0].alias("template")).checkpoint()
    # A common line stands in very many rows, but is one template.
    matched = reached.withColumn("line_id", F.xxhash64("line")).join(broadcast_up_to(templates), ["leaf", "line_id"])
    found = matched.join(_recurring(matched, "template", least_texts), "template").select("doc_id", "line", "template", "texts", "first")
    return found.union(_repeated(docs))


def drop_recurring_lines(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """`docs` (doc_id, text and any other columns) without the lines of recurring templates, and lines_dropped.

    A template's lines stay in the document with the least doc_id that has them, so nothing is
    lost from the corpus. Copies of a whole text count as one text. Lines of fewer than three
    tokens are dropped only if they hold a letter. Null texts and rows without an id stay as they are; rows that
    repeat an id are treated alike.
    """
    shared_root(docs.sparkSession)
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))
    found = recurring_lines(docs.select("doc_id", "text").where("doc_id is not null"), least_texts)
    drops = found.where(F.col("doc_id") > F.col("first")).groupBy("doc_id").agg(
        F.collect_set(F.xxhash64("line")).alias("drops")).checkpoint()
    joined = whole.join(broadcast_up_to(drops.withColumnRenamed("doc_id", "id")), "id", "left")
    lines = F.split("doc.text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("drops", F.xxhash64(line)))
    dropped = F.col("drops").isNotNull()
    out = [F.when(dropped, F.array_join(kept, "\n")).otherwise(F.col("doc.text")).alias("text") if c == "text"
           else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "lines_dropped"]
    return joined.select(*out, F.when(dropped, F.size(lines) - F.size(kept)).otherwise(0).alias("lines_dropped"))


def documents_without_recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The stored documents without lines that recur across them."""
    return drop_recurring_lines(read(spark, tables, "documents").select("doc_id", "text"))
