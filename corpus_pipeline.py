"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables) and returns a DataFrame: `docs` has the columns of the
documents table, `tables` is the folder of stored tables. A stage's result is written as
Parquet and read again as the next one's docs, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import decontaminate, language, line_templates, sentence_pieces, similarity_join
from transitlens.llm.tables import broadcast_up_to, read
from transitlens.plans.storage import new_run_folder, write_table

#: A text whose best language is less probable is in none of the learnt languages.
LEAST_LANGUAGE_SCORE = 1 / 3


def numbered(docs: DataFrame) -> DataFrame:
    """(doc, id, text): every row as a whole, with an id even where it has none.

    Rows without a doc_id get one from their text, greater than any other.
    """
    own = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), own).alias("id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; texts without a letter go."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    found = language.identify(docs.select("text", others), language.learn(docs))
    known = found.where((F.col("language.name") != language.UNKNOWN) & (F.col("language.score") >= LEAST_LANGUAGE_SCORE))
    return known.select(*("text" if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that recur across them; a document of nothing else goes."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    found = line_templates.drop_recurring_lines(docs.select("doc_id", "text", others))
    changed = F.col("lines_dropped") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("doc.n_chars")).alias("n_chars")
    return found.where(~changed | F.coalesce(F.trim("text") != "", F.lit(False))).select(
        *({"text": F.col("text"), "n_chars": n_chars}.get(c, F.col("doc")[c].alias(c)) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the least id.

    Rows without an id come after all others. Of rows that repeat an id and its text one stays.
    """
    rows = numbered(docs)
    groups = similarity_join.similar_groups(rows.select(F.col("id").alias("doc_id"), "text"), k=5, threshold=0.8)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("id")).checkpoint()
    rows = rows.join(broadcast_up_to(copies), "id", "left_anti").withColumn("text_id", F.xxhash64("text"))
    repeated = rows.groupBy("id", "text_id").agg(F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    if not repeated.isEmpty():
        repeated = broadcast_up_to(repeated)
        once = rows.join(repeated, ["id", "text_id"], "left_semi").dropDuplicates(["id", "text_id"])
        rows = rows.join(repeated, ["id", "text_id"], "left_anti").unionByName(once)
    return rows.select("doc.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = numbered(docs)
    found = decontaminate.contaminated(rows.select(F.col("id").alias("doc_id"), "text"), read(spark, tables, "benchmark"))
    found = found.select(F.col("doc_id").alias("id")).distinct().checkpoint()
    return rows.join(broadcast_up_to(found), "id", "left_anti").select("doc.*")


def piece_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(doc_id, ids, n_tokens, exact): each document's piece ids, and whether they decode to its very text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode(docs, path).select("doc_id", "ids", F.size("ids").alias("n_tokens"), "exact")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_recurring_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("tokenization", piece_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder, docs = new_run_folder(spark, "corpus"), read(spark, tables, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = spark.read.parquet(write_table(stage(spark, docs, tables), f"{folder}/stage-{n}"))
    return docs
