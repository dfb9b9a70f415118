"""Upsert new polls into a stored visits table, one service-date partition at a time.

The visits table holds the stop-visit columns, the raw fields of the winning
poll (`poll`) and is partitioned by local service date.  A merge picks the
closest poll among the stored winner and the new polls of each visit key,
for the service dates the new batch touches only; those partitions are
staged as a new table and then swapped into the visits table with Spark's
dynamic partition overwrite, so untouched dates are never rewritten.  The
rule is a total order, so merging the same batch again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions import clock
from transitlens.operators import visits
from transitlens.plans import storage
from transitlens.sources.tables import POLL_FIELDS

RAW = "poll"
PARTITION = "service_date"


def visit_rows(polls: DataFrame, stop_places: DataFrame, route_labels: DataFrame,
               route_terminals: DataFrame) -> DataFrame:
    """Rows of the visits table: stop visits, the winning poll's raw fields and the service date."""
    best = visits.closest_polls(polls).withColumn(RAW, F.struct(*POLL_FIELDS))
    labelled = visits.label_visits(visits.localize(best), route_labels, route_terminals, stop_places)
    return labelled.select(*visits.VISIT_COLUMNS, RAW, F.to_date("scheduled_arrival").alias(PARTITION))


def create_visits_table(polls: DataFrame, path: str, stop_places: DataFrame, route_labels: DataFrame,
                        route_terminals: DataFrame) -> str:
    """Write a new visits table at `path` (which must not exist)."""
    return storage.write_table(visit_rows(polls, stop_places, route_labels, route_terminals), path, [PARTITION])


def merge_polls(spark: SparkSession, table_path: str, new_polls: DataFrame, stop_places: DataFrame,
                route_labels: DataFrame, route_terminals: DataFrame, staging_root: str) -> str:
    """Merge `new_polls` into the visits table at `table_path`; returns the staged partitions' path."""
    dated = new_polls.select(*POLL_FIELDS).withColumn(
        PARTITION, clock.local_date(clock.local_seconds("scheduled_arrival_time")))
    touched = dated.select(PARTITION).distinct()
    stored = spark.read.parquet(table_path)
    # The semi join on the partition column lets Spark prune the stored table to the touched dates.
    kept = stored.join(F.broadcast(touched), PARTITION, "left_semi").select(f"{RAW}.*")
    candidates = kept.unionByName(dated.drop(PARTITION))
    staged = visit_rows(candidates, stop_places, route_labels, route_terminals)
    stage_path = storage.write_table(staged, f"{staging_root}/merge-{uuid.uuid4().hex}", [PARTITION])
    (spark.read.parquet(stage_path).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(table_path))
    return stage_path


def median_observed_at(polls: DataFrame) -> DataFrame:
    """One-row DataFrame with the median poll time (one pass, rank error about n / 10000).

    Any split point gives the same merged table, so an approximate median is enough.
    """
    return polls.agg(F.percentile_approx("observed_at", 0.5, 10000).alias("median_observed_at"))
