"""Stored stop lists: stops of each route and stop ids of the agency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Headed CSV, text kept exactly as stored (Spark trims blanks by default).
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def route_stops(route_stop_lists: DataFrame) -> DataFrame:
    """One row per listed stop of every route response, in list order, repeats kept."""
    return route_stop_lists.select(
        "response_id", "route_id", F.posexplode("data.entry.stopIds").alias("_pos", "stop_id")
    ).select("response_id", "route_id", (F.col("_pos") + 1).alias("list_position"), "stop_id")


def agency_stops(agency_stop_lists: DataFrame) -> DataFrame:
    """One row per stop id mentioned by every agency response, in list order."""
    return agency_stop_lists.select(
        "snapshot_id", F.posexplode("data.list").alias("_pos", "stop_id")
    ).select("snapshot_id", (F.col("_pos") + 1).alias("list_position"), "stop_id")


def listed_stop_ids(route_stop_lists: DataFrame) -> DataFrame:
    """Distinct stop ids named by any non-null route stop list."""
    return route_stop_lists.select(F.explode("data.entry.stopIds").alias("stop_id")) \
        .where(F.col("stop_id").isNotNull()).distinct()


def write_stops_csv(stops: DataFrame, path: str) -> str:
    """Write the stop column as a headed CSV with the single column `Stops` (no index column).

    A null stop id is an empty line, which CSV readers (Spark's included) skip.
    """
    stops.select(F.col("stop_id").alias("Stops")).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_stops_csv(spark, path: str) -> DataFrame:
    """Read a headed stop-list CSV and return its `Stops` column as `stop_id`.

    Extra columns (such as an unnamed index column written by other tools)
    are ignored; values are kept exactly as written.
    """
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", False).csv(path)
    return df.select(F.col("Stops").alias("stop_id"))
