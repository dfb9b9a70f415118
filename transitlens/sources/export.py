"""CSV exports for review outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import clock

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Headed CSV, text kept exactly as stored (Spark trims blanks by default).
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def profile_for_export(profile: DataFrame) -> DataFrame:
    """Profile rows with the slot as HH:mm:ss text."""
    return profile.select("route_id", "route_direction", "day_type", "slot_tod",
                          clock.hhmm_text(F.col("slot_tod")).alias("slot_time"), "slot_hhmm", "trip_headsign",
                          "scheduled_avg", "actual_avg")


def write_profile_csv(profile: DataFrame, path: str) -> str:
    """One headed CSV file sorted by route, direction and slot.

    The profile has at most 144 rows per headsign of each route direction,
    so it is bounded by the network, not by the feed; one task sorts it and
    writes it as a single file.
    """
    out = profile_for_export(profile).repartition(1).sortWithinPartitions("route_id", "route_direction", "slot_tod")
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_trips_csv(trips: DataFrame, path: str) -> str:
    """Headed CSV of runs ordered by direction and scheduled start, local timestamps as text.

    Runs grow with the feed, so the sort is a range-partitioned sort and the
    parts are written in parallel; the part files, taken in name order,
    hold the rows in sorted order.
    """
    out = trips.orderBy("route_direction", "scheduled_start")
    (out.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT).csv(path))
    return path
