"""Declared schemas of the stored feed tables and a reader that enforces them.

The feed is read with an explicit schema so that column types are fixed at the
scan and never inferred; Parquet scans keep column pruning and filter
pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POLL_COLUMNS = (
    ("observed_at", _L),
    ("trip_id", _S),
    ("trip_headsign", _S),
    ("route_id", _S),
    ("stop_id", _S),
    ("stop_sequence", _I),
    ("scheduled_arrival_time", _L),
    ("scheduled_departure_time", _L),
    ("predicted_arrival_time", _L),
    ("predicted_departure_time", _L),
    ("distance_from_stop", _D),
    ("number_of_stops_away", _I),
    ("schedule_deviation", _I),
    ("distance_along_trip", _D),
)
POLL_SCHEMA = _struct(*POLL_COLUMNS)
POLL_FIELDS = [n for n, _ in POLL_COLUMNS]

SCHEMAS: dict[str, T.StructType] = {
    "arrival_polls": POLL_SCHEMA,
    "arrival_responses": _struct(
        ("response_id", _L), ("stop_id", _S), ("requested_at", T.TimestampType()),
        ("http_status", _I), ("body", _S)),
    "route_stop_lists": _struct(
        ("response_id", _L), ("route_id", _S), ("fetched_at", T.TimestampType()),
        ("data", _struct(("entry", _struct(("routeId", _S), ("stopIds", T.ArrayType(_S)))))),
    ),
    "agency_stop_lists": _struct(
        ("snapshot_id", _L), ("fetched_at", T.TimestampType()),
        ("data", _struct(("list", T.ArrayType(_S)), ("limitExceeded", T.BooleanType()))),
    ),
    "stop_places": _struct(("stop_id", _S), ("stop_name", _S), ("latitude", _D), ("longitude", _D)),
    "route_labels": _struct(("route_id", _S), ("short_name", _S), ("description", _S)),
    "route_terminals": _struct(("route_id", _S), ("stop_id", _S), ("label", _S)),
    "service_days": _struct(("service_date", T.DateType()), ("day_of_week", _I), ("day_name", _S)),
    "day_slots": _struct(
        ("slot_tod", _I), ("slot_hhmm", _I), ("window_start_tod", _I), ("window_end_tod", _I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path for file streams that finds the table whether it is one file or a folder of parts.

    A stream takes a plain path for a folder; a pattern is resolved to whatever has the name.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table under `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class FeedTables:
    """Lazy accessors for the tables of one feed folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def append_snapshots(*frames: DataFrame) -> DataFrame:
    """Concatenate snapshot DataFrames, keeping duplicates; columns missing in one become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
