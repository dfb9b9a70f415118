"""Stream of stored arrivals-for-stop responses landing as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources import responses
from transitlens.sources.tables import SCHEMAS
from transitlens.streaming.batches import BatchTable

STREAM_COLUMNS = ("response_id", "observed_at", "trip_id", "route_id", "stop_id", "scheduled_arrival_time",
                  "predicted_arrival_time", "number_of_stops_away", "schedule_deviation")


def response_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS["arrival_responses"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def ingest_stream(stream: DataFrame, records: BatchTable, quarantined: BatchTable, checkpoint: str):
    """Parse each new response once (copies of a response id dropped across batches).

    Ids are remembered for good, as a copy may come however late.
    Each micro-batch writes its records and its unreadable responses under
    its batch id, so a restart neither loses nor repeats rows.
    """
    once = stream.dropDuplicates(["response_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = responses.parse_bodies(batch).persist()
        records.writer()(responses.arrival_records(parsed).select(*STREAM_COLUMNS), batch_id)
        quarantined.writer()(responses.quarantine(parsed), batch_id)
        parsed.unpersist()

    return (once.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def records_schema():
    from pyspark.sql import types as T
    types = {"response_id": T.LongType(), "observed_at": T.LongType(), "scheduled_arrival_time": T.LongType(),
             "predicted_arrival_time": T.LongType(), "number_of_stops_away": T.IntegerType(),
             "schedule_deviation": T.IntegerType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in STREAM_COLUMNS]
                        + [T.StructField("batch_id", T.LongType())])


def all_records(log: BatchTable) -> DataFrame:
    return log.all_rows(records_schema()).select(*STREAM_COLUMNS).where(F.lit(True))
