"""Tables that a stream adds to, one micro-batch at a time.

Streams in update mode emit the current value of each key that a batch changed. Every batch is
appended as a partition of its own, and the latest row of a key is its value. A batch that runs
again after a restart is appended again; of its attempts the last one counts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans import storage

BATCH, ATTEMPT = "batch_id", "attempt"


class BatchTable:
    """A folder of batches, with the columns that identify a row's latest value."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark, self.path, self.key = spark, path.rstrip("/"), list(key)

    def writer(self, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
        """A foreachBatch function that appends each batch's rows."""
        def write(batch: DataFrame, batch_id: int) -> None:
            rows = transform(batch) if transform else batch
            rows.withColumns({BATCH: F.lit(batch_id), ATTEMPT: F.lit(time.time_ns())}).write.mode("append").partitionBy(
                BATCH, ATTEMPT).parquet(self.path)
        return write

    def all_rows(self, schema) -> DataFrame:
        """The rows of all batches, each with its batch_id; an empty table of `schema` if there are none."""
        if not any(name.startswith(BATCH) for name in storage.list_children(self.spark, self.path)):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(self.path).withColumn(BATCH, F.col(BATCH).cast("long"))
        last = rows.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))  # one row for each batch
        return rows.join(F.broadcast(last), [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)

    def current(self, schema, only: DataFrame | None = None) -> DataFrame:
        """The latest row of every key, or of those that match `only`, some of the key's columns."""
        rows = self.all_rows(schema)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        columns = [c for c in rows.columns if c != BATCH]
        latest = F.max_by(F.struct(*columns), BATCH).alias("latest")
        return rows.groupBy(*(F.col(k).alias(f"_{k}") for k in self.key)).agg(latest).select("latest.*")
