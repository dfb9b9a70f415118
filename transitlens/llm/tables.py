"""Reading stored tables and joining small ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

#: Size of a table that every executor can hold; a join table takes a few times as much.
BROADCAST_BYTES = 48_000_000


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The stored table `name` of a folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def sample_by_id(df: DataFrame, column: str, rows: int) -> DataFrame:
    """About `rows` fixed rows of `df`: those whose ids have the least hashes. Only ids are read to choose them."""
    order = F.xxhash64(column)
    chosen = df.where(F.col(column).isNotNull()).select(order.alias("order")).orderBy("order").limit(rows)
    last = chosen.agg(F.max("order").alias("last")).first().last
    return df.where(F.col(column).isNotNull() & (order <= F.lit(last)))


def _bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes: 8 for each number, the length of each text."""
    if isinstance(kind, StructType):
        return sum((_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    if isinstance(kind, ArrayType):
        return F.coalesce(F.aggregate(value, F.lit(8).cast("long"), lambda total, x: total + _bytes(x, kind.elementType)), F.lit(8))
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    return F.lit(8)


def broadcast_up_to(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """`df` marked for broadcast if its rows take at most `most` bytes, else as it is, for a shuffle join."""
    row = _bytes(F.struct(*(F.col(f"`{c}`") for c in df.columns)), df.schema)
    size = df.agg(F.sum(row.cast("long")).alias("size")).first().size
    return F.broadcast(df) if (size or 0) <= most else df
