"""Where jobs write tables, and how a written table is committed and found again.

Tables go under the shared folder the session names in `spark.checkpoint.dir`
(the same folder Spark uses for checkpoints), so every executor sees them and
they survive the loss of an executor.  A job never deletes: every write goes
to a new attempt folder, and a table counts as written once Spark's commit
marker (`_SUCCESS`) exists in it.  A stopped job that is started again finds
the committed attempt and reads it instead of recomputing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
LIBRARY_FOLDER = "transitlens"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; jobs that write or checkpoint need it set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # A single-machine session with no shared folder: the machine's own disk is shared by all tasks.
        root = tempfile.mkdtemp(prefix="transitlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/{LIBRARY_FOLDER}/{job}/run-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, time of change) of a file, or of every file under a folder."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath().toString()), int(f.getLen()), int(f.getModificationTime())))
    return found


def committed_attempt(spark: SparkSession, table_dir: str) -> str | None:
    """The first committed attempt folder of a table, or None."""
    for name in list_children(spark, table_dir):
        if name.startswith("attempt-") and exists(spark, f"{table_dir}/{name}/{SUCCESS_MARKER}"):
            return f"{table_dir}/{name}"
    return None


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write `df` to a new folder (failing if it exists) and return the path.

    Rows of one partition value are brought together first, so that a value gets a few
    files and not one from every task; adaptive execution splits the large ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_once(spark: SparkSession, df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write a table unless a committed attempt exists; return the committed folder.

    Attempts that were stopped before their commit are left in place and
    ignored, so nothing is ever removed.
    """
    done = committed_attempt(spark, table_dir)
    if done is not None:
        return done
    return write_table(df, f"{table_dir}/attempt-{uuid.uuid4().hex}", partition_by)


def read_written(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
