"""Curated datasets: one Parquet dataset per kind, partitioned by hour.

Writes use dynamic partition overwrite, so a run replaces exactly the hours
it produces and leaves every other hour as it was. Re-running a job over
the same hours rewrites the same rows, which makes runs safe to restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import many_files

# Largest number of rows in one written file; bigger partitions get more files.
MAX_ROWS_PER_FILE = 5_000_000


def write_by_hour(
    df: DataFrame, path: str, partition_cols=("hour",), emptied: DataFrame | None = None, in_order: bool = False
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only those partitions.

    Adaptive execution sizes the write tasks by their data: small partitions
    share a task and an oversized one is split over several. Rows that lie
    ``in_order`` of ``partition_cols`` over their tasks, as numbered rows do,
    are written from where they are. Partitions listed in ``emptied``, for which
    ``df`` has no row, keep one row of nulls, which ``read_by_hour`` skips.
    """
    with many_files(df.sparkSession):
        df = df if in_order else df.hint("rebalance", *partition_cols)
        if emptied is not None:
            df = df.unionByName(emptied.select(*partition_cols).distinct().coalesce(1), allowMissingColumns=True)
        (
            df.write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )


def read_by_hour(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset of numbered rows written by ``write_by_hour`` with its partition columns as text."""
    return spark.read.schema(schema).parquet(path).where(F.col("id").isNotNull())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark finds it on; a plain path for local ones."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else uri.toString()
