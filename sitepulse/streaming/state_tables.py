"""Keyed state kept in tables between micro-batches.

A state table is a Parquet dataset partitioned by a key column. A batch
reads the partitions of the keys it touches, merges its rows in, and
replaces just those partitions, so replaying a batch after a restart
writes the same data again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.curated import exists, write_by_hour


def read_keys(spark: SparkSession, path: str, schema: T.StructType, key: str, keys: DataFrame) -> DataFrame:
    """Rows of the state table whose ``key`` is among ``keys`` (empty when no table yet); only the few keys are sent to tasks."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).join(F.broadcast(keys.select(key).distinct()), key, "left_semi")


def replace_keys(df: DataFrame, path: str, key: str) -> None:
    """Replace the partitions of the keys present in ``df``."""
    write_by_hour(df, path, partition_cols=(key,))


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def touched(batch: DataFrame, key: str) -> DataFrame:
    return batch.select(F.col(key)).distinct()
