"""Input tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..catalog import PLANT_KINDS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root`` (``{root}/{name}.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Raw snapshot rows of one kind: idx, the kind's fields, plant, hour."""
    return read_table(spark, root, f"raw_{kind}")


def raw_tables(spark: SparkSession, root: str, kinds=PLANT_KINDS) -> dict[str, DataFrame]:
    """Raw snapshot tables of several kinds, keyed by kind."""
    return {kind: raw_table(spark, root, kind) for kind in kinds}
