"""Shards by rendezvous hashing.

Every shard draws a number from the record's key, and the highest weighted
draw takes the record. A key's shard depends on the key and the shards alone,
so a new shard takes records only into itself and a removed one gives up only
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .running import running_total


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; a shard gets records in proportion to its weight.

    A null key is hashed as its own value, so all null keys share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key.cast("string"), F.lit("shard")), 11)
        chance = (bits.cast("double") + 0.5) / F.lit(float(2**53))
        return F.struct((F.lit(-float(weight)) / F.log(chance)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def place_in_shards(records: DataFrame, weights: Sequence[float], key: str = "doc_id", ties: Sequence[str] = ()) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the gapless place from 0 within the shard.

    Slots follow a hash of the key and the columns ``ties``, so records that
    arrive together are spread over the shard. Repeated rows take neighbouring
    slots.
    """
    sharded = records.withColumn("shard", shard_of(F.col(key), weights))
    return running_total(sharded, "shard", [F.col(c) for c in (key, *ties)], F.lit(1), "slot")


def place_stored_in_shards(stored: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``stored``, read from Parquet files, with ``shard`` and ``slot``; slots keep the order of the stored rows.

    Files, in the order of their names, are cut into ranges of 4096 rows. Each
    range is numbered on its own and starts where the ranges before it end, so
    no task sorts a whole shard.
    """
    stored = stored.drop("shard", "slot")
    marked = stored.select(
        "*", shard_of(F.col(key), weights).alias("shard"), F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"), F.shiftright(F.col("_metadata.row_index"), 12).alias("_range"),
    )
    group = ["shard", "_file", "_range"]
    before = Window.partitionBy("shard").orderBy("_file", "_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = marked.groupBy(*group).agg(F.count("*").alias("_count"))
    starts = counts.select(*group, F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("_row")) - 1
    placed = marked.withColumn("_inner", within).join(starts, group).withColumn("slot", F.col("_start") + F.col("_inner"))
    return placed.select(*(F.col(f"`{c}`") for c in stored.columns), "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Store placed documents as ``folder``/shard=N, each shard in slot order.

    A shard is written by many tasks, split by slot, so its size does not
    matter. ``folder`` must not exist yet.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
