"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, group: str, order: list[Column], value: Column, name: str, measured: DataFrame | None = None
) -> DataFrame:
    """``df`` with the sum of ``value`` over the earlier rows of its group.

    Rows of a group stand in the order of a hash of ``order``, hence shuffled
    but the same in every run. The hash range is cut into fixed blocks; each
    block is summed on its own and starts where the blocks before it end, so
    no task holds a whole group. The blocks are summed over ``measured``, the
    same rows without their long columns, where it is given.
    """

    def mark(rows: DataFrame) -> DataFrame:
        marked = rows.withColumn("_order", F.xxhash64(*order)).withColumn("_value", value.cast("bigint"))
        marked = marked.withColumn("_block", F.shiftright("_order", 52))  # 4096 blocks
        # A key that is never null lets the join below reuse the partitioning of the window.
        return marked.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))

    marked = mark(df)
    sums = mark(df if measured is None else measured).groupBy("_group", "_block").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_block").orderBy("_order", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        marked.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(starts, ["_group", "_block"])
        .withColumn(name, F.col("_start") + F.col("_inner"))
        .drop("_order", "_value", "_block", "_inner", "_group", "_start")
    )
