"""Incremental curation of generation snapshots as raw hours land.

Each batch appends its rows to a staging table; an hour is complete once a
later hour has arrived, however many batches held its rows.
Complete hours are curated with the batch curation (same ids); rows that
arrive for an hour already written make it be curated again. ``finish``
curates the hours still open when the input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import curate
from ..operators.common import in_ranges
from ..sources.curated import exists, write_by_hour
from .state_tables import materialize, read_keys


def _open_hours(spark: SparkSession, staged: DataFrame, out: str) -> DataFrame:
    hours = staged.select("hour").distinct()
    if exists(spark, out):
        done = spark.read.parquet(out).select("hour").distinct()
        hours = hours.join(done, "hour", "left_anti")
    return hours


def curate_hours(spark: SparkSession, staged: DataFrame, feeds: DataFrame, hours: DataFrame, kind: str, out: str) -> None:
    """Curate and write the given hours of the staged rows."""
    rows = staged.join(F.broadcast(hours), "hour", "left_semi")
    write_by_hour(curate.curate_kind(rows, feeds, kind), out, in_order=True)


def start_curate(spark: SparkSession, stream: DataFrame, feeds: DataFrame, kind: str, work: str, checkpoint: str) -> StreamingQuery:
    """Start the job; curated rows land in ``{work}/curated`` partitioned by hour."""
    staging, out = f"{work}/staging", f"{work}/curated"

    def update(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select("hour").distinct()
        old = read_keys(spark, staging, batch.schema, "hour", hours) if exists(spark, staging) else batch.limit(0)
        # Rows are shuffled once: ranges of hours and plants hold all copies of a row and are written as they lie.
        rows, keys = old.unionByName(batch), ["hour", "plant", "idx"]
        merged = in_ranges(rows, keys, rows.count()).dropDuplicates(keys)
        if exists(spark, staging):
            merged = materialize(spark, merged, f"{work}/batch")
        write_by_hour(merged, staging, in_order=True)
        staged = spark.read.parquet(staging)
        open_hours = _open_hours(spark, staged, out).union(hours).distinct()
        latest = staged.agg(F.max("hour")).first()[0]
        ready = open_hours.filter(F.col("hour") < F.lit(latest))
        if ready.limit(1).count():
            curate_hours(spark, staged, feeds, ready, kind, out)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).start()


def finish(spark: SparkSession, feeds: DataFrame, kind: str, work: str) -> None:
    """Curate the hours still open when the input has ended."""
    staging, out = f"{work}/staging", f"{work}/curated"
    if not exists(spark, staging):
        return
    staged = spark.read.parquet(staging)
    open_hours = _open_hours(spark, staged, out)
    if open_hours.limit(1).count():
        curate_hours(spark, staged, feeds, open_hours, kind, out)


def read_curated(spark: SparkSession, work: str, kind: str) -> DataFrame:
    return spark.read.schema(curate.output_schema(kind)).parquet(f"{work}/curated")
