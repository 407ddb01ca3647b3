"""From raw documents to sharded training data, one stage after another.

Every stage takes (spark, documents, tables folder) and returns a DataFrame;
``run`` stores what a stage returns and hands the stored rows to the next one.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import decontamination, jobs, mixing, near_duplicates, quality, sharding
from sitepulse.llm.batches import set_aside
from sitepulse.session import run_folder
from sitepulse.sources.tables import read_table

SHARDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    own, restore = set_aside(docs, ("text",))
    return restore(quality.score_quality(own, model).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return mixing.mix(docs, jobs.SCHEDULE)


def place(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Stored documents with their shard and slot; each shard keeps the training order."""
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    return sharding.place_stored_in_shards(hashed, [1.0] * SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", place),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored under the shared work folder."""
    folder = run_folder(spark, tables, "corpus")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
