"""The operators applied to a folder of tables.

Each job takes the session and a folder with one ``<name>.parquet`` per table
and returns one row per document, finding or query, without limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    alignment, decontamination, language_model, mixing, near_duplicates, nearest, packing, periodic_runs, personal_data, quality, secrets, sharding, toxicity,
)
from .batches import remainder

#: Weight of a source at the start and the end of training, dealt to the sources in turn.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a third of the keys is held out from training."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = remainder("doc_id", 3) == 1
    model = quality.fit_quality(documents, labels.where(~held_out))
    scored = quality.score_quality(documents.select("doc_id", "text"), model, drop=("text",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats 13-word passages of the benchmark, and of which items."""
    documents, benchmark = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    found = decontamination.contamination(documents.select("doc_id", "text"), benchmark, drop=("text",))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "matches",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document with its evidence; a fifth of the keys is held out from training."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = remainder("doc_id", 5) == 0
    index = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), index, drop=("text",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-copies (85 % of shingles shared) of every document, and which one to keep."""
    found = near_duplicates.near_duplicates(read_table(spark, tables, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihood of every text under a language model trained on six sevenths of the keys."""
    documents = read_table(spark, tables, "documents")
    held_out = remainder("doc_id", 7) == 2
    model = language_model.fit_language_model(documents.where(~held_out))
    scored = language_model.score_texts(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def shard_assignment(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one shard more."""
    documents = read_table(spark, tables, "documents")
    sized = documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.place_in_shards(sized, [1.0] * shards, ties=["text_crc32", "size"])
    grown = sharding.shard_of(F.col("doc_id"), [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every fiftieth key."""
    vectors = nearest.whole_numbers(read_table(spark, tables, "embeddings"))
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken from every document, and when in training its copies come up."""
    documents = read_table(spark, tables, "documents")
    sized = documents.select("doc_id", "source", mixing.count_words().alias("size"), F.xxhash64("text").alias("text_hash"))
    mixed = mixing.plan_mix(sized.checkpoint(), SCHEDULE, ties=["text_hash"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")


def personal_data_finds(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts per kind and the places found."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.mark_personal_data(documents, drop=("text",))

    def listed(finds):
        return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind):
        return F.size(F.filter("finds", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = personal_data.KINDS[:4]
    digest = F.sha2(listed(F.filter("finds", lambda f: f["kind"].isin(*base))), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), listed(F.col("finds")).alias("spans"))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates for secrets in all documents, kept or dropped by a forest trained on labelled ones from a third of the keys."""
    documents = read_table(spark, tables, "documents")
    labelled = secrets.find_candidates(documents.where(remainder("doc_id", 3) == 0))
    model = secrets.fit_secret_filter(labelled.withColumn("label", secrets.is_likely_real().cast("int")))
    found = secrets.scan_secrets(documents, model)
    return found.select("doc_id", "line", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, tables, "documents"), size=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one of most periods, and digests of all and of the text without repeats."""
    marked = periodic_runs.mark_runs(documents.select("doc_id", "text"), drop=("text",))
    # Fractions compare exactly as products; runs are in order, so the first of equal ones stays.
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return marked.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "_longest.start", "_longest.length", "_longest.period",
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual its pairs are in the corpus."""
    scored, _ = alignment.align_tokenizers(read_table(spark, tables, "documents"))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
