"""Input columns named like those that an operator adds are replaced. Rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitepulse.llm import decontamination, mixing, sharding

PASSAGE = " ".join(f"w{i}" for i in range(40))


def test_contamination(spark):
    docs = spark.createDataFrame([(1, PASSAGE, "x", "y", "z")], "doc_id long, text string, N_words string, matches string, items string")
    found = decontamination.contamination(docs, spark.createDataFrame([(5, PASSAGE)], "item_id long, text string")).first()
    assert (found.n_words, found.n_hit, found["items"], found.contaminated) == (40, 40, ["5"], True)


def test_parts_that_only_meet_in_a_document_stay_apart(spark):
    words = PASSAGE.split()
    docs = spark.createDataFrame([(1, " ".join(words[:13] + words[20:33])), (2, " ".join(["a", *words[3:30], "b"]))], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(5, PASSAGE)], "item_id long, text string"))
    got = {r.doc_id: sorted((m.start, m.end) for m in r.matches) for r in found.collect()}
    assert got == {1: [(0, 13), (13, 26)], 2: [(1, 28)]}


def test_mix(spark):
    docs = spark.createDataFrame([(i, "a", 10, "x", "y", 0) for i in range(20)], "doc_id long, source string, size long, target string, taken string, source_size int")
    found = mixing.plan_mix(docs, ((1.0, 1.0),)).agg(F.sum("taken"), F.max("source_size")).first()
    assert tuple(found) == (300, 200)


def test_stored_shards(spark, tmp_path):
    spark.range(50).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"), F.lit("y").alias("Slot")).write.parquet(str(tmp_path / "docs"))
    placed = sharding.place_stored_in_shards(spark.read.parquet(str(tmp_path / "docs")), [1.0, 1.0])
    assert placed.columns == ["doc_id", "shard", "slot"]
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert {s: sorted(v) for s, v in slots.items()} == {s: list(range(len(v))) for s, v in slots.items()}
