"""Training order over sources whose weights change during training.

Each source's weight runs in a line from its start to its end value. The mean
weight sets how many words the source gives in all; the running integral of
the line, inverted at a document's place in its source's stream, sets when in
training the document comes up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import set_aside
from .running import running_total


#: Most sources whose targets are sent to every task; each has fewer than 200 large documents, so this is at most 20 MB.
SENT_SOURCES = 10_000


def count_words() -> Column:
    """Number of runs of non-space characters in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, schedule: Sequence[tuple[float, float]], share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` and the ``trend`` of its weight.

    Sources in code point order, null last, take the entries of ``schedule``,
    (weight at the start, weight at the end), in turn. ``share`` times all
    words are dealt out by mean weight; what would lift a source above
    ``most`` times its size goes to the others by weight. The table has one
    row per source, so it is ranked as a whole.
    """
    means = F.array(*(F.lit((a + b) / 2) for a, b in schedule))
    trends = F.array(*(F.lit((b - a) / (a + b)) for a, b in schedule))
    rank = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)
    ranked = sizes.withColumn("_rank", rank).select(
        "source", "source_size", (F.col("source_size") * most).alias("_cap"),
        F.element_at(means, F.col("_rank") + 1).alias("_weight"), F.element_at(trends, F.col("_rank") + 1).alias("trend"),
    )
    filled = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything, before = Window.partitionBy(), filled.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * share
    left = total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights = F.sum("_weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    full = ranked.withColumns({"_total": total, "_full": left / weights * F.col("_weight") >= F.col("_cap")})
    spare = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    open_ = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(spare / open_ * F.col("_weight"))
    return full.withColumn("target", target).select("source", "source_size", "target", "trend")


def _large_documents(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Which documents above a 200th of their source belong to its partial pass, and their words.

    There are fewer than 200 of them per source. From the largest down, one is
    taken whenever that brings the words taken closest to their share, so what
    is missing in the end is about half of the smallest.
    """
    size = F.col("size")
    large = documents.join(targets, F.col("source").eqNullSafe(F.col("_source"))).where(size * 200 > F.col("source_size"))
    rows = large.groupBy("_source", "_hash").agg(F.sum("size").alias("size"), F.first("_part").alias("part"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0).cast("bigint").alias("taken"), F.array().cast("array<bigint>").alias("of"))
    listed = rows.groupBy("_source", "part").agg(F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("less"), "_hash"))).alias("rows"))

    def choose(a, row):
        seen, size = a["seen"] - row["less"], -row["less"]
        take = a["taken"] + size / 2 < F.col("part") * seen
        return F.struct(
            seen.alias("seen"), (a["taken"] + F.when(take, size).otherwise(0)).alias("taken"),
            F.when(take, F.array_append(a["of"], row["_hash"])).otherwise(a["of"]).alias("of"),
        )

    return listed.select(F.col("_source").alias("_large_source"), F.aggregate("rows", nothing, choose).alias("_large"))


def plan_mix(
    documents: DataFrame, schedule: Sequence[tuple[float, float]], share: float = 1.5, most: float = 2.0,
    key: str = "doc_id", ties: Sequence[str] = (), measured: DataFrame | None = None,
) -> DataFrame:
    """``documents`` (with source and size) with the words taken from each and when they come up.

    Adds ``source_size``, ``target``, ``taken`` (a whole number of copies times
    the size) and ``positions``, one place in training from 0 to 1 per copy. A
    source gives whole passes over its documents and, for the rest, those at
    the front of a hash order. Its few largest documents are settled first and
    the others make up for them, so sums come near the targets and reruns
    agree. Repeated rows are taken equally often where they are large.

    ``measured`` holds the same rows with only source, size, key and ties.
    Passed from storage, it spares sums a second look at long texts.
    """
    documents = documents.drop("source_size", "target", "trend", "taken", "positions")
    measured = documents if measured is None else measured
    order = [F.col(c) for c in (key, *ties)]
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, schedule, share, most).withColumnRenamed("source", "_source")
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("_passes", passes).withColumn("_whole", F.floor(F.col("_passes") + 1e-9).cast("int"))
    targets = targets.withColumn("_part", F.greatest(F.lit(0.0), F.col("_passes") - F.col("_whole")))
    targets = targets.checkpoint()
    large = _large_documents(measured.withColumn("_hash", F.xxhash64(*order)), targets)
    targets = targets.join(large, F.col("_source").eqNullSafe(F.col("_large_source")), "left").checkpoint()
    if targets.count() <= SENT_SOURCES:
        targets = F.broadcast(targets)

    def with_targets(rows: DataFrame) -> DataFrame:
        joined = rows.withColumn("_hash", F.xxhash64(*order)).join(targets, F.col("source").eqNullSafe(F.col("_source")))
        return joined.withColumn("_is_large", F.col("size") * 200 > F.col("source_size"))

    small_size = F.when(F.col("_is_large"), 0).otherwise(F.col("size"))
    placed = running_total(with_targets(documents), "source", order, small_size, "_before", with_targets(measured))
    rest = F.col("_part") * F.col("source_size") - F.coalesce("_large.taken", F.lit(0))
    small = F.col("source_size") - F.coalesce("_large.seen", F.lit(0))
    extra = F.when(F.col("_is_large"), F.array_contains("_large.of", F.col("_hash"))).otherwise(F.col("_before") + F.col("size") / 2 < rest)
    place = F.when(small > 0, F.col("_before") / small).otherwise(F.col("_hash") / F.lit(2.0**64) + 0.5)
    trend, whole = F.col("trend"), F.col("_whole")

    def position(copy):
        done = F.when(copy < whole, copy + F.col("_place")).otherwise(whole + F.col("_part") * F.col("_place"))
        part = F.least(F.lit(1.0), done / F.col("_passes"))
        return F.when(part <= 0, 0.0).otherwise(2 * part / (1 - trend + F.sqrt((1 - trend) * (1 - trend) + 4 * trend * part)))

    mixed = placed.withColumns({"_copies": whole + F.coalesce(extra, F.lit(False)).cast("int"), "_place": place})
    copies = F.when(F.col("_copies") > 0, F.sequence(F.lit(0), F.col("_copies") - 1)).otherwise(F.array().cast("array<int>"))
    planned = mixed.withColumns({"taken": F.col("_copies") * F.col("size"), "positions": F.transform(copies, position)})
    return planned.select(*documents.columns, "source_size", "target", "taken", "positions")


def mix(documents: DataFrame, schedule: Sequence[tuple[float, float]], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with their own columns."""
    own, restore = set_aside(documents, ("doc_id", "source", "text"))
    sized = own.withColumns({"size": count_words(), "_text_hash": F.xxhash64("text")})
    measured = sized.select("doc_id", "source", "size", "_text_hash").checkpoint()
    planned = plan_mix(sized, schedule, share, most, ties=["_text_hash"], measured=measured)
    rows = planned.withColumn("_position", F.explode("positions"))
    return restore(rows.repartitionByRange("_position", "_text_hash").sortWithinPartitions("_position", "_text_hash"))
