"""Stored fetch responses: de-duplication, classification and item parsing.

A response is classified, in this order, as ``fetch_failed`` (no payload),
``malformed`` (not one well-formed XML document), ``no_items`` (no element
named ``item`` at any depth) or ``ok``. The items of an ok response become
rows: ``row_idx`` counts items in document order from 0, and ``cells``
holds, for each of the feed's declared fields in order, the text of the
item's child (or attribute) of that name, entities decoded and nothing
else changed. Missing or empty children give null.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import xml
from ..functions.codepage import all_encodable, encodable
from ..session import replacing_coder

# Rows that a task passes on at a time.
_ROWS = 10_000

STATUSES = ("ok", "no_items", "malformed", "fetch_failed")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; rows stored twice are identical copies."""
    return responses.dropDuplicates(["response_id"])


def classify(responses: DataFrame) -> DataFrame:
    """Responses with ``status`` and ``items``, plus the parsed ``_items`` array.

    Input rows must already be distinct per response_id.
    """
    payload = F.col("payload")
    read = responses.withColumn("_document", xml.document(payload))
    status = (
        F.when(payload.isNull(), F.lit("fetch_failed"))
        .when(~F.col("_document.well_formed"), F.lit("malformed"))
        .when(F.size("_document.items") == 0, F.lit("no_items"))
        .otherwise(F.lit("ok"))
    )
    out = read.withColumns({"status": status, "_items": F.col("_document.items")}).drop("_document")
    return out.withColumn(
        "items", F.when(F.col("status") == "ok", F.size("_items")).otherwise(F.lit(0)).cast("long")
    )


def statuses(responses: DataFrame) -> DataFrame:
    """One row per response_id with ``status`` and ``items``, without the payload.

    Items are counted, not kept, and payloads are read where they are stored:
    only the other columns are sent on to remove repeated rows.
    """
    counted = responses.withColumn("_found", xml.item_count(F.col("payload")))
    status = (
        F.when(F.col("payload").isNull(), F.lit("fetch_failed"))
        .when(F.col("_found").isNull(), F.lit("malformed"))
        .when(F.col("_found") == 0, F.lit("no_items"))
        .otherwise(F.lit("ok"))
    )
    items = F.coalesce("_found", F.lit(0)).cast("long")
    return distinct_responses(counted.withColumns({"status": status, "items": items}).drop("payload", "_found"))


def read_documents(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every document read once: a row per item of a catalogued feed, and one per response.

    All rows have the response's columns without the payload. Item rows have
    ``row_idx`` and ``cells``, the others ``status`` and ``items``. Items are
    passed on while a document is read, so a task never holds all of them.
    Input rows must already be distinct per response_id.
    """
    source = responses.drop("fields").join(feeds.select("feed_id", "fields"), "feed_id", "left")
    kept = [c for c in source.columns if c not in ("payload", "fields")]
    source = source.select(*kept, "payload", "fields")
    out = T.StructType([source.schema[c] for c in kept]).add("status", "string").add("items", "long").add("row_idx", "long").add(
        "cells", T.ArrayType(T.StringType())
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []

            def made() -> pa.RecordBatch:
                of, *columns = zip(*rows)
                own = [batch.column(i).take(pa.array(of)) for i in range(len(kept))]
                types = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()))
                rows.clear()
                return pa.RecordBatch.from_arrays([*own, *(pa.array(c, t) for c, t in zip(columns, types))], names=out.names)

            for i, (payload, fields) in enumerate(zip(batch.column("payload").to_pylist(), batch.column("fields").to_pylist())):
                count = 0
                if payload is None:
                    status = "fetch_failed"
                elif not xml.is_well_formed(payload):
                    status = "malformed"
                else:
                    for place, item in xml.read_items(payload):
                        count += 1
                        if fields is not None:
                            rows.append((i, None, None, place, [item.get(f) or None for f in fields]))
                        if len(rows) >= _ROWS:
                            yield made()
                    status = "ok" if count else "no_items"
                rows.append((i, status, count, None, None))
                if len(rows) >= _ROWS:
                    yield made()
            if rows:
                yield made()

    return source.mapInArrow(run, out)


def classify_responses(responses: DataFrame) -> DataFrame:
    """The status and item count of every distinct stored response."""
    return statuses(responses).select(
        "response_id", "feed_id", "kind", "plant", "hour",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "status", "items",
    )


def parse_items(classified: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per item of each ok response: the response's columns, row_idx and cells."""
    catalog = feeds.select("feed_id", "fields")
    ok = classified.filter(F.col("status") == "ok").drop("fields").join(catalog, "feed_id", "inner")
    exploded = ok.select(
        *[c for c in ok.columns if c not in ("_items", "payload")],
        F.posexplode("_items").alias("row_idx", "_item"),
    )
    return exploded.withColumn("row_idx", F.col("row_idx").cast("long")).withColumn(
        "cells", xml.cells(F.col("_item"), F.col("fields"))
    )


def parse_feed_items(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rows of every usable response: response_id, row_idx, cells."""
    items = parse_items(classify(distinct_responses(responses)), feeds)
    return items.select("response_id", "row_idx", "cells")


def latest_ok(classified: DataFrame, keys=("feed_id", "hour")) -> DataFrame:
    """Per feed-hour, the ok response kept by the store: latest fetched_at, then larger id."""
    ok = classified.filter(F.col("status") == "ok")
    best = ok.groupBy(*keys).agg(F.max(F.struct("fetched_at", "response_id")).alias("_k"))
    return best.select(*keys, F.col("_k.response_id").alias("kept_response_id"))


def feed_hour_status(classified: DataFrame, keys=("feed_id", "hour")) -> DataFrame:
    """Per feed-hour with responses: whether any is ok, the kept response and the last fetch."""
    agg = classified.groupBy(*keys).agg(
        F.max((F.col("status") == "ok").cast("int")).alias("_any_ok"),
        F.max(F.when(F.col("status") == "ok", F.struct("fetched_at", "response_id"))).alias("_k"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("responses"),
        F.sum((F.col("status") == "ok").cast("long")).alias("ok_responses"),
        F.countDistinct("status").alias("_statuses"),
    )
    return agg.select(
        *keys,
        F.when(F.col("_any_ok") == 1, F.lit("fresh")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("_k.response_id").alias("kept_response_id"),
        F.col("_k.fetched_at").alias("kept_fetched_at"),
        "last_fetched_at", "responses", "ok_responses",
        (F.col("_statuses") > 1).alias("statuses_differ"),
    )


def with_encodable(spark, items: DataFrame) -> DataFrame:
    """Items with ``encodable``: every cell maps into the MS949 code page."""
    with replacing_coder(spark):
        return items.withColumn("encodable", all_encodable(F.col("cells")))


def unencodable_items(spark, responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Item fields whose text holds characters that MS949 cannot store."""
    items = parse_items(classify(distinct_responses(responses)), feeds)
    pairs = items.select(
        "response_id", "row_idx", F.posexplode(F.arrays_zip(F.col("fields").alias("field"), F.col("cells").alias("value")))
    ).select("response_id", "row_idx", F.col("col.field").alias("field"), F.col("col.value").alias("value"))
    with replacing_coder(spark):
        return pairs.filter(F.col("value").isNotNull() & ~encodable(F.col("value")))


def item_field_drift(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed and child name: items missing a declared child, and items with undeclared ones."""
    items = parse_items(classify(distinct_responses(responses)), feeds)
    # An attribute of the name fills the cell, but is no child.
    declared = F.explode(F.arrays_zip(F.col("fields").alias("child"), F.col("cells").alias("v"))).alias("z")
    missing = items.select("feed_id", "kind", xml.child_names(F.col("_item")).alias("_names"), declared).filter(
        F.col("z.v").isNull() | ~F.array_contains("_names", F.col("z.child"))
    ).select("feed_id", "kind", F.col("z.child").alias("child"), F.lit("missing").alias("drift"))
    extra_names = F.array_distinct(F.array_except(xml.child_names(F.col("_item")), F.col("fields")))
    extra = items.select("feed_id", "kind", F.explode(extra_names).alias("child")).withColumn("drift", F.lit("extra"))
    both = missing.unionByName(extra)
    return both.groupBy("feed_id", "kind", "child", "drift").agg(F.count(F.lit(1)).alias("items"))

