"""Curation: raw snapshots to curated rows per kind.

For each kind the raw columns are renamed by position into the declared
names, labels are parsed into their parts, the site code is kept as
``plant`` and rows get ids 0..n-1 per hour, ordered by the feed's catalog
order and then the snapshot's integer row index. Only rows of catalogued
feeds are kept; repeated rows and carried copies stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import DECLARED_COLUMNS, NUMERIC_KINDS, plant_feeds
from ..functions import labels
from ..functions.values import integer_index, typed_time, typed_value
from .common import dense_ids

KEY_COLUMNS = ("plant", "hour")

# Row indices of a snapshot that are numbered together.
INDEX_RANGE = 100_000

# Curated output columns per kind, before the hour partition column.
OUTPUT_COLUMNS = {
    "pwr": ("id", "name_eng", "time", "value", "plant_num", "component", "measure", "plant"),
    "weather": ("id", "type", "name_eng", "time", "value", "plant"),
    "air": ("id", "name_eng", "time", "Grade", "plant"),
    "radiorate": ("id", "name_eng", "time", "value", "location", "plant"),
    "inoutwater": ("id", "name_eng", "time", "value", "location", "parameter", "plant"),
    "wastewater": ("id", "name_eng", "time", "value", "type", "plant"),
}


class RawWidthError(ValueError):
    """A raw table has fewer columns than its kind declares."""


def data_columns(raw: DataFrame) -> list[str]:
    """Raw columns that carry snapshot data (key and partition columns excluded)."""
    return [c for c in raw.columns if c not in (*KEY_COLUMNS, "kind")]


def check_width(raw: DataFrame, kind: str) -> None:
    """Raise when ``raw`` is too narrow to rename into the kind's declared columns."""
    have, need = len(data_columns(raw)), len(DECLARED_COLUMNS[kind])
    if have < need:
        raise RawWidthError(f"{kind}: raw snapshot has {have} data columns, {need} declared")


def rename_by_position(raw: DataFrame, kind: str) -> DataFrame:
    """Give data column i the i-th declared name of ``kind`` in one projection.

    Extra trailing columns keep their names; key columns are not counted.
    """
    check_width(raw, kind)
    names = DECLARED_COLUMNS[kind]
    data = data_columns(raw)
    renamed = [F.col(c).alias(n) for c, n in zip(data, names)]
    extra = [F.col(c) for c in data[len(names):]]
    keys = [F.col(c) for c in raw.columns if c in KEY_COLUMNS]
    return raw.select(*renamed, *extra, *keys)


def derived_columns(kind: str) -> dict[str, Column]:
    """Label-derived columns of ``kind`` from the declared label column."""
    if kind == "pwr":
        label = F.col("name_kor")
        return {
            "plant_num": labels.unit_number(label),
            "component": labels.component(label),
            "measure": labels.measure(label),
        }
    if kind == "radiorate":
        return {"location": labels.monitor_location(F.col("position"))}
    if kind == "inoutwater":
        label = F.col("type")
        return {"location": labels.water_location(label), "parameter": labels.water_parameter(label)}
    if kind == "wastewater":
        return {"type": labels.wastewater_type(F.col("expl"))}
    return {}


def catalogued(renamed: DataFrame, feeds: DataFrame, kind: str) -> DataFrame:
    """Rows of catalogued feeds of ``kind`` with their catalog order ``plant_ord``."""
    catalog = plant_feeds(feeds, kind).select("plant", "plant_ord").distinct()
    return renamed.join(catalog, "plant", "inner")


def without_rows(hours: DataFrame, raw: DataFrame, feeds: DataFrame, kind: str) -> DataFrame:
    """Those of ``hours`` for which ``raw`` has no row to curate."""
    return hours.join(raw.join(plant_feeds(feeds, kind), "plant", "left_semi").select("hour").distinct(), "hour", "left_anti")


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Replace ``id`` (the raw row index) by 0..n-1 per hour.

    A snapshot is numbered in ranges of ``INDEX_RANGE`` indices, so a site
    with a very long snapshot is spread over tasks. Rows whose index is not
    a number come first.
    """
    index = integer_index(F.col("id"))
    part = F.coalesce(F.floor(index / INDEX_RANGE), F.lit(-(2**62)))
    return dense_ids(
        rows.withColumn("_part", part),
        group=["hour"],
        block=["plant", "_part"],
        block_order=["plant_ord", "plant", "_part"],
        row_order=[index, F.col("id")],
    ).drop("_part")


def curate_kind(raw: DataFrame, feeds: DataFrame, kind: str, typed: bool = False) -> DataFrame:
    """Curated rows of one kind: declared columns, parsed labels, plant, hour.

    With ``typed`` the observation time becomes a zone-less timestamp and the
    value a double (numeric kinds only); unreadable text becomes null.
    """
    rows = with_row_ids(catalogued(rename_by_position(raw, kind), feeds, kind))
    rows = rows.select(*rows.columns, *[c.alias(n) for n, c in derived_columns(kind).items()])
    out = []
    for name in OUTPUT_COLUMNS[kind]:
        col = F.col(name)
        if typed and name == "time":
            col = typed_time(col)
        elif typed and name == "value" and kind in NUMERIC_KINDS:
            col = typed_value(col)
        out.append(col.alias(name))
    return rows.select(*out, F.col("hour"))


def curated_cells(rows: DataFrame, kind: str) -> DataFrame:
    """Curated rows of any kind in one shape: kind, hour, id, plant and ``cells``, the kind's columns between id and plant."""
    return rows.select(F.lit(kind).alias("kind"), "hour", "id", "plant", F.array(*OUTPUT_COLUMNS[kind][1:-1]).alias("cells"))


def typed_readings(raw: DataFrame, feeds: DataFrame, kind: str) -> DataFrame:
    """Typed curated rows in a shape shared by all numeric kinds."""
    cur = curate_kind(raw, feeds, kind, typed=True)
    return cur.select(
        F.lit(kind).alias("kind"), "id", "name_eng", "time", "value", "plant", "hour"
    )


def output_schema(kind: str, typed: bool = False):
    """Schema of a curated dataset of ``kind`` (hour last)."""
    from pyspark.sql import types as T

    fields = []
    for name in OUTPUT_COLUMNS[kind]:
        if name == "id":
            t = T.LongType()
        elif typed and name == "time":
            t = T.TimestampNTZType()
        elif typed and name == "value" and kind in NUMERIC_KINDS:
            t = T.DoubleType()
        else:
            t = T.StringType()
        fields.append(T.StructField(name, t))
    fields.append(T.StructField("hour", T.StringType()))
    return T.StructType(fields)


def select_hours(df: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rows whose hour key lies in [first, last]; keys sort as text."""
    if first is not None:
        df = df.filter(F.col("hour") >= first)
    if last is not None:
        df = df.filter(F.col("hour") <= last)
    return df


def curate_many(raws: dict[str, DataFrame], feeds: DataFrame, kinds: Sequence[str], typed=False):
    """Check every kind's width first, then build each kind's curated rows."""
    for kind in kinds:
        check_width(raws[kind], kind)
    return {kind: curate_kind(raws[kind], feeds, kind, typed=typed) for kind in kinds}
