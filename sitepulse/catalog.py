"""Feed catalog and the per-kind layout of snapshots.

A feed is one ``(kind, plant)`` pair, or the single grid feed. The catalog
table (``feeds``) lists every feed with the XML child names of its items in
source order. Curation renames the raw columns by position into the column
names declared for each kind below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLANT_KINDS = ("pwr", "weather", "air", "radiorate", "inoutwater", "wastewater")
GRID_KIND = "sukub"
NUMERIC_KINDS = ("pwr", "weather", "radiorate", "inoutwater", "wastewater")

# Declared curated column names per plant kind, by position: the first name
# replaces the raw row index, the rest replace the feed's fields in order.
DECLARED_COLUMNS = {
    "pwr": ("id", "name_kor", "name_eng", "time", "value"),
    "weather": ("id", "type", "name_eng", "time", "value"),
    "air": ("id", "name_eng", "time", "Grade"),
    "radiorate": ("id", "position", "name_eng", "time", "value"),
    "inoutwater": ("id", "type", "name_eng", "time", "value"),
    "wastewater": ("id", "expl", "name_eng", "time", "value"),
}

# Raw field names per kind, in source order (the XML children of an item).
RAW_FIELDS = {
    "pwr": ("unit_label", "tag", "obs_time", "obs_value"),
    "weather": ("wx_label", "tag", "obs_time", "obs_value"),
    "air": ("tag", "obs_time", "grade"),
    "radiorate": ("post_label", "tag", "obs_time", "obs_value"),
    "inoutwater": ("water_label", "tag", "obs_time", "obs_value"),
    "wastewater": ("outfall_label", "tag", "obs_time", "obs_value"),
    "sukub": ("base_time", "supply_mw", "demand_mw", "reserve_mw", "reserve_pct"),
}


@dataclass(frozen=True)
class KindLayout:
    """Where the label, tag, time and value sit among a kind's raw fields."""

    kind: str
    fields: tuple[str, ...]
    label: str | None
    tag: str = "tag"
    time: str = "obs_time"
    value: str = "obs_value"


LAYOUTS = {
    "pwr": KindLayout("pwr", RAW_FIELDS["pwr"], "unit_label"),
    "weather": KindLayout("weather", RAW_FIELDS["weather"], "wx_label"),
    "air": KindLayout("air", RAW_FIELDS["air"], None, value="grade"),
    "radiorate": KindLayout("radiorate", RAW_FIELDS["radiorate"], "post_label"),
    "inoutwater": KindLayout("inoutwater", RAW_FIELDS["inoutwater"], "water_label"),
    "wastewater": KindLayout("wastewater", RAW_FIELDS["wastewater"], "outfall_label"),
}


def plant_feeds(feeds: DataFrame, kind: str | None = None) -> DataFrame:
    """Plant feeds of the catalog (source ``npp``), optionally of one kind."""
    out = feeds.filter(F.col("plant").isNotNull() & F.col("kind").isin(*PLANT_KINDS))
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    return out


def grid_feeds(feeds: DataFrame) -> DataFrame:
    """The grid-balance feed rows of the catalog."""
    return feeds.filter(F.col("kind") == GRID_KIND)


def feed_key(prefix: str = "") -> list[Column]:
    """Columns that identify a feed in snapshot tables."""
    return [F.col(prefix + "kind"), F.col(prefix + "plant")]
