"""Snapshot states, outages and ingest in steps, against plain walks over the stored rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sitepulse.functions.hours import absent_hours
from sitepulse.operators import curate, readings
from sitepulse.plans import analytics
from sitepulse.sources import curated
from sitepulse.sources.tables import read_table

from .brute import key_hour, table

KINDS = ("pwr", "weather", "air", "radiorate", "inoutwater", "wastewater")
FIRST, LAST = "2025-05-01_00", "2025-05-31_23"


def plain_states(root):
    """(feed_id, hour) -> fresh, copied or absent, in hour order."""
    stored = defaultdict(set)
    for kind in KINDS:
        for row in table(root, f"raw_{kind}"):
            stored[kind, row["plant"], row["hour"]].add(tuple(v for k, v in row.items() if k not in ("plant", "hour")))
    out = {}
    for feed in table(root, "feeds"):
        hour = FIRST
        while feed["plant"] is not None and hour <= LAST:
            now, before = (stored.get((feed["kind"], feed["plant"], h)) for h in (hour, key_hour(hour, -1)))
            out[feed["feed_id"], hour] = "absent" if now is None else "copied" if now == before else "fresh"
            hour = key_hour(hour, 1)
    return out


def runs(states, member):
    """(feed_id, first hour, last hour, hours, copied hours) of the longest runs of ``member`` states."""
    out = []
    for (feed, hour), state in states.items():
        if state not in member:
            continue
        if out and out[-1][0] == feed and key_hour(out[-1][2], 1) == hour:
            _, start, _, n, copied = out.pop()
        else:
            start, n, copied = hour, 0, 0
        out.append((feed, start, hour, n + 1, copied + (state == "copied")))
    return out


def test_availability_outages_and_chains(spark, sf0001):
    states = plain_states(sf0001)
    days = Counter((feed, hour[:10], state) for (feed, hour), state in states.items())
    got = analytics.feed_availability_daily(spark, sf0001).collect()
    assert {(r.feed_id, r.day) for r in got} == {(f, d) for f, d, _ in days}
    for r in got:
        assert [r.fresh_hours, r.copied_hours, r.absent_hours] == [days[r.feed_id, r.day, s] for s in ("fresh", "copied", "absent")]
    got = analytics.outage_episodes(spark, sf0001).select("feed_id", "start_hour", "end_hour", "hours", "copied_hours")
    assert sorted(map(tuple, got.collect())) == sorted(runs(states, ("copied", "absent")))
    chains = defaultdict(list)
    for feed, _, _, hours, _ in runs(states, ("copied",)):
        chains[feed].append(hours)
    for r in analytics.copy_chain_lengths(spark, sf0001).collect():
        own = chains[r.feed_id]
        assert (r.chains, r.longest, r.copied_hours) == (len(own), max(own, default=0), sum(own))


def test_absent_hours_fill_the_gaps(spark):
    feeds = spark.createDataFrame([(1, "pwr", "A"), (2, "pwr", "B"), (3, "air", "A")], "feed_id long, kind string, plant string")
    hours = [key_hour("2025-05-01_22", n) for n in range(6)]
    stored = {("pwr", "A", h) for h in (hours[0], hours[2], hours[3])} | {("pwr", "B", h) for h in hours} | {("pwr", "C", hours[1])}
    got = absent_hours(feeds, spark.createDataFrame(sorted(stored) * 2, "kind string, plant string, hour string"), hours[1], hours[4])
    assert sorted(tuple(r) for r in got.select("feed_id", "hour").collect()) == [(1, hours[1]), (1, hours[4]), *((3, h) for h in hours[1:5])]


def test_numbering_joins_no_rows(spark, capsys):
    df = spark.createDataFrame([("1", "B", "h", 0), ("0", "B", "h", 0), ("0", "A", "h", 1)], "id string, plant string, hour string, plant_ord int")
    numbered = curate.with_row_ids(df)
    numbered.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted((r.id, r.plant) for r in numbered.collect()) == [(0, "B"), (1, "B"), (2, "A")]


def test_long_hours_are_numbered_and_written_in_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(curate, "INDEX_RANGE", 7)
    monkeypatch.setattr(curated, "MAX_ROWS_PER_FILE", 10)
    rows = [(str(i) if i else None, p, "h", o) for o, p in enumerate(("B", "A")) for i in range(50)]
    df = spark.createDataFrame(rows, "id string, plant string, hour string, plant_ord int").repartition(4)
    numbered = curate.with_row_ids(df.withColumn("own", F.col("id")))
    # An hour is split when it exceeds the size that adaptive execution aims at; rows must come from several tasks for that.
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200b", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    curated.write_by_hour(numbered, str(tmp_path / "out"))
    for name, value in before.items():
        spark.conf.set(name, value)
    got = spark.read.parquet(str(tmp_path / "out")).withColumn("file", F.input_file_name()).orderBy("id").collect()
    assert [(r.id, r.own, r.plant) for r in got] == [(n, i, p) for n, (i, p, _, _) in enumerate(rows)]
    assert len({re.search(r"part-(\d+)", r.file)[1] for r in got}) > 2


def test_tag_changes_count_only_the_ends_of_stretches(spark):
    hours = [key_hour("2025-05-01_20", n) for n in range(12) if n not in (2, 5, 6)]
    seen = {"steady": hours, "late": hours[3:], "once": hours[5:6], "gone": hours[:4] + hours[6:], None: hours}
    rows = [("pwr", p, h, tag) for p in ("A", "B") for tag, there in seen.items() for h in there] * 2
    rows += [("pwr", "A", hours[0], "first"), ("pwr", None, hours[1], "x"), ("pwr", "A", None, "x"), ("air", "A", hours[4], None), ("air", "A", hours[2], "x")]
    tags = defaultdict(set)
    for kind, plant, hour, tag in rows:
        if plant and hour:
            tags[kind, plant, hour] |= {tag} - {None}
    want = []
    for (kind, plant, before), (*feed, hour) in zip(sorted(tags), sorted(tags)[1:]):
        old, new = tags[kind, plant, before], tags[kind, plant, hour]
        if feed == [kind, plant] and old != new:
            want.append((kind, plant, hour, before, sorted(new - old), sorted(old - new)))
    got = readings.snapshot_tag_changes(spark.createDataFrame(rows, "kind string, plant string, hour string, tag string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    # Before anything is shuffled, the hours of a day are put together.
    assert "bit_or" in got._jdf.queryExecution().optimizedPlan().toString()
