"""Stream jobs over responses and snapshots that arrive in pieces. The rows are made up for the test."""

from __future__ import annotations
from sitepulse.sources.tables import read_table
from sitepulse.streaming import  state_tables

PAYLOAD = "<r><item><unit_label>{label}</unit_label><tag>T</tag><obs_time>t</obs_time><obs_value>{value}</obs_value></item></r>"


def test_stored_rows_are_not_shuffled_to_find_keys(spark, tmp_path, capsys):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "hour string, n int")
    state_tables.replace_keys(rows, str(tmp_path / "state"), "hour")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = state_tables.read_keys(spark, str(tmp_path / "state"), rows.select("n", "hour").schema, "hour", rows.where("n = 2"))
    found.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out and [tuple(r) for r in found.select("hour", "n").collect()] == [("b", 2)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
