"""Plan shape: curation and analytics stay on the JVM and read only the columns they need."""

from __future__ import annotations

import pytest

from sitepulse.plans import analytics
from sitepulse.operators import curate
from sitepulse.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("kind", ["pwr", "weather", "air", "radiorate", "inoutwater", "wastewater"])
def test_curation_has_no_python_stage(spark, sf001, kind):
    df = curate.curate_kind(read_table(spark, sf001, f"raw_{kind}"), read_table(spark, sf001, "feeds"), kind)
    plan = _plan(df)
    assert not any(n in plan for n in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = curate.select_hours(read_table(spark, sf001, "raw_pwr"), "2025-05-10_00", "2025-05-12_23").select("hour", "tag")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(hour), GreaterThanOrEqual(hour,2025-05-10_00)" in plan
    assert "ReadSchema: struct<tag:string,hour:string>" in plan


def test_unit_output_reads_only_generation_columns(spark, sf001):
    plan = _plan(analytics.hourly_unit_output(spark, sf001))
    assert "ReadSchema: struct<unit_label:string,obs_value:string,plant:string,hour:string>" in plan
    assert not any(n in plan for n in PYTHON_NODES)
