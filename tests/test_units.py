"""Hand-written cases for label parsers, XML outcomes, carry-forward, CSV bytes and row ids.

All values here are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from sitepulse.functions import labels
from sitepulse.operators import curate, responses

PWR_CASES = [
    ("고리2호기 발전기 출력", "2", "발전기", "출력"),
    ("신고리1호기 원자로 출력", "신1", "원자로", "출력"),
    ("새울12호기 발전기 출력 평균", "12", "발전기", "출력"),
    ("한빛3,4호기 발전기 출력", "3", "발전기", "출력"),
    ("신월성 발전기", "신", "발전기", None),
    ("월성", "", None, None),
    ("고리 2호기 출력", "", "2호기", "출력"),
    ("고리2호기  출력", "2", "", "출력"),
    (" 신고리1호기 출력", "", "신고리1호기", "출력"),
    (None, None, None, None),
]
POST_CASES = [
    ("ERMS-정문(MS-1)", "정문"), ("부지 ERMS-사택(남)(MS-12) 예비", "사택(남)"), ("ERMS-가(MS-1)나(MS-2)", "가(MS-1)나"),
    ("ERMS-정문 (MS-3)", "정문 "), ("ERMS-정문(MS-)", ""), ("정문", ""), (None, None),
]
WATER_CASES = [
    ("취수구-수온", "취수구", "수온"), ("배수구-염분-표층", "배수구", "염분"), ("배수구 - 수온", "배수구 ", " 수온"),
    ("취수구", "취수구", None), ("취수구-", "취수구", ""), ("-수온", "", "수온"), (None, None, None),
]
OUTFALL_CASES = [
    ("방류구-유량(ton)", "유량"), ("방류구-pH", "pH"), ("방류구-T-N(mg/L)", "T-N"), ("방류구(1)-COD (ppm)", "COD "),
    ("방류구-(ton)", ""), ("방류구", ""), (None, None),
]


def test_unit_labels(spark):
    df = spark.createDataFrame([(c[0],) for c in PWR_CASES], "l string")
    got = df.select(labels.unit_number(F.col("l")), labels.component(F.col("l")), labels.measure(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in PWR_CASES]


def test_post_labels(spark):
    df = spark.createDataFrame([(c[0],) for c in POST_CASES], "l string")
    assert [r[0] for r in df.select(labels.monitor_location(F.col("l"))).collect()] == [c[1] for c in POST_CASES]


def test_water_labels(spark):
    df = spark.createDataFrame([(c[0],) for c in WATER_CASES], "l string")
    got = df.select(labels.water_location(F.col("l")), labels.water_parameter(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in WATER_CASES]


def test_outfall_labels(spark):
    df = spark.createDataFrame([(c[0],) for c in OUTFALL_CASES], "l string")
    assert [r[0] for r in df.select(labels.wastewater_type(F.col("l"))).collect()] == [c[1] for c in OUTFALL_CASES]


PAYLOADS = [
    ("<r><items><item><a>1</a><b>x</b></item><item><a>2</a></item></items></r>", "ok", [["1", "x"], ["2", None]]),
    ("<r><item><a>007</a></item><g><item><a>2</a></item></g></r>", "ok", [["007", None], ["2", None]]),
    ("<r><items/></r>", "no_items", []),
    ('<html><head><meta charset="utf-8"></head></html>', "malformed", []),
    ("<r><items><item><a>1</a></item><item><a>2", "malformed", []),
    (None, "fetch_failed", []),
    ("<r><item><a> sp &amp; x </a><b></b></item></r>", "ok", [[" sp & x ", None]]),
    ("<r><item b='7'><a>1</a></item></r>", "ok", [["1", "7"]]),
]


def test_payload_outcomes(spark):
    rows = [(i, 1, "pwr", "P", "2025-01-01_00", p) for i, (p, _, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "response_id long, feed_id long, kind string, plant string, hour string, payload string")
    feeds = spark.createDataFrame([(1, ["a", "b"])], "feed_id long, fields array<string>")
    c = responses.classify(df)
    status = {r.response_id: r.status for r in c.collect()}
    assert [status[i] for i in range(len(PAYLOADS))] == [s for _, s, _ in PAYLOADS]
    items = responses.parse_items(c, feeds).collect()
    got = {}
    for r in items:
        got.setdefault(r.response_id, []).append((r.row_idx, list(r.cells)))
    for i, (_, _, want) in enumerate(PAYLOADS):
        assert [cells for _, cells in sorted(got.get(i, []))] == want


def test_row_ids_follow_catalog_then_index(spark):
    feeds = spark.createDataFrame(
        [(1, "pwr", "WS", 0), (2, "pwr", "KR", 1)], "feed_id long, kind string, plant string, plant_ord int"
    )
    rows = [(str(i), f"월성{i % 3 + 1}호기 발전기 출력", f"T{i}", "2024-07-26 15:30", "1", "WS", "2024-07-26_15") for i in range(12)]
    rows += [("0", "고리3호기 발전기", "K", "2024-07-26 15:30", "-", "KR", "2024-07-26_15")]
    rows += [("0", "고리3호기 발전기", "K", "2024-07-26 16:30", "-", "KR", "2024-07-26_16")]
    raw = spark.createDataFrame(rows, "idx string, unit_label string, tag string, obs_time string, obs_value string, plant string, hour string")
    out = curate.curate_kind(raw, feeds, "pwr").collect()
    first = sorted((r.id, r.name_eng) for r in out if r.hour == "2024-07-26_15")
    assert [n for _, n in first] == [f"T{i}" for i in range(12)] + ["K"]
    assert [i for i, _ in first] == list(range(13))
    assert [r.id for r in out if r.hour == "2024-07-26_16"] == [0]
    typed = curate.curate_kind(raw, feeds, "pwr", typed=True).filter(F.col("plant") == "KR").collect()
    assert all(r.value is None for r in typed)
