"""Item parsing over small documents made up for the test."""

from __future__ import annotations

import tracemalloc

import pytest

from sitepulse.functions import xml
from sitepulse.operators import responses as resp

CASES = {
    '<r><item b="7"/><item><a>1</a></item></r>': [[None, "7"], ["1", None]],
    "<r><item><a>1</a><item><b>2</b></item></item></r>": [["1", None], [None, "2"]],
    "<r><item ><a>1</a></item ></r>": [["1", None]],
    "<r><!-- <item><a>0</a></item> --><item><a><![CDATA[<item>]]></a></item></r>": [["<item>", None]],
    "<r><item><a>x &amp; y</a><g><b>9</b></g></item></r>": [["x & y", None]],
    "<r><!-- <item/> --></r>": "no_items",
    "<r><item/></r><r><item/></r>": "malformed",
    "<r><item><a>1</a></item><item>": "malformed",
    "": "malformed",
    None: "fetch_failed",
}


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, 1, "pwr", payload) for i, payload in enumerate(CASES)]
    return resp.classify(spark.createDataFrame(rows, "response_id long, feed_id long, kind string, payload string"))


def test_statuses(classified):
    got = {r.response_id: r.status for r in classified.collect()}
    assert got == {i: want if isinstance(want, str) else "ok" for i, want in enumerate(CASES.values())}


def test_cells(spark, classified):
    feeds = spark.createDataFrame([(1, ["a", "b"])], "feed_id long, fields array<string>")
    got = {(r.response_id, r.row_idx): r.cells for r in resp.parse_items(classified, feeds).collect()}
    want = {(i, n): cells for i, rows in enumerate(CASES.values()) if isinstance(rows, list) for n, cells in enumerate(rows)}
    assert got == want


def test_documents_read_piece_by_piece(spark, monkeypatch):
    """Reading while parsing gives the statuses and cells of whole documents, in batches of any size."""
    monkeypatch.setattr(resp, "_ROWS", 2)
    feeds = spark.createDataFrame([(1, ["a", "b"])], "feed_id long, fields array<string>")
    rows = [(i, 1, payload) for i, payload in enumerate(CASES)] + [(99, 2, "<r><item/></r>")]
    read = resp.read_documents(spark.createDataFrame(rows, "response_id long, feed_id long, payload string"), feeds).collect()
    want = {(i, n): cells for i, rows in enumerate(CASES.values()) if isinstance(rows, list) for n, cells in enumerate(rows)}
    assert {(r.response_id, r.row_idx): r.cells for r in read if r.row_idx is not None} == want
    statuses = {r.response_id: (r.status, r["items"]) for r in read if r.row_idx is None}
    assert statuses == {i: (w, 0) if isinstance(w, str) else ("ok", len(w)) for i, w in enumerate(CASES.values())} | {99: ("ok", 1)}


def test_memory_does_not_grow_with_items():
    def peak(items: int) -> int:
        payload = "<r><g>" + "<item><a>1</a><b>2</b></item>" * items + "</g></r>"
        tracemalloc.start()
        assert sum(1 for _ in xml.read_items(payload)) == items and xml.is_well_formed(payload)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used - len(payload)

    assert peak(100_000) < 2 * peak(10_000) + 4_000_000


def test_only_direct_children_are_extra(spark):
    feeds = spark.createDataFrame([(1, ["a"])], "feed_id long, fields array<string>")
    payload = "<r><item><a>1</a><g><h>2</h></g></item></r>"
    responses = spark.createDataFrame([(1, 1, "pwr", payload)], "response_id long, feed_id long, kind string, payload string")
    assert [(r.child, r.drift) for r in resp.item_field_drift(responses, feeds).collect()] == [("g", "extra")]


def test_items_are_counted_without_being_kept(spark):
    rows = [(i, payload) for i, payload in enumerate(CASES)]
    responses = spark.createDataFrame(rows + rows[:3], "response_id long, payload string")
    got = resp.statuses(responses)
    want = {i: (w, 0) if isinstance(w, str) else ("ok", len(w)) for i, w in enumerate(CASES.values())}
    assert sorted((r.response_id, (r.status, r["items"])) for r in got.collect()) == sorted(want.items())

    payload = "<r>" + "<item><a>1</a></item>" * 100_000 + "</r>"
    tracemalloc.start()
    assert xml.count_items(payload) == 100_000
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert used < 3 * len(payload)
