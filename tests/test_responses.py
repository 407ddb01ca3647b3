"""Response jobs agree with plain-Python walks of the same stored responses."""

from __future__ import annotations

import collections

import pytest

from sitepulse.operators import responses as resp
from sitepulse.plans import analytics

from . import brute

ROOTS = ["sf001", "odd"]


@pytest.fixture(params=ROOTS)
def root(request):
    return request.getfixturevalue(request.param)


def test_attribute_is_no_child(spark):
    payload = '<r><item a="1"><b>2</b></item><item><a>3</a><b/></item></r>'
    responses = spark.createDataFrame([(1, 7, "air", payload)], "response_id long, feed_id long, kind string, payload string")
    feeds = spark.createDataFrame([(7, ["a", "b"])], "feed_id long, fields array<string>")
    got = {(r.child, r.drift): r["items"] for r in resp.item_field_drift(responses, feeds).collect()}
    assert got == {("a", "missing"): 1, ("b", "missing"): 1}
    assert [r.cells for r in resp.parse_feed_items(responses, feeds).orderBy("row_idx").collect()] == [["1", "2"], ["3", None]]


def test_rerun_conflicts(spark, root):
    got = {(r.feed_id, r.hour): (r.responses, r.ok_responses, r.kept_response_id, r.statuses_differ) for r in analytics.rerun_conflicts(spark, root).collect()}
    groups = collections.defaultdict(list)
    for r in brute.parsed(root):
        groups[(r["feed_id"], r["hour"])].append(r)
    want = {}
    for k, rs in groups.items():
        if len(rs) < 2:
            continue
        oks = [r for r in rs if r["status"] == "ok"]
        kept = max(oks, key=lambda r: (r["fetched_at"], r["response_id"]))["response_id"] if oks else None
        want[k] = (len(rs), len(oks), kept, len({r["status"] for r in rs}) > 1)
    assert got == want


def test_response_status_daily(spark, root):
    got = {(r.kind, r.day): (r.total, r.ok, r.no_items, r.malformed, r.fetch_failed) for r in analytics.response_status_daily(spark, root).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    order = ["ok", "no_items", "malformed", "fetch_failed"]
    for r in brute.parsed(root):
        c = want[(r["kind"], r["hour"][:10])]
        c[0] += 1
        c[1 + order.index(r["status"])] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_feeds_that_never_have_data_leave_the_catalog(spark, root):
    got = {r.feed_id: tuple(r)[3:] for r in analytics.revise_feed_catalog(spark, root).collect()}
    heard = collections.defaultdict(list)
    for r in brute.parsed(root):
        heard[r["feed_id"]].append(r)
    want = {}
    for f in brute.table(root, "feeds"):
        statuses = [r["status"] for r in heard[f["feed_id"]]]
        state = "unasked" if not statuses else "delivers" if "ok" in statuses else "empty" if "no_items" in statuses else "failing"
        last = max((r["hour"] for r in heard[f["feed_id"]] if r["status"] == "ok"), default=None)
        want[f["feed_id"]] = len(statuses), statuses.count("ok"), statuses.count("no_items"), last, state
    assert got == want
