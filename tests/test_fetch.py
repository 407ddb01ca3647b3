"""Fetching with retries, against a transport made up for the test."""

from __future__ import annotations

from sitepulse.operators.fetch import fetch_feeds


def flaky(request: dict) -> str:
    """Answers feed n on its n-th attempt; feed 9 never answers."""
    request["calls"] = request.get("calls", 0) + 1
    if request["feed_id"] == 9 or request["calls"] < request["feed_id"]:
        raise ConnectionError("no answer from http://feeds.invalid/?serviceKey=madeup&page=1")
    return f"<items>{request['hour']}</items>"


def test_every_request_is_kept_with_its_attempts(spark):
    requests = spark.createDataFrame([(n, "2025-06-01_00") for n in (1, 3, 4, 9)], "feed_id long, hour string")
    got = {r.feed_id: r for r in fetch_feeds(requests, flaky, max_attempts=4, backoff=0.0).collect()}
    assert {n: r.attempts for n, r in got.items()} == {1: 1, 3: 3, 4: 4, 9: 4}
    assert all(got[n].payload == "<items>2025-06-01_00</items>" and got[n].error is None for n in (1, 3, 4))
    assert got[9].payload is None and "serviceKey=***&page" in got[9].error and "madeup" not in got[9].error
