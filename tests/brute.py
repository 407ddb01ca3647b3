"""Plain-Python versions of the response jobs, used as test oracles.

They walk every stored response with the standard library's XML parser and
follow the job descriptions literally, one row at a time.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from datetime import datetime, timedelta

import pyarrow.parquet as pq


def table(root: str, name: str):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_responses(root: str):
    seen = {}
    for r in table(root, "responses"):
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def classify(payload):
    """(status, item elements) of one payload."""
    if payload is None:
        return "fetch_failed", []
    try:
        doc = ET.fromstring(payload)
    except ET.ParseError:
        return "malformed", []
    items = list(doc.iter("item"))
    return ("ok", items) if items else ("no_items", [])


def cell(item, name):
    child = item.find(name)
    text = child.text if child is not None else item.get(name)
    return text if text not in (None, "") else None


def parsed(root: str, keep=lambda r: True):
    """response rows with status, and their items' cells."""
    fields = {f["feed_id"]: f["fields"] for f in table(root, "feeds")}
    out = []
    for r in filter(keep, distinct_responses(root)):
        status, items = classify(r["payload"])
        cells = [[cell(it, n) for n in fields[r["feed_id"]]] for it in items]
        out.append(dict(r, status=status, cells=cells, elements=items))
    return out


def key_hour(key: str, hours: int) -> str:
    t = datetime.strptime(key, "%Y-%m-%d_%H") + timedelta(hours=hours)
    return t.strftime("%Y-%m-%d_%H")


def encodable(text) -> bool:
    if text is None:
        return True
    try:
        text.encode("cp949")
        return True
    except UnicodeEncodeError:
        return False


def carry_forward(root: str, first: str = "2025-06-01_00", last: str = "2025-06-03_23", keep=lambda r: True):
    """Per plant feed-hour with responses: outcome, source_hour, is_carried, stored cells."""
    feeds = [f for f in table(root, "feeds") if f["plant"] is not None and f["carry"]]
    by_feed_hour = {}
    for r in parsed(root, keep):
        by_feed_hour.setdefault((r["feed_id"], r["hour"]), []).append(r)
    seed = key_hour(first, -1)
    seeded = set()
    for f in feeds:
        for row in table(root, f"raw_{f['kind']}"):
            if row["hour"] == seed and row["plant"] == f["plant"]:
                seeded.add(f["feed_id"])
                break
    out = []
    for f in feeds:
        hour, prev_stored, prev_source = first, f["feed_id"] in seeded, seed if f["feed_id"] in seeded else None
        while hour <= last:
            rs = by_feed_hour.get((f["feed_id"], hour))
            if not rs:
                prev_stored, prev_source = False, None
            else:
                oks = [r for r in rs if r["status"] == "ok"]
                if oks:
                    kept = max(oks, key=lambda r: (r["fetched_at"], r["response_id"]))
                    storable = all(encodable(c) for cells in kept["cells"] for c in cells)
                    out.append(dict(feed_id=f["feed_id"], kind=f["kind"], plant=f["plant"], hour=hour, outcome="fresh",
                                    source_hour=hour, is_carried=False, stored=storable, kept=kept))
                    prev_stored, prev_source = storable, hour
                else:
                    src = prev_source if prev_stored else None
                    out.append(dict(feed_id=f["feed_id"], kind=f["kind"], plant=f["plant"], hour=hour, outcome="failed",
                                    source_hour=src, is_carried=src is not None, stored=src is not None, kept=None))
                    prev_stored, prev_source = src is not None, src
            hour = key_hour(hour, 1)
    return out


def plant_snapshots(root: str, keep=lambda r: True):
    """(kind, plant, hour) -> (row_idx, cells) of every stored plant snapshot, from the responses that ``keep`` lets through."""
    decisions = carry_forward(root, keep=keep)
    fresh = {(d["feed_id"], d["hour"]): d["kept"]["cells"] for d in decisions if d["outcome"] == "fresh"}
    seeds: dict = {}
    for kind in {d["kind"] for d in decisions}:
        for r in table(root, f"raw_{kind}"):
            if r["hour"] == "2025-05-31_23":
                cells = tuple(v for c, v in r.items() if c not in ("idx", "plant", "hour"))
                seeds.setdefault((kind, r["plant"]), []).append((int(r["idx"]), cells))
    out = {}
    for d in decisions:
        if d["stored"]:
            rows = fresh.get((d["feed_id"], d["source_hour"]))
            held = [(i, tuple(c)) for i, c in enumerate(rows)] if rows else sorted(seeds[d["kind"], d["plant"]])
            out[d["kind"], d["plant"], d["hour"]] = held
    return out
