"""Plain, slow versions of what the corpus operators return."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

BENCH_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def contamination(docs, items):
    words = {i: BENCH_WORD.findall(lowered(t)) for i, t in items}
    windows = {}
    for item, held in words.items():
        width = min(13, len(held))
        for s in range(len(held) - width + 1 if width else 0):
            windows.setdefault(tuple(held[s : s + width]), set()).add(item)
    widths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        held, hit, found = BENCH_WORD.findall(lowered(text)), set(), set()
        for width in widths:
            for s in range(len(held) - width + 1):
                if tuple(held[s : s + width]) in windows:
                    hit.update(range(s, s + width))
                    found |= windows[tuple(held[s : s + width])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out[doc] = (len(held), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(held))
    return out


def near_duplicates(docs, percent):
    sets = {}
    for doc, text in docs:
        held = SPACED_WORD.findall(lowered(text))
        width = min(5, len(held))
        sets[doc] = {tuple(held[i : i + width]) for i in range(len(held) - width + 1)} if held else set()
    group = {doc: doc for doc in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    keys = sorted(sets)
    holders = {}
    for doc in keys:
        shared = Counter(other for s in sets[doc] for other in holders.get(s, ()))
        for other, n in shared.items():
            if 100 * n >= percent * (len(sets[doc]) + len(sets[other]) - n):
                a, b = sorted((top(doc), top(other)))
                group[b] = a
        for s in sets[doc]:
            holders.setdefault(s, []).append(doc)
    return {doc: (len(sets[doc]), top(doc)) for doc in keys}


def base_scores(docs, training):
    tokens = {doc: [*SPACED_WORD.findall(lowered(text)), None] for doc, text in docs}
    counts = Counter(t for doc in training for t in tokens[doc])
    total, distinct = sum(counts.values()), len(counts)
    return total, {
        doc: (len(held), sum(t in counts for t in held), sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in held))
        for doc, held in tokens.items()
    }


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (2 if i % 2 else 1)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def personal_data(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    )
    found = [(m.start(), k, kind, m.end()) for k, (kind, p, good) in enumerate(rules) for m in re.finditer(p, text or "") if good(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def checksum(key):
    return zlib.crc32(str(key).encode())


def periodic_runs(words):
    """(start, length, period) of every run of at least six words and four periods, period by period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            smaller = (p for p in range(1, q) if all(words[k] == words[k + p] for k in range(i, j + q - p)))
            if j > i and j + q - i >= max(6, 4 * q) and next(smaller, None) is None:
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def least_cut_cost(places, costs, size):
    """The least total cost of cuts at some of ``places``, from the first to the last one."""
    total = [0]
    for j in range(1, len(places)):
        lengths = ((total[i], places[j] - places[i]) for i in range(j) if places[j] - places[i] <= size)
        total.append(costs[j] + min(t + (0 if n & (n - 1) == 0 else size - n) for t, n in lengths))
    return total


def alignments(docs, encode_bytes, encode_pieces):
    """Tokens, groups and links of every text; both encoders return (id, bytes) of each token."""
    rows, times = {}, Counter()
    for doc, text in docs:
        a, b = (encode_bytes(" " + text), encode_pieces(text)) if text else ([], [])
        if {b"".join(t for _, t in side) for side in (a, b)} != {f" {text}".encode()}:
            a, b = [], []
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for i, (token, held) in enumerate(side):
                at += len(held)
                found[at] = i, token
            ends.append(found)
        both = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][e][1], ends[1][e][1]) for e in both]
        cuts = [(-1, -1), *((ends[0][e][0], ends[1][e][0]) for e in both)]
        groups = ";".join(
            "|".join(",".join(str(t) for t, _ in side[f + 1 : to + 1]) for side, f, to in zip((a, b), begin, end)) for begin, end in zip(cuts, cuts[1:])
        )
        rows[doc] = len(a), len(b), links, groups
        times.update(links)
    highest = Counter()
    for (_, piece), n in times.items():
        highest[piece] = max(highest[piece], n)
    return times, {
        doc: (a, b, len(links), hashlib.sha256(groups.encode()).hexdigest() if links else "",
              sum(times[link] == highest[link[1]] for link in links), sum(times[link] for link in links))
        for doc, (a, b, links, groups) in rows.items()
    }
