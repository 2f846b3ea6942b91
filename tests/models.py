"""Record-by-record models in plain Python, used as brute-force checks.

They process rows one at a time in arrival order, exactly as the rules read,
and are only meant for the small test tables.
"""

from __future__ import annotations

import re
from decimal import Decimal

INTEGER = re.compile(r"[+-]?[0-9]+")
I64_MIN, I64_MAX = -(1 << 63), (1 << 63) - 1


def parse_reading(line: str):
    """Return (word, cnt, ts_ms, reason)."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return None, None, None, "missing_field"

    def strict(s):
        if INTEGER.fullmatch(s) is None or not s.isascii():
            return None
        v = int(s)
        return v if I64_MIN <= v <= I64_MAX else None

    cnt, ts = strict(fields[1]), strict(fields[2])
    if cnt is None:
        return None, None, None, "bad_count"
    if ts is None:
        return None, None, None, "bad_timestamp"
    return fields[0], cnt, ts, None


def lateness(readings, size=15000, disorder=3000, allowance=30000):
    """readings: list of (seq, word, cnt, ts) sorted by seq -> list of dicts with status."""
    out = []
    top = None
    for seq, word, cnt, ts in readings:
        ws = ts - (ts % size)
        last = ws + size - 1
        wm = None if top is None else top - disorder
        if wm is None or wm < last:
            status = "on_time"
        elif wm < last + allowance:
            status = "late"
        else:
            status = "too_late"
        out.append(dict(seq=seq, word=word, cnt=cnt, ts_ms=ts, window_start=ws,
                        watermark=wm, status=status, max_before=top))
        top = ts if top is None else max(top, ts)
    return out


def window_min_emissions(readings, size=15000, disorder=3000, allowance=30000):
    """Emissions of the windowed minimum, processed one reading at a time."""
    classified = lateness(readings, size, disorder, allowance)
    groups = {}       # (word, ws) -> best (cnt, seq, ts)
    pending = {}      # (word, ws) -> True while the on-time result is not emitted
    out = []
    top = None
    for r in classified:
        key = (r["word"], r["window_start"])
        # The watermark after the previous reading may close pending windows
        # before this reading is added: handled after adding, by M(r).
        if r["status"] != "too_late":
            cand = (r["cnt"], r["seq"], r["ts_ms"])
            groups[key] = min(groups.get(key, cand), cand)
            if r["status"] == "on_time":
                pending[key] = True
            else:
                best = groups[key]
                out.append((key[0], key[1], "late", best[0], best[2], best[1], r["seq"]))
        top = r["ts_ms"] if top is None else max(top, r["ts_ms"])
        m = top - disorder
        for k in [k for k in pending if m >= k[1] + size - 1]:
            best = groups[k]
            out.append((k[0], k[1], "on_time", best[0], best[2], best[1], r["seq"]))
            del pending[k]
    for k in pending:
        best = groups[k]
        out.append((k[0], k[1], "on_time", best[0], best[2], best[1], None))
    return out


def java_tokens(line: str):
    """Tokens of a line split on single spaces, trailing empty tokens dropped."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode_per_byte(data: bytes) -> str:
    """UTF-8 decoding where every byte outside a well-formed sequence becomes U+FFFD."""
    out, i = [], 0
    while i < len(data):
        for n in (1, 2, 3, 4):
            try:
                out.append(data[i:i + n].decode("utf-8"))
                i += n
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�")
            i += 1
    return "".join(out)


def live_cells(rows, as_of=None):
    """rows: dicts with row_key, family, qualifier, value, version -> {cell: (version, value)}."""
    best = {}
    for r in rows:
        if as_of is not None and r["version"] > as_of:
            continue
        key = (r["row_key"], r["family"], r["qualifier"])
        rank = (r["version"], r["value"] is None, r["value"] or b"")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["value"])
    return {k: (rank[0], v) for k, (rank, v) in best.items() if v is not None}


def body_lines(body: bytes):
    """Lines of a landed file body, per the line-splitting rule."""
    if len(body) == 0:
        return []
    text = decode_per_byte(body)
    if text.endswith("\n"):
        text = text[:-1]
    return [s[:-1] if s.endswith("\r") else s for s in text.split("\n")]


def sessions(points, gap):
    """points: sorted list of times -> list of (start, end_exclusive, n)."""
    out = []
    for t in points:
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return [(s, e + gap, n) for s, e, n in out]


def late_sessions(readings, gap, disorder, allowance):
    """Sessions and too-late readings, one reading (seq, word, cnt, ts) at a time."""
    open_or_closed, too_late, top = {}, [], None
    for seq, word, cnt, ts in readings:
        def is_closed(last):
            return top is not None and top - disorder >= last + gap + allowance - 1

        mine = open_or_closed.setdefault(word, [])
        near = [s for s in mine if not is_closed(s[1]) and s[0] - gap <= ts <= s[1] + gap]
        if not near and is_closed(ts):
            too_late.append((seq, word, cnt, ts))
        else:
            parts = [*near, (ts, ts, 1, cnt, (cnt, seq, ts))]
            for s in near:
                mine.remove(s)
            mine.append((min(p[0] for p in parts), max(p[1] for p in parts), sum(p[2] for p in parts),
                         sum(p[3] for p in parts), min(p[4] for p in parts)))
        top = ts if top is None else max(top, ts)
    return [(word, first, last, n, Decimal(total), best[0], best[2], best[1])
            for word, mine in open_or_closed.items() for first, last, n, total, best in mine], too_late
