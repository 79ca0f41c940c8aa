"""Plain-Python restatements of operator semantics, used as test oracles."""

from __future__ import annotations

import math
from datetime import datetime

EPOCH = datetime(1970, 1, 1)


def whole_seconds(ts):
    if ts is None:
        return None
    d = ts - EPOCH
    return math.floor(d.days * 86400 + d.seconds + d.microseconds / 1e6)


def brute_timeline(rows, by=None, thresholds=(20, 5)):
    """rows: dicts with id, datetime (and the ``by`` key). Returns {id: result dict}."""
    groups = {}
    for r in rows:
        groups.setdefault(r[by] if by else None, []).append(r)
    out = {}
    for g in groups.values():
        g.sort(key=lambda r: (r["datetime"] is None, r["datetime"] or EPOCH, r["id"]))
        sid = {t: 0 for t in thresholds}
        for i, r in enumerate(g):
            prev = g[i - 1] if i > 0 else None
            nxt = g[i + 1] if i + 1 < len(g) else None
            s = whole_seconds(r["datetime"])
            sp = whole_seconds(prev["datetime"]) if prev else None
            sn = whole_seconds(nxt["datetime"]) if nxt else None
            since = s - sp if s is not None and sp is not None else None
            mins = (s // 60 - sp // 60) if s is not None and sp is not None else None
            until = sn - s if s is not None and sn is not None else None
            res = {
                "prev_datetime": prev["datetime"] if prev else None,
                "next_datetime": nxt["datetime"] if nxt else None,
                "seconds_since_last_visit": since,
                "minutes_since_last_visit": mins,
                "seconds_until_next_visit": until,
            }
            for t in thresholds:
                start = prev is None or prev["datetime"] is None or (mins is not None and mins >= t)
                sid[t] += int(start)
                res[f"flag_{t}_min_new_session"] = int(start)
                res[f"session_id_{t}_min"] = sid[t]
            out[r["id"]] = res
    return out
