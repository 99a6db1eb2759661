"""Plain-Python statements of what the jobs compute, for small inputs in tests.

Each function takes lists of dicts (rows) and returns the expected rows.
They are deliberately naive -- loops and dicts -- so they share no code or
plan with the Spark jobs they check.
"""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import json
import re
from collections import Counter, defaultdict

_UNQUOTED_NAME = re.compile(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)(\s*:)")
_STRICT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def parse_json_object(text):
    """The object's fields (last of repeated names wins), or None if not an object."""
    if text is None:
        return None
    quoted = _UNQUOTED_NAME.sub(lambda m: f'{m.group(1)}"{m.group(2)}"{m.group(3)}', text)
    try:
        value = json.loads(quoted)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def field_text(obj, name):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def strict_utc_millis(text):
    if text is None or not _STRICT.fullmatch(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return calendar.timegm(t.timetuple()) * 1000


def ts_millis(ts):
    """Epoch ms of a timezone-aware or naive-UTC datetime, truncated."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000


def classify(rec):
    """(reason, camera, event_ms, plate) for one log record."""
    if rec["value"] is None:
        return "null_value", None, None, None
    obj = parse_json_object(rec["value"])
    if obj is None:
        return "bad_json", None, None, None
    ms = strict_utc_millis(field_text(obj, "time"))
    camera = field_text(obj, "camera") or "null"
    if ms is None:
        return "bad_time", camera, None, None
    return None, camera, ms, field_text(obj, "plate")


def once_per_position(records):
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def good_events(records):
    out = []
    for r in once_per_position(records):
        reason, camera, ms, plate = classify(r)
        if reason is None:
            out.append(dict(r, camera=camera, event_ms=ms, plate=plate, broker_ms=ts_millis(r["timestamp"])))
    return out


def quarantine(records):
    out = []
    for r in once_per_position(records):
        reason = classify(r)[0]
        if reason:
            out.append((r["topic"], r["partition"], r["offset"], reason))
    return sorted(out)


def ingest(records):
    """row_key -> value kept by the camera ingest."""
    best = {}
    for e in good_events(records):
        key = f"{e['camera']}_{e['event_ms']}"
        rank = (e["broker_ms"], e["offset"], e["value"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, e["value"])
    return {k: v for k, (_, v) in best.items()}


def camera_day_counts(records):
    c = Counter()
    for e in good_events(records):
        day = dt.datetime.fromtimestamp(e["event_ms"] / 1000, dt.timezone.utc).strftime("%Y-%m-%d")
        c[(e["camera"], day)] += 1
    return dict(c)


def duration_text(ms):
    if ms is None:
        return None
    if ms <= 0:
        return ""
    parts = [ms // 86_400_000, ms // 3_600_000 % 24, ms // 60_000 % 60, ms // 1000 % 60, ms % 1000]
    units = ["天", "小时", "分", "秒", "毫秒"]
    return "".join(f"{p}{u}" for p, u in zip(parts, units) if p > 0)


def size_text(b):
    if b < 1024:
        return f"{b}B"
    if b < 1024**2:
        return f"{b // 1024}KB"
    if b < 1024**3:
        return f"{b // 1024**2}.0MB"
    h = (b // 1024**2) * 100 // 1024
    return f"{h // 100}.{h % 100}GB"


def md5_upper(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest().upper()


def split_keep_inner(text, delims):
    """Java-style split: cut at each delimiter, drop trailing empties."""
    if text == "":
        return [""]
    pieces = re.split(f"[{re.escape(delims)}]", text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


WS = " \t\n\x0b\f\r"


def ws_pair(line):
    tok = split_keep_inner(line, WS)
    return (tok[0], tok[1]) if len(tok) >= 2 else None


def tab_pair(line):
    tok = split_keep_inner(line, "\t")
    if len(tok) < 2 or not re.fullmatch(r"[+-]?[0-9]+", tok[1]):
        return None
    v = int(tok[1])
    return (tok[0], v) if -(2**31) <= v < 2**31 else None


def collected(df, *cols):
    """Collected rows of a DataFrame as sorted tuples (of ``cols`` when given)."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


# --- the keyed, versioned store -------------------------------------------


def run_ddl(ddl_rows):
    """(results by ddl_id, catalog name -> (families, max_versions))."""
    catalog, results = {}, {}
    for r in sorted(ddl_rows, key=lambda r: r["ddl_id"]):
        name, action = r["table_name"], r["action"]
        if action == "create":
            fams = r["families"] or []
            if name in catalog:
                results[r["ddl_id"]] = "exists"
            elif len(set(fams)) != len(fams) or name is None:
                results[r["ddl_id"]] = "error"
            else:
                catalog[name] = (list(fams), r["max_versions"] or 1)
                results[r["ddl_id"]] = "created"
        elif action == "drop":
            results[r["ddl_id"]] = "dropped" if catalog.pop(name, None) is not None else "error"
        elif action == "exists":
            results[r["ddl_id"]] = "true" if name in catalog else "false"
        elif action == "list":
            results[r["ddl_id"]] = ",".join(sorted(catalog, key=lambda s: s.encode("utf-8")))
        else:
            results[r["ddl_id"]] = "error"
    return results, catalog


def visible(mutations, catalog, limit=None):
    """(table, row, family, qualifier) -> [(version, value), ...] newest first."""
    deleted = defaultdict(lambda: None)
    for m in mutations:
        if m["op"] == "delete" and m["table_name"] in catalog:
            k = (m["table_name"], m["row_key"])
            deleted[k] = m["version"] if deleted[k] is None else max(deleted[k], m["version"])
    winners = {}
    for m in mutations:
        if m["op"] != "put" or m["table_name"] not in catalog:
            continue
        if m["family"] not in catalog[m["table_name"]][0]:
            continue
        d = deleted[(m["table_name"], m["row_key"])]
        if d is not None and m["version"] <= d:
            continue
        k = (m["table_name"], m["row_key"], m["family"], m["qualifier"], m["version"])
        rank = (m["mutation_id"], m["value"] is not None, m["value"] or "")
        if k not in winners or rank > winners[k][0]:
            winners[k] = (rank, m["value"])
    cells = defaultdict(list)
    for (t, r, f, q, v), (_, value) in winners.items():
        cells[(t, r, f, q)].append((v, value))
    out = {}
    for k, vs in cells.items():
        keep = catalog[k[0]][1] if limit is None else min(limit, catalog[k[0]][1])
        out[k] = sorted(vs, key=lambda x: x[0], reverse=True)[:keep]
    return out
