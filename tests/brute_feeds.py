"""Plain-Python versions of the feed and spreadsheet jobs, used as the
reference in tests."""

from __future__ import annotations

import json
import re

FIELDS = ["event", "severity", "urgency", "certainty", "status", "sent", "effective", "expires",
          "areaDesc", "headline", "description"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def flatten_alerts(pages):
    out = []
    for loc, start, page_no, payload in pages:
        d = json.loads(payload)
        if d.get("type") == "FeatureCollection":
            feats = [(i + 1, f, True) for i, f in enumerate(d.get("features") or [])]
        elif d.get("type") == "Feature":
            feats = [(1, d, True)]
        else:
            feats = [(0, d, False)]
        for no, f, is_feature in feats:
            props = f.get("properties") if is_feature else f
            props = props if isinstance(props, dict) else {}
            pid = props.get("id")
            fid = f.get("id")
            if is_feature:
                ident = _text(pid) if pid not in (None, "") else _text(fid)
            else:
                ident = _text(pid)
            geom = f.get("geometry")
            rec = [loc, start, page_no, no, ident] + [_text(props.get(k)) for k in FIELDS]
            rec.append(None if geom is None else geom)
            out.append(rec)
    return out


def keep_alert(rec, pattern="flood"):
    event, headline, area = rec[5], rec[14], rec[13]
    text = " ".join(x or "" for x in (event, headline, area))
    return not pattern or re.search(pattern, text, re.IGNORECASE) is not None


def gauge_sites(lines):
    by_file = {}
    for fn, no, line in lines:
        by_file.setdefault(fn, []).append((no, line))
    out = []
    for fn, rows in by_file.items():
        rows.sort()
        cand = [(n, l) for n, l in rows if not l.startswith("#") and l.strip() != ""]
        hi = next((i for i, (n, l) in enumerate(cand) if "site_no" in l), None)
        if hi is None:
            continue
        names = cand[hi][1].split("\t")
        rest = cand[hi + 1:]
        if rest and all(re.fullmatch(r"\d+[A-Za-z]", x) for x in rest[0][1].split("\t")):
            rest = rest[1:]
        for n, l in rest:
            f = l.split("\t")
            if len(f) != len(names):
                continue
            rec = dict(zip(names, f))

            def num(s):
                s = (s or "").strip()
                return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s) else None
            lon, lat = num(rec.get("dec_long_va")), num(rec.get("dec_lat_va"))
            if lon is None or lat is None:
                continue
            out.append((fn, n, rec.get("site_no"), rec.get("station_nm"), lon, lat))
    return out


KEYWORDS = ["Apprehension Date", "Event Date", "Stay Book In Date Time", "Detainer Issued Date",
            "Book In Date", "Encounter Date", "Departed Date"]
RENAMES = {"unique_identifier": "individual_id", "detainer_prepare_date": "detainer_issued_date",
           "stay_book_in_date_time": "book_in_date"}


def sheet_cells(rows):
    by_file = {}
    for fn, no, cells in rows:
        by_file.setdefault(fn, []).append((no, list(cells)))
    out = []
    for fn, rs in by_file.items():
        rs.sort(key=lambda r: r[0])
        head = rs[:40]
        hdr = next((r for r in head if any(k.lower() in ",".join(c or "" for c in r[1]).lower() for k in KEYWORDS)),
                   rs[0])
        names, seen = [], {}
        for c in hdr[1]:
            s = re.sub(r"\s+", "_", (c or "").strip())
            s = re.sub(r"[^0-9a-zA-Z_]", "", s).lower()
            s = RENAMES.get(s, s)
            k = seen.get(s, 0)
            seen[s] = k + 1
            names.append(s if k == 0 else f"{s}_{k + 1}")
        for no, cells in rs:
            if no <= hdr[0]:
                continue
            for name, v in zip(names, cells):
                if name == "" or name.startswith("unnamed") or v is None or v.strip() == "":
                    continue
                out.append((fn, no, name, v))
    return out
