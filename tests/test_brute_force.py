"""Jobs without a SQL statement, checked against plain Python over the sf0.01 tables and the odd copy."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pinstrain.plans import feeds
from pinstrain.settings import DISTRICT_ALIASES, FEED_COUNT_WEIGHTS, FEED_TABLES, MISSING_TOKENS, STATE_ALIASES

_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
_LAYOUTS = [
    (re.compile(r"(\d{1,2})-(\d{1,2})-(\d{4})"), ("d", "m", "y")),
    (re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})"), ("d", "m", "y")),
    (re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})"), ("y", "m", "d")),
]


def _missing(v):
    return v is None or v.strip().lower() in MISSING_TOKENS


def _name(v):
    return None if _missing(v) else v.strip().title()


def _alias(v, table):
    n = _name(v)
    return table.get(n, n) if n is not None else None


def _date(v):
    if v is None:
        return None
    t = v.strip()
    for pattern, order in _LAYOUTS:
        m = pattern.fullmatch(t)
        if m:
            parts = dict(zip(order, map(int, m.groups())))
            try:
                return dt.date(parts["y"], parts["m"], parts["d"])
            except ValueError:
                return None
    return None


def _count(v):
    if v is None or not _NUMBER.fullmatch(v.strip()):
        return 0.0
    return float(v.strip())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(request, data_root):
    """The folder of tables under test."""
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def feed_tables(table_dir):
    return {feed: pq.read_table(f"{table_dir}/{table}.parquet").to_pylist() for feed, table in FEED_TABLES.items()}


def test_canonical_names(spark, table_dir, feed_tables):
    states = Counter(r["state"] for rows in feed_tables.values() for r in rows)
    got = {r.raw_value: (r.state, r.rows) for r in feeds.canonical_state(spark, table_dir).collect()}
    assert got == {raw: (_alias(raw, STATE_ALIASES), n) for raw, n in states.items()}
    districts = Counter(r["district"] for rows in feed_tables.values() for r in rows)
    got = {r.raw_value: (r.district, r.rows) for r in feeds.canonical_district(spark, table_dir).collect()}
    assert got == {raw: (_alias(raw, DISTRICT_ALIASES), n) for raw, n in districts.items()}


def test_dates_and_counts(spark, table_dir, feed_tables):
    dates = Counter(r["date"] for rows in feed_tables.values() for r in rows)
    got = {r.date_text: (r.date_value, r.rows) for r in feeds.parse_dayfirst_date(spark, table_dir).collect()}
    assert got == {raw: (_date(raw), n) for raw, n in dates.items()}
    counts = Counter(r[c] for feed, rows in feed_tables.items() for r in rows for c in FEED_COUNT_WEIGHTS[feed])
    got = {r.raw_value: (r.count_value, r.rows) for r in feeds.coerce_counts(spark, table_dir).collect()}
    assert got == {raw: (_count(raw), n) for raw, n in counts.items()}


def test_late_rows_by_delivery(spark, table_dir, feed_tables):
    expected = defaultdict(lambda: [0, 0, 0, None])
    for feed, rows in feed_tables.items():
        for r in rows:
            e = expected[(feed, r["source_file"], r["received_at"])]
            e[0] += 1
            d = _date(r["date"])
            if d is not None:
                delay = (r["received_at"].astimezone(dt.timezone.utc).date() - d).days
                e[1] += 1
                e[2] += delay > 14
                e[3] = delay if e[3] is None else max(e[3], delay)
    got = {}
    for r in feeds.late_rows_by_delivery(spark, table_dir).collect():
        at = r.received_at.replace(tzinfo=dt.timezone.utc)
        got[(r.feed, r.source_file, at)] = [r.rows, r.dated_rows, r.late_rows, r.max_delay_days]
    assert got == {k: v for k, v in expected.items()}


def test_feed_quality_by_file(spark, table_dir, feed_tables):
    expected = {}
    for feed, rows in feed_tables.items():
        per_file = defaultdict(lambda: {"rows": 0, "at": set(), "pin": 0, "date": 0, "state": 0, "missing": 0, "junk": 0})
        for r in rows:
            q = per_file[r["source_file"]]
            q["rows"] += 1
            q["at"].add(r["received_at"])
            pin = None if r["pincode"] is None else re.sub(r"[^0-9]", "", r["pincode"].split(".")[0])
            q["pin"] += not (pin is not None and len(pin) == 6)
            q["date"] += _date(r["date"]) is None
            q["state"] += _alias(r["state"], STATE_ALIASES) is None
            for c in FEED_COUNT_WEIGHTS[feed]:
                v = r[c]
                if _missing(v):
                    q["missing"] += 1
                elif not _NUMBER.fullmatch(v.strip()):
                    q["junk"] += 1
        for f, q in per_file.items():
            expected[(feed, f)] = (q["rows"], len(q["at"]), q["pin"], q["date"], q["state"], q["missing"], q["junk"])
    got = {
        (r.feed, r.source_file): (r.rows, r.deliveries, r.invalid_pincode, r.invalid_date, r.null_state, r.missing_counts, r.junk_counts)
        for r in feeds.feed_quality_by_file(spark, table_dir).collect()
    }
    assert got == expected


@pytest.fixture(scope="module")
def raw_files_by_path(table_dir):
    files = defaultdict(dict)
    for r in pq.read_table(f"{table_dir}/raw_csv_lines.parquet").to_pylist():
        files[r["file_path"]][r["line_no"]] = r["line"].decode("latin-1")
    return files


def _edges_of(doc: dict):
    features = doc.get("features") or []
    if not features:
        return None
    geometry = features[0].get("geometry") or {}
    if geometry.get("type") == "Polygon":
        polygons = [geometry["coordinates"]]
    elif geometry.get("type") == "MultiPolygon":
        polygons = geometry["coordinates"]
    else:
        return None
    edges = []
    for p, rings in enumerate(polygons):
        for r, ring in enumerate(rings):
            pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
            for e, (a, b) in enumerate(zip(pts, pts[1:])):
                edges.append((p, r, e, float(a[0]), float(a[1]), float(b[0]), float(b[1])))
    return edges


def _inside(x, y, edges):
    crossings = Counter()
    for polygon, _, _, x1, y1, x2, y2 in edges:
        c = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return False
        if (y1 > y) != (y2 > y) and c * (y2 - y1) > 0:
            crossings[polygon] += 1
    return any(n % 2 for n in crossings.values())


def test_boundaries_and_containment(spark, table_dir):
    import json

    from pinstrain.plans import directory, maps

    docs = {r["boundary_id"]: _edges_of(json.loads(r["geojson"])) for r in pq.read_table(f"{table_dir}/boundaries.parquet").to_pylist()}
    got = defaultdict(list)
    for r in maps.scan_boundary(spark, table_dir).collect():
        got[r.boundary_id].append((r.polygon_id, r.ring_id, r.edge_id, r.x1, r.y1, r.x2, r.y2))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in docs.items() if v}
    geo = directory.compute_geo_master(spark, table_dir).collect()
    expected = {(b, g.pincode) for b, edges in docs.items() if edges for g in geo if _inside(g.longitude, g.latitude, edges)}
    assert {(r.boundary_id, r.pincode) for r in maps.points_in_boundary(spark, table_dir).collect()} == expected


def _parsed(raw_files_by_path):
    """Per file: header fields and accepted data lines (padded), as Python's csv module reads them."""
    out = {}
    for path, lines in raw_files_by_path.items():
        header = next(csv.reader([lines[1]]), [""])
        accepted = {}
        for no, text in lines.items():
            if no == 1 or text == "":
                continue
            values = next(csv.reader([text]))
            if len(values) <= len(header):
                accepted[no] = [None if _missing(v) else v for v in values] + [None] * (len(header) - len(values))
        out[path] = (header, accepted)
    return out
