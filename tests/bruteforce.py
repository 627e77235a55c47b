"""Plain-Python statements of the query rules, row by row, for comparison.

Each function takes rows read with pyarrow and returns the expected result
rows as tuples.  They favour obviousness over speed and share nothing with
the Spark code beyond the rules themselves.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re
import statistics
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

NUMERAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def read(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    line = line.strip()
    return line[:-1] if line.endswith(",") else line


def record(text: str):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def records(lines: list[dict]) -> list[tuple]:
    out = []
    for r in lines:
        t = clean(r["line"])
        if t:
            rec = record(t)
            if rec is not None:
                out.append((r["object_key"], r["extracted_date"], t, rec))
    return out


def get(d, *path):
    for k in path:
        if isinstance(k, int):
            if not (isinstance(d, list) and len(d) > k):
                return None
        elif not (isinstance(d, dict) and k in d):
            return None
        d = d[k]
    return d


def text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def is_numeric(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and bool(NUMERAL.match(v.strip()))


def money(v):
    if not is_numeric(v) or (isinstance(v, float) and not math.isfinite(v)):
        return None
    d = Decimal(repr(v) if isinstance(v, float) else str(v).strip())
    return d.quantize(Decimal("0.01"), ROUND_HALF_UP)


def key(s):
    if s is None:
        return None
    k = " ".join(unicodedata.normalize("NFC", s).split()).lower()
    return k or None


def listing_id(r):
    return text(get(r, "listing", "id")) or None


def states(recs, payload):
    best = {}
    for _, d, t, r in recs:
        i = listing_id(r)
        if i is None:
            continue
        u = text(get(r, "listing", "updatedAt"))
        order = (u is not None, u or "", t)
        if (i, d) not in best or order > best[(i, d)][0]:
            best[(i, d)] = (order, payload(r))
    by = collections.defaultdict(dict)
    for (i, d), (_, p) in best.items():
        by[i][d] = p
    return by


def first_price(r):
    return money(get(r, "listing", "pricingInfos", 0, "price"))


def snapshot_diff(lines):
    recs = records(lines)
    dates = sorted({d for _, d, _, _ in recs})
    by = states(recs, first_price)
    rows = []
    for a, b in zip(dates, dates[1:]):
        for i, h in by.items():
            if b in h and a not in h:
                rows.append((b, i, "new", None, h[b]))
            elif a in h and b not in h:
                rows.append((b, i, "removed", h[a], None))
            elif a in h and b in h and h[a] != h[b]:
                rows.append((b, i, "repriced", h[a], h[b]))
    return rows


def listing_history_scd2(lines):
    recs = records(lines)
    dates = sorted({d for _, d, _, _ in recs})
    rows = []
    for i, h in states(recs, first_price).items():
        k = 0
        while k < len(dates):
            if dates[k] in h:
                p, s = h[dates[k]], k
                while k + 1 < len(dates) and dates[k + 1] in h and h[dates[k + 1]] == p:
                    k += 1
                to = dates[k + 1] if k + 1 < len(dates) else None
                rows.append((i, dates[s], to, p, to is None))
            k += 1
    return rows


def time_on_market(lines):
    recs = records(lines)
    dates = sorted({d for _, d, _, _ in recs})
    rows = []
    for i, h in states(recs, first_price).items():
        seen = sorted(h)
        idx = [dates.index(d) for d in seen]
        gaps = sum(1 for x, y in zip(idx, idx[1:]) if y - x > 1)
        rows.append((i, seen[0], seen[-1], len(seen), gaps, h[seen[0]], h[seen[-1]], seen[-1] == dates[-1]))
    return rows


def coordinate_audit(lines):
    c = collections.Counter()
    for _, d, _, r in records(lines):
        p = get(r, "listing", "address", "point")
        if not isinstance(p, dict) or p.get("lat") is None or p.get("lon") is None:
            s = "missing"
        else:
            a, b = p["lat"], p["lon"]
            if isinstance(a, str) or isinstance(b, str):
                s = "text"
            elif (isinstance(a, float) and a != a) or (isinstance(b, float) and b != b):
                s = "nan"
            elif a == 0 and b == 0:
                s = "zero"
            else:
                s = "ok"
        c[(d, s)] += 1
    return [(d, s, n) for (d, s), n in c.items()]


CAST_PATHS = [("price", ("pricingInfos", 0, "price")), ("monthlyCondoFee", ("pricingInfos", 0, "monthlyCondoFee")),
              ("yearlyIptu", ("pricingInfos", 0, "yearlyIptu")), ("bedrooms", ("bedrooms", 0)),
              ("bathrooms", ("bathrooms", 0)), ("suites", ("suites", 0)), ("parkingSpaces", ("parkingSpaces", 0))]


def cast_failures(lines):
    c = collections.defaultdict(lambda: [0, 0])
    for _, d, _, r in records(lines):
        vals = [(f, get(r, "listing", *p)) for f, p in CAST_PATHS]
        areas = get(r, "listing", "usableAreas")
        if isinstance(areas, list):
            vals += [("area", a) for a in areas]
        for f, v in vals:
            if v is not None:
                c[(d, f)][0] += 1
                c[(d, f)][1] += not is_numeric(v)
    return [(d, f, a, b) for (d, f), (a, b) in c.items() if b > 0]


def raw_rejects(lines):
    return [(r["object_key"], r["extracted_date"], r["line"]) for r in lines
            if clean(r["line"]) and record(clean(r["line"])) is None]


def market_supply_monthly(lines):
    recs = records(lines)
    dates = sorted({d for _, d, _, _ in recs})
    by = states(recs, lambda r: key(text(get(r, "listing", "address", "city"))))
    c = collections.defaultdict(lambda: [0, 0, 0])
    for k, d in enumerate(dates):
        for h in by.values():
            if d in h:
                x = c[(d, h[d])]
                x[0] += 1
                x[1] += k == 0 or dates[k - 1] not in h
    for k in range(1, len(dates)):
        for h in by.values():
            prev = dates[k - 1]
            if prev in h and dates[k] not in h and (dates[k], h[prev]) in c:
                c[(dates[k], h[prev])][2] += 1
    return [(d, ck, *v) for (d, ck), v in c.items()]


def accepted(pages):
    best = {}
    for p in pages:
        if p["status_code"] != 200 or p["body"] is None:
            continue
        d = record(p["body"])
        found = get(d, "search", "result", "listings")
        if not isinstance(found, list):
            continue
        k = (p["search_id"], p["run_date"], p["request_offset"])
        if k not in best or (p["fetched_at"], p["page_id"]) < best[k][0]:
            best[k] = ((p["fetched_at"], p["page_id"]), p, d, found)
    return best


def paged_source(pages):
    out = []
    for (s, rd, off), (_, p, d, found) in accepted(pages).items():
        tc = get(d, "search", "totalCount")
        tc = tc if isinstance(tc, int) and not isinstance(tc, bool) else None
        out.append((s, rd, off, p["page_id"], len(found), tc, off + len(found), len(found) == 0))
    return out


def extract_snapshot(pages):
    out = []
    for (s, rd, off), (_, _, _, found) in accepted(pages).items():
        for i, e in enumerate(found):
            out.append((s, rd, off, i, text(get(e, "listing", "id")), json.dumps(e, sort_keys=True)))
    return out


def haversine(a, b, c, d, r=6367000.0):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(h))


def median(xs):
    return statistics.median(xs)


def to_date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def search_of(object_key: str) -> str:
    m = re.match(r"^.*?feed_(.*)_[^_]*$", object_key.rsplit("/", 1)[-1])
    return m.group(1) if m else ""


def extract_reconciliation(pages, lines):
    api = collections.defaultdict(lambda: [0, set()])
    for (s, rd, _), (_, _, _, found) in accepted(pages).items():
        x = api[(s, rd)]
        for e in found:
            x[0] += 1
            i = text(get(e, "listing", "id"))
            if i:
                x[1].add(i)
    raw = collections.defaultdict(lambda: [0, set()])
    for ok, d, _, r in records(lines):
        x = raw[(search_of(ok), d)]
        x[0] += 1
        if listing_id(r):
            x[1].add(listing_id(r))
    rows = []
    for k in set(api) | set(raw):
        a, b = api.get(k, [0, set()]), raw.get(k, [0, set()])
        rows.append((*k, a[0], len(a[1]), b[0], len(b[1]), len(a[1] - b[1]), len(b[1] - a[1])))
    return rows


def _paths(obj, prefix, out):
    for k, v in obj.items():
        p = f"{prefix}.{k}" if prefix else k
        out[p] = v is not None
        if isinstance(v, dict):
            _paths(v, p, out)


def schema_drift_report(lines):
    recs = records(lines)
    per_date = collections.Counter(d for _, d, _, _ in recs)
    c = collections.defaultdict(lambda: [0, 0])
    for _, d, _, r in recs:
        out = {}
        _paths(r, "", out)
        for p, nn in out.items():
            c[(d, p)][0] += 1
            c[(d, p)][1] += nn
    return [(d, p, a, b, a / per_date[d]) for (d, p), (a, b) in c.items()]


def field_mask(lines, top, listing, account):
    rows = []
    for ok, d, _, r in records(lines):
        out = {k: v for k, v in r.items() if k in top}
        for name, keep in (("listing", listing), ("account", account)):
            if isinstance(out.get(name), dict):
                out[name] = {k: v for k, v in out[name].items() if k in keep}
        rows.append((d, ok, json.dumps(out, sort_keys=True)))
    return rows


def scope_filter(lines, city="Vila do Mar", state="Costa Sul"):
    rows = []
    for ok, d, _, r in records(lines):
        L = r.get("listing") if isinstance(r.get("listing"), dict) else {}
        offers = L.get("pricingInfos")
        subs = L.get("unitSubTypes") if "unitSubTypes" in L else None

        def has(arr, v):
            return isinstance(arr, list) and all(isinstance(x, str) or x is None for x in arr) and v in arr

        ok_subs = subs is None or (isinstance(subs, list) and (len(subs) == 0 or bool({"DUPLEX", "LOFT", "STUDIO", "TRIPLEX"} & set(x for x in subs if isinstance(x, str)))))
        if (get(L, "address", "city") == city and get(L, "address", "state") == state
                and isinstance(offers, list) and any(get(o, "businessType") == "SALE" for o in offers)
                and has(L.get("unitTypes"), "APARTMENT") and has(L.get("usageTypes"), "RESIDENTIAL")
                and L.get("listingType") == "USED" and ok_subs):
            rows.append((d, ok, text(get(r, "listing", "id"))))
    return rows


def distinct_listings(lines):
    c = collections.defaultdict(set)
    for _, d, _, r in records(lines):
        i = listing_id(r)
        if i:
            c[(d, key(text(get(r, "listing", "address", "city"))))].add(i)
    return {k: len(v) for k, v in c.items()}


def priced_units(flat):
    groups = collections.defaultdict(list)
    for r in flat:
        if r["href"] is not None:
            groups[(r["extracted_date"], r["href"], r["area"])].append(r)
    out = []
    for (d, h, a), rs in groups.items():
        def mn(c):
            vals = [x[c] for x in rs if x[c] is not None]
            return min(vals) if vals else None
        price, city = mn("price"), mn("city")
        lats = [x["lat"] for x in rs if x["lat"] is not None]
        lons = [x["lon"] for x in rs if x["lon"] is not None]
        lat = (min(v for v in lats if v == v) if any(v == v for v in lats) else (float("nan") if lats else None))
        lon = (min(v for v in lons if v == v) if any(v == v for v in lons) else (float("nan") if lons else None))
        if price is not None and a is not None and price > 0 and a > 0:
            out.append({"extracted_date": d, "href": h, "area": a, "price": price, "ppsqm": float(price) / a,
                        "city_key": key(city), "lat": lat, "lon": lon})
    return out


def _whole(v):
    if not is_numeric(v) or (isinstance(v, float) and not math.isfinite(v)):
        return None
    d = Decimal(repr(v) if isinstance(v, float) else str(v).strip())
    return int(d) if d == d.to_integral_value() else None


def _json_number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def flatten(lines):
    rows = []
    for _, d, _, r in records(lines):
        areas = get(r, "listing", "usableAreas")
        if not isinstance(areas, list):
            continue
        listing = r.get("listing") if isinstance(r.get("listing"), dict) else {}
        a = get(r, "listing", "address") if isinstance(get(r, "listing", "address"), dict) else {}
        zc = a.get("zipCode") if a.get("zipCode") is not None else a.get("zipcode")
        am = get(r, "listing", "amenities")
        base = (
            text(get(r, "link", "href")), text(listing.get("title")), text(listing.get("description")),
            text(a.get("street")), text(a.get("streetNumber")), text(a.get("neighborhood")), text(a.get("city")),
            text(a.get("state")), text(zc), _json_number(get(a, "point", "lat")), _json_number(get(a, "point", "lon")),
            money(get(r, "listing", "pricingInfos", 0, "price")), money(get(r, "listing", "pricingInfos", 0, "monthlyCondoFee")),
            money(get(r, "listing", "pricingInfos", 0, "yearlyIptu")),
        )
        rest = (
            _whole(get(listing, "bedrooms", 0)), _whole(get(listing, "bathrooms", 0)), _whole(get(listing, "suites", 0)),
            _whole(get(listing, "parkingSpaces", 0)), tuple(am) if isinstance(am, list) else None, d,
        )
        for area in areas:
            n = float(area) if is_numeric(area) else None
            rows.append(base + (n,) + rest)
    return rows


SEA_VIEW = ("frente para o mar", "frente pro mar", "vista para o mar", "vista pro mar", "vista ao mar", " mar ")


def curate(flat, marks):
    marks = sorted(marks)
    out = []
    for r in flat:
        la, lo = r["lat"], r["lon"]
        if la is None or lo is None or la != la or lo != lo:
            dist = 0.0
        else:
            dist = min(haversine(la, lo, a, b) for _, a, b in marks)
            dist = float(Decimal(repr(dist)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        am = r["amenities"]
        desc = r["description"]
        out.append((r["href"], r["area"], r["extracted_date"],
                    1 if am is not None and "ELEVATOR" in am else 0,
                    1 if desc is not None and any(p in desc for p in SEA_VIEW) else 0, dist))
    return out


def offer_audit(lines):
    c = collections.defaultdict(lambda: [0] * 5)
    for _, d, _, r in records(lines):
        o = get(r, "listing", "pricingInfos")
        x = c[d]
        x[0] += 1
        if not isinstance(o, list) or not o:
            x[1] += 1
            continue
        if get(o[0], "businessType") != "SALE":
            x[2] += 1
            x[3] += any(get(e, "businessType") == "SALE" for e in o[1:])

        def fee(e):
            return isinstance(e, dict) and e.get("monthlyCondoFee") is not None

        x[4] += (not fee(o[0])) and any(fee(e) for e in o[1:])
    return [(d, *v) for d, v in c.items()]


def raw_duplicate_audit(lines):
    c = collections.defaultdict(lambda: {"o": set(), "l": 0, "dl": set(), "r": 0, "ids": set(), "s": collections.defaultdict(set)})
    for row in lines:
        x = c[row["extracted_date"]]
        x["o"].add(row["object_key"])
        x["s"][search_of(row["object_key"])].add(row["object_key"])
        t = clean(row["line"])
        if not t:
            continue
        x["l"] += 1
        x["dl"].add((row["object_key"], row["line"]))
        r = record(t)
        if r is not None:
            x["r"] += 1
            if listing_id(r):
                x["ids"].add(listing_id(r))
    return [(d, len(x["o"]), x["l"], len(x["dl"]), x["r"], len(x["ids"]), x["r"] - len(x["ids"]),
             sum(1 for s in x["s"].values() if len(s) > 1)) for d, x in c.items()]


def neighborhood_variants(lines):
    c = collections.defaultdict(lambda: [0, set()])
    for _, d, _, r in records(lines):
        v = get(r, "listing", "address", "neighborhood")
        if isinstance(v, str):
            c[v][0] += 1
            c[v][1].add(d)
    return [(v, key(v), n, len(ds)) for v, (n, ds) in c.items()]


def envelope_unnest(pages):
    rows = []
    for p in pages:
        if p["status_code"] != 200 or p["body"] is None:
            continue
        d = record(p["body"])
        found = get(d, "search", "result", "listings")
        if not isinstance(found, list):
            continue
        for i, e in enumerate(found):
            rows.append((p["page_id"], i, text(get(e, "listing", "id")), text(get(e, "account", "id"))))
    return rows


def listing_price_cuts(lines):
    rows = []
    for i, h in states(records(lines), first_price).items():
        seen = sorted(h)
        for a, b in zip(seen, seen[1:]):
            old, new = h[a], h[b]
            if old is not None and new is not None and old > 0 and new < old:
                rows.append((i, b, a, old, new, float(old - new) / float(old)))
    return rows
