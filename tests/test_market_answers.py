"""Answers about positions, prices, time on the market and layer differences, against plain Python over the tables."""

import collections
import math

import numpy as np
import pytest

import bruteforce as bf
from praia.plans import consistency, dedup, history, lake_audit, positions, price_drivers
from praia.plans.dedup import cross_posted_groups


@pytest.fixture(params=["odd", "small"])
def root(request, odd_dir, tables_dir):
    return odd_dir if request.param == "odd" else tables_dir


def near(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def same(df, want, keys):
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()}
    want = {r[:keys]: r[keys:] for r in map(tuple, want)}
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert all(map(near, got[k], values)), (k, got[k], values)


def placed(r):
    lat, lon = r["lat"], r["lon"]
    return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180 and (lat, lon) != (0, 0)


def test_position_backfill(spark, root):
    rows, marks = bf.read(root, "flat_listing_rows"), bf.read(root, "shoreline_points")
    by_listing, by_address, by_zip = (collections.defaultdict(set) for _ in range(3))

    def address(r):
        parts = [bf.key(r[c]) for c in ("city", "street", "streetNumber")]
        return tuple(parts) if all(parts) and parts[2] != "s/n" else None

    def digits(r):
        return "".join(c for c in r["zipcode"] or "" if c in "0123456789") or None

    lacking = collections.defaultdict(list)
    for r in rows:
        if r["href"] is not None:
            lacking[r["extracted_date"], r["href"]].append(r)
        if placed(r):
            for found, k in ((by_listing, r["href"]), (by_address, address(r)), (by_zip, digits(r))):
                if k is not None:
                    found[k].add((r["lat"], r["lon"]))
    want = []
    for (date, href), own in lacking.items():
        if any(map(placed, own)):
            continue
        answer = (None,) * 4
        for source, found, key_of in (("listing", by_listing, lambda r: r["href"]), ("address", by_address, address), ("zipcode", by_zip, digits)):
            pairs = set().union(*(found.get(key_of(r), set()) for r in own))
            if pairs:
                lat, lon = (float(np.median([p[i] for p in pairs])) for i in (0, 1))
                answer = (source, lat, lon, min(bf.haversine(lat, lon, m["lat"], m["lon"]) for m in marks))
                break
        want.append((date, href, *answer))
    same(positions.position_backfill(spark, root), want, 2)


def test_price_drivers_match_a_dense_solver(spark, root):
    units = collections.defaultdict(list)
    for r in bf.read(root, "flat_listing_rows"):
        if r["href"] is not None:
            area = "nan" if r["area"] is not None and math.isnan(r["area"]) else r["area"]
            units[r["extracted_date"], r["href"], area].append(r)
    marks, xs, ys, groups = bf.read(root, "shoreline_points"), [], [], []
    phrases = ("frente para o mar", "frente pro mar", "vista para o mar", "vista pro mar", "vista ao mar", " mar ")
    for (date, _, area), rows in units.items():
        least = {c: min((r[c] for r in rows if r[c] is not None), key=lambda v: (v != v, v), default=None)
                 for c in ("price", "bedrooms", "lat", "lon", "city")}
        if not (least["price"] and least["price"] > 0 and area not in (None, "nan") and 0 < area < math.inf
                and least["bedrooms"] is not None and placed(least)):
            continue
        beach = min(bf.haversine(least["lat"], least["lon"], m["lat"], m["lon"]) for m in marks) / 1000
        xs.append([math.log(area), least["bedrooms"], any("ELEVATOR" in (r["amenities"] or []) for r in rows),
                   any(p in (r["description"] or "") for r in rows for p in phrases), beach])
        ys.append(math.log(least["price"]))
        groups.append((date, bf.key(least["city"])))
    names = sorted(set(groups), key=str)
    constants = np.array([[g == n for n in names] for g in groups], float)
    found, _, rank, _ = np.linalg.lstsq(np.hstack([np.array(xs, float), constants]), np.array(ys), rcond=None)
    assert rank == 5 + len(names)
    same(price_drivers.price_drivers(spark, root),
         [(f, c, math.expm1(c), len(ys)) for f, c in zip(price_drivers.FEATURES, found.tolist())], 1)


def test_no_coefficients_without_a_unique_solution(spark):
    fit = lambda rows: price_drivers.least_squares(spark.createDataFrame(rows, "g int, a double, b double, y double"), "y", ("a", "b"), ("g",))
    assert fit([(1, 0.1 * i, 0.3 * i, float(i * i)) for i in range(20)]) == (None, 20)  # one feature is a multiple of the other
    assert fit([(i % 2, 0.1 * i, 0.7 + i % 2, float(i)) for i in range(20)]) == (None, 20)  # constant within groups
    assert fit([]) == (None, 0)
    found, count = fit([(i % 3, float(i), float(i * i % 7), 5.0 * (i % 3) + 2 * i - 3 * (i * i % 7)) for i in range(30)])
    assert count == 30 and np.allclose(found, [2, -3])


def test_curated_consistency(spark, root):
    def plain(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else v + 0.0
        return tuple(v) if isinstance(v, list) else v

    def counted(name):
        return collections.Counter(tuple(sorted({**{c: plain(v) for c, v in r.items()}, "neighborhood": r["neighborhood"] or ""}.items()))
                                   for r in bf.read(root, name))

    left, right = counted("flat_listing_rows"), counted("curated_rows")
    want = []
    for date in {dict(r)["extracted_date"] for r in [*left, *right]}:
        p, c = ({r: n for r, n in rows.items() if dict(r)["extracted_date"] == date} for rows in (left, right))
        missing, extra = (sum((collections.Counter(a) - collections.Counter(b)).values()) for a, b in ((p, c), (c, p)))
        folders = {dict(r)["neighborhood"] for r in p} - {dict(r)["neighborhood"] for r in c}
        want.append((date, sum(p.values()), sum(c.values()), missing, extra, len(folders), not missing and not extra))
    same(consistency.curated_consistency(spark, root), want, 1)


def test_repeats_pair_off_one_to_one(spark, tables_dir):
    one = spark.read.parquet(f"{tables_dir}/flat_listing_rows.parquet").limit(1).cache()
    nan = one.selectExpr("* except (lat)", "double('NaN') as lat")
    got = consistency.layer_differences(one.union(one).union(one).unionByName(nan), nan.unionByName(one)).collect()
    assert [(r.missing_rows, r.extra_rows, r.missing_folders) for r in got] == [(2, 0, 0)]


def sighted(root):
    recs = bf.records(bf.read(root, "landed_lines"))
    best = {}
    for _, date, text, rec in recs:
        i = bf.listing_id(rec)
        if i:
            updated = bf.text(bf.get(rec, "listing", "updatedAt"))
            order = (updated is not None, updated or "", text)
            if (i, date) not in best or order > best[i, date][0]:
                best[i, date] = (order, rec)
    return sorted({r[1] for r in recs}), {k: v[1] for k, v in best.items()}


def test_listing_survival(spark, root):
    dates, states = sighted(root)
    seen = collections.defaultdict(list)
    for i, date in states:
        seen[i].append(dates.index(date))
    lives = [(bf.key(bf.text(bf.get(states[i, dates[min(at)]], "listing", "address", "city"))), max(at) - min(at) + 1, max(at) < len(dates) - 1)
             for i, at in seen.items() if min(at) > 0]
    want = []
    for city in {c for c, _, _ in lives}:
        share = 1.0
        for month in range(1, max(m for c, m, _ in lives if c == city) + 1):
            at_risk = sum(c == city and m >= month for c, m, _ in lives)
            gone = sum(c == city and m == month and g for c, m, g in lives)
            share *= 1 - gone / at_risk
            want.append((city, month, at_risk, gone, share))
    same(history.listing_survival(spark, root), want, 2)


def test_apartment_offers(spark, root):
    dates, states = sighted(root)
    group = {r.listing_id: r.group_id for r in cross_posted_groups(spark, root).collect()}
    apartments = collections.defaultdict(list)
    for (i, date), rec in states.items():
        if date == dates[-1]:
            apartments[group.get(i, i)].append((i, bf.text(bf.get(rec, "account", "id")), bf.first_price(rec)))
    want = []
    for apartment, adverts in apartments.items():
        prices = [(p, i) for i, _, p in adverts if p is not None and p > 0]
        low = min(prices, default=(None, None))
        want.append((apartment, len(adverts), len({a for _, a, _ in adverts if a is not None}), low[0], max(prices)[0] if prices else None, low[1]))
    same(dedup.apartment_offers(spark, root), want, 1)


def test_lake_cleanup(spark):
    made_up = {  # object: size, action, target
        "s3a://a/extracted_date=2024-01-01/x.json": (5, "move", "s3a://a/raw/extracted_date=2024-01-01/x.json"),
        "s3a://a/extracted_date=2024-02-01/x.json": (5, "delete", "s3a://a/raw/extracted_date=2024-02-01/x.json"),
        "s3a://a/raw/extracted_date=2024-02-01/x.json": (5, None, None),
        "s3a://b/extracted_date=2024-02-01/x.json": (6, "review", "s3a://b/raw/extracted_date=2024-02-01/x.json"),
        "s3a://b/raw/extracted_date=2024-02-01/x.json": (5, None, None),
        "s3a://b/extracted_date=2024-02-01/deep/x.json": (5, None, None),
        "s3a://b/extracted_date=2024-02-01/x.JSON": (5, None, None),
        "s3a://b/curated/extracted_date=2024-02-01/neighborhood=x/_temporary/0/part-0.parquet": (5, "delete", None),
        "s3a://b/curated/extracted_date=2024-02-01/_temporary": (5, None, None),
        "s3a://b/other/extracted_date=2024-02-01/_temporary/x": (5, None, None),
    }
    objects = spark.createDataFrame([(u, v[0], None) for u, v in made_up.items()], "object_uri string, size_bytes bigint, last_modified timestamp_ntz")
    want = [(u, action, target, size) for u, (size, action, target) in made_up.items() if action]
    same(lake_audit.cleanup_plan(objects), want, 1)
