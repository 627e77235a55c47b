"""Raw-layer, history and feed queries against plain-Python statements of their rules.

Run over the small ``odd`` tables (nulls, repeated rows and keys) and the
sf0.01 tables.
"""

import collections
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from praia.plans import history, layers, raw_audit


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def same(got_df, expected, convert=None):
    got = [tuple(norm(x) for x in r) for r in got_df.collect()]
    if convert:
        got = [convert(r) for r in got]
    exp = [tuple(norm(x) for x in r) for r in expected]
    g, e = collections.Counter(got), collections.Counter(exp)
    assert g == e, f"missing {list(e - g)[:2]} extra {list(g - e)[:2]}"


LINE_QUERIES = [
    (history.snapshot_diff, bf.snapshot_diff),
    (history.listing_history_scd2, bf.listing_history_scd2),
    (history.time_on_market, bf.time_on_market),
    (history.market_supply_monthly, bf.market_supply_monthly),
    (raw_audit.coordinate_audit, bf.coordinate_audit),
    (raw_audit.cast_failures, bf.cast_failures),
    (layers.raw_rejects, bf.raw_rejects),
]


@pytest.mark.parametrize("query, rule", LINE_QUERIES, ids=[q.__name__ for q, _ in LINE_QUERIES])
@pytest.mark.parametrize("which", ["odd", "sf"])
def test_line_queries(spark, tables_dir, odd_dir, query, rule, which):
    root = odd_dir if which == "odd" else tables_dir
    same(query(spark, root), rule(bf.read(root, "landed_lines")))


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_schema_drift_report(spark, tables_dir, odd_dir, which):
    root = odd_dir if which == "odd" else tables_dir
    same(raw_audit.schema_drift_report(spark, root), bf.schema_drift_report(bf.read(root, "landed_lines")))


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_field_mask(spark, tables_dir, odd_dir, which):
    root = odd_dir if which == "odd" else tables_dir
    exp = bf.field_mask(bf.read(root, "landed_lines"), raw_audit.MASK_TOP, raw_audit.MASK_LISTING, raw_audit.MASK_ACCOUNT)
    same(raw_audit.field_mask(spark, root), exp, lambda r: r[:2] + (json.dumps(json.loads(r[2]), sort_keys=True),))


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_scope_filter(spark, tables_dir, odd_dir, which):
    root = odd_dir if which == "odd" else tables_dir
    same(raw_audit.scope_filter(spark, root), bf.scope_filter(bf.read(root, "landed_lines")))


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_distinct_listings_within_error(spark, tables_dir, odd_dir, which):
    root = odd_dir if which == "odd" else tables_dir
    exact = bf.distinct_listings(bf.read(root, "landed_lines"))
    got = {(r.extracted_date, r.city_key): r.approx_listings for r in raw_audit.distinct_listings_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_price_quantiles_within_rank_bounds(spark, tables_dir, odd_dir, which):
    from praia.plans import market

    root = odd_dir if which == "odd" else tables_dir
    groups = collections.defaultdict(list)
    for u in bf.priced_units(bf.read(root, "flat_listing_rows")):
        groups[(u["extracted_date"], u["city_key"])].append(u["ppsqm"])
    rows = market.price_quantiles_approx(spark, root).collect()
    assert {(r.extracted_date, r.city_key) for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[(r.extracted_date, r.city_key)])
        n = len(vals)
        assert r.units == n
        for q, v in ((0.1, r.p10), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] - 1e-9 <= v <= vals[hi - 1] + 1e-9


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_landmark_catchment_and_bands(spark, tables_dir, odd_dir, which):
    from praia.plans import beach

    root = odd_dir if which == "odd" else tables_dir
    marks = sorted((r["landmark_id"], r["lat"], r["lon"]) for r in bf.read(root, "shoreline_points"))

    def nearest(la, lo):
        return min((bf.haversine(la, lo, a, b), i) for i, a, b in marks)

    pts = {(r["lat"], r["lon"]) for r in bf.read(root, "flat_listing_rows")
           if r["lat"] is not None and r["lon"] is not None and math.isfinite(r["lat"]) and math.isfinite(r["lon"])}
    per = collections.defaultdict(list)
    for la, lo in pts:
        d, i = nearest(la, lo)
        per[i].append(d)
    exp = [(i, len(per[i]), max(per[i]) if per[i] else None) for i, _, _ in marks]
    same(beach.landmark_catchment(spark, root), exp)
    bands = collections.defaultdict(list)
    for u in bf.priced_units(bf.read(root, "flat_listing_rows")):
        if u["lat"] is None or u["lon"] is None or not (math.isfinite(u["lat"]) and math.isfinite(u["lon"])):
            continue
        d = nearest(u["lat"], u["lon"])[0]
        band = "0-500" if d < 500 else "500-1000" if d < 1000 else "1000-2000" if d < 2000 else "2000-5000" if d < 5000 else "5000+"
        bands[(u["extracted_date"], u["city_key"], band)].append(u["ppsqm"])
    same(beach.distance_band_prices(spark, root), [(*k, len(v), bf.median(v)) for k, v in bands.items()])


MORE_LINE_QUERIES = [
    (layers.flatten_snapshot, bf.flatten),
    (raw_audit.offer_audit, bf.offer_audit),
    (raw_audit.raw_duplicate_audit, bf.raw_duplicate_audit),
    (raw_audit.neighborhood_variants, bf.neighborhood_variants),
]


@pytest.mark.parametrize("query, rule", MORE_LINE_QUERIES, ids=[q.__name__ for q, _ in MORE_LINE_QUERIES])
@pytest.mark.parametrize("which", ["odd", "sf"])
def test_more_line_queries(spark, tables_dir, odd_dir, query, rule, which):
    root = odd_dir if which == "odd" else tables_dir

    def tuples(r):
        return tuple(tuple(x) if isinstance(x, list) else x for x in r)

    same(query(spark, root), rule(bf.read(root, "landed_lines")), tuples)


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_curate_snapshot(spark, tables_dir, odd_dir, which):
    root = odd_dir if which == "odd" else tables_dir
    marks = [(r["landmark_id"], r["lat"], r["lon"]) for r in bf.read(root, "shoreline_points")]
    got = layers.curate_snapshot(spark, root).select("href", "area", "extracted_date", "elevator", "oceanView", "dist_from_beach")
    same(got, bf.curate(bf.read(root, "flat_listing_rows"), marks))


@pytest.mark.parametrize("which", ["odd", "sf"])
def test_listing_price_cuts(spark, tables_dir, odd_dir, which):
    root = odd_dir if which == "odd" else tables_dir
    same(history.listing_price_cuts(spark, root), bf.listing_price_cuts(bf.read(root, "landed_lines")))


def test_field_mask_keeps_odd_values_whole(spark):
    records = {  # made up for the test
        '{"listing": null, "account": [1, {"x": 2}], "other": 1}': '{"listing": null, "account": [1, {"x": 2}]}',
        '{"listing": {"x": 1}, "link": {"listing": {"x": null}}}': '{"listing": {}, "link": {"listing": {"x": null}}}',
        '{"listing": {"id": NaN, "title": "NaN \\"é\\"", "suites": null}}': '{"listing": {"id": NaN, "title": "NaN \\"é\\"", "suites": null}}',
        '{"account": "text"}': '{"account": "text"}',
        '{}': '{}',
    }
    df = spark.createDataFrame([(t,) for t in records], "text string")
    for r in df.select("text", raw_audit.field_mask_column(F.col("text")).alias("masked")).collect():
        assert json.dumps(json.loads(r.masked), sort_keys=True) == json.dumps(json.loads(records[r.text]), sort_keys=True)
