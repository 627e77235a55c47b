"""Flattening raw records and enriching processed rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landed import lines_df
from praia.functions.geo import PointTree, Shoreline, haversine_m
from praia.operators.flatten import PROCESSED_COLUMNS, flatten_records
from praia.sources import raw_lines

# Invented listing records for the tests.
BASE = (
    '{"link":{"href":"/imovel/1"},"listing":{"id":"1","title":"Apto","description":"Sala com vista para o mar",'
    '"address":{"street":"Rua A","streetNumber":"10","neighborhood":"Vila","city":"Vila do Mar","state":"Costa Sul",'
    '"zipCode":"11000-000","point":{"lat":-27.6,"lon":-48.4}},'
    '"pricingInfos":[{"businessType":"SALE","price":"450000","yearlyIptu":"1800"},{"businessType":"RENTAL","price":"3000","monthlyCondoFee":"600"}],'
    '"usableAreas":["70","85"],"bedrooms":[2],"bathrooms":["1"],"suites":[],"parkingSpaces":null,"amenities":["ELEVATOR","POOL"]}},'
)


def flat(spark, lines):
    return flatten_records(raw_lines.records(lines_df(spark, lines)))


def test_record_gives_one_row_per_area(spark):
    rows = flat(spark, [("k", "2024-01-01", BASE)]).collect()
    assert [r.area for r in rows] == [70.0, 85.0]
    r = rows[0]
    assert r.href == "/imovel/1" and r.zipcode == "11000-000" and float(r.price) == 450000
    assert r.monthlyCondoFee is None  # the fee only appears in a later offer
    assert float(r.yearlyIptu) == 1800 and r.bedrooms == 2 and r.bathrooms == 1
    assert r.suites is None and r.parkingSpace is None
    assert r.amenities == ["ELEVATOR", "POOL"] and r.extracted_date == dt.date(2024, 1, 1)


@pytest.mark.parametrize("areas, n", [('[]', 0), ('null', 0), ('["70"]', 1), ('["a consultar"]', 1)])
def test_empty_areas_drop_the_record(spark, areas, n):
    line = BASE.replace('"usableAreas":["70","85"]', f'"usableAreas":{areas}')
    assert flat(spark, [("k", "2024-01-01", line)]).count() == n


def test_zipcode_spelling_and_rejects(spark):
    other = BASE.replace('"zipCode"', '"zipcode"')
    rows = flat(spark, [("k", "2024-01-01", other)]).collect()
    assert rows[0].zipcode == "11000-000"
    bad = lines_df(spark, [("k", "2024-01-01", '{"listing":{"id":"9","tit'), ("k", "2024-01-01", "  ")])
    assert raw_lines.rejects(bad).count() == 1
    assert raw_lines.records(bad).count() == 0


def test_flatten_columns(spark):
    assert tuple(flat(spark, [("k", "2024-01-01", BASE)]).columns) == PROCESSED_COLUMNS


def shoreline(spark, pts):
    return Shoreline(spark.createDataFrame(pts, "landmark_id bigint, lat double, lon double"))


def processed(spark, rows):
    schema = ", ".join(
        f"{c} {t}" for c, t in [
            ("href", "string"), ("title", "string"), ("description", "string"), ("street", "string"),
            ("streetNumber", "string"), ("neighborhood", "string"), ("city", "string"), ("state", "string"),
            ("zipcode", "string"), ("lat", "double"), ("lon", "double"), ("price", "decimal(14,2)"),
            ("monthlyCondoFee", "decimal(14,2)"), ("yearlyIptu", "decimal(14,2)"), ("area", "double"),
            ("bedrooms", "int"), ("bathrooms", "int"), ("suites", "int"), ("parkingSpace", "int"),
            ("amenities", "array<string>"), ("extracted_date", "date"),
        ]
    )
    full = [(None, None, d, None, None, None, None, None, None, la, lo, None, None, None, 70.0, None, None, None,
             None, am, dt.date(2024, 1, 1)) for d, la, lo, am in rows]
    return spark.createDataFrame(full, schema)


def test_bad_shoreline_fails(spark):
    with pytest.raises(ValueError):
        shoreline(spark, [])
    with pytest.raises(ValueError):
        shoreline(spark, [(1, None, 1.0)])


def test_haversine_symmetric(spark):
    df = spark.createDataFrame([(-27.6, -48.4, -27.7, -48.5)], "a double, b double, c double, d double")
    r = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
                  haversine_m(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y")).first()
    assert math.isclose(r.x, r.y)


@pytest.mark.parametrize("spread", [0.3, 60.0])
def test_joined_shoreline_search_equals_the_scan(spark, spread):
    rnd = random.Random(5)
    near = lambda: (-27.6 + rnd.uniform(-1, 1) * spread, 179.9 + rnd.uniform(-1, 1) * spread)
    marks = [(i, *near()) for i in range(400)] + [(900, -27.0, 179.0), (901, -27.0, 179.0)]
    rows = [(i, *near()) for i in range(300)] + [(900, -27.0, 179.0), (901, 90.0, 0.0), (902, None, 1.0), (903, float("nan"), 1.0)]
    rows += rows[:3]
    marks = spark.createDataFrame(marks, "landmark_id bigint, lat double, lon double")
    rows = spark.createDataFrame(rows, "id int, lat double, lon double")

    def found(shore):
        out = shore.with_nearest(rows).select("id", "nearest.*").collect()
        return sorted((r.id, r.landmark_id, r.distance_m and round(r.distance_m, 4)) for r in out)

    joined = Shoreline(marks, max_in_memory=0)
    assert not joined.in_memory and found(joined) == found(Shoreline(marks))


@pytest.mark.parametrize("count", [1, 16, 17, 90, 20_000])
def test_tree_finds_the_nearest_of_all_points_with_few_comparisons(count):
    rng = np.random.default_rng(count)
    marks = np.round(rng.uniform([-90, -180], [90, 180], (count, 2)), 0 if count == 90 else 6)  # whole degrees repeat
    places = np.concatenate([rng.uniform([-90, -180], [90, 180], (300, 2)), [[90, 0], [0, 180], [0, -180]], marks[:20]])
    ids = rng.permutation(count)
    found, h, compared = PointTree(ids, *marks.T).nearest(*places.T)
    (a, b), (c, d) = np.radians(places.T)[..., None], np.radians(marks.T)
    every = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    best = every.min(axis=1)
    assert np.allclose(h, best, atol=1e-15)
    ties = np.where(every <= best[:, None] * (1 + 1e-12), ids, count)
    assert (np.isin(found, ids)).all() and (found == ties.min(axis=1)).mean() > 0.98  # rounding may tell ties apart
    assert compared / len(places) < max(250, count / 50)
