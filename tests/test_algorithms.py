"""Nearest comparables, connected components and near-duplicate pairs against brute force."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from praia.functions.geo import on_sphere
from praia.operators.components import connected_components
from praia.operators.knn import FINEST, k_nearest, start_levels
from praia.operators.minhash import jaccard, near_duplicate_pairs, shingle_hashes


def test_k_nearest_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    for i in range(300):
        g = rnd.choice(["a", "b", "c"])
        lat, lon = -27.6 + rnd.random() * 0.2, -48.5 + rnd.random() * 0.2
        if i % 10 == 0:  # repeated positions and repeated ids
            lat, lon = -27.6, -48.5
        pts.append((g, f"h{i % 250}", float(i % 3), lat, lon))
    pts.append(("lonely", "h999", 1.0, 0.0, 0.0))
    df = spark.createDataFrame(pts, "g string, href string, area double, lat double, lon double").dropDuplicates(["href", "area"])
    rows = df.collect()
    got = {(r.href, r.area, r.rank): (r.comp_href, r.comp_area, round(r.distance_m, 6))
           for r in k_nearest(df, ["g"], "href", ["area"], k=5).collect()}
    exp = {}
    for q in rows:
        cands = sorted((bf.haversine(q.lat, q.lon, c.lat, c.lon), c.href, c.area)
                       for c in rows if c.g == q.g and c.href != q.href)[:5]
        for rank, (d, h, a) in enumerate(cands, 1):
            exp[(q.href, q.area, rank)] = (h, a, round(d, 6))
    assert got == exp


def test_neighbours_across_the_date_line_and_the_poles(spark):
    rnd = random.Random(5)
    pts = [(f"line{i}", 10 + rnd.random(), rnd.choice([-180, 179]) + rnd.random()) for i in range(60)]
    pts += [(f"pole{i}", side * (89 + rnd.random()), rnd.uniform(-180, 180)) for i, side in enumerate([-1, 1] * 30)]
    pts += [("east", 0.0, 179.99), ("west", 0.0, -179.99), ("near", 0.0, 179.94)]
    df = spark.createDataFrame([("a", h, 1.0, lat, lon) for h, lat, lon in pts], "g string, href string, area double, lat double, lon double")
    got = {(r.href, r["rank"]): r.comp_href for r in k_nearest(df, ["g"], "href", ["area"], k=3).collect()}
    want = {(h, rank): other for h, lat, lon in pts for rank, (_, other) in enumerate(
        sorted((bf.haversine(lat, lon, la, lo), o) for o, la, lo in pts if o != h)[:3], 1)}
    assert got == want
    assert got["east", 1] == "west"


def test_stray_positions_leave_city_cells_small(spark):
    rnd = random.Random(3)
    city = [("a", -27.6 + rnd.random() * 0.1, -48.5 + rnd.random() * 0.1) for _ in range(2000)]
    points = on_sphere(spark.createDataFrame([*city, ("a", 0.0, 0.0), ("a", 80.0, 170.0)], "g string, lat double, lon double"))
    sides = {(r.cx, r.cy, r.cz): 2.0 ** r.level for r in start_levels(points, ["g"], 5).collect()}
    places = [(r.x, r.y, r.z) for r in points.where("lat between -28 and -27").collect()]
    pairs = 0
    for place in places:
        side = sides[tuple(math.floor(c * 2.0 ** -FINEST) for c in place)]
        pairs += sum(max(abs(a - b) for a, b in zip(place, other)) < 1.5 * side for other in places)
    assert pairs < 300 * len(city)  # a grid sized by the group's extent would compare all 2,000 with each other


def test_k_nearest_of_no_points_is_empty(spark):
    none = spark.createDataFrame([], "g string, href string, area double, lat double, lon double")
    assert k_nearest(none, ["g"], "href", ["area"]).collect() == []


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    exp = {x: min(y for y in nodes if find(y) == find(x)) for x in nodes}
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == exp


def test_long_descending_path_needs_few_rounds(spark, monkeypatch):
    from praia.operators import components

    rounds, keep = [], components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: rounds.append(1) or keep(df))
    path = spark.range(1, 1000).selectExpr("1000 - id as src", "1001 - id as dst")
    assert {r.component for r in connected_components(path).collect()} == {1}
    assert len(rounds) <= 16


def test_near_duplicates(spark):
    # Made-up descriptions: copies, near copies and unrelated text.
    base = " ".join(f"palavra{i}" for i in range(60))
    texts = {
        1: base, 2: base, 3: base.replace("palavra30", "outra"), 4: base + " extra final",
        5: " ".join(f"termo{i}" for i in range(60)), 6: "curto demais", 7: "Sala   com VISTA, sala com vista",
    }
    df = spark.createDataFrame(list(texts.items()), "id long, t string").select(
        "id", shingle_hashes(F.col("t")).alias("s")).where(F.size("s") > 0)
    got = {(r.a, r.b): r.jaccard for r in near_duplicate_pairs(df, "id", "s", 0.8, 16, 8).collect()}

    def shingles(t):
        w = [x.lower() for x in __import__("re").findall(r"[^\W_]+", t)]
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    exp = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        sa, sb = shingles(texts[a]), shingles(texts[b])
        if sa and sb and len(sa & sb) / len(sa | sb) >= 0.8:
            exp[(a, b)] = len(sa & sb) / len(sa | sb)
    assert set(got) == set(exp)
    for p, j in exp.items():
        assert got[p] == pytest.approx(j)


def test_jaccard(spark):
    r = spark.createDataFrame([([1, 2, 3], [2, 3, 4])], "a array<long>, b array<long>").select(
        jaccard(F.col("a"), F.col("b")).alias("j")).first()
    assert r.j == pytest.approx(0.5)


def test_near_duplicates_send_no_table_to_every_task(spark, capsys):
    sets = spark.range(40).select("id", F.transform(F.sequence(F.lit(0), F.lit(400)), lambda i: F.xxhash64(i, F.col("id") % 30)).alias("s"))
    pairs = near_duplicate_pairs(sets, "id", "s", 0.8, 16, 8)
    assert {(r.a, r.b) for r in pairs.collect()} == {(i, i + 30) for i in range(10)}
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
