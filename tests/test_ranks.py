"""Places within groups match a sort in plain Python, wherever the ranges are cut."""

import random

from pyspark.sql import functions as F

import bruteforce as bf
from praia.operators.ranks import numbered
from praia.plans import market, raw_audit


def test_places_match_a_plain_sort(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["hot", "hot", "hot", "b", None]), rnd.choice([None, *range(9)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {(r.g, r.id): r.place for r in numbered(df, ["g"], [F.desc("v"), F.asc("id")], "place").collect()}
    want = {}
    for g in ("hot", "b", None):
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        want |= {(g, r[2]): i for i, r in enumerate(own, 1)}
    assert got == want
    assert numbered(df.limit(0), ["g"], [F.asc("v")]).count() == 0


def test_advertiser_share(spark, odd_dir):
    listings = {}
    for _, date, _, rec in bf.records(bf.read(odd_dir, "landed_lines")):
        listing, account = bf.listing_id(rec), bf.text(bf.get(rec, "account", "id"))
        if listing is not None and account is not None:
            listings.setdefault(date, {}).setdefault(account, set()).add(listing)
    want = set()
    for date, accounts in listings.items():
        total = len(set().union(*accounts.values()))
        order = sorted(accounts, key=lambda a: (-len(accounts[a]), a.encode()))
        want |= {(str(date), a, len(accounts[a]), round(len(accounts[a]) / total, 12), i) for i, a in enumerate(order, 1)}
    got = [(str(r.extracted_date), r.account_id, r.listings, round(r.share, 12), r["rank"])
           for r in raw_audit.advertiser_share(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_amenity_effect_of_few_units(spark, tmp_path):
    day = "2024-01-01"
    units = [("a", 10.0, 100, ["POOL"]), ("b", 10.0, 200, ["POOL", "POOL", None]), ("c", 10.0, 400, None), ("d", 10.0, 900, ["GYM"]), ("e", 10.0, None, ["SPA"])]
    rows = [(day, h, area, price, codes, "Vila") for h, area, price, codes in units]
    spark.createDataFrame(rows, "extracted_date string, href string, area double, price int, amenities array<string>, city string").withColumns(
        {"extracted_date": F.to_date("extracted_date"), "neighborhood": F.lit(None).cast("string")}).write.parquet(f"{tmp_path}/flat_listing_rows.parquet")
    got = {r.amenity: tuple(r)[3:7] for r in market.amenity_price_effect(spark, str(tmp_path)).collect()}
    assert got == {"POOL": (2, 2, 15.0, 65.0), "GYM": (1, 3, 90.0, 20.0), "SPA": (0, 4, None, 30.0)}
