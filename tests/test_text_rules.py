"""Line cleaning, record validity, numeric rules and text keys."""

import pytest
from pyspark.sql import functions as F

from praia.functions import jsonvalue as jv
from praia.functions.text import clean_line, is_json_object, text_key


@pytest.mark.parametrize(
    "line, record",
    [
        ('{"a":1},', True),
        ('﻿{"a":1},', True),
        ('   {"a": 1}  ', True),
        ('{"a":1}', True),
        ('{"p":{"lat":NaN,"lon":-48.1}}', True),
        ('{"a":{"b":1},"a":3}', True),
        ('{"a":"cut', False),
        ('{"a":1} x', False),
        ('{"a":1},{"b":2}', False),
        ('[1,2]', False),
        ('"text"', False),
        ("123", False),
        ('{"a":1},,', False),
    ],
)
def test_record_validity(spark, line, record):
    row = spark.createDataFrame([(line,)], "line string").select(
        is_json_object(clean_line(F.col("line"))).alias("ok")
    ).first()
    assert row.ok is record


def test_blank_after_cleaning(spark):
    rows = spark.createDataFrame([("  ,",), ("﻿",), ("",)], "line string").select(
        clean_line(F.col("line")).alias("t")
    ).collect()
    assert [r.t for r in rows] == ["", "", ""]


def test_numbers_from_strings_and_json(spark):
    doc = '{"a":"450000","b":450000,"c":"","d":"R$ 450.000","e":" 70.5 ","f":"a consultar","g":null,"h":4.5E5,"i":"2.0","j":2.5,"k":NaN}'
    df = spark.createDataFrame([(doc,)], "t string").select(jv.parse_json(F.col("t")).alias("d"))
    money = lambda k: jv.number(jv.at(F.col("d"), f"$.{k}"), jv.MONEY)
    r = df.select(
        *[money(k).alias(k) for k in "abcdefgh"],
        jv.number(jv.at(F.col("d"), "$.e"), "double").alias("e_d"),
        jv.whole_number(jv.at(F.col("d"), "$.i")).alias("i"),
        jv.whole_number(jv.at(F.col("d"), "$.j")).alias("j"),
        jv.json_number(jv.at(F.col("d"), "$.k")).alias("k"),
        jv.json_number(jv.at(F.col("d"), "$.a")).alias("a_json"),
    ).first()
    assert float(r.a) == 450000 and float(r.b) == 450000 and float(r.h) == 450000
    assert r.c is None and r.d is None and r.f is None and r.g is None
    assert r.e_d == 70.5 and r.i == 2 and r.j is None
    assert r.k != r.k  # NaN kept for coordinates
    assert r.a_json is None  # a quoted number is not a JSON number


def test_text_key(spark):
    # Decomposed "São" (a + combining tilde), padding, case and inner runs.
    values = ["São  João ", "SÃO JOÃO", "  ", None, "07"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(text_key(F.col("v")).alias("k")).collect()
    assert [r.k for r in rows] == ["são joão", "são joão", None, None, "07"]
