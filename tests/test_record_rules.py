"""What counts as one JSON record, and numbers that JSON lacks; all lines are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from landed import lines_df
from praia.functions.text import is_json_object, mark_number_tokens, restore_number_tokens
from praia.sources import raw_lines


@pytest.mark.parametrize("line, record", [
    ('{"a":1}', True), ('{"a":"it\'s, NaN"}', True), ('{"a":NaN,"b":-Infinity}', True), ('{"a":"x\\\\"}', True), ("{}", True),
    ('{"a":1}]x', False), ('{"a":1}]', False), ("{'a':1}", False), ('{"a":1},{"b":2}', False), ('{"a":1', False), ("[1]", False),
])
def test_exactly_one_object(spark, line, record):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(is_json_object(F.col("line"))).first()[0] is record


def test_number_tokens_survive_parsing(spark):
    line = '{"a":NaN,"b":[-Infinity,1],"c":"NaN \\"NaN\\" x","d":null}'
    df = spark.createDataFrame([(line,)], "line string")
    out = df.select(restore_number_tokens(F.to_json(F.parse_json(mark_number_tokens(F.col("line"))))))
    assert out.first()[0] == line


def test_the_last_value_of_a_repeated_key_counts(spark):
    lines = lines_df(spark, [("k", "2026-01-01", '{"a":1,"b":{"c":1,"c":[2]},"a":"x"},')])
    assert json.loads(raw_lines.records(lines).select(F.to_json("doc")).first()[0]) == {"a": "x", "b": {"c": [2]}}
