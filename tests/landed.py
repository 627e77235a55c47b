"""Rows of the raw layer for tests."""

import datetime as dt


def lines_df(spark, rows):
    """landed_lines rows from ``(object_key, date_text, line)`` tuples."""
    data = [(k, dt.date.fromisoformat(d), line) for k, d, line in rows]
    return spark.createDataFrame(data, "object_key string, extracted_date date, line string")
