"""Training-data jobs over a ``documents`` table: scoring, cleaning, deduplication, mixing, packing and search.

Every module holds one operator with a general interface and, at its end, a
query ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
