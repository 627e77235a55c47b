"""Typed reads out of parsed JSON records.

Raw records are parsed once into Spark's VARIANT type, which keeps each
value's JSON type: a number stays a number, a quoted number stays a string,
``NaN`` stays a double and a JSON ``null`` is distinguishable from a missing
key.  The feed's dirt (money as ``"450000"``, ``""`` or ``"R$ 450.000"``,
coordinates as strings, ...) is resolved here by explicit rules rather than
by whatever schema inference would pick for one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from praia.functions.text import numeral_text

MONEY = "decimal(14,2)"

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_json(text: Column) -> Column:
    """Parse JSON text into a VARIANT (accepts ``NaN`` number tokens)."""
    return F.from_json(text, "variant")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let :func:`parse_json` read objects that repeat a key (the last value counts) in this session.

    By default Spark turns the whole text into null.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def at(doc: Column, path: str) -> Column:
    """The value at a JSON path such as ``$.listing.address``; null if absent."""
    return F.try_variant_get(doc, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name of a scalar value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, ..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True when the value is present and JSON ``null``."""
    return F.is_variant_null(v)


def is_json_number(v: Column) -> Column:
    k = kind(v)
    return k.isin(*_NUMERIC_KINDS) | k.startswith("DECIMAL")


def is_json_string(v: Column) -> Column:
    return kind(v) == "STRING"


def text(doc: Column, path: str) -> Column:
    """Scalar at ``path`` as text (numbers in their JSON spelling); null if absent or null."""
    return F.try_variant_get(doc, path, "string")


def json_number(v: Column, to: str = "double") -> Column:
    """The value when it is a JSON number (``NaN`` kept), else null."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", to))


def number(v: Column, to: str = "double") -> Column:
    """A JSON number, or a string that trimmed is a plain decimal numeral.

    Anything else (``""``, ``"R$ 450.000"``, ``"a consultar"``, objects,
    booleans) gives null, as do values that do not fit ``to``.
    """
    from_string = numeral_text(F.try_variant_get(v, "$", "string")).try_cast(to)
    return F.when(is_json_number(v), F.try_variant_get(v, "$", to)).when(
        is_json_string(v), from_string
    )


def whole_number(v: Column) -> Column:
    """A numeric value with no fractional part, as int; else null."""
    d = number(v, "decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def is_numeric(v: Column) -> Column:
    """True when ``number`` would give a value (infinite and NaN included)."""
    s = F.try_variant_get(v, "$", "string")
    return F.coalesce(is_json_number(v) | (is_json_string(v) & numeral_text(s).isNotNull()), F.lit(False))
