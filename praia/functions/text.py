"""Text rules shared by the raw-layer jobs and the analytics.

All but :func:`text_key` are built-in Spark expressions and stay inside
whole-stage code generation.  ``text_key`` needs Unicode NFC normalisation,
which Spark lacks, so it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode-aware white space, as in Python's str.strip().

# A string that, trimmed, is a plain decimal numeral counts as a number.
PLAIN_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


# A double-quoted JSON string.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# The bare tokens the feed writes where JSON has no number, alone and together with JSON's own numbers.
MISSING_NUMBER = r"-?(?:NaN|Infinity)"
NUMBER = r"-?(?:NaN|Infinity|[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"

# Characters Python's str.strip() removes (str.isspace()).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(c: Column) -> Column:
    """Strip Unicode white space from both ends (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_line(line: Column) -> Column:
    """Normalise one raw line before parsing.

    Drops a leading byte-order mark (U+FEFF), surrounding white space and one
    trailing comma, the separator the legacy landing format wrote after
    every record.
    """
    no_bom = F.when(F.startswith(line, F.lit("\ufeff")), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    t = trim_ws(no_bom)
    return F.when(F.endswith(t, F.lit(",")), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)


def _has_number_token(text: Column) -> Column:
    return text.contains("NaN") | text.contains("Infinity")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object and nothing else.

    The text must be the first of two elements of an array whose second is
    appended here: cut records, several values on one line and any trailing
    text (a closing bracket too) fail or give another length.  Quotes must be
    double.  The bare ``NaN`` / ``Infinity`` number tokens the feed emits are
    accepted by substituting a plain number for the check only (inside strings
    the substitution cannot change validity).  Regular expressions run only on
    the few texts that hold such a token or an apostrophe.
    """
    lenient = F.when(_has_number_token(text), F.regexp_replace(text, "NaN|Infinity", "0")).otherwise(text)
    wrapped = F.concat(F.lit("["), lenient, F.lit(",0]"))
    single_quotes = F.when(text.contains("'"), F.regexp_replace(text, JSON_STRING, "").contains("'")).otherwise(False)
    return F.coalesce(F.startswith(text, F.lit("{")) & (F.json_array_length(wrapped) == 2) & ~single_quotes, F.lit(False))


def mark_number_tokens(text: Column, tokens: str = MISSING_NUMBER) -> Column:
    """Turn bare ``NaN`` and ``Infinity`` of JSON text into marked strings, which survive parsing and writing.

    With ``NUMBER`` as ``tokens`` every number is marked, so that all keep their spelling.
    """
    # Strings are matched first, so that their content is never touched.
    found = F.regexp_replace(text, f"({JSON_STRING})|({tokens})", "$1\u0001$2\u0001")
    marked = F.regexp_replace(F.replace(found, F.lit("\u0001\u0001"), F.lit("")), "\u0001([^\u0001]+)\u0001", r'"\\u0001$1"')
    return F.when(_has_number_token(text), marked).otherwise(text) if tokens == MISSING_NUMBER else marked


def restore_number_tokens(text: Column, tokens: str = MISSING_NUMBER) -> Column:
    """Undo :func:`mark_number_tokens` on written JSON."""
    return F.when(text.contains("\\u0001"), F.regexp_replace(text, r'"\\u0001(' + tokens + ')"', "$1")).otherwise(text)


def numeral_text(c: Column) -> Column:
    """The trimmed text when it is a plain decimal numeral, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_NUMERAL), t)


def contains_any(c: Column, phrases: Iterable[str]) -> Column:
    """Case-sensitive, unanchored test for any of ``phrases``; null gives false."""
    phrases = list(phrases)
    if not phrases:
        return F.lit(False)
    cond = None
    for p in phrases:
        term = F.coalesce(c.contains(p), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


def _nfc_key(s: str | None) -> str | None:
    if s is None:
        return None
    k = " ".join(unicodedata.normalize("NFC", s).split()).lower()
    return k or None


@F.pandas_udf(StringType())
def _text_key_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfc_key, na_action="ignore")


def text_key(c: Column) -> Column:
    """Grouping key for free text such as city or neighborhood names.

    NFC-normalised, trimmed, inner white-space runs collapsed to one space
    and lower-cased; an empty result becomes null.  Apply it after the rows
    are reduced (per unit or per distinct value) to keep Python work small.
    """
    return _text_key_udf(c)


@F.pandas_udf(StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def nfc(c: Column) -> Column:
    """Unicode NFC normalisation (composed characters)."""
    return _nfc_udf(c)
