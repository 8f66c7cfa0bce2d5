"""Text expressions: Unicode-aware stripping, place-name pattern, title case,
label normalisation and Unicode composition.

Everything except ``nfc`` is a built-in JVM expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property: stripping removes these from
# both ends (tabs, no-break space and the other space separators included).
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# A plain place name: Latin letters (the Latin-1 range A-grave to y-diaeresis
# included), any Unicode white space, apostrophe and hyphen, matched in full.
PLACE_NAME_PATTERN = r"(?U)^[A-Za-zÀ-ÿ\s'-]+$"

# The 27 Brazilian state codes.
STATE_CODES = ("AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT",
               "PA", "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO")


def sql_strip(expr: str) -> str:
    """DuckDB spelling of ``strip_ws`` for expected-result SQL."""
    return f"trim({expr}, '{WHITE_SPACE}')"


# DuckDB spelling of the place-name pattern as a quoted SQL literal (RE2 has no
# (?U) flag, so Unicode white space is spelled out).
SQL_PLACE_NAME_PATTERN = "'^[A-Za-zÀ-ÿ\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}''-]+$'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def is_place_name(c: Column | str) -> Column:
    """True when the text is a plain place name; null for null input."""
    return col_of(c).rlike(PLACE_NAME_PATTERN)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    A run starts after any non-letter (space, apostrophe, hyphen, digit,
    combining mark), so ``d'oeste`` gives ``D'Oeste`` and ``andira-pr`` gives
    ``Andira-Pr``; Spark's ``initcap`` only splits at spaces.
    """
    pieces = F.split(col_of(c), r"(?<=\P{L})(?=\p{L})")
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                   F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(col_of(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def normalize_label(c: Column | str) -> Column:
    """Delete ASCII digits, then turn every underscore into one space (no trimming)."""
    return F.translate(col_of(c), "_0123456789", " ")


def clean_label(c: Column | str) -> Column:
    """Normalised, lower-cased and stripped label, as used by the clean lookup."""
    return strip_ws(F.lower(normalize_label(c)))


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Compose Unicode (NFC); Spark has no built-in normaliser."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
