"""Parsing of text timestamps without a time zone.

A text is stripped of surrounding white space and parsed first as
``yyyy-MM-dd HH:mm:ss``, then as ``MM/dd/yyyy HH:mm``.  Text of neither shape, or
naming an impossible date (month 13, 30 February, year 0000, second 60), gives
null.  After a shape check the second form is rearranged into the first with
one regular-expression replacement, and the text is cast to
``timestamp_ntz`` with ``try_cast``; the result never depends on the session
time zone (``try_to_timestamp`` would shift wall-clock times that fall into a
daylight-saving gap) and the expression stays small enough for whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_of, sql_strip, strip_ws

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
US_SHAPE = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
US_TO_ISO = "$3-$1-$2 $4:$5:00"
OUTPUT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp_text(c: Column | str) -> Column:
    """Zone-free timestamp parsed from text, or null."""
    t = strip_ws(col_of(c))
    iso = F.when(t.rlike(ISO_SHAPE), t).when(t.rlike(US_SHAPE), F.regexp_replace(t, US_SHAPE, US_TO_ISO))
    return F.when(~iso.startswith("0000"), iso.try_cast("timestamp_ntz"))


def is_unparseable_text(c: Column | str) -> Column:
    """True for a non-null, non-empty text that does not parse."""
    c = col_of(c)
    return c.isNotNull() & (c != "") & parse_timestamp_text(c).isNull()


def render_timestamp(c: Column | str) -> Column:
    return F.date_format(col_of(c), OUTPUT_FORMAT)


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_of(c))


def from_epoch_seconds(c: Column | str) -> Column:
    return F.timestamp_add("SECOND", col_of(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def sql_parse_ts(expr: str) -> str:
    """DuckDB spelling of ``parse_timestamp_text`` for expected-result SQL."""
    t = sql_strip(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"AND substr({t}, 1, 4) <> '0000' THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') "
            f"AND substr({t}, 7, 4) <> '0000' THEN try_strptime({t}, '%m/%d/%Y %H:%M') END)")
