"""Reusable rule builders.  Each returns a boolean Column (true = the rule is
broken) or a DataFrame with a flag; nulls never break a value rule unless the
rule says so."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_unparseable_text
from ledgerlens.functions.text import STATE_CODES, col_of, is_place_name, strip_ws


def breaks_pattern(c: Column | str) -> Column:
    """Non-null text that is not a plain place name."""
    c = col_of(c)
    return c.isNotNull() & ~is_place_name(c)


def breaks_allowed_values(c: Column | str, allowed: Sequence[str] = STATE_CODES,
                          ignore_case: bool = False) -> Column:
    """Non-null value outside ``allowed`` (compared upper-cased when ``ignore_case``)."""
    c = col_of(c)
    probe = F.upper(c) if ignore_case else c
    return c.isNotNull() & ~probe.isin(list(allowed))


def breaks_lower_bound(c: Column | str, bound: float, strict: bool) -> Column:
    """Value not above (strict) or below ``bound``; null and NaN break nothing."""
    c = F.nanvl(col_of(c), F.lit(None).cast("double"))
    return F.coalesce(c <= bound if strict else c < bound, F.lit(False))


def breaks_timestamp_text(c: Column | str) -> Column:
    return is_unparseable_text(c)


def differs_from(c: Column | str, canonical: Column) -> Column:
    """Non-null value different from its canonical form (null passes)."""
    c = col_of(c)
    return c.isNotNull() & (c != canonical)


def not_upper(c: Column | str) -> Column:
    return differs_from(c, F.upper(col_of(c)))


def not_lower(c: Column | str) -> Column:
    return differs_from(c, F.lower(col_of(c)))


def not_trimmed(c: Column | str) -> Column:
    return differs_from(c, strip_ws(c))


def chronology_breaks(earlier: Column | str, later: Column | str, strict: bool = True) -> Column:
    """Both sides present and ``earlier < later`` (or ``<=``) does not hold."""
    a, b = col_of(earlier), col_of(later)
    ok = a < b if strict else a <= b
    return a.isNotNull() & b.isNotNull() & ~ok


# The seven order-date orderings: (name, earlier, later, strict by default).
ORDER_CHRONOLOGY = (
    ("approved_after_purchase", "order_purchase_timestamp", "order_approved_at", False),
    ("carrier_after_purchase", "order_purchase_timestamp", "order_delivered_carrier_date", True),
    ("delivered_after_purchase", "order_purchase_timestamp", "order_delivered_customer_date", True),
    ("estimated_after_purchase", "order_purchase_timestamp", "order_estimated_delivery_date", True),
    ("carrier_after_approved", "order_approved_at", "order_delivered_carrier_date", True),
    ("delivered_after_carrier", "order_delivered_carrier_date", "order_delivered_customer_date", True),
    ("estimated_after_carrier", "order_delivered_carrier_date", "order_estimated_delivery_date", True),
)


def order_chronology_breaks(strict: bool = True, prefix: str = "") -> dict[str, Column]:
    """Rule name -> broken flag over typed order dates (``prefix`` + column name).

    With ``strict`` the rules keep their own strictness (approval may equal
    purchase); without it every comparison is non-strict.
    """
    return {name: chronology_breaks(prefix + a, prefix + b, strict=(s and strict))
            for name, a, b, s in ORDER_CHRONOLOGY}


def any_of(flags: Sequence[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def flag_known_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                   flag: str) -> DataFrame:
    """Add ``flag``: the child value occurs in the parent column (exact match).

    The parent side is reduced to its distinct keys first; the join is left
    to adaptive execution, which broadcasts it only when its measured size is
    small and otherwise sort-merges.
    """
    keys = parent.select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    joined = child.join(keys.withColumn("__known", F.lit(True)), F.col(child_col) == F.col("__pk"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__known"), F.lit(False))).drop("__pk", "__known")
