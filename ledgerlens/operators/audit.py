"""Audit trail of cleaning steps.

An audit log is a DataFrame (step, column_name, row_key, before, after,
reason, logged_at): one entry per changed cell, or per removed row (after is
null).  Entries are produced with column expressions (a null-safe comparison
of before and after) and stacked with ``unionByName``; the log time is a run
parameter so that a re-run of the same job writes the same log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = ("step string, column_name string, row_key string, before string, after string, "
                "reason string, logged_at timestamp_ntz")
AUDIT_COLUMNS = ("step", "column_name", "row_key", "before", "after", "reason", "logged_at")


def run_time(value: dt.datetime | None = None) -> dt.datetime:
    """The log time of a run: the given value, else now (UTC, whole seconds)."""
    if value is not None:
        return value
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _logged(at: dt.datetime) -> Column:
    """The run time as a zone-free literal (built from text, so the session
    time zone cannot shift it)."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def changed_cells(df: DataFrame, step: str, column: str, key: Column | str, before: Column | str,
                  after: Column | str, reason: str, at: dt.datetime) -> DataFrame:
    """One entry per row whose value changed (null-safe)."""
    b = F.col(before) if isinstance(before, str) else before
    a = F.col(after) if isinstance(after, str) else after
    k = F.col(key) if isinstance(key, str) else key
    return df.where(~b.eqNullSafe(a)).select(
        F.lit(step).alias("step"), F.lit(column).alias("column_name"), k.cast("string").alias("row_key"),
        b.cast("string").alias("before"), a.cast("string").alias("after"), F.lit(reason).alias("reason"),
        _logged(at).alias("logged_at"))


def removed_rows(df: DataFrame, step: str, key: Column | str, reason: str, at: dt.datetime,
                 before: Column | None = None) -> DataFrame:
    """One entry per removed row; ``before`` may tell what it held."""
    held = F.lit(None) if before is None else before
    k = F.col(key) if isinstance(key, str) else key
    return df.select(F.lit(step).alias("step"), F.lit(None).cast("string").alias("column_name"),
                     k.cast("string").alias("row_key"), held.cast("string").alias("before"),
                     F.lit(None).cast("string").alias("after"), F.lit(reason).alias("reason"),
                     _logged(at).alias("logged_at"))


def removed_copies(kept: DataFrame, step: str, key: Column | str, reason: str, at: dt.datetime,
                   copies: str = "removed") -> DataFrame:
    """As many entries for each kept row as its column ``copies`` counts removed rows."""
    k = F.col(key) if isinstance(key, str) else key
    each = kept.where(F.col(copies) > 0).select(
        k.alias("__key"), F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
    return removed_rows(each, step, "__key", reason, at)


def removed_values(rows: DataFrame, kept: DataFrame, keys: Sequence[str], step: str, key: Column | str,
                   reason: str, at: dt.datetime, copies: str = "removed") -> DataFrame:
    """One entry for each of ``rows`` that ``kept``, with one row per ``keys``, leaves out.

    ``before`` has all values of the removed row as JSON, nulls included.  Only rows whose key
    repeats are compared, and equal ones are counted before they are shuffled."""
    again = kept.where(F.col(copies) > 0).select(F.struct(*rows.columns).alias("__kept"))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("__kept")[k]) for k in keys])
    images = rows.join(again, same_key).groupBy(
        *rows.columns, F.struct(*rows.columns).eqNullSafe(F.col("__kept")).alias("__stays")).count()
    each = images.withColumn("__left", F.col("count") - F.col("__stays").cast("long")).where("__left > 0") \
        .withColumn("__time", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__left"))))
    values = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return removed_rows(each, step, key, reason, at, values)


def stack(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)


def summary(log: DataFrame) -> DataFrame:
    """Per step: entries and distinct columns (sorted, joined), largest first."""
    return log.groupBy("step").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_join(F.sort_array(F.collect_set("column_name")), ", ").alias("columns"),
    ).orderBy(F.col("entries").desc(), "step")
