"""Cascading deletes along foreign keys.

Rows are removed by predicate or by key, their descendants follow by
``left_anti`` joins on the key, and parents left without children can be
pruned with a ``left_semi`` join.  Keys are reduced to distinct values before
every join.  The splits store the keys to remove first: Spark then knows their size when
it plans, and sends a small set of keys to the rows instead of shuffling whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def keys_of(df: DataFrame, column: str, alias: str = "__key") -> DataFrame:
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def drop_keys(df: DataFrame, column: str, removed: DataFrame, removed_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among the removed keys (nulls stay)."""
    keys = keys_of(removed, removed_column)
    return df.join(keys, F.col(column) == F.col("__key"), "left_anti")


def keep_keys(df: DataFrame, column: str, kept: DataFrame, kept_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the kept keys."""
    keys = keys_of(kept, kept_column)
    return df.join(keys, F.col(column) == F.col("__key"), "left_semi")


def split_by_keys(df: DataFrame, column: str, removed: DataFrame, removed_column: str
                  ) -> tuple[DataFrame, DataFrame]:
    """(kept, removed) rows of ``df`` by membership of ``column`` in the removed keys."""
    keys = cut_lineage(keys_of(removed, removed_column))
    return drop_keys(df, column, keys, "__key"), keep_keys(df, column, keys, "__key")


def split_childless(parents: DataFrame, parent_key: str, children: DataFrame, child_key: str
                    ) -> tuple[DataFrame, DataFrame]:
    """(parents with a child, parents without one).  A null key has no child."""
    childless = cut_lineage(parents.select(F.col(parent_key).alias("__parent")).join(
        keys_of(children, child_key), F.col("__parent") == F.col("__key"), "left_anti").distinct())
    cond = F.col(parent_key).eqNullSafe(F.col("__parent"))
    return parents.join(childless, cond, "left_anti"), parents.join(childless, cond, "left_semi")


def prune_childless(parents: DataFrame, parent_key: str, children: DataFrame, child_key: str) -> DataFrame:
    """Parents that still have at least one child."""
    return keep_keys(parents, parent_key, children, child_key)


def report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_after, rows_removed) per table."""
    parts = []
    for name, df in before.items():
        b = df.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(b.crossJoin(a).select(F.lit(name).alias("table_name"), "rows_before", "rows_after",
                                           (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")))
    return reduce(lambda x, y: x.unionByName(y), parts)
