"""Star-schema building blocks: dense surrogate ids, dimension lookups and
rollups.

``dense_ids`` numbers distinct values 0..n-1 in sort order without a global
window: the values are range-partitioned, sorted and numbered within each partition, and
each partition's offset comes from a small table of per-partition counts
(one row per partition), which is summed and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def dense_ids(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
              base: int | Column = 0, id_col: str = "id", repeated: bool = False) -> DataFrame:
    """Add ``id_col`` = base + 0-based rank of the (distinct) row by
    ``order_cols`` (ascending, nulls first) within ``group_cols``.

    ``repeated`` rows are allowed if so stated; one of each is kept."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    order = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    # Both uses below must see the same partitions, so the numbered rows are stored.
    ranged = df.repartitionByRange(*order)
    ranged = cut_lineage((ranged.distinct() if repeated else ranged).sortWithinPartitions(*order)
                         .withColumn("__pid", F.spark_partition_id()).withColumn("__at", F.monotonically_increasing_id()))
    counts = ranged.groupBy(*group_cols, "__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "__pid",
                            (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (ranged.join(F.broadcast(offsets), [*group_cols, "__pid"])
            .withColumn(id_col, (base_col + F.col("__off") + F.col("__at")).cast("int"))
            .drop("__pid", "__at", "__off"))


def extend_ids(old: DataFrame, members: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
               base: int | Column = 0, id_col: str = "id") -> DataFrame:
    """Members of ``old`` as they are, and those of ``members`` that are new: their ids
    follow the greatest one of their group without gaps, in sort order.  A group without
    old members starts at ``base``."""
    key = [*group_cols, *order_cols]
    known = old.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(key)])
    new = members.join(known, [F.col(c).eqNullSafe(F.col(f"__k{i}")) for i, c in enumerate(key)], "left_anti")
    last = old.groupBy(*[F.col(c).alias(f"__g{i}") for i, c in enumerate(group_cols)]).agg(F.max(id_col).alias("__last"))
    same_group = [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(group_cols)] or F.lit(True)
    start = F.coalesce(F.col("__last") + 1, base if isinstance(base, Column) else F.lit(base))
    numbered = dense_ids(new.join(last, same_group, "left").withColumn("__start", start),
                         order_cols, group_cols, F.col("__start"), id_col)
    return old.unionByName(numbered.select(*members.columns, id_col))


def lookup_id(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], dim_id: str, out: str,
              null_safe: bool = False) -> DataFrame:
    """Attach ``dim[dim_id]`` as ``out`` by matching fact columns to dimension columns."""
    renamed = dim.select(*[F.col(d).alias(f"__d{i}") for i, (_, d) in enumerate(on)], F.col(dim_id).alias(out))
    cond = [(F.col(f).eqNullSafe(F.col(f"__d{i}")) if null_safe else F.col(f) == F.col(f"__d{i}"))
            for i, (f, _) in enumerate(on)]
    return fact.join(renamed, cond, "left").drop(*[f"__d{i}" for i in range(len(on))])
