"""One delete over a graph of foreign keys, whatever table the first rows lie in.

Tables are visited parents first, so that a removed row takes along all rows that name it,
and theirs.  Then the tables to prune are visited children first: a row that no remaining
row names goes too.  Such a row has no descendants left, so one visit in each direction
reaches the end, and each table is read and written once for each.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cascade import keys_of
from ledgerlens.sources.marketplace import write_table

#: Why a row was removed, the first that applies.
SEED, DESCENDANT, CHILDLESS = CAUSES = ("seed", "descendant", "childless")
#: (child table, child column, parent table, parent column)
Reference = tuple[str, str, str, str]


def _marked(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag``, whether ``column`` is among the distinct ``keys``."""
    found = keys.select(F.col(keys.columns[0]).alias("__found"))
    return (df.join(found, F.col(column) == F.col("__found"), "left")
            .withColumn(flag, F.col("__found").isNotNull()).drop("__found"))


def purge(tables: dict[str, DataFrame], references: Sequence[Reference], seeds: dict[str, Column],
          prune: Collection[str], folder: str) -> dict[str, DataFrame]:
    """All rows of ``tables`` with ``__cause``, which is null for those that stay.

    ``seeds`` holds a condition for each table that rows are chosen in.  All rows that
    share the key of a removed row in a column that others refer to go together.  A null
    reference names nothing.  ``prune`` tables lose the rows that no remaining row names,
    even if none ever did.  References must not form a circle.  Marked tables are written
    under ``folder``.
    """
    order = TopologicalSorter({t: {parent for child, _, parent, _ in references if child == t} for t in tables})
    order = [t for t in order.static_order() if t in tables]
    unknown = {*seeds, *prune} - set(tables)
    leaves = [t for t in prune if all(parent != t for _, _, parent, _ in references)]
    if unknown or leaves:
        raise ValueError(f"no such tables: {sorted(unknown)}; nothing refers to: {leaves}")
    spark, marked = next(iter(tables.values())).sparkSession, {}

    def written(df: DataFrame, name: str, visit: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{folder}/{visit}/{name}"))

    for name in order:
        df = tables[name].withColumn("__seed", F.coalesce(seeds.get(name, F.lit(False)), F.lit(False)))
        if name in seeds:
            for column in {pcol for _, _, parent, pcol in references if parent == name}:
                df = _marked(df, column, keys_of(df.where("__seed"), column), "__same") \
                    .withColumn("__seed", F.col("__seed") | F.col("__same")).drop("__same")
        named = [(ccol, parent, pcol) for child, ccol, parent, pcol in references if child == name]
        for i, (ccol, parent, pcol) in enumerate(named):
            df = _marked(df, ccol, keys_of(marked[parent].where("__cause IS NOT NULL"), pcol), f"__gone{i}")
        gone = reduce(Column.__or__, [F.col(f"__gone{i}") for i in range(len(named))], F.lit(False))
        cause = F.when(F.col("__seed"), SEED).when(gone, DESCENDANT)
        marked[name] = written(df.select(*tables[name].columns, cause.alias("__cause")), name, "marked")

    for name in reversed(order):
        if name not in prune:
            continue
        df, kept = marked[name], F.lit(False)
        for i, (child, ccol, parent, pcol) in enumerate(references):
            if parent == name:
                df = _marked(df, pcol, keys_of(marked[child].where("__cause IS NULL"), ccol), f"__named{i}")
                kept = kept | F.col(f"__named{i}")
        cause = F.coalesce("__cause", F.when(~kept, CHILDLESS))
        marked[name] = written(df.select(*tables[name].columns, cause.alias("__cause")), name, "pruned")
    return marked


def removed_keys(marked: dict[str, DataFrame], keys: dict[str, Sequence[str]]) -> DataFrame:
    """``table_name``, ``row_key``, ``cause`` and ``rows`` of each key that lost rows."""
    first = F.array_position(F.array(*[F.lit(c) for c in CAUSES]), F.col("__cause")).cast("int")
    parts = [df.where("__cause IS NOT NULL")
             .groupBy(F.concat_ws("|", *[F.col(k).cast("string") for k in keys[name]]).alias("row_key"))
             .agg(F.min(first).alias("__first"), F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "row_key",
                     F.element_at(F.array(*[F.lit(c) for c in CAUSES]), F.col("__first")).alias("cause"), "rows")
             for name, df in marked.items()]
    return reduce(DataFrame.unionByName, parts)
