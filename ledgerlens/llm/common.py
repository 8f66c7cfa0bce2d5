"""Helpers shared by the text operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

#: A word: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later stages, and retries after a lost executor, start from those files.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    longest = max(map(len, taken), default=0)
    return [name if (name := f"_{n}") not in taken else name.ljust(longest + 1, "_") for n in names]


#: Rows, or entries of arrays, that may be sent to every task.
MOST_SENT = 500_000


def sent_if_small(table: DataFrame, entries: Column | None = None, most: int = MOST_SENT) -> DataFrame:
    """``table``, to be sent to every task if it has up to ``most`` rows, or ``entries`` in sum.

    Beyond, joins shuffle both sides.  ``table`` is counted, so it should be stored."""
    size = table.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    return F.broadcast(table) if size <= most else table


def unit_draw(*parts: Column) -> Column:
    """A uniform number in (0, 1) that only depends on the values of ``parts``."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def with_positions(df: DataFrame, groups: list[str], order: list[str], name: str,
                   rows: int) -> DataFrame:
    """Number the rows of each group without gaps from 0, as column ``name``.

    Every group is dealt over about sqrt(``rows``) hashed buckets, numbered within
    each and shifted by the sizes of the buckets before, so a group that holds a
    third of all rows is still numbered by many tasks.  ``order`` should name all
    columns whose values tell rows apart: rows equal in all of them are
    interchangeable, which keeps a repeated task consistent.
    """
    buckets = max(1, math.isqrt(max(rows, 1)))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = (dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.sum("_n").over(
                  Window.partitionBy(*groups).orderBy("_bucket")) - F.col("_n"))
              .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)],
                      F.col("_bucket").alias("_b"), "_before"))
    own = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)) - 1
    same = F.col("_bucket") == F.col("_b")
    for i, c in enumerate(groups):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (dealt.withColumn("_own", own).join(before, same, "inner")
            .select(*df.columns, (F.col("_own") + F.col("_before")).cast("long").alias(name)))
