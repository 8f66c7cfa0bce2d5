"""Current-state reduction and keyed merges.

``latest_per_key`` keeps, per key, the row that is greatest by an ordered list
of columns (nulls lowest), using ``max`` over a struct.  That is an ordinary
aggregate with map-side partial aggregation, so a key holding a large share of
the rows is reduced inside each map task instead of being gathered into one
sort, and exact repeats collapse for free.  Because the maximum is associative,
commutative and idempotent, the same reduction serves batch merges and
restartable streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order_by`` then by every other
    column, nulls lowest.  Output keeps ``df``'s column order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(list(order_by) + rest)])
    names = list(order_by) + rest
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col("__best")[f"o{i}"].alias(c) for i, c in enumerate(names)]).select(
        *df.columns)


def merge_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str]) -> DataFrame:
    """Merge a batch into a current-state table: unknown keys are inserted, known
    keys replaced only by a greater row.  Re-applying a batch changes nothing."""
    return latest_per_key(target.unionByName(batch.select(*target.columns)), keys, order_by)
