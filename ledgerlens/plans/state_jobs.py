"""Keyed merges of order export batches into a current-state table.

The target is a Parquet table partitioned by ``version``; merging a batch reads
the newest version, keeps per order the greatest row by (ingested_at, status,
other columns) and appends the result as the next version (older versions
stay readable).  Because that reduction is a maximum, a batch applied twice,
or batches applied in any order, give the same final table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import parse_timestamp_text
from ledgerlens.operators.state import latest_per_key
from ledgerlens.plans.typed import CURRENT_ORDERS_SQL, ORDER_COLUMNS
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import ORDER_DATE_COLUMNS, SCHEMAS, read_export

ORDER_KEY = ["order_id"]
ORDER_RANK = ["ingested_at", "order_status"]
VERSIONED_SCHEMA = T.StructType(list(SCHEMAS["shop_orders"].fields) + [T.StructField("version", T.LongType())])


def _versions(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(VERSIONED_SCHEMA).parquet(target)
    except AnalysisException:
        return None


def newest_version(spark: SparkSession, target: str) -> int | None:
    table = _versions(spark, target)
    return None if table is None else table.agg(F.max("version")).first()[0]


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of the target (raw text columns)."""
    newest = newest_version(spark, target)
    if newest is None:
        return spark.createDataFrame([], SCHEMAS["shop_orders"]).select(*ORDER_COLUMNS)
    return _versions(spark, target).where(F.col("version") == newest).select(*ORDER_COLUMNS)


def merge_batch(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Merge one batch of raw order rows into the target; returns the new version."""
    newest = newest_version(spark, target)
    merged = latest_per_key(read_target(spark, target).unionByName(batch.select(*ORDER_COLUMNS)),
                            ORDER_KEY, ORDER_RANK)
    nxt = 0 if newest is None else newest + 1
    merged.withColumn("version", F.lit(nxt).cast("long")).write.mode("append").partitionBy("version").parquet(target)
    return nxt


def typed_state(df: DataFrame) -> DataFrame:
    return df.select("order_id", "customer_id", "order_status",
                     *[parse_timestamp_text(c).alias(c) for c in ORDER_DATE_COLUMNS], "ingested_at")


def upsert_order_state(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       batches: int = 4) -> DataFrame:
    """Split the export at ``ingested_at`` quantiles into batches, merge them in
    reverse arrival order, merge the last one again, and return the typed
    current-state table."""
    raw = read_export(spark, base_dir, "shop_orders").select(*ORDER_COLUMNS)
    target = out_dir or run_folder(spark, "order_state")
    cuts = raw.agg(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")),
                                       [i / batches for i in range(1, batches)]).alias("q")).first()["q"] or []
    bounds = [None, *sorted(set(cuts)), None]
    micros = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        parts.append(raw.where(cond))
    for part in reversed(parts):
        merge_batch(spark, target, part)
    merge_batch(spark, target, parts[0])
    return typed_state(read_target(spark, target))


# Expected-result SQL (DuckDB): the merged target equals the current order state.
UPSERT_ORDER_STATE_SQL = CURRENT_ORDERS_SQL
