"""Typed views of the order and line exports, and the current order state.

``type_orders`` and ``type_lines`` keep one row per input row; dates are
parsed by ``ledgerlens.functions.dates`` and floating NaN becomes null.
``current_orders`` reduces the order export (early snapshots, late updates,
exact repeats) to one row per order: the greatest ``ingested_at``, ties broken
by the greatest status (nulls lowest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.dates import is_unparseable_text, parse_timestamp_text, sql_parse_ts
from ledgerlens.operators.state import latest_per_key
from ledgerlens.session import run_folder
from ledgerlens.sources.broken_csv import BROKEN, read_csv_lines
from ledgerlens.sources.marketplace import ORDER_DATE_COLUMNS, SCHEMAS, read_export, write_table

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_DATE_COLUMNS, "ingested_at")


def nan_to_null(c: str):
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def type_orders(raw: DataFrame) -> DataFrame:
    """Typed order rows plus ``parse_failures``: present, non-empty texts that did not parse."""
    failures = sum((is_unparseable_text(c).cast("int") for c in ORDER_DATE_COLUMNS), F.lit(0))
    return raw.select("order_id", "customer_id", "order_status",
                      *[parse_timestamp_text(c).alias(c) for c in ORDER_DATE_COLUMNS],
                      "ingested_at", failures.cast("int").alias("parse_failures"))


def type_lines(raw: DataFrame, *kept: str) -> DataFrame:
    """Typed lines, with the columns ``kept`` as they are."""
    return raw.select("order_id", "order_item_id", "product_id", "seller_id",
                      parse_timestamp_text("shipping_limit_date").alias("shipping_limit_date"),
                      nan_to_null("price"), nan_to_null("freight_value"), "ingested_at", *kept)


def current_orders(raw: DataFrame) -> DataFrame:
    """One current row per order_id, dates typed."""
    latest = latest_per_key(raw.select(*ORDER_COLUMNS), ["order_id"], ["ingested_at", "order_status"])
    return latest.select("order_id", "customer_id", "order_status",
                         *[parse_timestamp_text(c).alias(c) for c in ORDER_DATE_COLUMNS], "ingested_at")


def typed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_lines(read_export(spark, base_dir, "order_lines"))


def latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_orders(read_export(spark, base_dir, "shop_orders"))


def unparseable_dates(raw: DataFrame) -> DataFrame:
    """How many texts of each date column hold something that is no date."""
    counts = raw.agg(*[F.count_if((F.col(c) != "") & parse_timestamp_text(c).isNull()).alias(c)
                       for c in ORDER_DATE_COLUMNS])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("unparseable"))
                                            for c in ORDER_DATE_COLUMNS])))


def load_orders_typed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw order export with its declared schema, type it and write it.

    The counts of unparseable dates go to a table beside it, with the suffix ``_unparseable``."""
    out = out_dir or run_folder(spark, "orders_typed")
    raw = read_export(spark, base_dir, "shop_orders")
    write_table(type_orders(raw), out)
    write_table(unparseable_dates(raw), f"{out}_unparseable")
    return spark.read.parquet(out)


def load_orders_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load order exports from CSV text, some lines of which are broken.

    Writes the good lines typed as ``orders`` and the text of the others as ``quarantine``;
    returns both, the broken ones with their text in ``broken_line``."""
    out = out_dir or run_folder(spark, "orders_csv")
    schema = StructType([f for f in SCHEMAS["shop_orders"] if f.name != "ingested_at"])
    rows = read_csv_lines(spark, path, schema).withColumns({c: parse_timestamp_text(c) for c in ORDER_DATE_COLUMNS})
    write_table(rows.withColumn("broken", F.col(BROKEN).isNotNull()), f"{out}/lines", partition_by=("broken",))
    rows = spark.read.parquet(f"{out}/lines").drop("broken")
    write_table(rows.where(F.col(BROKEN).isNull()).drop(BROKEN), f"{out}/orders")
    write_table(rows.where(F.col(BROKEN).isNotNull()).select(BROKEN), f"{out}/quarantine")
    return rows


def load_order_lines_typed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw line export with its declared schema, type it and write it."""
    out = out_dir or run_folder(spark, "order_lines_typed")
    write_table(typed_lines(spark, base_dir), out)
    return spark.read.parquet(out)


def latest_order_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order from the order export."""
    return latest_orders(spark, base_dir)


# Expected-result SQL (DuckDB) over views named after the exports.
_DATES_TYPED_SQL = ", ".join(f"{sql_parse_ts(c)} AS {c}" for c in ORDER_DATE_COLUMNS)
_FAILURES_SQL = " + ".join(
    f"(CASE WHEN {c} IS NOT NULL AND {c} <> '' AND {sql_parse_ts(c)} IS NULL THEN 1 ELSE 0 END)"
    for c in ORDER_DATE_COLUMNS)

TYPED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, {_DATES_TYPED_SQL}, ingested_at,
       CAST({_FAILURES_SQL} AS INTEGER) AS parse_failures
FROM shop_orders
"""

TYPED_LINES_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {sql_parse_ts('shipping_limit_date')} AS shipping_limit_date,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS freight_value,
       ingested_at
FROM order_lines
"""

_RAW_ORDER_COLS = ", ".join(ORDER_COLUMNS)
CURRENT_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, {_DATES_TYPED_SQL}, ingested_at
FROM (
  SELECT {_RAW_ORDER_COLS}, row_number() OVER (
     PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, order_status DESC NULLS LAST,
     customer_id DESC NULLS LAST, {', '.join(c + ' DESC NULLS LAST' for c in ORDER_DATE_COLUMNS)}) AS rn
  FROM shop_orders) t
WHERE rn = 1
"""
