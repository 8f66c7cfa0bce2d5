"""Declared schemas and readers for the six marketplace exports.

Raw exports keep their text dates as text; typing happens in
``ledgerlens.plans.typed`` so that quality checks can see the raw values.
Floating ``NaN`` is turned into ``NULL`` only where a job asks for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_DATE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        *[(c, _S) for c in ORDER_DATE_COLUMNS], ("ingested_at", _TS)),
    "order_lines": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _S), ("price", _D), ("freight_value", _D), ("ingested_at", _TS)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S),
        ("product_name_lenght", _I), ("product_description_lenght", _I),
        ("product_photos_qty", _I), ("product_weight_g", _I), ("product_length_cm", _I),
        ("product_height_cm", _I), ("product_width_cm", _I)),
    "shoppers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _I),
        ("customer_city", _S), ("customer_state", _S)),
    "merchants": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _I), ("seller_city", _S),
        ("seller_state", _S)),
    "category_names": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
}

# Primary key of each export as declared by the operational schema.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "shoppers": ("customer_id",),
    "merchants": ("seller_id",),
    "category_names": ("product_category_name",),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)

TABLES = tuple(SCHEMAS)

# Text token that CSV files use for a missing value.
CSV_NULL_TOKEN = "NA"
# CSV settings shared by reader and writer: a header, the null token, full
# timestamp precision, and no trimming of leading or trailing white space
# (padded values are data).
CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL_TOKEN,
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_export(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema (no inference).

    ``fmt`` is ``parquet`` or ``csv``; CSV files carry a header and use ``NA``
    for missing values, as the original exports do.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(export_path(base_dir, name, fmt))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, encoding="UTF-8", multiLine=True,
                              mode="PERMISSIVE").csv(export_path(base_dir, name, fmt))
    raise ValueError(f"unsupported format {fmt!r}")


def read_exports(spark: SparkSession, base_dir: str, names=TABLES,
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: read_export(spark, base_dir, name, fmt) for name in names}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: tuple[str, ...] = ()) -> str:
    """Write a table (Parquet by default, or CSV with a header) and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.option("compression", "zstd").parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path
