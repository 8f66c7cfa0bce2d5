"""What the quality rules found in all six exports: prioritised findings, the
invalid cells themselves, and one JSON scorecard per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.plans import order_quality as OQ
from ledgerlens.plans import table_quality as TQ
from ledgerlens.sources.marketplace import PRIMARY_KEYS, TABLES, read_export, read_exports

# Repeated keys dominate inconsistent lines, spelling dominates the parent tables.
CONSISTENCY_TASKS = {"shop_orders": OQ.TASKS[Q.CONSISTENCY], "order_lines": "deduplicate"}
PARENT_CONSISTENCY_TASK = "standardize_text"


def checked_tables(spark: SparkSession, base_dir: str) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Each export with what its rules need, and column -> its non-null value is invalid."""
    t = read_exports(spark, base_dir)
    return {
        "shop_orders": (OQ.with_row_rules(t["shop_orders"], t["shoppers"]), OQ.order_invalid_cells()),
        "order_lines": (TQ.flag_line_rules(t["order_lines"], t["shop_orders"], t["products"], t["merchants"]),
                        TQ.line_invalid_cells()),
        "products": (TQ.flag_label_lookup(t["products"], t["category_names"]), {TQ.LABEL: TQ.label_invalid()}),
        "shoppers": (t["shoppers"], OQ.shopper_invalid_cells()),
        "merchants": (t["merchants"], TQ.merchant_invalid_cells()),
        "category_names": (t["category_names"], TQ.lookup_invalid_cells()),
    }


def _task() -> Column:
    tasks = F.create_map(*[F.lit(x) for kv in OQ.TASKS.items() for x in kv])
    consistency = F.create_map(*[F.lit(x) for kv in CONSISTENCY_TASKS.items() for x in kv])
    return F.when(F.col("dimension") == Q.CONSISTENCY,
                  F.coalesce(F.try_element_at(consistency, F.col("table_name")), F.lit(PARENT_CONSISTENCY_TASK))
                  ).otherwise(tasks[F.col("dimension")])


def dq_audit_findings_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prioritised findings of all six exports: one row per table, failing dimension
    and column, with a cleaning task."""
    per_column = Q.stack([Q.column_issues(df, name, TQ.SCORED_COLUMNS[name], cells)
                          for name, (df, cells) in checked_tables(spark, base_dir).items()])
    return Q.rank_findings(per_column, TQ.all_scorecards(spark, base_dir), _task())


def invalid_cells(df: DataFrame, table_name: str, cells: dict[str, Column]) -> DataFrame:
    """One row per invalid cell: the row's key, the column and its value, texts in
    ``value`` and numbers in ``number``."""
    def entry(c: str, broken: Column) -> Column:
        is_number = df.schema[c].dataType.typeName() == "double"
        return F.struct(F.lit(c).alias("column_name"),
                        (F.lit(None) if is_number else F.col(c)).cast("string").alias("value"),
                        (F.col(c) if is_number else F.lit(None)).cast("double").alias("number"),
                        broken.alias("broken"))

    key, *item = PRIMARY_KEYS[table_name]
    found = F.filter(F.array(*[entry(c, broken) for c, broken in cells.items()]), lambda x: x["broken"])
    return df.select(F.lit(table_name).alias("table_name"), F.col(key).alias("row_key"),
                     (F.col(item[0]) if item else F.lit(None)).cast("int").alias("order_item_id"),
                     F.inline(found)).drop("broken")


def dq_validity_exceptions_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invalid cell of all six exports, repeated rows included."""
    return Q.stack([invalid_cells(df, name, cells)
                    for name, (df, cells) in checked_tables(spark, base_dir).items()])


def dq_scorecard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON scorecard per export, with its row and column counts and overall score."""
    sizes = Q.stack([Q.table_size(read_export(spark, base_dir, name), name) for name in TABLES])
    return Q.scorecard_document(TQ.all_scorecards(spark, base_dir), sizes)
