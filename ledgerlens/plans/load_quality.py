"""Quality scores of orders and lines, kept up to date as monthly loads arrive.

A load is read once.  What is stored of it has one row for each key: how many rows it has,
and how many of them break a rule of their own.  These states are small beside the
exports, and the scores after any load follow from them alone: a key that comes again
makes its earlier rows repeats too, and an order that comes later heals its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.operators.rules import any_of
from ledgerlens.plans import order_quality as OQ
from ledgerlens.plans import table_quality as TQ
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import read_exports, write_table

MONTH = "load_month"
KEYS = {"shop_orders": ["order_id"], "order_lines": ["order_id", "order_item_id"]}
DIMENSIONS = {"shop_orders": Q.DIMENSIONS, "order_lines": Q.DIMENSIONS[:4]}


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.trunc("ingested_at", "month"))


def _per_key(rows: DataFrame, table: str, counts: dict[str, Column]) -> DataFrame:
    columns = TQ.SCORED_COLUMNS[table]
    missing = sum((Q.is_missing(rows, c).cast("long") for c in columns), F.lit(0))
    return rows.groupBy(MONTH, *KEYS[table]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(missing).alias("nulls"),
        *[F.count_if(flag).alias(name) for name, flag in counts.items()])


def store_loads(state_dir: str, orders: DataFrame, lines: DataFrame, shoppers: DataFrame, products: DataFrame,
                merchants: DataFrame) -> None:
    """Add the loads that ``orders`` and ``lines`` hold to the state at ``state_dir``.

    A month that was stored before is replaced, so loading it again changes nothing."""
    checked = with_month(OQ.with_row_rules(orders, shoppers))
    states = {"shop_orders": _per_key(checked, "shop_orders", {
        "invalid": F.col("invalid"), "broken": F.col("chronology_broken"), "untimely": F.col("untimely")})}
    # Whether the order is known changes with later loads, so only the other rules count here.
    known = lines.select("order_id").distinct()
    checked = with_month(TQ.flag_line_rules(lines, known, products, merchants))
    invalid = any_of(list(TQ.line_invalid_cells().values()))
    states["order_lines"] = _per_key(checked, "order_lines", {"invalid": invalid, "sound": ~invalid})
    for table, state in states.items():
        state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH) \
            .parquet(f"{state_dir}/{table}")


def _changes(state: DataFrame, table: str, issues: dict[str, Column]) -> DataFrame:
    """What each load adds to the rows and issues of ``table``.

    ``issues`` tells how many rows of a key count, from its totals so far."""
    # A key has one row for each load, however many rows it has.
    so_far = Window.partitionBy(*KEYS[table]).orderBy(MONTH)
    sums = [c for c in state.columns if c not in (MONTH, *KEYS[table])]
    total = state.select(MONTH, *KEYS[table], F.col("n").alias("rows"),
                         *[F.sum(c).over(so_far).alias(c) for c in sums])
    counted = total.select("*", *[i.alias(d) for d, i in issues.items()])
    steps = counted.select(MONTH, "rows", *[(F.col(d) - F.coalesce(F.lag(d).over(so_far), F.lit(0))).alias(d)
                                            for d in issues])
    return steps.groupBy(MONTH).agg(F.sum("rows").alias("rows"), *[F.sum(d).alias(d) for d in issues])


def _orphans(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """How many otherwise valid lines lack their order: more by each load's lines, fewer once it comes."""
    first = orders.groupBy("order_id").agg(F.min(MONTH).alias("__first"))
    waiting = (lines.groupBy("order_id", MONTH).agg(F.sum("sound").alias("n")).join(first, "order_id", "left")
               .where(F.col("__first").isNull() | (F.col("__first") > F.col(MONTH))))
    return waiting.select(F.inline(F.array(F.struct(F.col(MONTH), F.col("n")),
                                           F.struct(F.col("__first").alias(MONTH), (-F.col("n")).alias("n"))))) \
        .where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(F.sum("n").alias("orphans"))


def score_loads(spark: SparkSession, state_dir: str) -> DataFrame:
    """The scores of both tables after each load, from the stored states alone."""
    orders, lines = (spark.read.parquet(f"{state_dir}/{t}") for t in KEYS)
    repeated = F.when(F.col("n") > 1, F.col("n"))
    own = {Q.COMPLETENESS: F.col("nulls"), Q.UNIQUENESS: F.coalesce(repeated, F.lit(0)), Q.VALIDITY: F.col("invalid")}
    changes = {
        "shop_orders": _changes(orders, "shop_orders", own | {
            Q.CONSISTENCY: F.coalesce(repeated, "broken"), Q.TIMELINESS: F.col("untimely")}),
        "order_lines": _changes(lines, "order_lines", own | {Q.CONSISTENCY: own[Q.UNIQUENESS]})
        .join(_orphans(lines, orders), MONTH, "full")
        .withColumn(Q.VALIDITY, F.coalesce(Q.VALIDITY, F.lit(0)) + F.coalesce("orphans", F.lit(0))).drop("orphans")}
    months = orders.select(MONTH).union(lines.select(MONTH)).distinct()
    cards = []
    for table, change in changes.items():
        # One row for each load from here on.
        so_far = Window.partitionBy(F.lit(table)).orderBy(MONTH)
        total = months.join(change, MONTH, "left").select(MONTH, *[
            F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in change.columns if c != MONTH])
        cells = F.col("rows") * len(TQ.SCORED_COLUMNS[table])
        cards.append(total.where("rows > 0").select(MONTH, F.lit(table).alias("table_name"), "rows", F.inline(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("long").alias("issues"),
                     Q.ratio_score(F.col(d), cells if d == Q.COMPLETENESS else F.col("rows")).alias("score"))
            for d in DIMENSIONS[table]]))))
    return reduce(DataFrame.unionByName, cards).select(
        MONTH, "table_name", "dimension", "rows", "score", "issues", Q.status_of(F.col("score")).alias("status"))


def quality_by_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the state of every load of the exports and return the scores after each.

    Pass the same ``out_dir`` with a folder that holds only new loads to add them."""
    out = out_dir or run_folder(spark, "quality_by_load")
    t = read_exports(spark, base_dir)
    store_loads(f"{out}/state", t["shop_orders"], t["order_lines"], t["shoppers"], t["products"], t["merchants"])
    return spark.read.parquet(write_table(score_loads(spark, f"{out}/state"), f"{out}/scores"))
