"""Revenue totals by month of purchase, order status and seller state, kept up to date load by load.

A load is read once and stored as states: its latest row of each order and its first row
of each line key.  A refresh looks only at the orders that new loads touch.  Where such an
order has changed, its lines leave the old group and join the new one; what this adds up
to is stored as the load's changes, and totals are the sums of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_timestamp_text
from ledgerlens.operators import cleaning as C
from ledgerlens.operators.state import latest_per_key
from ledgerlens.plans import cleaning_jobs as CJ
from ledgerlens.plans.load_quality import MONTH, with_month
from ledgerlens.plans.typed import ORDER_COLUMNS, type_lines
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import read_exports, write_table

MONEY = "decimal(18,4)"
GROUP = ["year", "month", "order_status", "seller_state"]
SUMS = ["lines", "revenue", "freight"]


def _store(df: DataFrame, path: str) -> None:
    """Write the loads in ``df``, in place of what was stored of them."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def store_loads(out: str, orders: DataFrame, lines: DataFrame) -> None:
    latest = latest_per_key(with_month(orders.select(*ORDER_COLUMNS)), [MONTH, "order_id"], ["ingested_at", "order_status"])
    bought = parse_timestamp_text("order_purchase_timestamp")
    _store(latest.select(MONTH, "order_id", "order_status", F.year(bought).alias("year"), F.month(bought).alias("month")),
           f"{out}/orders")
    first = C.keep_first(with_month(type_lines(lines)), [MONTH, *CJ.LINE_KEY], CJ.LINE_ORDER)
    _store(first.select(MONTH, *CJ.LINE_KEY, "seller_id", F.col("price").cast(MONEY).alias("revenue"),
                        F.col("freight_value").cast(MONEY).alias("freight")), f"{out}/lines")


def refresh(spark: SparkSession, out: str, merchants: DataFrame, months: list) -> None:
    """Store the changes that the loads of ``months`` made, from the stored states.

    Loads before the first of them must be stored already."""
    orders, lines = (spark.read.parquet(f"{out}/{t}") for t in ("orders", "lines"))
    new = F.col(MONTH).isin(months)
    touched = orders.where(new).select("order_id").union(lines.where(new).select("order_id")).distinct()
    orders, lines = (df.join(touched, "order_id", "left_semi") for df in (orders, lines))
    # An order has one state for each load that it came in, and each lasts until the next.
    states = orders.withColumn("until", F.lead(MONTH).over(Window.partitionBy("order_id").orderBy(MONTH)))
    rest = ["seller_id", "revenue", "freight"]
    kept = lines.groupBy(*CJ.LINE_KEY).agg(F.min(F.struct(F.col(MONTH).alias("came"), *rest)).alias("l")) \
        .select("order_id", "l.*")
    sellers = merchants.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    start = F.greatest(MONTH, "came")
    spans = (kept.join(states, "order_id").withColumn("since", start)
             .where(F.col("until").isNull() | (F.col("since") < F.col("until"))).join(sellers, "seller_id", "left"))
    moves = spans.select(*GROUP, "revenue", "freight", F.inline(F.array(
        F.struct(F.col("since").alias(MONTH), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias(MONTH), F.lit(-1).alias("sign"))))).where(new)

    def total(column: str):
        return F.coalesce(F.sum(F.col(column) * F.col("sign")), F.lit(0)).cast(MONEY).alias(column)

    changes = moves.groupBy(MONTH, *GROUP).agg(F.sum("sign").alias("lines"), total("revenue"), total("freight"))
    _store(changes.where("lines != 0 OR revenue != 0 OR freight != 0"), f"{out}/changes")


def totals_by_load(spark: SparkSession, out: str) -> DataFrame:
    """For each load, the new totals of the groups that it changed, and by how much."""
    changes = spark.read.parquet(f"{out}/changes")
    # A group has one row for each load that changed it.
    so_far = Window.partitionBy(*GROUP).orderBy(MONTH)
    kind = {"lines": "long", "revenue": MONEY, "freight": MONEY}
    return changes.select(MONTH, *GROUP, *[F.sum(c).over(so_far).cast(kind[c]).alias(c) for c in SUMS],
                          *[F.col(c).cast(kind[c]).alias(f"{c}_change") for c in SUMS])


def refresh_revenue_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add all loads in the exports to the totals at ``out_dir`` and return what each changed.

    Later calls may pass a folder that holds new loads only."""
    out = out_dir or run_folder(spark, "revenue_totals")
    t = read_exports(spark, base_dir)
    store_loads(out, t["shop_orders"], t["order_lines"])
    # Loads are months, so there are few.
    months = with_month(t["shop_orders"]).select(MONTH).union(with_month(t["order_lines"]).select(MONTH)).distinct()
    refresh(spark, out, t["merchants"], [r[0] for r in months.collect()])
    return spark.read.parquet(write_table(totals_by_load(spark, out), f"{out}/totals"))
