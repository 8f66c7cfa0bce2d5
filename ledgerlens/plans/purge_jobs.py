"""Delete rows of the marketplace exports with everything that hangs on them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import SQL_PLACE_NAME_PATTERN, is_place_name
from ledgerlens.operators import key_graph as G
from ledgerlens.plans import cleaning_jobs as CJ
from ledgerlens.plans.typed import CURRENT_ORDERS_SQL, latest_orders, typed_lines
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import FOREIGN_KEYS, PRIMARY_KEYS, read_exports, write_table


def default_seeds() -> dict[str, Column]:
    """Block-listed sellers, products without category, shoppers without a valid city, canceled orders."""
    return {"merchants": F.col("seller_city").isin(list(CJ.BLOCKLIST)), "products": F.col(CJ.LABEL).isNull(),
            "shoppers": F.col("customer_city").isNull() | ~is_place_name(F.col("customer_city")),
            "shop_orders": F.col("order_status") == "canceled"}


def purge_linked_rows(spark: SparkSession, base_dir: str, seeds: dict[str, Column] | None = None,
                      prune: Collection[str] = ("shop_orders",), out_dir: str | None = None) -> DataFrame:
    """Remove the rows that ``seeds`` choose in any of the six tables, and all that follow.

    Writes the surviving tables as ``kept/<table>`` and the list of removed keys, which is
    returned, as ``removed``."""
    out = out_dir or run_folder(spark, "purge_linked_rows")
    tables = read_exports(spark, base_dir) | {"shop_orders": latest_orders(spark, base_dir),
                                              "order_lines": typed_lines(spark, base_dir)}
    marked = G.purge(tables, FOREIGN_KEYS, default_seeds() if seeds is None else seeds, prune, f"{out}/visits")
    for name, df in marked.items():
        write_table(df.where("__cause IS NULL").drop("__cause"), f"{out}/kept/{name}")
    return spark.read.parquet(write_table(G.removed_keys(marked, PRIMARY_KEYS), f"{out}/removed"))


# Expected-result SQL (DuckDB): the default seeds, table by table.
_BLOCKED = ", ".join(f"'{city}'" for city in CJ.BLOCKLIST)
PURGE_LINKED_ROWS_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
m AS (SELECT seller_id, seller_id IN (SELECT seller_id FROM merchants WHERE seller_city IN ({_BLOCKED})) AS gone FROM merchants),
s AS (SELECT customer_id, customer_id IN (SELECT customer_id FROM shoppers WHERE customer_city IS NULL
        OR NOT regexp_full_match(customer_city, {SQL_PLACE_NAME_PATTERN})) AS gone FROM shoppers),
p AS (SELECT product_id, {CJ.LABEL} IS NULL AS gone FROM products),
o1 AS (SELECT order_id, CASE WHEN order_status = 'canceled' THEN 'seed'
        WHEN customer_id IN (SELECT customer_id FROM s WHERE gone) THEN 'descendant' END AS cause FROM o),
l AS (SELECT order_id, order_item_id, coalesce(order_id IN (SELECT order_id FROM o1 WHERE cause IS NOT NULL), false)
        OR coalesce(product_id IN (SELECT product_id FROM p WHERE gone), false)
        OR coalesce(seller_id IN (SELECT seller_id FROM m WHERE gone), false) AS gone FROM order_lines),
o2 AS (SELECT order_id, coalesce(cause, CASE WHEN order_id NOT IN
        (SELECT order_id FROM l WHERE NOT gone AND order_id IS NOT NULL) THEN 'childless' END) AS cause FROM o1)
SELECT 'merchants' AS table_name, seller_id AS row_key, 'seed' AS cause, count(*) AS rows FROM m WHERE gone GROUP BY ALL
UNION ALL SELECT 'shoppers', customer_id, 'seed', count(*) FROM s WHERE gone GROUP BY ALL
UNION ALL SELECT 'products', product_id, 'seed', count(*) FROM p WHERE gone GROUP BY ALL
UNION ALL SELECT 'shop_orders', order_id, cause, count(*) FROM o2 WHERE cause IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'order_lines', concat_ws('|', order_id, order_item_id), 'descendant', count(*) FROM l WHERE gone GROUP BY ALL
"""
