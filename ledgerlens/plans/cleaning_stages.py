"""Cleaning stages and the full ordered, audited cleaning of the six exports.

Order matters, as each stage sees the survivors of the previous one:

1. categories: fuzzy repair, promotion of frequent unknown labels, deletion of
   one-off labels with their lines and the orders left empty;
2. seller cities repaired; shoppers with invalid cities deleted with their
   orders and lines;
3. block-listed sellers deleted with their lines and the orders left empty;
4. orders dispatched before purchase, then canceled orders, deleted;
5. missing dates imputed from the survivors' status means;
6. orders still incomplete, then uncategorised products, deleted;
7. cities title-cased and canonicalised; labels normalised;
8. outliers among surviving lines winsorised;
9. chronology repaired;
10. the lookup cleaned and deduplicated; six tables and one audit log written.

Lineage is cut after steps 4 and 6 by writing the intermediate tables to the
shared folder, so a lost executor recomputes from those files rather than
from the raw exports.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators import cascade as K
from ledgerlens.operators import cleaning as C
from ledgerlens.operators import outliers as O
from ledgerlens.plans import cleaning_jobs as CJ
from ledgerlens.plans import outlier_jobs as OJ
from ledgerlens.plans.typed import latest_orders, typed_lines
from ledgerlens.session import cut_lineage, run_folder
from ledgerlens.sources.marketplace import ORDER_DATE_COLUMNS, read_export, write_table

LABEL = CJ.LABEL


def category_stage(products: DataFrame, lookup: DataFrame, lines: DataFrame, orders: DataFrame,
                   at: dt.datetime) -> dict:
    """Fuzzy repair, promotion and one-off deletion; returns the new tables and audit parts."""
    rep = cut_lineage(CJ.repaired_products(products, lookup))
    counts = CJ.unknown_label_counts(rep, lookup)
    extended = CJ.extended_lookup(lookup, counts)
    doomed = CJ.one_off_products(rep, lookup)
    repaired = rep.select(*[F.col("after").alias(LABEL) if c == LABEL else F.col(c) for c in products.columns])
    kept_products, gone_products = K.split_by_keys(repaired, "product_id", doomed, "product_id")
    kept_lines, gone_lines = K.split_by_keys(lines, "product_id", doomed, "product_id")
    if doomed.limit(1).count():
        kept_orders, gone_orders = K.split_childless(orders, "order_id", kept_lines, "order_id")
    else:
        kept_orders, gone_orders = orders, orders.limit(0)
    audit = [
        A.changed_cells(rep.where("repaired"), "fuzzy_repair", LABEL, "product_id", "before", "after",
                        "closest lookup label", at),
        A.changed_cells(extended.where("promoted"), "promote_unknown_values", LABEL, LABEL,
                        F.lit(None).cast("string"), F.col(LABEL), "label used by several products", at),
        A.removed_rows(gone_products, "cascade_rare_category", "product_id", "one-off unknown label", at),
        A.removed_rows(gone_lines, "cascade_rare_category", line_key(), "product removed", at),
        A.removed_rows(gone_orders, "cascade_rare_category", "order_id", "no lines left", at),
    ]
    return {"products": kept_products, "lookup": extended.drop("promoted"), "order_lines": kept_lines,
            "shop_orders": kept_orders, "audit": audit}


def line_key():
    return F.concat_ws("|", "order_id", F.col("order_item_id").cast("string"))


def repair_categories_stage(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            logged_at: dt.datetime | None = None) -> DataFrame:
    """Surviving products with their repaired labels; writes the extended
    lookup, surviving lines and orders, and the audit."""
    at = A.run_time(logged_at)
    out = out_dir or run_folder(spark, "repair_categories_stage")
    st = category_stage(read_export(spark, base_dir, "products"), read_export(spark, base_dir, "category_names"),
                        typed_lines(spark, base_dir), cut_lineage(latest_orders(spark, base_dir)), at)
    for name in ("lookup", "order_lines", "shop_orders", "products"):
        write_table(st[name], f"{out}/{name}")
    write_table(A.stack(spark, st["audit"]), f"{out}/audit")
    return spark.read.parquet(f"{out}/products").select("product_id", LABEL)


def order_stage(orders: DataFrame, lines: DataFrame, at: dt.datetime) -> dict:
    """Impute by status, drop still-incomplete orders (and their lines), repair chronology."""
    # The rows carry what the audit needs to know of their old values, so it joins no tables.
    imputed = cut_lineage(CJ.imputed_orders(orders.withColumns(
        {f"__no_{c}": F.col(c).isNull() for c in CJ.IMPUTED_DATES})))
    complete = CJ.complete_orders(imputed)
    gone = CJ.incomplete_orders(imputed)
    kept_lines, gone_lines = K.split_childless(lines, "order_id", complete, "order_id")
    compared = CJ.repaired_chronology(complete.withColumns({f"b_{c}": F.col(c) for c in ORDER_DATE_COLUMNS}))
    dropped_early = orders.where(~CJ.order_survives() | F.col("order_id").isNull())
    audit = [A.removed_rows(dropped_early, "drop_canceled_and_bad_chronology", "order_id",
                            "canceled or dispatched before purchase", at)]
    for c in CJ.IMPUTED_DATES:
        audit.append(A.changed_cells(imputed.where(F.col(f"__no_{c}") & F.col("order_id").isNotNull()), "impute_timestamps", c,
                                     "order_id", F.lit(None).cast("timestamp_ntz"), c, "status group mean", at))
    audit.append(A.removed_rows(gone, "cascade_incomplete_rows", "order_id", "missing value after imputation", at))
    audit.append(A.removed_rows(gone_lines, "cascade_incomplete_rows", line_key(), "order removed", at))
    for c in ("order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date"):
        audit.append(A.changed_cells(compared, "repair_chronology", c, "order_id", f"b_{c}", c,
                                     "moved relative to the carrier date", at))
    fixed = compared.select(*[c for c in compared.columns if c in orders.columns])
    return {"shop_orders": fixed, "order_lines": kept_lines, "audit": audit}


def clean_orders_stage(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       logged_at: dt.datetime | None = None) -> DataFrame:
    """Cleaned orders: no canceled or impossible orders, dates imputed and repaired."""
    at = A.run_time(logged_at)
    out = out_dir or run_folder(spark, "clean_orders_stage")
    st = order_stage(cut_lineage(latest_orders(spark, base_dir)), typed_lines(spark, base_dir), at)
    write_table(st["shop_orders"], f"{out}/shop_orders")
    write_table(st["order_lines"], f"{out}/order_lines")
    write_table(A.stack(spark, st["audit"]), f"{out}/audit")
    return spark.read.parquet(f"{out}/shop_orders").select(*CJ.ORDER_FIELDS)


def place_stage(merchants: DataFrame, lines: DataFrame, orders: DataFrame, at: dt.datetime,
                blocklist=CJ.BLOCKLIST) -> dict:
    repaired = C.clean_place_names(merchants, "seller_city", "__city")
    blocked = merchants.where(F.col("seller_city").isin(list(blocklist)))
    kept, gone = K.split_by_keys(repaired, "seller_id", blocked, "seller_id")
    kept_lines, gone_lines = K.split_by_keys(lines, "seller_id", blocked, "seller_id")
    if blocked.limit(1).count():
        kept_orders, gone_orders = K.split_childless(orders, "order_id", kept_lines, "order_id")
    else:
        kept_orders, gone_orders = orders, orders.limit(0)
    renamed = kept.withColumn("__raw", F.col("seller_city")).withColumn("seller_city", F.col("__city"))
    canon = CJ.canonical_cities(renamed, "seller_city")
    rows = cut_lineage(canon.groupBy(*merchants.columns).agg((F.count(F.lit(1)) - 1).alias("__copies")))
    cleaned = rows.drop("__copies")
    audit = [A.changed_cells(renamed, "clean_seller_city", "seller_city", "seller_id", "__raw", "seller_city",
                             "suffix, bracket or accent repaired", at),
             A.changed_cells(canon, "canonicalize_city", "seller_city", "seller_id", "__city", "seller_city",
                             "title case and canonical name", at),
             A.removed_copies(rows, "collapse_repeats", "seller_id", "repeat of the same row", at, "__copies"),
             A.removed_rows(gone, "cascade_blocklist", "seller_id", "block-listed city", at),
             A.removed_rows(gone_lines, "cascade_blocklist", line_key(), "seller removed", at),
             A.removed_rows(gone_orders, "cascade_blocklist", "order_id", "no lines left", at)]
    return {"merchants": cleaned, "order_lines": kept_lines, "shop_orders": kept_orders, "audit": audit}


def clean_places_stage(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       logged_at: dt.datetime | None = None) -> DataFrame:
    """Cleaned merchants: repaired, block list removed, canonical cities, repeats collapsed."""
    at = A.run_time(logged_at)
    out = out_dir or run_folder(spark, "clean_places_stage")
    st = place_stage(read_export(spark, base_dir, "merchants"), typed_lines(spark, base_dir),
                     cut_lineage(latest_orders(spark, base_dir)), at)
    for name in ("merchants", "order_lines", "shop_orders"):
        write_table(st[name], f"{out}/{name}")
    write_table(A.stack(spark, st["audit"]), f"{out}/audit")
    return spark.read.parquet(f"{out}/merchants")


def invalid_city_stage(shoppers: DataFrame, lines: DataFrame, orders: DataFrame, at: dt.datetime) -> dict:
    """Delete shoppers with invalid cities with their orders and lines."""
    step = "cascade_invalid_pattern"
    bad = CJ.invalid_city_shoppers(shoppers)
    shoppers, gone_shoppers = K.split_by_keys(shoppers, "customer_id", bad, "customer_id")
    orders, gone_orders = K.split_by_keys(orders, "customer_id", bad, "customer_id")
    lines, gone_lines = K.split_by_keys(lines, "order_id", gone_orders, "order_id")
    return {"shoppers": shoppers, "shop_orders": orders, "order_lines": lines, "audit": [
        A.removed_rows(gone_shoppers, step, "customer_id", "invalid city", at),
        A.removed_rows(gone_orders, step, "order_id", "shopper removed", at),
        A.removed_rows(gone_lines, step, line_key(), "order removed", at)]}


def null_category_stage(products: DataFrame, lines: DataFrame, orders: DataFrame, at: dt.datetime) -> dict:
    """Delete products without category with their lines and the orders left empty."""
    step = "cascade_null_category"
    doomed = products.where(F.col(LABEL).isNull())
    lines, gone_lines = K.split_by_keys(lines, "product_id", doomed, "product_id")
    orders, gone_orders = K.split_childless(orders, "order_id", lines, "order_id")
    return {"products": products.where(F.col(LABEL).isNotNull()), "order_lines": lines, "shop_orders": orders, "audit": [
        A.removed_rows(doomed, step, "product_id", "no category", at),
        A.removed_rows(gone_lines, step, line_key(), "product removed", at),
        A.removed_rows(gone_orders, step, "order_id", "no lines left", at)]}


def replaced(df: DataFrame, column: str, changed: DataFrame, key: str, step: str, reason: str, at: dt.datetime
             ) -> tuple[DataFrame, DataFrame]:
    """``changed`` holds the old value as ``__raw``; returns it without, and its audit."""
    return changed.select(*df.columns), A.changed_cells(changed, step, column, key, "__raw", column, reason, at)


def clean_product_labels(products: DataFrame, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    labelled = products.withColumn("__raw", F.col(LABEL)).withColumn(LABEL, CJ.clean_label(LABEL))
    return replaced(products, LABEL, labelled, "product_id", "normalize_labels",
                    "digits and underscores removed, lower-cased, trimmed", at)


def winsorize_stage(lines: DataFrame, at: dt.datetime) -> tuple[DataFrame, list[DataFrame]]:
    """Lines with the measures of consensus outliers clipped, and the audit."""
    flagged = OJ.consensus(lines).withColumns({f"__{c}": F.col(c) for c in OJ.MEASURES})
    clipped = O.winsorize_flagged(flagged, list(OJ.MEASURES), "outlier", 0.01, 0.99)
    return clipped.select(*lines.columns), [
        A.changed_cells(clipped, "winsorize", c, line_key(), f"__{c}", c, "consensus outlier", at) for c in OJ.MEASURES]


def rewritten(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables to the shared folder and read them back (lineage cut)."""
    return {k: spark.read.parquet(write_table(v, f"{folder}/{k}")) for k, v in tables.items()}


def _first_of_each_key(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...], step: str,
                       at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The first row of each key, and an audit entry for every other one.

    Rows without a whole key cannot be told to repeat one, so all of them stay."""
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    first = C.keep_first(df.where(whole), keys, order)
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return (first.drop("removed").unionByName(df.where(~whole)),
            A.removed_copies(first, step, key, "later copy of the same key", at))


def clean_marketplace(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      logged_at: dt.datetime | None = None) -> DataFrame:
    """Run the ordered cleaning of the six exports; write cleaned tables and one
    audit log; return per-table row counts before and after."""
    at = A.run_time(logged_at)
    out = out_dir or run_folder(spark, "clean_marketplace")
    raw = {"shop_orders": cut_lineage(latest_orders(spark, base_dir)), "order_lines": typed_lines(spark, base_dir),
           "products": read_export(spark, base_dir, "products"),
           "shoppers": read_export(spark, base_dir, "shoppers"),
           "merchants": read_export(spark, base_dir, "merchants"),
           "category_names": read_export(spark, base_dir, "category_names")}
    audit: list[DataFrame] = []

    # 1. categories
    st = category_stage(raw["products"], raw["category_names"], raw["order_lines"], raw["shop_orders"], at)
    products, lookup, lines, orders = st["products"], st["lookup"], st["order_lines"], st["shop_orders"]
    audit += st["audit"]

    # 2. seller cities repaired (block-listed sellers go in step 3); invalid shopper cities
    st = invalid_city_stage(raw["shoppers"], lines, orders, at)
    shoppers, orders, lines = st["shoppers"], st["shop_orders"], st["order_lines"]
    audit += st["audit"]

    # 3. block-listed sellers (with the city repair)
    st = place_stage(raw["merchants"], lines, orders, at)
    merchants, lines, orders = st["merchants"], st["order_lines"], st["shop_orders"]
    audit += st["audit"]

    # 4. impossible and canceled orders
    bad_chrono = F.coalesce(F.col("order_delivered_carrier_date") < F.col("order_purchase_timestamp"), F.lit(False))
    gone = orders.where(bad_chrono | F.col("order_status").eqNullSafe("canceled"))
    orders = orders.where(~bad_chrono & ~F.col("order_status").eqNullSafe("canceled"))
    lines, gone_lines = K.split_childless(lines, "order_id", orders, "order_id")
    audit += [A.removed_rows(gone, "cascade_bad_chronology_and_status", "order_id", "dispatched before purchase or canceled", at),
              A.removed_rows(gone_lines, "cascade_bad_chronology_and_status", line_key(), "order removed", at)]
    cut = rewritten(spark, {"orders": orders, "lines": lines, "products": products, "lookup": lookup,
                       "merchants": merchants, "shoppers": shoppers}, f"{out}/_stage4")
    orders, lines, products, lookup, merchants, shoppers = (cut[k] for k in (
        "orders", "lines", "products", "lookup", "merchants", "shoppers"))

    # 5-6. imputation, incomplete orders, uncategorised products
    st = order_stage(orders, lines, at)
    orders, lines = st["shop_orders"], st["order_lines"]
    audit += st["audit"]
    st = null_category_stage(products, lines, orders, at)
    products, orders, lines = st["products"], st["shop_orders"], st["order_lines"]
    audit += st["audit"]
    cut = rewritten(spark, {"orders": orders, "lines": lines, "products": products}, f"{out}/_stage6")
    orders, lines, products = cut["orders"], cut["lines"], cut["products"]

    # 7. names
    titled = shoppers.withColumn("__raw", F.col("customer_city")).withColumn(
        "customer_city", CJ.title_case_city("customer_city"))
    shoppers, entries = replaced(shoppers, "customer_city", titled, "customer_id", "title_case_city",
                                 "stripped and title-cased", at)
    audit.append(entries)
    products, entries = clean_product_labels(products, at)
    audit.append(entries)

    # 8. outliers among surviving lines
    lines, entries = winsorize_stage(lines, at)
    audit += entries

    # 9. repeated keys
    lines, again = _first_of_each_key(lines, CJ.LINE_KEY, CJ.LINE_ORDER, "deduplicate_lines", at)
    audit.append(again)
    shoppers, again = _first_of_each_key(shoppers, ("customer_id",), (), "deduplicate_shoppers", at)
    audit.append(again)
    products, again = _first_of_each_key(products, ("product_id",), (), "deduplicate_products", at)
    audit.append(again)
    merchants, again = _first_of_each_key(merchants, ("seller_id",), (), "deduplicate_merchants", at)
    audit.append(again)

    # 10. lookup
    lookup = CJ.clean_lookup(lookup)

    final = {"shop_orders": orders.select(*CJ.ORDER_FIELDS), "order_lines": lines, "products": products,
             "shoppers": shoppers, "merchants": merchants, "category_names": lookup}
    written = rewritten(spark, final, f"{out}/cleaned")
    write_table(A.stack(spark, audit), f"{out}/audit")
    before = {k: raw[k] for k in final}
    return K.report(before, written)


# --- expected-result SQL (DuckDB) ---------------------------------------------------

CLEAN_ORDERS_STAGE_SQL = f"""
WITH c AS (SELECT * FROM ({CJ.IMPUTED_ORDERS_SQL}) WHERE {' AND '.join(f'{x} IS NOT NULL' for x in CJ.ORDER_FIELDS)})
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
  CASE WHEN order_approved_at > order_delivered_carrier_date THEN order_delivered_carrier_date ELSE order_approved_at END AS order_approved_at,
  order_delivered_carrier_date,
  CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN order_delivered_carrier_date + INTERVAL 1 HOUR ELSE order_delivered_customer_date END AS order_delivered_customer_date,
  CASE WHEN order_estimated_delivery_date < order_delivered_carrier_date THEN order_delivered_carrier_date + INTERVAL 1 DAY ELSE order_estimated_delivery_date END AS order_estimated_delivery_date
FROM c
"""

CLEAN_PLACES_STAGE_SQL = f"""
WITH r AS ({CJ.CLEAN_PLACE_NAMES_SQL.replace('SELECT seller_id, seller_city AS city_before,', 'SELECT seller_id, seller_zip_code_prefix, seller_state,')}),
k AS (SELECT * FROM r WHERE seller_id NOT IN (SELECT seller_id FROM merchants WHERE seller_city IN ({', '.join(f"'{b}'" for b in CJ.BLOCKLIST)}) AND seller_id IS NOT NULL)),
t AS (SELECT seller_id, seller_zip_code_prefix, seller_state, {CJ._sql_title(CJ.sql_strip('seller_city'))} AS c FROM k)
SELECT DISTINCT seller_id, seller_zip_code_prefix, {CJ._sql_canon('c')} AS seller_city, seller_state FROM t
"""

AUDIT_SUMMARY_SQL = f"""
WITH s AS ({CJ.CLEAN_PLACE_NAMES_SQL}), h AS ({CJ.STANDARDIZE_STRINGS_SQL}),
e AS (SELECT 'clean_seller_city' AS step, 'seller_city' AS column_name FROM s WHERE city_before IS DISTINCT FROM seller_city
      UNION ALL SELECT 'title_case_city', 'customer_city' FROM h WHERE city_before IS DISTINCT FROM customer_city)
SELECT step, CAST(count(*) AS BIGINT) AS entries, array_to_string(list_sort(list_distinct(list(column_name))), ', ') AS columns
FROM e GROUP BY step
"""
