"""Cleaning of the marketplace exports: repairs, imputation, cascading deletes
and the audit trail.

Tables used by the cascades: current orders (one row per order), typed lines
(all rows), and products, shoppers and merchants as read; key matches are
exact.  Every cascade job writes the surviving tables and an audit entry per
removed row under its output folder, and returns per-table row counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_unparseable_text, parse_timestamp_text, render_timestamp, sql_parse_ts
from ledgerlens.functions.text import SQL_PLACE_NAME_PATTERN, clean_label, is_place_name, sql_strip
from ledgerlens.operators import audit as A
from ledgerlens.operators import cascade as K
from ledgerlens.operators import cleaning as C
from ledgerlens.plans.typed import CURRENT_ORDERS_SQL, TYPED_LINES_SQL, latest_orders, typed_lines
from ledgerlens.session import cut_lineage, run_folder
from ledgerlens.sources.marketplace import ORDER_DATE_COLUMNS, read_export, write_table

BLOCKLIST = ("07013344", "vendas@pecas-exemplo.invalid")
# Canonical seller city -> known spelling variants.
CITY_VARIANTS = {"Sao Bernardo Do Campo": ["sbc", "s.b.c."], "Sao Paulo": ["sao paulo", "são paulo"]}
# English names for promoted labels that need one other than the label itself.
LABEL_OVERRIDES = {"acessorios_portateis_para_preparo_de_alimentos_e_bebidas_em_casa":
                   "portable accessories for preparing food and drinks at home"}
MISSING_LABEL = "sem_categoria"
FUZZY_CUTOFF = 0.8
IMPUTED_DATES = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
ORDER_FIELDS = ("order_id", "customer_id", "order_status", *ORDER_DATE_COLUMNS)
LABEL = "product_category_name"


# --- strings and places -------------------------------------------------------

def title_case_city(c: str) -> Column:
    return C.standardize_strings(c, strip=True, title=True)


def standardize_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper cities stripped of surrounding white space and title-cased."""
    shoppers = read_export(spark, base_dir, "shoppers")
    return shoppers.select("customer_id", F.col("customer_city").alias("city_before"),
                           title_case_city("customer_city").alias("customer_city"))


def canonical_cities(df: DataFrame, column: str, mapping=CITY_VARIANTS) -> DataFrame:
    """``column`` title-cased and mapped to canonical city names."""
    std = df.withColumn("__std", title_case_city(column))
    return C.canonicalize(std, "__std", mapping, column).drop("__std")


def canonicalize_enum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller cities title-cased and mapped to canonical names."""
    return canonical_cities(read_export(spark, base_dir, "merchants"), "seller_city").select("seller_id", "seller_city")


def clean_place_names(spark: SparkSession, base_dir: str) -> DataFrame:
    merchants = read_export(spark, base_dir, "merchants")
    repaired = C.clean_place_names(merchants, "seller_city", "__city")
    return repaired.select("seller_id", F.col("seller_city").alias("city_before"),
                           F.col("__city").alias("seller_city"), "unrepairable")


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five order date texts parsed and rendered as yyyy-MM-dd HH:mm:ss."""
    raw = read_export(spark, base_dir, "shop_orders")
    failures = sum((is_unparseable_text(c).cast("int") for c in ORDER_DATE_COLUMNS), F.lit(0))
    return raw.select("order_id", "ingested_at",
                      *[render_timestamp(parse_timestamp_text(c)).alias(c) for c in ORDER_DATE_COLUMNS],
                      failures.cast("int").alias("failures"))


# --- imputation ---------------------------------------------------------------

def impute_global(spark: SparkSession, base_dir: str, strategy: str = "median") -> DataFrame:
    lines = C.impute(typed_lines(spark, base_dir), "freight_value", strategy)
    return lines.select("order_id", "order_item_id", "ingested_at", "freight_value")


def impute_by_group(spark: SparkSession, base_dir: str, strategy: str = "median") -> DataFrame:
    lines = C.impute(typed_lines(spark, base_dir), "freight_value", strategy, group="seller_id")
    return lines.select("order_id", "order_item_id", "ingested_at", "seller_id", "freight_value")


def impute_constant(spark: SparkSession, base_dir: str, value: str = MISSING_LABEL) -> DataFrame:
    products = read_export(spark, base_dir, "products")
    return products.select("product_id", C.impute_constant(LABEL, value).alias(LABEL))


def missing_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    products = read_export(spark, base_dir, "products")
    return products.select("product_id", LABEL, C.missing_indicator(LABEL).alias(f"{LABEL}_missing_flag"))


def order_survives() -> Column:
    """Status not exactly 'canceled', and no carrier date strictly before purchase."""
    bad_chronology = F.coalesce(F.col("order_delivered_carrier_date") < F.col("order_purchase_timestamp"),
                                F.lit(False))
    return ~F.col("order_status").eqNullSafe("canceled") & ~bad_chronology


def surviving_orders(current: DataFrame) -> DataFrame:
    return current.where(order_survives())


def imputed_orders(current: DataFrame) -> DataFrame:
    return C.impute_timestamps_by_group(surviving_orders(current), IMPUTED_DATES, "order_status")


def impute_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing approval, carrier and delivery dates filled with the status group's mean."""
    return imputed_orders(latest_orders(spark, base_dir)).select(
        "order_id", "order_status", *ORDER_DATE_COLUMNS)


def missing_before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of missing order dates in the raw export and after imputation."""
    raw = read_export(spark, base_dir, "shop_orders")
    before = raw.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(parse_timestamp_text(c).isNull()).alias(c) for c in ORDER_DATE_COLUMNS])
    after = imputed_orders(latest_orders(spark, base_dir)).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in ORDER_DATE_COLUMNS])
    b = before.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  (F.col(c) * 100.0 / F.col("n")).alias("pct_before"))
                                         for c in ORDER_DATE_COLUMNS])))
    a = after.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.try_divide(F.col(c) * 100.0, F.col("n")).alias("pct_after"))
                                        for c in ORDER_DATE_COLUMNS])))
    return b.join(a, "column_name").select("column_name", "pct_before", "pct_after")


def repaired_chronology(orders: DataFrame) -> DataFrame:
    return C.repair_chronology(orders, "order_delivered_carrier_date", "order_approved_at",
                               "order_delivered_customer_date", "order_estimated_delivery_date")


def repair_chronology(spark: SparkSession, base_dir: str) -> DataFrame:
    fixed = repaired_chronology(imputed_orders(latest_orders(spark, base_dir)))
    return fixed.select("order_id", "order_approved_at", "order_delivered_carrier_date",
                        "order_delivered_customer_date", "order_estimated_delivery_date")


# --- categories ---------------------------------------------------------------

def repaired_products(products: DataFrame, lookup: DataFrame, cutoff: float = FUZZY_CUTOFF) -> DataFrame:
    """Products with ``before``, ``after``, ``ratio`` and ``repaired``; labels
    already in the lookup (and nulls) have a null ratio and stay."""
    matched = C.fuzzy_repair(products, LABEL, lookup, LABEL, cutoff)
    joined = products.join(matched, F.col(LABEL) == F.col("value"), "left")
    return joined.select(
        *products.columns, F.col(LABEL).alias("before"),
        F.when(F.col("repaired"), F.col("best")).otherwise(F.col(LABEL)).alias("after"),
        "ratio", F.coalesce("repaired", F.lit(False)).alias("repaired"),
        F.col("value").isNotNull().alias("was_unknown"))


def fuzzy_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose label is not a lookup label, with their best match."""
    rep = repaired_products(read_export(spark, base_dir, "products"), read_export(spark, base_dir, "category_names"))
    return rep.where("was_unknown").select("product_id", "before", "after", "ratio", "repaired")


def unknown_label_counts(repaired: DataFrame, lookup: DataFrame) -> DataFrame:
    """(label, products) for repaired labels still missing from the lookup."""
    still = repaired.where(F.col("after").isNotNull()).join(
        lookup.select(F.col(LABEL).alias("__l")), F.col("after") == F.col("__l"), "left_anti")
    return still.groupBy(F.col("after").alias("label")).agg(F.count(F.lit(1)).alias("products"))


def extended_lookup(lookup: DataFrame, counts: DataFrame, overrides=LABEL_OVERRIDES) -> DataFrame:
    """The lookup plus labels carried by more than one product (``promoted``)."""
    names = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
    promoted = counts.where(F.col("products") > 1).select(
        F.col("label").alias(LABEL),
        F.coalesce(F.try_element_at(names, F.col("label")), F.col("label")).alias("product_category_name_english"),
        F.lit(True).alias("promoted"))
    return lookup.select(LABEL, "product_category_name_english", F.lit(False).alias("promoted")).unionByName(promoted)


def promote_unknown_values(spark: SparkSession, base_dir: str) -> DataFrame:
    lookup = read_export(spark, base_dir, "category_names")
    rep = repaired_products(read_export(spark, base_dir, "products"), lookup)
    return extended_lookup(lookup, unknown_label_counts(rep, lookup))


def one_off_products(repaired: DataFrame, lookup: DataFrame) -> DataFrame:
    """Products whose repaired label is unknown and carried by them alone."""
    rare = unknown_label_counts(repaired, lookup).where(F.col("products") == 1)
    return repaired.join(rare, F.col("after") == F.col("label"), "left_semi").select("product_id")


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    products = read_export(spark, base_dir, "products").select(
        F.lit("products").alias("source"), F.col("product_id").alias("row_key"),
        C.normalize_label(LABEL).alias("label"), F.lit(None).cast("string").alias("english"))
    lookup = read_export(spark, base_dir, "category_names").select(
        F.lit("lookup").alias("source"), F.col(LABEL).alias("row_key"), C.normalize_label(LABEL).alias("label"),
        C.normalize_label("product_category_name_english").alias("english"))
    return products.unionByName(lookup)


def clean_lookup(lookup: DataFrame) -> DataFrame:
    """Cleaned labels (digits, underscores, case, white space), one row per
    label; the English name of the row whose raw label sorts first is kept."""
    cleaned = lookup.select(clean_label(LABEL).alias("label"), F.col(LABEL).alias("raw"),
                            clean_label("product_category_name_english").alias("english"))
    first = cleaned.groupBy("label").agg(F.min(F.struct("raw", "english")).alias("m"))
    return first.select(F.col("label").alias(LABEL), F.col("m.english").alias("product_category_name_english"))


def clean_category_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_lookup(read_export(spark, base_dir, "category_names"))


# --- keep-first deduplication and audit -----------------------------------------

LINE_KEY = ("order_id", "order_item_id")
LINE_ORDER = ("ingested_at", "product_id", "seller_id", "price", "freight_value")


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    return C.keep_first(lines, LINE_KEY, LINE_ORDER)


def deduplicate_keep_first(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           logged_at: dt.datetime | None = None) -> DataFrame:
    """The first line per (order_id, order_item_id) by arrival; removed lines
    are written to the audit log under ``out_dir``, with their values."""
    lines = typed_lines(spark, base_dir)
    kept = deduplicated_lines(lines)
    at = A.run_time(logged_at)
    key = F.concat_ws("|", "order_id", F.col("order_item_id").cast("string"))
    out = out_dir or run_folder(spark, "deduplicate_keep_first")
    write_table(A.removed_values(lines, kept, LINE_KEY, "deduplicate_lines", key, "later copy of the same line key", at),
                f"{out}/audit")
    return kept


def audit_entries(spark: SparkSession, base_dir: str, logged_at: dt.datetime | None = None) -> DataFrame:
    at = A.run_time(logged_at)
    merchants = read_export(spark, base_dir, "merchants")
    sellers = C.clean_place_names(merchants, "seller_city", "__city")
    shoppers = read_export(spark, base_dir, "shoppers").withColumn("__city", title_case_city("customer_city"))
    return A.stack(spark, [
        A.changed_cells(sellers, "clean_seller_city", "seller_city", "seller_id", "seller_city", "__city",
                        "suffix, bracket or accent repaired", at),
        A.changed_cells(shoppers, "title_case_city", "customer_city", "customer_id", "customer_city", "__city",
                        "stripped and title-cased", at)])


def audit_log(spark: SparkSession, base_dir: str, logged_at: dt.datetime | None = None) -> DataFrame:
    """One entry per changed seller or shopper city cell."""
    return audit_entries(spark, base_dir, logged_at)


def audit_summary(spark: SparkSession, base_dir: str, logged_at: dt.datetime | None = None) -> DataFrame:
    return A.summary(audit_entries(spark, base_dir, logged_at))


# --- cascades -------------------------------------------------------------------

def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Cascade inputs; the current orders (an aggregate read several times by
    each cascade) are materialised once."""
    return {"shop_orders": cut_lineage(latest_orders(spark, base_dir)), "order_lines": typed_lines(spark, base_dir),
            "products": read_export(spark, base_dir, "products"),
            "shoppers": read_export(spark, base_dir, "shoppers"),
            "merchants": read_export(spark, base_dir, "merchants")}


def _row_key(name: str) -> Column:
    if name == "order_lines":
        return F.concat_ws("|", "order_id", F.col("order_item_id").cast("string"))
    return F.col({"shop_orders": "order_id", "products": "product_id", "shoppers": "customer_id",
                  "merchants": "seller_id"}[name])


def _finish(spark: SparkSession, job: str, before: dict[str, DataFrame], after: dict[str, DataFrame],
            removed: dict[str, DataFrame], out_dir: str | None, logged_at: dt.datetime | None) -> DataFrame:
    """Write surviving tables and an audit entry per removed row; report counts."""
    out = out_dir or run_folder(spark, job)
    at = A.run_time(logged_at)
    written = {name: spark.read.parquet(write_table(df, f"{out}/{name}")) for name, df in after.items()}
    audit = [A.removed_rows(gone, job, _row_key(name), f"removed by {job}", at) for name, gone in removed.items()]
    write_table(A.stack(spark, audit), f"{out}/audit")
    return K.report(before, written)


def cascade_impact(spark: SparkSession, base_dir: str, blocklist=BLOCKLIST) -> DataFrame:
    """Dry run: sellers with a block-listed city, their lines and orders."""
    sellers = K.keys_of(read_export(spark, base_dir, "merchants").where(F.col("seller_city").isin(list(blocklist))),
                        "seller_id", "seller_id")
    lines = read_export(spark, base_dir, "order_lines").join(sellers, "seller_id", "left_semi")
    hits = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"))
    return sellers.agg(F.count(F.lit(1)).alias("sellers")).crossJoin(hits).select(
        F.col("sellers").cast("long"), F.col("lines").cast("long"), F.col("orders").cast("long"))


def invalid_city_shoppers(shoppers: DataFrame) -> DataFrame:
    """Shoppers whose city is missing or no plain place name."""
    city = F.col("customer_city")
    return shoppers.where(city.isNull() | ~is_place_name(city))


def cascade_impact_shoppers_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run: shoppers with an invalid city and products without category, with
    the orders and raw lines that would go with them."""
    lines = read_export(spark, base_dir, "order_lines").select("order_id", "product_id")
    shoppers = K.keys_of(invalid_city_shoppers(read_export(spark, base_dir, "shoppers")), "customer_id")
    orders = K.keep_keys(read_export(spark, base_dir, "shop_orders"), "customer_id", shoppers, "__key")
    products = K.keys_of(read_export(spark, base_dir, "products").where(F.col(LABEL).isNull()), "product_id")
    product_lines = K.keep_keys(lines, "product_id", products, "__key")
    hits = {"shoppers": (shoppers, K.keys_of(orders, "order_id"), K.keep_keys(lines, "order_id", orders, "order_id")),
            "products": (products, K.keys_of(product_lines, "order_id"), product_lines)}
    rows = F.count(F.lit(1))
    return reduce(lambda a, b: a.unionByName(b), [
        keys.agg(rows.alias("affected")).crossJoin(hit_orders.agg(rows.alias("orders")))
        .crossJoin(hit_lines.agg(rows.alias("lines"))).select(F.lit(entity).alias("entity"), "affected", "orders", "lines")
        for entity, (keys, hit_orders, hit_lines) in hits.items()])


def cascade_rare_category(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          logged_at: dt.datetime | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    lookup = read_export(spark, base_dir, "category_names")
    doomed = cut_lineage(one_off_products(repaired_products(t["products"], lookup), lookup))
    products, gone_products = K.split_by_keys(t["products"], "product_id", doomed, "product_id")
    lines, gone_lines = K.split_by_keys(t["order_lines"], "product_id", doomed, "product_id")
    orders, gone_orders = K.split_childless(t["shop_orders"], "order_id", lines, "order_id") \
        if doomed.limit(1).count() else (t["shop_orders"], t["shop_orders"].limit(0))
    names = ("products", "order_lines", "shop_orders")
    return _finish(spark, "cascade_rare_category", {k: t[k] for k in names},
                   dict(zip(names, (products, lines, orders))),
                   dict(zip(names, (gone_products, gone_lines, gone_orders))), out_dir, logged_at)


def cascade_invalid_pattern(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            logged_at: dt.datetime | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    bad = invalid_city_shoppers(t["shoppers"])
    shoppers, gone_shoppers = K.split_by_keys(t["shoppers"], "customer_id", bad, "customer_id")
    orders, gone_orders = K.split_by_keys(t["shop_orders"], "customer_id", bad, "customer_id")
    lines, gone_lines = K.split_by_keys(t["order_lines"], "order_id", gone_orders, "order_id")
    names = ("shoppers", "shop_orders", "order_lines")
    return _finish(spark, "cascade_invalid_pattern", {k: t[k] for k in names},
                   dict(zip(names, (shoppers, orders, lines))),
                   dict(zip(names, (gone_shoppers, gone_orders, gone_lines))), out_dir, logged_at)


def cascade_blocklist(spark: SparkSession, base_dir: str, blocklist=BLOCKLIST, out_dir: str | None = None,
                      logged_at: dt.datetime | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    sellers = t["merchants"].where(F.col("seller_city").isin(list(blocklist)))
    merchants, gone_merchants = K.split_by_keys(t["merchants"], "seller_id", sellers, "seller_id")
    lines, gone_lines = K.split_by_keys(t["order_lines"], "seller_id", sellers, "seller_id")
    orders, gone_orders = K.split_childless(t["shop_orders"], "order_id", lines, "order_id") \
        if sellers.limit(1).count() else (t["shop_orders"], t["shop_orders"].limit(0))
    names = ("merchants", "order_lines", "shop_orders")
    return _finish(spark, "cascade_blocklist", {k: t[k] for k in names},
                   dict(zip(names, (merchants, lines, orders))),
                   dict(zip(names, (gone_merchants, gone_lines, gone_orders))), out_dir, logged_at)


def cascade_bad_chronology(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           logged_at: dt.datetime | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    bad = t["shop_orders"].where(F.col("order_delivered_carrier_date") < F.col("order_purchase_timestamp"))
    orders, gone_orders = K.split_by_keys(t["shop_orders"], "order_id", bad, "order_id")
    lines, gone_lines = K.split_by_keys(t["order_lines"], "order_id", bad, "order_id")
    names = ("shop_orders", "order_lines")
    return _finish(spark, "cascade_bad_chronology", {k: t[k] for k in names},
                   dict(zip(names, (orders, lines))), dict(zip(names, (gone_orders, gone_lines))),
                   out_dir, logged_at)


def cascade_status(spark: SparkSession, base_dir: str, status: str = "canceled", out_dir: str | None = None,
                   logged_at: dt.datetime | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    keep = ~F.col("order_status").eqNullSafe(status)
    orders, gone_orders = t["shop_orders"].where(keep), t["shop_orders"].where(~keep)
    lines, gone_lines = K.split_childless(t["order_lines"], "order_id", orders, "order_id")
    names = ("shop_orders", "order_lines")
    return _finish(spark, "cascade_status", {k: t[k] for k in names},
                   dict(zip(names, (orders, lines))), dict(zip(names, (gone_orders, gone_lines))),
                   out_dir, logged_at)


def complete_orders(orders: DataFrame) -> DataFrame:
    return orders.na.drop("any", subset=list(ORDER_FIELDS))


def incomplete_orders(orders: DataFrame) -> DataFrame:
    anynull = F.lit(False)
    for c in ORDER_FIELDS:
        anynull = anynull | F.col(c).isNull()
    return orders.where(anynull)


def cascade_incomplete_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            logged_at: dt.datetime | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    imputed = cut_lineage(imputed_orders(t["shop_orders"]))
    orders = complete_orders(imputed)
    lines, gone_lines = K.split_childless(t["order_lines"], "order_id", orders, "order_id")
    return _finish(spark, "cascade_incomplete_rows", {"shop_orders": imputed, "order_lines": t["order_lines"]},
                   {"shop_orders": orders, "order_lines": lines},
                   {"shop_orders": incomplete_orders(imputed), "order_lines": gone_lines}, out_dir, logged_at)


def cascade_null_category(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          logged_at: dt.datetime | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    doomed = t["products"].where(F.col(LABEL).isNull())
    products, gone_products = t["products"].where(F.col(LABEL).isNotNull()), doomed
    lines, gone_lines = K.split_by_keys(t["order_lines"], "product_id", doomed, "product_id")
    orders, gone_orders = K.split_childless(t["shop_orders"], "order_id", lines, "order_id")
    names = ("products", "order_lines", "shop_orders")
    return _finish(spark, "cascade_null_category", {k: t[k] for k in names},
                   dict(zip(names, (products, lines, orders))),
                   dict(zip(names, (gone_products, gone_lines, gone_orders))), out_dir, logged_at)


# --- expected-result SQL (DuckDB) ---------------------------------------------------

def _sql_title(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({expr}, '\\pL+|\\PL+'), "
            "lambda p: CASE WHEN regexp_full_match(p, '\\pL+') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') END")


def _sql_canon(expr: str) -> str:
    key = f"nfc_normalize(lower({sql_strip(expr)}))"
    table = {variant: name for name, variants in CITY_VARIANTS.items() for variant in variants}
    whens = " ".join(f"WHEN {key} = '{k}' THEN '{v}'" for k, v in table.items())
    return f"CASE {whens} ELSE {expr} END"


_SQL_CAND = ("{s}".replace("{s}", sql_strip(
    "replace(regexp_replace(split_part(split_part(split_part(nfc_normalize(seller_city), '/', 1), '\\', 1), ',', 1), "
    "'\\(.*\\)', ''), '´', '''')")))

STANDARDIZE_STRINGS_SQL = (f"SELECT customer_id, customer_city AS city_before, "
                           f"{_sql_title(sql_strip('customer_city'))} AS customer_city FROM shoppers")

CANONICALIZE_ENUM_SQL = (f"SELECT seller_id, {_sql_canon('c')} AS seller_city FROM "
                         f"(SELECT seller_id, {_sql_title(sql_strip('seller_city'))} AS c FROM merchants)")

CLEAN_PLACE_NAMES_SQL = f"""
SELECT seller_id, seller_city AS city_before,
       CASE WHEN seller_city IS NULL THEN NULL WHEN coalesce(regexp_full_match(cand, {SQL_PLACE_NAME_PATTERN}), false) THEN cand ELSE seller_city END AS seller_city,
       seller_city IS NOT NULL AND NOT coalesce(regexp_full_match(cand, {SQL_PLACE_NAME_PATTERN}), false) AS unrepairable
FROM (SELECT *, {_SQL_CAND} AS cand FROM merchants)
"""

PARSE_DATES_SQL = ("SELECT order_id, ingested_at, " + ", ".join(
    f"strftime({sql_parse_ts(c)}, '%Y-%m-%d %H:%M:%S') AS {c}" for c in ORDER_DATE_COLUMNS)
    + ", CAST(" + " + ".join(
        f"(CASE WHEN {c} IS NOT NULL AND {c} <> '' AND {sql_parse_ts(c)} IS NULL THEN 1 ELSE 0 END)"
        for c in ORDER_DATE_COLUMNS) + " AS INTEGER) AS failures FROM shop_orders")

_TL = f"({TYPED_LINES_SQL})"

IMPUTE_GLOBAL_SQL = (f"SELECT order_id, order_item_id, ingested_at, coalesce(freight_value, (SELECT median(freight_value) FROM {_TL})) "
                     f"AS freight_value FROM {_TL}")

IMPUTE_BY_GROUP_SQL = f"""
SELECT l.order_id, l.order_item_id, l.ingested_at, l.seller_id, coalesce(l.freight_value, m.f) AS freight_value
FROM {_TL} l LEFT JOIN (SELECT seller_id, median(freight_value) AS f FROM {_TL} WHERE seller_id IS NOT NULL GROUP BY 1) m
  ON l.seller_id = m.seller_id
"""

IMPUTE_CONSTANT_SQL = f"SELECT product_id, coalesce({LABEL}, '{MISSING_LABEL}') AS {LABEL} FROM products"

MISSING_INDICATOR_SQL = f"SELECT product_id, {LABEL}, CAST({LABEL} IS NULL AS INTEGER) AS {LABEL}_missing_flag FROM products"

_SURVIVING_SQL = f"""
SELECT * FROM ({CURRENT_ORDERS_SQL}) c
WHERE order_status IS DISTINCT FROM 'canceled'
  AND NOT coalesce(order_delivered_carrier_date < order_purchase_timestamp, false)
"""

IMPUTED_ORDERS_SQL = f"""
WITH s AS ({_SURVIVING_SQL}),
m AS (SELECT order_status, {', '.join(f"round_even(sum(CAST(epoch({c}) AS BIGINT))::DOUBLE / count({c}), 0) AS m_{c}" for c in IMPUTED_DATES)}
      FROM s WHERE order_status IS NOT NULL GROUP BY 1)
SELECT s.order_id, s.customer_id, s.order_status,
       {', '.join((f"coalesce(s.{c}, make_timestamp(CAST(m.m_{c} AS BIGINT) * 1000000)) AS {c}" if c in IMPUTED_DATES else f"s.{c}")
                  for c in ORDER_DATE_COLUMNS)}, s.ingested_at
FROM s LEFT JOIN m ON s.order_status = m.order_status
"""

IMPUTE_TIMESTAMPS_SQL = f"SELECT order_id, order_status, {', '.join(ORDER_DATE_COLUMNS)} FROM ({IMPUTED_ORDERS_SQL})"

REPAIR_CHRONOLOGY_SQL = f"""
SELECT order_id,
  CASE WHEN c IS NOT NULL AND order_approved_at > c THEN c ELSE order_approved_at END AS order_approved_at,
  c AS order_delivered_carrier_date,
  CASE WHEN c IS NOT NULL AND order_delivered_customer_date < c THEN c + INTERVAL 1 HOUR ELSE order_delivered_customer_date END AS order_delivered_customer_date,
  CASE WHEN c IS NOT NULL AND order_estimated_delivery_date < c THEN c + INTERVAL 1 DAY ELSE order_estimated_delivery_date END AS order_estimated_delivery_date
FROM (SELECT *, order_delivered_carrier_date AS c FROM ({IMPUTED_ORDERS_SQL}))
"""

MISSING_BEFORE_AFTER_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, (SELECT count_if({sql_parse_ts(c)} IS NULL) * 100.0 / count(*) FROM shop_orders) AS pct_before,
       (SELECT count_if({c} IS NULL) * 100.0 / count(*) FROM ({IMPUTED_ORDERS_SQL})) AS pct_after""" for c in ORDER_DATE_COLUMNS)

NORMALIZE_LABELS_SQL = f"""
SELECT 'products' AS source, product_id AS row_key, translate({LABEL}, '_0123456789', ' ') AS label, NULL::VARCHAR AS english FROM products
UNION ALL
SELECT 'lookup', {LABEL}, translate({LABEL}, '_0123456789', ' '), translate(product_category_name_english, '_0123456789', ' ')
FROM category_names
"""



def _CL(c: str) -> str:
    return sql_strip(f"lower(translate({c}, '_0123456789', ' '))")


CLEAN_CATEGORY_LOOKUP_SQL = f"""
SELECT label AS {LABEL}, arg_min(english, raw) AS product_category_name_english
FROM (SELECT {_CL(LABEL)} AS label, {LABEL} AS raw, {_CL('product_category_name_english')} AS english FROM category_names)
GROUP BY label
"""

DEDUPLICATE_KEEP_FIRST_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, ingested_at, CAST(n - 1 AS BIGINT) AS removed
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY order_id, order_item_id) AS n FROM {_TL}
      WINDOW w AS (PARTITION BY order_id, order_item_id ORDER BY ingested_at NULLS LAST, product_id NULLS LAST,
                   seller_id NULLS LAST, price NULLS LAST, freight_value NULLS LAST, shipping_limit_date NULLS LAST))
WHERE rn = 1
"""

CASCADE_IMPACT_SHOPPERS_PRODUCTS_SQL = f"""
WITH s AS (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id IS NOT NULL
           AND (customer_city IS NULL OR NOT regexp_full_match(customer_city, {SQL_PLACE_NAME_PATTERN}))),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE customer_id IN (FROM s) AND order_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL AND product_category_name IS NULL)
SELECT 'shoppers' AS entity, (SELECT count(*) FROM s) AS affected, (SELECT count(*) FROM o) AS orders,
       (SELECT count(*) FROM order_lines WHERE order_id IN (FROM o)) AS lines
UNION ALL
SELECT 'products', (SELECT count(*) FROM p),
       (SELECT count(DISTINCT order_id) FROM order_lines WHERE product_id IN (FROM p)),
       (SELECT count(*) FROM order_lines WHERE product_id IN (FROM p))
"""

CASCADE_IMPACT_SQL = f"""
WITH s AS (SELECT DISTINCT seller_id FROM merchants WHERE seller_city IN ({', '.join(f"'{b}'" for b in BLOCKLIST)}) AND seller_id IS NOT NULL)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM s) AS sellers,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_lines WHERE seller_id IN (SELECT seller_id FROM s)
"""


def _report_sql(ctes: str, rows: list[tuple[str, str, str]]) -> str:
    parts = [f"SELECT '{n}' AS table_name, CAST((SELECT count(*) FROM {b}) AS BIGINT) AS rows_before, "
             f"CAST((SELECT count(*) FROM {a}) AS BIGINT) AS rows_after, "
             f"CAST((SELECT count(*) FROM {b}) - (SELECT count(*) FROM {a}) AS BIGINT) AS rows_removed" for n, b, a in rows]
    return f"WITH {ctes} " + " UNION ALL ".join(parts)


_BASE_CTES = f"cur AS ({CURRENT_ORDERS_SQL}), l AS {_TL}"

CASCADE_STATUS_SQL = _report_sql(
    _BASE_CTES + ", o2 AS (SELECT * FROM cur WHERE order_status IS DISTINCT FROM 'canceled'), "
    "l2 AS (SELECT * FROM l WHERE order_id IN (SELECT order_id FROM o2))",
    [("shop_orders", "cur", "o2"), ("order_lines", "l", "l2")])

CASCADE_BAD_CHRONOLOGY_SQL = _report_sql(
    _BASE_CTES + ", bad AS (SELECT order_id FROM cur WHERE order_delivered_carrier_date < order_purchase_timestamp), "
    "o2 AS (SELECT * FROM cur WHERE order_id NOT IN (SELECT order_id FROM bad)), "
    "l2 AS (SELECT * FROM l WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM bad))",
    [("shop_orders", "cur", "o2"), ("order_lines", "l", "l2")])

CASCADE_INVALID_PATTERN_SQL = _report_sql(
    _BASE_CTES + f", bad AS (SELECT DISTINCT customer_id FROM shoppers WHERE (customer_city IS NULL OR NOT regexp_full_match(customer_city, {SQL_PLACE_NAME_PATTERN})) AND customer_id IS NOT NULL), "
    "s2 AS (SELECT * FROM shoppers WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM bad)), "
    "gone AS (SELECT order_id FROM cur WHERE customer_id IN (SELECT customer_id FROM bad)), "
    "o2 AS (SELECT * FROM cur WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM bad)), "
    "l2 AS (SELECT * FROM l WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone WHERE order_id IS NOT NULL))",
    [("shoppers", "shoppers", "s2"), ("shop_orders", "cur", "o2"), ("order_lines", "l", "l2")])

CASCADE_BLOCKLIST_SQL = _report_sql(
    _BASE_CTES + f", bad AS (SELECT DISTINCT seller_id FROM merchants WHERE seller_city IN ({', '.join(f"'{b}'" for b in BLOCKLIST)}) AND seller_id IS NOT NULL), "
    "m2 AS (SELECT * FROM merchants WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM bad)), "
    "l2 AS (SELECT * FROM l WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM bad)), "
    "o2 AS (SELECT * FROM cur WHERE (SELECT count(*) FROM bad) = 0 OR order_id IN (SELECT order_id FROM l2))",
    [("merchants", "merchants", "m2"), ("order_lines", "l", "l2"), ("shop_orders", "cur", "o2")])

CASCADE_NULL_CATEGORY_SQL = _report_sql(
    _BASE_CTES + f", bad AS (SELECT product_id FROM products WHERE {LABEL} IS NULL AND product_id IS NOT NULL), "
    f"p2 AS (SELECT * FROM products WHERE {LABEL} IS NOT NULL), "
    "l2 AS (SELECT * FROM l WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM bad)), "
    "o2 AS (SELECT * FROM cur WHERE order_id IN (SELECT order_id FROM l2))",
    [("products", "products", "p2"), ("order_lines", "l", "l2"), ("shop_orders", "cur", "o2")])

CASCADE_INCOMPLETE_ROWS_SQL = _report_sql(
    f"imp AS ({IMPUTED_ORDERS_SQL}), l AS {_TL}, "
    f"o2 AS (SELECT * FROM imp WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ORDER_FIELDS)}), "
    "l2 AS (SELECT * FROM l WHERE order_id IN (SELECT order_id FROM o2))",
    [("shop_orders", "imp", "o2"), ("order_lines", "l", "l2")])
