"""Scorecards of the line, product, shopper, merchant and category exports, and
the six-table assessment with its comparison pivot.

Each table has its own rule set; parent tables are read whole.  Scores follow
``ledgerlens.operators.quality``: every raw row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_timestamp_text, sql_parse_ts
from ledgerlens.functions.text import SQL_PLACE_NAME_PATTERN, STATE_CODES, sql_strip
from ledgerlens.operators import quality as Q
from ledgerlens.operators.rules import (
    any_of, breaks_allowed_values, breaks_pattern, flag_known_key, not_lower, not_trimmed, not_upper)
from ledgerlens.plans import order_quality as OQ
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import TABLES, read_export, read_exports, write_table

CARD_COLUMNS = ("dimension", "score", "issues", "status")
LINE_RULES = ("bad_order", "bad_product", "bad_seller", "bad_limit", "bad_price", "bad_freight")
LABEL = "product_category_name"
Tables = dict[str, DataFrame]
# The columns whose null cells count for Completeness.
SCORED_COLUMNS = {
    "shop_orders": OQ.BUSINESS_COLUMNS,
    "order_lines": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "products": ("product_id", LABEL),
    "shoppers": ("customer_id", "customer_city", "customer_state"),
    "merchants": ("seller_id", "seller_city", "seller_state"),
    "category_names": (LABEL, "product_category_name_english"),
}


# --- order lines --------------------------------------------------------------

def flag_line_rules(lines: DataFrame, orders: DataFrame, products: DataFrame,
                    merchants: DataFrame) -> DataFrame:
    """Add one boolean per line rule (true = broken) and ``reasons``, the sorted
    broken rule names.  Ids must be non-null, non-empty and known to their
    parent (exact match); the limit must parse; price > 0 and freight >= 0,
    with null or NaN measures breaking nothing."""
    flagged = flag_known_key(lines, "order_id", orders, "order_id", "_order_known")
    flagged = flag_known_key(flagged, "product_id", products, "product_id", "_product_known")
    flagged = flag_known_key(flagged, "seller_id", merchants, "seller_id", "_seller_known")

    def bad_id(c: str, known: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "") | ~F.col(known)

    price = F.nanvl(F.col("price"), F.lit(None).cast("double"))
    freight = F.nanvl(F.col("freight_value"), F.lit(None).cast("double"))
    flagged = flagged.withColumns({
        "bad_order": bad_id("order_id", "_order_known"),
        "bad_product": bad_id("product_id", "_product_known"),
        "bad_seller": bad_id("seller_id", "_seller_known"),
        "bad_limit": parse_timestamp_text("shipping_limit_date").isNull(),
        "bad_price": F.coalesce(price <= 0, F.lit(False)),
        "bad_freight": F.coalesce(freight < 0, F.lit(False)),
    }).drop("_order_known", "_product_known", "_seller_known")
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in LINE_RULES]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", F.array_sort(reasons))


def line_invalid_cells() -> dict[str, Column]:
    """Column -> its non-null value breaks a rule (needs ``flag_line_rules``)."""
    rule_of = {"order_id": "bad_order", "product_id": "bad_product", "seller_id": "bad_seller",
               "shipping_limit_date": "bad_limit", "price": "bad_price", "freight_value": "bad_freight"}
    return {c: F.col(c).isNotNull() & F.col(rule) for c, rule in rule_of.items()}


def lines_card(t: Tables) -> DataFrame:
    flagged = flag_line_rules(t["order_lines"], t["shop_orders"], t["products"], t["merchants"])
    return Q.scorecard(flagged, "order_lines", SCORED_COLUMNS["order_lines"],
                       {Q.VALIDITY: any_of(list(line_invalid_cells().values())), Q.CONSISTENCY: F.lit(False)},
                       key=["order_id", "order_item_id"], key_or=[Q.CONSISTENCY])


# --- products -----------------------------------------------------------------

def flag_label_lookup(products: DataFrame, lookup: DataFrame, label: str = "product_category_name",
                      flag: str = "in_lookup") -> DataFrame:
    """Add ``flag``: the label equals a lookup label ignoring case."""
    keys = lookup.select(F.upper("product_category_name").alias("__lk")).distinct()
    joined = products.join(keys.withColumn("__hit", F.lit(True)), F.upper(label) == F.col("__lk"), "left")
    return joined.withColumn(flag, F.coalesce("__hit", F.lit(False))).drop("__lk", "__hit")


def label_invalid(label: str = "product_category_name", in_lookup: str = "in_lookup") -> Column:
    """Non-null label not in the lookup, or with an underscore, or not a plain name."""
    c = F.col(label)
    return c.isNotNull() & (~F.col(in_lookup) | c.contains("_") | breaks_pattern(c))


def products_card(t: Tables) -> DataFrame:
    products = flag_label_lookup(t["products"], t["category_names"])
    return Q.scorecard(products, "products", SCORED_COLUMNS["products"],
                       {Q.VALIDITY: label_invalid(), Q.CONSISTENCY: not_lower(LABEL) | not_trimmed(LABEL)},
                       key=["product_id"], key_or=[Q.CONSISTENCY])


# --- shoppers and merchants ---------------------------------------------------

def shoppers_card(t: Tables) -> DataFrame:
    cells = OQ.shopper_invalid_cells()
    return Q.scorecard(t["shoppers"], "shoppers", SCORED_COLUMNS["shoppers"],
                       {Q.VALIDITY: any_of(list(cells.values())),
                        Q.CONSISTENCY: not_upper("customer_state") | not_trimmed("customer_state")
                        | not_trimmed("customer_city")},
                       key=["customer_id"], key_or=[Q.CONSISTENCY])


def merchant_invalid_cells() -> dict[str, Column]:
    return {"seller_city": breaks_pattern("seller_city"),
            "seller_state": breaks_allowed_values("seller_state", ignore_case=True)}


def merchants_card(t: Tables) -> DataFrame:
    return Q.scorecard(t["merchants"], "merchants", SCORED_COLUMNS["merchants"],
                       {Q.VALIDITY: any_of(list(merchant_invalid_cells().values())),
                        Q.CONSISTENCY: not_upper("seller_state") | not_trimmed("seller_state")
                        | not_trimmed("seller_city")},
                       key=["seller_id"], key_or=[Q.CONSISTENCY])


# --- category lookup ----------------------------------------------------------

def lookup_invalid_cells() -> dict[str, Column]:
    return {c: F.col(c).isNotNull() & (F.col(c).contains("_") | breaks_pattern(c))
            for c in SCORED_COLUMNS["category_names"]}


def category_card(t: Tables) -> DataFrame:
    cols = SCORED_COLUMNS["category_names"]
    lookup = Q.flag_duplicates(t["category_names"], ["product_category_name"], "label_repeated")
    invalid = any_of(list(lookup_invalid_cells().values()))
    inconsistent = F.col("label_repeated") | any_of([not_lower(c) | not_trimmed(c) for c in cols])
    return Q.scorecard(lookup, "category_names", cols,
                       {Q.VALIDITY: invalid, Q.CONSISTENCY: inconsistent}, key=list(cols))


# --- jobs ---------------------------------------------------------------------

def dq_scorecard_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_card(read_exports(spark, base_dir)).select(*CARD_COLUMNS)


def dq_scorecard_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_card(read_exports(spark, base_dir)).select(*CARD_COLUMNS)


def dq_scorecard_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    return shoppers_card(read_exports(spark, base_dir)).select(*CARD_COLUMNS)


def dq_scorecard_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    return merchants_card(read_exports(spark, base_dir)).select(*CARD_COLUMNS)


def dq_scorecard_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_card(read_exports(spark, base_dir)).select(*CARD_COLUMNS)


def scorecards(t: Tables) -> DataFrame:
    """The scorecards of the six tables stacked (25 rows)."""
    cards = [OQ.order_scorecard(t["shop_orders"], t["shoppers"]), lines_card(t), products_card(t),
             shoppers_card(t), merchants_card(t), category_card(t)]
    return Q.stack(cards)


def all_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecards(read_exports(spark, base_dir))


def assess_marketplace_quality(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all six exports and write scorecards, comparison pivot, shopper
    validity exceptions and overall scores under ``out_dir``."""
    out = out_dir or run_folder(spark, "assessment")
    write_table(all_scorecards(spark, base_dir).coalesce(1), f"{out}/scorecards", partition_by=("table_name",))
    cards = spark.read.parquet(f"{out}/scorecards").select(
        "table_name", "dimension", "score", "issues", "status", "details")
    write_table(Q.comparison_pivot(cards, TABLES).coalesce(1), f"{out}/comparison")
    write_table(Q.overall_score(cards).coalesce(1), f"{out}/overall")
    write_table(OQ.dq_validity_exceptions(spark, base_dir), f"{out}/validity_exceptions")
    return cards


def dq_comparison_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension x table score matrix over the six scorecards."""
    return Q.comparison_pivot(all_scorecards(spark, base_dir), TABLES)


# --- expected-result SQL (DuckDB) ---------------------------------------------------

_STATES = ", ".join(f"'{s}'" for s in STATE_CODES)


def _bad_place(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, {SQL_PLACE_NAME_PATTERN}))"


def _differs(c: str, canonical: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> {canonical})"


def _card_sql(table: str, base: str, completeness: list[tuple[str, bool]], key: list[str],
              invalid: str | None, consistency: str | None, cons_key: list[str] | None = None) -> str:
    """Scorecard SQL: ``base`` is a query over ``table`` adding helper columns."""
    cons_key = cons_key or key
    nulls = " + ".join(f"count_if({c} IS NULL{' OR isnan(' + c + ')' if dbl else ''})" for c, dbl in completeness)
    on = " AND ".join(f"b.{k} IS NOT DISTINCT FROM k.{k}" for k in key)
    on2 = " AND ".join(f"b.{k} IS NOT DISTINCT FROM k2.{k}" for k in cons_key)
    kk = ", ".join(key)
    ck = ", ".join(cons_key)
    dims = [f"SELECT 'Completeness' AS dimension, round(1 - nulls / (rows * {len(completeness)}.0), 6) AS score, nulls AS issues FROM c",
            "SELECT 'Uniqueness', round(1 - u / rows, 6), u FROM c"]
    if invalid:
        dims.append("SELECT 'Validity', round(1 - v / rows, 6), v FROM c")
    if consistency is not None:
        dims.append("SELECT 'Consistency', round(1 - cs / rows, 6), cs FROM c")
    return f"""
WITH b AS ({base}),
k AS (SELECT {kk}, count(*) AS n FROM {table} GROUP BY ALL),
k2 AS (SELECT {ck}, count(*) AS n FROM {table} GROUP BY ALL),
f AS (SELECT b.*, k.n > 1 AS dup, k2.n > 1 AS cdup FROM b JOIN k ON {on} JOIN k2 ON {on2}),
c AS (SELECT count(*) AS rows, CAST({nulls} AS BIGINT) AS nulls, CAST(count_if(dup) AS BIGINT) AS u,
             CAST(count_if({invalid or 'false'}) AS BIGINT) AS v,
             CAST(count_if(cdup OR ({consistency or 'false'})) AS BIGINT) AS cs FROM f),
d AS ({' UNION ALL '.join(dims)})
SELECT dimension, score, issues,
       CASE WHEN score >= 0.95 THEN 'green' WHEN score >= 0.8 THEN 'yellow' WHEN score IS NOT NULL THEN 'red' END AS status
FROM d
"""


_LINE_BASE = f"""
SELECT l.*,
  (l.order_id IS NULL OR l.order_id = '' OR o.k IS NULL) AS bad_order,
  (l.product_id IS NULL OR l.product_id = '' OR p.k IS NULL) AS bad_product,
  (l.seller_id IS NULL OR l.seller_id = '' OR m.k IS NULL) AS bad_seller,
  ({sql_parse_ts('l.shipping_limit_date')} IS NULL) AS bad_limit,
  coalesce(CASE WHEN isnan(l.price) THEN NULL ELSE l.price END <= 0, false) AS bad_price,
  coalesce(CASE WHEN isnan(l.freight_value) THEN NULL ELSE l.freight_value END < 0, false) AS bad_freight
FROM order_lines l
LEFT JOIN (SELECT DISTINCT order_id AS k FROM shop_orders) o ON l.order_id = o.k
LEFT JOIN (SELECT DISTINCT product_id AS k FROM products) p ON l.product_id = p.k
LEFT JOIN (SELECT DISTINCT seller_id AS k FROM merchants) m ON l.seller_id = m.k
"""

LINE_INVALID_SQL = ("((order_id IS NOT NULL AND bad_order) OR (product_id IS NOT NULL AND bad_product) OR "
                    "(seller_id IS NOT NULL AND bad_seller) OR (shipping_limit_date IS NOT NULL AND bad_limit) "
                    "OR bad_price OR bad_freight)")

DQ_SCORECARD_LINES_SQL = _card_sql(
    "order_lines", _LINE_BASE,
    [("order_id", False), ("order_item_id", False), ("product_id", False), ("seller_id", False),
     ("price", True), ("freight_value", True)],
    ["order_id", "order_item_id"], LINE_INVALID_SQL, "false")

_LABEL = "product_category_name"
_PRODUCT_BASE = f"""
SELECT p.*, (lk.k IS NOT NULL) AS in_lookup FROM products p
LEFT JOIN (SELECT DISTINCT upper(product_category_name) AS k FROM category_names) lk ON upper(p.{_LABEL}) = lk.k
"""
PRODUCT_LABEL_INVALID_SQL = (f"({_LABEL} IS NOT NULL AND (NOT in_lookup OR contains({_LABEL}, '_') OR "
                             f"NOT regexp_full_match({_LABEL}, {SQL_PLACE_NAME_PATTERN})))")

DQ_SCORECARD_PRODUCTS_SQL = _card_sql(
    "products", _PRODUCT_BASE, [("product_id", False), (_LABEL, False)], ["product_id"],
    PRODUCT_LABEL_INVALID_SQL,
    f"{_differs(_LABEL, f'lower({_LABEL})')} OR {_differs(_LABEL, sql_strip(_LABEL))}")

DQ_SCORECARD_SHOPPERS_SQL = _card_sql(
    "shoppers", "SELECT * FROM shoppers",
    [("customer_id", False), ("customer_city", False), ("customer_state", False)], ["customer_id"],
    f"({_bad_place('customer_city')} OR (customer_state IS NOT NULL AND customer_state NOT IN ({_STATES})))",
    f"{_differs('customer_state', 'upper(customer_state)')} OR {_differs('customer_state', sql_strip('customer_state'))}"
    f" OR {_differs('customer_city', sql_strip('customer_city'))}")

DQ_SCORECARD_MERCHANTS_SQL = _card_sql(
    "merchants", "SELECT * FROM merchants",
    [("seller_id", False), ("seller_city", False), ("seller_state", False)], ["seller_id"],
    f"({_bad_place('seller_city')} OR (seller_state IS NOT NULL AND upper(seller_state) NOT IN ({_STATES})))",
    f"{_differs('seller_state', 'upper(seller_state)')} OR {_differs('seller_state', sql_strip('seller_state'))}"
    f" OR {_differs('seller_city', sql_strip('seller_city'))}")

_CAT_COLS = ("product_category_name", "product_category_name_english")
DQ_SCORECARD_CATEGORY_SQL = _card_sql(
    "category_names", "SELECT * FROM category_names", [(c, False) for c in _CAT_COLS], list(_CAT_COLS),
    "(" + " OR ".join(f"({c} IS NOT NULL AND (contains({c}, '_') OR NOT regexp_full_match({c}, {SQL_PLACE_NAME_PATTERN})))"
                      for c in _CAT_COLS) + ")",
    " OR ".join(f"{_differs(c, f'lower({c})')} OR {_differs(c, sql_strip(c))}" for c in _CAT_COLS),
    cons_key=["product_category_name"])

_CARD_SQL = {
    "shop_orders": OQ.DQ_SCORECARD_SQL, "order_lines": DQ_SCORECARD_LINES_SQL,
    "products": DQ_SCORECARD_PRODUCTS_SQL, "shoppers": DQ_SCORECARD_SHOPPERS_SQL,
    "merchants": DQ_SCORECARD_MERCHANTS_SQL, "category_names": DQ_SCORECARD_CATEGORY_SQL,
}

DQ_COMPARISON_PIVOT_SQL = (
    "WITH s AS (" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, dimension, score FROM ({q})" for t, q in _CARD_SQL.items())
    + ") SELECT dimension, " + ", ".join(
        f"max(score) FILTER (WHERE table_name = '{t}') AS {t}" for t in TABLES)
    + " FROM s GROUP BY dimension")


LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value", "ingested_at")


def quarantine_invalid_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate lines against parents and value rules; write passed lines and
    the quarantine (with sorted reasons) and return the quarantine."""
    flagged = flag_line_rules(read_export(spark, base_dir, "order_lines"),
                              read_export(spark, base_dir, "shop_orders"),
                              read_export(spark, base_dir, "products"),
                              read_export(spark, base_dir, "merchants"))
    out = out_dir or run_folder(spark, "line_validation")
    bad = F.size("reasons") > 0
    write_table(flagged.where(~bad).select(*LINE_COLUMNS), f"{out}/passed")
    write_table(flagged.where(bad).select(*LINE_COLUMNS, "reasons"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


QUARANTINE_INVALID_LINES_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, ingested_at,
       list_sort(list_filter([CASE WHEN bad_order THEN 'bad_order' END, CASE WHEN bad_product THEN 'bad_product' END,
                    CASE WHEN bad_seller THEN 'bad_seller' END, CASE WHEN bad_limit THEN 'bad_limit' END,
                    CASE WHEN bad_price THEN 'bad_price' END, CASE WHEN bad_freight THEN 'bad_freight' END],
                   lambda x: x IS NOT NULL)) AS reasons
FROM ({_LINE_BASE})
WHERE bad_order OR bad_product OR bad_seller OR bad_limit OR bad_price OR bad_freight
"""
