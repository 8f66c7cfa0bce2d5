"""Quality assessment of the order export (and the shopper validity checks it
relies on).

Every raw row counts, repeats included.  Row flags:

* incomplete: any of the eight business columns is null;
* duplicate: the order_id occurs in more than one row;
* invalid: customer_id present but empty or unknown to the shoppers, or a
  present, non-empty date text that does not parse;
* inconsistent: duplicate, or one of the seven null-tolerant chronology rules
  between the five dates broken;
* untimely: purchase year before 2016 (stale) or after 2018 (future).

Scores are computed by a per-order_id aggregate followed by a global one, so
no data-sized join back is needed except for the row-flag listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_timestamp_text, sql_parse_ts
from ledgerlens.functions.text import SQL_PLACE_NAME_PATTERN, STATE_CODES
from ledgerlens.operators import quality as Q
from ledgerlens.operators.rules import (
    ORDER_CHRONOLOGY, any_of, breaks_allowed_values, breaks_pattern, flag_known_key,
    order_chronology_breaks)
from ledgerlens.plans.typed import CURRENT_ORDERS_SQL, current_orders
from ledgerlens.sources.marketplace import ORDER_DATE_COLUMNS, read_export

TABLE = "shop_orders"
BUSINESS_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_DATE_COLUMNS)
MIN_YEAR = 2016
MAX_YEAR = 2018
TYPED = "t_"


def _typed_dates(raw: DataFrame) -> DataFrame:
    return raw.withColumns({TYPED + c: parse_timestamp_text(c) for c in ORDER_DATE_COLUMNS})


def _chronology_broken() -> Column:
    return any_of(list(order_chronology_breaks(strict=True, prefix=TYPED).values()))


def _stale_future(min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> tuple[Column, Column]:
    year = F.year(TYPED + "order_purchase_timestamp")
    return F.coalesce(year < min_year, F.lit(False)), F.coalesce(year > max_year, F.lit(False))


def _unparseable(c: str) -> Column:
    """Present, non-empty text whose typed column is null."""
    return F.col(c).isNotNull() & (F.col(c) != "") & F.col(TYPED + c).isNull()


def order_invalid_cells() -> dict[str, Column]:
    """Column -> its non-null value breaks a validity rule (needs ``with_row_rules``)."""
    cid = F.col("customer_id")
    return {"customer_id": cid.isNotNull() & ((cid == "") | ~F.col("customer_known")),
            **{c: _unparseable(c) for c in ORDER_DATE_COLUMNS}}


def with_row_rules(raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    typed = flag_known_key(_typed_dates(raw), "customer_id", shoppers, "customer_id", "customer_known")
    stale, future = _stale_future()
    return typed.withColumns({
        "incomplete": any_of([F.col(c).isNull() for c in BUSINESS_COLUMNS]),
        "invalid": any_of(list(order_invalid_cells().values())),
        "chronology_broken": _chronology_broken(),
        "untimely": stale | future,
    })


def order_scorecard(raw: DataFrame, shoppers: DataFrame) -> DataFrame:
    flagged = with_row_rules(raw, shoppers)
    return Q.scorecard(flagged, TABLE, BUSINESS_COLUMNS,
                       {Q.VALIDITY: F.col("invalid"), Q.CONSISTENCY: F.col("chronology_broken"),
                        Q.TIMELINESS: F.col("untimely")},
                       key=["order_id"], key_or=[Q.CONSISTENCY])


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_export(spark, base_dir, TABLE)


def dq_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of non-null cells over the eight business columns."""
    counts = Q.dimension_counts(_orders(spark, base_dir), BUSINESS_COLUMNS)
    issues = F.aggregate(F.col("nulls"), F.lit(0).cast("long"), lambda acc, x: acc + x["n"])
    return counts.select(
        Q.ratio_score(issues, F.col("rows") * F.col("ncols")).alias("score"),
        issues.alias("issues"),
        F.map_from_entries(F.filter("nulls", lambda x: x["n"] > 0)).alias("missing_by_column"))


def dq_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose order_id repeats, every member counted."""
    counts = Q.dimension_counts(_orders(spark, base_dir), key=["order_id"])
    return counts.select(Q.ratio_score(F.col("flag_Uniqueness"), F.col("rows")).alias("score"),
                         F.col("flag_Uniqueness").alias("issues"))


def dq_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a repeated order_id or a broken chronology rule."""
    typed = _typed_dates(_orders(spark, base_dir))
    counts = Q.dimension_counts(typed, flags={Q.CONSISTENCY: _chronology_broken()},
                                key=["order_id"], key_or=[Q.CONSISTENCY])
    return counts.select(Q.ratio_score(F.col("flag_Consistency"), F.col("rows")).alias("score"),
                         F.col("flag_Consistency").alias("issues"))


def dq_timeliness(spark: SparkSession, base_dir: str, min_year: int = MIN_YEAR,
                  max_year: int = MAX_YEAR) -> DataFrame:
    """Purchases before ``min_year`` are stale, after ``max_year`` future."""
    typed = _typed_dates(_orders(spark, base_dir))
    stale, future = _stale_future(min_year, max_year)
    agg = typed.agg(F.count(F.lit(1)).alias("rows"), F.count_if(stale).alias("stale"),
                    F.count_if(future).alias("future"))
    issues = F.col("stale") + F.col("future")
    return agg.select(Q.ratio_score(issues, F.col("rows")).alias("score"), issues.alias("issues"),
                      "stale", "future")


def dq_row_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One issue flag per raw order row and quality dimension."""
    flagged = Q.flag_duplicates(
        with_row_rules(_orders(spark, base_dir), read_export(spark, base_dir, "shoppers")),
        ["order_id"], "duplicate")
    return flagged.select("order_id", "ingested_at", "incomplete", "duplicate", "invalid",
                          (F.col("duplicate") | F.col("chronology_broken")).alias("inconsistent"),
                          "untimely")


def dq_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-dimension scorecard of the order export."""
    return order_scorecard(_orders(spark, base_dir), read_export(spark, base_dir, "shoppers"))


def dq_overall_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.overall_score(dq_scorecard(spark, base_dir))


def dq_scorecard_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scorecard as one JSON document with row and column counts."""
    orders = _orders(spark, base_dir)
    card = order_scorecard(orders, read_export(spark, base_dir, "shoppers"))
    return Q.scorecard_document(card, Q.table_size(orders, TABLE)).select("table_name", "document")


TASKS = {Q.COMPLETENESS: "impute_or_drop", Q.VALIDITY: "repair_or_quarantine",
         Q.UNIQUENESS: "deduplicate", Q.CONSISTENCY: "repair_chronology",
         Q.TIMELINESS: "review_dates"}


def dq_audit_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prioritised findings: one row per failing (dimension, column) with a task."""
    orders, shoppers = _orders(spark, base_dir), read_export(spark, base_dir, "shoppers")
    per_column = Q.column_issues(with_row_rules(orders, shoppers), TABLE, BUSINESS_COLUMNS, order_invalid_cells())
    task = F.create_map(*[F.lit(x) for kv in TASKS.items() for x in kv])[F.col("dimension")]
    return Q.rank_findings(per_column, order_scorecard(orders, shoppers), task).drop("table_name")


def dq_violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five named cross-table rules and their violation counts."""
    typed = _typed_dates(_orders(spark, base_dir))
    purchase = F.col(TYPED + "order_purchase_timestamp")
    before = {name: F.count_if(F.col(TYPED + c) < purchase)
              for name, c in (("approved_before_purchase", "order_approved_at"),
                              ("carrier_before_purchase", "order_delivered_carrier_date"),
                              ("delivered_before_purchase", "order_delivered_customer_date"))}
    order_counts = typed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), *[v.alias(k) for k, v in before.items()])
    order_totals = order_counts.agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("duplicate_order_id"),
        *[F.sum(k).alias(k) for k in before])
    line_totals = (read_export(spark, base_dir, "order_lines").groupBy("order_id", "order_item_id")
                   .count().agg(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0))
                                .alias("duplicate_line_key")))
    names = ["duplicate_order_id", "duplicate_line_key", *before]
    return order_totals.crossJoin(line_totals).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("violations"))
        for n in names])))


def dq_deadline_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines handed to the carrier (current order state) after their limit."""
    lines = read_export(spark, base_dir, "order_lines").select(
        "order_id", parse_timestamp_text("shipping_limit_date").alias("limit"))
    carrier = current_orders(_orders(spark, base_dir)).select(
        "order_id", F.col("order_delivered_carrier_date").alias("carrier"))
    both = lines.join(carrier, "order_id").where(F.col("limit").isNotNull() & F.col("carrier").isNotNull())
    return both.agg(F.count_if(F.col("carrier") > F.col("limit")).cast("long").alias("violations"),
                    F.count(F.lit(1)).cast("long").alias("lines_checked"))


# --- shopper validity -------------------------------------------------------

SHOPPER_VALIDITY_COLUMNS = ("customer_city", "customer_state")


def shopper_invalid_cells() -> dict[str, Column]:
    return {"customer_city": breaks_pattern("customer_city"),
            "customer_state": breaks_allowed_values("customer_state")}


def dq_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper rows with an invalid city spelling or state code."""
    cells = shopper_invalid_cells()
    agg = read_export(spark, base_dir, "shoppers").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_of(list(cells.values()))).alias("issues"),
        *[F.count_if(v).alias(k) for k, v in cells.items()])
    return agg.select(Q.ratio_score(F.col("issues"), F.col("rows")).alias("score"),
                      F.col("issues").cast("long").alias("issues"),
                      F.create_map(*[x for k in cells for x in (F.lit(k), F.col(k).cast("long"))])
                      .alias("invalid_by_column"))


def dq_validity_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per invalid shopper cell: key, column and the offending value."""
    cells = shopper_invalid_cells()
    shoppers = read_export(spark, base_dir, "shoppers")
    exploded = shoppers.select("customer_id", F.inline(F.array(*[
        F.struct(F.lit(k).alias("column_name"), F.col(k).alias("value"), v.alias("bad"))
        for k, v in cells.items()])))
    return exploded.where("bad").select("customer_id", "column_name", "value")


def dq_validity_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and invalid counts per shopper column that has an invalid value."""
    cells = shopper_invalid_cells()
    agg = read_export(spark, base_dir, "shoppers").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(v).alias(k) for k, v in cells.items()])
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("column_name"), (F.col("rows") - F.col(k)).alias("valid"),
                 F.col(k).alias("invalid")) for k in cells])))
    return long.where(F.col("invalid") > 0)


# --- expected-result SQL (DuckDB) -------------------------------------------------

_T = {c: sql_parse_ts(c) for c in ORDER_DATE_COLUMNS}
_TYPED_SELECT = ", ".join(f"{_T[c]} AS t_{c}" for c in ORDER_DATE_COLUMNS)
_CHRONO_SQL = " OR ".join(
    f"(t_{a} IS NOT NULL AND t_{b} IS NOT NULL AND NOT (t_{a} {'<' if strict else '<='} t_{b}))"
    for _, a, b, strict in ORDER_CHRONOLOGY)
_UNPARSEABLE_SQL = " OR ".join(f"({c} IS NOT NULL AND {c} <> '' AND t_{c} IS NULL)" for c in ORDER_DATE_COLUMNS)
_INCOMPLETE_SQL = " OR ".join(f"{c} IS NULL" for c in BUSINESS_COLUMNS)

ORDER_FLAGS_CTE = f"""
o AS (SELECT *, {_TYPED_SELECT} FROM shop_orders),
o2 AS (SELECT *, ({_INCOMPLETE_SQL}) AS incomplete, ({_CHRONO_SQL}) AS chrono, ({_UNPARSEABLE_SQL}) AS unparseable,
              coalesce(year(t_order_purchase_timestamp) < {MIN_YEAR} OR year(t_order_purchase_timestamp) > {MAX_YEAR}, false) AS untimely
       FROM o),
k AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id),
known AS (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id IS NOT NULL),
flags AS (
  SELECT o2.*, (k.n > 1) AS duplicate,
         ((o2.customer_id IS NOT NULL AND (o2.customer_id = '' OR known.customer_id IS NULL)) OR o2.unparseable) AS invalid,
         (k.n > 1 OR o2.chrono) AS inconsistent
  FROM o2 JOIN k ON o2.order_id IS NOT DISTINCT FROM k.order_id
          LEFT JOIN known ON o2.customer_id = known.customer_id)
"""

DQ_ROW_FLAGS_SQL = f"WITH {ORDER_FLAGS_CTE} SELECT order_id, ingested_at, incomplete, duplicate, invalid, inconsistent, untimely FROM flags"

_NULLS_SQL = " + ".join(f"count(*) - count({c})" for c in BUSINESS_COLUMNS)

DQ_COMPLETENESS_SQL = f"""
WITH c AS (SELECT count(*) AS rows, {', '.join(f"count(*) - count({c}) AS {c}" for c in BUSINESS_COLUMNS)} FROM shop_orders)
SELECT round(1 - ({' + '.join(BUSINESS_COLUMNS)}) / (rows * 8.0), 6) AS score,
       CAST({' + '.join(BUSINESS_COLUMNS)} AS BIGINT) AS issues,
       map_from_entries(list_filter([{', '.join(f"{{'k': '{c}', 'v': CAST({c} AS BIGINT)}}" for c in BUSINESS_COLUMNS)}], lambda x: x.v > 0)) AS missing_by_column
FROM c
"""

DQ_UNIQUENESS_SQL = """
WITH k AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id)
SELECT round(1 - sum(CASE WHEN n > 1 THEN n ELSE 0 END) / sum(n), 6) AS score,
       CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS issues
FROM k
"""

DQ_CONSISTENCY_SQL = f"""
WITH {ORDER_FLAGS_CTE}
SELECT round(1 - count_if(inconsistent) / count(*), 6) AS score, CAST(count_if(inconsistent) AS BIGINT) AS issues
FROM flags
"""

DQ_TIMELINESS_SQL = f"""
WITH o AS (SELECT year({_T['order_purchase_timestamp']}) AS y FROM shop_orders)
SELECT round(1 - (count_if(y < {MIN_YEAR}) + count_if(y > {MAX_YEAR})) / count(*), 6) AS score,
       CAST(count_if(y < {MIN_YEAR}) + count_if(y > {MAX_YEAR}) AS BIGINT) AS issues,
       CAST(count_if(y < {MIN_YEAR}) AS BIGINT) AS stale, CAST(count_if(y > {MAX_YEAR}) AS BIGINT) AS future
FROM o
"""

_STATUS_SQL = "CASE WHEN score >= 0.95 THEN 'green' WHEN score >= 0.8 THEN 'yellow' WHEN score IS NOT NULL THEN 'red' END"

DQ_SCORECARD_SQL = f"""
WITH {ORDER_FLAGS_CTE},
c AS (SELECT count(*) AS rows, CAST(({_NULLS_SQL}) AS BIGINT) AS nulls,
             CAST(count_if(duplicate) AS BIGINT) AS u, CAST(count_if(invalid) AS BIGINT) AS v,
             CAST(count_if(inconsistent) AS BIGINT) AS cs, CAST(count_if(untimely) AS BIGINT) AS t
      FROM flags),
d AS (
  SELECT 'Completeness' AS dimension, round(1 - nulls / (rows * 8.0), 6) AS score, nulls AS issues,
         nulls || ' null cells in ' || rows || ' rows x 8 columns' AS details FROM c
  UNION ALL SELECT 'Uniqueness', round(1 - u / rows, 6), u, u || ' of ' || rows || ' rows flagged' FROM c
  UNION ALL SELECT 'Validity', round(1 - v / rows, 6), v, v || ' of ' || rows || ' rows flagged' FROM c
  UNION ALL SELECT 'Consistency', round(1 - cs / rows, 6), cs, cs || ' of ' || rows || ' rows flagged' FROM c
  UNION ALL SELECT 'Timeliness', round(1 - t / rows, 6), t, t || ' of ' || rows || ' rows flagged' FROM c)
SELECT 'shop_orders' AS table_name, dimension, score, issues, {_STATUS_SQL} AS status, details FROM d
"""

DQ_OVERALL_SCORE_SQL = f"""
WITH s AS ({DQ_SCORECARD_SQL})
SELECT 'shop_orders' AS table_name, coalesce(round(avg(score), 4), 0.0) AS overall_score FROM s
"""

DQ_VIOLATION_COUNTS_SQL = f"""
WITH o AS (SELECT *, {_TYPED_SELECT} FROM shop_orders),
k AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id),
l AS (SELECT order_id, order_item_id, count(*) AS n FROM order_lines GROUP BY ALL)
SELECT 'duplicate_order_id' AS rule, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations FROM k
UNION ALL SELECT 'duplicate_line_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM l
UNION ALL SELECT 'approved_before_purchase', CAST(count_if(t_order_approved_at < t_order_purchase_timestamp) AS BIGINT) FROM o
UNION ALL SELECT 'carrier_before_purchase', CAST(count_if(t_order_delivered_carrier_date < t_order_purchase_timestamp) AS BIGINT) FROM o
UNION ALL SELECT 'delivered_before_purchase', CAST(count_if(t_order_delivered_customer_date < t_order_purchase_timestamp) AS BIGINT) FROM o
"""

DQ_DEADLINE_VIOLATIONS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
l AS (SELECT order_id, {sql_parse_ts('shipping_limit_date')} AS lim FROM order_lines)
SELECT CAST(count_if(cur.order_delivered_carrier_date > l.lim) AS BIGINT) AS violations,
       CAST(count(*) AS BIGINT) AS lines_checked
FROM l JOIN cur USING (order_id)
WHERE l.lim IS NOT NULL AND cur.order_delivered_carrier_date IS NOT NULL
"""

_STATES_SQL = ", ".join(f"'{s}'" for s in STATE_CODES)
_CITY_BAD_SQL = f"(customer_city IS NOT NULL AND NOT regexp_full_match(customer_city, {SQL_PLACE_NAME_PATTERN}))"
_STATE_BAD_SQL = f"(customer_state IS NOT NULL AND customer_state NOT IN ({_STATES_SQL}))"

DQ_VALIDITY_SQL = f"""
SELECT round(1 - count_if({_CITY_BAD_SQL} OR {_STATE_BAD_SQL}) / count(*), 6) AS score,
       CAST(count_if({_CITY_BAD_SQL} OR {_STATE_BAD_SQL}) AS BIGINT) AS issues,
       MAP {{'customer_city': CAST(count_if({_CITY_BAD_SQL}) AS BIGINT),
            'customer_state': CAST(count_if({_STATE_BAD_SQL}) AS BIGINT)}} AS invalid_by_column
FROM shoppers
"""

DQ_VALIDITY_EXCEPTIONS_SQL = f"""
SELECT customer_id, 'customer_city' AS column_name, customer_city AS value FROM shoppers WHERE {_CITY_BAD_SQL}
UNION ALL
SELECT customer_id, 'customer_state', customer_state FROM shoppers WHERE {_STATE_BAD_SQL}
"""

DQ_VALIDITY_BREAKDOWN_SQL = f"""
WITH c AS (SELECT count(*) AS rows, count_if({_CITY_BAD_SQL}) AS city, count_if({_STATE_BAD_SQL}) AS state FROM shoppers)
SELECT * FROM (
  SELECT 'customer_city' AS column_name, CAST(rows - city AS BIGINT) AS valid, CAST(city AS BIGINT) AS invalid FROM c
  UNION ALL SELECT 'customer_state', CAST(rows - state AS BIGINT), CAST(state AS BIGINT) FROM c) x
WHERE invalid > 0
"""
