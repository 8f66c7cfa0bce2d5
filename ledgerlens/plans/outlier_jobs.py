"""Distribution profile and outlier detection on item price and freight.

Input rows are the typed lines (repeats included, NaN as null).  The
consensus marks a line as an outlier when at least two of three detectors
agree: IQR fences (multiplier 3), modified z-score (3.5) and an isolation
forest flagging the most isolated 2 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import forest as IF
from ledgerlens.operators import outliers as O
from ledgerlens.operators.lof import lof_scores
from ledgerlens.plans.typed import TYPED_LINES_SQL, typed_lines
from ledgerlens.session import cut_lineage
from ledgerlens.sources.marketplace import read_export

MEASURES = ("price", "freight_value")
IQR_MULTIPLIER = 3.0
MZ_THRESHOLD = 3.5
FOREST_SHARE = 0.02
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_HEIGHT = 8
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
ID_COLUMNS = ("order_id", "order_item_id", "ingested_at")


def skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.skew_profile(typed_lines(spark, base_dir), MEASURES)


def outliers_iqr(spark: SparkSession, base_dir: str, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    return O.iqr_report(typed_lines(spark, base_dir), MEASURES, multiplier)


def outliers_iqr_approx(spark: SparkSession, base_dir: str, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """IQR fences from approximate quartiles; flagged counts are exact for those fences."""
    return O.iqr_report(typed_lines(spark, base_dir), MEASURES, multiplier, approx=True).drop("flagged_pct")


def price_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    qs = O.quantiles(typed_lines(spark, base_dir), MEASURES, [p / 100 for p in PERCENTILES], approx=True)
    return qs.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("pct"), F.col(f"{c}_q")[i].alias("value"))
        for c in MEASURES for i, p in enumerate(PERCENTILES)])))


def outliers_zscore(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    return O.zscore_report(typed_lines(spark, base_dir), MEASURES, threshold)


def outliers_modified_zscore(spark: SparkSession, base_dir: str, threshold: float = MZ_THRESHOLD) -> DataFrame:
    return O.modified_zscore_report(typed_lines(spark, base_dir), MEASURES, threshold)


def measure_statistics(lines: DataFrame) -> dict[str, float]:
    """Median of each measure, then mean and population deviation with the median filled in, and ``rows``."""
    med = lines.agg(*[F.median(O.clean_measure(c)).alias(f"{c}_median") for c in MEASURES]).first()
    filled = {c: F.coalesce(O.clean_measure(c), F.lit(med[f"{c}_median"]).cast("double")) for c in MEASURES}
    mom = lines.agg(*[F.avg(filled[c]).alias(f"{c}_mu") for c in MEASURES],
                    *[F.stddev_pop(filled[c]).alias(f"{c}_sd") for c in MEASURES],
                    F.count(F.lit(1)).alias("rows")).first()
    return med.asDict() | mom.asDict()


def with_features(lines: DataFrame, stats: dict[str, float]) -> tuple[DataFrame, list[str]]:
    """Add z_price and z_freight: median-filled, centred, scaled by the statistics, which become literals."""
    names = [f"z_{'price' if c == 'price' else 'freight'}" for c in MEASURES]
    z = {}
    for c, n in zip(MEASURES, names):
        value = F.coalesce(O.clean_measure(c), F.lit(stats[f"{c}_median"]).cast("double"))
        z[n] = (value - F.lit(stats[f"{c}_mu"])) / F.lit(stats[f"{c}_sd"]) if stats[f"{c}_sd"] else F.lit(0.0)
    return lines.withColumns(z), names


def standardized_measures(lines: DataFrame) -> tuple[DataFrame, list[str], int]:
    """Add z_price and z_freight, standardised by these lines' own statistics."""
    stats = measure_statistics(lines)
    return *with_features(lines, stats), int(stats["rows"])


def forest_scored(lines: DataFrame, share: float = FOREST_SHARE, seed: int = 42) -> DataFrame:
    """Lines with ``score`` and ``forest_flag`` (score above the (1 - share) quantile).

    The scored lines are stored, so that the quantile and what follows read them back."""
    feats, names, rows = standardized_measures(lines)
    nodes = IF.train(feats, names, rows, FOREST_TREES, FOREST_SAMPLE, FOREST_HEIGHT, seed)
    scored = cut_lineage(IF.score(feats, names, nodes, FOREST_SAMPLE).drop(*names))
    cut = scored.agg(F.percentile_approx("score", 1.0 - share, O.APPROX_ACCURACY).alias("cut")).first()["cut"]
    return scored.withColumn("forest_flag", F.col("score") > F.lit(cut))


def outliers_isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = forest_scored(typed_lines(spark, base_dir))
    return scored.select(*ID_COLUMNS, "score", F.col("forest_flag").alias("flagged"))


def consensus(lines: DataFrame) -> DataFrame:
    """Lines with the three detector flags, their vote count and ``outlier``."""
    flagged = O.flag_iqr(forest_scored(lines), MEASURES, IQR_MULTIPLIER)
    flagged = O.flag_modified_zscore(flagged, MEASURES, MZ_THRESHOLD)
    votes = (F.col("iqr_flag").cast("int") + F.col("mz_flag").cast("int") + F.col("forest_flag").cast("int"))
    return flagged.withColumn("votes", votes).withColumn("outlier", F.col("votes") >= 2)


def outliers_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    return consensus(typed_lines(spark, base_dir)).select(
        *ID_COLUMNS, "iqr_flag", "mz_flag", "forest_flag", F.col("votes").cast("int"), "outlier")


def outliers_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    c = consensus(typed_lines(spark, base_dir))
    agg = c.agg(F.count(F.lit(1)).alias("lines"), F.count_if("iqr_flag").alias("iqr"),
                F.count_if("mz_flag").alias("mz"), F.count_if("forest_flag").alias("forest"),
                F.count_if("outlier").alias("combined"))
    methods = (("IQR", "iqr", "Univariate"), ("Modified Z", "mz", "Univariate"),
               ("Isolation Forest", "forest", "Multivariate"), ("Combined", "combined", "Consensus"))
    return agg.select(F.inline(F.array(*[F.struct(
        F.lit(m).alias("method"), F.col(k).cast("long").alias("flagged"),
        F.round(F.col(k) * 100.0 / F.col("lines"), 2).alias("pct"), F.lit(t).alias("type"))
        for m, k, t in methods])))


def outliers_top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` dearest consensus outliers (a top-k report)."""
    c = consensus(typed_lines(spark, base_dir))
    return (c.where(F.col("outlier") & F.col("price").isNotNull())
            .orderBy(F.col("price").desc(), "order_id", "order_item_id").limit(k)
            .select("order_id", "order_item_id", "price", "freight_value"))


def winsorize_flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clip consensus outliers' price and freight to the 1st-99th percentile."""
    c = consensus(typed_lines(spark, base_dir))
    clipped = O.winsorize_flagged(c, MEASURES, "outlier", 0.01, 0.99)
    return clipped.select("order_id", "order_item_id", "ingested_at", "price", "freight_value", "outlier")


def product_features_frame(lines: DataFrame, products: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per sold (product, seller): seller state and log1p of the product's
    mean price and freight over all its lines (any seller)."""
    sold = lines.join(products.select("product_id").distinct(), "product_id", "left_semi")
    pairs = sold.groupBy("product_id", "seller_id").agg(
        F.sum(O.clean_measure("price")).alias("sp"), F.count(O.clean_measure("price")).alias("np"),
        F.sum(O.clean_measure("freight_value")).alias("sf"), F.count(O.clean_measure("freight_value")).alias("nf"))
    per_product = pairs.groupBy("product_id").agg(
        (F.sum("sp") / F.sum("np")).alias("mean_price"), (F.sum("sf") / F.sum("nf")).alias("mean_freight"))
    states = merchants.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    return (pairs.select("product_id", "seller_id").join(per_product, "product_id")
            .join(states, "seller_id", "left")
            .select("product_id", "seller_id", "seller_state",
                    F.log1p("mean_price").alias("log_price"), F.log1p("mean_freight").alias("log_freight")))


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_features_frame(read_export(spark, base_dir, "order_lines"),
                                  read_export(spark, base_dir, "products"),
                                  read_export(spark, base_dir, "merchants"))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = cut_lineage(product_features(spark, base_dir))
    z = O.standardize(feats, ["log_price", "log_freight"], ["z_price", "z_freight"])
    return z.select("product_id", "seller_id", "z_price", "z_freight")


# --- expected-result SQL (DuckDB) ---------------------------------------------------

_L = f"({TYPED_LINES_SQL})"

SKEW_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, avg({c}) AS mean, median({c}) AS median, CASE WHEN count({c}) >= 3 THEN skewness({c}) END AS skewness,
       CASE WHEN avg({c}) > median({c}) THEN avg({c}) / median({c}) END AS mean_to_median,
       CASE WHEN count({c}) >= 3 THEN skewness({c}) > 1 END AS highly_skewed,
       CASE WHEN count({c}) >= 3 THEN skewness({c}) > 0 END AS positive_skew
FROM {_L} l""" for c in MEASURES)

OUTLIERS_IQR_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, q1, q3, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
       CAST(count_if(v < q1 - 3 * (q3 - q1) OR v > q3 + 3 * (q3 - q1)) AS BIGINT) AS flagged,
       count_if(v < q1 - 3 * (q3 - q1) OR v > q3 + 3 * (q3 - q1)) * 100.0 / count(*) AS flagged_pct
FROM (SELECT {c} AS v FROM {_L} l) x,
     (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {_L} l) q
GROUP BY q1, q3""" for c in MEASURES)

OUTLIERS_ZSCORE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, any_value(mu) AS mean, any_value(sd) AS reported_std,
       CAST(count_if(sigma > 0 AND abs(v - mu) / sigma > 3) AS BIGINT) AS flagged,
       count_if(sigma > 0 AND abs(v - mu) / sigma > 3) * 100.0 / count(*) AS flagged_pct
FROM (SELECT {c} AS v FROM {_L} l) x,
     (SELECT avg({c}) AS mu, stddev_samp({c}) AS sd, sqrt(var_pop({c}) * count({c}) / count(*)) AS sigma FROM {_L} l) s
""" for c in MEASURES)

OUTLIERS_MODIFIED_ZSCORE_SQL = "SELECT * FROM (" + " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, any_value(m) AS median, any_value(mad) AS mad,
       CAST(count_if(mad <> 0 AND abs(0.6745 * (v - m) / mad) > 3.5) AS BIGINT) AS flagged,
       count_if(mad <> 0 AND abs(0.6745 * (v - m) / mad) > 3.5) * 100.0 / count(*) AS flagged_pct
FROM (SELECT {c} AS v FROM {_L} l) x,
     (SELECT m, (SELECT median(abs({c} - m)) FROM {_L} l2) AS mad FROM (SELECT median({c}) AS m FROM {_L} l) mm) s
""" for c in MEASURES) + ") WHERE mad <> 0"

_FLAGS_SQL = f"""
WITH l AS {_L},
q AS (SELECT quantile_cont(price, 0.25) AS p1, quantile_cont(price, 0.75) AS p3,
             quantile_cont(freight_value, 0.25) AS f1, quantile_cont(freight_value, 0.75) AS f3,
             median(price) AS pm, median(freight_value) AS fm FROM l),
m AS (SELECT q.*, (SELECT median(abs(price - q.pm)) FROM l) AS pmad,
             (SELECT median(abs(freight_value - q.fm)) FROM l) AS fmad FROM q),
f AS (SELECT l.*,
        coalesce(price < p1 - 3 * (p3 - p1) OR price > p3 + 3 * (p3 - p1), false)
          OR coalesce(freight_value < f1 - 3 * (f3 - f1) OR freight_value > f3 + 3 * (f3 - f1), false) AS iqr_flag,
        coalesce(pmad <> 0 AND abs(0.6745 * (price - pm) / pmad) > 3.5, false)
          OR coalesce(fmad <> 0 AND abs(0.6745 * (freight_value - fm) / fmad) > 3.5, false) AS mz_flag
      FROM l, m)
"""

OUTLIERS_TOP_K_SQL = _FLAGS_SQL + """
SELECT order_id, order_item_id, price, freight_value FROM f
WHERE iqr_flag AND mz_flag AND price IS NOT NULL
ORDER BY price DESC, order_id, order_item_id LIMIT 10
"""

PRODUCT_FEATURES_SQL = """
WITH sold AS (SELECT * FROM order_lines WHERE product_id IN (SELECT product_id FROM products)),
pp AS (SELECT product_id,
              avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mp,
              avg(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END) AS mf FROM sold GROUP BY 1),
st AS (SELECT seller_id, max(seller_state) AS seller_state FROM merchants GROUP BY 1)
SELECT p.product_id, p.seller_id, st.seller_state, ln(1 + pp.mp) AS log_price, ln(1 + pp.mf) AS log_freight
FROM (SELECT DISTINCT product_id, seller_id FROM sold) p JOIN pp USING (product_id) LEFT JOIN st USING (seller_id)
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({PRODUCT_FEATURES_SQL}),
m AS (SELECT median(log_price) AS mp, median(log_freight) AS mf FROM f),
g AS (SELECT f.product_id, f.seller_id, coalesce(log_price, mp) AS xp, coalesce(log_freight, mf) AS xf FROM f, m),
s AS (SELECT avg(xp) AS up, stddev_pop(xp) AS sp, avg(xf) AS uf, stddev_pop(xf) AS sf FROM g)
SELECT product_id, seller_id, CASE WHEN sp > 0 THEN (xp - up) / sp ELSE 0.0 END AS z_price,
       CASE WHEN sf > 0 THEN (xf - uf) / sf ELSE 0.0 END AS z_freight
FROM g, s
"""


LOF_NEIGHBOURS = 20
LOF_SHARE = 0.05


def outliers_lof(spark: SparkSession, base_dir: str, k: int = LOF_NEIGHBOURS, share: float = LOF_SHARE) -> DataFrame:
    """Local outlier factor of every line over standardised price and freight;
    flags lof above the (1 - share) percentile of all rows' lof."""
    feats, names, _ = standardized_measures(typed_lines(spark, base_dir))
    scores = lof_scores(feats.select(*names), names[0], names[1], k)
    # Materialised once: floating sums may differ in the last bit between two
    # evaluations, and the cut and the flags must see the same values.
    scored = cut_lineage(feats.join(scores, names).select(*ID_COLUMNS, "lof"))
    cut = O.exact_percentile(scored, "lof", 1.0 - share)
    return scored.withColumn("flagged", F.col("lof") > F.lit(cut))
