"""Univariate outlier detectors, skew profile and feature standardisation.

Statistics come from single aggregates whose result is one row; flags are
computed by joining that row back (a one-row side, so the join is a broadcast
with a fixed, tiny size).  Exact quantiles use Spark's ``percentile`` with
linear interpolation between order statistics; its buffer holds the distinct
values of the column, so the ``approx`` variants (``percentile_approx``) are
offered for columns with very many distinct values.  Nulls and NaN never
enter a statistic and are never flagged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAD_SCALE = 0.6745
APPROX_ACCURACY = 10000


def clean_measure(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def _one_row(stats: DataFrame) -> DataFrame:
    return F.broadcast(stats)


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], approx: bool = False) -> DataFrame:
    """One row with ``<col>_q`` = array of quantiles per column."""
    probs = [float(p) for p in probs]

    def q(c):
        x = clean_measure(c)
        return (F.percentile_approx(x, probs, APPROX_ACCURACY) if approx else F.percentile(x, probs))
    return df.agg(*[q(c).alias(f"{c}_q") for c in columns])


HELD_VALUES = 1_000_000


def exact_percentile(df: DataFrame, column: str, share: float, held: int = HELD_VALUES) -> float | None:
    """The interpolated percentile of a column whose values may nearly all differ.

    One task holds about ``held`` values at most: while more are left, approximate
    percentiles on both sides of the wanted rank narrow the range down.  Nulls and NaN
    do not count; without values the result is None."""
    values = df.select(clean_measure(column).alias("v")).where("v is not null")
    inside = values
    total = left = values.count()
    if not total:
        return None
    rank, below = share * (total - 1), 0
    while left > held:
        place = (rank - below) / (left - 1)
        low, high = inside.agg(F.percentile_approx(
            "v", [max(0.0, place - 0.001), min(1.0, place + 0.001)], APPROX_ACCURACY).alias("q")).first()["q"]
        narrow = inside.where(F.col("v").between(low, high))
        skipped, kept = inside.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v").between(low, high))).first()
        covered = below + skipped <= math.floor(rank) and math.ceil(rank) < below + skipped + kept
        if not covered or kept == left:
            break
        if low == high:
            return low
        inside, below, left = narrow, below + skipped, kept
    place = (rank - below) / (left - 1) if left > 1 else 0.0
    return inside.agg(F.percentile("v", min(1.0, max(0.0, place)))).first()[0]


def skew_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, median, adjusted sample skewness G1 and mean/median per column."""
    aggs = []
    for c in columns:
        x = clean_measure(c)
        aggs += [F.avg(x).alias(f"{c}_mean"), F.median(x).alias(f"{c}_median"),
                 F.skewness(x).alias(f"{c}_g1"), F.count(x).alias(f"{c}_n")]
    row = df.agg(*aggs)
    long = row.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_median").alias("median"),
        F.col(f"{c}_g1").alias("g1"), F.col(f"{c}_n").cast("double").alias("n")) for c in columns])))
    n = F.col("n")
    g1 = F.when(n >= 3, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    return long.select(
        "column_name", "mean", "median", g1.alias("skewness"),
        F.when(F.col("mean") > F.col("median"), F.try_divide("mean", "median")).alias("mean_to_median"),
        (g1 > 1).alias("highly_skewed"), (g1 > 0).alias("positive_skew"))


def iqr_fences(df: DataFrame, columns: Sequence[str], multiplier: float = 3.0, approx: bool = False) -> DataFrame:
    """One row per column: q1, q3, lower and upper fences."""
    qs = quantiles(df, columns, [0.25, 0.75], approx)
    long = qs.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}_q")[0].alias("q1"), F.col(f"{c}_q")[1].alias("q3"))
        for c in columns])))
    iqr = F.col("q3") - F.col("q1")
    return long.select("column_name", "q1", "q3", (F.col("q1") - multiplier * iqr).alias("lower"),
                       (F.col("q3") + multiplier * iqr).alias("upper"))


def _wide(stats_long: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Pivot a per-column stats table to one row with ``<col>_<field>``."""
    return stats_long.agg(*[F.max(F.when(F.col("column_name") == c, F.col(f))).alias(f"{c}_{f}")
                            for c in columns for f in fields])


def flag_iqr(df: DataFrame, columns: Sequence[str], multiplier: float = 3.0, approx: bool = False,
             flag: str = "iqr_flag") -> DataFrame:
    """Add ``flag``: any column strictly outside its fences."""
    wide = _wide(iqr_fences(df, columns, multiplier, approx), columns, ["lower", "upper"])
    joined = df.crossJoin(_one_row(wide))
    hit = F.lit(False)
    for c in columns:
        x = clean_measure(c)
        hit = hit | F.coalesce((x < F.col(f"{c}_lower")) | (x > F.col(f"{c}_upper")), F.lit(False))
    return joined.withColumn(flag, hit).drop(*wide.columns)


def iqr_report(df: DataFrame, columns: Sequence[str], multiplier: float = 3.0, approx: bool = False) -> DataFrame:
    """Quartiles, fences, flagged count and percent of all rows per column."""
    fences = iqr_fences(df, columns, multiplier, approx)
    wide = _wide(fences, columns, ["lower", "upper"])
    counts = df.crossJoin(_one_row(wide)).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if((clean_measure(c) < F.col(f"{c}_lower")) | (clean_measure(c) > F.col(f"{c}_upper")))
          .alias(f"{c}_flagged") for c in columns])
    flagged = counts.select("rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_flagged").alias("flagged")) for c in columns])))
    return fences.join(flagged, "column_name").select(
        "column_name", "q1", "q3", "lower", "upper", F.col("flagged").cast("long"),
        F.try_divide(F.col("flagged") * 100.0, F.col("rows")).alias("flagged_pct"))


def zscore_report(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Flag |x - mean| / sigma > threshold, sigma taken as if nulls held the mean."""
    stats = df.agg(F.count(F.lit(1)).alias("z__rows"), *[
        F.struct(F.avg(clean_measure(c)).alias("mean"), F.var_pop(clean_measure(c)).alias("vp"),
                 F.count(clean_measure(c)).alias("n"), F.stddev_samp(clean_measure(c)).alias("sd")).alias(f"{c}__z")
        for c in columns])
    sigma = {c: F.sqrt(F.col(f"{c}__z.vp") * F.col(f"{c}__z.n") / F.col("z__rows")) for c in columns}
    counts = df.crossJoin(_one_row(stats)).agg(
        F.first("z__rows").alias("rows"),
        *[F.first(F.col(f"{c}__z")).alias(f"{c}_s") for c in columns],
        *[F.count_if((sigma[c] > 0) & (F.abs(clean_measure(c) - F.col(f"{c}__z.mean")) / sigma[c] > threshold))
          .alias(f"{c}_flagged") for c in columns])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}_s.mean").alias("mean"), F.col(f"{c}_s.sd").alias("reported_std"),
        F.col(f"{c}_flagged").cast("long").alias("flagged"),
        F.try_divide(F.col(f"{c}_flagged") * 100.0, F.col("rows")).alias("flagged_pct")) for c in columns])))


def median_mad(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<col>_median`` and ``<col>_mad`` (two aggregate passes)."""
    med = df.agg(*[F.median(clean_measure(c)).alias(f"{c}_median") for c in columns])
    mad = df.crossJoin(_one_row(med)).agg(
        *[F.first(f"{c}_median").alias(f"{c}_median") for c in columns],
        *[F.median(F.abs(clean_measure(c) - F.col(f"{c}_median"))).alias(f"{c}_mad") for c in columns])
    return mad


def _mz_hit(c: str, threshold: float) -> Column:
    mad = F.col(f"{c}_mad")
    z = MAD_SCALE * (clean_measure(c) - F.col(f"{c}_median")) / mad
    return F.coalesce((mad != 0) & (F.abs(z) > threshold), F.lit(False))


def flag_modified_zscore(df: DataFrame, columns: Sequence[str], threshold: float = 3.5,
                         flag: str = "mz_flag") -> DataFrame:
    """Add ``flag``: any column with |0.6745 (x - median) / MAD| > threshold;
    columns whose MAD is 0 never flag."""
    stats = median_mad(df, columns)
    hit = F.lit(False)
    for c in columns:
        hit = hit | _mz_hit(c, threshold)
    return df.crossJoin(_one_row(stats)).withColumn(flag, hit).drop(*stats.columns)


def modified_zscore_report(df: DataFrame, columns: Sequence[str], threshold: float = 3.5) -> DataFrame:
    stats = median_mad(df, columns)
    counts = df.crossJoin(_one_row(stats)).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.first(f"{c}_{f}").alias(f"{c}_{f}") for c in columns for f in ("median", "mad")],
        *[F.count_if(_mz_hit(c, threshold)).alias(f"{c}_flagged") for c in columns])
    long = counts.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}_median").alias("median"), F.col(f"{c}_mad").alias("mad"),
        F.col(f"{c}_flagged").cast("long").alias("flagged"),
        F.try_divide(F.col(f"{c}_flagged") * 100.0, F.col("rows")).alias("flagged_pct")) for c in columns])))
    return long.where(F.col("mad") != 0)


def fill_with_median(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Add each column as ``names`` with its nulls and NaN replaced by the median."""
    medians = {c: F.lit(exact_percentile(df, c, 0.5)).cast("double") for c in columns}
    return df.withColumns({n: F.coalesce(clean_measure(c), medians[c]) for c, n in zip(columns, names)})


def standardize(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Fill nulls with the median, then z = (x - mean) / population deviation
    over the filled column; a constant column gives 0."""
    filled = fill_with_median(df, columns, [f"{c}__f" for c in columns])
    moments = filled.agg(*[F.avg(f"{c}__f").alias(f"{c}__mu") for c in columns],
                         *[F.stddev_pop(f"{c}__f").alias(f"{c}__sd") for c in columns])
    out = filled.crossJoin(_one_row(moments))
    z = {n: F.when(F.col(f"{c}__sd") > 0, (F.col(f"{c}__f") - F.col(f"{c}__mu")) / F.col(f"{c}__sd"))
         .otherwise(F.lit(0.0)) for c, n in zip(columns, names)}
    helper = [f"{c}__{s}" for c in columns for s in ("f", "mu", "sd")]
    return out.withColumns(z).drop(*helper)


def winsorize_flagged(df: DataFrame, columns: Sequence[str], flag: str, lower: float = 0.01,
                      upper: float = 0.99, approx: bool = False) -> DataFrame:
    """Clip flagged, non-null values to the [lower, upper] quantiles of the whole column."""
    qs = quantiles(df, columns, [lower, upper], approx)
    joined = df.crossJoin(_one_row(qs))
    clipped = {c: F.when(F.col(flag) & F.col(c).isNotNull() & ~F.isnan(c),
                         F.least(F.greatest(F.col(c), F.col(f"{c}_q")[0]), F.col(f"{c}_q")[1]))
               .otherwise(F.col(c)) for c in columns}
    return joined.withColumns(clipped).drop(*qs.columns)
