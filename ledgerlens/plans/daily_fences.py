"""Judge each day's prices and freights by fences from the days before.

A day is summarised by one quantile sketch for each measure, a few kilobytes whatever its
number of lines.  Sketches merge, so the fences of any window come from stored summaries
instead of old lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import outliers as O
from ledgerlens.plans.outlier_jobs import IQR_MULTIPLIER, MEASURES
from ledgerlens.plans.typed import typed_lines
from ledgerlens.session import cut_lineage, run_folder
from ledgerlens.sources.marketplace import write_table

WINDOW_DAYS = 30
#: Size of a sketch; its quantiles are then within half a percent of their rank.
SKETCH_SIZE = 1000


def daily_values(lines: DataFrame) -> DataFrame:
    """``day``, ``column_name`` and ``value``, null where a measure is missing."""
    return lines.select(F.to_date("ingested_at").alias("day"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), O.clean_measure(c).alias("value")) for c in MEASURES])))


def store_days(values: DataFrame, summaries: str) -> None:
    """Write the summaries of the days in ``values``, in place of what was stored of them."""
    (values.where("value IS NOT NULL").groupBy("day", "column_name")
     .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries))


def fences(spark: SparkSession, summaries: str, days: DataFrame, window: int = WINDOW_DAYS,
           multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """For each ``day`` and ``column_name`` of ``days``, quartiles and fences of the ``window`` days before."""
    # Each summary serves the days that follow it.
    known = spark.read.parquet(summaries).select("column_name", "n", "sketch", F.explode(F.sequence(
        F.date_add("day", 1), F.date_add("day", window))).alias("day"))
    merged = known.groupBy("day", "column_name").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quartile = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in ((0.25, "q1"), (0.75, "q3"))]
    spread = (F.col("q3") - F.col("q1")) * multiplier
    return (days.join(merged, ["day", "column_name"], "left").select("day", "column_name", F.coalesce("n", F.lit(0)).alias("n"), *quartile)
            .withColumns({"lower": F.col("q1") - spread, "upper": F.col("q3") + spread}))


def daily_price_fences(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each day's fences, and how many of its own values lie outside.

    Summaries are written as ``summaries``; pass the same ``out_dir`` with new lines to add days."""
    out = out_dir or run_folder(spark, "daily_fences")
    values = cut_lineage(daily_values(typed_lines(spark, base_dir)))  # the lines are read once
    store_days(values, f"{out}/summaries")
    limits = fences(spark, f"{out}/summaries", values.select("day", "column_name").distinct())
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    # One row for each day and measure.
    judged = values.join(F.broadcast(limits), ["day", "column_name"]).groupBy(
        "column_name", "day", "n", "q1", "q3", "lower", "upper").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(outside).alias("flagged"))
    return spark.read.parquet(write_table(judged, f"{out}/fences"))
