"""The order export's scorecard kept current as order rows stream in.

Per order_id the stream keeps running counts (rows, null cells per business
column, invalid, chronology-breaking and untimely rows) in streaming state;
every count only grows, so the current value of a key is the maximum over the
emitted updates.  The scorecard is computed from the per-key table exactly as
the batch scorecard: a key seen more than once makes all its rows duplicate
and inconsistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality as Q
from ledgerlens.plans import order_quality as OQ
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import read_export, write_table
from ledgerlens.streaming.common import batch_writer, export_source, run_until_drained, stream_export

COUNTS = ["n", *[f"null_{i}" for i in range(len(OQ.BUSINESS_COLUMNS))], "invalid", "chrono", "untimely"]


def start(spark: SparkSession, source_dir: str, shoppers_dir: str, sink: str, checkpoint: str,
          file_glob: str | None = None, max_files_per_trigger: int | None = None):
    orders = stream_export(spark, source_dir, "shop_orders", file_glob, max_files_per_trigger)
    flagged = OQ.with_row_rules(orders, read_export(spark, shoppers_dir, "shoppers"))
    per_key = flagged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(OQ.BUSINESS_COLUMNS)],
        F.count_if("invalid").alias("invalid"), F.count_if("chronology_broken").alias("chrono"),
        F.count_if("untimely").alias("untimely"))
    return (per_key.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(sink)).trigger(availableNow=True).start())


def scorecard_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    keys = spark.read.parquet(sink).groupBy("order_id").agg(*[F.max(c).alias(c) for c in COUNTS])
    repeated = F.col("n") > 1
    totals = keys.agg(
        F.sum("n").alias("rows"),
        *[F.sum(f"null_{i}").alias(f"null_{i}") for i in range(len(OQ.BUSINESS_COLUMNS))],
        F.sum(F.when(repeated, F.col("n")).otherwise(0)).alias(f"flag_{Q.UNIQUENESS}"),
        F.sum("invalid").alias(f"flag_{Q.VALIDITY}"),
        F.sum(F.when(repeated, F.col("n")).otherwise(F.col("chrono"))).alias(f"flag_{Q.CONSISTENCY}"),
        F.sum("untimely").alias(f"flag_{Q.TIMELINESS}"))
    counts = totals.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"null_{i}").cast("long").alias("n"))
                  for i, c in enumerate(OQ.BUSINESS_COLUMNS)]).alias("nulls"),
        *[F.col(f"flag_{d}").cast("long").alias(f"flag_{d}") for d in Q.DIMENSIONS if d != Q.COMPLETENESS],
        F.lit(len(OQ.BUSINESS_COLUMNS)).alias("ncols"))
    return Q.scorecard_from_counts(counts, OQ.TABLE, Q.DIMENSIONS)


def order_quality_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream until drained, write and return the live scorecard."""
    out = out_dir or run_folder(spark, "order_quality_stream")
    run_until_drained(start(spark, export_source(base_dir, "shop_orders"), base_dir, f"{out}/keys", f"{out}/_checkpoint"))
    card = scorecard_from_sink(spark, f"{out}/keys").select("table_name", "dimension", "score", "issues", "status")
    write_table(card, f"{out}/scorecard")
    return spark.read.parquet(f"{out}/scorecard")


# Expected-result SQL (DuckDB): the drained scorecard equals the batch scorecard.
ORDER_QUALITY_STREAM_SQL = f"SELECT table_name, dimension, score, issues, status FROM ({OQ.DQ_SCORECARD_SQL})"
