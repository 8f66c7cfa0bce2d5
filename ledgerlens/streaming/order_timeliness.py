"""How timely orders are, counted for each day of purchase as order rows stream in.

A row is late if it arrives more than a set time after its purchase.  Whether it is depends
on the row alone, so no row is dropped and a purchase dated in the future makes no other
row late.  Each micro-batch writes its counts for each day and its late rows under its own
number, so a batch that runs again replaces them.  A day is closed when that time has
passed since its end: then all its rows in time are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_timestamp_text, sql_parse_ts
from ledgerlens.plans.order_quality import MAX_YEAR, MIN_YEAR
from ledgerlens.session import run_folder
from ledgerlens.streaming.common import export_source, run_until_drained, stream_export

DELAY_HOURS = 168


def _writer(sink: str, hours: int):
    def write(rows: DataFrame, batch_id: int) -> None:
        bought = parse_timestamp_text("order_purchase_timestamp")
        due = F.col("bought") + F.make_interval(hours=F.lit(hours))
        marked = rows.withColumn("bought", bought).withColumn("late", F.coalesce(F.col("ingested_at") > due, F.lit(False)))
        counts = marked.groupBy(F.to_date("bought").alias("day")).agg(
            F.count_if(~F.col("late")).alias("in_time"), F.count_if("late").alias("late"),
            F.max("ingested_at").alias("last_arrival"))
        counts.write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}")
        marked.where("late").drop("late", "bought").write.mode("overwrite").parquet(f"{sink}/late/batch={batch_id}")
    return write


def start(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, file_glob: str | None = None,
          max_files_per_trigger: int | None = None, hours: int = DELAY_HOURS):
    orders = stream_export(spark, source_dir, "shop_orders", file_glob, max_files_per_trigger)
    return (orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_writer(sink, hours))
            .trigger(availableNow=True).start())


def day_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Rows in time and late for each day so far; rows without a purchase are in time, on a null day."""
    year = F.year("day")
    verdict = F.when(year < MIN_YEAR, "stale").when(year > MAX_YEAR, "future").when(year.isNotNull(), "timely")
    return (spark.read.parquet(f"{sink}/counts").groupBy("day").agg(F.sum("in_time").alias("in_time"), F.sum("late").alias("late"))
            .select("day", "in_time", "late", verdict.alias("verdict")))


def closed_days(spark: SparkSession, sink: str, hours: int = DELAY_HOURS) -> DataFrame:
    """The counts of days that get no further rows in time, as the newest arrival tells."""
    newest = spark.read.parquet(f"{sink}/counts").agg(F.max("last_arrival").alias("newest"))
    end = F.date_add("day", 1).cast("timestamp_ntz") + F.make_interval(hours=F.lit(hours))
    return day_counts(spark, sink).join(F.broadcast(newest), end <= F.col("newest")).drop("newest")


def order_timeliness_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream until it is drained and return the counts of all days.

    Writes ``out/counts`` and ``out/late`` by batch, and the closed days as ``closed``."""
    out = out_dir or run_folder(spark, "order_timeliness_stream")
    run_until_drained(start(spark, export_source(base_dir, "shop_orders"), f"{out}/out", f"{out}/_checkpoint"))
    closed_days(spark, f"{out}/out").write.mode("overwrite").parquet(f"{out}/closed")
    return day_counts(spark, f"{out}/out")


# Expected-result SQL (DuckDB).
ORDER_TIMELINESS_STREAM_SQL = f"""
WITH o AS (SELECT {sql_parse_ts('order_purchase_timestamp')} AS bought, ingested_at FROM shop_orders),
m AS (SELECT CAST(bought AS DATE) AS day, coalesce(ingested_at > bought + INTERVAL {DELAY_HOURS} HOUR, false) AS late FROM o)
SELECT day, count(*) FILTER (NOT late) AS in_time, count(*) FILTER (late) AS late,
  CASE WHEN year(day) < {MIN_YEAR} THEN 'stale' WHEN year(day) > {MAX_YEAR} THEN 'future' WHEN day IS NOT NULL THEN 'timely' END AS verdict
FROM m GROUP BY day
"""
