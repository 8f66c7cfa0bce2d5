"""Current state per order, maintained from the order export read as a stream.

The stream is reduced per order_id by a stateful ``max`` over
(ingested_at, status, other columns): a late row older than the stored one
never replaces it, exact repeats collapse, and the result does not depend on
arrival order.  In update mode each micro-batch emits only the orders it
changed; they are written idempotently per batch and the current table is the
per-order maximum over those writes, so a restart from the checkpoint neither
loses nor duplicates anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.state_jobs import ORDER_KEY, ORDER_RANK, typed_state
from ledgerlens.plans.typed import CURRENT_ORDERS_SQL, ORDER_COLUMNS
from ledgerlens.operators.state import latest_per_key
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import write_table
from ledgerlens.streaming.common import batch_writer, export_source, run_until_drained, stream_export


def start(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, file_glob: str | None = None,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = stream_export(spark, source_dir, "shop_orders", file_glob, max_files_per_trigger)
    names = ORDER_RANK + [c for c in ORDER_COLUMNS if c not in ORDER_RANK + ORDER_KEY]
    reduced = stream.select(*ORDER_COLUMNS).groupBy(*ORDER_KEY).agg(
        F.max(F.struct(*[F.col(c) for c in names])).alias("r")).select(
        *ORDER_KEY, *[F.col(f"r.{c}").alias(c) for c in names])
    writer = (reduced.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_state(spark: SparkSession, sink: str) -> DataFrame:
    emitted = spark.read.parquet(sink).select(*ORDER_COLUMNS)
    return typed_state(latest_per_key(emitted, ORDER_KEY, ORDER_RANK))


def latest_order_state_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the export until drained, write the current state and return it."""
    out = out_dir or run_folder(spark, "order_state_stream")
    run_until_drained(start(spark, export_source(base_dir, "shop_orders"), f"{out}/emitted", f"{out}/_checkpoint"))
    return spark.read.parquet(write_table(current_state(spark, f"{out}/emitted"), f"{out}/current"))


# Expected-result SQL (DuckDB): the drained stream equals the batch current state.
LATEST_ORDER_STATE_STREAM_SQL = CURRENT_ORDERS_SQL
