"""Order lines validated as they arrive; bad lines are routed to quarantine.

Each micro-batch is checked against the complete parent tables (a
stream-static join on distinct parent keys) and split into passed lines and
quarantined lines with their reasons, both written idempotently per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.table_quality import QUARANTINE_INVALID_LINES_SQL, flag_line_rules
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import SCHEMAS, read_export
from ledgerlens.streaming.common import export_source, run_until_drained, split_writer, stream_export

LINE_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]


def start(spark: SparkSession, source_dir: str, parents_dir: str, sink: str, checkpoint: str,
          file_glob: str | None = None, max_files_per_trigger: int | None = None):
    lines = stream_export(spark, source_dir, "order_lines", file_glob, max_files_per_trigger)
    flagged = flag_line_rules(lines, read_export(spark, parents_dir, "shop_orders"),
                              read_export(spark, parents_dir, "products"),
                              read_export(spark, parents_dir, "merchants"))
    bad = F.size("reasons") > 0
    writer = split_writer({f"{sink}/quarantine": (bad, LINE_COLUMNS + ["reasons"]),
                           f"{sink}/passed": (~bad, LINE_COLUMNS)})
    return (flagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer)
            .trigger(availableNow=True).start())


def read_sink(spark: SparkSession, sink: str, part: str) -> DataFrame:
    cols = LINE_COLUMNS + (["reasons"] if part == "quarantine" else [])
    return spark.read.parquet(f"{sink}/{part}").select(*cols)


def line_validation_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the validation stream until drained; return the quarantine."""
    out = out_dir or run_folder(spark, "line_validation_stream")
    run_until_drained(start(spark, export_source(base_dir, "order_lines"), base_dir, f"{out}/out", f"{out}/_checkpoint"))
    return read_sink(spark, f"{out}/out", "quarantine")


# Expected-result SQL (DuckDB): the drained quarantine equals the batch quarantine.
LINE_VALIDATION_STREAM_SQL = QUARANTINE_INVALID_LINES_SQL
