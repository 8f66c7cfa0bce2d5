"""Shared pieces of the streaming jobs: stream sources with declared schemas
and idempotent micro-batch sinks.

A micro-batch is written to ``<sink>/batch=<id>`` with overwrite, so when a
restarted query replays the last uncommitted batch from its checkpoint, the
replay replaces the partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.marketplace import SCHEMAS, export_path


def export_source(base_dir: str, name: str) -> str:
    """What to stream to read one export, be it a single file or a folder of files.

    The file source takes a single file only as the match of a pattern."""
    return export_path(base_dir, f"{{{name}}}")


def stream_export(spark: SparkSession, source_dir: str, name: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one export from ``source_dir`` with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_writer(sink: str):
    """A foreachBatch function writing each micro-batch idempotently."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def split_writer(sinks: dict[str, tuple[str, object]]):
    """foreachBatch writing filtered parts of a micro-batch to several sinks."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for path, (cond, cols) in sinks.items():
                df.where(cond).select(*cols).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            df.unpersist()
    return write


def run_until_drained(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
