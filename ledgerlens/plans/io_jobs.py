"""CSV exchange of the exports and reloading of written scorecards.

``csv_round_trip`` writes the six exports as CSV (header, ``NA`` for missing)
and reads them back with the declared schemas, comparing an order-independent
checksum of every row (a sum of row hashes: one aggregate, no shuffle).  Text
that is literally ``NA`` comes back missing, as it does for any reader that
honours the null token; those cells are counted.

``load_scorecards`` stacks the per-table scorecards written by the
assessment, skipping tables whose folder is missing or lacks the dimension
and score columns, and tags each row with its table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.table_quality import assess_marketplace_quality
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import CSV_NULL_TOKEN, TABLES, read_export, write_table


def _checksum(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).alias("sum"))


def csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per export: rows written, rows read, whether every row came back equal,
    and text cells equal to the null token (which read back as missing)."""
    out = out_dir or run_folder(spark, "csv_exchange")
    parts = []
    for name in TABLES:
        table = read_export(spark, base_dir, name)
        write_table(table, f"{out}/{name}.csv", fmt="csv")
        back = read_export(spark, out, name, fmt="csv")
        texts = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
        token = table.agg(F.count_if(F.lit(False) if not texts else
                                     reduce(lambda a, b: a | b, [F.col(c) == CSV_NULL_TOKEN for c in texts]))
                          .alias("token_rows"))
        a, b = _checksum(table), _checksum(back)
        parts.append(a.crossJoin(b.select(F.col("rows").alias("rows_read"), F.col("sum").alias("sum_read")))
                     .crossJoin(token).select(
                         F.lit(name).alias("table_name"), F.col("rows").alias("rows_written"), "rows_read",
                         ((F.col("rows") == F.col("rows_read")) & (F.col("sum") == F.col("sum_read"))).alias("identical"),
                         F.col("token_rows").cast("long").alias("null_token_rows")))
    return reduce(lambda x, y: x.unionByName(y), parts)


SCORECARD_COLUMNS = ("dimension", "score", "issues", "status", "details")


def read_scorecards(spark: SparkSession, folder: str, tables=TABLES) -> DataFrame:
    """Stack the scorecards under ``folder/scorecards/table_name=<t>``."""
    frames = []
    for t in tables:
        try:
            card = spark.read.parquet(f"{folder}/scorecards/table_name={t}")
        except AnalysisException:
            continue
        if not {"dimension", "score"} <= set(card.columns):
            continue
        frames.append(card.select(F.lit(t).alias("table_name"),
                                  *[F.col(c) if c in card.columns else F.lit(None).alias(c) for c in SCORECARD_COLUMNS]))
    if not frames:
        return spark.createDataFrame([], "table_name string, dimension string, score double, issues long, "
                                         "status string, details string")
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_scorecards(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assess the six exports, then reload the written scorecards."""
    out = out_dir or run_folder(spark, "scorecards")
    assess_marketplace_quality(spark, base_dir, out)
    return read_scorecards(spark, out)
