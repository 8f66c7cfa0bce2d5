"""An outlier forest that is grown once on past lines, stored as tables and used again.

The model has two tables: ``nodes`` with the trees, and ``statistics`` with one row, which
has what the measures are standardised by and the score above which a line is flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import forest as IF
from ledgerlens.operators import outliers as O
from ledgerlens.plans import outlier_jobs as OJ
from ledgerlens.plans.typed import typed_lines
from ledgerlens.session import run_folder
from ledgerlens.sources.marketplace import write_table

CUT = "2018-01-01 00:00:00"


def train_forest(lines: DataFrame, model: str, share: float = OJ.FOREST_SHARE, seed: int = 42) -> None:
    """Grow a forest on ``lines`` and write it to ``model``; without lines its statistics are null."""
    spark, stats = lines.sparkSession, OJ.measure_statistics(lines)
    nodes = spark.createDataFrame([], IF.NODE_SCHEMA)
    if stats["rows"]:
        features, names = OJ.with_features(lines, stats)
        nodes = spark.createDataFrame(IF.train(features, names, stats["rows"], OJ.FOREST_TREES, OJ.FOREST_SAMPLE,
                                               OJ.FOREST_HEIGHT, seed), IF.NODE_SCHEMA)
    write_table(nodes, f"{model}/nodes")
    limit = F.lit(None).cast("double")
    if stats["rows"]:
        scored = IF.score(features, names, _nodes(spark, model), OJ.FOREST_SAMPLE)
        limit = F.lit(scored.agg(F.percentile_approx("score", 1.0 - share, O.APPROX_ACCURACY)).first()[0])
    values = [F.lit(v).cast("long" if k == "rows" else "double").alias(k) for k, v in stats.items()]
    write_table(spark.range(1).select(*values, limit.alias("limit")), f"{model}/statistics")


def _nodes(spark: SparkSession, model: str):
    """The trees: at most a few hundred nodes each."""
    return spark.read.parquet(f"{model}/nodes").toPandas()


def score_lines(lines: DataFrame, model: str) -> DataFrame:
    """``lines`` with ``score`` and ``flagged`` by the stored model, whatever other lines there are."""
    spark = lines.sparkSession
    stats = spark.read.parquet(f"{model}/statistics").first().asDict()
    if not stats["rows"]:
        return lines.withColumns({"score": F.lit(None).cast("double"), "flagged": F.lit(None).cast("boolean")})
    features, names = OJ.with_features(lines, stats)
    return IF.score(features, names, _nodes(spark, model), OJ.FOREST_SAMPLE).drop(*names) \
        .withColumn("flagged", F.col("score") > stats["limit"])


def score_with_stored_forest(spark: SparkSession, base_dir: str, cut: str = CUT, out_dir: str | None = None) -> DataFrame:
    """Train on the lines that arrived before ``cut``, then score all lines with what was stored."""
    model = out_dir or run_folder(spark, "outlier_forest")
    past = F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz")
    lines = typed_lines(spark, base_dir)
    train_forest(lines.where(past), model)
    return score_lines(lines, model).select(*OJ.ID_COLUMNS, past.alias("trained"), "score", "flagged")
