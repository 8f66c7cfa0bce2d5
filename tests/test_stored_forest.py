from pyspark.sql import functions as F
from ledgerlens.plans import stored_forest as SF
from ledgerlens.plans.typed import typed_lines
from tests.support import data_dir


def test_stored_forest_flags_what_it_should(spark, tmp_path):
    base = data_dir("sf0.01")
    scored = SF.score_with_stored_forest(spark, base, out_dir=str(tmp_path)).cache()
    lines = typed_lines(spark, base)
    assert scored.count() == lines.count() and scored.where("score <= 0 OR score > 1 OR score IS NULL").isEmpty()
    share = scored.where("trained").agg(F.avg(F.col("flagged").cast("int"))).first()[0]
    assert abs(share - 0.02) <= 0.005
    median = spark.read.parquet(f"{tmp_path}/statistics").first()["price_median"]
    dear = SF.score_lines(lines, str(tmp_path)).where(F.col("price") > 10 * median)
    assert dear.count() and dear.agg(F.avg(F.col("flagged").cast("int"))).first()[0] >= 0.8


def test_without_past_lines_there_are_no_scores(spark, tmp_path):
    scored = SF.score_with_stored_forest(spark, data_dir("odd"), "1990-01-01", str(tmp_path))
    assert scored.count() and scored.where("trained OR score IS NOT NULL OR flagged IS NOT NULL").isEmpty()
