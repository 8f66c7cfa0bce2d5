import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import load_quality as LQ
from ledgerlens.plans import order_quality as OQ
from ledgerlens.plans import table_quality as TQ
from ledgerlens.sources.marketplace import read_exports
from tests.support import data_dir, spark_rows

COLUMNS = ["dimension", "score", "issues", "status"]


def test_scores_after_each_load_equal_full_runs(spark):
    base = data_dir("odd")
    t = read_exports(spark, base)
    scores = LQ.quality_by_load(spark, base).cache()
    months = sorted(r[0] for r in scores.select(LQ.MONTH).distinct().collect())
    assert len(months) > 6
    for month in (months[1], months[len(months) // 2], months[-1]):
        so_far = t | {name: LQ.with_month(t[name]).where(F.col(LQ.MONTH) <= month).drop(LQ.MONTH) for name in LQ.KEYS}
        after = scores.where(F.col(LQ.MONTH) == month)
        for table, card in (("shop_orders", OQ.order_scorecard(so_far["shop_orders"], t["shoppers"])),
                            ("order_lines", TQ.lines_card(so_far))):
            got = after.where(F.col("table_name") == table)
            assert spark_rows(got.select(*COLUMNS)) == spark_rows(card.select(*COLUMNS)), (month, table)
            assert {r["rows"] for r in got.collect()} == {so_far[table].count()}


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_loads_one_by_one_and_again(spark, tmp_path, order):
    base = data_dir("odd")
    t = read_exports(spark, base)
    fixed = [t[name] for name in ("shoppers", "products", "merchants")]
    want = spark_rows(LQ.quality_by_load(spark, base))
    bounds = ["2000-01-01", "2017-03-01", "2017-11-01", "2018-04-01", "2100-01-01"]
    parts = [(a, b) for a, b in zip(bounds, bounds[1:])]
    parts = parts + parts[1:2] if order == "forward" else parts[::-1]
    for low, high in parts:
        part = [t[name].where((F.col("ingested_at") >= F.lit(low)) & (F.col("ingested_at") < F.lit(high))) for name in LQ.KEYS]
        LQ.store_loads(str(tmp_path), *part, *fixed)
    assert spark_rows(LQ.score_loads(spark, str(tmp_path))) == want
