import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import revenue_totals as RT
from ledgerlens.plans.load_quality import MONTH, with_month
from ledgerlens.sources.marketplace import read_exports
from tests.support import data_dir, spark_rows


def test_loads_one_by_one_and_again(spark, tmp_path):
    t = read_exports(spark, data_dir("odd"))
    want = spark_rows(RT.refresh_revenue_totals(spark, data_dir("odd")))
    bounds = ["2000-01-01", "2017-03-01", "2017-11-01", "2018-04-01", "2100-01-01"]
    parts = list(zip(bounds, bounds[1:]))
    for low, high in [*parts, parts[2]]:
        orders, lines = (t[n].where((F.col("ingested_at") >= F.lit(low)) & (F.col("ingested_at") < F.lit(high)))
                         for n in ("shop_orders", "order_lines"))
        RT.store_loads(str(tmp_path), orders, lines)
        months = with_month(orders).select(MONTH).union(with_month(lines).select(MONTH)).distinct().collect()
        RT.refresh(spark, str(tmp_path), t["merchants"], [r[0] for r in months])
    assert spark_rows(RT.totals_by_load(spark, str(tmp_path))) == want
