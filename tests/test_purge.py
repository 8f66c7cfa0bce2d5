import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import key_graph as G
from ledgerlens.plans import cleaning_jobs as CJ
from ledgerlens.plans import purge_jobs as PJ
from tests.support import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_default_seeds_match_expected_sql(spark, scale):
    base = data_dir(scale)
    assert_same(PJ.purge_linked_rows(spark, base), duck(base), PJ.PURGE_LINKED_ROWS_SQL)


@pytest.mark.parametrize("cascade,seeds,prune", [
    (CJ.cascade_null_category, lambda: {"products": F.col(CJ.LABEL).isNull()}, ("shop_orders",)),
    (CJ.cascade_blocklist, lambda: {"merchants": F.col("seller_city").isin(*CJ.BLOCKLIST)}, ("shop_orders",)),
    (CJ.cascade_invalid_pattern, lambda: {"shoppers": PJ.default_seeds()["shoppers"]}, ()),
    (CJ.cascade_bad_chronology, lambda: {"shop_orders": F.expr(
        "order_delivered_carrier_date < order_purchase_timestamp")}, ()),
], ids=lambda x: getattr(x, "__name__", ""))
def test_one_delete_equals_each_cascade(spark, cascade, seeds, prune):
    base = data_dir("odd")
    want = {r["table_name"]: r["rows_removed"] for r in cascade(spark, base).collect() if r["rows_removed"]}
    got = PJ.purge_linked_rows(spark, base, seeds(), prune).groupBy("table_name").agg(F.sum("rows")).collect()
    assert dict(map(tuple, got)) == want


def test_no_remaining_row_names_a_removed_one(spark, tmp_path):
    base = data_dir("odd")
    removed = PJ.purge_linked_rows(spark, base, {"category_names": F.col(CJ.LABEL).startswith("b")},
                                   ("shop_orders", "products"), str(tmp_path))
    causes = {tuple(r) for r in removed.select("table_name", "cause").distinct().collect()}
    assert {("category_names", "seed"), ("products", "descendant"), ("order_lines", "descendant"),
            ("products", "childless")} <= causes
    kept = {t: spark.read.parquet(f"{tmp_path}/kept/{t}") for t in ("category_names", "products", "order_lines", "shop_orders")}
    gone = removed.where("table_name = 'category_names'")
    assert kept["products"].join(gone, F.col(CJ.LABEL) == F.col("row_key")).isEmpty()
    assert kept["products"].join(kept["order_lines"], "product_id", "left_anti").isEmpty()
    assert kept["shop_orders"].join(kept["order_lines"], "order_id", "left_anti").isEmpty()


def test_chains_and_wrong_tables(spark, tmp_path):
    tables = {"c": spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 99)], "c long, b long"),
              "b": spark.createDataFrame([(10, 100), (20, 200), (20, 100), (30, 200)], "b long, a long"),
              "a": spark.createDataFrame([(100,), (200,), (300,)], "a long")}
    references = [("c", "b", "b", "b"), ("b", "a", "a", "a")]
    marked = G.purge(tables, references, {"a": F.col("a") == 100}, ["a", "b"], str(tmp_path))
    got = {name: sorted(map(tuple, df.where("__cause IS NOT NULL").collect())) for name, df in marked.items()}
    # Both rows of b = 20 can be named, one of them is gone, so its children go and then the other.
    assert got == {"a": [(100, "seed"), (200, "childless"), (300, "childless")],
                   "b": [(10, 100, "descendant"), (20, 100, "descendant"), (20, 200, "childless"), (30, 200, "childless")],
                   "c": [(1, 10, "descendant"), (2, 20, "descendant")]}
    with pytest.raises(ValueError):
        G.purge(tables, references, {}, ["c"], str(tmp_path))
