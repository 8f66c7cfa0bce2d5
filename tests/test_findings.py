import json
from collections import Counter
from ledgerlens.plans import cleaning_jobs as CJ
from ledgerlens.plans import findings as FI
from ledgerlens.plans import order_quality as OQ
from tests.support import assert_same, data_dir, duck


def test_findings_agree_with_cells_and_the_order_report(spark):
    base = data_dir("odd")
    found = FI.dq_audit_findings_all_tables(spark, base).collect()
    cells = FI.dq_validity_exceptions_all_tables(spark, base).collect()
    per_column = Counter((c.table_name, c.column_name) for c in cells)
    assert per_column == {(f.table_name, f.column_name): f.issues for f in found if f.dimension == "Validity"}
    assert all((c.value is None) == (c.column_name in ("price", "freight_value")) for c in cells)
    orders = [tuple(f)[1:] for f in found if f.table_name == "shop_orders"]
    assert sorted(orders, key=lambda f: f[-1]) == sorted(
        (tuple(f) for f in OQ.dq_audit_findings(spark, base).collect()), key=lambda f: f[-1])


def test_invalid_cells_of_made_up_shoppers(spark):
    # Rows made up for this test.
    df = spark.createDataFrame([("a", "Rio 3", "RJ"), ("a", "Rio 3", "RJ"), ("b", None, "xx"), ("c", "Rio", "SP")],
                               "customer_id string, customer_city string, customer_state string")
    got = FI.invalid_cells(df, "shoppers", OQ.shopper_invalid_cells()).collect()
    assert sorted(tuple(r) for r in got) == [("shoppers", "a", None, "customer_city", "Rio 3", None)] * 2 + [
        ("shoppers", "b", None, "customer_state", "xx", None)]


def test_documents_repeat_the_order_document(spark):
    base = data_dir("odd")
    docs = {r.table_name: r for r in FI.dq_scorecard_documents(spark, base).collect()}
    assert len(docs) == 6
    order = json.loads(OQ.dq_scorecard_document(spark, base).first().document)
    assert json.loads(docs["shop_orders"].document) == order
    for name, r in docs.items():
        doc = json.loads(r.document)
        assert (doc["rows"], doc["columns"], doc["overall_score"]) == (r.row_count, r.column_count, r.overall_score)
        assert ("timeliness" in doc["dimensions"]) == (name == "shop_orders")


def test_dry_run_of_shoppers_and_products(spark):
    base = data_dir("odd")
    assert_same(CJ.cascade_impact_shoppers_products(spark, base), duck(base), CJ.CASCADE_IMPACT_SHOPPERS_PRODUCTS_SQL)
