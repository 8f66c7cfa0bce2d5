from pyspark.sql import functions as F

from ledgerlens.plans import io_jobs as IO
from ledgerlens.sources.marketplace import read_export
from tests.support import data_dir


def test_csv_round_trip_is_exact(spark, tmp_path):
    base = data_dir("odd")
    rows = {r.table_name: r for r in IO.csv_round_trip(spark, base, str(tmp_path / "csv")).collect()}
    assert len(rows) == 6
    for name, r in rows.items():
        assert r.rows_written == r.rows_read
        assert r.identical or r.null_token_rows > 0, name
    padded = read_export(spark, str(tmp_path / "csv"), "shoppers", fmt="csv").where(
        F.col("customer_city").rlike("^\\s|\\s$"))
    assert padded.count() == read_export(spark, base, "shoppers").where(
        F.col("customer_city").rlike("^\\s|\\s$")).count()


def test_load_scorecards_skips_missing_tables(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "s")
    cards = IO.load_scorecards(spark, base, out)
    assert cards.count() == 25
    partial = IO.read_scorecards(spark, out, tables=("shop_orders", "no_such_table"))
    assert partial.count() == 5 and {r.table_name for r in partial.collect()} == {"shop_orders"}
