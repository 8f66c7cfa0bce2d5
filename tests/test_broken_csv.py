from pyspark.sql.types import StructType

from ledgerlens.plans.typed import load_orders_csv
from ledgerlens.sources.broken_csv import read_csv_lines

# The lines are made up for the test; some are broken on purpose.
LINES = {'"a","b"': None, '"1",': ("1", None), '"2",""': ("2", ""), ',': (None, None), '"x ""y"", z"," w "': ('x "y", z', " w "),
         "3,plain": ("3", "plain"), '"4"': None, '"5","6","7"': None, '"8","9': None, '\\"10,"\\"': None, "": None,
         '"11\\","é"': ("11\\", "é")}


def test_good_lines_are_parsed_and_broken_ones_kept(spark, tmp_path):
    lines = [line for line in LINES if line != '"a","b"']
    for i in range(2):  # two files, each with a header
        (tmp_path / f"{i}.csv").write_text("\n".join(["a,b", *lines[i::2]]) + "\n", encoding="utf-8")
    got = read_csv_lines(spark, str(tmp_path), StructType.fromDDL("a string, b string")).collect()
    want = [(*LINES[x], None) if LINES[x] else (None, None, x) for x in lines]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_orders_are_typed_and_quarantined(spark, tmp_path):
    header = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,"
              "order_delivered_customer_date,order_estimated_delivery_date")
    good = '"o","c","shipped","2017-01-02 03:04:05",,"01/31/2017 10:00","n/a",""'
    (tmp_path / "orders.csv").write_text(f'{header}\n{good}\n"o2","c"\n', encoding="utf-8")
    load_orders_csv(spark, str(tmp_path / "orders.csv"), str(tmp_path / "out"))
    orders = spark.read.parquet(str(tmp_path / "out" / "orders")).collect()
    assert [str(x) for x in orders[0]] == ["o", "c", "shipped", "2017-01-02 03:04:05", "None", "2017-01-31 10:00:00", "None", "None"]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()] == [('"o2","c"',)]
