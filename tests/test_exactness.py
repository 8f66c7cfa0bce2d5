"""Results that must not depend on size, plan choices or odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning as C
from ledgerlens.operators import outliers as O
from ledgerlens.operators import star as ST


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_dense_ids_have_no_gaps_over_many_partitions(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 2_000_000
        values = spark.range(n).select((F.col("id") * 7919 % 2_000_003).alias("v"), F.lit("extra").alias("more"))
        ids = ST.dense_ids(values, ["v"]).agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()
        assert tuple(ids) == (n, 0, n - 1)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_fuzzy_repair_is_the_same_in_blocks(spark, monkeypatch):
    values = spark.createDataFrame([("toyz",), ("gardn tools",), ("books",), ("zzz",), (None,)], "v string")
    lookup = spark.createDataFrame([("toys",), ("garden tools",), ("books",), ("tools",), ("a",)], "l string")
    whole = sorted(map(tuple, C.fuzzy_repair(values, "v", lookup, "l").collect()))
    monkeypatch.setattr(C, "MATCH_BLOCK", 1)
    assert sorted(map(tuple, C.fuzzy_repair(values, "v", lookup, "l").collect())) == whole
    assert [(v, b) for v, b, _, ok in whole if ok] == [("gardn tools", "garden tools")]


def test_reports_take_a_zero_median_and_an_empty_table(spark):
    free = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (9.0,)], "freight double")
    row = O.skew_profile(free, ["freight"]).first()
    assert row["median"] == 0 and row["mean_to_median"] is None
    assert O.iqr_report(free.limit(0), ["freight"]).count() <= 1


def test_mean_dates_do_not_overflow(spark):
    # Two dates whose seconds add up beyond a 64-bit number cannot exist, so the sum's type is checked.
    day = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([("a", day), ("a", day + dt.timedelta(seconds=3)), ("a", None)], "g string, t timestamp_ntz")
    filled = C.impute_timestamps_by_group(df, ["t"], "g")
    assert {r["t"] for r in filled.collect()} == {day, day + dt.timedelta(seconds=3), day + dt.timedelta(seconds=2)}
    assert "decimal" in filled._jdf.queryExecution().analyzed().toString().lower()
