import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import star as ST


def test_dense_ids_survive_repartition(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 1000).alias("v"), (F.col("id") % 3).alias("g")).distinct()
    a = ST.dense_ids(df.repartition(13), ["v"], ["g"], 10).collect()
    by_group = {}
    for r in a:
        by_group.setdefault(r.g, []).append((r.v, r.id))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [i for _, i in pairs] == list(range(10, 10 + len(pairs)))


def test_new_members_follow_the_old_ones(spark):
    old = spark.createDataFrame([("a", "k", 7), ("a", "m", 8), ("b", None, 3)], "g string, v string, id int")
    members = spark.createDataFrame([("a", "c"), ("a", "m"), ("a", "z"), ("b", None), ("b", "x"), ("c", "q")],
                                    "g string, v string")
    got = {(r.g, r.v): r.id for r in ST.extend_ids(old, members, ["v"], ["g"], 100).collect()}
    assert got == {("a", "k"): 7, ("a", "m"): 8, ("a", "c"): 9, ("a", "z"): 10,
                   ("b", None): 3, ("b", "x"): 4, ("c", "q"): 100}


def test_ids_are_dense_over_many_partitions(spark):
    rows = spark.range(500).selectExpr("id % 3 AS part", "nullif(id, 7) AS value").repartition(7)
    got = ST.dense_ids(rows, ["value"], ["part"], 10).collect()
    for part in range(3):
        own = sorted((r for r in got if r["part"] == part), key=lambda r: (r["value"] is not None, r["value"] or 0))
        assert [r["id"] for r in own] == list(range(10, 10 + len(own)))
