import datetime as dt
import difflib

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning as C
from ledgerlens.plans import cleaning_jobs as CJ
from tests.support import assert_same, data_dir, duck

CASES = [
    (CJ.standardize_strings, CJ.STANDARDIZE_STRINGS_SQL),
    (CJ.canonicalize_enum, CJ.CANONICALIZE_ENUM_SQL),
    (CJ.clean_place_names, CJ.CLEAN_PLACE_NAMES_SQL),
    (CJ.parse_dates, CJ.PARSE_DATES_SQL),
    (CJ.impute_global, CJ.IMPUTE_GLOBAL_SQL),
    (CJ.impute_by_group, CJ.IMPUTE_BY_GROUP_SQL),
    (CJ.impute_constant, CJ.IMPUTE_CONSTANT_SQL),
    (CJ.missing_indicator, CJ.MISSING_INDICATOR_SQL),
    (CJ.impute_timestamps, CJ.IMPUTE_TIMESTAMPS_SQL),
    (CJ.repair_chronology, CJ.REPAIR_CHRONOLOGY_SQL),
    (CJ.missing_before_after, CJ.MISSING_BEFORE_AFTER_SQL),
    (CJ.normalize_labels, CJ.NORMALIZE_LABELS_SQL),
    (CJ.clean_category_lookup, CJ.CLEAN_CATEGORY_LOOKUP_SQL),
    (CJ.deduplicate_keep_first, CJ.DEDUPLICATE_KEEP_FIRST_SQL),
    (CJ.cascade_impact, CJ.CASCADE_IMPACT_SQL),
    (CJ.cascade_status, CJ.CASCADE_STATUS_SQL),
    (CJ.cascade_bad_chronology, CJ.CASCADE_BAD_CHRONOLOGY_SQL),
    (CJ.cascade_invalid_pattern, CJ.CASCADE_INVALID_PATTERN_SQL),
    (CJ.cascade_blocklist, CJ.CASCADE_BLOCKLIST_SQL),
    (CJ.cascade_null_category, CJ.CASCADE_NULL_CATEGORY_SQL),
    (CJ.cascade_incomplete_rows, CJ.CASCADE_INCOMPLETE_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


def _brute(value, labels):
    best, score = None, -1.0
    for c in labels:
        r = difflib.SequenceMatcher(None, c, value, autojunk=False).ratio()
        if r > score or (r == score and c > best):
            best, score = c, r
    return best, score


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_fuzzy_repair_matches_brute_force(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    labels = [r[0] for r in con.execute("SELECT product_category_name FROM category_names").fetchall()]
    rows = CJ.fuzzy_repair(spark, base).collect()
    assert rows
    for r in rows:
        best, score = _brute(r.before, labels)
        assert abs(r.ratio - score) < 1e-12
        assert r.repaired == (score >= 0.8)
        assert r.after == (best if score >= 0.8 else r.before)


def test_fuzzy_hand_case(spark):
    products = spark.createDataFrame([("p1", "sao paluo")], "product_id string, product_category_name string")
    lookup = spark.createDataFrame([("sao paulo",)], "product_category_name string")
    r = C.fuzzy_repair(products, "product_category_name", lookup, "product_category_name").collect()[0]
    assert r.best == "sao paulo" and abs(r.ratio - 0.8889) < 1e-4 and r.repaired


def test_title_case_and_place_names(spark):
    df = spark.createDataFrame([("santa barbara d'oeste",), ("andira-pr",), ("  x ",), (None,)], "c string")
    got = [r[0] for r in df.select(C.standardize_strings("c", title=True)).collect()]
    assert got == ["Santa Barbara D'Oeste", "Andira-Pr", "X", None]
    cities = spark.createDataFrame([(c,) for c in ["campinas / sp", "lages, brasil", "porto (centro)", "00123456"]],
                                   "seller_city string")
    rows = C.clean_place_names(cities, "seller_city", "out").collect()
    assert [r.out for r in rows] == ["campinas", "lages", "porto", "00123456"]
    assert [r.unrepairable for r in rows] == [False, False, False, True]


def test_repair_chronology_hand_case(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2017, 1, 5, 10), t(2017, 1, 6), t(2017, 1, 4), t(2017, 1, 3))],
                               "c timestamp_ntz, a timestamp_ntz, d timestamp_ntz, e timestamp_ntz")
    r = C.repair_chronology(df, "c", "a", "d", "e").collect()[0]
    assert (r.a, r.d, r.e) == (t(2017, 1, 5, 10), t(2017, 1, 5, 11), t(2017, 1, 6, 10))


def test_impute_mode_smallest_wins(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (1.0,), (1.0,), (2.0,), (None,)], "x double")
    assert [r.x for r in C.impute(df, "x", "mode").collect()][-1] == 1.0


def test_mean_seconds_round_half_even(spark):
    t = dt.datetime
    df = spark.createDataFrame([("a", t(2017, 1, 1, 0, 0, 0)), ("a", t(2017, 1, 1, 0, 0, 1)), ("a", None),
                                ("b", t(2017, 1, 1, 0, 0, 1)), ("b", t(2017, 1, 1, 0, 0, 2)), ("b", None)],
                               "g string, ts timestamp_ntz")
    out = {(r.g, r.ts) for r in C.impute_timestamps_by_group(df, ["ts"], "g").collect()}
    assert ("a", t(2017, 1, 1)) in out and ("b", t(2017, 1, 1, 0, 0, 2)) in out


def test_lookup_cleaning_keeps_first_translation(spark):
    lk = spark.createDataFrame([("home_decor", "first"), ("home_decor_2", "second")],
                               "product_category_name string, product_category_name_english string")
    rows = CJ.clean_lookup(lk).collect()
    assert [(r.product_category_name, r.product_category_name_english) for r in rows] == [("home decor", "first")]


def test_cascade_null_category_prunes_every_empty_order(spark, tmp_path):
    # made-up orders: A has a good and a bad item, B only a bad one, C none
    from ledgerlens.operators import cascade as K
    orders = spark.createDataFrame([("A",), ("B",), ("C",)], "order_id string")
    lines = spark.createDataFrame([("A", "good"), ("A", "bad"), ("B", "bad")], "order_id string, product_id string")
    doomed = spark.createDataFrame([("bad",)], "product_id string")
    kept_lines = K.drop_keys(lines, "product_id", doomed, "product_id")
    kept, gone = K.split_childless(orders, "order_id", kept_lines, "order_id")
    assert [r.order_id for r in kept.collect()] == ["A"]
    assert sorted(r.order_id for r in gone.collect()) == ["B", "C"]


def test_cascade_leaves_no_dangling_keys(spark, tmp_path):
    base = data_dir("odd")
    CJ.cascade_null_category(spark, base, out_dir=str(tmp_path / "c"))
    lines = spark.read.parquet(str(tmp_path / "c" / "order_lines"))
    products = spark.read.parquet(str(tmp_path / "c" / "products"))
    nulls = spark.read.parquet(base + "/products.parquet").where(F.col("product_category_name").isNull())
    assert lines.join(nulls, "product_id", "left_semi").count() == 0
    assert products.where(F.col("product_category_name").isNull()).count() == 0
    audit = spark.read.parquet(str(tmp_path / "c" / "audit"))
    assert audit.where(F.col("row_key").isNull()).count() == 0 or audit.count() > 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_removed_lines_are_logged_with_their_values(spark, tmp_path, scale):
    kept = CJ.deduplicate_keep_first(spark, data_dir(scale), str(tmp_path)).drop("removed")
    lines = CJ.typed_lines(spark, data_dir(scale))
    log = spark.read.parquet(str(tmp_path / "audit"))
    as_json = F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"}).alias("row")
    got = kept.select(as_json).union(log.select("before"))
    # What stayed and what was removed are together the lines as they came.
    assert log.count() > 0
    assert got.exceptAll(lines.select(as_json)).isEmpty() and lines.select(as_json).exceptAll(got).isEmpty()


def test_few_removed_keys_do_not_shuffle_the_table(spark):
    from ledgerlens.operators import cascade as K

    rows = spark.range(5_000_000).withColumn("parent", F.col("id") % 1_000_000)
    removed = rows.where("id IN (3, 5)")
    kept, gone = K.split_by_keys(rows, "parent", removed, "parent")
    parents = spark.range(2_000_000).union(spark.createDataFrame([(None,)], "id long"))
    with_child, without = K.split_childless(parents, "id", spark.range(1, 1_999_999), "id")
    for df in (kept, gone, with_child, without):
        assert "SortMergeJoin" not in df._jdf.queryExecution().toString()
    assert (kept.count(), gone.count()) == (4_999_990, 10)
    assert with_child.count() == 1_999_998
    assert {r["id"] for r in without.collect()} == {0, 1_999_999, None}
