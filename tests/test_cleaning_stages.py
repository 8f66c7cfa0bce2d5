import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import cleaning_jobs as CJ
from ledgerlens.plans import cleaning_stages as CS
from tests.support import assert_same, data_dir, duck

CASES = [
    (CS.clean_orders_stage, CS.CLEAN_ORDERS_STAGE_SQL),
    (CS.clean_places_stage, CS.CLEAN_PLACES_STAGE_SQL),
    (CJ.audit_summary, CS.AUDIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


def test_audit_log_entries_equal_changed_cells(spark):
    base = data_dir("odd")
    at = dt.datetime(2020, 1, 1)
    log = CJ.audit_log(spark, base, logged_at=at)
    assert log.where(F.col("before").eqNullSafe(F.col("after"))).count() == 0
    assert log.where(F.col("logged_at") != F.lit(at)).count() == 0
    changed = CJ.clean_place_names(spark, base).where(~F.col("city_before").eqNullSafe(F.col("seller_city"))).count()
    assert log.where(F.col("step") == "clean_seller_city").count() == changed


def test_category_stage_consistency(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "cat")
    survivors = CS.repair_categories_stage(spark, base, out_dir=out)
    repaired = CJ.fuzzy_repair(spark, base)
    report = {r.table_name: r for r in CJ.cascade_rare_category(spark, base, out_dir=str(tmp_path / "rare")).collect()}
    assert survivors.count() == report["products"].rows_after
    lookup = spark.read.parquet(out + "/lookup")
    promoted = CJ.promote_unknown_values(spark, base).where("promoted")
    assert lookup.count() == 71 + promoted.count()
    fixed = repaired.where("repaired").select("product_id", "after")
    assert fixed.join(survivors, "product_id").where(F.col("after") != F.col("product_category_name")).count() == 0


def test_place_stage_audits_collapsed_rows(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path / "places")
    cleaned = CS.clean_places_stage(spark, base, out_dir=out).count()
    steps = {r.step: r["count"] for r in spark.read.parquet(out + "/audit").where("row_key is not null")
             .where("step = 'collapse_repeats' or reason = 'block-listed city'").groupBy("step").count().collect()}
    merchants = spark.read.parquet(f"{base}/merchants.parquet")
    nameless = merchants.where("seller_id is null")
    assert steps["collapse_repeats"] > 0
    assert (merchants.count() - cleaned - sum(steps.values())
            == nameless.count() - spark.read.parquet(out + "/merchants").where("seller_id is null").count())
