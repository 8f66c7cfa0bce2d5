import pytest

from ledgerlens.plans import table_quality as TQ
from tests.support import assert_same, data_dir, duck

CASES = [
    (TQ.dq_scorecard_lines, TQ.DQ_SCORECARD_LINES_SQL),
    (TQ.dq_scorecard_products, TQ.DQ_SCORECARD_PRODUCTS_SQL),
    (TQ.dq_scorecard_shoppers, TQ.DQ_SCORECARD_SHOPPERS_SQL),
    (TQ.dq_scorecard_merchants, TQ.DQ_SCORECARD_MERCHANTS_SQL),
    (TQ.dq_scorecard_category, TQ.DQ_SCORECARD_CATEGORY_SQL),
    (TQ.dq_comparison_pivot, TQ.DQ_COMPARISON_PIVOT_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


def test_assessment_writes_outputs(spark, tmp_path):
    base = data_dir("odd")
    cards = TQ.assess_marketplace_quality(spark, base, str(tmp_path / "a"))
    assert cards.count() == 25
    assert spark.read.parquet(str(tmp_path / "a" / "comparison")).count() == 5
    assert spark.read.parquet(str(tmp_path / "a" / "overall")).count() == 6
    scores = [r.score for r in cards.collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)
