import pytest

from ledgerlens.plans import order_quality as OQ
from ledgerlens.plans import typed as TY
from tests.support import assert_same, data_dir, duck

CASES = [
    (OQ.dq_completeness, OQ.DQ_COMPLETENESS_SQL),
    (OQ.dq_uniqueness, OQ.DQ_UNIQUENESS_SQL),
    (OQ.dq_consistency, OQ.DQ_CONSISTENCY_SQL),
    (OQ.dq_timeliness, OQ.DQ_TIMELINESS_SQL),
    (OQ.dq_row_flags, OQ.DQ_ROW_FLAGS_SQL),
    (OQ.dq_scorecard, OQ.DQ_SCORECARD_SQL),
    (OQ.dq_overall_score, OQ.DQ_OVERALL_SCORE_SQL),
    (OQ.dq_violation_counts, OQ.DQ_VIOLATION_COUNTS_SQL),
    (OQ.dq_deadline_violations, OQ.DQ_DEADLINE_VIOLATIONS_SQL),
    (OQ.dq_validity, OQ.DQ_VALIDITY_SQL),
    (OQ.dq_validity_exceptions, OQ.DQ_VALIDITY_EXCEPTIONS_SQL),
    (OQ.dq_validity_breakdown, OQ.DQ_VALIDITY_BREAKDOWN_SQL),
    (TY.latest_order_state, TY.CURRENT_ORDERS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


def test_typed_orders_roundtrip(spark, tmp_path):
    base = data_dir("odd")
    out = TY.load_orders_typed(spark, base, str(tmp_path / "orders"))
    assert_same(out, duck(base), TY.TYPED_ORDERS_SQL)
    lines = TY.load_order_lines_typed(spark, base, str(tmp_path / "lines"))
    assert_same(lines, duck(base), TY.TYPED_LINES_SQL)
