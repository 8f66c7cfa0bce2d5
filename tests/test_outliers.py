import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import outliers as O
from ledgerlens.plans import outlier_jobs as OJ
from tests.support import assert_same, data_dir, duck

CASES = [
    (OJ.skew_profile, OJ.SKEW_PROFILE_SQL),
    (OJ.outliers_iqr, OJ.OUTLIERS_IQR_SQL),
    (OJ.outliers_zscore, OJ.OUTLIERS_ZSCORE_SQL),
    (OJ.outliers_modified_zscore, OJ.OUTLIERS_MODIFIED_ZSCORE_SQL),
    (OJ.outliers_top_k, OJ.OUTLIERS_TOP_K_SQL),
    (OJ.product_features, OJ.PRODUCT_FEATURES_SQL),
    (OJ.standardize_features, OJ.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql)


X = [1.0, 2.0, 3.0, 4.0, 10.0, 50.0]


def test_hand_cases(spark):
    df = spark.createDataFrame([(v, 5.0) for v in X], "x double, c double")
    skew = O.skew_profile(df, ["x"]).collect()[0]
    assert skew.median == 3.5 and math.isclose(skew.skewness, 2.3067, abs_tol=1e-4)
    iqr = O.iqr_report(df, ["x"], 1.5).collect()[0]
    assert (iqr.q1, iqr.q3, iqr.upper, iqr.flagged) == (2.25, 8.5, 17.875, 1)
    mz = O.modified_zscore_report(df, ["x", "c"]).collect()
    assert len(mz) == 1 and mz[0].mad == 2.0 and mz[0].flagged == 1
    flagged = df.withColumn("f", F.col("x") == 50.0)
    out = {r.x if r.x != 48.0 else 50.0: r.x for r in O.winsorize_flagged(
        flagged.withColumn("orig", F.col("x")), ["x"], "f").select("orig", "x").collect()}
    rows = O.winsorize_flagged(flagged.withColumn("orig", F.col("x")), ["x"], "f").select("orig", "x").collect()
    clipped = {r.orig: r.x for r in rows}
    assert math.isclose(clipped[50.0], 48.0) and clipped[1.0] == 1.0 and out


def _rank_ok(values, q, p, tol):
    values = sorted(values)
    n = len(values)
    exact = p * (n - 1)
    lo = min(i for i, v in enumerate(values) if v == q)
    hi = max(i for i, v in enumerate(values) if v == q)
    return lo - tol * n - 1 <= exact <= hi + tol * n + 1


def test_approximate_quantiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    lines = OJ.typed_lines(spark, base)
    vals = {c: [r[0] for r in lines.select(c).where(F.col(c).isNotNull()).collect()] for c in OJ.MEASURES}
    rows = OJ.price_quantiles_approx(spark, base).collect()
    assert len(rows) == 14
    for r in rows:
        assert _rank_ok(vals[r.column_name], r.value, r.pct / 100, 0.001)
    for r in OJ.outliers_iqr_approx(spark, base).collect():
        v = vals[r.column_name]
        assert _rank_ok(v, r.q1, 0.25, 0.001) and _rank_ok(v, r.q3, 0.75, 0.001)
        assert r.flagged == sum(1 for x in v if x < r.lower or x > r.upper)


def test_isolation_forest_flags_two_percent_and_the_dearest(spark):
    base = data_dir("sf0.01")
    scored = OJ.outliers_isolation_forest(spark, base).collect()
    share = sum(r.flagged for r in scored) / len(scored)
    assert abs(share - 0.02) <= 0.005
    assert all(0.0 < r.score <= 1.0 for r in scored)
    lines = OJ.typed_lines(spark, base)
    median = lines.agg(F.median("price")).first()[0]
    dear = lines.withColumn("rn", F.lit(1)).where(F.col("price") > 10 * median)
    flagged = OJ.outliers_isolation_forest(spark, base).where("flagged")
    hit = dear.join(flagged, ["order_id", "order_item_id", "ingested_at"], "left_semi").count()
    assert dear.count() == 0 or hit / dear.count() >= 0.8


def test_consensus_law(spark):
    base = data_dir("odd")
    rows = OJ.outliers_consensus(spark, base).collect()
    for r in rows:
        if r.iqr_flag and r.mz_flag:
            assert r.outlier
        if not r.iqr_flag and not r.mz_flag:
            assert not r.outlier
    card = {r.method: r for r in OJ.outliers_scorecard(spark, base).collect()}
    assert card["Combined"].flagged == sum(r.outlier for r in rows)


def _brute_lof(points, k):
    import numpy as np
    X = np.array(points)
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(D, np.inf)
    kd = np.sort(D, axis=1)[:, k - 1]
    neigh = [np.flatnonzero(D[i] <= kd[i]) for i in range(len(X))]
    lrd = np.array([1 / (1e-10 + np.mean(np.maximum(kd[nb], D[i, nb]))) for i, nb in enumerate(neigh)])
    return [float(np.mean(lrd[nb]) / lrd[i]) for i, nb in enumerate(neigh)]


def test_lof_matches_brute_force_with_repeats(spark):
    import numpy as np
    from ledgerlens.operators.lof import lof_scores
    rng = np.random.default_rng(7)
    pts = np.round(np.concatenate([rng.normal(0, 1, (200, 2)), rng.normal(5, 0.2, (30, 2)), [[15, -3]]]), 1)
    pts = np.concatenate([pts, pts[:25]]).tolist()
    df = spark.createDataFrame([tuple(p) for p in pts], "x double, y double")
    got = {(r.x, r.y): r.lof for r in lof_scores(df, "x", "y", 20).collect()}
    tiled = {(r.x, r.y): r.lof for r in lof_scores(df, "x", "y", 5, tile_points=12).collect()}
    for p, want, want_few in zip(pts, _brute_lof(pts, 20), _brute_lof(pts, 5)):
        assert math.isclose(got[tuple(p)], want, rel_tol=1e-9)
        assert math.isclose(tiled[tuple(p)], want_few, rel_tol=1e-9)


def test_lof_stores_points_and_not_their_neighbours(spark):
    from pathlib import Path

    from ledgerlens.operators.lof import lof_scores
    from ledgerlens.session import checkpoint_root
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "ledgerlens"
    before = set(folder.glob("cut-*"))
    points = spark.range(900).selectExpr("(id * 7919 % 1009) / 10 AS x", "(id * 104729 % 997) / 10 AS y")
    assert lof_scores(points, "x", "y", 20, tile_points=100).count() == 900
    stored = [spark.read.parquet(str(path)).count() for path in set(folder.glob("cut-*")) - before]
    assert stored and max(stored) <= 3 * 900


def test_lof_job_flags_top_five_percent(spark):
    rows = OJ.outliers_lof(spark, data_dir("odd")).collect()
    share = sum(r.flagged for r in rows) / len(rows)
    # strictly above the interpolated 95th percentile: at most 5 % plus one row
    assert 0.0 < share <= 0.05 + 1.0 / len(rows)
    assert len(rows) == OJ.typed_lines(spark, data_dir("odd")).count()


def test_exact_percentile_narrows_down_to_the_same_value(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    values = [float(v) for v in np.concatenate([rng.normal(0, 1, 4000), np.full(1500, 0.25)])]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
    for share in (0.0, 0.3, 0.5, 0.6, 0.95, 1.0):
        assert math.isclose(O.exact_percentile(df, "v", share, held=100), np.quantile(values, share), abs_tol=1e-12)
    assert O.exact_percentile(df.limit(0), "v", 0.5) is None
