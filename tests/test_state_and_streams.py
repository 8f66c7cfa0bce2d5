from pyspark.sql import functions as F

from ledgerlens.plans import order_quality as OQ
from ledgerlens.plans import state_jobs as SJ
from ledgerlens.plans import table_quality as TQ
from ledgerlens.plans import typed as TY
from ledgerlens.sources.marketplace import TABLES, read_export
from ledgerlens.streaming import line_validation as LV
from ledgerlens.streaming import order_quality as OQS
from ledgerlens.streaming import order_state as OS
from ledgerlens.streaming import order_timeliness as OT
from ledgerlens.streaming.common import run_until_drained
from tests.support import assert_same, data_dir, duck, spark_rows


def _stage(spark, df, folder, parts=3):
    # rows arrive out of order: shuffle them by a hash into several files
    df.repartition(parts, F.xxhash64(*df.columns)).write.mode("append").parquet(folder)


def test_quarantine_matches_sql(spark, tmp_path):
    base = data_dir("odd")
    assert_same(TQ.quarantine_invalid_lines(spark, base, str(tmp_path / "q")), duck(base),
                TQ.QUARANTINE_INVALID_LINES_SQL)


def test_upsert_equals_latest_state(spark, tmp_path):
    base = data_dir("odd")
    assert_same(SJ.upsert_order_state(spark, base, str(tmp_path / "t")), duck(base), TY.CURRENT_ORDERS_SQL)


def test_order_state_stream_survives_restart(spark, tmp_path):
    base = data_dir("odd")
    raw = read_export(spark, base, "shop_orders")
    newer, older = raw.where(F.col("ingested_at") >= "2017-06-01"), raw.where(F.col("ingested_at") < "2017-06-01")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _stage(spark, newer, src)
    run_until_drained(OS.start(spark, src, out + "/emitted", out + "/ck", max_files_per_trigger=1))
    _stage(spark, older, src)
    run_until_drained(OS.start(spark, src, out + "/emitted", out + "/ck", max_files_per_trigger=1))
    run_until_drained(OS.start(spark, src, out + "/emitted", out + "/ck", max_files_per_trigger=1))
    assert_same(OS.current_state(spark, out + "/emitted"), duck(base), TY.CURRENT_ORDERS_SQL)


def test_line_validation_stream_survives_restart(spark, tmp_path):
    base = data_dir("odd")
    lines = read_export(spark, base, "order_lines")
    first, second = lines.where(F.col("ingested_at") < "2017-06-01"), lines.where(F.col("ingested_at") >= "2017-06-01")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _stage(spark, first, src)
    run_until_drained(LV.start(spark, src, base, out + "/sink", out + "/ck", max_files_per_trigger=1))
    _stage(spark, second, src)
    run_until_drained(LV.start(spark, src, base, out + "/sink", out + "/ck", max_files_per_trigger=1))
    quarantine = LV.read_sink(spark, out + "/sink", "quarantine")
    passed = LV.read_sink(spark, out + "/sink", "passed")
    assert quarantine.count() + passed.count() == lines.count()
    assert_same(quarantine, duck(base), TQ.QUARANTINE_INVALID_LINES_SQL)


def test_order_quality_stream_survives_restart(spark, tmp_path):
    base = data_dir("odd")
    raw = read_export(spark, base, "shop_orders")
    first, second = raw.where(F.col("ingested_at") < "2017-06-01"), raw.where(F.col("ingested_at") >= "2017-06-01")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _stage(spark, first, src)
    run_until_drained(OQS.start(spark, src, base, out + "/keys", out + "/ck", max_files_per_trigger=1))
    _stage(spark, second, src)
    run_until_drained(OQS.start(spark, src, base, out + "/keys", out + "/ck", max_files_per_trigger=1))
    live = OQS.scorecard_from_sink(spark, out + "/keys").select("dimension", "score", "issues", "status")
    batch = OQ.dq_scorecard(spark, base).select("dimension", "score", "issues", "status")
    assert spark_rows(live) == spark_rows(batch)


def test_order_timeliness_stream_survives_restart(spark, tmp_path):
    base = data_dir("odd")
    raw = read_export(spark, base, "shop_orders")
    early = F.col("ingested_at") < "2017-06-01"
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for part in (raw.where(early), raw.where(~early)):
        _stage(spark, part, src)
        run_until_drained(OT.start(spark, src, out + "/sink", out + "/ck", max_files_per_trigger=1))
    counts = OT.day_counts(spark, out + "/sink")
    assert_same(counts, duck(base), OT.ORDER_TIMELINESS_STREAM_SQL)
    total = counts.agg(F.sum("in_time"), F.sum("late")).first()
    assert sum(total) == raw.count() and spark.read.parquet(out + "/sink/late").count() == total[1]
    closed, days = OT.closed_days(spark, out + "/sink"), counts.where("day IS NOT NULL")
    assert 0 < closed.count() < days.count() and closed.where("verdict = 'future'").isEmpty()


def test_streams_read_exports_that_are_folders(spark, tmp_path):
    odd, base = data_dir("odd"), str(tmp_path / "in")
    for name in TABLES:
        read_export(spark, odd, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    con = duck(odd)
    for job, sql in ((OS.latest_order_state_stream, OS.LATEST_ORDER_STATE_STREAM_SQL),
                     (LV.line_validation_stream, LV.LINE_VALIDATION_STREAM_SQL),
                     (OQS.order_quality_stream, OQS.ORDER_QUALITY_STREAM_SQL),
                     (OT.order_timeliness_stream, OT.ORDER_TIMELINESS_STREAM_SQL)):
        assert_same(job(spark, base, str(tmp_path / job.__name__)), con, sql)


def test_registered_stream_jobs_run(spark, tmp_path):
    base = data_dir("sf0.001")
    assert OS.latest_order_state_stream(spark, base, str(tmp_path / "a")).count() > 0
    assert LV.line_validation_stream(spark, base, str(tmp_path / "b")).count() >= 0
    assert OQS.order_quality_stream(spark, base, str(tmp_path / "c")).count() == 5
