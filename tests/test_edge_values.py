"""Zero divisors, time zones, missing indexes and uncovered classes."""

from __future__ import annotations

import datetime as dt

from pomona.functions.paths import run_name, stamp_from_name
from pomona.operators import features, projections


def test_constant_scores_have_no_correlation(spark):
    points = spark.createDataFrame([("f", 1.0, 2.0), ("f", 1.0, 3.0)], "file string, F1 double, F2 double")
    layouts = spark.createDataFrame([("f", "wide")], "file string, layout string")
    assert projections.projection_diagnostics(points, layouts).first()["correlation"] is None


def test_run_times_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("report_16_1_20260105_120000.csv",)], "path string").select(stamp_from_name("path").alias("t"))
        assert row.selectExpr("unix_seconds(t)").first()[0] == int(dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc).timestamp())
        named = row.selectExpr("16 AS n", "1 AS s", "t").select(run_name("report", "n", "s", "t"))
        assert named.first()[0] == "report_16_1_20260105_120000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_uncovered_classes_are_listed(spark):
    files = spark.createDataFrame([("s3a://b/d/kiwi_1/r0_1.jpg", 5)], "path string, length long")
    models = spark.createDataFrame([("m", 2)], "model string, dim int")
    none = spark.createDataFrame([], "path string, model string, extracted_at timestamp, features array<float>")
    assert [tuple(r) for r in features.feature_coverage_by_class(none, models, files).collect()] == [("m", "kiwi_1", 1, 0, 0.0)]


def test_reports_with_different_columns_are_united(spark, scratch):
    from pomona.plans.runs_tables import union_reports

    files = [("s3a://b/report/report_16_1_20260105_120000.csv", ";nb_images;nb_slaves;elapsed\n0;16;1;2.5\n"),
             ("s3a://b/report/report_16_2_20260105_120000.csv", ";nb_slaves;nb_images;elapsed;nb_cores\r\n0;2;16;1.5;8\r\n"),
             ("s3a://b/report/report_16_3_20260105_120000.csv", ";nb_images;nb_slaves;elapsed\n"),
             ("s3a://b/report/report_16_4_20260105_120000.csv", ";other\n0;7\n1;8\n"),
             ("s3a://b/report/report_16_5_20260105_120000.csv", ""),
             ("s3a://b/report/notes_1.txt", ";nb_images\n0;1\n")]
    spark.createDataFrame(files, "path string, content string").write.parquet(scratch + "/t/report_files.parquet")
    nothing = (None,) * 4
    assert sorted(map(str, map(tuple, union_reports(spark, scratch + "/t").collect()))) == sorted(map(str, [(16, 1, 2.5, None), (16, 2, 1.5, 8), nothing, nothing]))
