"""Feature-store operators on hand-made rows with nulls, ragged and non-finite vectors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pomona.functions import paths as P
from pomona.operators import features as feat

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "path string, model string, extracted_at timestamp, features array<float>"


@pytest.fixture()
def models(spark):
    return spark.createDataFrame([("m3", 3), ("m2", 2)], "model string, dim int")


@pytest.fixture()
def store(spark):
    h = dt.timedelta(hours=1)
    rows = [
        ("a", "m3", T0, [1.0, 2.0, 3.0]),
        ("a", "m3", T0 + h, [1.5, 2.0, 3.0]),
        ("a", "m3", T0 + h, [1.5, 2.0, 3.0]),
        ("a", "m3", T0 + 2 * h, [float("nan"), 0.0, 1.0]),
        ("b", "m3", T0, None),
        ("b", "m3", T0 + h, [1.0, 2.0]),
        ("c", "m3", T0, [0.0, 0.0, float("inf")]),
        ("c", "zz", T0, [1.0]),
        ("d", "m2", T0, [0.0, 4.0]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_validate_first_reason(spark, store, models):
    got = [(r.path, r.model, r.status, r.length) for r in feat.validate_features(store, models).collect()]
    assert sorted(got) == sorted([
        ("a", "m3", "ok", 3), ("a", "m3", "ok", 3), ("a", "m3", "ok", 3), ("a", "m3", "not_finite", 3),
        ("b", "m3", "null", None), ("b", "m3", "wrong_length", 2), ("c", "m3", "not_finite", 3),
        ("c", "zz", "unknown_model", 1), ("d", "m2", "ok", 2),
    ])


def test_latest_ignores_broken_later_rows(spark, store, models):
    got = {(r.path, r.model): (r.extracted_at, list(r.features)) for r in feat.latest_features(store, models).collect()}
    assert got == {("a", "m3"): (T0 + dt.timedelta(hours=1), [1.5, 2.0, 3.0]), ("d", "m2"): (T0, [0.0, 4.0])}


def test_column_stats_sample_variance_and_zeros(spark, models):
    rows = [(f"p{i}", "m2", T0, [float(i), 0.0 if i % 2 else 1.0]) for i in range(5)]
    stats = {r.dim: r for r in feat.feature_column_stats(spark.createDataFrame(rows, SCHEMA), models).collect()}
    assert stats[0].n == 5 and stats[0].mean == pytest.approx(2.0)
    assert stats[0].variance == pytest.approx(np.var(range(5), ddof=1))
    assert stats[1].zero_fraction == pytest.approx(2 / 5)
    one = feat.feature_column_stats(spark.createDataFrame(rows[:1], SCHEMA), models).collect()
    assert all(r.variance is None for r in one)


def test_orphans_and_staleness(spark, store, models):
    files = spark.createDataFrame([("a", T0 + dt.timedelta(hours=3), 10), ("d", T0, 5)],
                                  "path string, modificationTime timestamp, length long")
    orphans = {(r.path, r.model): r.n_rows for r in feat.orphan_features(store, files).collect()}
    assert orphans == {("b", "m3"): 2, ("c", "m3"): 1, ("c", "zz"): 1}
    stale = [r.path for r in feat.stale_features(store, models, files, "m3").collect()]
    assert stale == ["a"]
    assert feat.stale_features(store, models, files, "m2").count() == 0


def test_path_functions_on_odd_paths(spark):
    paths = ["s3a://b/data_1/Açaí_1/r0_1.jpg", "s3a://b/data_flat/r0_2.jpg", "short", "s3://b/x/y/", "file:/t/a b/c.jpg"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: r for r in df.select(
        "path", P.label_from_path("path").alias("label"), P.parent_dir("path").alias("parent"),
        P.class_of("path").alias("cls"), P.canonical_s3("path").alias("canon"),
        P.name_matches("path", "*.jpg").alias("jpg")).collect()}
    assert got["s3a://b/data_1/Açaí_1/r0_1.jpg"].cls == "Açaí_1"
    assert got["s3a://b/data_flat/r0_2.jpg"].label == "r0_2.jpg" and got["s3a://b/data_flat/r0_2.jpg"].cls is None
    assert got["short"].label is None and got["short"].parent is None
    assert got["s3://b/x/y/"].canon == "s3a://b/x/y/" and got["s3://b/x/y/"].label == "y"
    assert got["s3://b/x/y/"].parent == "y" and got["s3://b/x/y/"].cls == "y"
    assert got["file:/t/a b/c.jpg"].parent == "a b" and got["file:/t/a b/c.jpg"].jpg


def test_glob_translation():
    import re

    rx = re.compile(P.glob_to_regex("report_*.csv"))
    assert rx.match("report_1_2_20260101_000000 (1).csv")
    assert not rx.match("x/report_1.csv") and not rx.match("report_1.csv.part")
    assert re.match(P.glob_to_regex("*.{jpg,png}"), "a.png")
