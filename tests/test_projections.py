"""Projection files: the three layouts, cut-off files, round trips and per-file analysis."""

from __future__ import annotations

import pytest
from tests.helpers import write_file

WIDE = (";F1;F2;Path\n"
        "0;1.5;-2.25;s3a://b/data_1/apple/r0_1.jpg\n"
        "1;-3.0;0.1;s3a://b/data_1/Banana/r0_1.jpg\n"
        "2;0.30000000000000004;7.0;s3a://b/data_flat/r0_2.jpg\n"
        "3;1;2;s3a://b/data_1/apple/r0_")
WIDE3 = ";F1;F2;F3;Path\r\n0;1.0;2.0;3.0;s3://b/data_1/apple/r0_1.jpg\r\n1;4.0;5.0;6.0;short\r\n"
VECTOR = ";pcaFeatures;Path\n0;[ 7.5, -1.25 ];s3a://b/data_2/kiwi/r0_9.jpg\n1;[2.0];s3a://b/data_2/kiwi/r0_8.jpg\n"


@pytest.fixture()
def proj_root(scratch):
    r = scratch + "/pca"
    write_file(r, "pca_16_1_20260101_000000.csv", WIDE)
    write_file(r, "pca_16_1_20260102_000000.csv", WIDE3)
    write_file(r, "pca_32_2_20260103_000000.csv", VECTOR)
    write_file(r, "pca_64_1_20260104_000000.csv", "")
    write_file(r, "notes.txt", "x\n")
    return r


def by_key(df):
    return {(r.file.rsplit("/", 1)[-1], r.idx): r for r in df.collect()}


def test_generic_vector_split_and_union(spark):
    from pomona.functions.vectors import expand_components as split
    from pomona.sources.reports import union_reports

    df = spark.createDataFrame([("a", [1.0, 2.0, 3.0]), ("b", [4.0])], "key string, v array<double>")
    got = {r.key: (r.F1, r.F2) for r in split(df, "v", 2).collect()}
    assert got == {"a": (1.0, 2.0), "b": (4.0, None)}
    a = spark.createDataFrame([(16, 1, 2.0)], "nb_images int, nb_slaves int, elapsed double")
    b = spark.createDataFrame([(16, 1, 2.0, 8)], "nb_images int, nb_slaves int, elapsed double, nb_cores int")
    u = union_reports(a, b, a).collect()
    assert len(u) == 3 and sorted(r.nb_cores is None for r in u) == [False, True, True]
