"""Whole jobs on a small image folder: featurise, reduce, backfill and ingest."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from pomona.operators import reduction as red
from tests.helpers import png_bytes, write_file

FLAT = {"model": "tiny_flat", "dim": 2 * 2 * 8, "input_height": 32, "input_width": 32,
        "output_shape": [2, 2, 8], "channel_order": "BGR", "channel_means": [100.0, 110.0, 120.0]}
POOL = {"model": "tiny_pool", "dim": 8, "input_height": 64, "input_width": 64,
        "output_shape": [8], "channel_order": "RGB", "channel_means": [127.5, 127.5, 127.5]}


@pytest.fixture()
def folder(scratch):
    rng = np.random.default_rng(2)
    root = scratch + "/bucket"
    same = png_bytes(rng.integers(0, 256, (12, 10, 3), dtype=np.uint8))
    write_file(root, "d/apple/r0_1.jpg", same)
    write_file(root, "d/pear/r0_1.jpg", same)
    for i in range(12):
        shape = (8 + i, 20 - i, 3) if i % 3 else (9, 9)
        write_file(root, f"d/c{i % 4}/r1_{i}.jpg", png_bytes(rng.integers(0, 256, shape, dtype=np.uint8)))
    write_file(root, "d/pear/r0_2.jpg", b"not an image")
    write_file(root, "d/pear/r0_3.jpg", b"")
    return root


def features_by_rel(df):
    return {r.path.split("/bucket/", 1)[1]: np.asarray(r.features) for r in df.collect()}


def test_global_index_is_dense_rank(spark):
    from pomona.plans.features import global_index

    df = spark.createDataFrame([(f"p{i:04d}",) for i in range(997)], "path string").repartition(7)
    got = {r.path: r.idx for r in global_index(df, "path").collect()}
    assert got == {f"p{i:04d}": i for i in range(997)}
    assert red.sign_fix(np.array([[-1.0], [1.0]]))[0, 0] == 1.0
