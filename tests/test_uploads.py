"""Uploaded photos: features from a network given as a table, and networks that cannot be pickled."""

from __future__ import annotations

import glob
import importlib
import os
import pickle

import numpy as np
import pytest

from pomona import cli
from pomona.plans import uploads
from tests.helpers import png_bytes, write_file

RNG = np.random.default_rng(11)
LAYERS = "layer long, kernel_shape array<int>, stride int, weights array<float>, bias array<float>"


def layer_rows() -> list[tuple]:
    shapes = [((3, 2, 3, 4), 2), ((2, 2, 4, 5), 1)]
    return [(i, list(k), s, RNG.normal(0, 0.1, int(np.prod(k))).tolist(), RNG.normal(0, 1, k[3]).tolist()) for i, (k, s) in enumerate(shapes)]


def by_definition(x: np.ndarray, rows: list[tuple]) -> np.ndarray:
    """Every output of every layer as a sum over the kernel."""
    for _, shape, stride, weights, bias in rows:
        kh, kw, ci, co = shape
        kernel = np.array(weights).reshape(shape)
        h, w = (x.shape[0] - kh) // stride + 1, (x.shape[1] - kw) // stride + 1
        y = np.zeros((h, w, co))
        for r in range(h):
            for s in range(w):
                for o in range(co):
                    y[r, s, o] = max(0, bias[o] + sum(kernel[i, j, c, o] * x[r * stride + i, s * stride + j, c] for i in range(kh) for j in range(kw) for c in range(ci)))
        x = y
    return x.ravel()


LOCKED = """
import threading

class Locked:
    '''A network that holds a lock, as those of many frameworks do, and so cannot be pickled.'''

    def __init__(self, weights):
        self.lock, self.scale = threading.Lock(), 1.0 if weights is None else float(weights["scale"])

    def predict(self, images):
        with self.lock:
            return images.mean(axis=(1, 2)) * self.scale
"""


@pytest.fixture()
def locked(spark, scratch, monkeypatch):
    """The network's class, from a module that the workers have too."""
    path = write_file(scratch, "modules/locked_network.py", LOCKED)
    monkeypatch.syspath_prepend(f"{scratch}/modules")
    spark.sparkContext.addPyFile(path)
    return importlib.import_module("locked_network").Locked


def test_command_line_takes_a_network_that_cannot_be_pickled(spark, scratch, monkeypatch, locked):
    for i in range(5):
        write_file(scratch, f"images/a/r0_{i}.jpg", png_bytes(np.full((4, 4, 3), (10 * i, 20, 30 + i * i), np.uint8)))
    models = "model string, dim int, input_height int, input_width int, output_shape array<int>, channel_order string, channel_means array<double>"
    spark.createDataFrame([("mean", 3, 4, 4, [3], "RGB", [0.0, 0.0, 0.0])], models).write.parquet(f"{scratch}/tables/feature_models.parquet")
    np.savez(f"{scratch}/w.npz", scale=np.array(2.0))
    monkeypatch.setattr(type(spark), "stop", lambda self: None)  # the session of all tests
    cli.main([f"{scratch}/images", "5", "1", "--out", f"{scratch}/out", "--catalogue", f"{scratch}/tables", "--model", "mean", "--build", "locked_network:Locked", "--weights", f"{scratch}/w.npz"])
    (result,) = glob.glob(f"{scratch}/out/results_5_1_*")
    assert spark.read.parquet(result).count() == 5


def test_exported_uploads_are_files_of_the_same_bytes(spark, scratch):
    whole = png_bytes(RNG.integers(0, 256, (4, 5, 3), dtype=np.uint8))
    rows = spark.createDataFrame([(7, whole), (8, whole + b"more"), (9, b""), (10, None), (11, whole[:50])], "upload_id long, content binary")
    for _ in range(2):
        got = {r.upload_id: (r.length, bytes(r.content)) for r in uploads.export_uploads(rows, scratch).collect()}
        assert got == {7: (len(whole), whole), 8: (len(whole) + 4, whole + b"more")}
        assert sorted(f for f in os.listdir(f"{scratch}/data_uploads") if not f.startswith(".")) == ["7.jpg", "8.jpg"]
    assert uploads.export_uploads(rows.limit(0), f"{scratch}/none").count() == 0
