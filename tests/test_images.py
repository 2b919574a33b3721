"""Image decoding, quarantine reasons, bicubic resizing and tensor preparation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pomona.sources.files import scan_binary_files
from tests.helpers import bmp_bytes, png_bytes, write_file

RNG = np.random.default_rng(5)


@pytest.fixture()
def image_root(scratch):
    r = scratch + "/bucket"
    pics = {
        "data_1/apple/r0_1.jpg": RNG.integers(0, 256, (6, 9, 3), dtype=np.uint8),
        "data_1/apple/r0_2.jpg": RNG.integers(0, 256, (5, 4), dtype=np.uint8),
        "data_1/Tomato Cherry Red/r0_1.jpg": RNG.integers(0, 256, (7, 3, 4), dtype=np.uint8),
        "data_1/Açaí_1/r0_1.jpg": RNG.integers(0, 256, (1, 1, 3), dtype=np.uint8),
    }
    for rel, px in pics.items():
        write_file(r, rel, png_bytes(px))
    bmp = RNG.integers(0, 256, (5, 7, 3), dtype=np.uint8)
    write_file(r, "data_1/kiwi/r0_1.jpg", bmp_bytes(bmp))
    pics["data_1/kiwi/r0_1.jpg"] = bmp
    good = png_bytes(RNG.integers(0, 256, (20, 20, 3), dtype=np.uint8))
    write_file(r, "data_1/kiwi/r0_2.jpg", good[: len(good) // 2])
    write_file(r, "data_1/kiwi/r0_3.jpg", b"<?xml version='1.0'?><Error/>")
    write_file(r, "data_1/kiwi/r0_4.jpg", b"")
    write_file(r, "data_1/kiwi/r0_5.JPG", png_bytes(bmp))
    write_file(r, "data_flat/r0_9.jpg.part", png_bytes(bmp))
    return r, pics


def rel(path: str) -> str:
    return path.split("/bucket/", 1)[1]


def test_scan_includes_empty_and_respects_glob(spark, image_root):
    root, _ = image_root
    names = {rel(r.path): r.length for r in scan_binary_files(spark, root, "*.jpg").collect()}
    assert names["data_1/kiwi/r0_4.jpg"] == 0
    assert "data_1/kiwi/r0_5.JPG" not in names and "data_flat/r0_9.jpg.part" not in names
    assert "data_1/Tomato Cherry Red/r0_1.jpg" in names and "data_1/Açaí_1/r0_1.jpg" in names
    flat = scan_binary_files(spark, root + "/data_1/apple", "*.jpg", recursive=False)
    assert flat.count() == 2


def brute_force_resize(px: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """The bicubic definition evaluated pixel by pixel, horizontal pass first."""

    def kernel(t):
        t = abs(t)
        if t <= 1:
            return 1.5 * t ** 3 - 2.5 * t ** 2 + 1
        if t < 2:
            return -0.5 * t ** 3 + 2.5 * t ** 2 - 4 * t + 2
        return 0.0

    def one_axis(src, n_out):
        n_in = src.shape[0]
        s = max(1.0, n_in / n_out)
        out = np.zeros((n_out,) + src.shape[1:])
        for i in range(n_out):
            c = (i + 0.5) * n_in / n_out
            w = np.array([kernel(((j + 0.5) - c) / s) for j in range(n_in)])
            out[i] = np.tensordot(w / w.sum(), src, axes=(0, 0))
        return np.clip(np.floor(out + 0.5), 0, 255)

    tmp = one_axis(px.astype(float).transpose(1, 0, 2), out_w).transpose(1, 0, 2)
    return one_axis(tmp, out_h).astype(np.uint8)


def jvm_image(spark, path: str, fmt: str, px: np.ndarray) -> None:
    """Write an RGB array with the JVM's ImageIO encoder (JPEG is lossy, GIF is palette-based)."""
    jvm = spark.sparkContext._jvm
    h, w, _ = px.shape
    image = jvm.java.awt.image.BufferedImage(w, h, 1)
    for y in range(h):
        for x in range(w):
            r, g, b = (int(v) for v in px[y, x])
            image.setRGB(x, y, (r << 16) | (g << 8) | b)
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    assert jvm.javax.imageio.ImageIO.write(image, fmt, jvm.java.io.File(path))
