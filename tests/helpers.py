"""Small helpers for tests: files with set times, PNG and BMP encoders, row normalisation."""

from __future__ import annotations

import datetime as dt
import math
import os
import struct
import zlib

import numpy as np


def write_file(root: str, rel: str, data: bytes | str, when: dt.datetime | None = None) -> str:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data.encode("utf-8") if isinstance(data, str) else data)
    if when is not None:
        ts = when.timestamp()
        os.utime(path, (ts, ts))
    return path


def png_bytes(pixels: np.ndarray) -> bytes:
    """Encode an (h, w) grey, (h, w, 3) RGB or (h, w, 4) RGBA uint8 array as PNG (filter 0)."""
    if pixels.ndim == 2:
        pixels = pixels[:, :, None]
    h, w, c = pixels.shape
    colour = {1: 0, 3: 2, 4: 6}[c]
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def bmp_bytes(rgb: np.ndarray) -> bytes:
    """Encode an (h, w, 3) uint8 array as a bottom-up 24-bit BMP."""
    h, w, _ = rgb.shape
    row = w * 3
    pad = (4 - row % 4) % 4
    body = b"".join(rgb[y, :, ::-1].tobytes() + b"\x00" * pad for y in range(h - 1, -1, -1))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + body


def norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(df, cols=None, digits: int = 9):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)
