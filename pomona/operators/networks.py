"""Convolution networks whose layers are rows of a table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

MOST_LAYERS = 10_000


@dataclass
class Layer:
    """A kernel (height, width, channels in, channels out), its step in both directions, and a bias per output channel."""

    kernel: np.ndarray
    stride: int
    bias: np.ndarray

    def __call__(self, image: np.ndarray) -> np.ndarray:
        """``max(0, bias + kernel applied)`` wherever the kernel fits inside the image, without padding."""
        height, width, _, outputs = self.kernel.shape
        windows = np.lib.stride_tricks.sliding_window_view(image, (height, width), axis=(0, 1))[:: self.stride, :: self.stride]
        rows, cols = windows.shape[:2]
        patches = windows.transpose(0, 1, 3, 4, 2).reshape(rows * cols, -1)
        return np.maximum(0, patches @ self.kernel.reshape(-1, outputs) + self.bias).reshape(rows, cols, outputs)


@dataclass
class ConvNetwork:
    """Layers applied one after the other. Images go through one by one, so equal images give equal outputs in any batch."""

    layers: list[Layer]

    @classmethod
    def from_table(cls, layers: DataFrame) -> ConvNetwork:
        """The network of a table with layer, kernel_shape, stride, weights (row-major) and bias, in the order of ``layer``."""
        rows = layers.orderBy("layer").limit(MOST_LAYERS + 1).collect()
        if not 0 < len(rows) <= MOST_LAYERS:
            raise ValueError(f"a network has 1 to {MOST_LAYERS} layers")
        return cls([Layer(np.array(r["weights"], np.float32).reshape(r["kernel_shape"]), int(r["stride"]), np.array(r["bias"], np.float32)) for r in rows])

    def output_shape(self, height: int, width: int) -> tuple[int, int, int]:
        """Shape of the last layer's output for inputs of this size."""
        for layer in self.layers:
            height, width = ((n - k) // layer.stride + 1 for n, k in zip((height, width), layer.kernel.shape))
        return height, width, self.layers[-1].kernel.shape[3]

    def predict(self, images: np.ndarray) -> np.ndarray:
        outputs = []
        for image in images:
            for layer in self.layers:
                image = layer(image)
            outputs.append(image)
        return np.stack(outputs)
