"""Image files to model input and to vectors, in Arrow batches."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Mean blue, green and red that image models of this kind are trained without.
CHANNEL_MEANS = (103.939, 116.779, 123.68)
IMAGES_AT_ONCE = 128


def folder_label(path: Column) -> Column:
    """Lower-cased name of the folder that holds a file; null for a file without one."""
    return F.lower(F.get(F.split(path, "/"), F.size(F.split(path, "/")) - 2))


def decode_bitmap(content: bytes) -> np.ndarray:
    """Rows x columns x (blue, green, red) of a complete 24-bit uncompressed bitmap; ValueError says what is wrong."""
    if not content:
        raise ValueError("empty file")
    if content[:2] != b"BM":
        raise ValueError("no bitmap")
    if len(content) < 54:
        raise ValueError("cut off")
    start, _, width, height, _, depth, packed = struct.unpack_from("<IIiiHHI", content, 10)
    if depth != 24 or packed or width <= 0 or not height:
        raise ValueError("no 24-bit uncompressed bitmap")
    stride = (3 * width + 3) // 4 * 4
    if len(content) < start + stride * abs(height):
        raise ValueError("cut off")
    rows = np.frombuffer(content, np.uint8, stride * abs(height), start).reshape(abs(height), stride)
    pixels = rows[:, :3 * width].reshape(abs(height), width, 3)
    return pixels[::-1] if height > 0 else pixels


def centred_square(pixels: np.ndarray, size: int) -> np.ndarray:
    """The largest square in the middle, resized by linear interpolation between pixel centres."""
    side = min(pixels.shape[:2])
    top, left = (pixels.shape[0] - side) // 2, (pixels.shape[1] - side) // 2
    square = pixels[top:top + side, left:left + side].astype(np.float64)
    place = np.clip((np.arange(size) + 0.5) * side / size - 0.5, 0, side - 1)
    low = np.floor(place).astype(int)
    high, share = np.minimum(low + 1, side - 1), place - low
    rows = square[low] * (1 - share)[:, None, None] + square[high] * share[:, None, None]
    return rows[:, low] * (1 - share)[:, None] + rows[:, high] * share[:, None]


def turn_images(batches: Iterator[pa.RecordBatch], kept: list[str], column: str, turned: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``IMAGES_AT_ONCE`` files with ``column`` and ``reason`` in place of ``content``.

    A prepared image is many times larger than its file, so a task never holds those of a whole incoming batch.
    """
    for batch in batches:
        for start in range(0, len(batch), IMAGES_AT_ONCE):
            part, values, reasons = batch.slice(start, IMAGES_AT_ONCE), [], []
            for content in part.column("content"):
                try:
                    values.append(turned(decode_bitmap(content.as_py() or b"")))
                    reasons.append(None)
                except ValueError as wrong:
                    values.append(None)
                    reasons.append(str(wrong))
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(values, pa.list_(pa.float64())), pa.array(reasons, pa.string())],
                                             [*kept, column, "reason"])


def _by_image(files: DataFrame, column: str, turned: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``files`` with ``column`` in place of ``content``: what ``turned`` makes of an image, or null and a ``reason``."""
    kept = [c for c in files.columns if c != "content"]
    return files.mapInArrow(lambda batches: turn_images(batches, kept, column, turned),
                            ", ".join([*[f"`{c}` {files.schema[c].dataType.simpleString()}" for c in kept], f"{column} array<double>", "reason string"]))


def model_input(pixels: np.ndarray, size: int) -> np.ndarray:
    return (centred_square(pixels, size) - CHANNEL_MEANS).ravel()


def prepared(files: DataFrame, size: int) -> DataFrame:
    """``pixels`` of every file: its centred square at ``size`` pixels a side, row by row, less the channel means.

    Files that are no complete 24-bit uncompressed bitmap have null pixels and a ``reason``.
    """
    return _by_image(files, "pixels", lambda image: model_input(image, size))


def embedded(files: DataFrame, size: int, weights: np.ndarray, bias: np.ndarray) -> DataFrame:
    """``vector`` of every file under a frozen one-layer model, or null and a ``reason``. Pixels never leave the task."""
    return _by_image(files, "vector", lambda image: np.maximum(weights @ model_input(image, size) + bias, 0))
