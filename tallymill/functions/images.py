"""Decode PNG images and extract compact feature vectors describing shape, intensity and texture."""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# PNG signature and channel count per colour type: greyscale and RGB, without and with alpha.
SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
# Luma weights for converting RGB to greyscale.
LUMA = (0.299, 0.587, 0.114)

SIDE = 24
TONE_GRID = 8
TEXTURE_GRID = 4
QUANTILES = 12
DESCRIPTOR_LENGTH = TONE_GRID**2 + 2 * TEXTURE_GRID**2 + 3 * QUANTILES


def png_descriptor(content: Column) -> Column:
    """Return the image's :func:`compute_descriptor` vector, or null if :func:`decode_png` cannot decode it."""

    def embed(files: pa.Array) -> pa.Array:
        images = (decode_png(file.as_py() or b"") for file in files)
        return pa.array(
            [None if image is None else compute_descriptor(image) for image in images],
            pa.list_(pa.float64()),
        )

    return arrow_udf(embed, "array<double>")(content)


def decode_png(content: bytes) -> np.ndarray | None:
    """Decode a PNG to greyscale values in [0, 1].

    Return ``None`` unless the input is a complete, non-interlaced, 8-bit PNG without indexed colour.
    """
    if not content.startswith(SIGNATURE) or len(content) < 33:
        return None
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack_from(
        ">IIBBBBB", content, 16
    )
    if (
        bit_depth != 8
        or colour_type not in CHANNELS
        or interlaced
        or not width * height
    ):
        return None
    channels = CHANNELS[colour_type]
    offset = len(SIGNATURE)
    chunks = []
    while offset + 8 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks.append(
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    expected_size = height * (1 + width * channels)
    try:
        scanlines = zlib.decompressobj().decompress(
            b"".join(chunks), min(expected_size, sys.maxsize)
        )
    except zlib.error:
        return None
    if len(scanlines) < expected_size or max(scanlines[:: expected_size // height]) > 4:
        return None
    scanlines = np.frombuffer(scanlines, np.uint8).reshape(height, -1)
    pixels = (
        _unfilter_scanlines(
            scanlines[:, 0], scanlines[:, 1:].reshape(height, width, channels)
        )
        / 255
    )
    return pixels[..., :3] @ LUMA if channels >= 3 else pixels[..., 0]


def compute_descriptor(image: np.ndarray) -> np.ndarray:
    """Build a feature vector from downsampled grids and quantiles of intensity and texture.

    The image is first normalised for size and lighting. Texture is the absolute second difference along each axis.
    """
    resized = _resize(image, SIDE)
    normalised = (resized - resized.mean()) / (resized.std() + 1e-6)
    textures = [np.abs(np.diff(normalised, 2, axis)) for axis in (0, 1)]
    grids = [
        _resize(normalised, TONE_GRID),
        *(_resize(texture, TEXTURE_GRID) for texture in textures),
    ]
    centre_crops = (
        plane[SIDE // 5 : -SIDE // 5, SIDE // 4 : -SIDE // 4]
        for plane in (normalised, *textures)
    )
    quantiles = [
        np.quantile(crop, np.linspace(0.04, 0.96, QUANTILES)) for crop in centre_crops
    ]
    return np.concatenate([*(grid.ravel() for grid in grids), *quantiles])


def _unfilter_scanlines(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse PNG filtering one anti-diagonal at a time, as each pixel depends only on those above and to its left."""
    height, width, channels = residuals.shape
    pixels = np.zeros((height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(diagonal - width + 1, 0), min(diagonal + 1, height))
        x = diagonal - y
        left, above, upper_left = neighbours = np.stack(
            [pixels[y + 1, x], pixels[y, x + 1], pixels[y, x]]
        )
        paeth = (
            np.abs(left + above - upper_left - neighbours)
            .argmin(axis=0)
            .choose(neighbours)
        )
        predictor = filter_types[y, None].choose(
            [0, left, above, (left + above) // 2, paeth]
        )
        pixels[y + 1, x + 1] = (residuals[y, x] + predictor) % 256
    return pixels[1:, 1:]


def _resize(image: np.ndarray, size: int) -> np.ndarray:
    """Resize the image to ``size`` by ``size`` pixels using area averaging."""

    def area_weights(length: int) -> np.ndarray:
        edges = np.linspace(0, length, size + 1)
        return (
            np.diff(np.clip(edges[:, None] - np.arange(length), 0, 1), axis=0)
            * size
            / length
        )

    return area_weights(image.shape[0]) @ image @ area_weights(image.shape[1]).T
