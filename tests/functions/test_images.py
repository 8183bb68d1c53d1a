"""Tests for PNG decoding and image descriptors. All images, valid and corrupt, are synthetic."""

import struct
import zlib

import numpy as np
import pytest

from tallymill.functions.images import (
    DESCRIPTOR_LENGTH,
    LUMA,
    SIGNATURE,
    decode_png,
    compute_descriptor,
)


def encode(pixels, colour_type, bits=8):
    """Encode pixels as a PNG, cycling through the five scanline filter types."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels, [(1, 0), (1, 0), (0, 0)])
    scanlines = bytearray()
    for y in range(height):
        scanlines.append(y % 5)
        for x, channel in np.ndindex(width, channels):
            left, above, upper_left = padded[[y + 1, y, y], [x, x + 1, x], channel]
            paeth = min(
                [left, above, upper_left],
                key=lambda neighbour: abs(left + above - upper_left - neighbour),
            )
            scanlines.append(
                (
                    pixels[y, x, channel]
                    - [0, left, above, (left + above) // 2, paeth][y % 5]
                )
                % 256
            )
    header = struct.pack(">IIBBBBB", width, height, bits, colour_type, 0, 0, 0)
    data = zlib.compress(scanlines)
    chunks = [b"IHDR" + header, b"IDAT" + data[:9], b"IDAT" + data[9:], b"IEND"]
    return SIGNATURE + b"".join(
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )


@pytest.mark.parametrize(
    ("colour_type", "shares"), [(0, [1]), (2, LUMA), (4, [1, 0]), (6, [*LUMA, 0])]
)
def test_decode_png_handles_each_filter_and_colour_type(colour_type, shares):
    pixels = np.random.default_rng(1).integers(0, 256, (11, 7, len(shares)))
    np.testing.assert_allclose(
        decode_png(encode(pixels, colour_type)), pixels @ shares / 255
    )


def test_decode_png_returns_none_for_corrupt_or_unsupported_input():
    pixels = np.random.default_rng(2).integers(0, 256, (20, 20, 1))
    png = encode(pixels, 0)
    invalid = [
        b"",
        b"<html>" * 20,
        png[:20],
        png[:200],
        png[:41] + b"xx" + png[43:],
        encode(pixels, 0, bits=16),
    ]
    assert [decode_png(content) for content in invalid] == [None] * len(invalid)


def test_descriptor_is_invariant_to_scale_and_illumination():
    image = np.random.default_rng(3).random((30, 26))
    assert (
        len(compute_descriptor(image)) == DESCRIPTOR_LENGTH
        and np.isfinite(compute_descriptor(np.ones((1, 1)))).all()
    )
    np.testing.assert_allclose(
        compute_descriptor(np.kron(image, np.ones((2, 3))) / 2 + 0.1),
        compute_descriptor(image),
        atol=1e-3,
    )
