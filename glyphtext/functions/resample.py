"""Antialiased Lanczos resampling of 8-bit grey images, as numpy matrix products.

Each axis is resampled separately, horizontally first, with a Lanczos window of
radius 3 stretched by the reduction factor so that downscaling averages every
source pixel (antialiasing). Each pass rounds and clips to 8-bit levels, as an
8-bit image pipeline stores its intermediate image.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

RADIUS = 3.0


def lanczos(x: np.ndarray) -> np.ndarray:
    """``sinc(x) * sinc(x / 3)`` inside ``|x| < 3``, zero outside."""
    x = np.asarray(x, dtype=np.float64)
    return np.where(np.abs(x) < RADIUS, np.sinc(x) * np.sinc(x / RADIUS), 0.0)


@lru_cache(maxsize=256)
def weights(in_size: int, out_size: int, start: float, length: float) -> np.ndarray:
    """``(out_size, in_size)`` weights sampling ``[start, start + length)`` of the input axis."""
    scale = length / out_size
    filterscale = max(scale, 1.0)
    support = RADIUS * filterscale
    w = np.zeros((out_size, in_size), dtype=np.float64)
    for o in range(out_size):
        centre = start + (o + 0.5) * scale
        lo = max(int(centre - support + 0.5), 0)
        hi = min(int(centre + support + 0.5), in_size)
        xs = np.arange(lo, hi)
        k = lanczos((xs - centre + 0.5) / filterscale)
        total = k.sum()
        if total != 0:
            k = k / total
        w[o, lo:hi] = k
    w.setflags(write=False)
    return w


def _to_levels(a: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(a + 0.5), 0, 255)


def centre_square(height: int, width: int) -> tuple[int, int, int]:
    """``(top, left, side)`` of the centred square: side min(h, w), offset floor of half the excess."""
    side = min(height, width)
    return (height - side) // 2, (width - side) // 2, side


def crop_fit(grey: np.ndarray, size: int = 28) -> np.ndarray:
    """Centre-crop an ``(h, w)`` grey image to a square and resample it to ``size x size``."""
    h, w = grey.shape
    top, left, side = centre_square(h, w)
    wx = weights(w, size, float(left), float(side))
    wy = weights(h, size, float(top), float(side))
    # Horizontal pass over the rows the vertical pass reads, then the vertical pass.
    rows = np.nonzero(wy.any(axis=0))[0]
    r0, r1 = int(rows.min()), int(rows.max()) + 1
    across = _to_levels(grey[r0:r1].astype(np.float64) @ wx.T)
    return _to_levels(wy[:, r0:r1] @ across).astype(np.int16)
