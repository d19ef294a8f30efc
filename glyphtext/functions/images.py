"""Array functions over row-major images, evaluated JVM-side.

Every function takes the pixel array as a column reference plus height and
width (ints or Columns), so it works for any image size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Images that are moved together inside a task.
IMAGES_PER_STEP = 1_000


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def hashed_uniform(*parts) -> Column:
    """Uniform draw in (0, 1) from a 64-bit hash of the parts; stable under retries."""
    h = F.xxhash64(*[_c(p) for p in parts])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def shift(pixels: Column, h, w, dx, dy, fill=0) -> Column:
    """``out[y][x] = in[y - dy][x - dx]`` inside the grid, else ``fill``; never wraps."""
    h, w, dx, dy, fill = _c(h), _c(w), _c(dx), _c(dy), _c(fill)

    def px(_, k):
        sy = F.floor(k / w) - dy
        sx = k % w - dx
        inside = (sy >= 0) & (sy < h) & (sx >= 0) & (sx < w)
        return F.when(inside, F.get(pixels, (sy * w + sx).cast("int"))).otherwise(fill)

    return F.transform(pixels, px)


def shift_standardized(pixels: Column, side: int, dx: Column, dy: Column, fill: float = 0.0, mean: float = 0.0, std: float = 1.0) -> Column:
    """``standardize(scale01(shift(pixels)))`` of complete square images, for many images at once."""
    @F.arrow_udf("array<double>")
    def moved(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch[0]), IMAGES_PER_STEP):
                held, right, down = (column.slice(at, IMAGES_PER_STEP) for column in batch)
                levels = held.flatten().to_numpy(zero_copy_only=False).reshape(len(held), side, side)
                offsets = np.stack([down.to_numpy(), right.to_numpy()], axis=1)
                out = np.full(levels.shape, float(fill))
                for y, x in np.unique(offsets, axis=0):
                    own = (offsets == (y, x)).all(axis=1)
                    if abs(y) < side and abs(x) < side:
                        part = np.full((own.sum(), side, side), float(fill))
                        part[:, max(y, 0):side + min(y, 0), max(x, 0):side + min(x, 0)] = \
                            levels[own, max(-y, 0):side + min(-y, 0), max(-x, 0):side + min(-x, 0)]
                        out[own] = part
                ends = np.arange(len(held) + 1) * side * side
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(((out / 255.0 - mean) / std).ravel()))

    return moved(pixels, dx.cast("int"), dy.cast("int"))


def transpose(pixels: Column, h, w) -> Column:
    """``out[y][x] = in[x][y]``: an (h x w) image becomes (w x h)."""
    h, w = _c(h), _c(w)
    return F.transform(pixels, lambda _, k: F.get(pixels, ((k % h) * w + F.floor(k / h)).cast("int")))


def bilinear_sample(pixels: Column, h, w, row: Column, col: Column, clamp: bool) -> Column:
    """Bilinear value of the image at fractional (row, col).

    With ``clamp`` coordinates are clamped to the grid; otherwise pixels outside
    the grid count as zero.
    """
    h, w = _c(h), _c(w)
    if clamp:
        row = F.least(F.greatest(row, F.lit(0.0)), h - 1)
        col = F.least(F.greatest(col, F.lit(0.0)), w - 1)
    r0, c0 = F.floor(row), F.floor(col)
    fr, fc = row - r0, col - c0

    def at(r, c):
        inside = (r >= 0) & (r < h) & (c >= 0) & (c < w)
        return F.when(inside, F.get(pixels, (r * w + c).cast("int")).cast("double")).otherwise(F.lit(0.0))

    r1, c1 = r0 + 1, c0 + 1
    if clamp:
        r1, c1 = F.least(r1, h - 1), F.least(c1, w - 1)
    return ((1 - fr) * ((1 - fc) * at(r0, c0) + fc * at(r0, c1))
            + fr * ((1 - fc) * at(r1, c0) + fc * at(r1, c1)))


def affine(pixels: Column, h, w, angle_deg, scale, tx, ty) -> Column:
    """Rotate, scale and translate with bilinear sampling and zero padding.

    Output pixel (i, j) sits at normalised ``x = (2j+1)/W - 1``, ``y = (2i+1)/H - 1``
    and samples the input at ``[[s cos, -s sin, tx], [s sin, s cos, ty]] @ (x, y, 1)``.
    """
    h, w = _c(h), _c(w)
    a = _c(angle_deg) * (math.pi / 180.0)
    s, tx, ty = _c(scale), _c(tx), _c(ty)

    def px(_, k):
        i, j = F.floor(k / w), k % w
        x = (2 * j + 1) / w - 1
        y = (2 * i + 1) / h - 1
        xs = s * F.cos(a) * x - s * F.sin(a) * y + tx
        ys = s * F.sin(a) * x + s * F.cos(a) * y + ty
        return bilinear_sample(pixels, h, w, ((ys + 1) * h - 1) / 2, ((xs + 1) * w - 1) / 2, clamp=False)

    return F.transform(pixels, px)


def resize_bilinear(pixels: Column, h_in: int, w_in: int, h_out: int, w_out: int) -> Column:
    """Resize by bilinear sampling at pixel centres with edges clamped (no antialiasing)."""
    sy, sx = h_in / h_out, w_in / w_out

    def px(k):
        i, j = F.floor(k / w_out), k % w_out
        return bilinear_sample(pixels, h_in, w_in, (i + 0.5) * sy - 0.5, (j + 0.5) * sx - 0.5, clamp=True)

    return F.transform(F.sequence(F.lit(0), F.lit(h_out * w_out - 1)), px)


def scale01(pixels: Column) -> Column:
    return F.transform(pixels, lambda p: p.cast("double") / 255.0)


def standardize(pixels01: Column, mean, std) -> Column:
    mean, std = _c(mean), _c(std)
    return F.transform(pixels01, lambda p: (p - mean) / std)


def _uniform_of(keys: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The draws of :func:`hashed_uniform` for more parts: ``keys`` are the hashes of the first ones, ``number`` is the last, an int."""
    first, second, third, fifth = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (keys + (fifth + np.uint64(4))) ^ (number.astype(np.uint64) * first)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * second + third
    h = (h ^ (h >> np.uint64(33))) * second
    h = (h ^ (h >> np.uint64(29))) * third
    h ^= h >> np.uint64(32)
    return ((h & np.uint64((1 << 52) - 1)).astype(float) + 0.5) / float(1 << 52)


def gaussian(pixels01: Column, sigma, seed: int, image_id: Column, tag: str) -> Column:
    """Add N(0, sigma) per pixel (Box-Muller on hashed uniforms) and clip to [0, 1], for many images at once.

    An image whose ``sigma`` is null stays as it is.
    """
    @F.arrow_udf("array<double>")
    def noisy(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch[0]), IMAGES_PER_STEP):
                held, spread, *keys = (column.slice(at, IMAGES_PER_STEP) for column in batch)
                sizes = held.value_lengths().fill_null(0).to_numpy()
                ends = np.cumsum([0, *sizes])
                values = np.array(held.flatten().to_numpy(zero_copy_only=False), float)
                spread = np.repeat(spread.to_numpy(zero_copy_only=False).astype(float), sizes)
                on = ~np.isnan(spread)
                place = (np.arange(ends[-1]) - np.repeat(ends[:-1], sizes))[on]
                u1, u2 = (_uniform_of(np.repeat(key.to_numpy().view(np.uint64), sizes)[on], place) for key in keys)
                values[on] = np.clip(values[on] + spread[on] * np.sqrt(-2.0 * np.log(u1)) * np.cos(2 * math.pi * u2), 0.0, 1.0)
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=held.is_null())

    keys = [F.xxhash64(F.lit(seed), image_id, F.lit(f"{tag}:{part}")) for part in "ab"]
    return noisy(pixels01, _c(sigma).cast("double"), *keys)


def round_levels(pixels: Column) -> Column:
    return F.transform(pixels, lambda p: F.least(F.greatest(F.round(p), F.lit(0)), F.lit(255)).cast("smallint"))
