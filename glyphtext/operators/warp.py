"""Batched affine warps: bilinear gathers over Arrow batches with NumPy.

A warp reads four neighbours per output pixel with per-image parameters;
as a column lambda it is interpreted pixel by pixel, so it runs here on whole
Arrow batches instead. Spark still partitions and schedules the work; each
batch is a vectorised gather, in steps of so many images that its memory stays bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from glyphtext.functions.images import IMAGES_PER_STEP


def affine_numpy(px: np.ndarray, h: int, w: int, angle_deg: np.ndarray, scale: np.ndarray,
                 tx: np.ndarray, ty: np.ndarray) -> np.ndarray:
    """Warp ``px`` (n x h*w) with per-row parameters; outside pixels read as zero."""
    n = px.shape[0]
    img = px.reshape(n, h, w)
    j = np.arange(w)
    i = np.arange(h)
    x = (2 * j + 1) / w - 1
    y = (2 * i + 1) / h - 1
    yy, xx = np.meshgrid(y, x, indexing="ij")
    a = np.deg2rad(angle_deg)[:, None, None]
    s = scale[:, None, None]
    xs = s * np.cos(a) * xx - s * np.sin(a) * yy + tx[:, None, None]
    ys = s * np.sin(a) * xx + s * np.cos(a) * yy + ty[:, None, None]
    col = ((xs + 1) * w - 1) / 2
    row = ((ys + 1) * h - 1) / 2
    c0 = np.floor(col).astype(np.int64)
    r0 = np.floor(row).astype(np.int64)
    fc = col - c0
    fr = row - r0
    padded = np.zeros((n, h + 2, w + 2), dtype=np.float64)
    padded[:, 1:-1, 1:-1] = img
    idx = np.arange(n)[:, None, None]

    def at(r, c):
        r = np.clip(r + 1, 0, h + 1)
        c = np.clip(c + 1, 0, w + 1)
        return padded[idx, r, c]

    out = ((1 - fr) * ((1 - fc) * at(r0, c0) + fc * at(r0, c0 + 1))
           + fr * ((1 - fc) * at(r0 + 1, c0) + fc * at(r0 + 1, c0 + 1)))
    return out.reshape(n, h * w)


def affine_warp(df: DataFrame, h: int, w: int, pixels_col: str = "px", angle_col: str = "ang",
                scale_col: str = "scl", tx_col: str = "tx", ty_col: str = "ty", on_col: str | None = None) -> DataFrame:
    """Replace ``pixels_col`` (array<double>) by its warp where ``on_col`` is true (or everywhere)."""
    schema = df.schema
    names = df.columns
    pos = names.index(pixels_col)
    size = h * w

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, IMAGES_PER_STEP):
                b = batch.slice(at, IMAGES_PER_STEP)
                px = b.column(pos).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(b.num_rows, size)
                on = np.ones(b.num_rows, bool) if on_col is None else b.column(on_col).to_numpy(zero_copy_only=False).astype(bool)
                how = [b.column(c).to_numpy(zero_copy_only=False).astype(np.float64)[on] for c in (angle_col, scale_col, tx_col, ty_col)]
                px[on] = affine_numpy(px[on], h, w, *how)
                new = pa.ListArray.from_arrays(pa.array(np.arange(0, (b.num_rows + 1) * size, size, dtype=np.int32)), pa.array(px.ravel()))
                cols = [new if k == pos else b.column(k) for k in range(b.num_columns)]
                yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.mapInArrow(run, schema)
