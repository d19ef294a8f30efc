"""Canvas uploads: payload triage, grey decoding, ink check, crop-and-resample and inversion.

Decoding runs on Arrow batches (one PNG per row, numpy inside the
task); every step after decoding is a JVM-side array expression. Uploads are
spread over tasks by upload_id, so a hot session never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, ShortType, StringType, StructField, StructType

from glyphtext.functions.png import decode_payload
from glyphtext.functions.resample import crop_fit as _crop_fit_array

SIDE = 28
_GREY = ArrayType(ShortType())
_SIZE = [StructField("height", IntegerType()), StructField("width", IntegerType())]
_TRIAGE = StructType([StructField("status", StringType()), *_SIZE])
_DECODED = [StructField("status", StringType()), *_SIZE, StructField("grey", _GREY)]
_PREPARED = StructType([StructField("status", StringType()), StructField("pixels", _GREY)])
# A payload of a few KB may hold a picture of many MB, so decoded rows leave a task after so many pixels.
PIXELS_PER_BATCH = 4_000_000
# For the same reason uploads are dealt to tasks by number; by the size of their payloads, a few tasks would get them all.
UPLOADS_PER_TASK = 250
# A grey level below this counts as ink on a light canvas.
INK_LEVEL = 245
# Uploads whose ink covers less than this share of the canvas are blank.
BLANK_SHARE = 0.005

_ORDER = ["received_at", "sent_at", "session_id", "data_url"]


def spread(uploads: DataFrame) -> DataFrame:
    """The same uploads, about ``UPLOADS_PER_TASK`` in each task, with all copies of an upload in one."""
    return uploads.repartition(1 + uploads.count() // UPLOADS_PER_TASK, "upload_id")


def first_arrivals(uploads: DataFrame) -> DataFrame:
    """One row per upload_id: the earliest received copy (then sent_at, session, payload)."""
    first = F.min(F.struct(*[F.col(c) for c in _ORDER])).alias("v")
    return uploads.groupBy("upload_id").agg(first).select("upload_id", *[F.col(f"v.{c}").alias(c) for c in _ORDER])


@pandas_udf(_TRIAGE)
def _triage(urls: pd.Series) -> pd.DataFrame:
    out = []
    for url in urls:
        status, grey = decode_payload(url)
        if grey is None:
            out.append((status, None, None))
        else:
            out.append((status, int(grey.shape[0]), int(grey.shape[1])))
    return pd.DataFrame(out, columns=["status", "height", "width"]).astype({"height": "Int32", "width": "Int32"})


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decoded rows of ``(upload_id, data_url)`` batches, in batches of about ``PIXELS_PER_BATCH``."""
    def packed(ids: pa.Array, out: list[tuple[str, np.ndarray | None]]) -> pa.RecordBatch:
        shapes = [(None, None) if grey is None else grey.shape for _, grey in out]
        sizes = [0 if grey is None else grey.size for _, grey in out]
        pixels = [grey.reshape(-1) for _, grey in out if grey is not None]
        levels = np.concatenate(pixels).astype(np.int16) if pixels else np.empty(0, np.int16)
        grey = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(levels),
                                        mask=pa.array([grey is None for _, grey in out]))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([status for status, _ in out], pa.string()), pa.array([h for h, _ in shapes], pa.int32()),
             pa.array([w for _, w in shapes], pa.int32()), grey], ["upload_id", "status", "height", "width", "grey"])

    for batch in batches:
        ids, out, start, held = batch.column(0), [], 0, 0
        for url in batch.column(1):
            status, grey = decode_payload(url.as_py())
            out.append((status, grey))
            held += 0 if grey is None else grey.size
            if held >= PIXELS_PER_BATCH:
                yield packed(ids.slice(start, len(out)), out)
                out, start, held = [], start + len(out), 0
        if out:
            yield packed(ids.slice(start), out)


@pandas_udf(_GREY)
def _crop_fit(grey: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    return pd.Series([
        _crop_fit_array(np.asarray(g, dtype=np.int16).reshape(int(h), int(w)), SIDE).reshape(-1)
        for g, h, w in zip(grey, height, width)
    ])


def is_blank(grey: np.ndarray) -> bool:
    """The ink rule of :func:`ink` on a decoded image."""
    return int((grey < INK_LEVEL).sum()) / grey.size < BLANK_SHARE


@pandas_udf(_PREPARED)
def _prepare(urls: pd.Series) -> pd.DataFrame:
    out = []
    for url in urls:
        status, grey = decode_payload(url)
        if grey is None:
            out.append((status, None))
        elif is_blank(grey):
            out.append(("blank", None))
        else:
            out.append(("scored", _crop_fit_array(grey.astype(np.int16), SIDE).reshape(-1)))
    return pd.DataFrame(out, columns=["status", "pixels"])


def prepared(arrivals: DataFrame) -> DataFrame:
    """``(upload_id, status, pixels)``: status empty, unreadable, blank or scored; 28x28 levels when scored.

    Decoding, the ink check and the crop-fit run in one pass per upload, so only the
    small 28x28 result leaves the task.
    """
    p = _prepare(F.col("data_url")).alias("p")
    return arrivals.select("upload_id", p).select("upload_id", "p.status", "p.pixels")


def triage(arrivals: DataFrame) -> DataFrame:
    """``(upload_id, status, height, width)``: empty, unreadable or readable with its size."""
    t = _triage(F.col("data_url")).alias("t")
    return arrivals.select("upload_id", t).select("upload_id", "t.status", "t.height", "t.width")


def decoded(arrivals: DataFrame) -> DataFrame:
    """``(upload_id, status, height, width, grey)``; grey is null unless readable."""
    payloads = arrivals.select("upload_id", "data_url")
    return payloads.mapInArrow(_decode, StructType([payloads.schema["upload_id"], *_DECODED]))


def grayscale(arrivals: DataFrame) -> DataFrame:
    """Readable uploads as ``(upload_id, height, width, grey)`` with 8-bit luma, row-major."""
    return decoded(arrivals).where(F.col("status") == "readable").drop("status")


def ink(grey: Column, height: Column, width: Column) -> tuple[Column, Column, Column]:
    """``(dark, total, blank)`` of a grey image: dark counts levels below the ink level."""
    dark = F.size(F.filter(grey, lambda v: v < INK_LEVEL)).cast("bigint")
    total = (height.cast("bigint") * width.cast("bigint"))
    return dark, total, (dark.cast("double") / total) < BLANK_SHARE


def blank_filter(grey_images: DataFrame) -> DataFrame:
    dark, total, blank = ink(F.col("grey"), F.col("height"), F.col("width"))
    return grey_images.select("upload_id", dark.alias("dark"), total.alias("total"), blank.alias("blank"))


def crop_fit(grey_images: DataFrame) -> DataFrame:
    """``(upload_id, pixels)``: centred square resampled to 28x28 grey levels."""
    return grey_images.select("upload_id", _crop_fit(F.col("grey"), F.col("height"), F.col("width")).alias("pixels"))


def auto_invert(levels: Column) -> tuple[Column, Column]:
    """``(inverted, pixels)`` on the 0..1 scale, inverted when the mean level is above one half.

    The test compares ``2 * sum`` with ``255 * n`` in integers, so an image at
    exactly one half never flips through rounding.
    """
    total = F.aggregate(levels, F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))
    inverted = (2 * total) > (255 * F.size(levels).cast("bigint"))
    return inverted, F.when(inverted, F.transform(levels, lambda v: 1.0 - v.cast("double") / 255.0)).otherwise(
        F.transform(levels, lambda v: v.cast("double") / 255.0))
