"""Global pixel statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pixel_stats(images: DataFrame, pixels_col: str = "pixels") -> DataFrame:
    """One row ``(n_images, mean, std)`` on the 0..1 scale; std is the population std plus 1e-6.

    Per-row integer sums keep the total exact; one aggregate finishes it.
    """
    px = F.col(pixels_col)
    per_row = images.select(
        F.aggregate(px, F.lit(0).cast("bigint"), lambda a, p: a + p).alias("s"),
        F.aggregate(px, F.lit(0).cast("bigint"), lambda a, p: a + p.cast("bigint") * p).alias("ss"),
        F.size(px).cast("bigint").alias("n"),
    )
    tot = per_row.agg(F.count(F.lit(1)).alias("n_images"), F.sum("s").alias("s"), F.sum("ss").alias("ss"), F.sum("n").alias("n"))
    mean = F.col("s") / F.col("n")
    var = F.col("ss") / F.col("n") - mean * mean
    return tot.select(
        "n_images", (mean / 255.0).alias("mean"), (F.sqrt(F.greatest(var, F.lit(0.0))) / 255.0 + 1e-6).alias("std")
    )


def stats_values(images: DataFrame) -> tuple[float, float]:
    """``(mean, std)`` as numbers; NaN for both when there are no images."""
    row = pixel_stats(images).first()
    if row is None or row["mean"] is None:
        return float("nan"), float("nan")
    return float(row["mean"]), float(row["std"])
