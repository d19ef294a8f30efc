"""Digit image tables: wide pixel columns packed into arrays, validated and landed.

Images are ``(image_id, label, height, width, pixels array<smallint>)`` in
row-major order. Rows equal in ``image_id`` are copies of one image, so
deduplication is keyed on ``image_id`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.session import read_table

SIDE = 28
N_PIXELS = SIDE * SIDE


def pixel_columns(n: int = N_PIXELS) -> list[str]:
    return [f"pixel{i}" for i in range(n)]


def packed(wide: DataFrame, n: int = N_PIXELS) -> F.Column:
    """The pixel columns ``pixel0..pixel{n-1}`` (by name, not file position) as one array."""
    return F.array(*[F.col(c).cast("smallint") for c in pixel_columns(n)])


def valid_pixels(pixels: F.Column, lo: int = 0, hi: int = 255) -> F.Column:
    return F.forall(pixels, lambda p: p.isNotNull() & (p >= lo) & (p <= hi))


def valid_label(label: F.Column, n_classes: int = 10) -> F.Column:
    return label.isNotNull() & (label >= 0) & (label < n_classes)


def pack_pixels(wide: DataFrame) -> DataFrame:
    """``(image_id, label, pixels)`` once per image_id; nulls and out-of-range values kept."""
    label = F.col("label") if "label" in wide.columns else F.lit(None).cast("bigint")
    return wide.select("image_id", label.alias("label"), packed(wide).alias("pixels")).dropDuplicates(["image_id"])


def clean_images(train_wide: DataFrame) -> DataFrame:
    """Labelled images fit for training: label 0..9 and every pixel present and in 0..255."""
    return pack_pixels(train_wide).where(valid_label(F.col("label")) & valid_pixels(F.col("pixels")))


def scorable_images(test_wide: DataFrame) -> DataFrame:
    """Distinct unlabelled images whose pixels are all present and in range."""
    return pack_pixels(test_wide).where(valid_pixels(F.col("pixels"))).select("image_id", "pixels")


def load_clean_train(spark: SparkSession, root: str) -> DataFrame:
    return clean_images(read_table(spark, root, "digit_train"))


def load_scorable_test(spark: SparkSession, root: str) -> DataFrame:
    return scorable_images(read_table(spark, root, "digit_test"))


def classify_digit_rows(train_wide: DataFrame, test_wide: DataFrame) -> DataFrame:
    """Both tables packed, with ``role`` and a ``reason`` that is null for valid rows."""
    train = pack_pixels(train_wide).withColumn("role", F.lit("train"))
    test = pack_pixels(test_wide).withColumn("role", F.lit("test"))
    rows = train.unionByName(test)
    bad_label = (F.col("role") == "train") & ~F.coalesce(valid_label(F.col("label")), F.lit(False))
    null_px = F.exists("pixels", lambda p: p.isNull())
    out_px = F.exists("pixels", lambda p: (p < 0) | (p > 255))
    reason = (F.when(null_px, F.lit("null pixel")).when(out_px, F.lit("pixel out of range"))
              .when(bad_label, F.lit("bad label")))
    return rows.withColumn("reason", reason)


def ingest_digit_tables(train_wide: DataFrame, test_wide: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Land both wide tables as one validated image table plus a quarantine.

    Writes ``images`` (valid rows), ``quarantine`` (invalid rows with a reason)
    and ``counts`` (kept and quarantined per role) under ``out_dir`` when given,
    and returns the valid rows.
    """
    rows = classify_digit_rows(train_wide, test_wide)
    images = rows.where(F.col("reason").isNull()).select(
        "image_id", "role", F.when(F.col("role") == "train", F.col("label")).cast("bigint").alias("label"),
        F.lit(SIDE).alias("height"), F.lit(SIDE).alias("width"), "pixels",
    )
    if out_dir is None:
        return images
    rows = rows.persist()
    images.write.mode("overwrite").parquet(f"{out_dir}/images")
    rows.where(F.col("reason").isNotNull()).select("image_id", "role", "label", "reason", "pixels") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rows.groupBy("role").agg(
        F.count_if(F.col("reason").isNull()).alias("kept"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")
    ).write.mode("overwrite").parquet(f"{out_dir}/counts")
    rows.unpersist()
    return images.sparkSession.read.parquet(f"{out_dir}/images")
