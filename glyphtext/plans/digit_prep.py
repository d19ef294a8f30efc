"""Table-level digit preparation jobs: ``job(spark, root)`` reads the digit tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphtext.functions import images as IM
from glyphtext.operators import augment as AU
from glyphtext.operators import splits as SP
from glyphtext.operators.warp import affine_warp
from glyphtext.operators.image_stats import pixel_stats, stats_values
from glyphtext.session import land, read_table, run_dir
from glyphtext.sources import digits as D
from glyphtext.sources import extra_digits as X

SIDE = D.SIDE


def pack_pixels_table(spark: SparkSession, root: str) -> DataFrame:
    return D.pack_pixels(read_table(spark, root, "digit_train"))


def ingest_digit_tables_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "ingest_digit_tables")
    return D.ingest_digit_tables(read_table(spark, root, "digit_train"), read_table(spark, root, "digit_test"), out_dir)


def pixel_stats_table(spark: SparkSession, root: str) -> DataFrame:
    return pixel_stats(D.load_clean_train(spark, root))


def standardize_pixels_table(spark: SparkSession, root: str) -> DataFrame:
    clean = D.load_clean_train(spark, root).cache()
    mean, std = stats_values(clean)
    return clean.select("image_id", IM.standardize(IM.scale01(F.col("pixels")), mean, std).alias("pixels"))


def shift_image_table(spark: SparkSession, root: str, dx: int = 1, dy: int = 0, fill: int = 0) -> DataFrame:
    clean = D.load_clean_train(spark, root)
    return clean.select("image_id", IM.shift(F.col("pixels"), SIDE, SIDE, dx, dy, F.lit(fill).cast("smallint"))
                        .cast("array<smallint>").alias("pixels"))


def random_shift_table(spark: SparkSession, root: str, p: float = 0.85, seed: int = 42) -> DataFrame:
    clean = D.load_clean_train(spark, root)
    dx, dy = AU.random_offsets(seed, F.col("image_id"), F.lit(1), p)
    moved = clean.select("image_id", "pixels", dx.alias("dx"), dy.alias("dy"))
    return moved.select("image_id", "dx", "dy", IM.shift(F.col("pixels"), SIDE, SIDE, F.col("dx"), F.col("dy"),
                                                         F.lit(0).cast("smallint")).cast("array<smallint>").alias("pixels"))


def affine_warp_table(spark: SparkSession, root: str, angle: float = 10.0, scale: float = 1.05,
                      tx: float = 0.05, ty: float = -0.05) -> DataFrame:
    clean = D.load_clean_train(spark, root).select(
        "image_id", IM.scale01(F.col("pixels")).alias("px"), F.lit(float(angle)).alias("ang"),
        F.lit(float(scale)).alias("scl"), F.lit(float(tx)).alias("tx"), F.lit(float(ty)).alias("ty"))
    return affine_warp(clean, SIDE, SIDE).select("image_id", F.col("px").alias("pixels"))


def gaussian_noise_table(spark: SparkSession, root: str, sigma: float = 0.03, p: float = 0.25, seed: int = 42) -> DataFrame:
    clean = D.load_clean_train(spark, root)
    on = AU.draw(seed, F.col("image_id"), F.lit(1), "noise") < p
    px = IM.scale01(F.col("pixels"))
    return clean.select("image_id", on.alias("noisy"),
                        IM.gaussian(px, F.when(on, sigma), seed, F.col("image_id"), "noise").alias("pixels"))


def augment_table(spark: SparkSession, root: str, policy: str = "base", copies: int = 1, seed: int = 42) -> DataFrame:
    clean = D.load_clean_train(spark, root).cache()
    mean, std = stats_values(clean)
    return AU.augment(clean, policy, mean, std, copies, seed)


def stratified_three_way_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    clean = D.load_clean_train(spark, root).select("image_id", "label")
    return SP.stratified_three_way(clean, "label", "image_id", 0.1, seed).select("image_id", "label", "split")


def epoch_batches_table(spark: SparkSession, root: str, epochs: int = 10, batch_size: int = 256, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Training shards: one fresh order per epoch, written partitioned by epoch."""
    clean = D.load_clean_train(spark, root).select("image_id")
    shards = SP.epoch_batches(clean, "image_id", epochs, batch_size, seed)
    out_dir = out_dir or run_dir(spark, "epoch_batches")
    shards.write.mode("overwrite").partitionBy("epoch").parquet(out_dir)
    # The schema is stated so that a run with no clean images reads back as an empty table.
    fields = [f for f in shards.schema.fields if f.name != "epoch"] + [shards.schema["epoch"]]
    back = spark.read.schema(StructType(fields)).parquet(out_dir)
    return back.select(F.col("epoch").cast("int"), "image_id", "batch", "position")


def _extra(spark, root):
    return read_table(spark, root, "extra_digits")


def read_image_sources_table(spark: SparkSession, root: str) -> DataFrame:
    """Usable images of all extra sources; rejected rows per source are written as ``rejected_images`` under the shared folder."""
    valid, rejected = X.read_image_sources(_extra(spark, root))
    land(spark.createDataFrame(sorted(rejected.items()), "source string, rejected long"), "rejected_images")
    return valid


def fix_orientation_table(spark: SparkSession, root: str) -> DataFrame:
    rows = X.classify_sources(_extra(spark, root)).where((F.col("source") == "scan_t") & (F.size("pixels") == 784))
    return X.fix_orientation(rows.withColumn("height", F.lit(28)).withColumn("width", F.lit(28))).select(
        "sample_id", "label", "pixels")


def resize_bilinear_table(spark: SparkSession, root: str) -> DataFrame:
    rows = X.classify_sources(_extra(spark, root)).where((F.col("source") == "scan_s") & (F.size("pixels") == 256))
    return X.resize_to(rows, 16, 16, SIDE).select("sample_id", "label", "pixels")


def harmonize_sources_table(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = X.read_image_sources(_extra(spark, root))
    return X.harmonize(valid, D.load_clean_train(spark, root))


def sample_exact_table(spark: SparkSession, root: str, limit: int = 80_000, seed: int = 42) -> DataFrame:
    rows = _extra(spark, root).dropDuplicates(["sample_id"]).select("sample_id", "source", "label")
    return SP.sample_exact(rows, "sample_id", limit, seed)
