"""Table-level jobs over the training logs and run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphtext.operators import training_logs as TL
from glyphtext.session import read_table, run_dir
from glyphtext.sources.training_logs import epoch_records, skipped_lines


def _records(spark, root):
    return epoch_records(read_table(spark, root, "epoch_log"))


def run_metrics_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Long metrics table, written with a count of skipped malformed lines."""
    log = read_table(spark, root, "epoch_log")
    metrics = TL.metrics_long(epoch_records(log), read_table(spark, root, "train_runs"))
    out_dir = out_dir or run_dir(spark, "run_metrics")
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    spark.createDataFrame([(skipped_lines(log),)], "skipped_lines bigint").write.mode("overwrite").parquet(f"{out_dir}/skipped")
    return spark.read.parquet(f"{out_dir}/metrics")


def best_epoch_table(spark: SparkSession, root: str) -> DataFrame:
    return TL.best_epochs(_records(spark, root))


def early_stop_epoch_table(spark: SparkSession, root: str) -> DataFrame:
    return TL.early_stop(_records(spark, root))


def experiment_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return TL.experiment_summary(_records(spark, root), read_table(spark, root, "train_runs"))


def fold_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return TL.fold_summary(_records(spark, root), read_table(spark, root, "train_runs"))


def training_setting_effects_table(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and best epoch of digit runs that differ in one setting only, per pair of its values."""
    return TL.setting_effects(_records(spark, root), read_table(spark, root, "train_runs"))
