"""Training logs followed as a stream into a keyed table of each run and stage's best epoch.

A micro-batch parses its lines, counts the malformed ones, and lands the
winning record of each ``(run_id, stage, epoch)`` it saw. It then recomputes
the best epoch only for the runs and stages it touched, from their winners
over all landed batches, and lands those rows as version ``batch_id``. The
current table is the latest version of each key. A restart re-logging an
earlier epoch therefore replaces it even after later epochs arrived, and the
best epoch can move to a lower one. A key whose lines no longer hold a usable
val_acc lands a row without a best epoch, which hides it. Every landed part is
overwritten per batch id, so a replay after a failure lands nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.operators.training_logs import best_epochs
from glyphtext.sources.training_logs import latest_records, parse_lines
from glyphtext.streaming.files import parquet_stream, run_to_end

LOG_SCHEMA = "run_id string, logged_at timestamp, line string"
RECORD_SCHEMA = (
    "run_id string, stage string, epoch int, logged_at timestamp, line string, "
    "train_loss double, train_acc double, val_loss double, val_acc double, "
    "has_train_loss boolean, has_train_acc boolean, has_val_loss boolean, has_val_acc boolean"
)
BEST_SCHEMA = (
    "run_id string, stage string, best_epoch int, best_val_acc double, val_loss double, "
    "epochs_seen bigint, last_logged_at timestamp, version bigint"
)
OUTPUT_COLUMNS = ["run_id", "stage", "best_epoch", "best_val_acc", "val_loss", "epochs_seen", "last_logged_at"]


def best_for_keys(records: DataFrame) -> DataFrame:
    """Best epoch, distinct epochs and latest log time per ``(run_id, stage)`` of winning records."""
    stats = records.groupBy("run_id", "stage").agg(
        F.count_distinct("epoch").alias("epochs_seen"), F.max("logged_at").alias("last_logged_at"))
    return stats.join(best_epochs(records), ["run_id", "stage"], "left")


def _lander(spark: SparkSession, table_dir: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        skipped = parsed.where(~F.col("valid")).agg(F.count(F.lit(1)).alias("skipped_lines"))
        skipped.write.mode("overwrite").parquet(os.path.join(table_dir, "skipped", f"batch={batch_id}"))
        winners = latest_records(parsed.where("valid").drop("valid"))
        winners.select(*[f.split()[0] for f in RECORD_SCHEMA.split(", ")]).write.mode("overwrite").parquet(
            os.path.join(table_dir, "records", f"batch={batch_id}"))
        parsed.unpersist()
        touched = spark.read.parquet(os.path.join(table_dir, "records", f"batch={batch_id}")).select("run_id", "stage").distinct()
        landed = spark.read.schema(RECORD_SCHEMA).parquet(f"{table_dir}/records/*")
        merged = latest_records(landed.join(touched, ["run_id", "stage"], "left_semi"))
        best = best_for_keys(merged).withColumn("version", F.lit(batch_id).cast("bigint"))
        best.select(*[f.split()[0] for f in BEST_SCHEMA.split(", ")]).write.mode("overwrite").parquet(
            os.path.join(table_dir, "best", f"batch={batch_id}"))

    return land


def read_best(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current keyed table: the latest landed version of each run and stage that has a best epoch."""
    rows = spark.read.schema(BEST_SCHEMA).parquet(f"{table_dir}/best/*")
    latest = rows.groupBy("run_id", "stage").agg(F.max(F.struct("version", *OUTPUT_COLUMNS[2:])).alias("b"))
    return latest.select("run_id", "stage", *[F.col(f"b.{c}").alias(c) for c in OUTPUT_COLUMNS[2:]]).where(
        F.col("best_epoch").isNotNull())


def skipped_line_count(spark: SparkSession, table_dir: str) -> int:
    """Malformed lines skipped over every landed batch."""
    rows = spark.read.schema("skipped_lines bigint").parquet(f"{table_dir}/skipped/*")
    return rows.agg(F.coalesce(F.sum("skipped_lines"), F.lit(0))).first()[0]


def follow_epoch_log(spark: SparkSession, source: str, table_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Follow the log files at ``source`` up to now into the table at ``table_dir``; return the current table."""
    stream = parquet_stream(spark, source, LOG_SCHEMA, files_per_trigger)
    run_to_end(stream, _lander(spark, table_dir), os.path.join(table_dir, "_checkpoint"))
    return read_best(spark, table_dir)
