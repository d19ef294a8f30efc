"""Per-epoch training log lines parsed into typed records.

A line is kept when it is a JSON object with an integer ``epoch`` and a
``stage``. Exact repeated rows count once; when an epoch of a run and stage is
logged again (a restart), the line with the latest ``logged_at`` wins, ties
to the greatest line text. NaN metric values stay NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["train_loss", "train_acc", "val_loss", "val_acc"]
LINE_SCHEMA = "stage string, epoch string, train_loss double, train_acc double, val_loss double, val_acc double"


def parse_lines(log: DataFrame) -> DataFrame:
    """All lines with parsed fields and ``valid`` (object with integer epoch and a stage)."""
    parsed = log.withColumn("j", F.from_json(F.col("line"), LINE_SCHEMA, {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}))
    # Only a bare number that fits an int is an epoch; a quoted one is text.
    epoch = F.col("j.epoch").try_cast("int")
    epoch_ok = F.col("j.epoch").rlike(r"^-?[0-9]+$") & epoch.isNotNull() & F.col("line").rlike(r'"epoch"\s*:\s*-?[0-9]')
    is_object = F.trim(F.col("line")).startswith("{") & F.trim(F.col("line")).endswith("}")
    return parsed.select(
        "run_id", "logged_at", "line",
        F.col("j.stage").alias("stage"),
        F.when(epoch_ok, epoch).alias("epoch"),
        *[F.col(f"j.{m}").alias(m) for m in METRICS],
        *[F.col("line").rlike(f'"{m}"\\s*:').alias(f"has_{m}") for m in METRICS],
        (F.col("j").isNotNull() & is_object & F.col("j.stage").isNotNull() & epoch_ok).alias("valid"),
    )


def latest_records(records: DataFrame) -> DataFrame:
    """One winning record per ``(run_id, stage, epoch)`` among parsed valid lines or earlier winners.

    The winner is a max over ``(logged_at, line, ...)``, so winners of separate
    batches reduce again to the winner of their union.
    """
    keep = [c for c in records.columns if c not in ("run_id", "stage", "epoch")]
    win = F.max(F.struct(F.col("logged_at"), F.col("line"), *[F.col(c) for c in keep if c not in ("logged_at", "line")])).alias("w")
    return records.groupBy("run_id", "stage", "epoch").agg(win).select(
        "run_id", "stage", "epoch", *[F.col(f"w.{c}").alias(c) for c in keep])


def epoch_records(log: DataFrame) -> DataFrame:
    """One winning record per ``(run_id, stage, epoch)``."""
    return latest_records(parse_lines(log).where("valid").drop("valid"))


def skipped_lines(log: DataFrame) -> int:
    return parse_lines(log).where(~F.col("valid")).count()
