"""Canvas uploads scored as they arrive, into a keyed table equal to the batch scoring job.

Each micro-batch keeps the first arrival of every upload_id in it (the same
order as :func:`~glyphtext.operators.canvas.first_arrivals`), drops those that an
already landed copy precedes, scores the rest with the model loaded once for
the run, and lands them as partition ``batch=<id>``. A resend is therefore
scored only when it is earlier than every copy seen before (a late arrival);
the keyed table takes the earliest landed copy per upload_id, so the result
does not depend on how the stream was cut. A replayed batch overwrites its own
partition and ignores it when looking up earlier copies, so a restart from the
checkpoint neither loses nor doubles a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.operators import canvas as CV
from glyphtext.operators import digit_model as DM
from glyphtext.plans.canvas_jobs import score_canvas
from glyphtext.session import path_exists
from glyphtext.streaming.files import parquet_stream, run_to_end

UPLOAD_SCHEMA = "upload_id string, session_id string, sent_at timestamp, received_at timestamp, data_url string"
ARRIVAL_ORDER = ["received_at", "sent_at", "session_id", "data_url"]
RESULT_COLUMNS = ["status", "label", "confidence", "top3"]
LANDED_SCHEMA = ("upload_id string, received_at timestamp, sent_at timestamp, session_id string, data_url string, "
                 "status string, label bigint, confidence double, top3 array<bigint>")


def _order(alias: str):
    return F.struct(*[F.col(f"{alias}.{c}") for c in ARRIVAL_ORDER])


def _earlier_landed(spark: SparkSession, rows_dir: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, rows_dir):
        return None
    landed = spark.read.schema(f"{LANDED_SCHEMA}, batch bigint").option("basePath", rows_dir).parquet(rows_dir)
    return landed.where(F.col("batch") != batch_id).select("upload_id", *ARRIVAL_ORDER)


def _scorer(spark: SparkSession, table_dir: str, model: DM.DigitModel):
    rows_dir = os.path.join(table_dir, "rows")

    def land(batch: DataFrame, batch_id: int) -> None:
        firsts = CV.first_arrivals(batch)
        seen = _earlier_landed(spark, rows_dir, batch_id)
        if seen is not None:
            # An earlier-or-equal copy already landed: that copy's score stands.
            firsts = firsts.alias("n").join(
                seen.alias("l"),
                (F.col("n.upload_id") == F.col("l.upload_id")) & (_order("l") <= _order("n")),
                "left_anti")
        scored = score_canvas(firsts, model)
        landed = firsts.select("upload_id", *ARRIVAL_ORDER).join(scored, "upload_id")
        landed.write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch={batch_id}"))

    return land


def read_scored(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed result table: the score of each upload's earliest landed copy."""
    rows = spark.read.schema(LANDED_SCHEMA).parquet(f"{table_dir}/rows/*")
    first = F.min(F.struct(*[F.col(c) for c in [*ARRIVAL_ORDER, *RESULT_COLUMNS]])).alias("v")
    return rows.groupBy("upload_id").agg(first).select("upload_id", *[F.col(f"v.{c}").alias(c) for c in RESULT_COLUMNS])


def score_canvas_stream(spark: SparkSession, source: str, table_dir: str, model_dir: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Score the upload files at ``source`` up to now into the table at ``table_dir``; return the keyed table."""
    model = DM.DigitModel.load(spark, model_dir)
    stream = parquet_stream(spark, source, UPLOAD_SCHEMA, files_per_trigger)
    run_to_end(stream, _scorer(spark, table_dir, model), os.path.join(table_dir, "_checkpoint"))
    return read_scored(spark, table_dir)
