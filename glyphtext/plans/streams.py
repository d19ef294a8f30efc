"""Streaming jobs over the input tables: review landing, best-epoch tracking and canvas scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphtext.plans import digit_models as DMP
from glyphtext.session import run_dir
from glyphtext.streaming.best_epoch import follow_epoch_log
from glyphtext.streaming.canvas_scoring import score_canvas_stream
from glyphtext.streaming.review_landing import land_review_stream


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_review_landing_table(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Current version of each review with its word-normalised text, landed from the review stream."""
    table_dir = table_dir or run_dir(spark, "stream_review_landing")
    return land_review_stream(spark, _source(root, "reviews"), table_dir)


def stream_best_epoch_table(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Best epoch of each run and stage, kept current while following the training-log stream."""
    table_dir = table_dir or run_dir(spark, "stream_best_epoch")
    return follow_epoch_log(spark, _source(root, "epoch_log"), table_dir)


def score_canvas_stream_table(spark: SparkSession, root: str, table_dir: str | None = None,
                              model_dir: str | None = None) -> DataFrame:
    """Status, label, confidence and top classes of every canvas upload, scored as the uploads arrive.

    Uses the saved digit model at ``model_dir``; when none is given, the base
    network of ``root``'s labelled digits, as the batch job does.
    """
    table_dir = table_dir or run_dir(spark, "score_canvas_stream")
    if model_dir is None:
        model_dir = DMP.stored_network(spark, root)
    return score_canvas_stream(spark, _source(root, "canvas_uploads"), table_dir, model_dir)
