"""Review arrivals followed as a stream into a keyed table of current reviews.

Each micro-batch is reduced to one row per review under the precedence rule of
:func:`~glyphtext.sources.reviews.current_reviews`, given its word-normalised
text, and landed as its own partition ``batch=<id>``. Because the rule is a
max, the current table over all landed partitions does not depend on how the
stream was cut into batches, and late arrivals (received long after they were
written) still replace older versions. Overwriting a batch's partition on
replay makes a restart from the checkpoint land nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.functions.text import normalize_words
from glyphtext.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, current_reviews
from glyphtext.streaming.files import parquet_stream, run_to_end

LANDED_SCHEMA = f"{REVIEW_SCHEMA}, clean_text string"
OUTPUT_COLUMNS = ["review_id", "title_id", "role", "sentiment", "received_at", "clean_text"]


def _lander(table_dir: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        reduced = current_reviews(batch.select(*REVIEW_COLUMNS)).withColumn("clean_text", normalize_words(F.col("review")))
        reduced.write.mode("overwrite").parquet(os.path.join(table_dir, "rows", f"batch={batch_id}"))

    return land


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current keyed table: one row per review_id over every landed batch."""
    rows = spark.read.schema(LANDED_SCHEMA).parquet(f"{table_dir}/rows/*")
    return current_reviews(rows, carry=("clean_text",)).select(*OUTPUT_COLUMNS)


def land_review_stream(spark: SparkSession, source: str, table_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Follow the review files at ``source`` up to now into the table at ``table_dir``; return the current table."""
    stream = parquet_stream(spark, source, REVIEW_SCHEMA, files_per_trigger)
    run_to_end(stream, _lander(table_dir), os.path.join(table_dir, "_checkpoint"))
    return read_landed(spark, table_dir)
