"""A keyed review table maintained by merging arrivals.

Every merge appends the arrivals that the table doesn't hold yet, and the
current table is the precedence rule of :func:`current_reviews` over all landed
rows. Because that rule is a max, the result does not depend on how arrivals
were cut into batches, on their order or on replays, and a merge that stopped
half-way is made good by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.session import path_exists
from glyphtext.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, current_reviews


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """One current row per review of the table."""
    return current_reviews(_landed(spark, table_dir))


def _landed(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{table_dir}/rows")


def merge_reviews(spark: SparkSession, arrivals: DataFrame, table_dir: str) -> DataFrame:
    """Land the newest version of each arriving review, unless it is there already; return the current table."""
    rows = current_reviews(arrivals.select(*REVIEW_COLUMNS))
    if path_exists(spark, f"{table_dir}/rows"):
        digest = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0001")) for c in REVIEW_COLUMNS if c != "review_id"])
        held = _landed(spark, table_dir).select(F.col("review_id").alias("held_id"), digest.alias("held_digest"))
        same = F.col("review_id").eqNullSafe(F.col("held_id")) & (digest == F.col("held_digest"))
        rows = rows.join(held, same, "left_anti")
    rows.write.mode("append").parquet(f"{table_dir}/rows")
    return read_current(spark, table_dir)
