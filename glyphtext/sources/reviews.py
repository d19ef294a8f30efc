"""The review table: raw arrivals and the current version of each review.

Reviews arrive with resends and edits. The current version of a review is the
row with the latest ``received_at``; among equal arrival times the greatest
review text wins (code-point order, null lowest), then the remaining columns.
The rule is a max over a struct, so it is associative, commutative and
idempotent: it can be applied per batch, per partition or over a union of
batches with the same result, and Spark aggregates it map-side before the
shuffle on ``review_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["review_id", "title_id", "role", "sentiment", "review", "written_at", "received_at"]
REVIEW_SCHEMA = (
    "review_id string, title_id bigint, role string, sentiment int, review string, "
    "written_at timestamp, received_at timestamp"
)
# Order of the tie-break: arrival, text, then the remaining columns.
_PRECEDENCE = ["received_at", "review", "title_id", "role", "sentiment", "written_at"]


def current_reviews(reviews: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per review_id: the latest version under the precedence rule.

    ``carry`` names columns derived from the others (such as cleaned text) that
    ride along with the winning row; they come last in the struct, so they
    never change which row wins.
    """
    latest = F.max(F.struct(*[F.col(c) for c in [*_PRECEDENCE, *carry]])).alias("v")
    return reviews.groupBy("review_id").agg(latest).select(
        "review_id", *[F.col(f"v.{c}").alias(c) for c in [*REVIEW_COLUMNS, *carry] if c != "review_id"]
    )


def labelled_set(current: DataFrame) -> DataFrame:
    """Current labelled reviews with a usable 0/1 sentiment."""
    return current.where((F.col("role") == "labeled") & F.col("sentiment").isin(0, 1))


def test_set(current: DataFrame) -> DataFrame:
    return current.where(F.col("role") == "test")


# DuckDB form of the same rule, used by reference queries over a ``reviews`` view.
CURRENT_REVIEWS_CTE = """current_reviews AS (
  SELECT review_id, title_id, role, sentiment, review, written_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC,
      review DESC NULLS LAST, title_id DESC NULLS LAST, role DESC NULLS LAST,
      sentiment DESC NULLS LAST, written_at DESC NULLS LAST) AS rn
    FROM reviews) WHERE rn = 1)"""

LABELLED_SET_CTE = """labelled_set AS (
  SELECT * FROM current_reviews WHERE role = 'labeled' AND sentiment IN (0, 1))"""

CURRENT_REVIEWS_SQL = f"WITH {CURRENT_REVIEWS_CTE} SELECT * FROM current_reviews"
