"""The keyed review table takes new rows at any time and ignores what it holds."""

from datetime import datetime

from glyphtext.sources.review_table import merge_reviews
from glyphtext.sources.reviews import REVIEW_SCHEMA


def rows(spark, *found):
    """Made-up reviews: id, text and day of arrival in January."""
    return spark.createDataFrame([(i, 1, "labeled", 1, text, datetime(2025, 1, 1), datetime(2025, 1, day)) for i, text, day in found], REVIEW_SCHEMA)


def current(df):
    return {r.review_id: r.review for r in df.collect()}


def test_later_rows_of_a_landed_month_are_kept(spark, tmp_path):
    table = f"file://{tmp_path}/table"
    assert current(merge_reviews(spark, rows(spark, ("1_9", "old", 2)), table)) == {"1_9": "old"}
    new = rows(spark, ("1_9", "old", 2), ("1_9", "edited", 20), ("2_3", "new", 21))
    assert current(merge_reviews(spark, new, table)) == {"1_9": "edited", "2_3": "new"}


def test_replays_and_late_versions_change_nothing(spark, tmp_path):
    table = f"file://{tmp_path}/table"
    all_rows = rows(spark, ("1_9", "edited", 20), ("2_3", None, 21))
    merge_reviews(spark, all_rows, table)
    assert current(merge_reviews(spark, rows(spark, ("1_9", "old", 2)), table)) == {"1_9": "edited", "2_3": None}
    merge_reviews(spark, all_rows, table)
    assert spark.read.parquet(f"{table}/rows").count() == 3
