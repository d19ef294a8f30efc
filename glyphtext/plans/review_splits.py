"""Splits of the labelled reviews and the keyed review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphtext.operators import splits as SP
from glyphtext.session import read_table, run_dir
from glyphtext.sources.reviews import current_reviews, labelled_set
from glyphtext.sources.review_table import merge_reviews


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return labelled_set(current_reviews(read_table(spark, root, "reviews")))


def stratified_holdout_table(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    lab = labelled(spark, root).select("review_id", "sentiment")
    return SP.stratified_holdout(lab, "sentiment", "review_id", fraction, seed).select("review_id", "sentiment", "split")


def stratified_kfold_table(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    lab = labelled(spark, root).select("review_id", "sentiment")
    return SP.stratified_kfold(lab, "sentiment", "review_id", k, seed).select("review_id", "sentiment", "fold")


def upsert_reviews_table(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the review arrivals into a keyed table; a rerun with the same ``table_dir`` adds only what is new."""
    return merge_reviews(spark, read_table(spark, root, "reviews"), table_dir or run_dir(spark, "upsert_reviews"))
