"""Which languages and scripts reviews are written in, by role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.functions import language as L
from glyphtext.functions.text import strip_html
from glyphtext.session import read_table


def language_mix(reviews: DataFrame) -> DataFrame:
    """Per role: reviews, those mostly not in English, those in mixed scripts, and the share that is either. ``reviews`` has one row per review."""
    text = F.col("text")
    told = reviews.select("role", strip_html(F.col("review")).alias("text")).select(
        "role", L.mostly_foreign(text).alias("foreign"), L.mixed_script(reviews.sparkSession, text).alias("mixed"))
    return told.groupBy("role").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("foreign").alias("non_english"), F.count_if("mixed").alias("mixed_script"),
        (F.count_if(F.col("foreign") | F.col("mixed")) / F.count(F.lit(1))).alias("share"))


def review_language_mix_table(spark: SparkSession, root: str) -> DataFrame:
    """Whether labelled, test and unlabelled reviews of all sites match in language: the mix of each role's current reviews."""
    columns = ["review_id", "received_at", "review", "role"]
    arrivals = read_table(spark, root, "reviews").select(*columns).unionByName(read_table(spark, root, "site_reviews").select(*columns))
    latest = arrivals.groupBy("review_id").agg(F.max(F.struct(*columns[1:])).alias("v"))
    return language_mix(latest.select("v.role", "v.review"))
