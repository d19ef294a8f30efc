"""Clean a document corpus for training, stage by stage.

Every stage takes the documents its predecessor kept and returns documents with
the same columns. ``run`` lands each result as Parquet before the next stage
reads it, so a stopped run costs one stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.llm import decontamination, mixing, pii, quality, simhash
from glyphtext.llm.row_marks import address, on_file, without_rows
from glyphtext.session import read_table, run_dir, temporary


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules, learned from the labelled ones, score below one half."""
    model = quality.learn_quality(docs, read_table(spark, root, "labels"))
    return quality.score_quality(docs, model).where(F.col("score") >= 0.5).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more; others with the same doc_id, or also without one, stay."""
    docs = on_file(docs)
    leaks = decontamination.find_leaks(docs.select(address(docs).alias("doc_id"), "text"), read_table(spark, root, "benchmark")).where(~F.col("short"))
    return without_rows(docs, leaks.select("doc_id.*"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of personal data; other texts stay as they are."""
    return pii.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents until each source has its share of the mix."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``. What a stage needs goes once its result is landed."""
    docs, needed = read_table(spark, root, "documents"), []
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline_{name}")
        with temporary(spark) as scratch:
            scratch += needed
            stage(spark, docs, root).write.parquet(path)
        docs, needed = spark.read.parquet(path), [path]
    return docs
