"""Term counts made inside each document, and the plans that keep long tables of terms from being sorted or parsed again."""

import datetime as dt

from pyspark.sql import functions as F

from glyphtext.functions import text as T
from glyphtext.operators import features as FE
from glyphtext.operators import text_models as TM
from glyphtext.plans import review_text as R
from glyphtext.sources.reviews import REVIEW_SCHEMA

TEXTS = [("a", "to be or not to be a é😀"), ("b", ""), ("c", None), ("d", "  x  x ")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_equal_exploded_and_grouped_terms(spark):
    docs = spark.createDataFrame(TEXTS, "id string, clean string").withColumn("words", T.split_words(F.col("clean")))
    for counts, terms in ((FE.char_gram_counts, T.char_terms(F.col("clean"))), (FE.word_pair_counts, T.with_bigrams(F.col("words")))):
        got = _rows(FE.counted_terms(docs, "id", counts(F.col("clean"))))
        assert got == _rows(FE.term_counts(docs, "id", terms)) and {r[0] for r in got} == {"a", "d"}


def test_terms_are_counted_without_grouping_them(spark):
    docs = spark.createDataFrame([("a", "It was good, good")], "review_id string, review string")
    for preset in (R.WORD_TFIDF, R.CHAR_TFIDF):
        assert "Aggregate" not in _plan(R.preset_counts(docs, preset))


def test_labels_meet_terms_without_sorting_them(spark):
    present = spark.range(100).select(F.col("id").alias("doc"), F.lit("good").alias("term"), F.lit(0).alias("term_id"))
    labels = spark.range(100).select(F.col("id").alias("doc"), (F.col("id") % 4 == 0).cast("int").alias("sentiment"))
    vocab = spark.createDataFrame([("good", 0)], "term string, term_id int")
    ratios = FE.nb_log_ratio(present, labels, vocab, "doc", max_terms=10)
    assert "ShuffledHashJoin" in _plan(ratios) and "SortMergeJoin" not in _plan(ratios)
    assert [(r.pos, r.neg) for r in ratios.collect()] == [(25, 75)]


def test_frequent_terms_find_the_tokens_of_a_review_once(spark, tmp_path):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(f"r{k}", k, "test", None, "very good film", now, now) for k in range(3)],
                          REVIEW_SCHEMA).write.parquet(str(tmp_path / "reviews.parquet"))
    found = R.approx_document_frequency_table(spark, str(tmp_path))
    assert _plan(found).count(T.WORD_TOKEN_RE) == 1
    assert _rows(found) == [(t, 3) for t in ("film", "good", "good film", "very", "very good")]


def test_terms_are_weighed_inside_their_review(spark):
    docs = spark.createDataFrame([("a", "good good film"), ("b", "good film"), ("c", None), ("d", "a film so good, so odd")], "review_id string, review string")
    preset = R.VocabPreset("word", 2, None, 10)
    weights, vocab = R.tfidf_long(docs, preset)
    assert "Exchange" not in _plan(weights) and "Window" not in _plan(weights)
    want = FE.tfidf(R.preset_counts(docs, preset), vocab, "review_id")
    near = lambda df: [(*r[:3], round(r[3], 12)) for r in _rows(df)]
    assert near(weights) == near(want) and {r.term for r in vocab.collect()} == {"film", "good", "good film"}
    present, _ = R.presence_long(docs, preset=preset)
    assert "Exchange" not in _plan(present) and _rows(present) == [(*r[:3], 1) for r in near(want)]


def test_log_ratios_need_no_join_with_reviews(spark, tmp_path):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("r0", "labeled", 1), ("r1", "labeled", 1), ("r2", "labeled", 0), ("r3", "labeled", None), ("r4", "test", None), ("r5", "unlabeled", 0)]
    spark.createDataFrame([(i, 1, role, label, "good film", now, now) for i, role, label in rows],
                          REVIEW_SCHEMA).write.parquet(str(tmp_path / "reviews.parquet"))
    assert {(r.term, r.pos, r.neg) for r in R.nb_log_ratio_table(spark, str(tmp_path)).collect()} == {(t, 2, 1) for t in ("film", "good", "good film")}
    found = R.nb_features_table(spark, str(tmp_path))
    assert "ShuffledHashJoin" not in _plan(found) and "SortMergeJoin" not in _plan(found)
    assert {r.review_id for r in found.collect()} == {"r0", "r1", "r2", "r3", "r4"}


def test_training_rows_are_made_without_shuffling_terms(spark):
    docs = spark.createDataFrame([("a", "good good film", 1), ("b", "good film", 0), ("c", None, None)], "review_id string, review string, label int")
    preset = R.VocabPreset("word", 2, None, 10)
    rows, size = R.tfidf_rows(docs, preset, "label")
    want = TM.sparse_rows(docs.select("review_id", "label"), R.tfidf_long(docs, preset)[0])
    assert size == 3 and "Exchange" not in _plan(rows) and _rows(rows) == _rows(want)
