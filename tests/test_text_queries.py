"""Text queries equal their reference SQL on the sf0.01 tables and run on the odd tables."""

import pytest

from glyphtext.plans import review_text as R
from tests.oracle import assert_same

CASES = [
    ("strip_html", R.strip_html_table, R.STRIP_HTML_SQL, "review_id", ("text",)),
    ("clean_letters", R.clean_letters_table, R.CLEAN_LETTERS_SQL, "review_id", ()),
    ("normalize_words", R.normalize_words_table, R.NORMALIZE_WORDS_SQL, "review_id", ()),
    ("normalize_chars", R.normalize_chars_table, R.NORMALIZE_CHARS_SQL, "review_id", ()),
    ("tokenize", R.tokenize_table, R.TOKENIZE_SQL, "review_id", ()),
    ("text_lengths", R.text_lengths_table, R.TEXT_LENGTHS_SQL, "review_id", ()),
    ("corpus_union", R.corpus_union_table, R.CORPUS_UNION_SQL, "review_id", ()),
    ("dataset_summary", R.dataset_summary_table, R.DATASET_SUMMARY_SQL, ["role", "sentiment"], ()),
    ("input_integrity", R.input_integrity_table, R.INPUT_INTEGRITY_SQL, "role", ()),
    ("duplicate_text_leakage", R.duplicate_text_leakage_table, R.DUPLICATE_TEXT_LEAKAGE_SQL, "review_id", ()),
    ("word_ngrams", R.word_ngrams_table, R.WORD_NGRAMS_SQL, ["review_id", "term"], ()),
    ("vocabulary", R.vocabulary_table, R.VOCABULARY_SQL, "term", ()),
    ("word_tfidf", R.word_tfidf_table, R.WORD_TFIDF_SQL, ["review_id", "term"], ()),
    ("binary_ngrams", R.binary_ngrams_table, R.BINARY_NGRAMS_SQL, ["review_id", "term"], ()),
    ("nb_log_ratio", R.nb_log_ratio_table, R.NB_LOG_RATIO_SQL, "term", ()),
    ("nb_features", R.nb_features_table, R.NB_FEATURES_SQL, ["review_id", "term"], ()),
]


@pytest.mark.parametrize("name,job,sql,key,ws", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, key, ws):
    assert_same(job(spark, sf001), sf001, sql, key, tol=1e-9, text_ws=ws)


@pytest.mark.parametrize("name,job,sql,key,ws", CASES[:10], ids=[c[0] for c in CASES[:10]])
def test_odd_rows_match_reference_sql(spark, odd, name, job, sql, key, ws):
    assert_same(job(spark, odd), odd, sql, key, tol=1e-9, text_ws=ws)


def test_char_tfidf_rows_have_unit_norm(spark, sf001):
    from pyspark.sql import functions as F

    norms = R.char_tfidf_table(spark, sf001).groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("n"))
    assert norms.where(F.abs(F.col("n") - 1) > 1e-9).count() == 0
