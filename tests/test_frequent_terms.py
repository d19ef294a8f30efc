"""Sketched document frequency: the stated error bound against exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from glyphtext.operators import features as FE
from glyphtext.plans import review_text as R


def _exact_df(spark, root):
    counts = R.word_ngrams_table(spark, root)
    return {r["term"]: r["df"] for r in counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).collect()}


@pytest.mark.parametrize("where", ["odd", "sf0.001"])
def test_bound_against_exact_counts(spark, data_root, where):
    root = os.path.join(data_root, where)
    n = R.load_current(spark, root).count()
    exact = _exact_df(spark, root)
    got = {r["term"]: r["est_df"] for r in R.approx_document_frequency_table(spark, root).collect()}
    for term, df in exact.items():
        if df >= 0.001 * n:
            assert term in got, term
    for term, est in got.items():
        df = exact.get(term, 0)
        assert df >= 0.0005 * n, term
        assert abs(est - df) <= 0.0005 * n, term


def test_sketch_collisions_never_hide_a_frequent_term(spark):
    # A sketch two cells wide collides almost every term; the exact recount must still
    # return every term at or over the threshold and nothing under it.
    docs = [(["a", "b", "c"],), (["a", "b"],), (["a"],), (["d", "a", "a"],), ([],), (None,)]
    frame = spark.createDataFrame(docs, "terms array<string>")
    got = {r["term"]: r["est_df"] for r in
           FE.frequent_terms(frame, "terms", 6, keep_share=2 / 6, must_share=2 / 6, error_share=1.5).collect()}
    assert got == {"a": 4, "b": 2}


def test_repeated_terms_in_one_document_count_once(spark):
    frame = spark.createDataFrame([(["x"] * 50,), (["y"],)], "terms array<string>")
    got = {r["term"]: r["est_df"] for r in FE.frequent_terms(frame, "terms", 2, keep_share=0.5, must_share=0.5).collect()}
    assert got == {"x": 1, "y": 1}
