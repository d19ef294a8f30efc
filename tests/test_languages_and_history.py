"""Languages and scripts of reviews, and the order of drawings in a session. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from glyphtext.functions.language import mixed_script, mostly_foreign
from glyphtext.operators.ranking import numbered
from glyphtext.plans.canvas_jobs import recognition_history
from glyphtext.plans.review_languages import language_mix

# Text, mostly foreign, mixed scripts.
TEXTS = [
    ("The plot was thin but the actors were good.", False, False), ("THE END WAS NOT WHAT YOU EXPECT", False, False),
    ("Der Film ist leider viel zu lang und nicht gut.", True, False), ("Nie polecam go nikomu.", True, False),
    ("Me aburri tanto que miré el reloj.", True, False), ("Зря потратил два часа.", True, False), ("もう一度見たい映画です。", True, False),
    ("영화가 漢字 좋아요", True, False), ("My sister lоved it and they were happy with it.", False, True), ("Δ and Ж", True, True), ("Борис Δ", True, True),
    ("They saw it. 昨天晚上看了电影，比我想象的好看。很好看。", True, True), ("Velkadro Quilamar", False, False), ("10/10 😂", False, False), ("", False, False), (None, False, False),
]


def test_language_and_scripts_of_texts(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TEXTS)], "i int, text string")
    got = df.select("i", mostly_foreign(F.col("text")), mixed_script(spark, F.col("text"))).orderBy("i").collect()
    assert [(TEXTS[i][0], a, b) for i, a, b in got] == TEXTS


def test_language_mix_counts_each_review_once(spark):
    rows = [("test", t) for t, _, _ in TEXTS] + [("labeled", "<!-- Зря --><b>The</b> end")]
    got = {r.role: tuple(r)[1:] for r in language_mix(spark.createDataFrame(rows, "role string, review string")).collect()}
    assert got["labeled"] == (1, 0, 0, 0.0)
    assert got["test"] == (16, sum(t[1] for t in TEXTS), sum(t[2] for t in TEXTS), sum(t[1] or t[2] for t in TEXTS) / 16)


def test_numbers_run_without_gaps_over_one_large_group(spark):
    rows = [("big", f"{i * 7919 % 5000:05d}", i) for i in range(5000)] + [("small", "b", 1), ("small", "a", 2), (None, "x", 3)]
    df = spark.createDataFrame(rows, "g string, k string, v int").repartition(7)
    got = numbered(df, ["g"], ["k"]).collect()
    assert sorted((r.seq, r.k) for r in got if r.g == "big") == [(i + 1, f"{i:05d}") for i in range(5000)]
    assert {(r.g, r.k, r.seq) for r in got if r.g != "big"} == {("small", "a", 1), ("small", "b", 2), (None, "x", 1)}


def test_late_and_unscored_drawings_keep_their_place(spark):
    at = lambda m: dt.datetime(2020, 1, 1, 0, m)
    arrivals = spark.createDataFrame([("s", "u2", at(2)), ("s", "u3", at(3)), ("s", "u1", at(1)), ("s", "u0", at(3))], "session_id string, upload_id string, sent_at timestamp")
    scored = spark.createDataFrame([("u1", "scored", 7, 0.9), ("u2", "blank", None, None), ("u3", "scored", 1, 0.8), ("u0", "empty", None, None)],
                                   "upload_id string, status string, label bigint, confidence double")
    got = recognition_history(arrivals, scored).orderBy("seq").collect()
    assert [(r.seq, r.upload_id, r.label) for r in got] == [(1, "u1", 7), (2, "u2", None), (3, "u0", None), (4, "u3", 1)]
