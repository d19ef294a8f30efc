"""Small worked cases built in the test, including odd rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from glyphtext.functions import images as IM
from glyphtext.functions import text as T
from glyphtext.operators import ensemble as EN
from glyphtext.operators import features as FE
from glyphtext.operators import metrics as ME
from glyphtext.operators import splits as SP
from glyphtext.operators import training_logs as TL
from glyphtext.operators.image_stats import pixel_stats
from glyphtext.operators.warp import affine_numpy

X = "It's <b>GREAT</b>!<br />10/10 &amp; café"


def one(spark, col):
    return spark.createDataFrame([(X,)], "t string").select(col(F.col("t")).alias("r")).first()["r"]


def test_cleaning_rules(spark):
    assert one(spark, T.clean_letters) == "it s great caf"
    assert one(spark, T.normalize_words) == "it's great caf"
    assert one(spark, T.normalize_chars) == "it's great ! 10/10 & café"
    rows = spark.createDataFrame([(None,), ("",), ("&#233;&amp;lt;&#x41;",)], "t string").select(
        T.strip_html(F.col("t")).alias("s"), T.tokenize(F.col("t")).alias("k")).collect()
    assert rows[0]["s"] is None and rows[0]["k"] == []
    assert rows[1]["s"] == "" and rows[1]["k"] == []
    assert rows[2]["s"] == "é&lt;A"


def test_word_and_char_terms(spark):
    df = spark.createDataFrame([("don't dogs' 'tis x",), ("not a good",), ("a to",)], "t string")
    toks = [r["k"] for r in df.select(T.word_tokens(F.col("t")).alias("k")).collect()]
    assert toks[0] == ["don't", "dogs", "tis"]
    terms = df.select(T.word_tokens(F.col("t")).alias("k")).select(T.with_bigrams(F.col("k")).alias("g")).collect()
    assert terms[1]["g"] == ["not", "good", "not good"]
    grams = df.select(T.char_terms(F.col("t")).alias("g")).collect()[2]["g"]
    assert sorted(grams) == sorted([" a ", " to", "to ", " to "])


def test_tfidf_and_nb_ratio(spark):
    docs = spark.createDataFrame([(1, "aa aa bb", 1), (2, "aa bb", 1), (3, "bb cc", 0)], "id int, t string, y int")
    counts = FE.term_counts(docs.select("id", T.word_tokens(F.col("t")).alias("k")), "id", F.col("k"))
    vocab = FE.vocabulary(counts, 3, min_df=1)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert math.isclose(idf["aa"], 1.287682, abs_tol=1e-6) and math.isclose(idf["bb"], 1.0) and math.isclose(idf["cc"], 1.693147, abs_tol=1e-6)
    w = {r["term"]: r["weight"] for r in FE.tfidf(counts, vocab, "id").where("id = 1").collect()}
    assert math.isclose(w["aa"], 0.908950, abs_tol=1e-6) and math.isclose(w["bb"], 0.416905, abs_tol=1e-6)
    present = FE.presence(counts, vocab, "id")
    ratio = {r["term"]: r["ratio"] for r in FE.nb_log_ratio(present, docs.withColumnRenamed("y", "sentiment"), vocab, "id").collect()}
    assert math.isclose(ratio["aa"], 1.098612, abs_tol=1e-6) and math.isclose(ratio["cc"], -0.693147, abs_tol=1e-6)


def test_single_class_auc_is_null(spark):
    scores = spark.createDataFrame([("m", 1, 0.5, 1), ("m", 2, 0.7, 1)], "model string, id int, score double, label int")
    assert ME.roc_auc(scores, ["model"]).first()["auc"] is None


def test_holdout_quotas_and_kfold_balance(spark):
    df = spark.createDataFrame([(i, 1 if i < 10 else 0) for i in range(15)], "id int, y int")
    split = SP.stratified_holdout(df, "y", "id", 0.2).where("split = 'valid'").groupBy("y").count().collect()
    assert {r["y"]: r["count"] for r in split} == {1: 2, 0: 1}
    folds = SP.stratified_kfold(df, "y", "id", 5).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 15


def test_votes_tiers_and_stats(spark):
    rows = [(1, int(c)) for c in "777771"] + [(2, int(c)) for c in "777712"] + [(3, int(c)) for c in "777222"]
    votes = EN.majority_vote(spark.createDataFrame(rows, "image_id int, label int"), "image_id")
    got = {r["image_id"]: (r["label"], r["votes"]) for r in votes.collect()}
    assert got == {1: (7, 5), 2: (7, 4), 3: (2, 3)}
    pseudo = {r["image_id"]: r["weight"] for r in EN.pseudo_labels(votes).collect()}
    assert pseudo == {1: 0.35, 2: 0.20}
    empty = EN.pseudo_label_stats(EN.pseudo_labels(votes).where("false")).first()
    assert empty["count"] == 0 and empty["min_weight"] is None and empty["mean_weight"] is None


def test_predict_class_and_cross_entropy(spark):
    df = spark.createDataFrame([(1, [0.2, 0.4, 0.4])], "id int, probs array<double>")
    assert EN.predict_class(df, "id").first()["label"] == 1
    ce = spark.createDataFrame([([0.7, 0.2, 0.1], 0)], "probs array<double>, label int")
    got = {r["eps"]: r["loss"] for r in ME.cross_entropy(ce, (0.0, 0.05)).collect()}
    assert math.isclose(got[0.0], 0.356675, abs_tol=1e-6) and math.isclose(got[0.05], 0.409986, abs_tol=1e-6)


def test_best_and_early_stop_epoch(spark):
    acc = [0.90, 0.95, 0.95, 0.94, 0.93]
    rec = spark.createDataFrame([("r", "train", i + 1, a, 0.1) for i, a in enumerate(acc)] + [("r", "train", 6, float("nan"), 0.1)],
                                "run_id string, stage string, epoch int, val_acc double, val_loss double")
    assert TL.best_epochs(rec).first()["best_epoch"] == 2
    stop = TL.early_stop(rec).first()
    assert (stop["best_epoch"], stop["stop_epoch"], stop["stopped"]) == (2, 5, True)


def test_image_functions(spark):
    img = spark.createDataFrame([([1, 2, 3, 4, 5, 6],)], "p array<int>")
    assert img.select(IM.shift(F.col("p"), 2, 3, 1, 0, 0).alias("s")).first()["s"] == [0, 1, 2, 0, 4, 5]
    assert img.select(IM.transpose(F.col("p"), 2, 3).alias("s")).first()["s"] == [1, 4, 2, 5, 3, 6]
    warped = affine_numpy(np.array([[1, 2, 3, 4, 5, 6]], float), 2, 3, np.array([0.0]), np.array([1.0]), np.array([2 / 3]), np.array([0.0]))
    assert np.allclose(warped, [[2, 3, 0, 5, 6, 0]])
    col = img.select(IM.affine(F.col("p"), 2, 3, 0.0, 1.0, 2 / 3, 0.0).alias("s")).first()["s"]
    assert np.allclose(col, [2, 3, 0, 5, 6, 0])
    stats = pixel_stats(spark.createDataFrame([([0, 0, 255, 255],)], "pixels array<smallint>")).first()
    assert math.isclose(stats["mean"], 0.5) and math.isclose(stats["std"], 0.500001)
