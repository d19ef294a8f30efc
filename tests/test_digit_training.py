"""Digit training jobs: starting weights, weighted loss, votes, saved outputs and predict-only runs."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphtext.operators import digit_model as DM
from glyphtext.operators.image_stats import stats_values
from glyphtext.plans import digit_training as DT
from glyphtext.sources import digits as D

SMALL = DM.TrainConfig(hidden=(8,), epochs=1, iters_per_epoch=4, seed=7)


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return D.load_clean_train(spark, os.path.join(data_root, "sf0.001")).checkpoint()


def test_smoothing_redraws_its_share_of_labels(spark):
    rows = spark.range(20000).select(F.col("id").alias("image_id"), F.lit(3).alias("label"))
    moved = lambda eps, epoch: {r[0] for r in rows.where(DM.smoothed_label(eps, 1, epoch) != 3).select("image_id").collect()}
    assert moved(0.0, 1) == set()
    # A redraw hits the old class once in ten times.
    assert len(moved(0.2, 1)) / 20000 == pytest.approx(0.18, abs=0.015)
    assert moved(0.2, 1) != moved(0.2, 2)


def test_folds_report_sizes_and_vote(spark, clean, tmp_path):
    paths = DT.fit_folds(spark, clean, str(tmp_path / "folds"), 2, SMALL)
    summary = spark.read.parquet(str(tmp_path / "folds" / "fold_summary")).toPandas()
    n = clean.count()
    assert (summary.train_rows + summary.valid_rows == n).all() and summary.valid_rows.sum() == n
    # Three of four votes come from one model, so every image has at least its three.
    chosen = DT.vote_labels(spark, clean, [paths[0]] * 3 + [paths[1]], str(tmp_path), ((4, 0.5), (3, 0.25))).toPandas()
    own = {r.image_id: r.label for r in DM.tta_probabilities(clean, DM.DigitModel.load(spark, paths[0]), 9).collect()}
    assert dict(zip(chosen.image_id, chosen.label)) == own
    assert (chosen.weight == chosen.votes.map({4: 0.5, 3: 0.25})).all()
    assert spark.read.parquet(str(tmp_path / "pseudo_label_stats")).first()["count"] == n


def test_predict_mode_scores_without_training(spark, data_root, clean, tmp_path, monkeypatch):
    root, path = os.path.join(data_root, "sf0.001"), str(tmp_path / "model")
    DT.fit_all(spark, clean, path, SMALL)
    assert spark.read.parquet(f"{path}/history").count() == 1

    def refuse(*args, **kwargs):
        raise AssertionError("predict mode must not train")
    monkeypatch.setattr(DM, "train", refuse)
    out = DT.digit_holdout_training_table(spark, root, "predict", path).toPandas()
    test = D.load_scorable_test(spark, root)
    want = DM.tta_probabilities(test, DM.DigitModel.load(spark, path), 5, "mean").orderBy("image_id").toPandas()
    assert list(out.ImageId) == list(range(1, len(want) + 1)) and list(out.Label) == list(want.label)
    with pytest.raises(ValueError):
        DT.digit_holdout_training_table(spark, root, "predict")


def test_transfer_counts_external_images(spark, data_root, clean, tmp_path):
    extra = spark.read.parquet(os.path.join(data_root, "sf0.001", "extra_digits.parquet"))
    path = DT.fit_transfer(spark, extra, clean, str(tmp_path / "m"), SMALL, pretrain_epochs=1, external_limit=5)
    assert spark.read.parquet(f"{path}/source_counts").agg(F.sum("count")).first()[0] == 5
    assert {r.stage for r in spark.read.parquet(f"{path}/history").collect()} == {"pretrain", "finetune"}
    assert DM.DigitModel.load(spark, path).mean == pytest.approx(stats_values(clean)[0])


def test_voting_networks_train_as_the_holdout_network_does(monkeypatch):
    class Trained(Exception):
        pass

    def fit_folds(spark, clean, path, k, config):
        raise Trained(k, config)

    for name in ("run_dir", "landed_images", "labelled"):
        monkeypatch.setattr(DT, name, lambda *a: None)
    monkeypatch.setattr(DT, "fit_folds", fit_folds)
    with pytest.raises(Trained) as trained:
        DT.weighted_classifier_table(None, "")
    assert trained.value.args == (5, DT.HOLDOUT)
