"""The digit blend: weights, kept networks and the written submission."""

import os
from dataclasses import replace

import pytest

from glyphtext.operators import digit_model as DM
from glyphtext.plans import canvas_jobs, digit_models

SMALL = DM.TrainConfig(hidden=(8,), epochs=1, iters_per_epoch=4, seed=7)


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def labels(df):
    return {r["image_id"]: r["label"] for r in df.collect()}


def test_scoring_jobs_share_one_network(spark, root, monkeypatch):
    monkeypatch.setitem(digit_models.PRESETS, "base", replace(SMALL, seed=11))
    first = digit_models.model_roundtrip_table(spark, root).orderBy("image_id").collect()
    monkeypatch.setattr(DM, "train", None)
    assert digit_models.model_roundtrip_table(spark, root).orderBy("image_id").collect() == first
    assert canvas_jobs.score_canvas_batch_table(spark, root).where("status = 'scored' and label is null").count() == 0
