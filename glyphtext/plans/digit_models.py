"""Table-level digit model jobs: training with epoch history, save and reload, batch and
test-time-augmented inference.

Jobs that need a model take ``model_dir``: a saved model to load. Without one they
take the network that an earlier job fitted on the clean labelled images under
``root``, and fit it only if there is none. They always score with the reloaded
copy, so scoring applies the saved mean and std.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.operators import digit_model as DM
from glyphtext.operators import splits as SP
from glyphtext.plans.model_store import digit_networks, fingerprint
from glyphtext.session import land, run_dir
from glyphtext.sources import digits as D

HISTORY_SCHEMA = ("stage string, epoch int, train_loss double, train_acc double, val_loss double, "
                  "val_acc double, is_best boolean")
HISTORY_COLUMNS = [field.split()[0] for field in HISTORY_SCHEMA.split(", ")]

# Presets of the two network families: a base network and a wider one trained longer.
PRESETS = {
    "base": DM.TrainConfig(hidden=(64,), epochs=8, iters_per_epoch=12, policy="base", seed=42),
    "wide": DM.TrainConfig(hidden=(128,), epochs=10, iters_per_epoch=12, policy="wide", seed=2027),
}


def holdout_split(clean: DataFrame, fraction: float = 0.1, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    split = land(SP.stratified_holdout(clean, "label", "image_id", fraction, seed), "holdout_split")
    return split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "valid").drop("split")


def history_rows(spark: SparkSession, history: list[dict]) -> DataFrame:
    """One row per stage and epoch of a training history."""
    return spark.createDataFrame([tuple(h[c] for c in HISTORY_COLUMNS) for h in history], HISTORY_SCHEMA)


def fit_and_save(spark: SparkSession, root: str, preset: str = "base", holdout: bool = True,
                 model_dir: str | None = None) -> tuple[str, list[dict]]:
    """Train on the clean labelled images, save the kept model and return its folder and history."""
    clean = land(D.load_clean_train(spark, root), "clean_images")
    config = PRESETS[preset]
    if holdout:
        train_part, valid_part = holdout_split(clean, 0.1, config.seed)
        model, history = DM.train(train_part, valid_part, config, stage=preset)
    else:
        model, history = DM.train(clean, None, config, stage=f"{preset}_full")
    model_dir = model_dir or run_dir(spark, f"digit_model_{preset}")
    model.save(spark, model_dir)
    return model_dir, history


def stored_network(spark: SparkSession, root: str, preset: str = "base") -> str:
    """Folder of the preset's network for the labelled images under ``root``; it is trained only if no earlier job has."""
    images = fingerprint(D.load_clean_train(spark, root))
    return digit_networks(spark).get(f"preset_{preset}", PRESETS[preset], [images], lambda path: fit_and_save(spark, root, preset, model_dir=path)[0])[0]


def _model(spark: SparkSession, root: str, model_dir: str | None, preset: str = "base") -> DM.DigitModel:
    return DM.DigitModel.load(spark, model_dir or stored_network(spark, root, preset))


def image_classifier_table(spark: SparkSession, root: str, preset: str = "base", holdout: bool = True) -> DataFrame:
    """Epoch history of one training run; the kept model is saved under the shared folder."""
    model_dir, history = fit_and_save(spark, root, preset, holdout)
    return history_rows(spark, history)


def model_roundtrip_table(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Scores of the test images by a model reloaded from its saved folder: ``(image_id, label, probs)``."""
    model = _model(spark, root, model_dir)
    scored = model.score(D.load_scorable_test(spark, root))
    return scored.select("image_id", DM.ME.argmax(F.col("probs")).alias("label"), "probs")


def batch_inference_table(spark: SparkSession, root: str, model_dirs: dict[str, str] | None = None) -> DataFrame:
    """``(model, image_id, probs)`` for every saved model and test image, one view."""
    if model_dirs is None:
        model_dirs = {name: stored_network(spark, root, name) for name in PRESETS}
    test = D.load_scorable_test(spark, root).cache()
    parts = []
    for name, path in model_dirs.items():
        model = DM.DigitModel.load(spark, path)
        parts.append(model.score(test).select(F.lit(name).alias("model"), "image_id", "probs"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tta_probabilities_table(spark: SparkSession, root: str, model_dir: str | None = None, n_views: int = 9,
                            fill: str = "black") -> DataFrame:
    return DM.tta_probabilities(D.load_scorable_test(spark, root), _model(spark, root, model_dir), n_views, fill)


def tta_logits_table(spark: SparkSession, root: str, model_dir: str | None = None, n_views: int = 9,
                     fill: str = "black") -> DataFrame:
    return DM.tta_logits(D.load_scorable_test(spark, root), _model(spark, root, model_dir), n_views, fill)
