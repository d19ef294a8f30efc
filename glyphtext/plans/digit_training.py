"""Digit training jobs: from the image tables to saved networks and a submission file.

Every job lands the validated images once, trains on the labelled ones, scores the
test images over shifted views and writes one folder under the shared folder:
``tables`` (images, quarantine, counts), one folder per network with its ``history``,
and ``submission.csv``. Networks are always scored after a reload, with the pixel
mean and std saved beside them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.operators import digit_model as DM
from glyphtext.operators import ensemble as EN
from glyphtext.operators import splits as SP
from glyphtext.operators.image_stats import stats_values
from glyphtext.operators.minibatch import BatchConfig, train_in_batches
from glyphtext.plans.digit_exports import export_digit_labels
from glyphtext.plans.digit_models import PRESETS, history_rows, holdout_split
from glyphtext.session import read_table, run_dir
from glyphtext.sources import digits as D
from glyphtext.sources import extra_digits as X

HOLDOUT = replace(PRESETS["base"], smoothing=0.05)
FOLD = replace(PRESETS["wide"], epochs=8, smoothing=0.03, seed=2026)
FULL = PRESETS["wide"]
TRANSFER = replace(PRESETS["wide"], epochs=8, seed=2028)
WEIGHTED = BatchConfig(policy="pseudo", hidden=128, seed=31415)
# Fewest votes and weight of each tier of test images that join the training set.
TIERS = ((5, 0.35), (4, 0.20))


def landed_images(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Valid labelled and test images, told apart by ``role``."""
    return D.ingest_digit_tables(read_table(spark, root, "digit_train"), read_table(spark, root, "digit_test"), f"{out}/tables")


def labelled(images: DataFrame) -> DataFrame:
    return images.where(F.col("role") == "train").select("image_id", "label", "pixels")


def unlabelled(images: DataFrame) -> DataFrame:
    return images.where(F.col("role") == "test").select("image_id", "pixels")


def _keep(spark: SparkSession, model: DM.DigitModel, history: list[dict], path: str) -> str:
    model.save(spark, path)
    history_rows(spark, history).coalesce(1).write.parquet(f"{path}/history")
    return path


def fit_holdout(spark: SparkSession, clean: DataFrame, path: str, config: DM.TrainConfig = HOLDOUT) -> str:
    """Train on nine tenths of the images and keep the epoch that is best on the rest; returns the model's folder."""
    train_part, valid_part = holdout_split(clean, 0.1, config.seed)
    return _keep(spark, *DM.train(train_part, valid_part, config, stage="holdout", stats=stats_values(clean)), path)


def fit_all(spark: SparkSession, clean: DataFrame, path: str, config: DM.TrainConfig = FULL) -> str:
    """Train on every image and keep the last epoch; returns the model's folder."""
    return _keep(spark, *DM.train(clean, None, config, stage="full"), path)


def fit_folds(spark: SparkSession, clean: DataFrame, path: str, k: int = 3, config: DM.TrainConfig = FOLD) -> list[str]:
    """Train one network per fold, each measured on its own fold; returns the models' folders.

    ``fold_summary`` below ``path`` tells each fold's best epoch, its accuracy and both sizes.
    """
    folds = SP.stratified_kfold(clean, "label", "image_id", k, config.seed).checkpoint()
    sizes = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    stats = stats_values(clean)
    paths, summary = [], []
    for fold in range(k):
        train_part, valid_part = folds.where(F.col("fold") != fold), folds.where(F.col("fold") == fold)
        model, history = DM.train(train_part, valid_part, replace(config, seed=config.seed + fold), stage=f"fold_{fold}", stats=stats)
        paths.append(_keep(spark, model, history, f"{path}/fold_{fold}"))
        best = next(h for h in history if h["is_best"])
        summary.append((fold, best["epoch"], best["val_acc"], sum(sizes.values()) - sizes.get(fold, 0), sizes.get(fold, 0)))
    spark.createDataFrame(summary, "fold int, best_epoch int, best_accuracy double, train_rows long, valid_rows long") \
        .coalesce(1).write.parquet(f"{path}/fold_summary")
    return paths


def fit_transfer(spark: SparkSession, extra: DataFrame, clean: DataFrame, path: str, config: DM.TrainConfig = TRANSFER,
                 pretrain_epochs: int = 3, external_limit: int = 0) -> str:
    """Train on external digits first, then go on with the target images; returns the model's folder.

    Both stages use the pixel mean and std of the target. ``external_limit`` above 0 draws that
    many external images; ``pretrain_epochs`` 0 leaves the first stage out. The best epoch on a
    tenth of the target images is kept. ``source_counts`` below ``path`` tells what was read.
    """
    stats = stats_values(clean)
    start, history = None, []
    if pretrain_epochs > 0:
        usable, _ = X.read_image_sources(extra)
        external = X.harmonize(usable, clean).where(F.col("source") != "target")
        external = SP.sample_exact(external, "id", external_limit, config.seed).select(
            "source", F.col("id").alias("image_id"), "label",
            F.transform("pixels", lambda p: F.round(p * 255).cast("smallint")).alias("pixels")).checkpoint()
        external.groupBy("source").count().coalesce(1).write.parquet(f"{path}/source_counts")
        start, history = DM.train(external, None, replace(config, epochs=pretrain_epochs), stage="pretrain", stats=stats)
    train_part, valid_part = holdout_split(clean, 0.1, config.seed)
    model, tuned = DM.train(train_part, valid_part, config, initial=start, stage="finetune", stats=stats)
    return _keep(spark, model, history + tuned, path)


def vote_labels(spark: SparkSession, test: DataFrame, members: list[str], out: str, tiers=TIERS) -> DataFrame:
    """``(image_id, label, votes, weight)`` of test images on which enough saved models agree.

    Each model votes with its mean over nine shifted views. Count and weights are written as ``pseudo_label_stats``.
    """
    votes = [DM.tta_probabilities(test, DM.DigitModel.load(spark, m), 9).select("image_id", "label") for m in members]
    chosen = EN.pseudo_labels(EN.majority_vote(reduce(DataFrame.unionByName, votes), "image_id"), tiers).checkpoint()
    EN.pseudo_label_stats(chosen).write.parquet(f"{out}/pseudo_label_stats")
    return chosen


def fit_weighted(spark: SparkSession, images: DataFrame, chosen: DataFrame, path: str) -> str:
    """Train on labelled images at weight 1 and voted test images at theirs; returns the model's folder."""
    weighted = EN.weighted_union(labelled(images), chosen).withColumnRenamed("origin", "role")
    rows = weighted.join(images.select("role", "image_id", "pixels"), ["role", "image_id"]) \
        .withColumn("image_id", F.concat_ws(":", "role", "image_id"))
    return _keep(spark, *train_in_batches(rows, None, WEIGHTED, stats_values(labelled(images)), "weighted"), path)


def _submit(spark: SparkSession, predicted: DataFrame, out: str) -> DataFrame:
    return export_digit_labels(spark, predicted.select("image_id", "label"), f"{out}/submission.csv")


def digit_holdout_training_table(spark: SparkSession, root: str, mode: str = "holdout", model_dir: str | None = None,
                                 config: DM.TrainConfig = HOLDOUT) -> DataFrame:
    """Submission of the base network, averaged over five shifted views.

    ``mode``: ``holdout`` keeps the best epoch on a tenth of the images, ``full`` trains on all
    and keeps the last, ``predict`` trains nothing and scores with the model saved in ``model_dir``.
    """
    if mode not in ("holdout", "full", "predict") or (mode == "predict") != (model_dir is not None):
        raise ValueError("mode is holdout, full or predict; predict alone takes a model_dir")
    out = run_dir(spark, "digit_holdout_training")
    images = landed_images(spark, root, out)
    if mode != "predict":
        fit = fit_holdout if mode == "holdout" else fit_all
        model_dir = fit(spark, labelled(images), f"{out}/model", config)
    return _submit(spark, DM.tta_probabilities(unlabelled(images), DM.DigitModel.load(spark, model_dir), 5, "mean"), out)


def digit_kfold_ensemble_table(spark: SparkSession, root: str, k: int = 3, config: DM.TrainConfig = FOLD) -> DataFrame:
    """Submission of one wide network per fold: their probabilities over seven shifted views, averaged."""
    out = run_dir(spark, "digit_kfold_ensemble")
    images = landed_images(spark, root, out)
    members = fit_folds(spark, labelled(images), f"{out}/models", k, config)
    scored = [DM.tta_probabilities(unlabelled(images), DM.DigitModel.load(spark, m), 7).select(F.lit(m).alias("model"), "image_id", "probs")
              for m in members]
    weights = spark.createDataFrame([(m, 1.0 / k) for m in members], "model string, weight double")
    return _submit(spark, EN.probability_blend(reduce(DataFrame.unionByName, scored), weights, "image_id"), out)


def digit_full_training_table(spark: SparkSession, root: str, config: DM.TrainConfig = FULL) -> DataFrame:
    """Submission of the wide network trained on every labelled image, averaged over nine shifted views."""
    out = run_dir(spark, "digit_full_training")
    images = landed_images(spark, root, out)
    model = DM.DigitModel.load(spark, fit_all(spark, labelled(images), f"{out}/model", config))
    return _submit(spark, DM.tta_probabilities(unlabelled(images), model, 9), out)


def pretrain_finetune_table(spark: SparkSession, root: str, pretrain_epochs: int = 3, external_limit: int = 80_000,
                            config: DM.TrainConfig = TRANSFER) -> DataFrame:
    """``(image_id, label, probs)`` of the test images by a network trained on external digits first."""
    out = run_dir(spark, "pretrain_finetune")
    images = landed_images(spark, root, out)
    path = fit_transfer(spark, read_table(spark, root, "extra_digits"), labelled(images), f"{out}/model", config, pretrain_epochs,
                        external_limit)
    return DM.tta_probabilities(unlabelled(images), DM.DigitModel.load(spark, path), 1).select("image_id", "label", "probs")


def digit_transfer_training_table(spark: SparkSession, root: str, external_limit: int = 0,
                                  config: DM.TrainConfig = TRANSFER) -> DataFrame:
    """Submission of a network trained on all external digits first, averaged over nine shifted views."""
    out = run_dir(spark, "digit_transfer_training")
    images = landed_images(spark, root, out)
    path = fit_transfer(spark, read_table(spark, root, "extra_digits"), labelled(images), f"{out}/model", config,
                        external_limit=external_limit)
    return _submit(spark, DM.tta_probabilities(unlabelled(images), DM.DigitModel.load(spark, path), 9), out)


def weighted_classifier_table(spark: SparkSession, root: str, members: list[str] | None = None) -> DataFrame:
    """``(image_id, label, probs)`` by a model trained on labelled and voted images.

    ``members`` are folders of saved models that vote; without them five base networks, one per fold, do.
    """
    out = run_dir(spark, "weighted_classifier")
    images = landed_images(spark, root, out)
    members = members or fit_folds(spark, labelled(images), f"{out}/members", 5, HOLDOUT)
    path = fit_weighted(spark, images, vote_labels(spark, unlabelled(images), members, out), f"{out}/model")
    return DM.tta_probabilities(unlabelled(images), DM.DigitModel.load(spark, path), 1).select("image_id", "label", "probs")


def digit_self_training_table(spark: SparkSession, root: str, members: list[str] | None = None, tiers=TIERS) -> DataFrame:
    """Submission of a model retrained with the test images on which six saved models agree.

    ``members`` are the folders of the voting models. Without them six are trained first: the
    holdout network, three fold networks, the full one and the one that starts from external digits.
    """
    out = run_dir(spark, "digit_self_training")
    images = landed_images(spark, root, out)
    clean = labelled(images)
    members = members or [
        fit_holdout(spark, clean, f"{out}/holdout"), *fit_folds(spark, clean, f"{out}/folds"), fit_all(spark, clean, f"{out}/full"),
        fit_transfer(spark, read_table(spark, root, "extra_digits"), clean, f"{out}/transfer")]
    path = fit_weighted(spark, images, vote_labels(spark, unlabelled(images), members, out, tiers), f"{out}/model")
    return _submit(spark, DM.tta_probabilities(unlabelled(images), DM.DigitModel.load(spark, path), 9), out)
