"""Comparisons of digit networks: training settings on one split, and labels against networks that never saw them.

Both jobs write below ``work_dir``, a fresh folder under the shared one unless given.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.operators import metrics as ME
from glyphtext.operators import splits as SP
from glyphtext.operators.augment import Policy
from glyphtext.operators.image_stats import stats_values
from glyphtext.operators.minibatch import BatchConfig, measure, train_in_batches
from glyphtext.plans.digit_models import history_rows
from glyphtext.session import land, run_dir
from glyphtext.sources import digits as D

SMALL_MOVES = Policy(shift_p=0.85, affine_p=0.90, max_degrees=10.0)
#: The four compared settings.
TRIALS = {
    "Exp1": BatchConfig("sgd", 0.01, 64, 10),
    "Exp2": BatchConfig("adam", 0.001, 64, 10),
    "Exp3": BatchConfig("adam", 0.001, 128, 15, patience=3),
    "Exp4": BatchConfig("adam", 0.001, 64, 15, patience=3, policy=SMALL_MOVES),
}
AUDIT = BatchConfig("adam", 0.002, 32, 12)
_TRIAL = ("id string, optimizer string, lr double, batch_size int, augment boolean, early_stopping boolean, epochs int, actual_epochs int, "
          "converged_epoch int, train_acc double, val_acc double, test_acc double, min_loss double")


def digit_configuration_trials_table(spark: SparkSession, root: str, work_dir: str | None = None, trials: dict[str, BatchConfig] = TRIALS) -> DataFrame:
    """One row per trial: its settings, epochs run, the best epoch and that epoch's accuracy on each part of one common split.

    Only the validation part chooses an epoch or stops a trial. Each trial's epoch history is written as ``history/<id>``.
    """
    work_dir = work_dir or run_dir(spark, "digit_configuration_trials")
    split = land(SP.stratified_three_way(D.load_clean_train(spark, root), "label", "image_id"), "trial_images")
    train, valid, test = (split.where(F.col("split") == name).drop("split") for name in ("train", "valid", "test"))
    out = []
    for name, config in trials.items():
        model, history = train_in_batches(train, valid, config, stage=name)
        history_rows(spark, history).coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/history/{name}")
        best = next(h for h in history if h["is_best"])
        out.append((name, {"sgd": "SGD", "adam": "Adam"}[config.optimizer], config.rate, config.batch_size, config.policy is not None, config.patience > 0, config.epochs,
                    len(history), best["epoch"], best["train_acc"], best["val_acc"], measure(model, test)[1], min(h["val_loss"] for h in history)))
    return spark.createDataFrame(out, _TRIAL)


def digit_label_audit_table(spark: SparkSession, root: str, work_dir: str | None = None, k: int = 3, config: BatchConfig = AUDIT) -> DataFrame:
    """Images that a network which never saw them takes for another digit than labelled, with the chance of both.

    One network is trained per fold on all other folds, always for the same number of epochs, so an image's own label can't change its
    chances. ``confusions`` counts all images by label and predicted digit.
    """
    work_dir = work_dir or run_dir(spark, "digit_label_audit")
    clean = land(D.load_clean_train(spark, root), "audit_images")
    folds = land(SP.stratified_kfold(clean, "label", "image_id", k), "audit_folds")
    stats, scored = stats_values(clean), []
    for fold in range(k):
        model, _ = train_in_batches(folds.where(F.col("fold") != fold), None, replace(config, seed=config.seed + fold), stats, follow=False)
        scored.append(model.score(folds.where(F.col("fold") == fold)).select("image_id", "label", "probs"))
    told = land(reduce(DataFrame.unionAll, scored).withColumn("predicted", ME.argmax(F.col("probs")).cast("bigint")), "audited_images")
    told.groupBy("label", "predicted").count().coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/confusions")
    return told.where(F.col("predicted") != F.col("label")).select(
        "image_id", "label", "predicted", F.get("probs", F.col("label").cast("int")).alias("p_label"), F.get("probs", F.col("predicted").cast("int")).alias("p_predicted"))
