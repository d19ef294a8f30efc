"""Reports over parsed training histories: best epochs, early stopping, run and fold summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphtext.sources.training_logs import METRICS


def metrics_long(records: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run_id, model, stage, epoch, metric, value)`` for metrics present in each winning line."""
    stacked = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"has_{m}").alias("has"))
                        for m in METRICS])
    long = records.select("run_id", "stage", "epoch", F.inline(stacked)).where("has").drop("has")
    return long.join(runs.select("run_id", "model"), "run_id", "left").select(
        "run_id", "model", "stage", "epoch", "metric", "value")


def _valid_acc(records: DataFrame) -> DataFrame:
    return records.where(F.col("val_acc").isNotNull() & ~F.isnan("val_acc"))


def best_epochs(records: DataFrame) -> DataFrame:
    """``(run_id, stage, best_epoch, best_val_acc, val_loss)``: earliest epoch of the highest val_acc."""
    best = F.max(F.struct(F.col("val_acc"), (-F.col("epoch")).alias("neg_epoch"), F.col("val_loss"))).alias("b")
    return _valid_acc(records).groupBy("run_id", "stage").agg(best).select(
        "run_id", "stage", (-F.col("b.neg_epoch")).cast("int").alias("best_epoch"),
        F.col("b.val_acc").alias("best_val_acc"), F.col("b.val_loss").alias("val_loss"))


def early_stop(records: DataFrame, patience: int = 3) -> DataFrame:
    """``(run_id, stage, best_epoch, stop_epoch, stopped)`` under patience-based early stopping.

    An epoch improves when its val_acc is strictly above every earlier one. The
    run stops at the first epoch ``patience`` epochs after the latest improving
    epoch; otherwise it ends at its last epoch with ``stopped`` false.
    """
    rec = _valid_acc(records)
    w = Window.partitionBy("run_id", "stage").orderBy("epoch")
    prev_max = F.max("val_acc").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = rec.withColumn("improves", prev_max.isNull() | (F.col("val_acc") > prev_max))
    marked = marked.withColumn(
        "last_improving", F.last(F.when(F.col("improves"), F.col("epoch")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
    stop_cand = F.when(F.col("epoch") - F.col("last_improving") >= patience, F.struct(F.col("epoch"), F.col("last_improving")))
    agg = marked.groupBy("run_id", "stage").agg(
        F.min(stop_cand).alias("stop"), F.max(F.struct("epoch", "last_improving")).alias("last"))
    stopped = F.col("stop").isNotNull()
    return agg.select(
        "run_id", "stage",
        F.when(stopped, F.col("stop.last_improving")).otherwise(F.col("last.last_improving")).cast("int").alias("best_epoch"),
        F.when(stopped, F.col("stop.epoch")).otherwise(F.col("last.epoch")).cast("int").alias("stop_epoch"),
        stopped.alias("stopped"),
    )


def final_stage(records: DataFrame) -> DataFrame:
    """Records of each run's last stage: finetune if logged, else train, else pretrain."""
    rank = F.when(F.col("stage") == "finetune", 3).when(F.col("stage") == "train", 2).when(F.col("stage") == "pretrain", 1).otherwise(0)
    pick = records.groupBy("run_id").agg(F.max(F.struct(rank.alias("r"), F.col("stage"))).alias("p")).select(
        "run_id", F.col("p.stage").alias("stage"))
    return records.join(pick, ["run_id", "stage"])


def experiment_summary(records: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per digit run: configuration, epochs, best epoch and accuracy, lowest val loss, final train accuracy."""
    last = final_stage(records)
    best = best_epochs(last)
    stats = last.groupBy("run_id").agg(
        F.count_distinct("epoch").cast("int").alias("epochs"),
        F.min(F.when(~F.isnan("val_loss"), F.col("val_loss"))).alias("min_val_loss"),
        F.max(F.struct("epoch", "train_acc")).alias("fin"),
    )
    cfg = runs.where(F.col("task") == "digits").select("run_id", "optimizer", "lr", "batch_size", "augment", "early_stopping")
    return cfg.join(stats, "run_id", "left").join(best.drop("stage", "val_loss"), "run_id", "left").select(
        "run_id", "optimizer", "lr", "batch_size", "augment", "early_stopping", "epochs", "best_epoch", "best_val_acc",
        "min_val_loss", F.col("fin.train_acc").alias("final_train_acc"))


def best_of_runs(records: DataFrame) -> DataFrame:
    """``(run_id, best_val_acc, best_epoch)`` of each run's finetune stage or, lacking that, its train stage."""
    best = best_epochs(records.where(F.col("stage").isin("train", "finetune")))
    pref = F.when(F.col("stage") == "finetune", 2).otherwise(1)
    return best.groupBy("run_id").agg(F.max(F.struct(pref.alias("p"), "best_val_acc", "best_epoch")).alias("s")).select(
        "run_id", F.col("s.best_val_acc").alias("best_val_acc"), F.col("s.best_epoch").alias("best_epoch"))


def fold_summary(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (model, fold) of fold runs the best validation accuracy, and per model the mean over folds (fold -1)."""
    joined = runs.where(F.col("fold").isNotNull()).select("run_id", "model", "fold").join(best_of_runs(records), "run_id")
    per = joined.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("runs"), F.max("best_val_acc").alias("best_val_acc"),
        F.min_by("best_epoch", F.struct(-F.col("best_val_acc"), F.col("run_id"))).alias("best_epoch"),
    ).select("model", F.col("fold").cast("int"), "runs", "best_val_acc", F.col("best_epoch").cast("int"))
    mean = per.groupBy("model").agg(F.lit(-1).alias("fold"), F.sum("runs").alias("runs"), F.avg("best_val_acc").alias("best_val_acc"),
                                    F.lit(None).cast("int").alias("best_epoch"))
    return per.unionByName(mean)


SETTINGS = ["optimizer", "lr", "batch_size", "augment", "early_stopping"]


def setting_effects(records: DataFrame, runs: DataFrame) -> DataFrame:
    """What each setting of the digit runs does to accuracy and convergence while all else is equal.

    A match is a model with fixed other settings (null equals null) that has runs
    with both values. ``acc`` and ``epoch`` average the runs with ``value`` within
    each match, then over matches, so a combination that ran often weighs no more
    than one that ran once; ``other_acc`` and ``other_epoch`` do so for
    ``other_value``. Each pair of values appears both ways. Runs without a
    validation accuracy are left out; learning rates are told apart to 18 decimals.
    """
    plain_rate = F.regexp_replace(F.col("lr").cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    text = {c: (plain_rate if c == "lr" else F.col(c).cast("string")).alias(c) for c in SETTINGS}
    digits = runs.where(F.col("task") == "digits").select("run_id", "model", *text.values()).join(best_of_runs(records), "run_id")
    each = F.array(*[F.struct(F.lit(c).alias("setting"), F.col(c).alias("value"),
                              F.array("model", *[o for o in SETTINGS if o != c]).alias("rest")) for c in SETTINGS])
    means = (digits.select("best_val_acc", "best_epoch", F.inline(each)).where(F.col("value").isNotNull())
             .groupBy("setting", "rest", "value").agg(F.avg("best_val_acc").alias("acc"), F.avg("best_epoch").alias("epoch")))
    others = means.select("setting", "rest", *[F.col(c).alias(f"other_{c}") for c in ("value", "acc", "epoch")])
    return means.join(others, ["setting", "rest"]).where(F.col("value") != F.col("other_value")).groupBy(
        "setting", "value", "other_value").agg(F.count(F.lit(1)).alias("matches"), *[
            F.avg(c).alias(c) for c in ("acc", "other_acc", "epoch", "other_epoch")])
