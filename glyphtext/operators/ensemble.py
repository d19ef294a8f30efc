"""Blending model outputs: rank blends, votes and probability blends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.operators.joins import join_bounded
from glyphtext.operators.metrics import argmax, auc_value
from glyphtext.operators.ranking import doubled_ranks


def weight_table(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(m, float(w)) for m, w in weights.items()], "model string, weight double")


def rank_blend(ranks: DataFrame, weights: DataFrame, id_col: str, rank_col: str = "rank",
               n_models: int = 64) -> DataFrame:
    """``(id, blend)``: the weighted sum of per-model ranks; unweighted models count zero."""
    joined = join_bounded(ranks, weights, "model", "left", max_rows=n_models)
    return joined.groupBy(id_col).agg(F.sum(F.coalesce(F.col("weight"), F.lit(0.0)) * F.col(rank_col)).alias("blend"))


def fold_average(fold_scores: DataFrame, id_col: str, score_col: str = "score") -> DataFrame:
    """``(model, id, score)``: mean of each model's per-fold raw scores."""
    return fold_scores.groupBy("model", id_col).agg(F.avg(score_col).alias(score_col))


def probability_blend(member_probs: DataFrame, weights: DataFrame, id_col: str, n_classes: int = 10,
                      n_models: int = 64) -> DataFrame:
    """``(id, probs, label)``: per-class weighted sum of member probabilities.

    One aggregation with a sum per class keeps it a single partial-aggregated shuffle.
    """
    joined = join_bounded(member_probs, weights, "model", max_rows=n_models)
    sums = joined.groupBy(id_col).agg(
        *[F.sum(F.col("weight") * F.get(F.col("probs"), c)).alias(f"_p{c}") for c in range(n_classes)]
    )
    probs = F.array(*[F.col(f"_p{c}") for c in range(n_classes)])
    return sums.select(id_col, probs.alias("probs")).withColumn("label", argmax(F.col("probs")))


def predict_class(probs_df: DataFrame, id_col: str, probs_col: str = "probs") -> DataFrame:
    """``(id, label, confidence, probs map)``: argmax (lowest class on ties) and its probability."""
    p = F.col(probs_col)
    keys = F.transform(F.sequence(F.lit(0), F.size(p) - 1), lambda i: i.cast("string"))
    return probs_df.select(
        id_col, argmax(p).alias("label"), F.array_max(p).alias("confidence"), F.map_from_arrays(keys, p).alias("probs")
    )


def top_k_classes(probs_df: DataFrame, id_col: str, k: int = 3, probs_col: str = "probs") -> DataFrame:
    """``(id, rank, class, probability)`` for the ``k`` likeliest classes, ties to the lower class."""
    ordered = F.array_sort(F.transform(F.col(probs_col), lambda p, i: F.struct((-p).alias("neg"), i.alias("cls"))))
    top = F.slice(ordered, 1, k)
    return probs_df.select(id_col, F.posexplode(top).alias("pos", "s")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("rank"), F.col("s.cls").cast("bigint").alias("class"),
        (-F.col("s.neg")).alias("probability"),
    )


def top_k_array(probs: F.Column, k: int = 3) -> F.Column:
    """The ``k`` likeliest class indices, ties to the lower class, as an array."""
    ordered = F.array_sort(F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("cls"))))
    return F.transform(F.slice(ordered, 1, k), lambda s: s["cls"].cast("bigint"))


def majority_vote(member_preds: DataFrame, id_col: str, pred_col: str = "label", n_classes: int = 10) -> DataFrame:
    """``(id, label, votes)``: the most common member prediction, lowest class on ties.

    Each id collects one prediction per member (bounded by the member count),
    so one shuffle by id suffices.
    """
    grouped = member_preds.groupBy(id_col).agg(F.collect_list(pred_col).alias("_preds"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                         lambda c: F.size(F.filter(F.col("_preds"), lambda x: x == c)))
    return grouped.select(id_col, counts.alias("_c")).select(
        id_col, argmax(F.col("_c")).alias("label"), F.array_max("_c").cast("int").alias("votes")
    )


def pseudo_labels(votes: DataFrame, tiers: list[tuple[int, float]] = ((5, 0.35), (4, 0.20))) -> DataFrame:
    """Rows whose vote count reaches a tier, weighted by the highest tier reached; others dropped."""
    tiers = sorted(tiers, key=lambda t: -t[0])
    weight = None
    for min_votes, w in tiers:
        weight = F.when(F.col("votes") >= min_votes, F.lit(w)) if weight is None else weight.when(F.col("votes") >= min_votes, F.lit(w))
    return votes.withColumn("weight", weight).where(F.col("weight").isNotNull())


def pseudo_label_stats(labels: DataFrame) -> DataFrame:
    """One row ``(count, min_weight, max_weight, mean_weight)``; nulls when empty."""
    return labels.agg(
        F.count(F.lit(1)).alias("count"), F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"), F.avg("weight").alias("mean_weight"),
    )


def weighted_union(labelled: DataFrame, pseudo: DataFrame, id_col: str = "image_id") -> DataFrame:
    """Real rows at weight 1 (origin train) and pseudo-labelled rows at their tier weight (origin test)."""
    real = labelled.select(F.lit("train").alias("origin"), id_col, "label", F.lit(1.0).alias("weight"))
    fake = pseudo.select(F.lit("test").alias("origin"), id_col, "label", "weight")
    return real.unionByName(fake)


def integer_blend(ranks: DataFrame, weights: dict[str, float], group_cols: list[str], id_col: str,
                  steps: int = 20) -> DataFrame:
    """``(group..., id, blend)`` with ``blend = sum(w * steps * r2)`` as an exact integer.

    Within one group every model ranks the same rows, so ordering these
    integers orders the real-valued blends exactly.
    """
    w_int = {}
    for m, w in weights.items():
        v = round(w * steps)
        if abs(v - w * steps) > 1e-9:
            raise ValueError(f"weight {w} of {m} is not a multiple of 1/{steps}")
        w_int[m] = v
    w_col = F.coalesce(*[F.when(F.col("model") == m, F.lit(v)) for m, v in w_int.items()], F.lit(0))
    return ranks.groupBy(*group_cols, id_col).agg(F.sum(w_col * F.col("r2")).alias("blend"))


def fold_blend_auc(scores: DataFrame, weights: dict[str, float], id_col: str, label_col: str = "label",
                   steps: int = 20) -> DataFrame:
    """AUC of the fixed-weight rank blend inside each fold, plus fold -1 holding the mean.

    ``scores``: ``(model, fold, id, score, label)``. Ranks are taken within
    each fold; the -1 row has the total row count and the unweighted mean of
    the non-null fold AUCs.
    """
    from glyphtext.operators.metrics import auc_parts

    used = scores.where(F.col("model").isin(list(weights)))
    ranks = doubled_ranks(used.select("fold", "model", id_col, "score"), ["fold", "model"], id_col)
    blend = integer_blend(ranks, weights, ["fold"], id_col, steps)
    labels = scores.select("fold", id_col, label_col).dropDuplicates(["fold", id_col])
    parts = auc_parts(blend.join(labels, ["fold", id_col]), ["fold"], "blend", label_col)
    per_fold = parts.select(
        F.col("fold").cast("int").alias("fold"), (F.col("n_pos") + F.col("n_neg")).alias("n_rows"),
        auc_value(F.col("n_pos"), F.col("n_neg"), F.col("auc_num")).alias("auc"),
    ).cache()
    mean = per_fold.agg(F.lit(-1).alias("fold"), F.sum("n_rows").alias("n_rows"), F.avg("auc").alias("auc"))
    return per_fold.unionByName(mean)
