"""Evaluation metrics as aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphtext.operators.ranking import prefix_sums


def auc_parts(scored: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """``(group..., n_pos, n_neg, auc_num)`` with exact integer ``auc_num``.

    ``auc_num = sum over distinct scores of p * (2 b + q)`` where p and q count
    positives and negatives at the score and b the negatives below it, so
    ``auc = auc_num / (2 n_pos n_neg)``; tied pairs count half.
    """
    per_score = scored.groupBy(*group_cols, score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("p"), F.count_if(F.col(label_col) == 0).alias("q")
    )
    pref = prefix_sums(per_score, group_cols, score_col, ["q"])
    return pref.groupBy(*group_cols).agg(
        F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"),
        F.sum(F.col("p").cast("decimal(38,0)") * (2 * F.col("below_q") + F.col("q"))).alias("auc_num"),
    )


def auc_value(n_pos: Column, n_neg: Column, auc_num: Column) -> Column:
    return F.when((n_pos > 0) & (n_neg > 0), auc_num.cast("double") / (2.0 * n_pos.cast("double") * n_neg.cast("double")))


def roc_auc(scored: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Exact ROC AUC per group: ``(group..., n_pos, n_neg, auc)``; null with one class."""
    parts = auc_parts(scored, group_cols, score_col, label_col)
    return parts.select(*group_cols, "n_pos", "n_neg", auc_value(F.col("n_pos"), F.col("n_neg"), F.col("auc_num")).alias("auc"))


def approx_roc_auc(scored: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "label",
                   bins: int = 4096) -> DataFrame:
    """AUC from a per-group histogram of scores at approximate quantile edges.

    Pairs that fall in the same bin count half, so the error is bounded by the
    share of pairs sharing a bin; with ``bins`` quantile bins it is about
    ``1 / bins`` plus the quantile error. The exact pass needs a sort of all
    distinct scores; this needs one pass and a ``groups x bins`` table.
    """
    fractions = [i / bins for i in range(1, bins)]
    edges = scored.groupBy(*group_cols).agg(F.percentile_approx(score_col, fractions, 100 * bins).alias("_edges"))
    tagged = scored.join(edges, group_cols).select(
        *group_cols, label_col,
        F.size(F.filter(F.col("_edges"), lambda e: e < F.col(score_col))).alias("_bin"),
    )
    return roc_auc(tagged, group_cols, "_bin", label_col)


def argmax(values: Column) -> Column:
    """0-based position of the largest value, lowest position on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("bigint")


def softmax(values: Column) -> Column:
    # Each step is put into a one-entry array, so that it is computed once a row, not once an element.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    raised = once(F.array_max(values), lambda top: F.transform(values, lambda v: F.exp(v - top)))
    share = lambda ex: once(F.aggregate(ex, F.lit(0.0), lambda a, x: a + x), lambda total: F.transform(ex, lambda x: x / total))
    return once(raised, share)


def accuracy(predicted: DataFrame, pred_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """One row ``(n, correct, accuracy)``; accuracy null when there are no rows."""
    return predicted.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(pred_col) == F.col(label_col)).alias("correct"),
    ).select("n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def row_cross_entropy(probs: Column, label: Column, eps: float) -> Column:
    """``(1 - eps) * -ln p_label + eps * mean_c(-ln p_c)``."""
    nll = -F.log(F.get(probs, label.cast("int")))
    mean_nll = F.aggregate(probs, F.lit(0.0), lambda a, p: a - F.log(p)) / F.size(probs)
    return (1.0 - eps) * nll + eps * mean_nll


def cross_entropy(rows: DataFrame, eps_values=(0.0, 0.03, 0.05), probs_col: str = "probs",
                  label_col: str = "label", weight_col: str | None = None) -> DataFrame:
    """``(eps, n, loss)`` with ``loss = sum(w * row_loss) / sum(w)`` for each smoothing value."""
    w = F.col(weight_col) if weight_col else F.lit(1.0)
    aggs = []
    for i, e in enumerate(eps_values):
        aggs.append(F.sum(w * row_cross_entropy(F.col(probs_col), F.col(label_col), e)).alias(f"_l{i}"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("_w"), *aggs)
    stacked = F.array(*[F.struct(F.lit(float(e)).alias("eps"), (F.col(f"_l{i}") / F.col("_w")).alias("loss"))
                        for i, e in enumerate(eps_values)])
    return totals.select("n", F.inline(stacked)).select("eps", "n", "loss")
