"""Exact, reproducible splits and samples.

Rows are ordered within their class by a 64-bit hash of ``(seed, purpose, id)``
and numbered with the distributed running sum, so membership is a pure
function of the seed and ids (stable under retries and repartitioning) and the
sizes are exact. Only per-class counts reach the driver.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphtext.operators.ranking import prefix_sums


def hash_order(id_col: str, seed: int, purpose: str) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), F.col(id_col))


def positions(df: DataFrame, group_cols: list[str], id_col: str, seed: int, purpose: str) -> DataFrame:
    """Add ``pos``: 1-based position of each row within its group in hash order."""
    keyed = df.withColumn("_h", hash_order(id_col, seed, purpose)).withColumn("_one", F.lit(1).cast("bigint"))
    out = prefix_sums(keyed, group_cols, "_h", ["_one"])
    return out.withColumn("pos", F.col("below__one") + 1).drop("_h", "_one", "below__one")


def class_quotas(counts: dict, fraction: Fraction) -> dict:
    """Per-class sizes ``floor(f n_c)`` plus one for the largest remainders, totalling ``ceil(f N)``."""
    total = sum(counts.values())
    target = -(-fraction.numerator * total // fraction.denominator)
    base = {c: (fraction * n).__floor__() for c, n in counts.items()}
    rema = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), c))
    extra = target - sum(base.values())
    for c in rema[:extra]:
        base[c] += 1
    return base


def _class_counts(df: DataFrame, label_col: str) -> dict:
    return {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def _quota_column(label_col: str, quotas: dict) -> F.Column:
    expr = F.lit(0)
    for c, q in quotas.items():
        expr = F.when(F.col(label_col) == c, F.lit(q)).otherwise(expr)
    return expr


def stratified_holdout(df: DataFrame, label_col: str, id_col: str, fraction: float = 0.2, seed: int = 42,
                       names=("train", "valid")) -> DataFrame:
    """Add ``split``: the holdout has ``ceil(f N)`` rows shared among classes by largest remainder."""
    quotas = class_quotas(_class_counts(df, label_col), Fraction(str(fraction)))
    pos = positions(df, [label_col], id_col, seed, "holdout")
    return pos.withColumn("split", F.when(F.col("pos") <= _quota_column(label_col, quotas), F.lit(names[1]))
                          .otherwise(F.lit(names[0]))).drop("pos")


def stratified_three_way(df: DataFrame, label_col: str, id_col: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Add ``split`` in train/valid/test; valid and test each take ``ceil(f N)`` rows, class-stratified."""
    counts = _class_counts(df, label_col)
    f = Fraction(str(fraction))
    q_test = class_quotas(counts, f)
    q_valid = class_quotas(counts, f)
    for c in counts:
        q_test[c] = min(q_test[c], counts[c])
        q_valid[c] = min(q_valid[c], counts[c] - q_test[c])
    pos = positions(df, [label_col], id_col, seed, "three_way")
    t = _quota_column(label_col, q_test)
    v = _quota_column(label_col, q_valid)
    return pos.withColumn("split", F.when(F.col("pos") <= t, F.lit("test"))
                          .when(F.col("pos") <= t + v, F.lit("valid")).otherwise(F.lit("train"))).drop("pos")


def stratified_kfold(df: DataFrame, label_col: str, id_col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1, balanced to within one overall and within each class.

    Classes are laid end to end in label order and dealt round-robin, so each
    class starts where the previous one stopped.
    """
    counts = _class_counts(df, label_col)
    offsets, run = {}, 0
    for c in sorted(counts):
        offsets[c] = run
        run += counts[c]
    pos = positions(df, [label_col], id_col, seed, f"kfold{k}")
    return pos.withColumn("fold", ((_quota_column(label_col, offsets) + F.col("pos") - 1) % k).cast("int")).drop("pos")


def sample_exact(df: DataFrame, id_col: str, limit: int, seed: int = 42) -> DataFrame:
    """Exactly ``limit`` distinct rows when ``0 < limit < N``, else all rows."""
    n = df.count()
    if not 0 < limit < n:
        return df
    keyed = df.withColumn("_g", F.lit(0))
    return positions(keyed, ["_g"], id_col, seed, "sample").where(F.col("pos") <= limit).drop("_g", "pos")


def epoch_batches(df: DataFrame, id_col: str, epochs: int = 10, batch_size: int = 256, seed: int = 42) -> DataFrame:
    """``(epoch, id, batch, position)``: a fresh hash order per epoch cut into batches."""
    rows = df.select(id_col, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.lit("epoch"), F.col("epoch"), F.col(id_col))) \
        .withColumn("_one", F.lit(1).cast("bigint"))
    pos = prefix_sums(keyed, ["epoch"], "_h", ["_one"])
    return pos.select(
        F.col("epoch").cast("int"), id_col, F.floor(F.col("below__one") / batch_size).cast("bigint").alias("batch"),
        (F.col("below__one") % batch_size).cast("int").alias("position"),
    )
