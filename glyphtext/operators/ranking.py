"""Running sums, row numbers and scaled ranks without a single-partition window.

A window ordered over a whole group runs in one task. Instead, values are cut
into buckets at approximate quantiles of each group (equal values always share
a bucket), bucket totals give each bucket's offset (a table of groups x
buckets rows), and the exact running sum is finished by a window inside each
bucket. Only the bucket bounds and totals are small; the rows never meet in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphtext.session import land

DEFAULT_BUCKETS = 64


def prefix_sums(distinct: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``below_<v>``: the sum of ``v`` over rows of the group with a smaller ``order_col``.

    ``distinct`` must hold each ``order_col`` value at most once per group (pre-aggregate
    repeats first; that step is a partial aggregate and survives hot values).
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = distinct.groupBy(*group_cols).agg(
        F.percentile_approx(order_col, fractions, 10000).alias("_bounds")
    )
    tagged = distinct.join(bounds, group_cols, "left").withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(order_col)))
    ).drop("_bounds")
    totals = tagged.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_buckets = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(w_buckets), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    w_rows = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(offsets, [*group_cols, "_bucket"])
    for v in value_cols:
        out = out.withColumn(f"below_{v}", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(w_rows), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{v}" for v in value_cols])


def row_numbers(df: DataFrame, order_col: str, name: str = "row_no", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number rows 1..N by a unique ``order_col`` (dense, no gaps), distributed."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    out = prefix_sums(ones.withColumn("_g", F.lit(0)), ["_g"], order_col, ["_one"], buckets)
    return out.withColumn(name, (F.col("below__one") + 1).cast("bigint")).drop("_g", "_one", "below__one")


def doubled_ranks(scores: DataFrame, group_cols: list[str], id_col: str, score_col: str = "score",
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``(group..., id, r2, n)``: twice the average ascending rank, and the group size.

    ``r2 = 2 * below + equal + 1`` is an exact integer, so blends of ranks can be
    compared exactly; the scaled rank is ``r2 / (2 n)``.
    """
    distinct = scores.groupBy(*group_cols, score_col).agg(F.count(F.lit(1)).alias("_eq"))
    pref = prefix_sums(distinct, group_cols, score_col, ["_eq"], buckets)
    sizes = distinct.groupBy(*group_cols).agg(F.sum("_eq").alias("n"))
    ranked = pref.join(sizes, group_cols).select(
        *group_cols, score_col, (2 * F.col("below__eq") + F.col("_eq") + 1).alias("r2"), "n"
    )
    return scores.select(*group_cols, id_col, score_col).join(ranked, [*group_cols, score_col]).drop(score_col)


def scaled_ranks(scores: DataFrame, group_cols: list[str], id_col: str, score_col: str = "score") -> DataFrame:
    """``(group..., id, rank)`` with ``rank = (below + (equal + 1) / 2) / n``."""
    r = doubled_ranks(scores, group_cols, id_col, score_col)
    return r.select(*group_cols, id_col, (F.col("r2") / (2.0 * F.col("n"))).alias("rank"))


def numbered(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "seq") -> DataFrame:
    """Number the rows of each group 1..n by columns of any sortable types, which must differ between the group's rows.

    Rows are dealt to sorted ranges of group and order together, so a group of any size spreads over many tasks. Only the
    counts per range and group meet: at most one row per group more than there are ranges.
    """
    ranges = df.repartitionByRange(*group_cols, *order_cols).withColumn("_range", F.spark_partition_id())
    ranges = land(ranges, "numbered_ranges")
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_range").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(*order_cols))
    same = F.col("_range") == F.col("_r")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    out = ranges.withColumn("_inside", inside).join(offsets, same)
    return out.select(*df.columns, (F.col("_before") + F.col("_inside")).cast("bigint").alias(name))
