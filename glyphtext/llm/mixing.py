"""Mix text sources to target weights by repeating documents.

Words are summed per source, the mix is shared out by weight, and every source
gets a repetition rate. A document is emitted ``floor(rate)`` times, plus once
more with a probability equal to the fraction. That draw hashes the document
with a seed, so reruns and retried tasks agree. Among a few seeds each source
takes the one whose draws bring it nearest its target, which matters where a
source holds few or very uneven documents.

Null texts hold no words and null sources form one source. Rows repeated
exactly share one draw. Extra columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphtext.llm.spans import space_words
from glyphtext.session import land

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0
SEEDS = 32


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: the whole row as ``doc``, its ``source``, its ``size`` in words and a ``key`` for draws."""
    return docs.select(
        F.struct("*").alias("doc"), "source",
        F.size(space_words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("key"),
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``target`` and ``rate`` of every source of ``sizes`` (one row per source: source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; what
    lies above is shared out again by weight until none is above. With sources
    ordered by how soon they fill up, that is the first level at which the next
    source isn't full.
    """
    ranked = sizes.withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", "position")
    return (
        ranked.withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("full", F.sum("limit").over(order) - F.col("limit"))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("full")) / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "position", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    )


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """How often a document is emitted: ``floor(rate)``, and once more if its draw falls below the fraction."""
    draw = F.xxhash64(key, seed).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mixing_plan(rows: DataFrame, seeds: int = SEEDS, **mix) -> DataFrame:
    """One row per source (source, source_size, target, rate, seed) for ``rows`` with source, size and key.

    ``rows`` is read twice, so pass a landed table of these columns.
    """
    targets = land(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), **mix), "mix_targets")
    rated = rows.join(targets.select(F.col("source").alias("of"), "rate"), F.col("source").eqNullSafe(F.col("of")))
    taken = rated.groupBy("source").agg(
        *[F.sum(F.col("size") * copies(F.col("rate"), F.col("key"), F.lit(s))).alias(f"taken_{s}") for s in range(seeds)])
    tried = targets.join(taken.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(seeds)]))
    return land(tried.select("source", "source_size", "target", "rate", best["seed"].alias("seed")), "mixing_plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (source, size, key and more) with source_size, target and the number of ``copies`` the mix takes."""
    plan = plan.withColumnRenamed("source", "of")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies(F.col("rate"), F.col("key"), F.col("seed"))).drop("of", "rate", "seed")


def mix_sources(docs: DataFrame, **mix) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as they are, each as often as the mix takes it."""
    rows = measured(docs)
    plan = mixing_plan(land(rows.select("source", "size", "key"), "mix_sizes"), **mix)
    taken = with_copies(rows, plan).where(F.col("copies") > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
