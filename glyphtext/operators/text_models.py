"""Linear text classifiers over long-format sparse features.

Features arrive as ``(id, term_id, value)`` rows. Training gathers them into one
sparse row per document (bounded by the document's distinct terms). Objectives
are stated in the ``C`` form: half the squared weight norm plus ``C`` times the
summed loss, with a free (unpenalised) intercept.

- Logistic regression runs on MLlib. MLlib minimises the mean loss plus
  ``regParam / 2`` times the squared norm, so ``regParam = 1 / (C n)`` gives the
  same optimum.
- Smooth margin losses MLlib lacks (squared hinge, modified Huber), and sets
  of models fitted together (the fold models of out-of-fold scoring), run a
  batched full-batch L-BFGS: every objective evaluation is one Spark job in
  which each task sums the loss and gradient of its rows for every member
  model with numpy; a shuffle on slices of the vectors adds them up. A document
  is stored once, with the members that train on it. Only the weight vectors,
  bounded by members times vocabulary size, live on the driver.

A single model scores long features in the JVM: they join the weight table
(bounded by the vocabulary, so it is broadcast) and sum per document. Sets of
models score packed documents. A document without any vocabulary term scores
the intercept alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from glyphtext.functions.packing import as_bytes, from_bytes
from glyphtext.operators.lbfgs import minimise, summed

# ---- training rows ----------------------------------------------------------------------

def sparse_rows(docs: DataFrame, long_features: DataFrame, id_col: str | list[str] = "review_id",
                index_col: str = "term_id", value_col: str = "weight") -> DataFrame:
    """``docs`` plus ``idx`` (ascending term ids) and ``val``; empty arrays for a document with no term.

    ``id_col`` may be a list of key columns (a member and a document id).
    """
    keys = [id_col] if isinstance(id_col, str) else list(id_col)
    entries = long_features.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(index_col).cast("int").alias("i"),
                                             F.col(value_col).cast("double").alias("v")))).alias("_e"))
    out = docs.join(entries, keys, "left")
    empty = F.array().cast("array<struct<i:int,v:double>>")
    e = F.coalesce(F.col("_e"), empty)
    return out.withColumn("idx", F.transform(e, lambda s: s["i"])).withColumn(
        "val", F.transform(e, lambda s: s["v"])).drop("_e")


def _to_vector(size, idx, val):
    return SparseVector(size, list(idx or []), list(val or []))


_vector_udf = F.udf(_to_vector, VectorUDT())


def with_vectors(rows: DataFrame, size: int) -> DataFrame:
    """Add an MLlib ``features`` vector built from ``idx`` / ``val``."""
    return rows.withColumn("features", _vector_udf(F.lit(size), F.col("idx"), F.col("val")))


# ---- fitted model -----------------------------------------------------------------------

@dataclass
class LinearModel:
    """Weights indexed by term id, an intercept and the fit's report."""

    weights: np.ndarray
    intercept: float
    link: str = "margin"  # "margin" or "logistic"
    rounds: int = 0
    objective: float = float("nan")

    def weight_table(self, spark: SparkSession) -> DataFrame:
        nz = np.flatnonzero(self.weights)
        pdf = pd.DataFrame({"term_id": nz.astype("int32"), "w": self.weights[nz].astype("float64")})
        return spark.createDataFrame(pdf, "term_id int, w double")

    def score(self, spark: SparkSession, docs: DataFrame, long_features: DataFrame, id_col: str = "review_id",
              index_col: str = "term_id", value_col: str = "weight", out_col: str = "score") -> DataFrame:
        """``docs`` plus ``out_col``: the margin, or P(class 1) for a logistic model."""
        w = F.broadcast(self.weight_table(spark))
        dots = (long_features.select(id_col, F.col(index_col).cast("int").alias("term_id"),
                                     F.col(value_col).cast("double").alias("x"))
                .join(w, "term_id").groupBy(id_col).agg(F.sum(F.col("x") * F.col("w")).alias("_dot")))
        m = F.coalesce(F.col("_dot"), F.lit(0.0)) + F.lit(float(self.intercept))
        value = 1.0 / (1.0 + F.exp(-m)) if self.link == "logistic" else m
        return docs.join(dots, id_col, "left").withColumn(out_col, value).drop("_dot")


# ---- logistic regression on MLlib --------------------------------------------------------

def fit_logistic(rows: DataFrame, size: int, c: float, label_col: str = "label", max_iter: int = 100,
                 tol: float = 1e-6) -> LinearModel:
    """L2 logistic regression, ``0.5 |w|^2 + C * sum log loss``; ``rows`` hold ``idx``/``val`` and a 0/1 label."""
    train = with_vectors(rows.select("idx", "val", F.col(label_col).cast("double").alias("label")), size)
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    fitted = lr.fit(train)
    summary = fitted.summary
    return LinearModel(np.asarray(fitted.coefficients.toArray(), dtype=np.float64), float(fitted.intercept),
                       "logistic", summary.totalIterations, float(summary.objectiveHistory[-1]))


# ---- batched distributed L-BFGS -----------------------------------------------------------

def _loss_and_slope(kind: str, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-row loss and its derivative in the signed margin ``z = y f(x)``."""
    if kind == "logistic":
        return np.logaddexp(0.0, -z), -0.5 * (1.0 - np.tanh(0.5 * z))
    gap = np.maximum(0.0, 1.0 - z)
    if kind == "squared_hinge":
        return gap * gap, -2.0 * gap
    if kind == "modified_huber":
        far = z < -1.0
        return np.where(far, -4.0 * z, gap * gap), np.where(far, -4.0, -2.0 * gap)
    raise ValueError(f"unknown loss {kind!r}")


class _Batch:
    """An Arrow batch of training rows as flat numpy arrays, without a step per row; ``idx`` and ``val`` are arrays or their bytes."""

    def __init__(self, batch: pa.RecordBatch, member_col: str):
        self.rows = batch.num_rows
        if pa.types.is_list(batch.schema.field("idx").type):
            lengths = batch.column("idx").value_lengths().to_numpy(zero_copy_only=False)
            term, self.value = batch.column("idx").flatten().to_numpy(), batch.column("val").flatten().to_numpy()
        else:
            (term, lengths), (self.value, _) = from_bytes(batch.column("idx"), "int32"), from_bytes(batch.column("val"), "float64")
        self.row = np.repeat(np.arange(self.rows), lengths)
        self._filled = np.flatnonzero(lengths)
        self._starts = (np.cumsum(lengths) - lengths)[self._filled]
        # Indices in the machine's own width are not converted again for every member.
        self.term = term.astype(np.intp)
        self._buffer = np.empty(len(self.term))
        self._member = batch.column(member_col).flatten().to_numpy()
        self._member_row = np.repeat(np.arange(self.rows), batch.column(member_col).value_lengths().to_numpy(zero_copy_only=False))

    def of(self, member: int) -> np.ndarray:
        """Which rows belong to ``member``."""
        own = np.zeros(self.rows, dtype=bool)
        own[self._member_row[self._member == member]] = True
        return own

    def margins(self, point: np.ndarray) -> np.ndarray:
        """``w x + b`` of every row; the intercept is the last entry of ``point``."""
        out = np.full(self.rows, point[-1])
        if len(self._filled):
            out[self._filled] += np.add.reduceat(self._times_value(point, self.term), self._starts)
        return out

    def spread(self, per_row: np.ndarray, size: int) -> np.ndarray:
        """Sum of ``per_row`` times the row's values, per term."""
        return np.bincount(self.term, weights=self._times_value(per_row, self.row), minlength=size)

    def _times_value(self, source: np.ndarray, places: np.ndarray) -> np.ndarray:
        """``source`` at the place of every value, times that value; the next call overwrites it."""
        np.take(source, places, out=self._buffer, mode="clip")
        return np.multiply(self._buffer, self.value, out=self._buffer)


def _member_gradients(rows: DataFrame, kind: str, size: int,
                      params: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray]]:
    """Summed loss and gradient in ``(w..., b)`` of every member in ``params``: one Spark job for all."""
    bc = rows.sparkSession.sparkContext.broadcast(params)

    def partial(batches):
        sums = {m: np.zeros(size + 2) for m in bc.value}  # term gradients, intercept gradient, loss
        for arrow in batches:
            batch = _Batch(arrow, "member")
            y = arrow.column("y").to_numpy()
            for m, point in bc.value.items():
                own = batch.of(m)
                if own.any():
                    loss, slope = _loss_and_slope(kind, y * batch.margins(point))
                    pull = np.where(own, slope * y, 0.0)
                    sums[m][:size] += batch.spread(pull, size)
                    sums[m][size:] += pull.sum(), loss[own].sum()
        return sums

    sums = summed(rows, size + 2, list(params), partial)
    bc.unpersist()
    return {m: (float(v[-1]), v[:-1]) for m, v in sums.items()}


def member_log_ratios(rows: DataFrame, size: int, members: list[int], label_col: str = "label",
                      member_col: str = "member") -> dict[int, np.ndarray]:
    """``log((pos + 1) / (neg + 1))`` of every term, counted over each member's own rows; 0 where no row has the term."""
    def partial(batches):
        counts = {m: np.zeros(2 * size) for m in members}
        for arrow in batches:
            batch = _Batch(arrow, "member")
            positive = arrow.column("positive").to_numpy(zero_copy_only=False)
            for m in members:
                own = batch.of(m)
                counts[m][:size] += batch.spread((own & positive).astype(float), size)
                counts[m][size:] += batch.spread((own & ~positive).astype(float), size)
        return counts

    present = F.transform("val", lambda v: F.lit(1.0)).alias("val")
    counts = summed(rows.select(F.col(member_col).alias("member"), "idx", present, (F.col(label_col) == 1).alias("positive")),
                     2 * size, members, partial)
    return {m: np.log((v[:size] + 1.0) / (v[size:] + 1.0)) for m, v in counts.items()}


def fit_members(rows: DataFrame, size: int, kind: str, c: dict[int, float], label_col: str = "label",
                member_col: str = "member", max_rounds: int = 200, rel_tol: float = 1e-6,
                memory: int = 10, scales: dict[int, np.ndarray] | None = None) -> dict[int, LinearModel]:
    """Fit one linear model per member: ``0.5 |w|^2 + C_m * sum loss(y f(x))`` over the member's rows.

    ``rows`` hold ``member``, ``idx``, ``val`` and a 0/1 label (y = -1/+1).
    ``member`` is an array of all members that train on the row, so that a
    document is stored once, or a single member. All members advance in
    lockstep, so each objective evaluation is one pass over the data for all
    of them. A member stops when its objective changes by less than
    ``rel_tol`` relative between rounds, or after ``max_rounds`` rounds.
    ``scales`` multiplies the values of each term by a factor per member; the
    fitted weights contain it and apply to the values as stored.
    """
    member = F.col(member_col)
    if not isinstance(rows.schema[member_col].dataType, ArrayType):
        member = F.array(member)
    train = rows.select(member.cast("array<int>").alias("member"), as_bytes(F.col("idx"), "int32").alias("idx"), as_bytes(F.col("val"), "float64").alias("val"),
                        F.when(F.col(label_col) == 1, 1.0).otherwise(-1.0).alias("y")).persist()
    penalised = np.ones(size + 1)
    penalised[size] = 0.0
    factors = {m: np.append(scales[m], 1.0) if scales else np.ones(size + 1) for m in c}

    def evaluate(points: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray]]:
        res = _member_gradients(train, kind, size, {m: factors[m] * p for m, p in points.items()})
        return {m: (0.5 * float(np.dot(penalised * p, p)) + c[m] * res[m][0], penalised * p + c[m] * factors[m] * res[m][1])
                for m, p in points.items()}

    states = minimise(evaluate, {m: np.zeros(size + 1) for m in c}, max_rounds, rel_tol, memory)
    train.unpersist()
    link = "logistic" if kind == "logistic" else "margin"
    return {m: LinearModel(factors[m][:size] * st.params[:size], float(st.params[size]), link, st.rounds, float(st.value))
            for m, st in states.items()}


def fit_margin_loss(rows: DataFrame, size: int, kind: str, c: float, label_col: str = "label",
                    max_rounds: int = 200, rel_tol: float = 1e-6) -> LinearModel:
    """One model of :func:`fit_members` over all ``rows``."""
    return fit_members(rows.withColumn("member", F.lit(0)), size, kind, {0: c}, label_col,
                       max_rounds=max_rounds, rel_tol=rel_tol)[0]


def score_members(models: dict[int, LinearModel], rows: DataFrame, keep: list[str], member_col: str = "member") -> DataFrame:
    """``member``, the columns ``keep`` and ``score``: one row for each model named in the row's ``member`` array.

    ``rows`` hold ``idx`` and ``val``. The weights, members times vocabulary, are broadcast.
    """
    bc = rows.sparkSession.sparkContext.broadcast({m: np.append(model.weights, model.intercept) for m, model in models.items()})
    links = {m: model.link for m, model in models.items()}
    types = rows.select(*keep).schema

    def score(batches):
        for arrow in batches:
            batch = _Batch(arrow, "member")
            for m, point in bc.value.items():
                own = batch.of(m)
                if own.any():
                    margin = batch.margins(point)[own]
                    value = 0.5 * (1.0 + np.tanh(0.5 * margin)) if links[m] == "logistic" else margin
                    kept = [arrow.column(c).filter(pa.array(own)) for c in keep]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), m, dtype="int32")), *kept, pa.array(value)],
                                                     ["member", *keep, "score"])

    return rows.select(F.col(member_col).cast("array<int>").alias("member"), "idx", "val", *keep).mapInArrow(
        score, StructType([StructField("member", IntegerType()), *types.fields, StructField("score", DoubleType())]))
