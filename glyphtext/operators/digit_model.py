"""Digit classifier: an MLlib multilayer perceptron trained in warm-started epochs.

Each epoch draws fresh augmented copies of the training images (column
expressions seeded per image and epoch), continues the network from the
previous epoch's weights with L-BFGS, and measures train and validation loss and
accuracy. Every step is one pass of numpy over all images, in as many tasks as
there are cores. The kept network is saved with the pixel mean and
std it was trained with, so scoring applies exactly the same standardisation.

The network's raw output is the logit vector; its probability output is the
softmax of the logits.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.functions import images as IM
from glyphtext.functions.packing import as_bytes, from_bytes
from glyphtext.operators import augment as AU
from glyphtext.operators import metrics as ME
from glyphtext.operators.image_stats import stats_values
from glyphtext.operators.lbfgs import minimise, summed
from glyphtext.session import land, temporary

SIDE = 28
N_CLASSES = 10

# Test-time views as (dx, dy) shifts: centre and four neighbours; those plus the two
# diagonal corners (1, 1) and (-1, -1); or the full 3x3 grid.
FIVE_VIEWS = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)]
SEVEN_VIEWS = FIVE_VIEWS + [(1, 1), (-1, -1)]
NINE_VIEWS = [(dx, dy) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
VIEW_SETS = {1: [(0, 0)], 5: FIVE_VIEWS, 7: SEVEN_VIEWS, 9: NINE_VIEWS}


@dataclass(frozen=True)
class TrainConfig:
    """Network shape and schedule; ``iters_per_epoch`` optimiser steps run per epoch.

    ``smoothing`` is the label smoothing: in each epoch that share of the images,
    drawn afresh, trains on a uniformly drawn class, which gives the smoothed loss on average.
    """

    hidden: tuple[int, ...] = (64,)
    epochs: int = 8
    iters_per_epoch: int = 12
    policy: str = "base"
    seed: int = 42
    smoothing: float = 0.0


@dataclass
class DigitModel:
    """A fitted network plus the pixel mean and std (0..1 scale) it expects."""

    network: MultilayerPerceptronClassificationModel
    mean: float
    std: float
    params: dict = field(default_factory=dict)

    def features(self, pixels01: Column) -> Column:
        return array_to_vector(IM.standardize(pixels01, self.mean, self.std))

    def score_standardised(self, rows: DataFrame, std_col: str = "std_pixels") -> DataFrame:
        """Add ``logits`` and ``probs`` (arrays of 10 doubles) to rows holding standardised pixels."""
        feats = rows.withColumn("features", array_to_vector(F.col(std_col)))
        out = self.network.transform(feats)
        return out.withColumn("logits", vector_to_array("rawPrediction")) \
            .withColumn("probs", vector_to_array("probability")) \
            .drop("features", "rawPrediction", "probability", "prediction")

    def score(self, images: DataFrame, pixels_col: str = "pixels") -> DataFrame:
        """Add ``logits`` and ``probs`` to images with 0..255 pixels, one view."""
        std_px = IM.standardize(IM.scale01(F.col(pixels_col)), self.mean, self.std)
        return self.score_standardised(images.withColumn("std_pixels", std_px)).drop("std_pixels")

    def save(self, spark: SparkSession, path: str) -> None:
        self.network.write().overwrite().save(f"{path}/network")
        meta = {"mean": self.mean, "std": self.std, "params": self.params}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigitModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        network = MultilayerPerceptronClassificationModel.load(f"{path}/network")
        return cls(network, float(meta["mean"]), float(meta["std"]), meta.get("params", {}))


def as_network(params: np.ndarray, layers: list[int], rows: DataFrame) -> MultilayerPerceptronClassificationModel:
    """Flat parameters as an MLlib network: a fit of no steps on a few ``rows`` (label, features)."""
    fit = MultilayerPerceptronClassifier(layers=layers, maxIter=0).setInitialWeights(params.astype(float).tolist())
    return fit.fit(rows)


def layer_views(params: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and offsets of every layer, as views into the flat parameters."""
    out, at = [], 0
    for n, m in zip(layers, layers[1:]):
        out.append((params[at:at + n * m].reshape(n, m), params[at + n * m:at + (n + 1) * m]))
        at += (n + 1) * m
    return out


def log_chances(views: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The input of every layer, and the log of each class's probability."""
    seen = [x]
    for w, b in views[:-1]:
        seen.append(0.5 * (1 + np.tanh(0.5 * (seen[-1] @ w + b))))
    w, b = views[-1]
    logits = seen[-1] @ w + b
    logits -= logits.max(axis=1, keepdims=True)
    return seen, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def loss_and_slope(params: np.ndarray, layers: list[int], x: np.ndarray, label: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed log loss of some images and its gradient."""
    views, rows = layer_views(params, layers), np.arange(len(x))
    seen, logs = log_chances(views, x)
    back, out = np.exp(logs), []
    back[rows, label] -= 1
    for place in reversed(range(len(views))):
        out = [(seen[place].T @ back).ravel(), back.sum(axis=0), *out]
        if place:
            back = back @ views[place][0].T * seen[place] * (1 - seen[place])
    return -float(logs[rows, label].sum(dtype=float)), np.concatenate(out)


def _held(rows: DataFrame) -> DataFrame:
    """``std_pixels`` as bytes beside the labels, kept for many passes in one part per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.withColumn("std_pixels", as_bytes(F.col("std_pixels"), "float32")).coalesce(cores).persist()


def _summed(rows: DataFrame, params: np.ndarray, length: int, label_col: str, partial) -> np.ndarray:
    """``partial`` of the parameters, pixels and labels, added up over all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(params.astype(np.float32))

    def over_batches(batches):
        total = np.zeros(length)
        for batch in batches:
            for at in range(0, batch.num_rows, IM.IMAGES_PER_STEP):
                part = batch.slice(at, IM.IMAGES_PER_STEP)
                x = from_bytes(part.column("std_pixels"), "float32")[0].reshape(part.num_rows, -1)
                total += partial(shared.value, x, part.column(label_col).to_numpy())
        return {0: total}

    out = summed(rows.select("std_pixels", label_col), length, [0], over_batches)[0]
    shared.unpersist()
    return out


def _fitted(params: np.ndarray, layers: list[int], rows: DataFrame, steps: int) -> np.ndarray:
    """Parameters after ``steps`` steps of L-BFGS on the mean log loss of ``target``."""
    def partial(point, x, label):
        loss, slope = loss_and_slope(point, layers, x, label)
        return np.append(slope, (loss, len(x)))

    def evaluate(points):
        total = _summed(rows, points[0], len(points[0]) + 2, "target", partial)
        return {0: (total[-2] / total[-1], total[:-2] / total[-1])}

    return minimise(evaluate, {0: params}, steps)[0].params


def measured(params: np.ndarray, layers: list[int], rows: DataFrame) -> tuple[float, float]:
    """``(mean log loss, accuracy)`` of the parameters on labelled rows with ``std_pixels`` as bytes."""
    def partial(point, x, label):
        logs = log_chances(layer_views(point, layers), x)[1]
        return np.array([-logs[np.arange(len(x)), label].sum(dtype=float), (logs.argmax(axis=1) == label).sum(), len(x)])

    loss, right, count = _summed(rows, params, 3, "label", partial)
    return (float(loss / count), float(right / count)) if count else (float("nan"), float("nan"))


def train(train_images: DataFrame, valid_images: DataFrame | None, config: TrainConfig = TrainConfig(),
          initial: DigitModel | None = None, stage: str = "train",
          stats: tuple[float, float] | None = None) -> tuple[DigitModel, list[dict]]:
    """Fit a 10-class network epoch by epoch; return the kept model and the epoch history.

    With validation images the kept model is the earliest epoch with the highest
    validation accuracy; without, the last epoch. ``initial`` continues an existing
    network (fine-tuning). ``stats`` is the pixel mean and std to train with, by default
    those of the training images.
    """
    # Landed tables cut the lineage back to the wide source table and are computed once: every epoch
    # re-reads small, already-packed images, and a lost executor reads them again from the shared copy.
    spark = train_images.sparkSession
    with temporary(spark):
        cores = spark.sparkContext.defaultParallelism
        train_images = land(train_images.select("image_id", "label", "pixels").repartition(cores), "train_images")
        mean, std = stats or stats_values(train_images)
        if mean != mean:
            raise ValueError("no clean labelled images to train on")
        layers = [SIDE * SIDE, *config.hidden, N_CLASSES]
        label = F.col("label").cast("int").alias("label")
        few = train_images.limit(2).select(F.col("label").cast("double"), array_to_vector(IM.scale01(F.col("pixels"))).alias("features"))
        network = initial.network if initial else MultilayerPerceptronClassifier(layers=layers, maxIter=0, seed=config.seed + 1).fit(few)
        if list(network.getLayers()) != layers:
            raise ValueError("the network to go on with has other layers")
        params = network.weights.toArray()
        valid_rows = None
        if valid_images is not None:
            valid_rows = _held(valid_images.select(label, IM.standardize(IM.scale01(F.col("pixels")), mean, std).alias("std_pixels")))
        history: list[dict] = []
        best, kept, best_acc = params, 0, -1.0
        for epoch in range(1, config.epochs + 1):
            aug = AU.augment(train_images, config.policy, mean, std, copies=1, seed=config.seed * 1000 + epoch)
            rows = _held(aug.select(label, F.col("pixels").alias("std_pixels"),
                                    smoothed_label(config.smoothing, config.seed, epoch).cast("int").alias("target")))
            params = _fitted(params, layers, rows, config.iters_per_epoch)
            train_loss, train_acc = measured(params, layers, rows)
            rows.unpersist()
            val_loss = val_acc = None
            if valid_rows is not None:
                val_loss, val_acc = measured(params, layers, valid_rows)
            history.append({"stage": stage, "epoch": epoch, "train_loss": train_loss, "train_acc": train_acc,
                            "val_loss": val_loss, "val_acc": val_acc})
            if valid_rows is None or val_acc > best_acc:
                best, kept, best_acc = params, epoch, (val_acc if val_acc is not None else best_acc)
        if valid_rows is not None:
            valid_rows.unpersist()
        told = {"layers": layers, "policy": config.policy, "seed": config.seed, "epoch": kept, "stage": stage}
        model = DigitModel(as_network(best, layers, few), mean, std, told)
    for h in history:
        h["is_best"] = h["epoch"] == kept
    return model, history


def smoothed_label(smoothing: float, seed: int, epoch: int) -> Column:
    """The label, or with probability ``smoothing`` a class drawn uniformly for this image and epoch."""
    image, time = F.col("image_id"), F.lit(epoch)
    other = F.floor(AU.draw(seed, image, time, "other class") * N_CLASSES)
    return F.when(AU.draw(seed, image, time, "smooth") < smoothing, other).otherwise(F.col("label")).cast("double")


def shifted_views(images: DataFrame, model: DigitModel, views: list[tuple[int, int]], fill: str = "black") -> DataFrame:
    """``(image_id, view, std_pixels)`` per view: shifted with black before standardising, or mean grey after."""
    table = F.array(*[F.struct(F.lit(i).alias("view"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for i, (dx, dy) in enumerate(views)])
    rows = images.select("image_id", "pixels", F.explode(table).alias("v"))
    # Mean grey is the level that standardises to zero.
    if fill == "black":
        fill_level = 0.0
    elif fill == "mean":
        fill_level = model.mean * 255.0
    else:
        raise ValueError(f"unknown fill {fill!r}")
    std_px = IM.shift_standardized(F.col("pixels"), SIDE, F.col("v.dx"), F.col("v.dy"), fill_level, model.mean, model.std)
    return rows.select("image_id", F.col("v.view").alias("view"), std_px.alias("std_pixels"))


def _elementwise(agg, col: str, n: int = N_CLASSES) -> Column:
    return F.array(*[agg(F.col(col)[i]) for i in range(n)])


def tta_probabilities(images: DataFrame, model: DigitModel, n_views: int = 9, fill: str = "black") -> DataFrame:
    """``(image_id, probs, label)``: mean softmax over the shifted views; lowest class on ties."""
    scored = model.score_standardised(shifted_views(images, model, VIEW_SETS[n_views], fill))
    probs = scored.groupBy("image_id").agg(_elementwise(F.avg, "probs").alias("probs"))
    return probs.select("image_id", "probs", ME.argmax(F.col("probs")).cast("bigint").alias("label"))


def tta_logits(images: DataFrame, model: DigitModel, n_views: int = 9, fill: str = "black") -> DataFrame:
    """``(image_id, label, logits)``: argmax of the logits summed over the shifted views."""
    scored = model.score_standardised(shifted_views(images, model, VIEW_SETS[n_views], fill))
    sums = scored.groupBy("image_id").agg(_elementwise(F.sum, "logits").alias("logits"))
    return sums.select("image_id", ME.argmax(F.col("logits")).cast("bigint").alias("label"), "logits")
