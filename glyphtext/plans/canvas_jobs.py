"""Table-level canvas jobs: ``job(spark, root)`` reads ``canvas_uploads`` under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.functions import images as IM
from glyphtext.operators import canvas as CV
from glyphtext.operators import digit_model as DM
from glyphtext.operators import ensemble as EN
from glyphtext.operators import metrics as ME
from glyphtext.operators.ranking import numbered
from glyphtext.plans import digit_models as DMP
from glyphtext.session import land, read_table


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    return CV.first_arrivals(CV.spread(read_table(spark, root, "canvas_uploads")))


def payload_triage_table(spark: SparkSession, root: str) -> DataFrame:
    """Status of every upload's payload (empty, unreadable, readable) and its decoded size.

    Uploads per status are written as ``payload_status_counts`` under the shared folder.
    """
    triaged = land(CV.triage(_arrivals(spark, root)), "payload_triage")
    land(payload_status_counts(triaged), "payload_status_counts")
    return triaged


def payload_status_counts(triaged: DataFrame) -> DataFrame:
    """Uploads per status, for the triage report."""
    return triaged.groupBy("status").count()


def grayscale_table(spark: SparkSession, root: str) -> DataFrame:
    return CV.grayscale(_arrivals(spark, root))


def blank_filter_table(spark: SparkSession, root: str) -> DataFrame:
    return CV.blank_filter(CV.grayscale(_arrivals(spark, root)))


def crop_fit_table(spark: SparkSession, root: str) -> DataFrame:
    return CV.crop_fit(CV.grayscale(_arrivals(spark, root)))


def auto_invert_table(spark: SparkSession, root: str) -> DataFrame:
    grey = CV.grayscale(_arrivals(spark, root))
    inverted, pixels = CV.auto_invert(F.col("grey"))
    return grey.select("upload_id", inverted.alias("inverted"), pixels.alias("pixels"))


def score_canvas(arrivals: DataFrame, model: DM.DigitModel) -> DataFrame:
    """``(upload_id, status, label, confidence, top3)`` for first arrivals.

    Status is empty or unreadable from the payload, blank when the drawing has almost
    no ink, else scored: crop-fit to 28x28, auto-invert, standardise with the model's
    saved mean and std, one view, softmax. The prepared 28x28 table is checkpointed so
    that decoding runs once for both the scored and the unscored rows.
    """
    ready = CV.prepared(arrivals).checkpoint()
    _, px01 = CV.auto_invert(F.col("pixels"))
    # A filter on the results may run the network before the status is looked at, so rows without a picture need one too.
    std_px = F.coalesce(IM.standardize(px01, model.mean, model.std), F.array_repeat(F.lit(0.0), DM.SIDE * DM.SIDE))
    scored = model.score_standardised(ready.where(F.col("status") == "scored")
                                      .select("upload_id", "status", std_px.alias("std_pixels")))
    results = scored.select(
        "upload_id", "status", ME.argmax(F.col("probs")).alias("label"),
        F.array_max(F.col("probs")).alias("confidence"), EN.top_k_array(F.col("probs"), 3).alias("top3"))
    unscored = ready.where(F.col("status") != "scored").select(
        "upload_id", "status", F.lit(None).cast("bigint").alias("label"), F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("array<bigint>").alias("top3"))
    return results.unionByName(unscored)


def score_canvas_batch_table(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Score every canvas upload with a saved digit model (by default the base network of ``root``'s digits, fitted only if no job has yet)."""
    if model_dir is None:
        model_dir = DMP.stored_network(spark, root)
    return score_canvas(_arrivals(spark, root), DM.DigitModel.load(spark, model_dir))


def recognition_history(arrivals: DataFrame, scored: DataFrame) -> DataFrame:
    """Each session's uploads in the order drawn, with what was recognised.

    A late upload takes its place by ``sent_at`` (ties by upload_id), and uploads that could not be scored keep theirs.
    """
    places = numbered(arrivals.select("session_id", "upload_id", "sent_at"), ["session_id"], ["sent_at", "upload_id"])
    told = scored.select(F.col("upload_id").alias("_id"), "status", "label", "confidence")
    return places.join(told, F.col("upload_id").eqNullSafe(F.col("_id"))).select(
        "session_id", "seq", "upload_id", "sent_at", "status", "label", "confidence")


def recognition_history_table(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """The recognised digits of every drawing session in the order drawn, by a saved digit model or one fitted first."""
    if model_dir is None:
        model_dir = DMP.stored_network(spark, root)
    arrivals = _arrivals(spark, root)
    return recognition_history(arrivals, score_canvas(arrivals, DM.DigitModel.load(spark, model_dir)))
