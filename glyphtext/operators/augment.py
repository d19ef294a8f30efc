"""Training-time image augmentation as column expressions.

Draws are hashed from ``(seed, image_id, copy, purpose)``, so a copy's
augmentation is reproducible under retries and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphtext.functions import images as IM
from glyphtext.operators.warp import affine_warp


@dataclass(frozen=True)
class Policy:
    """One augmentation policy; a zero probability switches a step off."""

    shift_p: float = 0.0
    shift_max: int = 2
    affine_p: float = 0.0
    max_degrees: float = 0.0
    scale_range: tuple[float, float] = (0.93, 1.07)
    max_translate: float = 0.10
    noise_p: float = 0.0
    sigma: float = 0.0


# The three policies of the digit models: base (shift, noise), wide (affine, noise), pseudo (all three).
POLICIES = {
    "base": Policy(shift_p=0.85, noise_p=0.25, sigma=0.03),
    "wide": Policy(affine_p=0.90, max_degrees=12.0, noise_p=0.30, sigma=0.025),
    "pseudo": Policy(shift_p=0.90, affine_p=0.50, max_degrees=14.0, noise_p=0.30, sigma=0.02),
}


def draw(seed: int, image_id, copy, purpose: str) -> F.Column:
    return IM.hashed_uniform(F.lit(int(seed)), image_id, copy, F.lit(purpose))


def random_offsets(seed: int, image_id, copy, p: float, max_shift: int = 2):
    """``(dx, dy)`` uniform on -max..max with probability ``p``, else (0, 0)."""
    moved = draw(seed, image_id, copy, "shift") < p
    span = 2 * max_shift + 1
    dx = F.when(moved, F.floor(draw(seed, image_id, copy, "dx") * span) - max_shift).otherwise(0).cast("int")
    dy = F.when(moved, F.floor(draw(seed, image_id, copy, "dy") * span) - max_shift).otherwise(0).cast("int")
    return dx, dy


def augment(images: DataFrame, policy: str | Policy, mean: float, std: float, copies: int = 1, seed: int = 42,
            side: int = 28, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(image_id, copy, label, pixels)`` and the columns ``keep``: ``copies`` augmented, standardised copies per image.

    Order: divide by 255, shift (zero fill), affine warp, noise, standardise.
    """
    pol = POLICIES[policy] if isinstance(policy, str) else policy
    rows = images.select("image_id", "label", "pixels", *keep, F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
    iid, cp = F.col("image_id"), F.col("copy")
    if pol.shift_p > 0:
        # Shifting the stored levels with a zero fill, then scaling, equals scaling then shifting.
        dx, dy = random_offsets(seed, iid, cp, pol.shift_p, pol.shift_max)
        rows = rows.withColumn("px", IM.shift_standardized(F.col("pixels"), side, dx, dy))
    else:
        rows = rows.withColumn("px", IM.scale01(F.col("pixels")))
    if pol.affine_p > 0:
        on = draw(seed, iid, cp, "affine") < pol.affine_p
        lo, hi = pol.scale_range
        angle = (draw(seed, iid, cp, "angle") * 2 - 1) * pol.max_degrees
        scale = lo + draw(seed, iid, cp, "scale") * (hi - lo)
        tx = (draw(seed, iid, cp, "tx") * 2 - 1) * pol.max_translate
        ty = (draw(seed, iid, cp, "ty") * 2 - 1) * pol.max_translate
        rows = rows.withColumn("ang", angle).withColumn("scl", scale).withColumn("tx", tx).withColumn("ty", ty) \
            .withColumn("warp_on", on)
        rows = affine_warp(rows, side, side, on_col="warp_on")
    if pol.noise_p > 0:
        on = draw(seed, iid, cp, "noise") < pol.noise_p
        rows = rows.withColumn("px", IM.gaussian(F.col("px"), F.when(on, pol.sigma), seed, F.concat_ws(":", iid, cp), "noise"))
    return rows.select("image_id", F.col("copy").cast("int"), "label", IM.standardize(F.col("px"), mean, std).alias("pixels"),
                       *keep)
