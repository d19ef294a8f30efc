"""Near-duplicate embeddings by cosine, within labels.

Vectors are brought to length one and turned onto the principal axes of all of
them, so leading dimensions hold most of every product. Two vectors near in
cosine are near on each axis. Each label is therefore cut into ranges along the
first axis, and only ranges that lie close enough are compared, each pair of
ranges in a task of its own. A range that stays large, because its vectors
share one place on the axis, is cut further by hash.

Inside a task, products are summed over the leading dimensions first. The rest
of a product is at most the product of the two remaining lengths, so most pairs
are settled early; the others are computed in full, in double precision, on
the vectors as given. A task reports one row a vector: how many others it is
linked to, and what holds its group together.

Vectors that are null, zero, or hold null or non-finite numbers link with
nothing, and so do those without a label. Vectors of different length never
link. Repeated rows count as vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphtext.llm.components import connected_components
from glyphtext.llm.simhash import forest
from glyphtext.session import land

THRESHOLD = 0.98
#: Vectors in a range, at about which it is cut; a task compares two of them in tiles.
RANGE_ROWS = 8192
_TILE = 1024
_LEADING = (8, 24)
#: Slack for rounding while pairs are only being ruled out.
_SLACK = 1e-6


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of ``embedding`` rows of one length, the leading first, from summed products: ``size`` squared numbers a task."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                unit = _unit(batch["embedding"])
                total += unit.T @ unit
        yield pd.DataFrame({"row": range(size), "products": list(total)})

    summed = vectors.select("embedding").mapInPandas(products, "row int, products array<double>")
    cells = summed.select("row", F.posexplode("products")).groupBy("row", "pos").agg(F.sum("col").alias("sum")).collect()
    total = np.zeros((size, size))
    for row, pos, value in cells:
        total[row, pos] = value
    return np.linalg.eigh(total)[1][:, ::-1]


def _close(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose product can reach ``threshold``, leading dimensions first."""
    size, done, product = a.shape[1], 0, np.zeros((len(a), len(b)))
    for upto in (*[n for n in _LEADING if n < a.shape[1]], size):
        product += a[:, done:upto] @ b[:, done:upto].T
        rest = [np.sqrt(np.einsum("ij,ij->i", x[:, upto:], x[:, upto:])) for x in (a, b)]
        i, j = np.nonzero(product + np.outer(*rest) >= threshold - _SLACK)
        if len(i) * 8 < product.size:
            break
        done = upto
    return i, j


def _links(threshold: float, axes: np.ndarray):
    """Compares the vectors of one pair of ranges; where both are the same range, ``other`` is false throughout."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(group["embedding"])
        turned = unit @ axes
        order = np.lexsort((turned[:, 0], group["other"]))
        unit, turned, ids = unit[order], turned[order], group["row"].to_numpy()[order]
        cut = int((~group["other"]).sum())
        same, found = cut == len(ids), []
        for i in range(0, cut, _TILE):
            for j in range(i if same else cut, len(ids), _TILE):
                ends = min(i + _TILE, cut), j + _TILE
                x, y = _close(turned[i:ends[0]], turned[j:ends[1]], threshold)
                x, y = x + i, y + j
                if same:
                    x, y = x[x < y], y[x < y]
                for at in range(0, len(x), 1 << 17):
                    p, q = x[at:at + (1 << 17)], y[at:at + (1 << 17)]
                    near = np.einsum("ij,ij->i", unit[p], unit[q]) >= threshold
                    found.append((p[near], q[near]))
        a, b = (np.concatenate([np.zeros(0, np.int64), *[f[k] for f in found]]) for k in (0, 1))
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        root, linked = forest(a, b, len(ids)), links > 0
        return pd.DataFrame({"row": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per vector of (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    ``component_id`` is the smallest vec_id reachable over pairs with a cosine of ``threshold`` or more.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and is at most 1")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = land(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "embedding", usable.alias("usable")), "vectors")
    found = None
    for (size,) in rows.where("usable").select(F.size("embedding")).distinct().collect():
        part = _linked_rows(rows.where(F.col("usable") & (F.size("embedding") == size)), size, threshold, range_rows)
        found = part if found is None else found.unionAll(part)
    ids = rows.select("row", "vec_id")
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = land(found, "vector_links")
    rooted = ids.join(connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b"))), F.col("row") == F.col("node"), "left")
    rooted = land(rooted.select("row", "vec_id", F.coalesce("root", "row").alias("root")), "vector_roots")
    named = land(rooted.groupBy("root").agg(F.min("vec_id").alias("component_id")), "vector_components")
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    return rooted.join(named, "root").join(links, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked_rows(rows: DataFrame, size: int, threshold: float, range_rows: int) -> DataFrame:
    """(row, links, root) of vectors of one length, from all pairs of ranges that can hold a link."""
    axes = principal_axes(rows, size)
    first = axes[:, 0]

    @F.pandas_udf("double")
    def place(embedding: pd.Series) -> pd.Series:
        return pd.Series(_unit(embedding) @ first)

    placed = land(rows.select("row", "label", place("embedding").alias("place")), "vector_places")
    # Two unit vectors with this cosine are at most this far apart, on any axis too.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + _SLACK
    counted = placed.groupBy("label").agg(F.count("*").alias("n"), F.min("place").alias("low"), F.max("place").alias("high"))
    cells = F.least(F.ceil(F.col("n") / range_rows), F.floor((F.col("high") - F.col("low")) / reach) + 1)
    width = (F.col("high") - F.col("low")) / cells + _SLACK
    labels = land(counted.select("label", "low", F.greatest(width, F.lit(reach)).alias("width")), "vector_labels")
    ranged = land(placed.join(labels, "label").select("row", "label", F.floor((F.col("place") - F.col("low")) / F.col("width")).alias("range")), "vector_ranges")
    parts = ranged.groupBy("label", "range").agg(F.ceil(F.count("*") / range_rows).cast("int").alias("parts"))
    parts = land(parts, "vector_range_parts")
    beside = parts.select("label", (F.col("range") - 1).alias("range"), F.col("parts").alias("next_parts"))
    plan = land(parts.join(beside, ["label", "range"], "left").join(
        parts.select("label", (F.col("range") + 1).alias("range"), F.col("parts").alias("last_parts")), ["label", "range"], "left"), "vector_range_plan")
    own = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    target = lambda r, s, part, to, other: F.struct(r.alias("r"), s.alias("s"), part.alias("part"), to.alias("to"), other.alias("other"))
    count = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    here, none = F.col("range"), F.lit(0)
    # Ranges are at least as wide as the reach, so links stay within a range or cross to the next.
    within = F.transform(count(F.col("parts")), lambda o: target(here, here, F.least(own, o), F.greatest(own, o), own > o))
    ahead = F.transform(count(F.coalesce("next_parts", none)), lambda o: target(here, here + 1, own, o, F.lit(False)))
    behind = F.transform(count(F.coalesce("last_parts", none)), lambda o: target(here - 1, here, o, own, F.lit(True)))
    sent = ranged.join(plan, ["label", "range"]).select("row", "label", F.explode(F.concat(within, ahead, behind)).alias("t"))
    met = sent.select("row", "label", "t.*").join(rows.select("row", "embedding"), "row")
    return met.groupBy("label", "r", "s", "part", "to").applyInPandas(
        lambda group: _links(threshold, axes)(group), "row long, links long, root long")
