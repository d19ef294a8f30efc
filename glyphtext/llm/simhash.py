"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of all word shingles. Documents are linked if few bits differ.

To find such pairs without comparing all, each half of a fingerprint is cut into
segments of two bits and mapped to the number of bits set in each. Between two
of these points the Manhattan distance is never more than the number of bits
that differ. With four differing bits at most, either the first halves differ
in two or fewer, or the second halves in one. So points within distance two (or
one) are looked for on the grid: every fingerprint is sent to the grid cells
around its point, close pairs meet in a cell, and there all bits are compared.

Cells with very many fingerprints are cut into tiles, and each pair of tiles is
compared in a task of its own. A cell reports no more links than it has
fingerprints: those that hold its groups together.

Null and empty texts have the fingerprint zero and are linked like any other.
Repeated ids are judged row by row. Null ids never name a group that has
others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphtext.llm.components import connected_components
from glyphtext.llm.row_marks import address, on_file, without_rows
from glyphtext.session import land

SHINGLE_WORDS = 4
MOST_BITS = 4
_SEED = 42
_ODD = np.uint64(0x5555555555555555)
_TILE = 2048
PRINTS_PER_TASK = 100_000


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over ``size``-word shingles, as a signed 64-bit number.

    Words lie between ASCII white space, A-Z count as a-z. A shorter text is one shingle, one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.concatenate(([0], ends[:-1])).tolist(), (ends - 1).tolist()
    joined, last = b" ".join(words), min(size, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], _SEED) for s, e in zip(starts, ends[last:])), dtype="<u8", count=len(words) - last)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (text and more) with a ``fingerprint`` column."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", prints(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def _cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid cells (rows of ``prints``, cell) where close fingerprints meet.

    Points of first halves are sent one step in every direction, so that points two steps apart share a cell. Those of
    second halves are sent one step up only: of two points one step apart, the lower reaches the upper.
    """
    counts = (prints & _ODD) + ((prints >> np.uint64(1)) & _ODD)
    rows, cells = [], []
    for half, down in ((0, True), (1, False)):
        point = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        mark = np.uint64(half << 32)
        rows.append(np.arange(len(prints)))
        cells.append(point | mark)
        for segment in range(0, 32, 2):
            step = np.uint64(1 << segment)
            held = (point >> np.uint64(segment)) & np.uint64(3)
            up = np.flatnonzero(held < 2)
            rows.append(up)
            cells.append((point[up] + step) | mark)
            if down:
                low = np.flatnonzero(held > 0)
                rows.append(low)
                cells.append((point[low] - step) | mark)
    return np.concatenate(rows), np.concatenate(cells)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(prints), 1 << 14):
            part = prints[at:at + (1 << 14)]
            rows, cells = _cells(part)
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(part[rows].view(np.int64))], ["cell", "fingerprint"])


def forest(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 and links ``a``-``b``, the smallest node that each can reach."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(key: np.ndarray, prints: np.ndarray, most: int) -> pa.RecordBatch:
    """Links that hold together what is close within each run of equal keys."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, step = np.arange(len(key)), 1
    while len(at):
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most]
        found_a.append(near)
        found_b.append(near + step)
        step += 1
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    used, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = forest(index[:len(a)], index[len(a):], len(used))
    child = np.flatnonzero(root != np.arange(len(root)))
    ends = [pa.array(prints[used[x]].view(np.int64)) for x in (child, root[child])]
    return pa.RecordBatch.from_arrays(ends, ["a", "b"])


def _meet(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows (key, fingerprint) sorted by key; a run may cross batches."""
    key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        key = np.concatenate([key, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield _links(key[:cut], prints[:cut], most)
            key, prints = key[cut:], prints[cut:]
    if len(key):
        yield _links(key, prints, most)


def close_pairs(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``fingerprint`` rows that link all groups within ``most`` differing bits."""
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"the grid finds pairs of up to {MOST_BITS} differing bits")
    spread = prints.select("fingerprint").mapInArrow(_spread, "cell long, fingerprint long")
    crowded = land(spread.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > _TILE), "crowded_cells")
    tiles = crowded.select("cell", F.ceil(F.col("n") / _TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)))
    keys = F.when(F.col("tiles").isNull(), F.array("cell")).otherwise(pairs)
    met = spread.join(tiles, "cell", "left").select(F.explode(keys).alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(lambda batches: _meet(batches, most), "a long, b long").distinct()


def fingerprint_groups(rows: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """For every fingerprint of ``rows`` (doc_id, fingerprint): its ``root`` fingerprint and ``component_id``, the group's smallest doc_id."""
    prints = land(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    tasks = 1 + prints.count() // PRINTS_PER_TASK
    linked = connected_components(close_pairs(prints, most))
    rooted = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = land(rooted.coalesce(tasks), "fingerprint_roots")
    named = land(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).coalesce(tasks), "fingerprint_components")
    return land(rooted.join(named, "root").select("fingerprint", "root", "component_id").coalesce(tasks), "fingerprint_groups")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id."""
    rows = land(with_fingerprint(docs.select("doc_id", "text"), size).select("doc_id", "fingerprint"), "document_fingerprints")
    return rows.join(fingerprint_groups(rows, most), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest doc_id, the first such row if it repeats."""
    docs = on_file(docs)
    ids = land(with_fingerprint(docs.select("doc_id", "text", address(docs).alias("row")), size).drop("text"), "document_fingerprints")
    grouped = ids.join(fingerprint_groups(ids, most), "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row").alias("row")))["row"]
    kept = land(grouped.groupBy("root").agg(first.alias("kept")), "kept_documents")
    return without_rows(docs, grouped.join(kept, "root").where(F.col("row") != F.col("kept")).select("row.*"))
