"""Drop rows of a large table without moving its text.

Every row of a Parquet table has an address: its file and its place there. A
search works on addresses alone. What it drops is kept as one bit per row, in
bitmaps of 32,768 rows each, and the table is read once more beside them. Texts are
neither shuffled nor written a second time, and the bitmaps, 4 KB for tens of
megabytes of text, are sent out for as many files at a time as fit a broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphtext.operators.joins import BROADCAST_LIMIT_BYTES
from glyphtext.session import land

ADDRESS = "struct<file:bigint,row:bigint>"
_BITMAP_BYTES = 4096


def on_file(docs: DataFrame) -> DataFrame:
    """``docs`` if it is read straight from Parquet files, else the same rows landed."""
    try:
        docs.select(address(docs))
        return docs
    except AnalysisException:
        return land(docs, "documents")


def address(docs: DataFrame) -> Column:
    """Where each row lies: a hash of its file's path, and its place in the file. It stays the same however the files are split into tasks."""
    place = docs.metadataColumn("_metadata")
    return F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))


def with_marks(docs: DataFrame, rows: DataFrame, name: str = "marked", most_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``docs``, as ``on_file`` gives them, as ``doc`` and their ``address``, with a boolean ``name`` that is true for the addresses in ``rows`` (file, row)."""
    bit = F.call_function("bitmap_bit_position", F.col("row") + 1)
    maps = land(rows.groupBy("file", F.call_function("bitmap_bucket_number", F.col("row") + 1).alias("part")).agg(F.call_function("bitmap_construct_agg", bit).alias("bits")), "row_marks")
    groups = -(-maps.count() * _BITMAP_BYTES // most_bytes)
    placed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), address(docs).alias("address"), docs.metadataColumn("_metadata")["file_path"].alias("path"))
    if groups > 1:
        paths = sorted(r[0] for r in placed.select("path").distinct().collect())
        size = -(-len(paths) // groups)
        parts = [paths[i:i + size] for i in range(0, len(paths), size)]
        of_part = lambda part: maps.join(F.broadcast(maps.sparkSession.createDataFrame([(p,) for p in part], "path string").select(F.xxhash64("path").alias("file"))), "file", "left_semi")
        return reduce(DataFrame.unionAll, [_marked(placed.where(F.col("path").isin(part)), of_part(part), name) for part in parts])
    return _marked(placed, maps, name)


def _marked(placed: DataFrame, maps: DataFrame, name: str) -> DataFrame:
    row = F.col("address.row")
    held = F.conv(F.hex(F.substr("bits", (row % (8 * _BITMAP_BYTES) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", held, (row % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    maps = F.broadcast(maps.withColumnRenamed("file", "of_file"))
    found = placed.join(maps, (F.col("address.file") == F.col("of_file")) & (F.call_function("bitmap_bucket_number", row + 1) == F.col("part")), "left")
    return found.select("doc", "address", F.coalesce(is_set, F.lit(False)).alias(name))


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs``, as ``on_file`` gives them, without the addresses in ``rows`` (file, row)."""
    return with_marks(docs, rows).where(~F.col("marked")).select("doc.*")
