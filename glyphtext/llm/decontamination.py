"""Find benchmark items inside training documents.

A short test item is looked for inside documents of any length. Items are split
into size classes, and each class has a sample size: the item's hashes, put in
a fixed random order, give a MinHash sample that is looked up among all
shingles of every document. An item that is contained to the threshold misses
at most a known number of its shingles, and the sample is taken one larger than
twice that number, so a true leak always shows more than half of its sample.
Candidates are then checked on the shingle texts themselves.

Words are runs of letters, digits and marks in lower case, so line breaks,
case and punctuation don't hide a leak. An item of fewer than five words has no
shingle, so it is compared with all stretches of its own length. Such a phrase may be common
speech and no sign of a leak, so its finds are marked as ``short`` and the caller decides. Texts without words leak nothing, and
an empty corpus or benchmark gives no rows. Items with the same shingles are one
item, named by the smallest ``item_id``; different items may share an id or have
none, and each is searched for and reported on its own. Rows that repeat a ``doc_id`` are
searched one by one and reported once per item, with the largest containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphtext.llm.spans import let
from glyphtext.operators.joins import join_bounded
from glyphtext.session import land

SHINGLE_WORDS = 5
THRESHOLD = 0.8
_NOT_WORD = r"[^\p{L}\p{N}\p{M}]+"


def words(text: Column) -> Column:
    """Lower-case words; null and wordless texts give an empty array."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD), lambda w: w != "")


def _windows(values: Column, size: int, join) -> Column:
    """``join`` of every ``size`` neighbours; of all values where there are fewer, and nothing where there are none."""
    return let(values, lambda v: (
        F.when(F.size(v) >= size, F.transform(F.sequence(F.lit(0), F.size(v) - size), lambda i: join([v[i + j] for j in range(size)])))
        .when(F.size(v) > 0, F.array(join([F.coalesce(F.get(v, F.lit(j)), F.lit(None)) for j in range(size)])))))


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct word shingles as texts."""
    return F.array_distinct(_windows(words(text), size, lambda parts: F.concat_ws(" ", *parts)))


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of every shingle, from hashes of its words; equal shingles have equal hashes."""
    return _windows(F.transform(words(text), lambda w: F.xxhash64(w)), size, lambda parts: F.xxhash64(*parts))


def item_signatures(items: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE_WORDS) -> DataFrame:
    """The looked-up sample of every distinct item: item, hash, and the ``needed`` number of hits.

    ``items`` has item, a key that no two items share, and hashes. Shingles that many items share come last in
    the order, so a phrase common to all items makes no candidates while an item
    has others.
    """
    hashes = items.select("item", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("shared_by"))
    most_missing = lambda n: F.floor(n * F.lit(1 - threshold) + 1e-9)
    class_top = F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1)
    order = Window.partitionBy("item").orderBy("shared_by", "hash")
    return (
        hashes.join(shared, "hash").withColumn("place", F.row_number().over(order))
        .withColumn("sample", F.least(F.col("n"), 2 * most_missing(class_top) + 1))
        .where(F.col("place") <= F.col("sample"))
        .select("item", "hash", (F.col("sample") - most_missing(F.col("n"))).alias("needed"))
    )


def find_short_items(docs: DataFrame, benchmark: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``item`` and ``item_id`` for items of fewer than ``size`` words and every document that holds all their words in a row."""
    said = words(F.col("text"))
    items = benchmark.select("item_id", said.alias("said")).where(F.size("said").between(1, size - 1))
    items = land(items.select("item_id", F.size("said").alias("n"), F.array_join("said", " ").alias("item")).groupBy("n", "item").agg(F.min("item_id").alias("item_id")), "short_items")
    lengths = [r["n"] for r in items.select("n").distinct().collect()]
    stretches = lambda w: F.concat(F.array().cast("array<string>"), *[
        F.when(F.size(w) >= n, F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.array_join(F.slice(w, i + 1, n), " "))).otherwise(F.array().cast("array<string>")) for n in lengths])
    held = docs.select("doc_id", F.explode(F.array_distinct(let(said, stretches))).alias("item"))
    return join_bounded(held, items, "item", max_rows=items.count()).select("doc_id", "item", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each document and benchmark item it holds: doc_id, item_id, containment, short.

    ``containment`` is the share of the item's distinct shingles that the document has, ``threshold`` or more.
    ``short`` items have fewer than ``size`` words and are contained whole.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and is at most 1")
    whole = find_short_items(docs, benchmark, size).select("doc_id", "item_id", F.lit(1.0).alias("containment"), F.lit(True).alias("short"))
    benchmark = benchmark.where(F.size(words(F.col("text"))) >= size)
    items = land(
        benchmark.select("item_id", F.array_sort(shingles(F.col("text"), size)).alias("shingles"), F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), size))).alias("hashes"))
        .where(F.size("shingles") > 0).groupBy("shingles", "hashes").agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("shingles")), "leak_items")
    signatures = land(item_signatures(items, threshold, size), "leak_signatures")
    # A document is known by its id and text until the leaks are certain.
    known = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    looked_up = known.select("doc_id", "text_hash", F.explode(shingle_hashes(F.col("text"), size)).alias("hash"))
    hits = looked_up.join(signatures, "hash").groupBy("doc_id", "text_hash", "item", "needed").agg(F.count_distinct("hash").alias("hits"))
    candidates = land(
        hits.where(F.col("hits") >= F.col("needed")).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"), "item"), "leak_candidates")
    listed = candidates.groupBy("of", "of_text").agg(F.collect_set("item").alias("items"))
    found = known.join(listed, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")))
    pairs = found.select("doc_id", shingles(F.col("text"), size).alias("held"), F.explode("items").alias("item"))
    contained = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (
        pairs.join(items.drop("hashes"), "item").select("doc_id", "item", "item_id", contained.alias("containment"))
        .where(F.col("containment") >= threshold - 1e-9).groupBy("doc_id", "item", "item_id").agg(F.max("containment").alias("containment"))
        .select("doc_id", "item_id", "containment", F.lit(False).alias("short")).unionAll(whole)
    )
