"""Corpus features: term counts, vocabularies, TF-IDF and NB weighting.

Documents are rows keyed by an id column; terms come from the Column
functions in ``glyphtext.functions.text``. Results are in long form
``(id, term, value)``: a term count never densifies a vocabulary-wide vector.
With a bounded vocabulary, counting, weights and L2 norms are finished inside
each document, so that its terms are not shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from glyphtext.operators.joins import BROADCAST_LIMIT_BYTES, join_bounded
from glyphtext.session import land

# Keys that each word is spread over where word vectors are too large to broadcast.
WORD_PARTS = 32
# Documents whose counted terms leave a task together.
TEXTS_PER_BATCH = 500
_COUNTED = ArrayType(StructType([StructField("term", StringType()), StructField("count", IntegerType())]))
_WEIGHED = ArrayType(StructType([StructField("term", StringType()), StructField("term_id", IntegerType()), StructField("weight", DoubleType())]))


def term_counts(docs: DataFrame, id_col: str, terms) -> DataFrame:
    """``(id, term, count)`` for every term occurring in a document."""
    return (
        docs.select(F.col(id_col), F.explode(terms).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).cast("int").alias("count"))
    )


def word_pairs(words: list[str]) -> Counter:
    """Words and pairs of neighbours joined by one space."""
    found = Counter(words)
    found.update(map(" ".join, zip(words, words[1:])))
    return found


@lru_cache(maxsize=50_000)
def _grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + n] for n in range(3, min(5, len(padded)) + 1) for i in range(len(padded) - n + 1)]


def char_grams(words: list[str]) -> Counter:
    """Pieces of 3 to 5 characters of each word, padded by a space on both sides."""
    found = Counter()
    for word in words:
        found.update(_grams(word))
    return found


def _counter(count: Callable[[list[str]], Counter]) -> Callable[[Column], Column]:
    """A column function from space-separated words to ``(term, count)`` entries, each term once."""
    @F.arrow_udf(_COUNTED)
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for at in range(0, len(batch), TEXTS_PER_BATCH):
                terms, counts, ends = [], [], [0]
                for text in batch.slice(at, TEXTS_PER_BATCH).to_pylist():
                    found = count([w for w in (text or "").split(" ") if w])
                    terms.extend(found)
                    counts.extend(found.values())
                    ends.append(len(terms))
                entries = pa.StructArray.from_arrays([pa.array(terms, pa.string()), pa.array(counts, pa.int32())], ["term", "count"])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)

    return counted


word_pair_counts = _counter(word_pairs)
char_gram_counts = _counter(char_grams)


def counted_terms(docs: DataFrame, id_col: str, counts: Column) -> DataFrame:
    """``(id, term, count)`` from the ``(term, count)`` entries of each document; ids must differ between documents.

    Terms are counted inside their document, so no task holds those of many documents at once.
    """
    return docs.select(F.col(id_col), F.inline(counts))


def term_statistics(counts: DataFrame) -> DataFrame:
    """``(term, df, total)``: documents containing the term and its occurrences.

    Both are algebraic, so hot terms are combined map-side before the shuffle.
    """
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("count").cast("bigint").alias("total")
    )


def top_terms(stats: DataFrame, rank_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``rank_col``, ties by term ascending.

    The driver reads only the histogram of ``rank_col`` values (term
    frequencies take few distinct values) to find the cut, so the final
    ordered take sees about ``k`` candidate rows rather than every term.
    """
    hist = stats.groupBy(rank_col).count().collect()
    if sum(r["count"] for r in hist) <= k:
        return stats
    running = 0
    cut = None
    for row in sorted(hist, key=lambda r: -r[rank_col]):
        running += row["count"]
        cut = row[rank_col]
        if running >= k:
            break
    return stats.where(F.col(rank_col) >= cut).orderBy(F.desc(rank_col), F.asc("term")).limit(k)


def vocabulary(counts: DataFrame, n_docs: int, min_df: int = 3, max_df: float | None = None,
               max_features: int | None = None, rank_by: str = "total") -> DataFrame:
    """Pruned vocabulary ``(term, term_id, df, total, idf)``.

    Keeps ``min_df <= df <= max_df * n_docs``, then the ``max_features`` terms
    with the largest ``rank_by`` (``total`` or ``df``), ties by term. ``term_id``
    is the position in ascending term order and ``idf`` the smoothed
    ``ln((1 + N) / (1 + df)) + 1``.
    """
    stats = term_statistics(counts).where(F.col("df") >= min_df)
    if max_df is not None:
        stats = stats.where(F.col("df") <= F.lit(max_df * n_docs))
    if max_features is not None:
        # The cut reads the statistics twice; they are kept, so that the corpus is counted once.
        stats = top_terms(land(stats, "term_statistics"), rank_by, max_features)
    # The vocabulary is bounded by max_features, so one ordered pass is bounded too.
    ids = Window.orderBy("term")
    return stats.select(
        "term",
        (F.row_number().over(ids) - 1).cast("int").alias("term_id"),
        "df",
        "total",
        (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"),
    )


def tfidf(counts: DataFrame, vocab: DataFrame, id_col: str, max_terms: int | None = None,
          sublinear: bool = True) -> DataFrame:
    """L2-normalised TF-IDF ``(id, term, weight)`` over vocabulary terms.

    ``raw = (1 + ln count) * idf`` (or ``count * idf``); each document's weights
    are divided by its L2 norm over vocabulary terms. Documents without any
    vocabulary term produce no rows.
    """
    joined = join_bounded(counts, vocab.select("term", "term_id", "idf"), "term", max_rows=max_terms)
    tf = (1.0 + F.log(F.col("count"))) if sublinear else F.col("count").cast("double")
    raw = joined.select(id_col, "term", "term_id", (tf * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", "term_id", (F.col("raw") / norm).alias("weight")).where(F.col("weight") > 0)


def _in_texts(texts: DataFrame, words: str, count: Callable[[list[str]], Counter], vocab: DataFrame,
              weigh: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], packed: bool = False) -> DataFrame:
    """``(id, term, term_id, weight)`` of the vocabulary terms that ``count`` finds in the space-separated column ``words``.

    The other columns of ``texts`` are kept. With ``packed`` each text stays one row, with its entries in ``terms``.

    ``weigh`` gets the count, the idf and the text's number of every entry of some texts. Each text is finished in
    one place, so its terms are neither shuffled nor sorted. The vocabulary must be bounded, as every task holds it.
    """
    known = vocab.select("term", "term_id", "idf").toPandas()
    shared = texts.sparkSession.sparkContext.broadcast((known["term"].tolist(), known["term_id"].to_numpy(np.int32), known["idf"].to_numpy(float)))

    @F.arrow_udf(_WEIGHED)
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms, term_ids, idf = shared.value
        place, terms = dict(zip(terms, range(len(terms)))), pa.array(terms, pa.string())
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_BATCH):
                places, counts, sizes = [], [], []
                for text in batch.slice(at, TEXTS_PER_BATCH).to_pylist():
                    found = count([w for w in (text or "").split(" ") if w])
                    places.extend(map(place.get, found, repeat(-1)))
                    counts.extend(found.values())
                    sizes.append(len(found))
                places = np.array(places, np.int32)
                held = places >= 0
                row, places = np.repeat(np.arange(len(sizes)), sizes)[held], places[held]
                weight = weigh(np.array(counts, float)[held], idf[places], row)
                ends = np.cumsum([0, *np.bincount(row, minlength=len(sizes))])
                entries = [terms.take(pa.array(places)), pa.array(term_ids[places]), pa.array(weight)]
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(entries, ["term", "term_id", "weight"]))

    entries = weighed(F.col(words))
    return texts.select(*[c for c in texts.columns if c != words], entries.alias("terms") if packed else F.inline(entries))


def text_tfidf(texts: DataFrame, words: str, count: Callable[[list[str]], Counter], vocab: DataFrame, packed: bool = False) -> DataFrame:
    """The sublinear weights of :func:`tfidf`, straight from texts and a bounded vocabulary."""
    def weigh(counts: np.ndarray, idf: np.ndarray, row: np.ndarray) -> np.ndarray:
        raw = (1.0 + np.log(counts)) * idf
        return raw / np.sqrt(np.bincount(row, raw * raw))[row]

    return _in_texts(texts, words, count, vocab, weigh, packed)


def text_presence(texts: DataFrame, words: str, count: Callable[[list[str]], Counter], vocab: DataFrame) -> DataFrame:
    """The rows of :func:`presence`, straight from texts and a bounded vocabulary."""
    found = _in_texts(texts, words, count, vocab, lambda counts, idf, row: np.ones(len(row)))
    return found.drop("weight").withColumn("present", F.lit(1))


def presence(counts: DataFrame, vocab: DataFrame, id_col: str, max_terms: int | None = None) -> DataFrame:
    """``(id, term, term_id, present=1)`` for vocabulary terms present in a document."""
    joined = join_bounded(counts, vocab.select("term", "term_id"), "term", max_rows=max_terms)
    return joined.select(id_col, "term", "term_id", F.lit(1).alias("present"))


def nb_log_ratio(present: DataFrame, labels: DataFrame | None, vocab: DataFrame, id_col: str,
                 label_col: str = "sentiment", max_terms: int | None = None) -> DataFrame:
    """``(term, pos, neg, ratio)`` with ``ratio = ln((pos + 1) / (neg + 1))``.

    ``pos``/``neg`` count labelled documents containing the term; counts are
    not normalised by class size. Every vocabulary term gets a row. Without
    ``labels``, ``present`` holds the label itself, null where there is none.
    """
    # A table of one row per document is hashed, so that the terms of all documents need no sorting.
    lab = present if labels is None else present.join(labels.select(id_col, label_col).hint("shuffle_hash"), id_col)
    counts = lab.groupBy("term").agg(
        F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg")
    )
    out = join_bounded(counts, vocab.select("term", "term_id"), "term", "right", max_rows=max_terms)
    out = out.select("term", "term_id", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg"))
    return out.withColumn("ratio", F.log((F.col("pos") + 1.0) / (F.col("neg") + 1.0)))


def nb_scale(present: DataFrame, ratios: DataFrame, id_col: str, max_terms: int | None = None) -> DataFrame:
    """``(id, term, term_id, value)``: each present term weighted by its log ratio."""
    joined = join_bounded(present, ratios.select("term", "ratio"), "term", max_rows=max_terms)
    return joined.select(id_col, "term", "term_id", F.col("ratio").alias("value")).where(F.col("value") != 0)


def idf_value(n_docs: int, df: int) -> float:
    return math.log((1.0 + n_docs) / (1.0 + df)) + 1.0


def known_words(tokens: DataFrame, tokens_col: str, min_count: int = 5) -> DataFrame:
    """``(word, count)`` for words occurring at least ``min_count`` times over the corpus."""
    return (tokens.select(F.explode(tokens_col).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count))


def mean_embedding(tokens: DataFrame, vectors: DataFrame, id_col: str, tokens_col: str, dim: int,
                   max_words: int | None = None) -> DataFrame:
    """``(id, vector)``: mean of the vectors of known tokens, repeats counted; zeros if none.

    Tokens are counted per document first, so a frequent word meets the vector
    table once per document; unknown tokens stay out of the denominator. A
    vector table of at most ``max_words`` rows is broadcast if that is small
    enough. Otherwise every word is spread over ``WORD_PARTS`` keys, because the
    commonest words occur in nearly all documents.
    """
    counts = tokens.select(id_col, F.explode(tokens_col).alias("word")).groupBy(id_col, "word").agg(
        F.count(F.lit(1)).cast("double").alias("_n"))
    known = vectors.select("word", array_to_vector("vector").alias("_vector"))
    if max_words is not None and max_words * (8 * dim + 64) <= BROADCAST_LIMIT_BYTES:
        joined = counts.join(F.broadcast(known), "word")
    else:
        parts = F.explode(F.sequence(F.lit(0), F.lit(WORD_PARTS - 1)))
        spread = counts.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(WORD_PARTS)).cast("int"))
        joined = spread.join(known.withColumn("_part", parts), ["word", "_part"])
    means = joined.groupBy(id_col).agg(Summarizer.mean(F.col("_vector"), F.col("_n")).alias("_mean"))
    means = means.select(id_col, vector_to_array("_mean").alias("vector"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    return tokens.select(id_col).join(means, id_col, "left").select(id_col, F.coalesce("vector", zeros).alias("vector"))


def _sketch_lookup(sketch_bc):
    """A pandas UDF: the count-min estimate of each row's term from its per-row cell indices."""

    @F.pandas_udf("bigint")
    def lookup(cells: pd.Series) -> pd.Series:
        table = sketch_bc.value
        if cells.empty:
            return pd.Series([], dtype="int64")
        idx = np.stack(cells.to_numpy()).astype(np.int64)
        rows = np.arange(table.shape[0])[None, :]
        return pd.Series(table[rows, idx].min(axis=1).astype(np.int64))

    return lookup


def frequent_terms(doc_terms: DataFrame, terms_col: str, n_docs: int, keep_share: float = 0.00075,
                   must_share: float = 0.001, error_share: float = 0.00025, depth: int = 5,
                   seed: int = 17) -> DataFrame:
    """``(term, est_df)`` for every term in at least ``must_share * n_docs`` documents.

    A count-min sketch of document frequency (``depth`` rows of ``e / error_share``
    cells, a size fixed by the error, not by the data) is built with a map-side
    combined aggregation of per-document distinct terms. The sketch never
    underestimates, so every term it rates at least ``must_share * n_docs`` is a
    candidate and no frequent term is missed. Only candidates are shuffled and
    counted exactly, so the long tail of rare terms never crosses the network.
    ``est_df`` is the exact count of each kept candidate; candidates are kept
    from ``keep_share * n_docs`` documents up.
    """
    width = int(math.ceil(math.e / error_share))
    pairs = doc_terms.select(F.explode(F.array_distinct(F.col(terms_col))).alias("term"))
    cells = F.array(*[F.pmod(F.xxhash64(F.lit(seed + j), F.col("term")), F.lit(width)).cast("int")
                      for j in range(depth)])
    with_cells = pairs.select("term", cells.alias("cells"))
    counts = (with_cells.select(F.posexplode("cells").alias("row", "cell"))
              .groupBy("row", "cell").agg(F.count(F.lit(1)).alias("n")).toPandas())
    table = np.zeros((depth, width), dtype=np.int64)
    table[counts["row"].to_numpy(), counts["cell"].to_numpy()] = counts["n"].to_numpy()
    spark = doc_terms.sparkSession
    sketch = spark.sparkContext.broadcast(table)
    estimate = _sketch_lookup(sketch)
    candidates = with_cells.where(estimate(F.col("cells")) >= F.lit(must_share * n_docs)).select("term")
    exact = candidates.groupBy("term").agg(F.count(F.lit(1)).alias("est_df"))
    return exact.where(F.col("est_df") >= F.lit(keep_share * n_docs))
