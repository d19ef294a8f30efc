"""Table-level text jobs over the review table.

Each ``*_table(spark, root)`` reads ``reviews`` from ``root``, takes the current
version of every review and returns one derived table. The ``*_SQL`` constants
state the same results in DuckDB SQL over a ``reviews`` view; the tests compare
the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.functions import text as T
from glyphtext.operators import features as FE
from glyphtext.session import land, read_table
from glyphtext.sources.reviews import CURRENT_REVIEWS_CTE, LABELLED_SET_CTE, current_reviews


@dataclass(frozen=True)
class VocabPreset:
    """Vocabulary settings of one feature family."""

    kind: str  # "word" or "char"
    min_df: int = 3
    max_df: float | None = None
    max_features: int | None = None
    rank_by: str = "total"
    clean: str = "words"  # "words", "chars" or "letters"


# Presets of the text models: word TF-IDF, character TF-IDF and binary word presence.
WORD_TFIDF = VocabPreset("word", 3, 0.9, 220_000, "total", "words")
CHAR_TFIDF = VocabPreset("char", 3, None, 260_000, "total", "chars")
BINARY_WORDS = VocabPreset("word", 3, None, 220_000, "df", "words")
# Presets of the fixed-weight blend and of the letters-only baseline.
WORD_TFIDF_180K = VocabPreset("word", 3, 0.9, 180_000, "total", "words")
CHAR_TFIDF_220K = VocabPreset("char", 3, None, 220_000, "total", "chars")
BASELINE_WORDS = VocabPreset("word", 3, 0.9, 120_000, "total", "letters")
# Tokens of two or more word characters, used by the letters-only baseline.
BASELINE_TOKEN_RE = r"\b\w\w+\b"
_TERMS = {"word": FE.word_pairs, "char": FE.char_grams}


def load_current(spark: SparkSession, root: str) -> DataFrame:
    return current_reviews(read_table(spark, root, "reviews"))


def cleaned(docs: DataFrame, how: str) -> DataFrame:
    fn = {"words": T.normalize_words, "chars": T.normalize_chars, "letters": T.clean_letters}[how]
    return docs.withColumn("clean", fn(F.col("review")))


def preset_terms(docs: DataFrame, preset: VocabPreset, keep: list[str]) -> tuple[DataFrame, Column]:
    """``docs`` with tokens, which are materialised once per row, and the list of all the preset's terms as an expression.

    Explode that list directly: in a projection of its own it would find the tokens anew for each of them.
    """
    docs = cleaned(docs, preset.clean)
    if preset.kind == "char":
        return docs.select(*keep, "clean"), T.char_terms(F.col("clean"))
    pattern = BASELINE_TOKEN_RE if preset.clean == "letters" else T.WORD_TOKEN_RE
    return docs.select(*keep, T.word_tokens(F.col("clean"), pattern).alias("tokens")), T.with_bigrams(F.col("tokens"))


def preset_words(docs: DataFrame, preset: VocabPreset, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``words``: the words that the preset's terms are made of, separated by spaces."""
    docs = cleaned(docs, preset.clean)
    if preset.kind == "char":
        return docs.select(*keep, F.col("clean").alias("words"))
    pattern = BASELINE_TOKEN_RE if preset.clean == "letters" else T.WORD_TOKEN_RE
    return docs.select(*keep, F.array_join(T.word_tokens(F.col("clean"), pattern), " ").alias("words"))


def word_counts(words: DataFrame, preset: VocabPreset, id_col: str = "review_id") -> DataFrame:
    """``(id, term, count)`` of the preset's terms in its words; ids must differ between documents."""
    count = FE.char_gram_counts if preset.kind == "char" else FE.word_pair_counts
    return FE.counted_terms(words, id_col, count(F.col("words")))


def preset_counts(docs: DataFrame, preset: VocabPreset, id_col: str = "review_id") -> DataFrame:
    """``(id, term, count)`` of the preset's terms; ids must differ between documents."""
    return word_counts(preset_words(docs, preset, id_col), preset, id_col)


def fit_vocabulary(counts: DataFrame, n_docs: int, preset: VocabPreset) -> DataFrame:
    return FE.vocabulary(counts, n_docs, preset.min_df, preset.max_df, preset.max_features, preset.rank_by)


# ---- cleaning ---------------------------------------------------------------------------


def strip_html_table(spark: SparkSession, root: str) -> DataFrame:
    return load_current(spark, root).select("review_id", T.strip_html(F.col("review")).alias("text"))


def clean_letters_table(spark: SparkSession, root: str) -> DataFrame:
    return load_current(spark, root).select("review_id", T.clean_letters(F.col("review")).alias("clean"))


def normalize_words_table(spark: SparkSession, root: str) -> DataFrame:
    return load_current(spark, root).select("review_id", T.normalize_words(F.col("review")).alias("clean"))


def normalize_chars_table(spark: SparkSession, root: str) -> DataFrame:
    return load_current(spark, root).select("review_id", T.normalize_chars(F.col("review")).alias("clean"))


def tokenize_table(spark: SparkSession, root: str) -> DataFrame:
    return load_current(spark, root).select("review_id", T.tokenize(F.col("review")).alias("tokens"))


def text_lengths_table(spark: SparkSession, root: str) -> DataFrame:
    clean = T.clean_letters(F.col("review"))
    return load_current(spark, root).select(
        "review_id", T.word_count(clean).alias("word_count"), T.char_count(clean).alias("char_count")
    )


def corpus_union_table(spark: SparkSession, root: str) -> DataFrame:
    """Every current review of every role, the corpus that text features are fitted on."""
    cur = load_current(spark, root)
    return cur.select(
        "review_id", "role",
        F.when(F.col("role") == "labeled", F.col("sentiment")).alias("sentiment"), "review",
    )


def dataset_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Counts of current reviews by role and sentiment with subtotals and a total (a cube)."""
    cur = load_current(spark, root).select(
        "role", F.coalesce(F.col("sentiment").cast("string"), F.lit("none")).alias("sentiment")
    )
    cube = cur.cube("role", "sentiment").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping("role").alias("g_role"), F.grouping("sentiment").alias("g_sent")
    )
    return cube.select(
        F.when(F.col("g_role") == 1, F.lit("ALL")).otherwise(F.col("role")).alias("role"),
        F.when(F.col("g_sent") == 1, F.lit("ALL")).otherwise(F.col("sentiment")).alias("sentiment"),
        "rows",
    )


def input_integrity_table(spark: SparkSession, root: str) -> DataFrame:
    """Pre-training checks per role: sizes, repeats, missing values and class balance."""
    raw = read_table(spark, root, "reviews")
    blank = (F.col("review") == "") | F.col("review").rlike(f"^{T.WHITESPACE_RUN_RE}$") | (F.col("review") == "NA")
    base = raw.groupBy("role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("review_id").alias("distinct_ids"),
        F.count_if(F.col("review").isNull()).alias("null_reviews"),
        F.count_if(F.coalesce(blank, F.lit(False))).alias("blank_reviews"),
        F.count_if(F.col("sentiment").isNull()).alias("null_sentiment"),
    )
    repeated = (raw.groupBy("role", "review_id").count().where(F.col("count") > 1)
                .groupBy("role").agg(F.count(F.lit(1)).alias("repeated_ids")))
    distinct_rows = raw.distinct().groupBy("role").agg(F.count(F.lit(1)).alias("distinct_rows"))
    balance = current_reviews(raw).groupBy("role").agg(
        F.count_if(F.col("sentiment") == 1).alias("positives"), F.count_if(F.col("sentiment") == 0).alias("negatives")
    )
    out = base.join(repeated, "role", "left").join(distinct_rows, "role", "left").join(balance, "role", "left")
    return out.select(
        "role", "rows", "distinct_ids", F.coalesce("repeated_ids", F.lit(0)).alias("repeated_ids"),
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"), "null_reviews", "blank_reviews",
        "null_sentiment", F.coalesce("positives", F.lit(0)).alias("positives"),
        F.coalesce("negatives", F.lit(0)).alias("negatives"),
    )


def duplicate_text_leakage_table(spark: SparkSession, root: str) -> DataFrame:
    """Current reviews whose word-normalised text equals another review's.

    Texts are grouped by a SHA-256 digest rather than the text itself, so the
    shuffle moves 32-byte keys; group statistics are partial aggregates, and the
    members join back to them (a hot copy group is split by adaptive skew handling).
    """
    cur = load_current(spark, root).select(
        "review_id", "role", F.sha2(T.normalize_words(F.col("review")), 256).alias("text_key"),
        T.normalize_words(F.col("review")).alias("clean"),
    ).where(F.col("clean") != "").drop("clean")
    groups = cur.groupBy("text_key").agg(
        F.min("review_id").alias("group_id"), F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_set("role")).alias("roles"),
    ).where(F.col("copies") > 1)
    return cur.join(groups, "text_key").select("review_id", "role", "group_id", "copies", "roles")


# ---- n-grams and vocabularies -------------------------------------------------------------


def word_ngrams_table(spark: SparkSession, root: str) -> DataFrame:
    return preset_counts(load_current(spark, root), WORD_TFIDF)


def char_ngrams_table(spark: SparkSession, root: str) -> DataFrame:
    return preset_counts(load_current(spark, root), CHAR_TFIDF)


def vocabulary_table(spark: SparkSession, root: str, preset: VocabPreset = WORD_TFIDF) -> DataFrame:
    words = land(preset_words(load_current(spark, root), preset, "review_id"), "preset_words")
    return fit_vocabulary(word_counts(words, preset), words.count(), preset)


def approx_document_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency of the frequent word 1-2-grams of all current reviews, sketched then verified.

    Every term in at least 0.1% of the documents appears; none under 0.05% does.
    """
    docs = cleaned(load_current(spark, root), "words")
    n_docs = docs.count()
    terms = docs.select(FE.word_pair_counts(F.array_join(T.word_tokens(F.col("clean")), " "))["term"].alias("terms"))
    return FE.frequent_terms(terms, "terms", n_docs)


def _fitted(docs: DataFrame, preset: VocabPreset, fit_docs: DataFrame | None, id_col: str, *keep: str) -> tuple[DataFrame, DataFrame]:
    """The words of ``docs`` beside the columns ``keep``, found once and landed, and the vocabulary of ``fit_docs``."""
    words = land(preset_words(docs, preset, id_col, *keep), "preset_words")
    fit_words = words if fit_docs is None or fit_docs is docs else land(preset_words(fit_docs, preset, id_col), "preset_words")
    return words, fit_vocabulary(word_counts(fit_words, preset, id_col), fit_words.count(), preset).cache()


def tfidf_long(docs: DataFrame, preset: VocabPreset, fit_docs: DataFrame | None = None,
               id_col: str = "review_id") -> tuple[DataFrame, DataFrame]:
    """``(weights, vocabulary)``: TF-IDF of ``docs`` over a vocabulary fitted on ``fit_docs``."""
    words, vocab = _fitted(docs, preset, fit_docs, id_col)
    if preset.max_features is None:
        return FE.tfidf(word_counts(words, preset, id_col), vocab, id_col), vocab
    return FE.text_tfidf(words, "words", _TERMS[preset.kind], vocab), vocab


def tfidf_rows(docs: DataFrame, preset: VocabPreset, *keep: str) -> tuple[DataFrame, int]:
    """One training row per review, with ``keep``, ``idx`` (ascending term ids) and ``val``, and the vocabulary's size.

    The preset's vocabulary must be bounded. No terms are shuffled.
    """
    words, vocab = _fitted(docs, preset, None, "review_id", *keep)
    rows = FE.text_tfidf(words, "words", _TERMS[preset.kind], vocab, packed=True)
    entries = rows.select("review_id", *keep, F.array_sort(F.transform("terms", lambda e: F.struct(e["term_id"], e["weight"]))).alias("e"))
    return entries.select("review_id", *keep, F.col("e.term_id").alias("idx"), F.col("e.weight").alias("val")), vocab.count()


def word_tfidf_table(spark: SparkSession, root: str) -> DataFrame:
    weights, _ = tfidf_long(load_current(spark, root), WORD_TFIDF)
    return weights.select("review_id", "term", "weight")


def char_tfidf_table(spark: SparkSession, root: str) -> DataFrame:
    weights, _ = tfidf_long(load_current(spark, root), CHAR_TFIDF)
    return weights.select("review_id", "term", "weight")


def presence_long(docs: DataFrame, fit_docs: DataFrame | None = None, preset: VocabPreset = BINARY_WORDS,
                  id_col: str = "review_id") -> tuple[DataFrame, DataFrame]:
    """``(present terms, vocabulary)`` of ``docs`` over a vocabulary fitted on ``fit_docs``."""
    words, vocab = _fitted(docs, preset, fit_docs, id_col)
    if preset.max_features is None:
        return FE.presence(word_counts(words, preset, id_col), vocab, id_col), vocab
    return FE.text_presence(words, "words", _TERMS[preset.kind], vocab), vocab


def binary_ngrams_table(spark: SparkSession, root: str) -> DataFrame:
    present, _ = presence_long(load_current(spark, root))
    return present.select("review_id", "term", "present")


def _present_with_ratios(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The present terms of ``docs`` beside each review's role, and the log ratio of every vocabulary term.

    Roles and labels travel with the texts, so the terms of all reviews never meet another table of reviews.
    """
    label = F.when((F.col("role") == "labeled") & F.col("sentiment").isin(0, 1), F.col("sentiment")).alias("label")
    words, vocab = _fitted(docs.select("review_id", "role", label, "review"), BINARY_WORDS, None, "review_id", "role", "label")
    present = FE.text_presence(words, "words", _TERMS[BINARY_WORDS.kind], vocab)
    labelled = FE.text_presence(words.where(F.col("label").isNotNull()), "words", _TERMS[BINARY_WORDS.kind], vocab)
    return present, FE.nb_log_ratio(labelled, None, vocab, "review_id", "label", BINARY_WORDS.max_features)


def nb_log_ratio_table(spark: SparkSession, root: str) -> DataFrame:
    _, ratios = _present_with_ratios(load_current(spark, root))
    return ratios.select("term", "pos", "neg", "ratio")


def nb_features_table(spark: SparkSession, root: str) -> DataFrame:
    present, ratios = _present_with_ratios(load_current(spark, root))
    scored = present.where(F.col("role").isin("labeled", "test"))
    return FE.nb_scale(scored, ratios, "review_id", BINARY_WORDS.max_features).select("review_id", "term", "value")


# ---- reference SQL (DuckDB, over a ``reviews`` view) ----------------------------------------

_WITH = f"WITH {CURRENT_REVIEWS_CTE}"

STRIP_HTML_SQL = f"{_WITH} SELECT review_id, {T.strip_html_sql('review')} AS text FROM current_reviews"
CLEAN_LETTERS_SQL = f"{_WITH} SELECT review_id, {T.clean_letters_sql('review')} AS clean FROM current_reviews"
NORMALIZE_WORDS_SQL = f"{_WITH} SELECT review_id, {T.normalize_words_sql('review')} AS clean FROM current_reviews"
NORMALIZE_CHARS_SQL = f"{_WITH} SELECT review_id, {T.normalize_chars_sql('review')} AS clean FROM current_reviews"
TOKENIZE_SQL = (
    f"{_WITH} SELECT review_id, coalesce(list_filter(string_split({T.normalize_words_sql('review')}, ' '), "
    f"lambda w: w <> ''), []::VARCHAR[]) AS tokens FROM current_reviews"
)
TEXT_LENGTHS_SQL = (
    f"{_WITH}, c AS (SELECT review_id, {T.clean_letters_sql('review')} AS clean FROM current_reviews) "
    "SELECT review_id, coalesce(len(list_filter(string_split(clean, ' '), lambda w: w <> '')), 0)::INTEGER AS word_count, "
    "coalesce(length(clean), 0)::INTEGER AS char_count FROM c"
)
CORPUS_UNION_SQL = (
    f"{_WITH} SELECT review_id, role, CASE WHEN role = 'labeled' THEN sentiment END AS sentiment, review FROM current_reviews"
)
DATASET_SUMMARY_SQL = (
    f"{_WITH}, c AS (SELECT role, coalesce(sentiment::VARCHAR, 'none') AS sentiment FROM current_reviews) "
    "SELECT CASE WHEN grouping(role) = 1 THEN 'ALL' ELSE role END AS role, "
    "CASE WHEN grouping(sentiment) = 1 THEN 'ALL' ELSE sentiment END AS sentiment, count(*) AS rows "
    "FROM c GROUP BY CUBE (role, sentiment)"
)
INPUT_INTEGRITY_SQL = (
    f"{_WITH}, base AS (SELECT role, count(*) AS rows, count(DISTINCT review_id) AS distinct_ids, "
    "count(*) FILTER (WHERE review IS NULL) AS null_reviews, "
    f"count(*) FILTER (WHERE review = '' OR regexp_full_match(review, {T._sql_str(T.WHITESPACE_RUN_RE)}) OR review = 'NA') AS blank_reviews, "
    "count(*) FILTER (WHERE sentiment IS NULL) AS null_sentiment FROM reviews GROUP BY role), "
    "rep AS (SELECT role, count(*) AS repeated_ids FROM (SELECT role, review_id FROM reviews GROUP BY role, review_id HAVING count(*) > 1) GROUP BY role), "
    "dis AS (SELECT role, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM reviews) GROUP BY role), "
    "bal AS (SELECT role, count(*) FILTER (WHERE sentiment = 1) AS positives, count(*) FILTER (WHERE sentiment = 0) AS negatives FROM current_reviews GROUP BY role) "
    "SELECT base.role, rows, distinct_ids, coalesce(repeated_ids, 0) AS repeated_ids, rows - distinct_rows AS exact_repeats, "
    "null_reviews, blank_reviews, null_sentiment, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives "
    "FROM base LEFT JOIN rep USING (role) LEFT JOIN dis USING (role) LEFT JOIN bal USING (role)"
)
DUPLICATE_TEXT_LEAKAGE_SQL = (
    f"{_WITH}, c AS (SELECT review_id, role, {T.normalize_words_sql('review')} AS clean FROM current_reviews), "
    "g AS (SELECT clean, min(review_id) AS group_id, count(*) AS copies, list_sort(list_distinct(list(role))) AS roles "
    "FROM c WHERE clean <> '' GROUP BY clean HAVING count(*) > 1) "
    "SELECT review_id, role, group_id, copies, roles FROM c JOIN g USING (clean)"
)
_WORD_TERMS_CTE = (
    f"toks AS (SELECT review_id, regexp_extract_all({T.normalize_words_sql('review')}, {T._sql_str(T.WORD_TOKEN_RE)}) AS t FROM current_reviews), "
    "word_terms AS (SELECT review_id, unnest(t || list_filter(list_transform(t, lambda x, i: x || ' ' || t[i + 1]), lambda p: p IS NOT NULL)) AS term FROM toks), "
    "word_counts AS (SELECT review_id, term, count(*)::INTEGER AS count FROM word_terms GROUP BY review_id, term)"
)
WORD_NGRAMS_SQL = f"{_WITH}, {_WORD_TERMS_CTE} SELECT * FROM word_counts"
_CHAR_TERMS_CTE = (
    f"words AS (SELECT review_id, unnest(string_split({T.normalize_chars_sql('review')}, ' ')) AS w FROM current_reviews), "
    "padded AS (SELECT review_id, ' ' || w || ' ' AS p FROM words WHERE w <> ''), "
    "sizes AS (SELECT review_id, p, unnest(generate_series(3, least(5, length(p)))) AS n FROM padded), "
    "char_terms AS (SELECT review_id, substring(p, unnest(generate_series(1, length(p) - n + 1)), n) AS term FROM sizes), "
    "char_counts AS (SELECT review_id, term, count(*)::INTEGER AS count FROM char_terms GROUP BY review_id, term)"
)
CHAR_NGRAMS_SQL = f"{_WITH}, {_CHAR_TERMS_CTE} SELECT * FROM char_counts"


def _vocab_cte(counts: str, max_df: str, k: int, rank: str) -> str:
    return (
        "n_docs AS (SELECT count(*) AS n FROM current_reviews), "
        f"stats AS (SELECT term, count(*) AS df, sum(count)::BIGINT AS total FROM {counts} GROUP BY term), "
        f"kept AS (SELECT * FROM stats, n_docs WHERE df >= 3 AND {max_df} ORDER BY {rank} DESC, term LIMIT {k}), "
        "vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id, df, total, "
        "ln((1 + n) / (1 + df)) + 1 AS idf FROM kept)"
    )


VOCABULARY_SQL = (
    f"{_WITH}, {_WORD_TERMS_CTE}, {_vocab_cte('word_counts', 'df <= 0.9 * n', 220000, 'total')} "
    "SELECT term, term_id, df, total, idf FROM vocab"
)
_TFIDF_TAIL = (
    "raw AS (SELECT review_id, c.term, (1 + ln(count)) * idf AS raw FROM {counts} c JOIN vocab USING (term)) "
    "SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw"
)
WORD_TFIDF_SQL = (
    f"{_WITH}, {_WORD_TERMS_CTE}, {_vocab_cte('word_counts', 'df <= 0.9 * n', 220000, 'total')}, "
    + _TFIDF_TAIL.format(counts="word_counts")
)
CHAR_TFIDF_SQL = (
    f"{_WITH}, {_CHAR_TERMS_CTE}, {_vocab_cte('char_counts', 'true', 260000, 'total')}, "
    + _TFIDF_TAIL.format(counts="char_counts")
)
BINARY_NGRAMS_SQL = (
    f"{_WITH}, {_WORD_TERMS_CTE}, {_vocab_cte('word_counts', 'true', 220000, 'df')} "
    "SELECT review_id, term, 1 AS present FROM word_counts JOIN vocab USING (term)"
)
NB_LOG_RATIO_SQL = (
    f"{_WITH}, {LABELLED_SET_CTE}, {_WORD_TERMS_CTE}, {_vocab_cte('word_counts', 'true', 220000, 'df')}, "
    "lab AS (SELECT term, count(*) FILTER (WHERE sentiment = 1) AS pos, count(*) FILTER (WHERE sentiment = 0) AS neg "
    "FROM word_counts JOIN labelled_set USING (review_id) GROUP BY term) "
    "SELECT term, coalesce(pos, 0) AS pos, coalesce(neg, 0) AS neg, ln((coalesce(pos, 0) + 1) / (coalesce(neg, 0) + 1)) AS ratio "
    "FROM vocab LEFT JOIN lab USING (term)"
)
NB_FEATURES_SQL = (
    f"{_WITH}, {LABELLED_SET_CTE}, {_WORD_TERMS_CTE}, {_vocab_cte('word_counts', 'true', 220000, 'df')}, "
    "lab AS (SELECT term, count(*) FILTER (WHERE sentiment = 1) AS pos, count(*) FILTER (WHERE sentiment = 0) AS neg "
    "FROM word_counts JOIN labelled_set USING (review_id) GROUP BY term), "
    "ratio AS (SELECT term, ln((coalesce(pos, 0) + 1) / (coalesce(neg, 0) + 1)) AS ratio FROM vocab LEFT JOIN lab USING (term)) "
    "SELECT w.review_id, w.term, ratio AS value FROM word_counts w JOIN ratio USING (term) "
    "JOIN current_reviews c ON c.review_id = w.review_id WHERE c.role IN ('labeled', 'test') AND ratio <> 0"
)
