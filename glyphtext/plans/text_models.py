"""Table-level text model jobs: single models, holdout validation, out-of-fold scoring and blends.

Feature families follow the feature jobs: word TF-IDF and character TF-IDF with a
vocabulary fitted on all current reviews, and NB-scaled binary word n-grams whose
log ratios are refitted on whatever rows a model trains on. Jobs that write
(feature tables, fold scores, metrics, submissions) take ``work_dir``; without one
they use a fresh folder under the shared ``spark.checkpoint.dir``. Passing the
``work_dir`` of a stopped run resumes it: finished feature tables and finished
(model, fold) score tables are read back instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.operators import ensemble as EN
from glyphtext.operators import features as FE
from glyphtext.operators import metrics as ME
from glyphtext.operators import splits as SP
from glyphtext.operators import text_models as TM
from glyphtext.operators.ranking import scaled_ranks
from glyphtext.operators.weight_search import blend_search
from glyphtext.plans.review_text import (BASELINE_WORDS, BINARY_WORDS, CHAR_TFIDF, CHAR_TFIDF_220K, WORD_TFIDF,
                                         WORD_TFIDF_180K, VocabPreset, load_current, presence_long, tfidf_long, tfidf_rows)
from glyphtext.session import land, path_exists, run_dir
from glyphtext.sources.reviews import labelled_set, test_set
from glyphtext.sources.sinks import write_single_csv

# Regularisation of the four text models.
WORD_LR_C = 4.0
CHAR_LR_C = 3.0
WORD_SVM_C = 0.5
NBSVM_C = 4.0
HUBER_ALPHA = 1e-5
OOF_MODELS = ["word_lr", "char_lr", "word_svm", "nbsvm"]
MULTISEED_MODELS = ["char_lr", "word_svm", "nbsvm"]
MULTISEED_SEEDS = [13, 42, 2024]
# Fixed blend weights of the three-model holdout job and of the per-fold blend check.
FIXED_BLEND = {"word_lr": 0.45, "char_lr": 0.35, "huber": 0.20}
FOLD_CHECK_BLEND = {"char_lr": 0.2, "word_svm": 0.4, "nbsvm": 0.4}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else None


def _landed(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once under ``path`` and read it back; an existing table is reused."""
    found = _read_or_none(spark, path)
    if found is not None:
        return found
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _labelled_rows(docs: DataFrame) -> DataFrame:
    return labelled_set(docs).select("review_id", F.col("sentiment").cast("int").alias("label"))


def _test_ids(docs: DataFrame) -> DataFrame:
    return test_set(docs).select("review_id")


# ---- fitting one model on one family ------------------------------------------------------

def _fit(kind: str, rows: DataFrame, size: int, c: float) -> TM.LinearModel:
    if kind == "logistic":
        return TM.fit_logistic(rows, size, c)
    return TM.fit_margin_loss(rows, size, kind, c)


def _fit_and_score(spark: SparkSession, kind: str, long_features: DataFrame, size: int, train: DataFrame,
                   score_ids: DataFrame, c: float, value_col: str = "weight") -> tuple[DataFrame, TM.LinearModel]:
    rows = TM.sparse_rows(train, long_features, value_col=value_col)
    model = _fit(kind, rows, size, c)
    return model.score(spark, score_ids, long_features, value_col=value_col), model


def _nb_long(present: DataFrame, vocab: DataFrame, train: DataFrame) -> DataFrame:
    """NB-scaled presence with log ratios counted on ``train`` (``review_id``, ``label``) only."""
    ratios = FE.nb_log_ratio(present, train.withColumnRenamed("label", "sentiment"), vocab, "review_id",
                             max_terms=BINARY_WORDS.max_features)
    return FE.nb_scale(present, ratios, "review_id", BINARY_WORDS.max_features)


def _training_rows(spark: SparkSession, root: str, preset: VocabPreset) -> tuple[DataFrame, DataFrame, int]:
    """Labelled rows, test rows and the vocabulary's size; each review's weights are found once and landed."""
    label = F.when((F.col("role") == "labeled") & F.col("sentiment").isin(0, 1), F.col("sentiment")).cast("int").alias("label")
    rows, size = tfidf_rows(load_current(spark, root).select("review_id", "review", "role", label), preset, "role", "label")
    rows = land(rows.where(F.col("label").isNotNull() | (F.col("role") == "test")), "training_rows")
    return rows.where(F.col("label").isNotNull()), rows.where(F.col("role") == "test"), size


def _scored(model: TM.LinearModel, test: DataFrame) -> DataFrame:
    return TM.score_members({0: model}, test.withColumn("member", _ids([0])), ["review_id"])


def _single_model(spark: SparkSession, root: str, preset: VocabPreset, kind: str, c: float) -> DataFrame:
    train, test, size = _training_rows(spark, root, preset)
    return _scored(_fit(kind, train, size, c), test)


def logistic_table(spark: SparkSession, root: str, char: bool = False) -> DataFrame:
    """P(positive) of every current test review from L2 logistic regression on TF-IDF.

    Word features use C 4, character features (``char=True``) C 3.
    """
    preset, c = (CHAR_TFIDF, CHAR_LR_C) if char else (WORD_TFIDF, WORD_LR_C)
    return _single_model(spark, root, preset, "logistic", c).select("review_id", "score")


def linear_svm_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw margins of test reviews from a squared-hinge linear classifier (C 0.5) on word TF-IDF."""
    scored = _single_model(spark, root, WORD_TFIDF, "squared_hinge", WORD_SVM_C)
    return scored.select("review_id", F.col("score").alias("margin"))


def modified_huber_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Raw margins from the modified-Huber linear model (mean loss + alpha/2 |w|^2, alpha 1e-5).

    The rounds used and the final objective (in the mean-loss form) are written
    to ``<work_dir>/fit_report``.
    """
    train, test, size = _training_rows(spark, root, WORD_TFIDF)
    model = _fit("modified_huber", train, size, 1.0 / (HUBER_ALPHA * train.count()))
    work_dir = work_dir or run_dir(spark, "modified_huber")
    spark.createDataFrame([(model.rounds, model.objective * HUBER_ALPHA)], "rounds int, objective double") \
        .write.mode("overwrite").parquet(f"{work_dir}/fit_report")
    return _scored(model, test).select("review_id", F.col("score").alias("margin"))


def nbsvm_table(spark: SparkSession, root: str) -> DataFrame:
    """P(positive) of test reviews from logistic regression (C 4) on NB-scaled binary word n-grams."""
    docs = load_current(spark, root)
    present, vocab = presence_long(docs)
    present = present.persist()
    train = _labelled_rows(docs)
    nb = _nb_long(present, vocab, train).persist()
    scored, _ = _fit_and_score(spark, "logistic", nb, vocab.count(), train, _test_ids(docs), NBSVM_C, "value")
    return scored.select("review_id", "score")


# ---- holdout validation and refit ---------------------------------------------------------

def _holdout_then_refit(spark: SparkSession, docs: DataFrame, preset: VocabPreset, kind: str, c: float,
                        per_row_c: bool = False, holdout_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Fit on 80% (vocabulary from that part), measure exact AUC on the 20% holdout, refit on all labelled rows.

    ``per_row_c`` turns ``c`` into a mean-loss weight: the fit uses ``C = 1 / (c n)``.
    Returns the test scores and ``{holdout_auc, n_train, n_valid}``; the holdout's own scores are kept in ``holdout_dir`` if given.
    """
    lab_docs = labelled_set(docs)
    split = SP.stratified_holdout(lab_docs.select("review_id", "sentiment"), "sentiment", "review_id", 0.2, 42)
    split = split.select("review_id", F.col("sentiment").cast("int").alias("label"), "split").persist()
    train = split.where(F.col("split") == "train").select("review_id", "label")
    valid = split.where(F.col("split") == "valid").select("review_id", "label")
    n_train, n_valid = train.count(), valid.count()

    fit_docs = lab_docs.join(train.select("review_id"), "review_id", "left_semi")
    w_h, v_h = tfidf_long(lab_docs, preset, fit_docs=fit_docs)
    w_h = w_h.persist()
    c_h = 1.0 / (c * n_train) if per_row_c else c
    scored, _ = _fit_and_score(spark, kind, w_h, v_h.count(), train, valid, c_h)
    if holdout_dir:
        scored = _landed(spark, scored.select("review_id", "label", "score"), holdout_dir)
    auc = ME.roc_auc(scored.withColumn("_all", F.lit(0)), ["_all"], "score", "label").collect()[0]["auc"]
    w_h.unpersist()

    scoring_docs = docs.where(F.col("role").isin("labeled", "test"))
    w_all, v_all = tfidf_long(scoring_docs, preset, fit_docs=lab_docs)
    w_all = w_all.persist()
    all_rows = split.select("review_id", "label")
    c_all = 1.0 / (c * (n_train + n_valid)) if per_row_c else c
    test_scores, _ = _fit_and_score(spark, kind, w_all, v_all.count(), all_rows, _test_ids(docs), c_all)
    return test_scores.select("review_id", "score"), {"holdout_auc": auc, "n_train": n_train, "n_valid": n_valid}


def validate_refit_table(spark: SparkSession, root: str) -> DataFrame:
    """Test scores of the refitted word logistic model, with its holdout AUC and split sizes on every row."""
    scores, m = _holdout_then_refit(spark, load_current(spark, root), WORD_TFIDF, "logistic", WORD_LR_C)
    return scores.select("review_id", "score", F.lit(m["holdout_auc"]).cast("double").alias("holdout_auc"),
                         F.lit(m["n_train"]).cast("bigint").alias("n_train"),
                         F.lit(m["n_valid"]).cast("bigint").alias("n_valid"))


def _write_metrics(spark: SparkSession, rows: list[tuple[str, float]], path: str) -> None:
    spark.createDataFrame([(k, float(v) if v is not None else None) for k, v in rows], "metric string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def tfidf_baseline_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Letters-only word TF-IDF (120,000 terms) with logistic regression C 4: holdout AUC, refit, submission.

    Writes ``<work_dir>/run_metrics`` (holdout AUC and split sizes) and
    ``<work_dir>/submission`` (CSV with a byte order mark, columns id, sentiment).
    """
    work_dir = work_dir or run_dir(spark, "tfidf_baseline")
    scores, m = _holdout_then_refit(spark, load_current(spark, root), BASELINE_WORDS, "logistic", WORD_LR_C)
    out = scores.select(F.col("review_id").alias("id"), F.col("score").alias("sentiment"))
    out = _landed(spark, out, f"{work_dir}/scores")
    _write_metrics(spark, sorted(m.items()), f"{work_dir}/run_metrics")
    write_single_csv(out, f"{work_dir}/submission", ["id"], bom=True)
    return out


def fixed_weight_text_blend_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Word LR, char LR and modified-Huber models, each validated on a holdout and refitted, blended by rank.

    ``sentiment = 0.45 word LR + 0.35 char LR + 0.20 Huber`` over test-set scaled
    ranks. Per-model holdout AUCs and the holdout AUC of the same blend go to
    ``<work_dir>/run_metrics``; the submission CSV to ``<work_dir>/submission``.
    """
    work_dir = work_dir or run_dir(spark, "fixed_weight_text_blend")
    docs = load_current(spark, root).persist()
    specs = {"word_lr": (WORD_TFIDF_180K, "logistic", WORD_LR_C, False),
             "char_lr": (CHAR_TFIDF_220K, "logistic", CHAR_LR_C, False),
             "huber": (WORD_TFIDF_180K, "modified_huber", HUBER_ALPHA, True)}
    metrics, parts, held = [], [], []
    for name, (preset, kind, c, per_row) in specs.items():
        holdout_dir = f"{work_dir}/holdout_scores/{name}"
        scores, m = _holdout_then_refit(spark, docs, preset, kind, c, per_row, holdout_dir)
        held.append(spark.read.parquet(holdout_dir).withColumn("model", F.lit(name)))
        parts.append(_landed(spark, scores.withColumn("model", F.lit(name)), f"{work_dir}/test_scores/{name}"))
        metrics.append((f"holdout_auc_{name}", m["holdout_auc"]))
    weights = EN.weight_table(spark, FIXED_BLEND)
    held_ranks = scaled_ranks(held[0].unionByName(held[1]).unionByName(held[2]), ["model"], "review_id")
    held_blend = EN.rank_blend(held_ranks, weights, "review_id").join(held[0].select("review_id", "label"), "review_id")
    blend_auc = ME.roc_auc(held_blend.withColumn("_all", F.lit(0)), ["_all"], "blend", "label").collect()[0]["auc"]
    metrics.append(("holdout_auc_blend", blend_auc))
    test_scores = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ranks = scaled_ranks(test_scores, ["model"], "review_id")
    blend = EN.rank_blend(ranks, weights, "review_id")
    out = blend.select(F.col("review_id").alias("id"), F.col("blend").alias("sentiment"))
    out = _landed(spark, out, f"{work_dir}/blend")
    _write_metrics(spark, metrics, f"{work_dir}/run_metrics")
    write_single_csv(out, f"{work_dir}/submission", ["id"], bom=True)
    return out


# ---- out-of-fold scoring -----------------------------------------------------------------

def _document_rows(spark: SparkSession, docs: DataFrame, uses: DataFrame, work_dir: str, families: list[str]) -> dict:
    """Per feature family, its vocabulary size and ``uses`` with each document's terms, landed once under ``work_dir``.

    ``uses`` has one row per labelled or test review: ``review_id``, ``role``,
    ``label``, and the member models that train on it (``fits``) and score it
    (``asks``). Every model and fold reads the same stored document.
    """
    out = {}
    for fam in families:
        if fam == "presence":
            entries, vocab = presence_long(docs)
        else:
            entries, vocab = tfidf_long(docs, WORD_TFIDF if fam == "word" else CHAR_TFIDF)
        value = "present" if fam == "presence" else "weight"
        entries = entries.join(uses.select("review_id"), "review_id", "left_semi")
        rows = _landed(spark, TM.sparse_rows(uses, entries, value_col=value), f"{work_dir}/features/{fam}_rows")
        size = _landed(spark, vocab.agg(F.count(F.lit(1)).cast("int").alias("size")), f"{work_dir}/features/{fam}_size")
        out[fam] = (rows, size.collect()[0]["size"])
    return out


_MODEL_FAMILY = {"word_lr": "word", "char_lr": "char", "word_svm": "word", "nbsvm": "presence"}
_MODEL_FIT = {"word_lr": ("logistic", WORD_LR_C), "char_lr": ("logistic", CHAR_LR_C),
              "word_svm": ("squared_hinge", WORD_SVM_C), "nbsvm": ("logistic", NBSVM_C)}


def _fit_fold_members(model: str, feats: dict, members: list[int]) -> DataFrame:
    """Fit the ``members`` of one ``model`` together on their training rows; score the rows that ask for them.

    The NB model's log ratios are counted per member on its training rows only.
    """
    kind, c = _MODEL_FIT[model]
    rows, size = feats[_MODEL_FAMILY[model]]
    train = rows.where(F.size("fits") > 0)
    scales = TM.member_log_ratios(train, size, members, member_col="fits") if model == "nbsvm" else None
    fitted = TM.fit_members(train, size, kind, {m: c for m in members}, member_col="fits", scales=scales)
    return TM.score_members(fitted, rows, ["review_id", "role"], "asks")


def _ids(members: list[int]) -> F.Column:
    return F.lit(members).cast("array<int>") if members else F.array().cast("array<int>")


def out_of_fold(spark: SparkSession, docs: DataFrame, work_dir: str, models: list[str], seeds: list[int] = (42,),
                k: int = 5) -> DataFrame:
    """``(seed, model, fold, review_id, role, score)``, resumable per (seed, model, fold).

    All fold models of one model type (over every seed) are fitted together:
    each optimisation round is one pass over the data for all of them.
    """
    lab = _labelled_rows(docs)
    fold_parts = [SP.stratified_kfold(lab, "label", "review_id", k, seed).select(
        F.lit(seed).cast("int").alias("seed"), "review_id", "label", F.col("fold").cast("int").alias("fold"))
        for seed in seeds]
    folds = fold_parts[0]
    for part in fold_parts[1:]:
        folds = folds.unionByName(part)
    folds = _landed(spark, folds, f"{work_dir}/folds")
    # Member i * k + j is the model of the i-th seed that does not see fold j.
    every = _ids(list(range(len(seeds) * k)))
    member = (F.array_position(_ids(list(seeds)), F.col("seed")) - 1) * k + F.col("fold")
    labelled = folds.groupBy("review_id").agg(F.first("label").alias("label"), F.collect_set(member.cast("int")).alias("asks"))
    uses = labelled.select("review_id", F.lit("labeled").alias("role"), "label", F.array_except(every, "asks").alias("fits"), "asks").unionByName(
        _test_ids(docs).select("review_id", F.lit("test").alias("role"), F.lit(None).cast("int").alias("label"),
                               _ids([]).alias("fits"), every.alias("asks")))
    feats = _document_rows(spark, docs, uses, work_dir, sorted({_MODEL_FAMILY[m] for m in models}))
    for model in models:
        todo = [(i * k + fold, seed, fold) for i, seed in enumerate(seeds) for fold in range(k)
                if _read_or_none(spark, f"{work_dir}/scores/seed={seed}/model={model}/fold={fold}") is None]
        if not todo:
            continue
        scored = _fit_fold_members(model, feats, [m for m, _, _ in todo]).persist()
        for member, seed, fold in todo:
            (scored.where(F.col("member") == member).select("review_id", "role", "score")
             .write.mode("overwrite").parquet(f"{work_dir}/scores/seed={seed}/model={model}/fold={fold}"))
        scored.unpersist()
    scores = spark.read.parquet(f"{work_dir}/scores").where(F.col("model").isin(list(models)))
    return scores.select(F.col("seed").cast("int").alias("seed"), "model", F.col("fold").cast("int").alias("fold"),
                         "review_id", "role", "score")


def oof_predict_table(spark: SparkSession, root: str, work_dir: str | None = None, k: int = 5,
                      seed: int = 42) -> DataFrame:
    """Each labelled review scored by the fold model that did not see it; each test review by every fold model.

    Models: word LR, char LR, word squared-hinge SVM and NB-SVM, NB ratios refitted per fold.
    """
    work_dir = work_dir or run_dir(spark, "oof_predict")
    return out_of_fold(spark, load_current(spark, root), work_dir, OOF_MODELS, [seed], k).drop("seed")


def multiseed_oof_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Out-of-fold scoring of char LR, word SVM and NB-SVM for fold seeds 13, 42 and 2024 over shared features."""
    work_dir = work_dir or run_dir(spark, "multiseed_oof")
    return out_of_fold(spark, load_current(spark, root), work_dir, MULTISEED_MODELS, MULTISEED_SEEDS, 5)


def oof_text_blend_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The main text job: out-of-fold scores, searched rank-blend weights, fold-averaged test scores, submission.

    Writes ``<work_dir>/run_metrics`` with each model's OOF AUC, the searched
    blend's (in-sample) OOF AUC and its weights, and the per-fold blend AUC at
    0.2 char LR / 0.4 word SVM / 0.4 NB-SVM; and ``<work_dir>/submission``.
    """
    work_dir = work_dir or run_dir(spark, "oof_text_blend")
    docs = load_current(spark, root)
    scores = out_of_fold(spark, docs, work_dir, OOF_MODELS).drop("seed").persist()
    labels = _labelled_rows(docs)
    oof = scores.where(F.col("role") == "labeled").join(labels, "review_id")
    best = blend_search(oof.select("model", "review_id", "score", "label"), OOF_MODELS, "review_id").collect()[0]
    weights = {m: best[f"w_{m}"] for m in OOF_MODELS}
    per_model = ME.roc_auc(oof, ["model"], "score", "label").collect()
    fold_check = EN.fold_blend_auc(oof.select("model", "fold", "review_id", "score", "label"), FOLD_CHECK_BLEND,
                                   "review_id").where(F.col("fold") == -1).collect()[0]["auc"]
    metrics = [(f"oof_auc_{r['model']}", r["auc"]) for r in sorted(per_model, key=lambda r: r["model"])]
    metrics += [("oof_auc_blend", best["auc"]), ("fold_blend_auc_mean", fold_check)]
    metrics += [(f"weight_{m}", w) for m, w in weights.items()]
    _write_metrics(spark, metrics, f"{work_dir}/run_metrics")

    test_avg = EN.fold_average(scores.where(F.col("role") == "test"), "review_id")
    ranks = scaled_ranks(test_avg, ["model"], "review_id")
    blend = EN.rank_blend(ranks, EN.weight_table(spark, weights), "review_id")
    out = _landed(spark, blend.select(F.col("review_id").alias("id"), F.col("blend").alias("sentiment")),
                  f"{work_dir}/blend")
    write_single_csv(out, f"{work_dir}/submission", ["id"], bom=True)
    return out


# ---- searched blends on a holdout and over seeds -------------------------------------------

HOLDOUT_MODELS = ["word_lr", "char_lr", "word_svm", "nbsvm"]


def holdout_searched_text_blend_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Four text models validated on a stratified 20% holdout, blend weights searched there, refitted, blended.

    Vocabularies are fitted on all current reviews. Each model type fits two
    members in one batched pass: one on the 80% part (scoring the holdout) and
    one on every labelled review (scoring the test set). The weights with the
    highest holdout AUC of the rank blend (steps of 0.05, ties to the smallest
    weight vector) blend the refitted models' test ranks. Writes
    ``<work_dir>/run_metrics`` (per-model holdout AUC, the weights and the
    in-sample blend AUC) and ``<work_dir>/submission``.
    """
    work_dir = work_dir or run_dir(spark, "holdout_searched_text_blend")
    docs = load_current(spark, root)
    lab = _labelled_rows(docs)
    split = _landed(spark, SP.stratified_holdout(lab, "label", "review_id", 0.2, 42)
                    .select("review_id", "label", "split"), f"{work_dir}/split")
    # Member 0 trains without the holdout and scores it; member 1 trains on all labelled reviews and scores the test set.
    held = F.col("split") == "valid"
    uses = split.select("review_id", F.lit("labeled").alias("role"), "label", F.when(held, _ids([1])).otherwise(_ids([0, 1])).alias("fits"),
                        F.when(held, _ids([0])).otherwise(_ids([])).alias("asks")).unionByName(
        _test_ids(docs).select("review_id", F.lit("test").alias("role"), F.lit(None).cast("int").alias("label"),
                               _ids([]).alias("fits"), _ids([1]).alias("asks")))
    feats = _document_rows(spark, docs, uses, work_dir, sorted({_MODEL_FAMILY[m] for m in HOLDOUT_MODELS}))
    for model in HOLDOUT_MODELS:
        path = f"{work_dir}/scores/model={model}"
        if _read_or_none(spark, path) is None:
            scored = _fit_fold_members(model, feats, [0, 1])
            scored.select("review_id", "role", "score").write.mode("overwrite").parquet(path)
    scores = spark.read.parquet(f"{work_dir}/scores").where(F.col("model").isin(HOLDOUT_MODELS)).persist()

    held = scores.where(F.col("role") == "labeled").join(split.select("review_id", "label"), "review_id")
    best = blend_search(held.select("model", "review_id", "score", "label"), HOLDOUT_MODELS, "review_id").collect()[0]
    weights = {m: best[f"w_{m}"] for m in HOLDOUT_MODELS}
    per_model = ME.roc_auc(held, ["model"], "score", "label").collect()
    metrics = [(f"holdout_auc_{r['model']}", r["auc"]) for r in sorted(per_model, key=lambda r: r["model"])]
    metrics += [("holdout_auc_blend", best["auc"])] + [(f"weight_{m}", w) for m, w in weights.items()]
    _write_metrics(spark, metrics, f"{work_dir}/run_metrics")

    ranks = scaled_ranks(scores.where(F.col("role") == "test").select("model", "review_id", "score"), ["model"],
                         "review_id")
    blend = EN.rank_blend(ranks, EN.weight_table(spark, weights), "review_id")
    out = _landed(spark, blend.select(F.col("review_id").alias("id"), F.col("blend").alias("sentiment")),
                  f"{work_dir}/blend")
    write_single_csv(out, f"{work_dir}/submission", ["id"], bom=True)
    scores.unpersist()
    return out


def multiseed_oof_text_blend_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Nine-member rank blend of char LR, word SVM and NB-SVM out-of-fold scores over fold seeds 13, 42, 2024.

    The weight search is staged: per seed a search over its three members'
    out-of-fold ranks, then a search over the three seed blends (both in steps
    of 0.05). Staging keeps the search at ``3 * 231 + 231`` candidates instead
    of the ``C(28, 8)`` of one search over nine members. Each member's final
    weight is its seed's weight times its own weight within the seed; the
    blend sums those weights times the members' test ranks of fold-averaged
    scores. Writes ``<work_dir>/run_metrics`` and ``<work_dir>/submission``.
    """
    work_dir = work_dir or run_dir(spark, "multiseed_oof_text_blend")
    docs = load_current(spark, root)
    scores = out_of_fold(spark, docs, work_dir, MULTISEED_MODELS, MULTISEED_SEEDS, 5).persist()
    labels = _labelled_rows(docs)
    oof = scores.where(F.col("role") == "labeled").join(labels, "review_id")
    per_seed = blend_search(oof.select("seed", "model", "review_id", "score", "label"), MULTISEED_MODELS,
                            "review_id", group_cols=["seed"]).collect()
    seed_w = {r["seed"]: {m: r[f"w_{m}"] for m in MULTISEED_MODELS} for r in per_seed}
    inner = spark.createDataFrame([(s, m, float(w)) for s, ws in seed_w.items() for m, w in ws.items()],
                                  "seed int, model string, weight double")
    oof_ranks = scaled_ranks(oof.select("seed", "model", "review_id", "score"), ["seed", "model"], "review_id")
    seed_blends = (oof_ranks.join(F.broadcast(inner), ["seed", "model"])
                   .groupBy("seed", "review_id").agg(F.sum(F.col("weight") * F.col("rank")).alias("score"))
                   .select(F.col("seed").cast("string").alias("model"), "review_id", "score")
                   .join(labels, "review_id"))
    seed_names = [str(s) for s in MULTISEED_SEEDS]
    outer = blend_search(seed_blends, seed_names, "review_id").collect()[0]
    outer_w = {int(s): outer[f"w_{s}"] for s in seed_names}

    metrics = [("search_method_staged", 1.0), ("oof_auc_blend", outer["auc"])]
    metrics += [(f"seed_auc_{r['seed']}", r["auc"]) for r in per_seed]
    metrics += [(f"weight_seed_{s}", w) for s, w in outer_w.items()]
    metrics += [(f"weight_{m}_{s}", w) for s, ws in seed_w.items() for m, w in ws.items()]
    _write_metrics(spark, metrics, f"{work_dir}/run_metrics")

    member = F.concat_ws("@", "model", F.col("seed").cast("string"))
    test = scores.where(F.col("role") == "test").select(member.alias("model"), "fold", "review_id", "score")
    ranks = scaled_ranks(EN.fold_average(test, "review_id"), ["model"], "review_id")
    final = {f"{m}@{s}": outer_w[s] * w for s, ws in seed_w.items() for m, w in ws.items()}
    blend = EN.rank_blend(ranks, EN.weight_table(spark, final), "review_id")
    out = _landed(spark, blend.select(F.col("review_id").alias("id"), F.col("blend").alias("sentiment")),
                  f"{work_dir}/blend")
    write_single_csv(out, f"{work_dir}/submission", ["id"], bom=True)
    scores.unpersist()
    return out
