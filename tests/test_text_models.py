"""Linear text models: optima against a brute-force solver, batching, partitioning and fold laws."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glyphtext.operators import metrics as ME
from glyphtext.operators import text_models as TM
from glyphtext.plans import text_models as TMP

# A small sparse problem made up for the test: 60 documents over 12 term ids, one
# document without any term, labels that a linear rule separates only partly.
RNG = np.random.default_rng(7)
N_DOCS, SIZE = 60, 12
TRUE_W = RNG.normal(size=SIZE)


def _problem():
    docs = []
    for d in range(N_DOCS):
        if d == 0:
            docs.append((f"d{d}", [], [], 1))
            continue
        idx = sorted(RNG.choice(SIZE, size=RNG.integers(1, 6), replace=False).tolist())
        val = RNG.uniform(0.1, 1.0, size=len(idx)).round(3).tolist()
        score = sum(TRUE_W[i] * v for i, v in zip(idx, val)) + RNG.normal(scale=0.8)
        docs.append((f"d{d}", idx, val, int(score > 0)))
    return docs


DOCS = _problem()


def _dense():
    x = np.zeros((N_DOCS, SIZE))
    y = np.zeros(N_DOCS)
    for r, (_, idx, val, label) in enumerate(DOCS):
        x[r, idx] = val
        y[r] = 1.0 if label == 1 else -1.0
    return x, y


def _brute_force(kind, c, iters=20000):
    """The exact optimum of ``0.5 |w|^2 + C sum loss`` by plain gradient descent with a small fixed step."""
    x, y = _dense()
    w = np.zeros(SIZE + 1)
    xb = np.hstack([x, np.ones((N_DOCS, 1))])
    pen = np.ones(SIZE + 1)
    pen[SIZE] = 0.0
    lr = 1.0 / (1.0 + c * 2.0 * np.linalg.norm(xb, 2) ** 2)
    for _ in range(iters):
        z = y * (xb @ w)
        _, slope = TM._loss_and_slope(kind, z)
        w -= lr * (pen * w + c * xb.T @ (slope * y))
    z = y * (xb @ w)
    loss, _ = TM._loss_and_slope(kind, z)
    return w, 0.5 * float(np.dot(pen * w, w)) + c * float(loss.sum())


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(DOCS, "review_id string, idx array<int>, val array<double>, label int")


@pytest.fixture(scope="module")
def long_features(spark):
    flat = [(d, i, v) for d, idx, val, _ in DOCS for i, v in zip(idx, val)]
    return spark.createDataFrame(flat, "review_id string, term_id int, weight double")


@pytest.mark.parametrize("kind,c", [("squared_hinge", 0.5), ("modified_huber", 2.0), ("logistic", 4.0)])
def test_lbfgs_reaches_the_optimum(rows, kind, c):
    model = TM.fit_margin_loss(rows, SIZE, kind, c, rel_tol=1e-12, max_rounds=300)
    w, best = _brute_force(kind, c)
    assert model.objective == pytest.approx(best, rel=1e-6)
    assert np.allclose(model.weights, w[:SIZE], atol=1e-3)
    assert model.intercept == pytest.approx(w[SIZE], abs=1e-3)


def test_mllib_logistic_uses_the_c_form(rows):
    model = TM.fit_logistic(rows, SIZE, 4.0, tol=1e-10, max_iter=500)
    w, _ = _brute_force("logistic", 4.0)
    assert np.allclose(model.weights, w[:SIZE], atol=1e-3)
    assert model.intercept == pytest.approx(w[SIZE], abs=1e-3)


def test_batched_members_match_separate_fits(rows):
    # Member 0 trains on every row, member 1 on the first 40 documents only.
    both = rows.withColumn("member", F.lit(0)).unionByName(
        rows.where(F.col("review_id").isin([d[0] for d in DOCS[:40]])).withColumn("member", F.lit(1)))
    batched = TM.fit_members(both, SIZE, "squared_hinge", {0: 0.5, 1: 0.5}, rel_tol=1e-12, max_rounds=300)
    alone = TM.fit_margin_loss(rows.where(F.col("review_id").isin([d[0] for d in DOCS[:40]])), SIZE,
                               "squared_hinge", 0.5, rel_tol=1e-12, max_rounds=300)
    assert np.allclose(batched[1].weights, alone.weights, atol=1e-5)
    assert not np.allclose(batched[0].weights, batched[1].weights, atol=1e-3)


def test_a_row_stored_once_serves_all_members_with_their_own_term_factors(spark, rows):
    # Member 0 trains on every row, member 1 on the first 40 documents; no row is repeated.
    early = F.col("review_id").isin([d[0] for d in DOCS[:40]])
    once = rows.withColumn("member", F.when(early, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    ratios = TM.member_log_ratios(once, SIZE, [0, 1])
    for m, docs in {0: DOCS, 1: DOCS[:40]}.items():
        seen = np.zeros((2, SIZE))
        for _, idx, _, label in docs:
            seen[label, idx] += 1
        assert np.allclose(ratios[m], np.log((seen[1] + 1) / (seen[0] + 1)))
    fitted = TM.fit_members(once, SIZE, "logistic", {0: 4.0, 1: 4.0}, rel_tol=1e-12, max_rounds=300, scales=ratios)
    for m, part in {0: rows, 1: rows.where(early)}.items():
        factors = F.lit(ratios[m].tolist())
        scaled = part.withColumn("val", F.zip_with("idx", "val", lambda i, v: v * F.get(factors, i)))
        alone = TM.fit_margin_loss(scaled, SIZE, "logistic", 4.0, rel_tol=1e-12, max_rounds=300)
        assert np.allclose(fitted[m].weights, alone.weights * ratios[m], atol=1e-5)
        assert fitted[m].objective == pytest.approx(alone.objective, rel=1e-9)


def test_scores_ignore_partitioning_and_empty_documents_score_the_intercept(spark, rows, long_features):
    model = TM.fit_margin_loss(rows, SIZE, "logistic", 4.0, rel_tol=1e-12, max_rounds=300)
    ids = rows.select("review_id")
    a = {r["review_id"]: r["score"] for r in model.score(spark, ids, long_features).collect()}
    b = {r["review_id"]: r["score"] for r in model.score(spark, ids.repartition(7), long_features.repartition(5)).collect()}
    assert a.keys() == b.keys() and len(a) == N_DOCS
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)
    assert a["d0"] == pytest.approx(1.0 / (1.0 + np.exp(-model.intercept)))
    reshuffled = TM.fit_margin_loss(rows.repartition(3), SIZE, "logistic", 4.0, rel_tol=1e-12, max_rounds=300)
    assert np.allclose(model.weights, reshuffled.weights, atol=1e-6)


def test_member_scores_equal_single_model_scores(spark, rows, long_features):
    model = TM.fit_margin_loss(rows, SIZE, "squared_hinge", 0.5)
    single = {r["review_id"]: r["score"] for r in model.score(spark, rows.select("review_id"), long_features).collect()}
    targets = rows.withColumn("member", F.array(F.lit(3)))
    multi = {r["review_id"]: r["score"] for r in TM.score_members({3: model}, targets, ["review_id"]).collect()}
    assert multi.keys() == single.keys()
    assert all(multi[k] == pytest.approx(single[k], abs=1e-12) for k in single)


def test_margins_and_sums_with_empty_documents_everywhere():
    documents = [[], [(0, 2.0), (3, 1.0)], [], [], [(3, 4.0)], []]
    batch = pa.RecordBatch.from_pydict({"idx": pa.array([[t for t, _ in d] for d in documents], pa.list_(pa.int32())),
                                        "val": pa.array([[v for _, v in d] for d in documents], pa.list_(pa.float64())),
                                        "member": pa.array([[0]] * 6, pa.list_(pa.int32()))})
    rows = TM._Batch(batch, "member")
    assert rows.margins(np.array([1.0, 0.0, 0.0, 10.0, 0.5])).tolist() == [0.5, 12.5, 0.5, 0.5, 40.5, 0.5]
    assert rows.spread(np.arange(6.0), 4).tolist() == [2.0, 0.0, 0.0, 17.0]


# Reviews made up for the test: two small word pools, so every word clears the minimum document frequency.
POS = ["bright", "lovely", "superb", "charming", "moving", "great"]
NEG = ["dull", "boring", "awful", "clumsy", "flat", "weak"]


def _reviews(spark, flip_ids=frozenset()):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(50):
        label = i % 2
        pool = POS if label else NEG
        words = rng.choice(pool, size=5).tolist() + rng.choice(POS + NEG, size=2).tolist()
        rid = f"{i}_1"
        shown = 1 - label if rid in flip_ids else label
        rows.append((rid, "t", "labeled", shown, " ".join(words), None, None))
    for i in range(10):
        words = rng.choice(POS + NEG, size=7).tolist()
        rows.append((f"t{i}_1", "t", "test", None, " ".join(words), None, None))
    schema = ("review_id string, title_id string, role string, sentiment int, review string, "
              "written_at timestamp, received_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_out_of_fold_scores_do_not_see_their_own_labels(spark, tmp_path):
    docs = _reviews(spark)
    first = TMP.out_of_fold(spark, docs, str(tmp_path / "a"), ["word_lr", "nbsvm"], [42], 5)
    folds = spark.read.parquet(str(tmp_path / "a" / "folds"))
    fold0 = {r["review_id"] for r in folds.where("fold = 0").collect()}
    # Keep the fold assignment fixed: folds are stratified by label, so the flipped run reuses them.
    folds.write.parquet(str(tmp_path / "b" / "folds"))
    flipped = TMP.out_of_fold(spark, _reviews(spark, frozenset(fold0)), str(tmp_path / "b"), ["word_lr", "nbsvm"], [42], 5)

    def held(df):
        return {(r["model"], r["review_id"]): r["score"]
                for r in df.where("fold = 0 AND role = 'labeled'").collect()}

    a, b = held(first), held(flipped)
    assert a.keys() == b.keys() and len(a) == 2 * len(fold0)
    assert all(a[k] == pytest.approx(b[k], abs=1e-9) for k in a)
    counts = first.groupBy("model", "role").count().collect()
    assert {(r["model"], r["role"]): r["count"] for r in counts} == {
        ("word_lr", "labeled"): 50, ("word_lr", "test"): 50, ("nbsvm", "labeled"): 50, ("nbsvm", "test"): 50}
    oof = first.where("role = 'labeled'").join(docs.select("review_id", F.col("sentiment").alias("label")), "review_id")
    aucs = {r["model"]: r["auc"] for r in ME.roc_auc(oof, ["model"], "score", "label").collect()}
    assert min(aucs.values()) > 0.8


def test_out_of_fold_resumes_from_finished_folds(spark, tmp_path):
    docs = _reviews(spark)
    work = str(tmp_path / "run")
    first = {(r["fold"], r["review_id"], r["role"]): r["score"]
             for r in TMP.out_of_fold(spark, docs, work, ["word_svm"], [42], 5).collect()}
    again = {(r["fold"], r["review_id"], r["role"]): r["score"]
             for r in TMP.out_of_fold(spark, docs, work, ["word_svm"], [42], 5).collect()}
    assert first == again


def test_fixed_weight_blend_records_the_auc_of_its_holdout_blend(spark, data_root, tmp_path, monkeypatch):
    # Made-up holdout scores: by rank, the first model errs on one pair that the other two put right.
    held = {"word_lr": [0.1, 0.6, 0.5, 0.9], "char_lr": [0.2, 0.3, 0.8, 0.9], "huber": [-2.0, -1.0, 1.0, 2.0]}
    order = iter(held)

    def fitted(spark, docs, preset, kind, c, per_row, holdout_dir):
        rows = [(f"r{i}", int(i > 1), score) for i, score in enumerate(held[next(order)])]
        scores = spark.createDataFrame(rows, "review_id string, label int, score double")
        scores.write.parquet(holdout_dir)
        return scores.select("review_id", "score"), {"holdout_auc": 0.5}

    monkeypatch.setattr(TMP, "_holdout_then_refit", fitted)
    out = TMP.fixed_weight_text_blend_table(spark, f"{data_root}/sf0.001", str(tmp_path / "run"))
    told = {r.metric: r.value for r in spark.read.parquet(str(tmp_path / "run/run_metrics")).collect()}
    assert told["holdout_auc_blend"] == 1.0 and len(told) == 4
    assert {r.id: round(r.sentiment, 9) for r in out.collect()} == {"r0": 0.25, "r1": 0.6125, "r2": 0.6375, "r3": 1.0}
