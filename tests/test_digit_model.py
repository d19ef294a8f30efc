"""Digit network: epoch history, save and reload, shifted views and canvas scoring."""

import os

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from glyphtext.functions import images as IM
from glyphtext.functions.packing import as_bytes, from_bytes
from glyphtext.operators import digit_model as DM
from glyphtext.operators.image_stats import pixel_stats
from glyphtext.operators.warp import affine_numpy, affine_warp
from glyphtext.plans import digit_models as DMP
from glyphtext.sources import digits as D

SMALL = DM.TrainConfig(hidden=(16,), epochs=2, iters_per_epoch=5, policy="base", seed=7)


@pytest.fixture(scope="module")
def fitted(spark, data_root, tmp_path_factory):
    root = os.path.join(data_root, "sf0.01")
    clean = D.load_clean_train(spark, root)
    train_part, valid_part = DMP.holdout_split(clean, 0.1, 7)
    model, history = DM.train(train_part, valid_part, SMALL, stage="small")
    path = str(tmp_path_factory.mktemp("digit_model"))
    model.save(spark, path)
    return root, model, history, path, train_part


def test_history_marks_the_earliest_best_epoch(fitted):
    _, _, history, _, _ = fitted
    assert [h["epoch"] for h in history] == [1, 2]
    best = max(h["val_acc"] for h in history)
    first = min(h["epoch"] for h in history if h["val_acc"] == best)
    assert [h["is_best"] for h in history] == [h["epoch"] == first for h in history]
    assert all(0.0 <= h["train_acc"] <= 1.0 and 0.0 <= h["val_acc"] <= 1.0 for h in history)


def test_reloaded_model_scores_like_the_original(spark, fitted):
    root, model, _, path, train_part = fitted
    again = DM.DigitModel.load(spark, path)
    stats = pixel_stats(train_part).first()
    assert again.mean == pytest.approx(stats["mean"], abs=1e-12)
    assert again.std == pytest.approx(stats["std"], abs=1e-12)
    test = D.load_scorable_test(spark, root)
    before = {r.image_id: r.probs for r in model.score(test).collect()}
    after = {r.image_id: r.probs for r in again.score(test).collect()}
    assert before.keys() == after.keys() and len(before) > 0
    for k, p in after.items():
        assert np.allclose(p, before[k], atol=1e-12)
        assert abs(sum(p) - 1.0) < 1e-9 and min(p) >= 0.0


def test_single_view_tta_equals_plain_scoring(spark, fitted):
    root, model, _, _, _ = fitted
    test = D.load_scorable_test(spark, root)
    plain = {r.image_id: r.probs for r in model.score(test).collect()}
    one = {r.image_id: r.probs for r in DM.tta_probabilities(test, model, n_views=1).collect()}
    for k, p in one.items():
        assert np.allclose(p, plain[k], atol=1e-12)


def test_nine_views_average_and_sum(spark, fitted):
    root, model, _, _, _ = fitted
    test = D.load_scorable_test(spark, root).limit(5)
    views = DM.shifted_views(test, model, DM.NINE_VIEWS, "black")
    per_view = model.score_standardised(views).select("image_id", "probs", "logits").toPandas()
    probs = {r.image_id: (r.probs, r.label) for r in DM.tta_probabilities(test, model, 9).collect()}
    logits = {r.image_id: (r.logits, r.label) for r in DM.tta_logits(test, model, 9).collect()}
    for image_id, g in per_view.groupby("image_id"):
        assert len(g) == 9
        mean_p = np.mean(np.stack(g.probs.to_list()), axis=0)
        sum_l = np.sum(np.stack(g.logits.to_list()), axis=0)
        assert np.allclose(probs[image_id][0], mean_p, atol=1e-12)
        assert probs[image_id][1] == int(np.argmax(mean_p))
        assert np.allclose(logits[image_id][0], sum_l, atol=1e-9)
        assert logits[image_id][1] == int(np.argmax(sum_l))


def test_mean_fill_pads_with_zero_after_standardising(spark, fitted):
    _, model, _, _, _ = fitted
    img = spark.createDataFrame([(1, [255] * 784)], "image_id bigint, pixels array<int>")
    row = DM.shifted_views(img, model, [(1, 0)], "mean").first()
    assert row.std_pixels[0] == pytest.approx(0.0, abs=1e-9)
    assert row.std_pixels[1] == pytest.approx((1.0 - model.mean) / model.std)


def test_canvas_scoring_statuses(spark, fitted, odd):
    from glyphtext.plans import canvas_jobs as C
    _, model, _, _, _ = fitted
    out = C.score_canvas(C._arrivals(spark, odd), model).toPandas()
    assert out.upload_id.is_unique
    assert set(out.status) <= {"empty", "unreadable", "blank", "scored"}
    scored = out[out.status == "scored"]
    assert scored.label.between(0, 9).all()
    assert all(len(t) == 3 and t[0] == lab for t, lab in zip(scored.top3, scored.label))
    assert out.loc[out.status != "scored", "label"].isna().all()
    tri = C.payload_triage_table(spark, odd).toPandas().set_index("upload_id").status
    for u, s in zip(out.upload_id, out.status):
        assert s == tri[u] or (tri[u] == "readable" and s in ("blank", "scored"))


def _write_upload_file(spark, pdf, folder, name):
    from glyphtext.streaming.canvas_scoring import UPLOAD_SCHEMA
    tmp = os.path.join(folder, f"_{name}")
    spark.createDataFrame(pdf, UPLOAD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def _upload_files(spark, odd):
    import pandas as pd
    cols = ["upload_id", "session_id", "sent_at", "received_at", "data_url"]
    rows = spark.read.parquet(os.path.join(odd, "canvas_uploads.parquet")).select(*cols).toPandas()
    rows = rows.sort_values(["received_at", "upload_id"], na_position="first").reset_index(drop=True)
    cut = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
    thirds = [rows.iloc[a:b] for a, b in zip(cut, cut[1:])]
    # A later resend of the first upload, and a copy of it that arrives in the last
    # file but was received before every other copy (a late arrival).
    first = rows.iloc[[0]].copy()
    resend = first.assign(received_at=first.received_at + pd.Timedelta(hours=1), data_url="")
    late = first.assign(received_at=first.received_at - pd.Timedelta(days=1), data_url=rows.data_url.iloc[-1])
    files = [thirds[0], pd.concat([thirds[1], resend]), pd.concat([thirds[2], late])]
    return files, pd.concat(files)


def test_canvas_stream_equals_batch_scoring_across_restart(spark, fitted, odd, tmp_path):
    from glyphtext.operators.canvas import first_arrivals
    from glyphtext.plans.canvas_jobs import score_canvas
    from glyphtext.streaming.canvas_scoring import UPLOAD_SCHEMA, score_canvas_stream
    _, model, _, path, _ = fitted
    files, union = _upload_files(spark, odd)
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    os.makedirs(src)
    for i, pdf in enumerate(files[:2]):
        _write_upload_file(spark, pdf, src, f"up{i}")
    score_canvas_stream(spark, src, table, path)
    _write_upload_file(spark, files[2], src, "up2")
    resumed = score_canvas_stream(spark, src, table, path)
    expected = score_canvas(first_arrivals(spark.createDataFrame(union, UPLOAD_SCHEMA)), model)
    cols = ["upload_id", "status", "label", "confidence", "top3"]
    got = resumed.select(*cols).orderBy("upload_id").toPandas()
    want = expected.select(*cols).orderBy("upload_id").toPandas()
    assert got.upload_id.is_unique and list(got.upload_id) == list(want.upload_id)
    assert list(got.status) == list(want.status)
    assert got.label.fillna(-1).tolist() == want.label.fillna(-1).tolist()
    assert np.allclose(got.confidence.fillna(-1), want.confidence.fillna(-1))
    assert [None if t is None else list(t) for t in got.top3] == [None if t is None else list(t) for t in want.top3]


def test_canvas_stream_replay_of_uncommitted_batch_lands_once(spark, fitted, odd, tmp_path):
    from glyphtext.streaming.canvas_scoring import score_canvas_stream
    _, _, _, path, _ = fitted
    files, _ = _upload_files(spark, odd)
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    os.makedirs(src)
    for i, pdf in enumerate(files):
        _write_upload_file(spark, pdf, src, f"up{i}")
    before = score_canvas_stream(spark, src, table, path).toPandas().sort_values("upload_id")
    commits = os.path.join(table, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Simulate a stop after the last batch wrote its rows but before its commit.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    after = score_canvas_stream(spark, src, table, path).toPandas().sort_values("upload_id")
    assert after.upload_id.is_unique
    assert list(after.upload_id) == list(before.upload_id) and list(after.status) == list(before.status)
    assert len([d for d in os.listdir(os.path.join(table, "rows")) if d.startswith("batch=")]) == len(files)


def test_images_moved_together_equal_the_pixel_by_pixel_rule(spark):
    images = spark.range(3).select("id", F.transform(F.sequence(F.lit(0), F.lit(15)), lambda k: (k * 7 + F.col("id")).cast("smallint")).alias("p"))
    moves = [(0, 0), (1, 0), (-1, 2), (0, -3), (5, 0)]
    rows = images.join(spark.createDataFrame(moves, "dx int, dy int"))
    want = IM.standardize(IM.scale01(IM.shift(F.col("p"), 4, 4, F.col("dx"), F.col("dy"), F.lit(9.0))), 0.2, 0.5)
    got = IM.shift_standardized(F.col("p"), 4, F.col("dx"), F.col("dy"), 9.0, 0.2, 0.5)
    both = rows.select(want.alias("want"), got.alias("got")).collect()
    assert len(both) == 15 and all(r.want == r.got for r in both)


def test_images_are_warped_in_bounded_steps():
    class OneBatch:
        """A table whose rows arrive together in this process."""
        schema, columns = None, ["px", "ang", "scl", "tx", "ty"]

        def mapInArrow(self, run, schema):
            return list(run([batch]))

    count, draw = 2 * IM.IMAGES_PER_STEP + 5, np.random.default_rng(1)
    px, how = draw.random((count, 16)), draw.uniform(0.1, 1.1, (4, count))
    images = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * 16, pa.int32()), pa.array(px.ravel()))
    batch = pa.RecordBatch.from_arrays([images, *map(pa.array, how)], OneBatch.columns)
    out = affine_warp(OneBatch(), 4, 4)
    assert [b.num_rows for b in out] == [IM.IMAGES_PER_STEP, IM.IMAGES_PER_STEP, 5]
    assert np.array_equal(np.concatenate([b.column("px").flatten() for b in out]).reshape(count, 16), affine_numpy(px, 4, 4, *how))


def test_parts_of_a_split_do_not_compute_the_images_again(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def told(label):
        read.add(1)
        return label

    images = spark.range(40).select(F.col("id").alias("image_id"), told(F.col("id") % 10).alias("label"),
                                    F.array_repeat((F.col("id") % 10 * 20).cast("smallint"), 784).alias("pixels"))
    parts = DMP.holdout_split(images, 0.1, 7)
    before = read.value
    assert sum(len(part.select("image_id", "label").collect()) for part in parts) == 40
    assert read.value == before


def test_noise_equals_the_pixel_by_pixel_rule_and_spares_images_without_sigma(spark):
    def rule(level, place):
        u1, u2 = (IM.hashed_uniform(F.lit(5), F.col("id"), F.lit(f"noise:{part}"), place) for part in "ab")
        return F.least(F.greatest(level + 0.3 * F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * np.pi * u2), F.lit(0.0)), F.lit(1.0))

    px = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: k / 63.0)
    rows = spark.range(6).select("id", px.alias("px")).select(
        "id", "px", F.transform("px", rule).alias("expected"),
        IM.gaussian(F.col("px"), F.when(F.col("id") % 2 == 0, 0.3), 5, F.col("id"), "noise").alias("noisy")).collect()
    for r in rows:
        assert np.allclose(r.noisy, r.expected, atol=1e-12) if r.id % 2 == 0 else r.noisy == r.px


def test_network_slopes_equal_differences():
    draw, layers = np.random.default_rng(3), [12, 5, 4, 3]
    x, label = draw.normal(size=(7, 12)), draw.integers(0, 3, 7)
    params = draw.normal(0, 0.5, sum((n + 1) * m for n, m in zip(layers, layers[1:])))
    _, slope = DM.loss_and_slope(params, layers, x, label)
    for at in range(len(params)):
        step = np.zeros(len(params))
        step[at] = 1e-5
        change = DM.loss_and_slope(params + step, layers, x, label)[0] - DM.loss_and_slope(params - step, layers, x, label)[0]
        assert slope[at] == pytest.approx(change / 2e-5, abs=1e-6)


def test_training_measures_like_the_saved_network(spark, fitted):
    _, model, history, _, train_part = fitted
    assert [r.val_acc for r in DMP.history_rows(spark, history).collect()] == [h["val_acc"] for h in history]
    layers = list(model.network.getLayers())
    rows = train_part.limit(50).select(F.col("label").cast("int").alias("label"), "pixels",
                                       IM.standardize(IM.scale01(F.col("pixels")), model.mean, model.std).alias("std_pixels")).cache()
    loss, accuracy = DM.measured(model.network.weights.toArray(), layers, DM._held(rows.drop("pixels")))
    scored = model.score(rows.drop("std_pixels")).select("label", "probs").collect()
    assert loss == pytest.approx(-np.mean([np.log(r.probs[r.label]) for r in scored]), rel=1e-4)
    assert accuracy == pytest.approx(np.mean([int(np.argmax(r.probs)) == r.label for r in scored]))


def test_numbers_come_back_from_bytes(spark):
    rows = [(0, [1, 2, 3]), (1, []), (2, None), (3, [4])]
    told = spark.createDataFrame(rows, "id int, n array<int>").coalesce(1).select("id", as_bytes(F.col("n"), "float32").alias("n")).toArrow()
    for part in (told, told.slice(1, 3)):
        column = part.column("n").combine_chunks()
        values, sizes = from_bytes(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, "float32")
        want = [n or [] for i, n in rows if i in part.column("id").to_pylist()]
        assert values.tolist() == sum(want, []) and sizes.tolist() == [len(n) for n in want]
