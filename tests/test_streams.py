"""Streaming jobs: results equal the batch rule over all files, across restarts and replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from glyphtext.functions.text import normalize_words
from glyphtext.operators.training_logs import best_epochs
from glyphtext.sources.reviews import REVIEW_SCHEMA, current_reviews
from glyphtext.sources.training_logs import epoch_records
from glyphtext.streaming.best_epoch import LOG_SCHEMA, follow_epoch_log, skipped_line_count
from glyphtext.streaming.review_landing import land_review_stream

T = dt.datetime


def _write_file(spark, rows, schema, folder, name):
    df = spark.createDataFrame(rows, schema).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, f"_{name}"))
    part = [f for f in os.listdir(os.path.join(folder, f"_{name}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"_{name}", part), os.path.join(folder, f"{name}.parquet"))


def _drop_commit(commits, batch):
    """Remove a batch's commit marker and its checksum sidecar, as a stop before commit leaves it."""
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


REVIEW_FILES = [
    [("r1", 1, "labeled", 1, "<b>Great</b> film!", T(2020, 1, 1), T(2020, 1, 2)),
     ("r2", 2, "test", None, "Dull...  dull", T(2020, 1, 1), T(2020, 1, 2)),
     ("r2", 2, "test", None, "Dull...  dull", T(2020, 1, 1), T(2020, 1, 2))],
    [("r1", 1, "labeled", 0, "Worse on rewatch", T(2020, 1, 3), T(2020, 1, 5)),
     ("r3", 3, "labeled", 1, None, T(2020, 1, 3), T(2020, 1, 4)),
     ("r4", 4, "unlabeled", None, "Same time A", T(2020, 1, 3), T(2020, 1, 4))],
    # A late row: written early, received long after, still the latest arrival.
    [("r2", 2, "test", None, "Actually it's fine", T(2019, 12, 1), T(2020, 3, 1)),
     ("r4", 4, "unlabeled", None, "Same time B", T(2020, 1, 3), T(2020, 1, 4)),
     ("r1", 1, "labeled", 1, "Old resend", T(2020, 1, 1), T(2020, 1, 2))],
]


def _expected_reviews(spark, files):
    rows = [r for f in files for r in f]
    cur = current_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA))
    return cur.select("review_id", "title_id", "role", "sentiment", "received_at",
                      normalize_words(F.col("review")).alias("clean_text"))


def test_review_landing_equals_batch_rule_across_restart(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    os.makedirs(src)
    for i, rows in enumerate(REVIEW_FILES[:2]):
        _write_file(spark, rows, REVIEW_SCHEMA, src, f"part{i}")
    first = land_review_stream(spark, src, table)
    assert _same(first, _expected_reviews(spark, REVIEW_FILES[:2]))
    _write_file(spark, REVIEW_FILES[2], REVIEW_SCHEMA, src, "part2")
    resumed = land_review_stream(spark, src, table)
    assert _same(resumed, _expected_reviews(spark, REVIEW_FILES))
    got = {r["review_id"]: r for r in resumed.collect()}
    assert got["r2"]["clean_text"] == "actually it's fine"
    assert got["r1"]["sentiment"] == 0
    assert got["r3"]["clean_text"] is None
    assert got["r4"]["clean_text"] == "same time b"
    assert resumed.count() == 4


def test_review_landing_replay_of_uncommitted_batch_lands_once(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    os.makedirs(src)
    for i, rows in enumerate(REVIEW_FILES):
        _write_file(spark, rows, REVIEW_SCHEMA, src, f"part{i}")
    land_review_stream(spark, src, table)
    commits = os.path.join(table, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Simulate a stop after the last batch wrote its rows but before its commit.
    _drop_commit(commits, last)
    replayed = land_review_stream(spark, src, table)
    assert _same(replayed, _expected_reviews(spark, REVIEW_FILES))
    assert len(os.listdir(os.path.join(table, "rows"))) == len(REVIEW_FILES)


def _line(stage, epoch, acc, loss=0.5):
    return f'{{"stage": "{stage}", "epoch": {epoch}, "train_loss": 0.1, "train_acc": 0.9, "val_loss": {loss}, "val_acc": {acc}}}'


LOG_FILES = [
    [("a", T(2021, 1, 1, 0, 1), _line("train", 1, 0.80)),
     ("a", T(2021, 1, 1, 0, 2), _line("train", 2, 0.90, 0.3)),
     ("a", T(2021, 1, 1, 0, 2), _line("train", 2, 0.90, 0.3)),
     ("b", T(2021, 1, 1, 0, 1), _line("pretrain", 1, "NaN")),
     ("b", T(2021, 1, 1, 0, 1), "not json at all")],
    [("a", T(2021, 1, 1, 0, 3), _line("train", 3, 0.85)),
     ("b", T(2021, 1, 1, 0, 2), _line("pretrain", 2, 0.70)),
     ("b", T(2021, 1, 1, 0, 3), '{"stage": "pretrain", "epoch": "x"}')],
    # A restart re-logs epoch 2 later with a lower accuracy, after epoch 3 arrived.
    [("a", T(2021, 1, 1, 1, 0), _line("train", 2, 0.60, 0.9)),
     ("b", T(2021, 1, 1, 1, 0), _line("pretrain", 2, "NaN"))],
]


def _expected_best(spark, files):
    rows = [r for f in files for r in f]
    rec = epoch_records(spark.createDataFrame(rows, LOG_SCHEMA))
    stats = rec.groupBy("run_id", "stage").agg(
        F.count_distinct("epoch").alias("epochs_seen"), F.max("logged_at").alias("last_logged_at"))
    return best_epochs(rec).join(stats, ["run_id", "stage"]).select(
        "run_id", "stage", "best_epoch", "best_val_acc", "val_loss", "epochs_seen", "last_logged_at")


def test_best_epoch_stream_applies_restarts_and_counts_skipped(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    os.makedirs(src)
    for i, rows in enumerate(LOG_FILES[:2]):
        _write_file(spark, rows, LOG_SCHEMA, src, f"log{i}")
    first = follow_epoch_log(spark, src, table)
    assert _same(first, _expected_best(spark, LOG_FILES[:2]))
    assert {(r["run_id"], r["best_epoch"]) for r in first.collect()} == {("a", 2), ("b", 2)}
    _write_file(spark, LOG_FILES[2], LOG_SCHEMA, src, "log2")
    resumed = follow_epoch_log(spark, src, table)
    assert _same(resumed, _expected_best(spark, LOG_FILES))
    rows = {r["run_id"]: r for r in resumed.collect()}
    assert set(rows) == {"a"}
    assert rows["a"]["best_epoch"] == 3 and rows["a"]["best_val_acc"] == 0.85
    assert rows["a"]["epochs_seen"] == 3
    assert skipped_line_count(spark, table) == 2


def test_best_epoch_stream_replay_lands_once(spark, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "table")
    os.makedirs(src)
    for i, rows in enumerate(LOG_FILES):
        _write_file(spark, rows, LOG_SCHEMA, src, f"log{i}")
    follow_epoch_log(spark, src, table)
    commits = os.path.join(table, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Simulate a stop after the last batch wrote its parts but before its commit.
    _drop_commit(commits, last)
    replayed = follow_epoch_log(spark, src, table)
    assert _same(replayed, _expected_best(spark, LOG_FILES))
    assert skipped_line_count(spark, table) == 2


def test_streams_match_batch_jobs_on_tables(spark, sf001, tmp_path):
    from glyphtext.plans import review_splits, streams
    from glyphtext.session import read_table
    from glyphtext.streaming.best_epoch import best_for_keys

    landed = streams.stream_review_landing_table(spark, sf001, str(tmp_path / "landing"))
    batch = review_splits.upsert_reviews_table(spark, sf001, str(tmp_path / "upsert"))
    want = batch.select("review_id", "title_id", "role", "sentiment", "received_at",
                        normalize_words(F.col("review")).alias("clean_text"))
    assert _same(landed, want)
    best = streams.stream_best_epoch_table(spark, sf001, str(tmp_path / "best"))
    rec = epoch_records(read_table(spark, sf001, "epoch_log"))
    assert _same(best, best_for_keys(rec).where("best_epoch is not null").select(*best.columns))
