"""Effects of training settings against a brute-force comparison of made-up runs."""

import json
from collections import defaultdict
from itertools import product
from statistics import mean

import pytest

from glyphtext.operators import training_logs as TL
from glyphtext.sources.training_logs import epoch_records

NAMES = ["optimizer", "lr", "batch_size", "augment", "early_stopping"]
TEXT = {0.0005: "0.0005", 0.001: "0.001", 10.0: "10", 64: "64", 100: "100", True: "true", False: "false", "adam": "adam", "sgd": "sgd"}


def _runs():
    """Made-up runs: some combinations are missing, repeated, without a log, or have null settings."""
    runs = []
    for i, settings in enumerate(product(["adam", "sgd", None], [0.0005, 0.001, 10.0], [64, 100], [True, None], [False, True])):
        if i % 5 == 3:
            continue
        for again in range(1 + (i % 4 == 0)):
            runs.append((f"r{i}_{again}", "digits", f"m{i % 2 if i % 7 == 0 else 0}", *settings, (i * 37 % 100) / 100 + again / 1000, i % 6 + 1))
    return runs + [("t0", "text", "m0", "adam", 0.001, 64, True, False, 0.9, 2)]


def _expected(runs):
    groups = defaultdict(lambda: defaultdict(list))
    for _, task, model, *settings, acc, epoch in runs:
        for i, name in enumerate(NAMES):
            if task == "digits" and settings[i] is not None:
                groups[name, model, *settings[:i], "|", *settings[i + 1:]][TEXT[settings[i]]].append((acc, epoch))
    pairs = defaultdict(list)
    for (name, *_), values in groups.items():
        for a, b in product(values, values):
            if a != b:
                pairs[name, a, b].append([mean(x[i] for x in values[v]) for i in (0, 1) for v in (a, b)])
    return {k: (len(v), *[mean(column) for column in zip(*v)]) for k, v in pairs.items()}


def test_values_are_compared_only_where_all_else_is_equal(spark):
    runs = _runs()
    lines = []
    for i, (run, *_, acc, epoch) in enumerate(runs):
        stage = "finetune" if i % 3 == 0 else "train"
        lines += [(run, stage, epoch, acc), (run, stage, epoch + 1, acc)]
        if stage == "finetune":  # A better earlier stage must not count.
            lines += [(run, "pretrain", 1, 0.999), (run, "train", 1, 0.999)]
    log = spark.createDataFrame([(r, json.dumps({"stage": s, "epoch": e, "val_acc": a})) for r, s, e, a in lines],
                                "run_id string, line string").selectExpr("run_id", "timestamp'2025-01-01' AS logged_at", "line")
    table = spark.createDataFrame([r[:8] for r in runs] + [("unlogged", "digits", "m0", "sgd", 0.001, 64, True, True)],
                                  "run_id string, task string, model string, optimizer string, lr double, batch_size int, augment boolean, early_stopping boolean")
    found = {(r.setting, r.value, r.other_value): (r.matches, r.acc, r.other_acc, r.epoch, r.other_epoch)
             for r in TL.setting_effects(epoch_records(log), table).collect()}
    expected = _expected(runs)
    assert found.keys() == expected.keys() and {k[0] for k in found} == {"optimizer", "lr", "batch_size", "early_stopping"}
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
    assert TL.setting_effects(epoch_records(log.limit(0)), table).count() == 0
