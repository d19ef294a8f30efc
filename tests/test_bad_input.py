"""Input that is out of range or half-written never stops a job."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from glyphtext.functions import text as T
from glyphtext.operators import metrics as M
from glyphtext.sources.training_logs import parse_lines


@pytest.mark.parametrize("html, visible", [
    ("a&#9999999;b", "a&#9999999;b"), ("&#x110000;", "&#x110000;"), ("&#xD800;", "&#xD800;"), ("&#128512;&#x41;", "\U0001F600A"),
    ("wo<!--c-->rd", "word"), ("a<script>x</script>b", "ab"), ("a<br />b", "a b"), ("&#38;amp;", "&amp;"), ("&amp;lt;", "&lt;"), ("&#38;lt; &amp;", "&lt; &"),
])
def test_strip_html(spark, html, visible):
    assert spark.createDataFrame([(html,)], "t string").select(T.strip_html(F.col("t"))).first()[0] == visible


def test_only_bare_integers_are_epochs(spark):
    lines = ['{"stage": "train", "epoch": 3}', '{"stage": "train", "epoch": "3"}', '{"stage": "train", "epoch": 99999999999}', '{"stage": "train", "epoch": 1.5}', '{"stage"']
    log = spark.createDataFrame([("r", datetime(2025, 1, 1), x) for x in lines], "run_id string, logged_at timestamp, line string")
    assert [(r.epoch, r.valid) for r in parse_lines(log).orderBy(F.col("valid").desc()).collect() if r.valid] == [(3, True)]


def test_softmax_sums_to_one(spark):
    row = spark.createDataFrame([([1000.0, 1000.0, 0.0],)], "v array<double>").select(M.softmax(F.col("v"))).first()[0]
    assert row == [0.5, 0.5, 0.0]
