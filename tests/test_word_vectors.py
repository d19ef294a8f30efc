"""Word vectors on small texts made up for the test, and mean vectors against a plain loop."""

import random

import numpy as np
import pytest

from glyphtext.operators import features as FE


@pytest.mark.parametrize("max_words", [None, 3])
def test_mean_vectors_equal_a_plain_loop(spark, max_words):
    vectors = {"a": [1.0, 0.0], "b": [0.0, 2.0], "c": [-1.0, 4.0]}
    docs = {1: ["a", "a", "b"], 2: ["unknown"], 3: [], 4: None, 5: ["c", "unknown", "a"]}
    found = FE.mean_embedding(spark.createDataFrame(list(docs.items()), "id long, tokens array<string>"),
                              spark.createDataFrame(list(vectors.items()), "word string, vector array<float>"), "id", "tokens", 2, max_words)
    for row in found.collect():
        known = [vectors[t] for t in docs.pop(row.id) or [] if t in vectors]
        assert row.vector == pytest.approx(list(np.mean(known, axis=0)) if known else [0.0, 0.0])
    assert not docs
