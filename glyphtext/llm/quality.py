"""Score text quality with a sparse set of readable rules.

A forest of shallow trees is fitted on text statistics. Every path from a root
to a node is a rule, such as "few different words and many capitals". A
logistic model with an L1 penalty gives most rules a weight of zero, and those
that remain become one Spark expression over the statistics, so scoring a
corpus needs no Python and no model files.

Null texts count as empty. A document that several labels disagree on takes part
once for each. Without labels of both kinds there is nothing to learn: every
text then scores the share of good labels, or 1 if there are none.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphtext.llm.spans import let, space_words
from glyphtext.session import land

#: At most about this many labelled rows are learned from, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: Weights are fitted in hundreds of passes over these few rows, so they are read as few parts.
TRAINING_PARTS = 4
TREES, DEPTH = 12, 3
PENALTY = 0.001
_SEED = 7


def statistics(text: Column) -> Column:
    """What rules may ask about a text, as one struct of doubles."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    count = lambda pattern: F.size(F.split(text, pattern)) - 1

    def of_words(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        return F.struct(*[c.cast("double").alias(name) for name, c in {
            "words": F.size(words), "chars_a_word": chars / n, "different_words": F.size(F.array_distinct(words)) / F.sqrt(n),
            "capitals_a_char": count(r"\p{Lu}") / chars, "symbols_a_char": count(r"[!#$%&*<>=@\\^_`{|}~]") / chars, "lines_a_word": count("\n") / n,
        }.items()])

    return let(space_words(text), of_words)


STATISTICS = ["words", "chars_a_word", "different_words", "capitals_a_char", "symbols_a_char", "lines_a_word"]


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` hold; each is a statistic, whether it lies above the limit, and the limit."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, stats: Column) -> Column:
        out = F.lit(True)
        for name, above, limit in self.tests:
            out = out & (stats[name] > limit if above else stats[name] <= limit)
        return out


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    offset: float

    def score(self, stats: Column) -> Column:
        """Chance that a text with these statistics is good, from 0 to 1."""
        total = F.lit(self.offset)
        for rule in self.rules:
            total = total + F.when(rule.holds(stats), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """The distinct rules of a forest, one for each node below a root, from its printed form."""
    found, path = {}, []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not test:
            continue
        depth = len(test[1])
        path = [p for p in path if p[0] < depth] + [(depth, STATISTICS[int(test[2])], test[3] == ">", float(test[4]))]
        found[tuple(sorted(p[1:] for p in path))] = None
    return [Rule(tests) for tests in found]


def fit_rules(labelled: DataFrame) -> RuleModel:
    """A model from rows of ``stats`` and ``label`` (0 or 1); the rows are few and landed."""
    good, n = labelled.agg(F.sum("label"), F.count("*")).first()
    if not n or good in (0, n):
        return RuleModel((), 30.0 if good == n or not n else -30.0)
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled.select("stats.*", F.col("label").cast("double")))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=128, seed=_SEED).fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel((), 0.0)
    held = labelled.select(F.col("label").cast("double"), *[r.holds(F.col("stats")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held.coalesce(TRAINING_PARTS))
    fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=200).fit(held)
    weighted = [Rule(r.tests, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return RuleModel(tuple(weighted), float(fitted.intercept))


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit rules on ``docs`` whose id has a ``quality`` of 0 or 1 in ``labels``; statistics are taken for those texts only."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    share = most_rows / max(usable.count(), 1)
    sample = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(_SEED)), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return fit_rules(land(chosen.select(statistics(F.col("text")).alias("stats"), "label"), "quality_training"))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` as ``doc``, with ``score``."""
    stats = docs.select(F.struct("*").alias("doc"), statistics(F.col("text")).alias("stats"))
    return stats.select("doc", model.score(F.col("stats")).alias("score"))
