"""Text quality by a sparse ensemble of rules over simple statistics.

Shallow trees propose conjunctive rules, a logistic regression with an absolute-value penalty keeps the
few that matter, and the kept rules become one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import unused
from quarry.llm.samples import PER_CLASS, labelled_sample
from quarry.session import stored

STATISTICS = ("log_words", "word_length", "capitals", "digits", "signs", "sentence_marks", "distinct_words",
              "repeated_neighbours", "line_length", "distinct_lines", "short_words", "other_alphabets")

_CLASSES = np.zeros((256, 6))
_CLASSES[[c for c in range(128) if chr(c).isupper()], 0] = 1
_CLASSES[[c for c in range(128) if chr(c).isdigit()], 1] = 1
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"], 2] = 1
_CLASSES[[ord(c) for c in ".,"], 3] = 1
_CLASSES[[c for c in range(128) if chr(c).isalpha()] + list(range(192, 256)), 4] = 1
_CLASSES[list(range(208, 256)), 5] = 1


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` of one UTF-8 text; shares are of its letters, words or lines."""
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    capitals, digits, signs, marks, letters, others = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES).tolist()
    letters = max(letters, 1)
    return [np.log1p(len(words)), len(text) / n, capitals / letters, digits / letters, signs / letters, marks / n,
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, np.log1p(len(text) / len(lines)),
            len(set(lines)) / len(lines), sum(len(w) < 4 for w in words) / n, others / letters]


def with_statistics(df: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """``df`` with an array of the statistics of each whole text; null counts as empty."""
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.drop(into).schema),
                        f"`{into}` array<double>"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.large_binary()).to_pylist()
            rows = pa.array([text_statistics(x or b"") for x in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, into])

    return df.drop(into).mapInArrow(measured, schema)


@dataclass(frozen=True)
class Rule:
    """All of ``conditions`` hold: (statistic, above, threshold)."""

    conditions: tuple[tuple[int, bool, float], ...]

    def column(self, statistics: Column) -> Column:
        tests = [statistics[i] > t if above else statistics[i] <= t for i, above, t in self.conditions]
        return F.when(F.expr("true") if not tests else _all(tests), 1.0).otherwise(0.0)

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {t:.4g}" for i, above, t in self.conditions)


def _all(tests: list[Column]) -> Column:
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic weights of the rules and the intercept."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of a good text as a column expression."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + rule.column(statistics) * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[Rule]:
    """Every path from the root of a tree to an inner or leaf node, read from Spark ML's debug text."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (int(m[2]), m[3] == ">", float(m[4])))]
            rules.add(Rule(tuple(sorted({c for _, c in path}))))
    return rules


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS,
                  trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn a rule ensemble from at most ``per_class`` documents of each class.

    Both classes weigh the same.  Without labels of both classes no rule is kept and all texts score 0.5.
    """
    sample = stored(with_statistics(labelled_sample(documents, labels, label, per_class)).select("statistics", "label"),
                    "quality-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return RuleEnsemble((), 0.0)
    share = F.when(F.col("label") == 1, sum(sizes.values()) / 2 / sizes[1.0]).otherwise(sum(sizes.values()) / 2 / sizes[0.0])
    points = sample.coalesce(4).withColumn("weight", share)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, labelCol="label", featuresCol="features",
                                    weightCol="weight", featureSubsetStrategy="0.5", seed=7)
    grown = forest.fit(points.withColumn("features", array_to_vector("statistics")))
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in grown.trees)), key=str)
    if not rules:
        return RuleEnsemble((), 0.0)
    held = points.withColumn("features", array_to_vector(F.array(*(r.column(F.col("statistics")) for r in rules))))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, weightCol="weight", standardization=False, maxIter=60)
    fitted = lasso.fit(stored(held.select("features", "label", "weight"), "quality-rules"))
    kept = tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w)
    return RuleEnsemble(kept, float(fitted.intercept))


def score_quality(documents: DataFrame, model: RuleEnsemble, text: str = "text", score: str = "quality") -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, which replaces one of that name.  Rows are
    neither merged nor dropped; null and empty texts score by the statistics of an empty text."""
    into = unused(documents, "statistics")
    return (with_statistics(documents.drop(score), text, into).withColumn(score, model.score(F.col(into))).drop(into))
