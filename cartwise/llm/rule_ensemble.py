"""A quality classifier made of readable rules.

Small trees are grown on a document's statistics. Every path from a root to a node becomes
a rule, such as "more than 4 % symbols and under 300 words". A logistic model with a lasso
penalty weighs the rules and drops most of them. The rest is one Spark expression, so that
scoring a corpus needs neither the training library nor Python workers.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.shared import staged, words

TREES, DEPTH = 12, 3
#: Strength of the lasso penalty.
PENALTY = 0.002
#: Scores from here on mean good quality.
GOOD = 0.3

STATISTICS = ("words", "word_length", "distinct_words", "line_words", "capitals", "digits", "marks", "symbols", "alone")


def text_statistics(text: Column) -> dict[str, Column]:
    """A whole text's statistics, each as a double and 0 for an empty or null text."""
    text = F.coalesce(text, F.lit(""))
    own = words(text)
    kept = lambda outside: F.length(F.regexp_replace(text, outside, ""))
    share = lambda n, of: F.when(of > 0, n / of).otherwise(0.0).cast("double")
    n, length = F.size(own), F.length(text)
    lines = length - F.length(F.translate(text, "\n", "")) + 1
    return {
        "words": n.cast("double"),
        "word_length": share(length, n),
        "distinct_words": share(F.size(F.array_distinct(own)), n),
        "line_words": share(n, lines),
        "capitals": share(kept(r"\P{Lu}+"), length),
        "digits": share(kept(r"[^0-9]+"), length),
        "marks": share(kept(r"[^.,;:!?]+"), length),
        "symbols": share(kept(r"[\p{L}\p{M}\p{N}\s.,;:!?'\"()-]+"), length),
        "alone": share(F.size(F.filter(own, lambda w: F.length(w) == 1)), n),
    }


@dataclass(frozen=True)
class Rule:
    """Limits on some statistics: above the first number and at most the second."""

    limits: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, low, high in self.limits:
            if low > float("-inf"):
                holds &= F.col(name) > low
            if high < float("inf"):
                holds &= F.col(name) <= high
        return holds


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``base`` is the log-odds of good quality where none holds."""

    base: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The chance of good quality, from columns named like the statistics."""
        odds = F.lit(self.base)
        for rule, weight in self.weights:
            odds += F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def tree_rules(description: str, names: tuple[str, ...]) -> set[Rule]:
    """The rules of all paths in a printed forest, one for each node below a root."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\dE.]+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth] + [(depth, names[int(found[2])], found[3], float(found[4]))]
        limits = {}
        for _, name, sign, value in path:
            low, high = limits.get(name, (float("-inf"), float("inf")))
            limits[name] = (low, min(high, value)) if sign == "<=" else (max(low, value), high)
        rules.add(Rule(tuple((name, *limits[name]) for name in sorted(limits))))
    return rules


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Learn rules and their weights from rows with the statistics and ``good`` (0.0 or 1.0).

    All rows are used. With rows of one kind only, or none, there are no rules and every
    document gets the share of good rows (a half without any).
    """
    n, good = labelled.agg(F.count("*"), F.sum("good")).first()
    if not n or good in (0, n):
        share = ((good or 0) + 0.5) / (n + 1)
        return RuleEnsemble(_log_odds(share), ())
    rows = labelled.select("good", array_to_vector(F.array(*STATISTICS)).alias("statistics"))
    forest = RandomForestClassifier(labelCol="good", featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)
    rules = sorted(tree_rules(forest.toDebugString, STATISTICS), key=lambda r: r.limits)
    if not rules:
        return RuleEnsemble(_log_odds(good / n), ())
    held = labelled.select("good", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("rules"))
    lasso = LogisticRegression(labelCol="good", featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(staged(held, "rules"))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(float(lasso.intercept), tuple((rule, weight) for rule, weight in weights if weight))


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1);
    other columns are ignored, and of the columns named only the text's statistics decide a
    score. A fifth of the documents, by a hash of doc_id, is held out: their labels are
    never learned from. Labels that are null, or of unknown documents, count for nothing;
    null texts are scored as empty ones; equal texts get equal scores.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out")
    measured = staged(docs.select("doc_id", held_out, *[c.alias(name) for name, c in text_statistics(F.col("text")).items()]),
                      "text-statistics")
    marks = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("double").alias("good"))
    ensemble = fit_rules(staged(measured.where(~F.col("held_out")).join(marks, "doc_id").select("good", *STATISTICS), "labelled"))
    return measured.select("doc_id", "held_out", ensemble.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return classify_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
