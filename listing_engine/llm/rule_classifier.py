"""A quality classifier made of readable rules.

Small decision trees are grown on counts over labelled texts.  Every path from a
root to a node is a rule, a conjunction of limits on these counts.  A logistic
regression with a lasso penalty gives most rules no weight and drops them; the rest
become one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import stage, table_path
from .textstats import counts_of

TREES = 8
DEPTH = 3
PENALTY = 0.002

#: What the trees look at; a text without words has 0 everywhere.
FEATURES = {
    "words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "exclaims": "n_exclaims / greatest(n_words, 1)",
    "stops": "n_stops / greatest(n_words, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "distinct": "n_distinct_words / greatest(n_words, 1)",
    "line_repeats": "n_dup_lines / greatest(n_lines, 1)",
}


@dataclass
class RuleModel:
    """A weight for each rule, and the score that no rule changes."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """The chance of label 1, as an expression over the features."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[str]:
    """The conjunctions on all paths of a tree, read from Spark's description of it."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth, feature, sign, limit = found.groups()
            path = [x for x in path if x[0] < len(depth)] + [(len(depth), f"{names[int(feature)]} {sign} {float(limit)!r}D")]
            rules.add(" AND ".join(x[1] for x in path))
    return rules


def fit_rules(examples: DataFrame) -> RuleModel:
    """Learn from rows of features and a label, 0 or 1.

    Without examples of both labels the score is the share of label 1, or 0.5 if
    there are none at all.
    """
    n, ones = examples.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        return RuleModel(0.0 if not n else 20.0 if ones else -20.0, {})
    names = list(FEATURES)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        share = float(ones) / n
        return RuleModel(math.log(share / (1 - share)), {})
    flags = examples.select("label", *[F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    flags = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(flags)
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60).fit(flags.select("label", "features"))
    return RuleModel(float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w})


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document by rules learned from the labelled ones.

    ``labels`` has doc_id and label (0, 1 or NULL); ``may_learn`` is a condition on
    doc_id for those that may be learned from.  Only counts over the text enter a
    score.

    Returns one row per input row: doc_id, score (0 to 1, the chance of label 1) and
    the features.  NULL and empty texts have a score too, that of a text without
    words.  If a doc_id has several labels, all of them count.
    """
    counted = docs.select(F.col(doc_id).alias("doc_id"), counts_of(F.col(text)).alias("counts")).select("doc_id", "counts.*")
    features = stage(counted.select("doc_id", *[F.expr(x).cast("double").alias(name) for name, x in FEATURES.items()]), "quality-features")
    known = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    model = fit_rules(features.where(may_learn).join(known, "doc_id"))
    return features.withColumn("score", model.score())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document to be of good quality?

    One third of the ids, by their checksum, is held out from learning.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(spark.read.parquet(table_path(root, "documents")), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
