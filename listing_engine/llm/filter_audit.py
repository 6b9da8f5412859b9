"""How filters work together: what each removes, in any order, and what it removes alone.

Whatever the order, a set of filters removes the documents that fail at least one of them.
So the removals of all sets, 32 for five filters, say everything: a step of an order
removes the difference between two sets, and a filter's fair share follows from the
potential of the sets (Hart and Mas-Colell), found set by set from the smaller ones, as the
potential of all filters less that of all others.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table_path

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


#: Too short, repetitive, too many capitals, and signs of markup: conditions on the text ("body") and its words.
TEXT_FAILURES = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * (octet_length(body) - octet_length(regexp_replace(body, '[A-Z]+', ''))) > 5 * char_length(body)",
    "D": "body RLIKE '[#$%&*|]'",
}


def _failure_counts(docs: DataFrame, labels: DataFrame, failures: dict[str, str], copies: str, doc_id: str, text: str, part: str) -> DataFrame:
    """(part, failed, n, good, toxic): documents by the set of filters that they fail, one bit for each.

    The filter on copies comes last: among documents of equal text, all but that with the
    smallest id fail it.
    """
    failed = F.lit(0)
    for i, fails in enumerate(failures.values()):
        failed = failed + F.when(F.expr(fails), 1 << i).otherwise(0)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    marks = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), body.alias("body"))
    marks = marks.withColumn("words", F.array_remove(F.split("body", BETWEEN_WORDS), ""))
    marks = marks.select("doc_id", "part", F.sha2("body", 256).alias("version"), failed.alias("failed"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = marks.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])

    # Copies are counted before they meet, so a text has one row for each part and label at most.
    alike = ["version", "part", "failed", "good", "toxic", F.col("doc_id").isNull().alias("no_id")]
    counts = marks.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    counts = counts.groupBy(*alike[:-1], "no_id").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n"))
    smallest = counts.groupBy("version").agg(F.min("first.doc_id").alias("smallest"))
    counts = counts.join(smallest, "version")
    originals = F.when(F.col("no_id") | (F.col("first.doc_id") == F.col("smallest")), F.col("first.n")).otherwise(0)
    copied = (F.col("failed") + (1 << len(failures))).alias("failed")
    split = F.array(F.struct("failed", originals.alias("n")), F.struct(copied, (F.col("n") - originals).alias("n")))
    counts = counts.select("part", "good", "toxic", F.inline(split))
    as_count = lambda label: F.sum(F.when(F.col(label), F.col("n")).otherwise(0)).alias(label)
    return counts.groupBy("part", "failed").agg(F.sum("n").alias("n"), as_count("good"), as_count("toxic"))


def _potentials(removed: Column, n: int) -> Column:
    """The potential of each set of filters times the factorial of its size, which makes it a whole number.

    A set's potential is the mean, over its members, of what the set removes and the potentials without one of them.
    """
    first_factors = F.array(*[F.lit(factorial(max(i - 1, 0))) for i in range(n + 1)])

    def add(known: Column, members: Column) -> Column:
        without = [F.when(members.bitwiseAND(1 << i) > 0, F.get(known, members - (1 << i))).otherwise(0) for i in range(n)]
        own = F.get(first_factors, F.bit_count(members)) * F.get(removed, members)
        return F.concat(known, F.array((own + sum(without[1:], without[0])).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << n) - 1)), F.array(F.lit(0).cast("long")), add)


def audit_filters(
    docs: DataFrame, labels: DataFrame, failures: dict[str, str], copies: str, doc_id: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What each filter removes at each step of every order, for each part of the documents.

    ``failures`` maps names of one letter to SQL conditions on ``body``, the text of a
    document ("" if NULL), and ``words``, what lies between white space in it.  ``copies`` names one more filter, which fails texts that a
    document with a smaller id has, in whatever part.  ``labels`` has doc_id, quality and
    toxic.

    Returns one row per part ("" if NULL), filter_order and step: kept after the step,
    removed by it, redundant (failing its filter, but removed before), unique_fails (failing
    this filter only), good_lost and toxic_lost (of those removed here, rows labelled so) and
    shapley (what its filter removes, summed over all orders).  A document without an
    id is never a copy, and makes no other one.  Rows that share text and id are no copies
    of each other.  No documents give no rows.
    """
    names = [*failures, copies]
    n, everything = len(names), (1 << len(names)) - 1
    counts = _failure_counts(docs, labels, failures, copies, doc_id, text, part)
    removed_by = lambda label: F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) > 0, F.col(label)).otherwise(0)) for s in range(1 << n)])
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), *[removed_by(label).alias(label) for label in ("n", "good", "toxic")])
    parts = parts.withColumn("potential", _potentials(F.col("n"), n))

    # An order is its names and the set of filters applied before each step.
    orders = [("".join(order), [sum(1 << names.index(x) for x in order[:i]) for i in range(n + 1)]) for order in permutations(names)]
    every = F.array(*[F.struct(F.lit(name).alias("filter_order"), F.array(*map(F.lit, sets)).alias("sets")) for name, sets in orders])
    steps = parts.select("*", F.inline(every)).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    steps = steps.withColumn("before", F.get("sets", F.col("step") - 1)).withColumn("after", F.get("sets", "step")).withColumn("own", F.col("after") - F.col("before"))

    gone = lambda label: F.get(label, "after") - F.get(label, "before")
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("n", "after")).alias("kept"), gone("n").alias("removed"), (F.get("n", "own") - gone("n")).alias("redundant"),
        (F.get("n", F.lit(everything)) - F.get("n", everything - F.col("own"))).alias("unique_fails"),
        gone("good").alias("good_lost"), gone("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everything)) - n * F.get("potential", everything - F.col("own"))).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Which filters do the same work, and what does each remove that no other would?"""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    return audit_filters(docs, labels, TEXT_FAILURES, "E")
