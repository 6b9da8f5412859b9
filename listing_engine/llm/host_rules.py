"""Quality rules for documents, backed by the record of the host they come from.

Each document is tested by a few rules.  Failures are summed up by host, and each
host's rate is drawn towards the rate of all hosts by a beta prior fitted to them, so
a host with three bad pages out of three isn't condemned but one with 3,000 is.  All
documents of a condemned host go, as do documents that fail a rule themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import stage, table_path
from .textstats import COUNTS, counts_of

#: A host goes if this share of its documents is expected to fail.
MAX_HOST_RATE = 0.8

#: Rules by name.  A document passes with at least 50 words, at most half of them in
#: repeated runs and at most one symbol for every ten words.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
}
BASE_RULES = ("too_short", "repetitive")


def _prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution whose mean and spread the hosts' failure rates have.

    The spread that chance alone gives to a host's rate is taken off first.
    """
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("failed") / F.sum("n"), F.sum("n"), F.sum(F.lit(1.0)), F.sum(F.col("n") * F.col("n"))).first()
    mean, n, count, squares = total
    if not n or not 0 < mean < 1:
        return 1.0, 1.0
    spread = hosts.agg(F.sum(F.col("n") * (rate - mean) * (rate - mean))).first()[0]
    between = (spread - (count - 1) * mean * (1 - mean)) / max(n - squares / n, 1e-9)
    weight = min(max(mean * (1 - mean) / max(between, 1e-9) - 1, 1.0), 1e6)
    return mean * weight, (1 - mean) * weight


def judge_by_host(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Test documents and their hosts.

    Returns the rows and columns of ``docs`` and one more column, ``quality``, in
    place of any that has this name: a struct of the counts of the text, failed_rules
    (names), base_failed (whether a rule on length or repetition failed), host_rate
    (the share of failures expected at the host) and kept.  A NULL text has no words
    and fails.  A document without a host is judged by its own text alone, and so are
    rows that share an id.
    """
    counts = docs.select(F.struct("*").alias("row"), F.col(host).cast("string").alias("host"), counts_of(F.col(text)).alias("counts"))
    failed = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()]))
    judged = counts.select("row", "host", "counts.*").withColumn("failed_rules", failed)

    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.count_if(F.size("failed_rules") > 0).alias("failed"))
    hosts = stage(hosts, "hosts")
    a, b = _prior(hosts)
    judged = judged.join(hosts.select("host", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate")), "host", "left")

    base = F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES)))
    kept = (F.size("failed_rules") == 0) & (F.coalesce("host_rate", F.lit(0.0)) < MAX_HOST_RATE)
    verdict = F.struct(*COUNTS, "failed_rules", base.alias("base_failed"), "host_rate", kept.alias("kept"))
    own = [F.col("row").getField(name).alias(name) for name in docs.columns if name != "quality"]
    return judged.select(*own, verdict.alias("quality"))


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, given the record of their source?"""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules", "host_rate"]
    judged = judge_by_host(spark.read.parquet(table_path(root, "documents")))
    return judged.select("doc_id", *[f"quality.{name}" for name in columns])


def keep_passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules and the record of their host let through."""
    return judge_by_host(docs).where("quality.kept").select(*docs.columns)
