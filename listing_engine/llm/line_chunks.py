"""Removal of passages of several lines that other documents have too.

A single line is a poor unit: headings and short remarks repeat by chance.  Here a window
rolls over the hashes of a text's lines, one that begins and one that ends at every line, and
each reaches over the next line or, where the lines are short, over as many as make it long
enough to count.  Windows depend on nothing but their own lines, so those inside a repeated
passage are found again whatever stands around it, and a run of them marks the chunk to cut,
from its first line to its last.

Only hashes and places are compared.  That lines of one hash are the same byte by byte is
checked for each hash: the smallest and the greatest of them must be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import stage, table_path

#: Shorter passages, in bytes, may repeat by chance and stay.
MIN_CHUNK_BYTES = 40


def _windows(text: Column) -> Column:
    """All windows of a text: number of the first line, from 0, number of lines, and the hashes of the lines."""

    def cut(lines: Column, hashes: Column) -> Column:
        n = F.size(lines)
        window = lambda start, size: F.struct(start.alias("start"), size.alias("size"), F.slice(hashes, start + 1, size).alias("hashes"))
        # Each line after the first adds at least its line break, so no window needs more lines than this.
        sizes = F.sequence(F.lit(3), F.lit(MIN_CHUNK_BYTES + 1))
        n_bytes = lambda start, size: F.octet_length(F.array_join(F.slice(lines, start + 1, size), "\n"))

        def shortest(start_of) -> Column:
            enough = lambda size: (start_of(size) >= 0) & (start_of(size) + size <= n) & (n_bytes(start_of(size), size) >= MIN_CHUNK_BYTES)
            return F.transform(F.slice(F.filter(sizes, enough), 1, 1), lambda size: window(start_of(size), size))

        def at(i: Column) -> Column:
            pair_bytes = F.octet_length(F.get(lines, i)) + 1 + F.octet_length(F.get(lines, i + 1))
            longer = F.concat(shortest(lambda size: i), shortest(lambda size: i + 2 - size))
            return F.when(pair_bytes >= MIN_CHUNK_BYTES, F.array(window(i, F.lit(2)))).otherwise(longer)

        return F.flatten(F.transform(F.sequence(F.lit(0), n - 2), at))

    # Arrays of one, so that lines and hashes are found once for all windows.
    hashed = F.transform(F.array(F.split(text, "\n")), lambda lines: F.struct(lines.alias("lines"), F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes")))
    return F.transform(hashed, lambda x: cut(x["lines"], x["hashes"]))[0]


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out passages of at least two lines and ``MIN_CHUNK_BYTES`` that occur earlier in the corpus.

    The first occurrence, in the document with the smallest doc_id, stays.  Passages are
    judged on the input, not on what is left; one that repeats within a document must
    begin after the end of the first.

    Returns the rows and columns of ``docs`` with the shortened text, and one more
    column, ``removed_lines``, in place of any that has this name: how many lines went.
    NULL and empty texts stay as they are.  Rows that are equal in doc_id and text
    count as one document and keep the same lines; a missing doc_id counts as the
    smallest.
    """
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("version")).alias("doc"))
    body = F.col("row").getField(text)
    several_lines = rows.where(F.contains(body, F.lit("\n")))
    windows = several_lines.select("doc", F.inline(_windows(body))).select(F.struct("doc", "start", "size").alias("at"), "hashes")
    several = windows.groupBy("hashes").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last").select("hashes", "first")
    later = windows.join(several, "hashes").where("at.doc <> first.doc OR at.start >= first.start + first.size")

    lines = several_lines.select(F.explode(F.split(body, "\n")).alias("line")).groupBy(F.xxhash64("line").alias("hash"))
    unlike = stage(lines.agg(F.min("line").alias("least"), F.max("line").alias("greatest")).where("least <> greatest").select("hash"), "unlike-lines")
    numbered = F.arrays_zip(F.sequence("at.start", F.expr("at.start + at.size - 1")).alias("line"), F.col("hashes").alias("hash"))
    gone = later.select("at.doc", F.inline(numbered)).toDF("doc", "line", "hash").join(unlike, "hash", "left_anti")
    cuts = gone.groupBy("doc").agg(F.collect_set("line").alias("gone"))

    # Cuts grow with the corpus, so they are never sent to all tasks, not even while they are few.
    joined = rows.join(stage(cuts, "chunk-cuts").hint("merge"), "doc", "left")
    pick = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i))
    left = F.transform(F.array(F.split(body, "\n")), pick)[0]
    joined = joined.withColumn("left", F.when(F.col("gone").isNotNull(), left))
    own = [
        F.when(F.col("left").isNull(), body).otherwise(F.array_join("left", "\n")).alias(name) if name == text else F.col("row").getField(name).alias(name)
        for name in docs.columns if name != "removed_lines"
    ]
    removed = F.when(F.col("left").isNull(), 0).otherwise(F.size(F.split(body, "\n")) - F.size("left"))
    return joined.select(*own, removed.cast("long").alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of lines that another one has already?"""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeated_chunks(docs).select("doc_id", "removed_lines", "text")
