"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct shingles of five words.  One permutation of
the shingles gives two signature values, its minimum and its maximum; each of them
agrees between two documents with a probability equal to their Jaccard similarity,
so 64 permutations give 128 values for half the hashing.  Groups of four values
form 32 bands, and documents that agree on a band become candidates.  At a
similarity of 0.75 a pair is missed with a probability below one in 100,000.

No pairs are listed.  Documents with equal sets are first reduced to one; the
others are gathered into clusters of candidates, large clusters are cut into cells
of bounded size, and a task compares the full sets of one cell, or of two, by
matrix products.  It returns only the links that hold its documents together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import stage, table_path
from .components import connected_components
from .textarrays import RollingHash, TextBlock, find_words, text_blocks, word_hashes

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_VALUES = 4
MIN_PERCENT = 75
#: Shingles that one task compares with each other or with as many others.
CELL_SHINGLES = 200_000
#: Documents of a cluster that are compared with all of its cells at once.
PIVOTS = 4

_FACTORS = np.random.Generator(np.random.PCG64(75)).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(block: TextBlock, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word shingles, repeats included, and the range of each text.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = find_words(block)
    counts, left = words.counts, words.left()
    use = left >= size
    use[words.offsets[:-1][(counts > 0) & (counts < size)]] = True
    starts = np.flatnonzero(use)
    hashes = RollingHash(word_hashes(block, words, lower=True)).spans(starts, starts + np.minimum(left[starts], size))
    return hashes, np.searchsorted(starts, words.offsets)


def _signatures(batches):
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, offsets = shingles(block)
            sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            keys = pa.array([_set_key(x) if len(x) else None for x in sets], pa.binary())
            some = np.flatnonzero(np.diff(offsets))
            bands = np.zeros((len(block), PERMUTATIONS * 2 // BAND_VALUES), np.uint64)
            if len(some):
                signature = np.empty((len(some), PERMUTATIONS * 2), np.uint64)
                for i, factor in enumerate(_FACTORS):
                    permuted = hashes * factor
                    signature[:, 2 * i] = np.minimum.reduceat(permuted, offsets[some])
                    signature[:, 2 * i + 1] = np.maximum.reduceat(permuted, offsets[some])
                for band in range(bands.shape[1]):
                    values = signature[:, band * BAND_VALUES : (band + 1) * BAND_VALUES]
                    ends = np.arange(0, values.size + 1, BAND_VALUES)
                    bands[some, band] = RollingHash(values.ravel()).spans(ends[:-1], ends[1:]) + np.uint64(band)
            lengths = np.where(np.diff(offsets) > 0, bands.shape[1], 0)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, len(block)),
                    pa.array([len(x) for x in sets], pa.int64()),
                    keys,
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[lengths > 0].ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )


def _set_key(hashes: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles."""
    return np.array([hashes.sum(), (hashes * (hashes >> np.uint64(32) | np.uint64(1))).sum()], np.uint64).tobytes()


def _linked(table: pa.Table) -> pa.Table:
    """Links that connect the similar documents of one group, each to the first one it reaches."""
    ids = table["doc_id"].to_numpy()
    parts = []
    for block in text_blocks(table["text"].combine_chunks()):
        hashes, offsets = shingles(block)
        parts += [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(x) for x in parts])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, term, df = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = df[term] > 1
    owner, term = owner[shared], (np.cumsum(df > 1) - 1)[term[shared]]
    order = np.argsort(term, kind="stable")
    owner, term = owner[order], term[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    width = max(256, (8 << 20) // max(1, len(ids)))
    for low in range(0, int(term[-1]) + 1 if len(term) else 0, width):
        a, b = np.searchsorted(term, [low, low + width])
        has = np.zeros((len(ids), width), np.float32)
        has[owner[a:b], term[a:b] - low] = 1
        common += has @ has.T
    similar = 100 * common >= MIN_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    root, todo = np.full(len(ids), -1), np.ones(len(ids), bool)
    for i in np.argsort(ids, kind="stable"):
        if root[i] < 0:
            reached, front = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
            front[i] = True
            while front.any():
                reached |= front
                front = similar[front].any(axis=0) & ~reached
            root[reached & todo] = i
            todo &= ~reached
    linked = np.flatnonzero(ids[root] != ids)
    return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[root[linked]], pa.int64())})


def _candidate_clusters(reps: DataFrame) -> DataFrame:
    """(rep, n_shingles, cluster): documents that agree on a band end in one cluster."""
    bands = reps.select("rep", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("rep").alias("b"), F.max("rep").alias("last")).where("b < last").select("band", "b")
    clusters = connected_components(bands.join(first, "band").where("rep <> b").select(F.col("rep").alias("a"), "b"))
    return reps.select("rep", "n_shingles").join(clusters.withColumnRenamed("node", "rep"), "rep").withColumnRenamed("component", "cluster")


def _cell(n: str) -> F.Column:
    return F.pmod(F.xxhash64("rep"), F.greatest(F.col(n), F.lit(1))).cast("int")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group near-duplicate documents.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    Two documents are linked if at least 75 % of their joint shingles are shared.

    Returns one row per input row: doc_id, n_shingles (distinct ones),
    component_id (the smallest doc_id reachable over links) and kept (whether that
    is the document itself).  A NULL or empty text, or one of white space only, has
    no shingles and stays alone.  Rows that share a doc_id count as one document
    when groups are formed; a row without doc_id stays alone, has no component and
    is kept.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = stage(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    usable = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    sets = usable.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    reps = usable.join(sets, "set_key").where("doc_id = rep").dropDuplicates(["rep", "set_key"]).select("rep", "n_shingles", "bands")

    members = _candidate_clusters(reps)
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("cells"),
        F.array_distinct(F.array(*[F.min_by("rep", F.xxhash64("rep", F.lit(i))) for i in range(PIVOTS)])).alias("pivots"),
    )
    members = members.join(sizes, "cluster").join(texts.withColumnRenamed("doc_id", "rep"), "rep")
    members = stage(members, "near-duplicate-candidates")
    everywhere = F.array_contains("pivots", F.col("rep"))
    cells = F.when(everywhere, F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(F.array(_cell("cells")))
    in_cells = members.select("cluster", F.explode(cells).alias("cell"), F.col("rep").alias("doc_id"), "text")
    links = stage(in_cells.groupBy("cluster", "cell").applyInArrow(_linked, "a long, b long"), "near-duplicate-links")

    links = links.union(_links_across_cells(members.where("cells > 1"), links))
    components = connected_components(links.union(_same_id_links(usable, sets)))
    grouped = (
        signed.join(sets, "set_key", "left")
        .join(components.withColumnRenamed("node", "rep"), "rep", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id")))
    )
    return grouped.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _same_id_links(usable: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows of one doc_id with different texts belong to one document: link what they stand for."""
    ids = usable.groupBy("doc_id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low <> high")
    several = usable.join(ids.select("doc_id"), "doc_id", "left_semi").join(sets, "set_key")
    return several.select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))


def _links_across_cells(members: DataFrame, links: DataFrame) -> DataFrame:
    """Links between cells of the clusters that need more than one.

    Most documents of such a cluster already hang together through its pivots.
    Those in its largest component so far need no comparison with each other; every
    other document is compared with all cells.
    """
    found = connected_components(links).withColumnRenamed("node", "rep")
    members = members.join(found, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    parts = members.groupBy("cluster", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    main = parts.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.max_by("shingles", F.struct("n", "component")).alias("inside"),
        F.sum("shingles").alias("shingles"),
    )
    main = main.where("inside < shingles").select(
        "cluster", "main",
        F.ceil((F.col("shingles") - F.col("inside")) / CELL_SHINGLES).cast("int").alias("loose"),
        F.ceil(F.col("inside") / CELL_SHINGLES).cast("int").alias("fixed"),
    )
    members = members.join(main, "cluster")
    own = F.when(F.col("component") == F.col("main"), F.col("loose") + _cell("fixed")).otherwise(_cell("loose"))
    members = members.withColumn("own", own)
    others = F.filter(F.sequence(F.lit(0), F.col("loose") + F.col("fixed") - 1), lambda x: F.least(x, F.col("own")) < F.col("loose"))
    pairs = members.select("cluster", "own", F.explode(others).alias("other"), F.col("rep").alias("doc_id"), "text")
    keyed = pairs.select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "text")
    return keyed.groupBy("cluster", "low", "high").applyInArrow(_linked, "a long, b long")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays?"""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
