"""Removal of word passages that an earlier document already has.

Every run of 13 words is hashed by the Rabin-Karp method and looked up in the whole
corpus.  Runs that also start in a document with a smaller id merge into maximal
intervals of words, which are cut out.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table_path
from .blocks import in_blocks, in_earlier_block, ordered, read_answers
from .textarrays import RollingHash, find_words, text_blocks, word_hashes

WINDOW_WORDS = 13


def _windows(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows, the number of each one's first word, and each text's range of words."""
    hashes, starts, counts, before = [], [], [], 0
    for block in text_blocks(texts.combine_chunks()):
        words = find_words(block)
        full = np.flatnonzero(words.left() >= size)
        hashes.append(RollingHash(word_hashes(block, words)).windows(size)[full])
        starts.append(full + before)
        counts.append(words.counts)
        before += len(words.starts)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    return join(hashes, np.uint64), join(starts, np.int64), np.concatenate([[0], np.cumsum(join(counts, np.int64))])


def remove_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Cut out every word that lies in a window which a document with a smaller id has too.

    Words are separated by ASCII white space and compared as they are.  Windows are
    judged on the input, not on what is left, and never cross documents.

    Returns one row per input row: doc_id, n_words, removed (maximal intervals of
    word numbers, from 0, the end excluded) and kept_text (the other words joined by
    one space).  A NULL text has no words.  Rows that share a doc_id are one
    document and don't repeat each other; a missing doc_id counts as the smallest.
    Windows are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    blocks = in_blocks(texts)

    def keys_of(table: pa.Table):
        return np.unique(_windows(ordered(table)[0]["text"], window)[0]), None

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ids = ordered(table)
        hashes, starts, offsets = _windows(table["text"], window)
        keys, first, key = np.unique(hashes, return_index=True, return_inverse=True)
        owner = ids[np.searchsorted(offsets, starts, "right") - 1]
        repeated = (read_answers(answers, np.uint8, len(keys)) > 0)[key] | (owner[first][key] < owner)
        change = np.zeros(offsets[-1] + window + 1, np.int32)
        np.add.at(change, starts[repeated], 1)
        np.add.at(change, starts[repeated] + window, -1)
        gone = np.cumsum(change)[: offsets[-1]] > 0
        kept, spans = [], []
        for i, value in enumerate(table["text"]):
            words = value.as_buffer().to_pybytes().split() if value.is_valid else []
            out = gone[offsets[i] : offsets[i + 1]]
            if out.any():
                edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2)
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
                words = compress(words, ~out)
            else:
                spans.append([])
            kept.append(b" ".join(words))
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": pa.array(np.diff(offsets), pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string"
    return blocks.with_answers(blocks.ask(keys_of, in_earlier_block), cut, schema)


def repeated_word_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and what is left without them?"""
    cut = remove_repeated_words(spark.read.parquet(table_path(root, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
