"""Score documents by how much better a target domain's language model fits them.

Two bigram models, one of chosen target documents and one of the whole corpus, are
built alike and over the same vocabulary, all words of the corpus.  The difference of
their losses per word, the cross-entropy difference, is low for documents that
resemble the target and are therefore worth more when training for it.

The counts of all words and word pairs are gathered from the whole corpus, however
many there are; a task sees those of its own documents and of one range of hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table_path
from .blocks import in_blocks, ordered, read_answers
from .textarrays import RollingHash, find_words, mix, text_blocks, word_hashes

#: Weight of the word's own frequency against its frequency after the word before it.
BACKOFF = 4.0

_COUNTS = np.dtype([("target", np.uint64), ("corpus", np.uint64)])
#: Stands for the total number of words among the keys.
_ALL_WORDS = np.uint64(0)


def _words_and_pairs(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, of each word with the one before it, and the number of words of each text."""
    words_, pairs, counts = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for block in text_blocks(texts.combine_chunks()):
        words = find_words(block)
        hashes = word_hashes(block, words, lower=True) | np.uint64(1)
        first = np.zeros(len(hashes) + 1, bool)
        first[words.offsets[:-1]] = True
        previous = np.where(first[:-1], np.uint64(1), np.roll(hashes, 1))
        words_.append(hashes)
        pairs.append(mix(previous * np.uint64(3) + hashes) | np.uint64(1))
        counts.append(words.counts)
    return np.concatenate(words_), np.concatenate(pairs), np.concatenate(counts)


def _block_keys(table: pa.Table):
    """Distinct keys of a block, their counts, and for each word the places of its word and pair among them."""
    docs, ids = ordered(table)
    targets = table.filter(table["marked"])["doc_id"].to_numpy()
    words, pairs, counts = _words_and_pairs(docs["text"])
    is_target = np.repeat(np.isin(ids, targets), counts)
    keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    facts = np.zeros(len(keys) + 1, _COUNTS)
    facts["corpus"][1:] = np.bincount(place, minlength=len(keys))
    facts["target"][1:] = np.bincount(place, np.tile(is_target, 2), minlength=len(keys))
    facts[0] = (is_target.sum(), len(words))
    return docs, counts, is_target, np.concatenate([[_ALL_WORDS], keys]), facts, place.reshape(2, -1) + 1


def _sum_up(keys: np.ndarray, blocks: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """The counts of each key over all blocks."""
    facts = facts.view(_COUNTS)
    _, place = np.unique(keys, return_inverse=True)
    out = np.empty(len(keys), _COUNTS)
    for name in _COUNTS.names:
        out[name] = np.bincount(place, facts[name])[place]
    return out


def _losses(counts: np.ndarray, own: np.ndarray, word: np.ndarray, pair: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The loss of each word under one model, whose counts leave out this very occurrence (own)."""
    total = max(float(counts[0]), 2.0)
    single = np.maximum(counts[word] - own, 0.5) / total
    before = np.where(first, 0.0, np.roll(counts[word] - own, 1))
    return -np.log((np.maximum(counts[pair] - own, 0) * ~first + BACKOFF * single) / (before + BACKOFF))


def score_by_domain(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document against the target documents, whose doc_id ``targets`` lists.

    Words are separated by white space and compared with A-Z in lower case.  When a
    word is scored, its own occurrence isn't counted, so target documents don't
    profit from having been learned; a word seen nowhere else counts as half an
    occurrence.

    Returns one row per input row: doc_id, n_words, target_loss and corpus_loss (mean
    loss per word, in natural log units) and score (their difference; the lower, the
    closer to the target).  Texts without words have NULL losses.  Listing an id twice,
    or one that no document has, changes nothing.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    marks = targets.select(F.col(doc_id).cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
    blocks = in_blocks(texts, marks)

    def keys_of(table: pa.Table):
        _, _, _, keys, facts, _ = _block_keys(table)
        return keys, facts

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        docs, counts, is_target, keys, _, (word, pair) = _block_keys(table)
        found = read_answers(answers, _COUNTS, len(keys))
        first = np.zeros(len(word) + 1, bool)
        first[(np.cumsum(counts) - counts)] = True
        owner, out = np.repeat(np.arange(len(counts)), counts), {}
        for name, own in (("target", is_target.astype(float)), ("corpus", np.ones(len(word)))):
            loss = _losses(found[name].astype(float), own, word, pair, first[:-1])
            mean = np.bincount(owner, loss, len(counts)) / np.maximum(counts, 1)
            out[name] = pa.array(mean, pa.float64(), mask=counts == 0)
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(counts, pa.int64()), "target_loss": out["target"], "corpus_loss": out["corpus"]})

    scored = blocks.with_answers(blocks.ask(keys_of, _sum_up), score, "doc_id long, n_words long, target_loss double, corpus_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("corpus_loss"))


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How closely does each document resemble those labelled as good?"""
    good = spark.read.parquet(table_path(root, "labels")).where("quality = 1")
    return score_by_domain(spark.read.parquet(table_path(root, "documents")), good)
