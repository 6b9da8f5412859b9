"""Languages of whole texts and of the passages in them.

Every word is scored for every language by its character trigrams.  Scripts narrow
the choice first: a word in Greek letters is never scored as French.  A Viterbi pass
over the words then labels spans: changing the language costs a penalty, so a single
odd word doesn't start a new span but a foreign sentence does.  All texts of a batch
advance together, one word at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table_path
from .textarrays import LOWER, SPACED_WORDS, TextBlock, Words, find_words, text_blocks

UNDETERMINED = "und"
GRAM_BINS = 1 << 15
#: Texts that trigram frequencies are learned from, at most, about: a random choice of ids.
SAMPLE_TEXTS = 20_000
#: Cost of a change of language, in natural log units.
SWITCH_PENALTY = 12.0
#: A language uses a script if this share of its letters is written in it.
MIN_SCRIPT_SHARE = 0.01

#: First byte of a UTF-8 letter, up to which a script reaches; Latin also has all ASCII letters.
_SCRIPT_ENDS = {
    0xCA: "Latin", 0xCD: "", 0xD0: "Greek", 0xD5: "Cyrillic", 0xD6: "Armenian", 0xD8: "Hebrew", 0xDC: "Arabic",
    0xE0: "", 0xE1: "South Asian", 0xE3: "", 0xEA: "Han and kana", 0xEE: "Hangul", 0x100: "",
}


def _script_of_bytes() -> np.ndarray:
    """Script number by first byte; 0 for bytes that say nothing about it."""
    table, first = np.zeros(256, np.int8), 0xC3
    for number, (end, name) in enumerate(_SCRIPT_ENDS.items(), 1):
        table[first:end] = number if name else 0
        first = end
    for a, z in (b"AZ", b"az"):
        table[a : z + 1] = 1
    return table


_SCRIPTS = _script_of_bytes()
_ASCII_LETTERS = np.array([chr(i).isalpha() and i < 128 for i in range(256)])


@dataclass
class LanguageModel:
    """Log frequencies of trigrams and the scripts in use, by language."""

    names: list[str]
    grams: np.ndarray  # bins x languages
    scripts: np.ndarray  # scripts x languages, 0 or a large penalty


def _grams(block: TextBlock) -> np.ndarray:
    """The trigram around each byte, as a bin; white space is one and the same byte."""
    data = np.where(SPACED_WORDS[block.data], LOWER[block.data], 0x20).astype(np.uint32)
    before, after = np.full_like(data, 0x20), np.full_like(data, 0x20)
    before[1:], after[:-1] = data[:-1], data[1:]
    return ((before * np.uint32(0x9E3779B1) ^ data * np.uint32(0x85EBCA6B) ^ after * np.uint32(0xC2B2AE35)) >> np.uint32(17)).astype(np.int32)


def _count_grams(batches):
    """Counts of trigrams, and of scripts in bins after them, by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column(0).to_pylist()
        for block in text_blocks(batch.column(1)):
            grams, scripts = _grams(block), _SCRIPTS[block.data]
            for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                total = totals.setdefault(names[block.first + i], np.zeros(GRAM_BINS + len(_SCRIPT_ENDS) + 1, np.int64))
                total[:GRAM_BINS] += np.bincount(grams[a:b][SPACED_WORDS[block.data[a:b]]], minlength=GRAM_BINS)
                total[GRAM_BINS:] += np.bincount(scripts[a:b], minlength=len(total) - GRAM_BINS)
    for name, total in totals.items():
        bins = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(bins)), pa.array(bins, pa.int32()), pa.array(total[bins])], ["lang", "bin", "n"])


def learn_languages(texts: DataFrame, sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from rows of doc_id, lang and text, about ``sample`` of them at most."""
    usable = texts.where("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
    counts = chosen.repartition(16).mapInArrow(_count_grams, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    if not names:
        return LanguageModel([], np.zeros((GRAM_BINS, 0), np.float32), np.zeros((len(_SCRIPT_ENDS) + 1, 0), np.float32))
    table = np.zeros((GRAM_BINS + len(_SCRIPT_ENDS) + 1, len(names)))
    table[counts["bin"].to_numpy(), pc.index_in(counts["lang"], pa.array(names)).to_numpy()] = counts["n"].to_numpy()
    grams, scripts = table[:GRAM_BINS] + 0.5, table[GRAM_BINS:]
    scripts[0] = 0
    unused = scripts < MIN_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    unused[0] = False
    unused[unused.all(axis=1)] = False
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.where(unused, np.float32(-1000), np.float32(0)))


def _word_scores(model: LanguageModel, block: TextBlock, words: Words) -> np.ndarray:
    """How well each word fits each language, as log likelihoods; 0 for words without letters."""
    grams, scripts = _grams(block), _SCRIPTS[block.data]
    letters = np.concatenate([[0], np.cumsum(scripts > 0)])
    lettered = letters[words.ends] > letters[words.starts]
    out = np.empty((len(words.starts), len(model.names)), np.float32)
    edges = np.stack([words.starts, words.ends], axis=1).ravel()
    closing = edges[-1] == len(block.data)
    highest = np.maximum.reduceat(np.append(scripts, 0), edges)[::2]
    for i in range(len(model.names)):
        values = model.grams[:, i][grams]
        out[:, i] = np.add.reduceat(np.append(values, np.float32(0)) if closing else values, edges)[::2] + model.scripts[highest, i]
    out[~lettered] = 0
    return out


def _best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of each word."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    starts, counts = offsets[:-1][order], counts[order]
    stay = np.ones(scores.shape, bool)
    best = np.zeros((len(scores),), np.int16)
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    ends = len(order) - np.searchsorted(counts[::-1], np.arange(counts[0] if len(counts) else 0), "right")
    for step, n in enumerate(ends):
        at = starts[:n] + step
        now = total[:n]
        top = now.argmax(axis=1)
        change = now[np.arange(n), top] - np.float32(penalty)
        keep = now >= change[:, None]
        stay[at], best[at] = keep, top
        total[:n] = np.where(keep, now, change[:, None]) + scores[at]
    path, state = np.zeros(len(scores), np.int16), total.argmax(axis=1)
    for step in range(len(ends) - 1, -1, -1):
        n = ends[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], best[at])
    return path


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Label the language of each text and of its spans.

    Returns one row per input row: doc_id, lang (of the spans with the most letters
    in all), score (their share of the letters) and spans (language, first word, end
    word; words lie between white space).  A text that is NULL or has no letter is
    ``und`` with score 0 and no spans, and so is every text if the model has learned
    nothing.
    """

    def label(batches):
        names = pa.array([*model.names, UNDETERMINED])
        for batch in batches:
            for block in text_blocks(batch.column(1), 8 << 20):
                words, n = find_words(block), len(block)
                letters = np.concatenate([[0], np.cumsum(_SCRIPTS[block.data] > 0)])
                some = np.ones(n, bool)
                # Bytes beyond ASCII may be signs or digits as well as letters.
                ascii_letters = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[block.data])])
                for i in np.flatnonzero(np.diff(ascii_letters[block.offsets]) == 0):
                    some[i] = _has_letter(batch.column(1)[block.first + i].as_py())
                some &= bool(model.names)
                share, chosen, spans = np.zeros(n), np.full(n, len(model.names)), pa.array([[]] * n, _SPANS)
                if some.any():
                    path = _best_path(_word_scores(model, block, words), words.offsets, SWITCH_PENALTY)
                    owner = np.repeat(np.arange(n), words.counts)
                    weight = np.bincount(owner * len(model.names) + path, letters[words.ends] - letters[words.starts] + 1e-6, n * len(model.names)).reshape(n, -1)
                    chosen[some] = weight.argmax(axis=1)[some]
                    share[some] = (weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1e-9))[some]
                    first = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
                    first = first[some[owner[first]]]
                    end = np.minimum(np.append(first[1:], len(path)), words.offsets[owner[first] + 1])
                    base = words.offsets[owner[first]]
                    parts = [names.take(pa.array(path[first])), pa.array(first - base), pa.array(end - base)]
                    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[first], np.arange(n + 1)), pa.int32()), pa.StructArray.from_arrays(parts, ["lang", "start", "end"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), names.take(pa.array(chosen)), pa.array(np.clip(share, 0, 1)), spans],
                    ["doc_id", "lang", "score", "spans"],
                )

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(label, f"doc_id {kind}, lang string, score double, spans array<struct<lang: string, start: long, end: long>>")


_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Which language is each document in?

    One third of the ids, by their checksum, is held out from learning.
    """
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(table_path(root, "documents"))
    found = identify_languages(docs, learn_languages(docs.where(~held_out).select("doc_id", "lang", "text")))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
