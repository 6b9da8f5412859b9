"""Removal of 50-byte strings that an earlier document already has.

The texts are parsed in the manner of prefix-free parsing.  Inside every 50-byte
string one position is the trigger: the one whose next 20 bytes have the smallest
rolling hash.  Neighbouring strings with the same trigger form a phrase, so equal
passages are cut into equal phrases wherever they stand, and phrases overlap just
enough for each 50-byte string to lie in exactly one of them.

A dictionary of all distinct phrases settles whole phrases at once: those found in
an earlier document are repeats, and a phrase whose trigger occurs in no other
phrase shares no string with one.  Only strings of the few phrases in between, at the ends of
repeated passages and around edits, are looked up one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table_path
from .blocks import in_blocks, in_earlier_block, ordered, read_answers
from .textarrays import RollingHash, TextBlock, byte_values, text_blocks

STRING_BYTES = 50
TRIGGER_BYTES = 20

#: Text handled by one task; phrases and their strings take several times its size in memory.
TASK_BYTES = 4 << 20

REPEATED, PARTLY = 1, 2


@dataclass
class Phrases:
    """Phrases of some texts: trigger and content hashes, owner, first string and number of strings."""

    trigger: np.ndarray
    content: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    size: np.ndarray


def _parse(block: TextBlock, ids: np.ndarray, length: int) -> tuple[Phrases, RollingHash]:
    """The phrases of one block of texts, and its rolling hashes."""
    rolling = RollingHash(byte_values(block.data))
    grams = rolling.windows(TRIGGER_BYTES)
    places = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = length - TRIGGER_BYTES + 1, 1
    while reach < span and len(places):  # the smallest of the next span places, by doubling
        step = min(reach, span - reach)
        places = np.minimum(places[: max(0, len(places) - step)], places[step:])
        reach += step
    left = np.repeat(block.offsets[1:], np.diff(block.offsets))[: len(places)] - np.arange(len(places))
    strings = np.flatnonzero(left >= length)
    places = (places[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.searchsorted(block.offsets, strings, "right") - 1
    new = np.ones(len(strings), bool)
    new[1:] = (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(strings)))
    start = strings[first]
    content = rolling.spans(start, start + size + length - 1)
    return Phrases(grams[places[first]], content, ids[block.first + owner[first]], start, size), rolling


class _Parsed:
    """All phrases of a block of documents, with the distinct ones in the order they are looked up."""

    def __init__(self, table: pa.Table, length: int):
        self.table, self.ids = ordered(table)
        self.length = length
        self.blocks = list(text_blocks(self.table["text"].combine_chunks()))
        parts = [_parse(b, self.ids, length)[0] for b in self.blocks]
        self.ends = np.cumsum([0, *(len(p.start) for p in parts)])
        self.phrases = p = Phrases(*(np.concatenate([getattr(x, k) for x in parts]) for k in Phrases.__dataclass_fields__))
        order = np.lexsort((p.owner, p.content, p.trigger))
        trigger, content = p.trigger[order], p.content[order]
        new = np.ones(len(order), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (content[1:] != content[:-1])
        self.triggers, self.contents = trigger[new], content[new]
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.first_owner = p.owner[order][new]

    def settle(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which phrases are repeated as a whole, and which may be in part."""
        found = read_answers(answers.filter(pc.equal(answers["question"], 0)), np.uint8, len(self.triggers))[self.entry]
        repeated = (found & REPEATED > 0) | (self.first_owner[self.entry] < self.phrases.owner)
        return repeated, ~repeated & (found & PARTLY > 0)

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and owners of the strings in the chosen phrases."""
        hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for block, a, b in zip(self.blocks, self.ends[:-1], self.ends[1:]):
            use = np.flatnonzero(chosen[a:b]) + a
            if len(use):
                starts = _ranges(self.phrases.start[use], self.phrases.size[use])
                hashes.append(RollingHash(byte_values(block.data)).spans(starts, starts + self.length))
                owners.append(np.repeat(self.phrases.owner[use], self.phrases.size[use]))
        return np.concatenate(hashes), np.concatenate(owners)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at starts."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _known_phrases(triggers: np.ndarray, blocks: np.ndarray, contents: np.ndarray) -> np.ndarray:
    """REPEATED: an earlier block has the phrase.  PARTLY: another phrase has its trigger."""
    order = np.lexsort((blocks, contents, triggers))
    trigger, content = triggers[order], contents[order]
    same_trigger, same = np.zeros(len(order), bool), np.zeros(len(order), bool)
    same_trigger[1:] = trigger[1:] == trigger[:-1]
    same[1:] = same_trigger[1:] & (content[1:] == content[:-1])
    group = np.cumsum(~same_trigger) - 1
    several = np.bincount(group, weights=~same)[group] > 1 if len(group) else same
    out = np.empty(len(order), np.uint8)
    out[order] = same * REPEATED + several * PARTLY
    return out


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = STRING_BYTES) -> DataFrame:
    """Cut out every byte that lies in a string of ``length`` bytes which a document with a smaller id has too.

    Texts are taken as UTF-8 bytes.  Strings may overlap, are judged on the input,
    not on what is left, and never cross documents.

    Returns one row per input row: doc_id, n_bytes, removed (maximal byte intervals,
    from 0, the end excluded) and kept (the other bytes, joined; a cut may fall
    inside a character).  A NULL text is empty.  Rows that share a doc_id are one
    document and don't repeat each other; a missing doc_id counts as the smallest.
    Strings are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    blocks = in_blocks(texts, block_bytes=TASK_BYTES)

    def phrases_of(table: pa.Table):
        parsed = _Parsed(table, length)
        return parsed.triggers, parsed.contents

    def strings_of(table: pa.Table, answers: pa.Table):
        parsed = _Parsed(table, length)
        return np.unique(parsed.strings(parsed.settle(answers)[1])[0]), None

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        parsed = _Parsed(table, length)
        repeated, partly = parsed.settle(answers)
        hashes, owners = parsed.strings(partly)
        keys, first, key = np.unique(hashes, return_index=True, return_inverse=True)
        earlier = read_answers(answers.filter(pc.equal(answers["question"], 1)), np.uint8, len(keys)) > 0
        string_gone = earlier[key] | (owners[first][key] < owners)
        spans, kept, done = [], [], 0
        for block, a, b in zip(parsed.blocks, parsed.ends[:-1], parsed.ends[1:]):
            start, size = parsed.phrases.start[a:b], parsed.phrases.size[a:b]
            change = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(change, start[repeated[a:b]], 1)
            np.add.at(change, (start + size + length - 1)[repeated[a:b]], -1)
            single = _ranges(start[partly[a:b]], size[partly[a:b]])
            single, done = single[string_gone[done : done + len(single)]], done + len(single)
            np.add.at(change, single, 1)
            np.add.at(change, single + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            for low, high in zip(block.offsets[:-1], block.offsets[1:]):
                out = gone[low:high]
                edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2) if out.any() else ()
                spans.append([{"start": int(x), "end": int(y)} for x, y in edges])
                kept.append(block.data[low:high][~out].tobytes() if len(edges) else block.data[low:high].tobytes())
        return pa.table({
            "doc_id": parsed.table["doc_id"],
            "n_bytes": pc.binary_length(parsed.table["text"]).cast(pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()),
        })

    known = blocks.ask(phrases_of, _known_phrases).withColumn("question", F.lit(0))
    repeats = blocks.ask(strings_of, in_earlier_block, known).withColumn("question", F.lit(1))
    return blocks.with_answers(known.union(repeats), cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document repeat an earlier document, in how many runs, and what is left?"""
    cut = remove_repeated_bytes(spark.read.parquet(table_path(root, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
