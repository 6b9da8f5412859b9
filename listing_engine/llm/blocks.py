"""Ask the whole corpus about every word, window or phrase of every document.

A corpus has billions of such keys, so one row for each of them would cost far
more than the texts.  Here documents are dealt into blocks of about 8 MB by
ascending id.  A block sends each of its distinct keys once, packed by hash range;
a task gathers one range from all blocks, works out an answer for each key, and
sends the answers back in the order of the keys, without repeating them.  A key
that occurs in every document is still one key for each block, and no task holds
more than one block or one range of keys.

Blocks ascend with the document id: what occurs in an earlier block occurs in a
document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


@dataclass
class Blocks:
    """Documents with their block number, and how many blocks there are."""

    rows: DataFrame
    count: int

    def ask(self, keys_of: Callable, answer: Callable, given: DataFrame | None = None) -> DataFrame:
        """Answers for the keys of each block: (block, part, reply).

        ``keys_of`` maps a block's rows to ascending 64-bit keys and an array with
        one row of facts for each key, or None.  With ``given``, answers to earlier
        questions, it also gets those of the block.  ``answer`` maps keys, their
        block numbers and their facts, gathered from all blocks in block order, to
        an array with one entry for each of them.
        """
        edges = np.array([i * (1 << 64) // self.count for i in range(1, self.count)], np.uint64)

        def send(table: pa.Table, *answers: pa.Table) -> pa.Table:
            keys, facts = keys_of(table, *answers)
            cuts = [0, *np.searchsorted(keys, edges), len(keys)]
            spans = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            return pa.table({
                "part": pa.array([i for i, _, _ in spans], pa.int32()),
                "block": pa.array([table["block"][0].as_py()] * len(spans), pa.int32()),
                "keys": pa.array([_pack(keys[a:b]) for _, a, b in spans], pa.binary()),
                "facts": pa.array([None if facts is None else _planes(facts[a:b]) for _, a, b in spans], pa.binary()),
                "fact_type": pa.array([None if facts is None else facts.dtype.str for _ in spans], pa.string()),
            })

        def reply(table: pa.Table) -> pa.Table:
            table = table.sort_by("block")
            keys = [_unpack(x.as_buffer()) for x in table["keys"]]
            ends = np.cumsum([0, *map(len, keys)])
            blocks = np.repeat(table["block"].to_numpy(), np.diff(ends))
            facts = None
            if table["fact_type"][0].is_valid:
                kind = np.dtype(table["fact_type"][0].as_py())
                facts = np.concatenate([_rows(x.as_buffer(), len(k), kind) for x, k in zip(table["facts"], keys)])
            answers = answer(np.concatenate(keys), blocks, facts)
            return pa.table({
                "block": table["block"],
                "part": table["part"],
                "reply": pa.array([_planes(answers[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
            })

        schema = "part int, block int, keys binary, facts binary, fact_type string"
        if given is None:
            sent = self.rows.groupBy("block").applyInArrow(lambda table: send(table), schema)
        else:
            sent = self.with_answers(given, lambda table, answers: send(table, answers), schema)
        return sent.groupBy("part").applyInArrow(reply, "block int, part int, reply binary")

    def with_answers(self, answers: DataFrame, use: Callable, schema: str) -> DataFrame:
        """Apply ``use`` to the rows of each block and its answers, a table (part, reply)."""
        return self.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(use, schema)


def read_answers(table: pa.Table, kind: np.dtype | type, n: int) -> np.ndarray:
    """One answer for each of the n keys that a block sent."""
    table = table.sort_by("part")
    width = np.dtype(kind).itemsize
    found = [_rows(x.as_buffer(), len(x.as_buffer()) // width, np.dtype(kind)) for x in table["reply"]]
    out = np.concatenate(found) if found else np.empty(0, kind)
    assert len(out) == n, f"{n} keys have {len(out)} answers"
    return out


def _planes(rows: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones and so on: the rarely used high ones compress to nothing."""
    rows = np.ascontiguousarray(rows)
    return rows.view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def _rows(data, n: int, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(kind.itemsize, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, which are far smaller numbers."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpack(data) -> np.ndarray:
    return np.cumsum(_rows(data, len(data) // 8, np.dtype(np.uint64)))


def in_blocks(docs: DataFrame, marks: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Deal documents (doc_id long, text) into blocks by ascending doc_id.

    The block limits are quantiles of the ids, one number for each 8 MB of text.
    Rows of one doc_id share a block; rows without doc_id go to the first one.
    ``marks`` (doc_id) are sent to the block of the document of that id, as rows
    whose column ``marked`` is true.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, size // block_bytes)
    limits = np.empty(0, np.int64)
    if count > 1:
        shares = [i / count for i in range(1, count)]
        limits = np.array(docs.agg(F.percentile_approx("doc_id", shares, 20 * count)).first()[0] or [], np.int64)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        out = np.zeros(len(ids), np.int32)
        out[known] = np.searchsorted(limits, ids[known].to_numpy(np.int64), "left")
        return pd.Series(out)

    rows = docs.select("doc_id", "text", F.lit(False).alias("marked"))
    if marks is not None:
        rows = rows.union(marks.select("doc_id", F.lit(None).cast("string"), F.lit(True)))
    return Blocks(rows.withColumn("block", block_of("doc_id")), count)


def ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's documents by ascending id, and those ids; a missing id comes first, as the smallest number."""
    table = table.filter(pc.invert(table["marked"]))
    ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    texts = table["text"].fill_null("")
    order = pc.sort_indices(pa.table({"id": ids, "text": texts}), [("id", "ascending"), ("text", "ascending")])
    return table.take(order), ids[order.to_numpy()]


def in_earlier_block(keys: np.ndarray, blocks: np.ndarray, facts: None) -> np.ndarray:
    """Whether each key also occurs in an earlier block."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), np.uint8)
    out[order] = same
    return out
