"""Repair conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last.  The cheapest edits that make one sound are found by dynamic
programming over what has been written so far (nothing, or a last turn of either role).
Every turn is reduced to a symbol, its role and fault, and costs are a small matrix for
each symbol, whose min-plus powers carry them over a whole run of equal symbols at once.
Then the edits are read off from the start, the first in the alphabet where several are cheapest.

Long conversations are cut into parts by turn number.  One task sees the symbols of a
whole conversation, a byte for each turn, but never the texts of more than a part.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.tables import stage

INSERT, REROLE, DELETE, KEEP_TRUNCATED = 3, 3, 4, 3

#: Turn numbers of one part of a conversation.
PART_TURNS = 1024

#: Symbols by fault; within each, by role: system, user, assistant, other.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "0123", "4567"

_NEVER = 1 << 40
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: After what has been written, the turn that can be put in.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
#: Runs of this many turns are read off in one go.
_STRETCH = 64


def _after_keeping(state: int, symbol: str) -> int | None:
    """What has been written once a turn is kept as it is, if that is sound."""
    role = (SOUND + TRUNCATED).find(symbol) % 4
    if role == 0:
        return _SYSTEM if state == _START else None
    return role + 1 if role < 3 and _NEXT[state] == role + 1 else None


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The min-plus product: the cheapest way through both steps."""
    return (first[:, :, None] + second[None]).min(axis=1)


def _inserting() -> np.ndarray:
    """Costs of getting from one state to another by inserted turns."""
    once = np.full((4, 4), _NEVER)
    for state, after in _NEXT.items():
        once[state, after] = INSERT
    np.fill_diagonal(once, 0)
    return _then(once, once)


@lru_cache(None)
def _power(symbol: str, k: int) -> np.ndarray:
    """The costs of 2**k turns with this symbol, with turns inserted before each."""
    if k:
        return _then(_power(symbol, k - 1), _power(symbol, k - 1))
    turn = np.full((4, 4), _NEVER)
    np.fill_diagonal(turn, DELETE)
    if symbol in SOUND + TRUNCATED:
        extra = KEEP_TRUNCATED if symbol in TRUNCATED else 0
        for state in range(4):
            turn[state, _NEXT[state]] = min(turn[state, _NEXT[state]], REROLE + extra)
            if (kept := _after_keeping(state, symbol)) is not None:
                turn[state, kept] = extra
    return _then(_inserting(), turn)


def _before_run(symbol: str, n: int, costs: np.ndarray) -> np.ndarray:
    """The least costs from before n turns with this symbol, given those from after them."""
    return reduce(lambda costs, k: (_power(symbol, k) + costs).min(axis=1), (k for k in range(n.bit_length()) if n >> k & 1), costs)


def _read_off(symbol: str, n: int, costs: np.ndarray, state: int, script: list[str]) -> int:
    """Append the edits of n turns with this symbol, and return what has been written then."""
    if n > _STRETCH:
        half = n // 2
        state = _read_off(symbol, half, _before_run(symbol, n - half, costs), state, script)
        return _read_off(symbol, n - half, costs, state, script)
    ahead = [costs.tolist()]
    for _ in range(n):
        ahead.append(_before_run(symbol, 1, np.array(ahead[-1])).tolist())
    extra = KEEP_TRUNCATED if symbol in TRUNCATED else 0
    for here, after in zip(ahead[:0:-1], ahead[-2::-1]):
        edit = ""
        while here[state] != DELETE + after[state] and here[state] == INSERT + here[_NEXT[state]]:
            state = _NEXT[state]
            edit += _ROLES[state][0]
        if here[state] == DELETE + after[state]:
            edit += "-"
        elif (kept := _after_keeping(state, symbol)) is not None and here[state] == extra + after[kept]:
            state = kept
            edit += "="
        else:
            state = _NEXT[state]
            edit += _ROLES[state][0].upper()
        script.append(edit)
    return state


@lru_cache(100_000)
def cheapest_script(symbols: str) -> tuple[int, tuple[str, ...]]:
    """The least cost and, for each turn, the edits that it takes; last, those after all turns.

    "u" and "a" insert a turn, "-" deletes the turn, "=" keeps it, and "U" and "A" give it a role.
    """
    cuts = [i for i in range(1, len(symbols)) if symbols[i] != symbols[i - 1]]
    runs = [(symbols[a], b - a) for a, b in zip([0, *cuts], [*cuts, len(symbols)]) if b > a]
    end = _inserting()[:, [_START, _ASSISTANT]].min(axis=1)
    costs = [end]
    for symbol, n in reversed(runs):
        costs.append(_before_run(symbol, n, costs[-1]))
    script, state = [], _START
    for (symbol, n), after in zip(runs, costs[-2::-1]):
        state = _read_off(symbol, n, after, state, script)
    last = ""
    while state not in (_START, _ASSISTANT):
        state = _NEXT[state]
        last += _ROLES[state][0]
    return int(costs[-1][_START]), (*script, last)


_EDITS = str.maketrans("ua-=UA", "IIDKRR")
_NAMES = {"u": "user", "a": "assistant"}
_PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, scripts array<string>"
_PLAN_TYPE = pa.struct([*((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("scripts", pa.list_(pa.string()))])


def _plan(parts: list[str]) -> dict:
    """What is wrong with a conversation, and how to repair it, given the symbols of its parts."""
    symbols = "".join(parts)
    cost, script = cheapest_script(symbols)
    roles = symbols.translate(str.maketrans(TRUNCATED + BLANK + DUPLICATE, SOUND * 3))
    ends = np.cumsum([len(part) for part in parts])
    scripts = ["".join(script[a:b]) for a, b in zip([0, *ends[:-1]], [*ends[:-1], len(script)])]
    count = lambda letters: sum(map(symbols.count, letters))
    return {
        "blank": count(BLANK), "duplicate": count(DUPLICATE), "truncated": count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost, "audit": "".join(script).translate(_EDITS), "scripts": scripts,
    }


def _symbols(turns: DataFrame) -> DataFrame:
    """(conv_id, part, symbols, least, most, different): the turns of each part as symbols, and their numbers."""
    order = ["turn_order", "role", "opening", "version"]
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    # Equal turns are counted before they meet: all but the first are duplicates.
    marks = turns.select("conv_id", "part", "turn", *order, fault.alias("fault"))
    marks = marks.groupBy(*marks.columns).agg(F.count("*").cast("int").alias("n"))
    place = F.struct("part", "turn_order")
    first = marks.groupBy(F.col("conv_id").alias("conv"), F.col("version").alias("same")).agg(F.min(place).alias("first"))
    marks = marks.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("version") == F.col("same")))

    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    symbol = lambda letters: F.substring(letters, number, F.lit(1))
    copies = F.when(F.col("fault") == BLANK, F.lit(BLANK)).otherwise(F.lit(DUPLICATE))
    # A blank turn is blank even if it is a duplicate as well.
    original = F.when(place == F.col("first"), symbol(F.col("fault"))).otherwise(symbol(copies))
    run = F.concat(original, F.repeat(symbol(copies), F.col("n") - 1))
    in_order = F.array_sort(F.collect_list(F.struct(*order, run.alias("run"))))
    return marks.groupBy("conv_id", "part").agg(
        F.array_join(F.transform(in_order, lambda x: x["run"]), "").alias("symbols"),
        F.min("turn").alias("least"), F.max("turn").alias("most"), F.size(F.collect_set("turn")).alias("different"),
    )


def _plans(symbols: DataFrame) -> DataFrame:
    """(conv_id, gaps, parts, plan): one row for each conversation."""

    @F.arrow_udf(_PLAN)
    def plan(parts: pa.Array) -> pa.Array:
        return pa.array([_plan(x) for x in parts.to_pylist()], _PLAN_TYPE)

    in_order = F.array_sort(F.collect_list(F.struct("part", "symbols")))
    gaps = F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("different"), F.lit(0))
    joined = symbols.groupBy("conv_id").agg(gaps.alias("gaps"), in_order.alias("parts"))
    return joined.select("conv_id", "gaps", "parts.part", plan("parts.symbols").alias("plan"))


def _apply(turns: DataFrame, scripts: DataFrame) -> DataFrame:
    """The repaired turns of each part, whose script comes before its turns."""
    columns = ["conv_id", "part", "script", "turn_order", "role", "opening", "version", "text"]
    rows = scripts.unionByName(turns.withColumn("script", F.lit(None).cast("string")).select(*columns), allowMissingColumns=True)
    rows = rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", F.isnull("script"), *columns[3:7])

    def edit(batches):
        edits, place = iter(()), 0
        for batch in batches:
            at, out = [], []
            for i, (script, role, text) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("script", "role", "text")))):
                if script is not None:
                    # What is put in after the last turn belongs to its edit.
                    edits, place = iter(re.findall("[ua]*[-=UA](?:[ua]+$)?", script)), 0
                    continue
                for letter in next(edits).replace("-", ""):
                    kept = letter == "="
                    at.append(i)
                    out.append((place, letter.translate(_EDITS), role if kept else _NAMES[letter.lower()], "" if letter in "ua" else text))
                    place += 1
            places, letters, roles, texts = zip(*out) if out else [()] * 4
            rows = batch.select(["conv_id", "part"]).take(pa.array(at, pa.int64()))
            new = [pa.array(places, pa.int64()), *(pa.array(x, pa.string()) for x in (letters, roles, texts))]
            yield pa.RecordBatch.from_arrays([*rows.columns, *new], ["conv_id", "part", "place", "edit", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "part", "script", "role", "text").mapInArrow(edit, f"conv_id {kind}, part long, place long, edit string, role string, text string")


@dataclass
class Repair:
    """``conversations`` has what was wrong with each one; ``turns`` has all turns after the repair."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Make conversations sound at the least cost.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are in order of
    their numbers, those without one first, and equal numbers in order of role and text.  A
    NULL role or text counts as empty, and turns without conv_id are one conversation.

    A turn's first fault counts: blank; duplicate, if its role and text occur earlier in the
    conversation; truncated, if the text doesn't end in a full stop, exclamation or question
    mark.  Blank and duplicate turns must go, truncated ones may.

    ``conversations`` has conv_id, gaps (numbers missing between the least and the greatest),
    blank, duplicate, truncated, illegal (neighbours whose roles don't follow each other),
    cost and audit: the edits in order, K (keep), R (give the role of user or assistant), D
    (delete) and I (insert an empty turn).  ``turns`` has conv_id, part, place (both give the order), edit,
    role and text.  A conversation may have no turn left.
    """
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    keyed = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62))).cast("long").alias("part"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn_order"), F.left(text, F.lit(40)).alias("opening"), F.xxhash64(role, text).alias("version"),
    )
    plans = stage(_plans(_symbols(keyed)), "repair-plans")
    scripts = plans.select("conv_id", F.inline(F.arrays_zip("part", "plan.scripts")).alias("part", "script"))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return Repair(plans.select("conv_id", "gaps", *[f"plan.{name}" for name in names]), _apply(keyed, scripts))


def transcript_checksums(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): of each repaired conversation as lines "role:text"; those without turns have no row.

    Such a checksum has to read a conversation in order, so one task does, turn by turn.
    """
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")

    def digest(batches):
        conversation, found = None, None
        for batch in batches:
            ids, done = batch.column(0), []
            for i, (name, line) in enumerate(zip(ids.to_pylist(), batch.column(1).to_pylist())):
                if found is None or name != conversation:
                    if found:
                        done.append((conversation, found.hexdigest()))
                    conversation, found = name, hashlib.sha256(line.encode())
                else:
                    found.update(b"\n" + line.encode())
            yield _checksum_batch(done, ids.type)
        if found:
            yield _checksum_batch([(conversation, found.hexdigest())], ids.type)

    lines = rows.select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _checksum_batch(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], kind), pa.array([x for _, x in done], pa.string())], ["conv_id", "sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of the ``conversations`` (conv_id), and the checksum of its repaired transcript.

    A conversation of which ``turns`` has nothing has zeros, an empty audit and the
    checksum of an empty transcript.
    """
    repair = repair_conversations(turns)
    found, checksums = repair.conversations.withColumnRenamed("conv_id", "found"), transcript_checksums(repair.turns).withColumnRenamed("conv_id", "hashed")
    report = conversations.select("conv_id").distinct()
    report = report.join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").join(checksums, F.col("conv_id").eqNullSafe(F.col("hashed")), "left")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
