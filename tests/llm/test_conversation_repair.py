import hashlib
import heapq
import itertools
import random
import re

import pytest

from listing_engine.llm import conversation_repair as repair
from listing_engine.llm.conversation_repair import cheapest_script, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string"


def cheapest_edits(rows):
    """All edits tried in order of their cost and then alphabet: (role initial, fault) per row."""
    heap = [(0, "", 0, "", ())]
    seen = set()
    while heap:
        cost, audit, i, written, out = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", written):
            return cost, audit, out
        state = (i, written[-1:])
        if state in seen:
            continue
        seen.add(state)
        steps = []
        if i < len(rows):
            role, fault = rows[i]
            steps.append((4, "D", i + 1, "", None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps.append((extra, "K", i + 1, role, i))
                steps += [(3 + extra, "R", i + 1, x, i) for x in "ua"]
        steps += [(3, "I", i, x, None) for x in "ua"]
        for more, edit, after, role, source in steps:
            if re.fullmatch("s?(ua)*u?", written + role) and len(role) < 2:
                heapq.heappush(heap, (cost + more, audit + edit, after, written + role, out + (((role, source, edit),) if edit != "D" else ())))


def replay(rows):
    """One conversation, row by row: (turn, role, text) after sorting."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, role or "", text or "") for t, role, text in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, out = cheapest_edits([(role[:1] or "-", fault) for (_, role, _), fault in zip(rows, faults)])
    lines = []
    for role, source, edit in out:
        name = rows[source][1] if edit == "K" else {"u": "user", "a": "assistant"}[role]
        lines.append(f"{name}:{'' if source is None else rows[source][2]}")
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_scripts_equal_a_search_through_all_edits():
    kinds = dict(zip(repair.SOUND + repair.TRUNCATED + repair.BLANK + repair.DUPLICATE, itertools.product(("", "truncated", "blank", "duplicate"), "suao")))
    short = ["".join(x) for n in range(4) for x in itertools.product("suaoSUA0", repeat=n)]
    rng = random.Random(1)
    longer = ["".join(rng.choice("suaoSUAO04") * rng.choice((1, 1, 2, 5)) for _ in range(rng.randrange(4, 9))) for _ in range(300)]
    for symbols in short + longer:
        cost, script = cheapest_script(symbols)
        want = cheapest_edits([kinds[x][::-1] for x in symbols])
        assert (cost, "".join(script).translate(repair._EDITS)) == want[:2], symbols


def test_long_runs_are_read_off_in_stretches():
    for symbols in ("u" * 1001, "ua" * 300 + "U" * 400 + "a" * 333, "0" * 500 + "s" * 200):
        kinds = {"u": ("u", ""), "a": ("a", ""), "U": ("u", "truncated"), "0": ("s", "blank"), "s": ("s", "")}
        cost, script = cheapest_script(symbols)
        assert (cost, "".join(script).translate(repair._EDITS)) == cheapest_edits([kinds[x] for x in symbols])[:2]


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_reports_equal_a_replay(spark, monkeypatch, part_turns):
    monkeypatch.setattr(repair, "PART_TURNS", part_turns)
    # Turns made up for the test, faulty in every way.
    rng = random.Random(part_turns)
    texts = ["Hello.", "Hello.", "What now?", "Well", "", " \n", None, "It is so!  ", "Né…", "One.\x0b", "a.b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    talks = {i: [(rng.choice([*range(12), None]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 10))] for i in range(150)}
    talks |= {None: [(0, "user", "Hi."), (1, "assistant", "Yes.")], 900: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(2500)], 901: [(5, "user", "Same.")] * 40}
    rows = [(i, *row) for i, talk in talks.items() for row in talk]
    frame = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", part string")
    asked = spark.createDataFrame([(i,) for i in [*talks, 7777]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame, asked).collect()}
    empty = (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert got == {i: replay(talk) for i, talk in talks.items()} | {7777: empty}


def test_repaired_turns_are_sound(spark):
    rows = [(1, 0, "assistant", "First."), (1, 1, "assistant", "Second."), (2, 0, "user", " ")]
    turns = repair_conversations(spark.createDataFrame(rows, TURNS)).turns.collect()
    assert {r.conv_id for r in turns} == {1}
    assert [(r.edit, r.role, r.text) for r in sorted(turns, key=lambda r: (r.part, r.place))] == [("R", "user", "First."), ("K", "assistant", "Second.")]


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_report(none, none).count() == 0
