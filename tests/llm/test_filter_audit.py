import re
from itertools import permutations

import pytest

from listing_engine.llm.filter_audit import TEXT_FAILURES, audit_filters

LABELS = "doc_id long, quality int, toxic int"


def replay(docs, labels):
    """All orders applied one after the other, document by document."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = []
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and doc_id > first[text],
        }
        rows.append((part or "", fails, *labels.get(doc_id, (None, None))))
    out = {}
    for part in {r[0] for r in rows}:
        of_part, shares = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = of_part
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                shares[name] += len(gone)
                failing = [r for r in of_part if r[1][name]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def test_every_step_of_every_order_equals_a_replay(spark):
    # Texts made up for the test: long and clean, short, repetitive, shouted, with signs, and copies of them.
    clean = " ".join(f"word{i}" for i in range(60))
    docs = [
        (1, clean, "a"), (2, clean, "b"), (3, clean, "a"), (3, clean, "a"), (None, clean, "a"), (4, "short", "a"), (5, "", None), (6, None, ""),
        (7, "same word " * 40, "b"), (8, clean.upper(), "b"), (9, clean + " #", "a"), (10, "SHORT # # #", "b"), (11, "SHORT # # #", None),
        (12, " wide space " * 30, "a"), (13, "Ünï 𝒳 " + clean, "a"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (3, 1, None), (7, None, 1), (8, 0, 1), (10, 1, 1), (99, 1, 1), (8, 1, 0)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, part string")
    found = audit_filters(frame, spark.createDataFrame(labels, LABELS), TEXT_FAILURES, "E").collect()
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in found}
    known = {i: tuple(max((x[k] for x in labels if x[0] == i and x[k] is not None), default=None) for k in (1, 2)) for i, _, _ in labels}
    assert got == replay(docs, known) and len(found) == len(got) == 3 * 600


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], LABELS), TEXT_FAILURES, "E").count() == 0


@pytest.mark.parametrize("names", ["AD", "DCA"])
def test_any_number_of_filters(spark, names):
    docs = spark.createDataFrame([(1, "a #", "s"), (2, "a #", "s"), (3, "b", "s")], "doc_id long, text string, source string")
    rows = audit_filters(docs, spark.createDataFrame([], LABELS), {x: TEXT_FAILURES[x] for x in names}, "E").collect()
    last = [r for r in rows if r.step == len(names) + 1]
    assert {r.kept for r in last} == {0} and len({r.filter_order for r in last}) == {2: 6, 3: 24}[len(names)]
