"""Passages of test items in repeated and in edited form; texts made up for the tests."""

import random

from listing_engine.llm.contamination import find_contamination

from .test_corpus_operators import prose


def test_contaminated_rows_that_occur_more_than_once(spark):
    passage = " ".join(prose(21, 30))
    rows = spark.createDataFrame([(1, f"own words {passage}")] * 2 + [(None, passage)] * 3, "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    found = find_contamination(rows, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found) == [(0, 30, 30, ["a"]), (1, 32, 30, ["a"])]


def is_near(doc, item):
    """By brute force: at some shift, nine of ten words in a row, or all of a shorter item."""
    size = min(10, len(item))
    for low in range(-len(item) - 2, len(doc)):
        there = [any(0 <= p + s < len(doc) and doc[p + s] == w for s in range(low, low + 3)) for p, w in enumerate(item)]
        if any(sum(there[i : i + size]) >= size - size // 10 for i in range(len(item) - size + 1)):
            return True
    return False


def test_passages_with_small_edits(spark):
    items = {str(i): prose(30 + i, n) for i, n in enumerate((40, 25, 10, 6, 2))}
    long, edits = items["0"], {}
    edits["changed"] = [f"new{i}" if i % 10 == 4 else w for i, w in enumerate(long)]
    edits["left out"] = [w for i, w in enumerate(long) if i % 10 != 4]
    edits["put in"] = [x for i, w in enumerate(long) for x in ([f"new{i}", w] if i % 9 == 4 else [w])]
    edits["every other"] = [f"new{i}" if i % 2 else w for i, w in enumerate(long)]
    r = random.Random(4)
    for i in range(60):
        words = list(items[str(i % 5)])
        for _ in range(r.randrange(6)):
            at = r.randrange(len(words))
            words[at : at + r.randrange(2)] = [r.choice(long)] * r.randrange(3) or words[at : at + 1]
        edits[i] = words
    docs = {i: [*prose(200 + i, 15), *words, *prose(300 + i, 15)] for i, words in enumerate(edits.values())}
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string")
    wanted = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id string, text string")
    found = {r.doc_id: r for r in find_contamination(rows, wanted).collect()}
    assert [found[i].near_items for i in range(4)] == [["0"], ["0"], ["0"], []] and [found[i].n_hit for i in (0, 1, 2)] == [0, 0, 0]
    assert {i: r.near_items for i, r in found.items()} == {i: [k for k, item in items.items() if is_near(words, item)] for i, words in docs.items()}


def test_hits_equal_a_search_for_every_window(spark):
    r = random.Random(8)
    common = prose(1, 400, 60)
    items = {str(i): prose(70 + i, n, 90) for i, n in enumerate((30, 12, 10, 9, 3, 1, 0))}
    docs = {}
    for i in range(80):
        words = [r.choice(common) for _ in range(r.randrange(60))]
        for _ in range(r.randrange(3)):
            item = items[r.choice(list(items))]
            low = r.randrange(len(item) + 1)
            words[(at := r.randrange(len(words) + 1)) : at] = item[low : low + r.randrange(8, 20)]
        docs[i] = words
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()] + [(900, None)], "doc_id long, text string")
    wanted = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id string, text string")
    for row in find_contamination(rows, wanted).collect():
        words = [w.lower() for w in docs.get(row.doc_id, [])]
        hit, names = set(), set()
        for name, item in items.items():
            item, size = [w.lower() for w in item], min(10, len(item))
            for window in {tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit |= set(range(at, at + size))
                        names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
