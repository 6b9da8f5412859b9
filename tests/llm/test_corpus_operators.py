"""Corpus operators against brute force, on small texts made up for the tests."""

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from listing_engine.llm.contamination import find_contamination
from listing_engine.llm.domain_scores import score_by_domain
from listing_engine.llm.host_rules import judge_by_host, keep_passing_documents
from listing_engine.llm.languages import identify_languages, learn_languages
from listing_engine.llm.line_chunks import remove_repeated_chunks
from listing_engine.llm.near_duplicates import near_duplicates
from listing_engine.llm.repeated_bytes import remove_repeated_bytes
from listing_engine.llm.repeated_words import remove_repeated_words
from listing_engine.llm.rule_classifier import score_quality
from listing_engine.llm.sentence_pieces import MODEL_FILE, decode, encode

DDL = "doc_id long, text string, source string, quality string"


def prose(seed, n, vocabulary=400):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages and odd rows."""
    base, shared = prose(1, 200), " ".join(prose(2, 60))
    out = {i: " ".join(prose(10 + i, 80)) for i in range(6)}
    out[6] = out[7] = " ".join(base)
    out[8] = " ".join([*base[:100], "changed", *base[101:]])
    out[9], out[10] = f"{out[0][:200]} {shared}", f"{shared}\n{out[1][:150]}"
    out |= {11: None, 12: "", 13: " \n\t ", 14: "three short words", 15: "Three short words", 16: "same " * 300, 17: " ".join(prose(3, 5000))}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "host", "clash") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "a row without an id", None, None)], DDL).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DDL)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def repeats(units, size):
    """Which units lie in a run that also starts in an item with a smaller key."""
    first, gone = {}, {}
    for key in sorted(units):
        out = [False] * len(units[key])
        for i in range(len(out) - size + 1):
            if first.setdefault(tuple(units[key][i : i + size]), key) < key:
                out[i : i + size] = [True] * size
        gone[key] = out
    return gone


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    sets = {}
    for i, t in texts.items():
        w = [x.lower() for x in words(t)]
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicates_across_cells(spark, monkeypatch):
    """Chains of copies that only link to their neighbours, in a cluster cut into small cells."""
    from listing_engine.llm import near_duplicates as module

    monkeypatch.setattr(module, "CELL_SHINGLES", 400)
    text = prose(5, 130, 5000)
    rows = []
    for i in range(12):
        text = text[8:] + [f"new{i}x{j}" for j in range(8)]
        rows.append((i, " ".join(text)))
    found = module.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_repeated_words(docs, texts, no_docs):
    gone = repeats({i: words(t) for i, t in texts.items()}, 13)
    found = by_id(remove_repeated_words(docs))
    for i, t in texts.items():
        assert found[i].kept_text == " ".join(w for w, g in zip(words(t), gone[i]) if not g)
        assert sum(s.end - s.start for s in found[i].removed) == sum(gone[i])
    assert remove_repeated_words(no_docs).count() == 0


def test_repeated_bytes(docs, texts, no_docs):
    gone = repeats({i: (t or "").encode() for i, t in texts.items()}, 50)
    found = by_id(remove_repeated_bytes(docs))
    for i, t in texts.items():
        assert bytes(found[i].kept) == bytes(b for b, g in zip((t or "").encode(), gone[i]) if not g)
    assert remove_repeated_bytes(no_docs).count() == 0


def test_contamination(spark, docs, texts, no_docs):
    inside = words(texts[3])
    items = [("b", " ".join(inside[5:30]).replace("w", "W")), ("a", "short words"), ("c", "never seen anywhere"), ("d", None), ("e", "w1é")]
    items = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(find_contamination(docs, items))
    assert found[14]["items"] == ["a"] and found[14].n_hit == 2 and found[14].n_words == 3
    assert found[11].n_words == 0 and found[12]["items"] == []
    single = [i for i, w in enumerate(inside) if w == "w1é"]
    assert "b" in found[3]["items"] and found[3].n_hit == len({*range(5, 30), *single})
    assert find_contamination(no_docs, items).count() == 0


def test_line_chunks_keep_the_first_copy(spark, no_docs):
    shared = [" ".join(prose(50 + i, 20)) for i in range(30)]
    own = {i: [" ".join(prose(100 * i + j, 20)) for j in range(5)] for i in range(1, 5)}
    rows = [(i, "\n".join([*own[i][:3], *shared, *own[i][3:]]), "h", "q") for i in own] + [(9, None, None, None), (10, "", "h", "q")]
    found = by_id(remove_repeated_chunks(spark.createDataFrame(rows, DDL)))
    assert found[1].text == rows[0][1] and found[9].text is None and found[10].text == ""
    for i in (2, 3, 4):
        left = found[i].text.split("\n")
        assert found[i].removed_lines >= 15 and [x for x in left if x in own[i]] == own[i]
    assert remove_repeated_chunks(no_docs).count() == 0


def test_short_passages_of_lines_between_other_neighbours(spark):
    """Every repeated passage of two or more lines goes, whole, and nothing else; long and short lines."""
    for n_words in (20, 2):
        size = lambda n: n if n_words == 20 else n + 3
        rows, own = [], {}
        for n in range(2, 11):
            shared = [" ".join(prose(1000 * n + j, n_words, 9000)) for j in range(size(n))]
            for i in (n, 100 + n):
                own[i] = [" ".join(prose(100000 * n + 50 * i + j, 20, 9000)) for j in range(4)]
                rows.append((i, "\n".join([*own[i][:2], *shared, *own[i][2:]])))
        rows.append((500, "\n".join([own[2][0], *own[102], own[3][1]])))
        found = by_id(remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
        for n in range(2, 11):
            assert found[n].text == dict(rows)[n] and found[n].removed_lines == 0
            assert found[100 + n].text.split("\n") == own[100 + n] and found[100 + n].removed_lines == size(n)
        assert found[500].text.split("\n") == [own[2][0], own[3][1]]


def test_lines_repeated_within_a_document(spark):
    line = " ".join(prose(7, 20))
    rows = spark.createDataFrame([(1, "\n".join([line] * 3)), (2, "\n".join(["own", line, "other"])), (3, "\n".join([line] * 2))], "doc_id long, text string")
    assert {i: r.removed_lines for i, r in by_id(remove_repeated_chunks(rows)).items()} == {1: 0, 2: 0, 3: 2}


def test_host_rules(spark, docs, no_docs):
    bad = spark.createDataFrame([(100 + i, "## $$ %%", "junk.example", None) for i in range(200)] + [(999, " ".join(prose(9, 90)), "junk.example", None)], DDL)
    judged = judge_by_host(docs.union(bad))
    verdicts = {r.doc_id: r["quality"] for r in judged.collect()}
    assert verdicts[0].kept and verdicts[16].base_failed and verdicts[11].n_words == 0 and not verdicts[11].kept
    assert not verdicts[999].base_failed and not verdicts[999].kept and verdicts[999].host_rate > 0.8
    assert keep_passing_documents(docs).columns == docs.columns and keep_passing_documents(no_docs).count() == 0


def test_classifier_on_held_out_rows(spark, no_docs):
    good = [(2 * i, " ".join(prose(i, 60))) for i in range(60)]
    junk = [(2 * i + 1, " ".join(f"{w}$$$" for w in prose(i, 60))) for i in range(60)]
    rows = spark.createDataFrame([*good, *junk, (500, None), (501, "")], "doc_id long, text string")
    labels = rows.where("doc_id < 500").select("doc_id", (1 - F.col("doc_id") % 2).alias("label"))
    found = by_id(score_quality(rows, labels, F.col("doc_id") < 60))
    assert all((r.score > 0.5) == (i % 2 == 0) for i, r in found.items() if 60 <= i < 500)
    assert 0 <= found[500].score == found[501].score <= 1
    assert score_quality(no_docs, labels, F.lit(True)).count() == 0


def test_languages_and_spans(spark, no_docs):
    en, de = "the house with the garden and that thing over there ", "der schöne garten und das haus mit einer großen tür "
    rows = [(i, "en" if i % 2 else "de", (en if i % 2 else de) * 5) for i in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    odd = [(1, en * 3), (2, de * 3), (3, en * 4 + de * 3), (4, None), (5, "12 + 34 — …"), (6, "")]
    found = by_id(identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model))
    assert [found[i].lang for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    # Signs and digits are no letters, however many there are; letters of a script never learned are.
    signs = [(1, "。" * 60), (2, "× ÷ ٣٤٥ " * 40), (3, "१२३ — “”" * 30), (4, "。" * 60 + "字"), (5, "ж" * 60)]
    got = by_id(identify_languages(spark.createDataFrame(signs, "doc_id long, text string"), model))
    assert [got[i].lang == "und" for i in range(1, 6)] == [True, True, True, False, False]
    assert [s.lang for s in found[3].spans] == ["en", "de"] and abs(found[3].spans[1].start - 40) <= 1
    assert identify_languages(no_docs, model).count() == 0


def test_target_documents_score_lower(spark, docs, no_docs):
    cooking = [(i, "stir the soup and add the salt to the pan " * 2) for i in range(5)]
    ships = [(10 + i, "the ship left the port and met a storm at sea " * 2) for i in range(5)]
    rows = spark.createDataFrame([*cooking, *ships, (20, None)], "doc_id long, text string")
    found = by_id(score_by_domain(rows, rows.where("doc_id < 4")))
    assert found[4].score < min(found[i].score for i in range(10, 15)) and found[20].score is None
    assert score_by_domain(no_docs, no_docs).count() == 0


def test_pieces_equal_the_library_and_decode_exactly(spark, docs, texts, no_docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [(100, "  two  spaces \n\n tabs\t"), (101, "中文🙂 ====== 12345"), (102, "a ▁ mark"), (103, "aaaaaaaaaaaaaaaaaaaaaaa")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    for i, r in by_id(decode(encode(rows, path), path)).items():
        text = (texts | dict(odd))[i]
        assert r.text == text
        if text is not None and i != 102:
            assert r.pieces == library.encode(text)
    assert encode(no_docs, path).count() == 0
