import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from listing_engine.llm import packing
from listing_engine.llm.packing import default_tokenizer, pack_documents
from tests.conftest import data_dir


def check(rows, docs, window):
    """Each text comes back from its pieces, and sequences are full."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    want = sorted((-1 if i is None else i, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2) for i, text in docs)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[-1 if r.doc_id is None else r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = []
    for name, parts in pieces.items():
        parts.sort()
        ids = []
        for start, piece, total in parts:
            assert start == len(ids)
            ids += piece
            assert len(ids) <= total
        assert len(ids) == parts[0][2]
        got.append((name, *ids))
    assert sorted(got) == want
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert all(size <= window and size & (size - 1) == 0 for size in sizes)
    return sequences, sizes


def test_every_token_is_in_one_piece_and_no_sequence_is_padded(spark):
    stored = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    odd = [(None, "no id"), (-1000, None), (-1001, ""), (-1002, "a"), (-1003, "é" * 3000 + " ½ \u0085x <|endoftext|> 's'T"), (-1004, "oné ́two " * 5000)]
    docs = stored.union(spark.createDataFrame(odd, stored.schema)).withColumn("start", stored["doc_id"] * 0)
    rows = pack_documents(docs, default_tokenizer()).collect()
    _, sizes = check(rows, [(r.doc_id, r.text) for r in docs.collect()], 4096)
    assert sizes.count(4096) >= sum(sizes) // 4096 - spark.sparkContext.defaultParallelism * 3


def test_texts_on_one_subject_share_a_window(spark):
    # Made up for the test: two subjects that alternate by id.
    words = [[f"{subject}{i:02}" for i in range(40)] for subject in ("alpha", "omega")]
    rng = np.random.default_rng(3)
    texts = [(i, " ".join(rng.choice(words[i % 2], 30))) for i in range(200)]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), default_tokenizer(), window=512).collect()
    sequences, _ = check(rows, texts, 512)
    subjects = defaultdict(lambda: [0, 0])
    for r in rows:
        subjects[r.sequence_id][r.doc_id % 2] += r.length
    assert sum(max(x) for x in subjects.values()) > 0.9 * sum(sum(x) for x in subjects.values())


def test_shards_of_any_size_hold_all_tokens():
    rng = np.random.default_rng(5)
    documents = [np.append(rng.integers(3, 900, rng.integers(0, 700)), 2) for _ in range(300)]
    weights = packing.Weights(np.ones(1000), np.ones(1000), 350.0)
    pieces, rest = packing._pack_shard(documents, [0] * 300, weights, 256, last=False)
    held = sum(end - start for _, start, end, _, _ in pieces)
    left = sum(len(documents[i]) - start for i, start in rest)
    assert held % 256 == 0 and left < 256 and held + left == sum(map(len, documents))


def test_ids_equal_the_tokenizers():
    # Words that end in stops, hold capitals beyond ASCII, marks that join their neighbours, digits and signs.
    texts = ["It's Reier. Élan, ÅNGSTRÖM!! e\u0301te\u0301 x.y... 12,5% (a).", "İstanbul, ΣΑΣ. ß ﬁn Ǆ; K 日本語。", "...", "a" * 70 + "?", None, "don't 's'll? ½."]
    encoder = packing.WordIds(default_tokenizer())
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
        assert got == [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_only_words_beyond_a_to_z_are_normalized(monkeypatch):
    encoder, normalized = packing.WordIds(default_tokenizer()), []
    encode_all = packing._encode_all

    def watched(tokenizer, texts):
        if tokenizer is encoder.tokenizer:
            normalized.extend(texts)
        return encode_all(tokenizer, texts)

    monkeypatch.setattr(packing, "_encode_all", watched)
    text = "Plain words, élan and señora; then signs### &&&, x,### PLAIN! words"
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(" ".join(normalized).split()) == {"élan", "señora", ",", ";", "!", "signs###", "&&&,", "x,###"}


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_copies_and_repeated_rows(spark):
    copies = 50
    texts = [(7, "the same text in every row")] * copies + [(i, "the same text in every row") for i in range(copies)]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), default_tokenizer(), window=64).collect()
    assert sum(r.length for r in rows) == 2 * copies * rows[0].doc_tokens
