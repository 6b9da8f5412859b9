"""Pack documents into training sequences so that related texts share a window.

Every document becomes ids of a tokenizer file and an end mark.  A document is first
sent to where others go that share its rarest word, so an index shard holds texts
that have something to say to each other.  In a shard, the document at hand is the seed of
a window: an inverted index with BM25 weights ranks the unused documents by the words
they share with it, and the best ones fill the window one after the other.  The one that
doesn't fit is cut there, and its rest is the next seed.

Windows are therefore full.  What is left in the end, less than one window for each
partition, goes into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import stage, table_path

WINDOW_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

#: A shard of the index ends with the document that brings it to one of these sizes.
SHARD_TOKENS = 2_000_000
SHARD_DOCUMENTS = 5_000

#: A seed looks for neighbours by this many of its most telling words.
QUERY_WORDS = 25
#: The usual BM25 settings: how soon a repeated word stops to count, and how much long texts are marked down.
SATURATION, LENGTH_PENALTY = 1.2, 0.75

#: Documents gather by their rarest word among those that at least this share of all documents has.
GATHERING_SHARE = 0.001

#: Documents whose words are counted together.
COUNTED_DOCUMENTS = 1_000

#: Words whose ids a worker keeps at once.
MOST_WORDS = 2_000_000


class Codes:
    """The ids of strings, found by ``encode`` when a string is first met."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.strings = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def ids_of(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in a row, and where those of each begin and end."""
        coded = strings.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.strings).fill_null(-1).to_numpy(zero_copy_only=False).copy()
        new = coded.dictionary.filter(pa.array(place < 0))
        if len(new):
            ids, ends = self.encode(new)
            place[place < 0] = np.arange(len(self.strings), len(self.strings) + len(new))
            self.strings = pa.concat_arrays([self.strings, new])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return _take(self.ids, self.ends, place[coded.indices.to_numpy()])


class WordIds:
    """The ids of whole texts, each different word being encoded once.

    The tokenizer never joins characters across white space, nor letters with others, so the
    ids of a text are those of its words and of the stops behind them in a row.  Marks
    such as an end of text are ordinary text if a document has them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Words of a to z are the same to the model before and after the text is normalized.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.parts = Codes(self._encode_parts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as a part before the stops at their end, and the stops."""
        words = pc.ascii_lower(words)
        stems = pc.utf8_rtrim(words, characters=".,;:!?")
        stopped = pc.and_(pc.utf8_is_alpha(stems), pc.not_equal(stems, words))
        stops = pc.replace_substring_regex(words.filter(stopped), r"(?s)^.*?([.,;:!?]*)$", r"\1")
        both = pa.concat_arrays([pc.if_else(stopped, stems, words), stops])
        # The stops of a word come right after its stem.
        stopped = stopped.to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(1 + stopped))
        order = np.empty(len(both), np.int64)
        order[ends[:-1]] = np.arange(len(words))
        order[ends[1:][stopped] - 1] = np.arange(len(words), len(both))
        ids, part_ends = _take(*self.parts.ids_of(both), order)
        return ids, part_ends[ends]

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode parts of words, those of letters many at a time."""
        plain, lettered = pc.ascii_is_alpha(parts), pc.utf8_is_alpha(parts)
        kinds = np.where(plain, 0, np.where(lettered, 1, 2))
        found = [
            self._encode_lettered(self.plain, parts.filter(plain).to_pylist()),
            self._encode_lettered(self.tokenizer, parts.filter(pa.array(kinds == 1)).to_pylist()),
            _encode_all(self.tokenizer, parts.filter(pa.array(kinds == 2)).to_pylist()),
        ]
        ends = np.cumsum(np.concatenate([[0], *(np.diff(ends) for _, ends in found)]))
        return _take(np.concatenate([ids for ids, _ in found]), ends, np.argsort(np.argsort(kinds, kind="stable")))

    def _encode_lettered(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of letters in rows: each ends with its only id that ends a word."""
        ids = _encode_all(tokenizer, [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)])[0]
        ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        return (ids, ends) if len(ends) == len(words) + 1 else _encode_all(self.tokenizer, words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and ends; NULL counts as empty."""
        if len(self.parts.strings) > MOST_WORDS:
            self.parts.forget()
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        ids, ends = _take(*self._encode_words(coded.dictionary), coded.indices.to_numpy())
        return ids, ends[np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))]


def _encode_all(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return np.array(list(chain.from_iterable(encoded)), np.int32), np.cumsum([0, *map(len, encoded)])


def _take(values: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given groups in a row, and where each begins and ends; group i lies between two of ``ends``."""
    sizes = ends[groups + 1] - ends[groups]
    totals = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(totals[-1]) + np.repeat(ends[groups] - totals[:-1], sizes)], totals


def _distinct_ids(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents by number, the different ids of each in ascending order, and how often each occurs."""
    small = len(documents) <= 1 << 16 and all(ids.itemsize == 2 for ids in documents)
    kind, bits = (np.uint32, 16) if small else (np.uint64, 32)
    keys = np.repeat(np.arange(len(documents), dtype=kind) << kind(bits), [len(ids) for ids in documents])
    keys |= np.concatenate(documents).astype(kind)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    found = keys[first]
    return (found >> kind(bits)).astype(np.int64), (found & kind((1 << bits) - 1)).astype(np.int64), np.diff(first, append=len(keys))


@lru_cache(1)
def _encoder(tokenizer: str) -> WordIds:
    """One for each worker, whose later tasks then know the words of earlier ones."""
    return WordIds(tokenizer)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """(doc_id, ids): each text's ids and the end mark, as unsigned 32-bit numbers in few bytes."""

    def encode(batches):
        encoder = _encoder(tokenizer)
        for whole in batches:
            for batch in _parts(whole):
                ids, ends = encoder.encode(batch.column(1))
                rows = [_pack(np.append(ids[a:b], end_id)) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary")


def _parts(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about 8 MB of text."""
    sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(first, last - first)
        first = last


def _pack(ids: np.ndarray) -> bytes:
    """Ids in 16 bits, or in 32 behind an odd byte if one needs them."""
    return ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\0" + ids.astype("<u4").tobytes()


def _unpack(data) -> np.ndarray:
    return np.frombuffer(data, "<u4", offset=1) if len(data) % 2 else np.frombuffer(data, "<u2")


@dataclass
class Weights:
    """What BM25 knows of the whole corpus: how telling each id is, and the mean length of a document.

    ``gathering`` is 0 for ids that too few documents have to fill a shard, and else the same as ``telling``.
    """

    telling: np.ndarray
    gathering: np.ndarray
    mean_length: float


def corpus_weights(tokens: DataFrame) -> Weights:
    """Count the documents that have each id; there is one number for each id of the vocabulary."""

    def count(batches):
        counts, size, n = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            for first in range(0, len(batch), COUNTED_DOCUMENTS):
                documents = [_unpack(data.as_buffer()) for data in batch.column(0).slice(first, COUNTED_DOCUMENTS)]
                found = np.bincount(_distinct_ids(documents)[1], minlength=len(counts))
                found[: len(counts)] += counts
                counts, size, n = found, size + sum(map(len, documents)), n + len(documents)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *there], pa.int64()), pa.array([size, n, *counts[there]], pa.int64())], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(rows["id"], rows["n"]))
    n = found.get(-1, 0)
    documents = np.zeros(max(found, default=-1) + 1)
    for i, count_of in found.items():
        if i >= 0:
            documents[i] = count_of
    telling = np.log(1 + (n - documents + 0.5) / (documents + 0.5))
    return Weights(telling, np.where(documents >= n * GATHERING_SHARE, telling, 0), found.get(-2, 0) / max(n, 1))


class Shard:
    """An inverted index over some documents, and which of them no window has yet."""

    def __init__(self, documents: list[np.ndarray], weights: Weights):
        owner, ids, n = _distinct_ids(documents)
        lengths = np.array([len(x) for x in documents])
        slow = SATURATION * (1 - LENGTH_PENALTY + LENGTH_PENALTY * lengths / weights.mean_length)
        weight = weights.telling[ids] * n * (SATURATION + 1) / (n + slow[owner])
        # The words of each document, and for each word the documents that have it.
        self.words, self.telling, self.words_end = ids, weight, np.searchsorted(owner, np.arange(len(documents) + 1))
        order = np.argsort(ids, kind="stable")
        self.documents, self.weights = owner[order], weight[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(ids))])
        self.unused = np.ones(len(documents), bool)
        self.first = 0

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents, those with the highest score for the seed's words first, and then all others."""
        own = slice(self.words_end[seed], self.words_end[seed + 1])
        ids, weight = self.words[own], self.telling[own]
        if len(ids) > QUERY_WORDS:
            ids = ids[np.argpartition(-weight, QUERY_WORDS)[:QUERY_WORDS]]
        spans = [slice(self.ends[i], self.ends[i + 1]) for i in ids]
        found = np.concatenate([self.documents[span] for span in spans])
        scores = np.bincount(found, np.concatenate([self.weights[span] for span in spans]), len(self.unused))
        alike = np.flatnonzero((scores > 0) & self.unused)
        yield from alike[np.argsort(-scores[alike], kind="stable")].tolist()
        yield from self.others()

    def others(self) -> Iterator[int]:
        while self.first < len(self.unused):
            if self.unused[self.first]:
                yield self.first
            else:
                self.first += 1


def _pack_shard(documents: list[np.ndarray], starts: list[int], weights: Weights, window: int, last: bool) -> tuple[list[tuple], list[tuple]]:
    """Fill windows from documents, each from its start on.

    Returns the pieces (document, start, end, sequence, offset) and what is left
    (document, start): less than a window, or nothing in the last shard.
    """
    shard, pieces, sequence = Shard(documents, weights), [], 0
    left = sum(len(ids) - start for ids, start in zip(documents, starts))
    cut = None  # the document whose rest comes next, and where it starts
    while left >= window or (last and left):
        size = window if left >= window else 1 << (left.bit_length() - 1)
        seed, start = cut or ((first := next(shard.others())), starts[first])
        cut, offset, ranked = None, 0, None
        while True:
            shard.unused[seed] = False
            end = min(len(documents[seed]), start + size - offset)
            pieces.append((seed, start, end, sequence, offset))
            offset += end - start
            if end < len(documents[seed]):
                cut = (seed, end)
            if offset == size:
                break
            ranked = ranked or shard.neighbours(seed)
            seed = next(ranked)
            start = starts[seed]
        sequence += 1
        left -= size
    rest = ([cut] if cut else []) + [(int(i), starts[i]) for i in np.flatnonzero(shard.unused)]
    return pieces, rest


def _with_subject(tokens: DataFrame, weights: Weights) -> DataFrame:
    """Add the id by which each document gathers with others, and a checksum of its ids."""

    @F.arrow_udf("int")
    def subject(column: pa.Array) -> pa.Array:
        documents = (_unpack(data.as_buffer()) for data in column)
        return pa.array([int(ids[weights.gathering[ids].argmax()]) for ids in documents], pa.int32())

    return tokens.select("doc_id", "ids", subject("ids").alias("subject"), F.crc32("ids").alias("version"))


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all texts into sequences of ``window`` tokens.

    Returns one row per piece of a document: doc_id, start (the document's tokens before
    it), length, ids (unsigned little-endian 32-bit numbers), doc_tokens (with the end
    mark), sequence_id and offset (the place in the sequence).  Every token lies in exactly
    one piece, and a sequence has no gaps.  All sequences are full, except that those with
    the last tokens of a partition have a lower power of two as their length.

    NULL and empty texts consist of the end mark alone.  Rows that are equal or share a
    doc_id are packed one by one, and so are rows without one.
    """
    tokens = stage(token_ids(docs, tokenizer, end_id, doc_id, text), "token-ids")
    weights = corpus_weights(tokens)
    # The ids of documents tell apart what many have in common, so no word fills one partition.
    order = ["subject", "doc_id", "version"]
    sorted_tokens = _with_subject(tokens, weights).repartitionByRange(*order).sortWithinPartitions(*order)

    def pack(batches):
        sequence = TaskContext.get().partitionId() << 40
        waiting, size = [], 0

        def flush(last: bool):
            nonlocal sequence, waiting, size
            names, documents, starts = zip(*waiting)
            pieces, rest = _pack_shard(documents, starts, weights, window, last)
            if pieces:
                document, start, end, number, offset = zip(*pieces)
                columns = {
                    "doc_id": pa.array([names[i] for i in document], kind),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(np.subtract(end, start), pa.int64()),
                    "ids": pa.array([documents[i][a:b].astype("<u4").tobytes() for i, a, b in zip(document, start, end)], pa.binary()),
                    "doc_tokens": pa.array([len(documents[i]) for i in document], pa.int64()),
                    "sequence_id": pa.array(np.array(number, np.int64) + sequence),
                    "offset": pa.array(offset, pa.int64()),
                }
                sequence += number[-1] + 1
                yield pa.RecordBatch.from_pydict(columns)
            waiting = [(names[i], documents[i], start) for i, start in rest]
            size = sum(len(ids) - start for _, ids, start in waiting)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.append((name, _unpack(data.as_buffer()), 0))
                size += len(waiting[-1][1])
                if size >= SHARD_TOKENS or len(waiting) >= SHARD_DOCUMENTS and size >= window:
                    yield from flush(last=False)
        if waiting:
            yield from flush(last=True)

    kind_name = tokens.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind_name}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return sorted_tokens.select("doc_id", "ids").mapInArrow(pack, schema)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """In which training sequence, and where in it, is each part of each document?"""
    pieces = pack_documents(spark.read.parquet(table_path(root, "documents")), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
