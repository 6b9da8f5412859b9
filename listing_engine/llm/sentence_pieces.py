"""Encode texts into the pieces of a SentencePiece BPE vocabulary, and back.

Words that a batch of texts has in common are encoded once.  Words of equal length
form a matrix and are encoded together by a Viterbi pass over their character
positions: the hashes of all substrings that end at a position are looked up among
the sorted hashes of the pieces, and the best candidate is kept as the back pointer.
A candidate scores by its length if merging would have kept it apart from the piece
before it, and nothing otherwise.  Exactly one does at each position, so the path is
the one that merging pairs by rank, the definition of BPE, arrives at.

Words are first cut between characters that stand side by side in no piece, since
nothing merges there.  So a long text without spaces is many short words too.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import stage, table_path
from .textarrays import RollingHash, TextBlock, byte_values, mix, text_blocks

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_NEVER = np.int32(1 << 30)
_FACTOR = 0x9E3779B97F4A7C15
#: Bytes of text whose words are looked up at once.
PART_BYTES = 3 << 20
#: Bytes of new words that are encoded together; more would take more memory than they save time.
PASS_BYTES = 1 << 20
#: Characters of a word from which on it is encoded by itself; few words share such a length.
LONG_WORD = 64


class SortedKeys:
    """Sorted 64-bit keys with values; most keys that aren't there are ruled out by their high bits."""

    def __init__(self, keys: list[int], values: list[int]):
        order = np.argsort(np.array(keys, np.uint64))
        self.keys, self.values = np.array(keys, np.uint64)[order], np.array(values, np.int32)[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are there, by number, and their values."""
        rows = np.flatnonzero(self.seen[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
        there = self.keys[at] == keys[rows]
        return rows[there], self.values[at[there]]


@dataclass
class Vocabulary:
    """Pieces by the hash of their characters, and how merging builds them."""

    pieces: SortedKeys
    rank: np.ndarray  # by id; when a merge makes the piece, -1 for single characters
    left: np.ndarray  # by id; the two pieces that the merge joins
    right: np.ndarray
    pairs: SortedKeys  # the rank of the piece that two ids join to
    longest: int
    ids: dict[str, int]
    neighbours: SortedKeys  # two characters that stand side by side in a piece
    text: np.ndarray  # the bytes of all pieces, one after another
    text_ends: np.ndarray
    bytes_from: int  # the id of byte 0


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file of the BPE kind with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in numbers]
    plain = {p: i for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    places = {i: n for n, i in enumerate(sorted(plain.values(), key=lambda i: -model.get_score(i)))}
    rank, left, right = np.full(len(pieces), -1, np.int32), np.full(len(pieces), -1, np.int32), np.full(len(pieces), -1, np.int32)
    reached, pairs = {}, {}
    for piece, i in plain.items():
        if len(piece) == 1:
            reached[piece] = i
            continue
        for cut in range(1, len(piece)):
            if piece[:cut] in plain and piece[cut:] in plain:
                pairs[plain[piece[:cut]] << 32 | plain[piece[cut:]]] = places[i]
        parts = list(piece)
        while len(parts) > 2:
            joined = [places.get(plain.get(a + b), _NEVER) for a, b in zip(parts, parts[1:])]
            if (best := min(joined)) == _NEVER:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2 and parts[0] in plain and parts[1] in plain:
            reached[piece] = i
            rank[i], left[i], right[i] = places[i], plain[parts[0]], plain[parts[1]]
    neighbours = np.array(sorted({ord(a) << 32 | ord(b) for piece in reached for a, b in zip(piece, piece[1:])}), np.uint64)
    first_byte = next(i for i in numbers if model.is_byte(i))
    raw = [bytes([i - first_byte]) if model.is_byte(i) else pieces[i].replace(SPACE, " ").encode() if pieces[i] in plain else b"" for i in numbers]
    return Vocabulary(
        SortedKeys([_hash_of(p) for p in reached], list(reached.values())), rank, left, right,
        SortedKeys(mix(np.array(list(pairs), np.uint64)), list(pairs.values())), max(map(len, reached)),
        reached, SortedKeys(mix(neighbours), [0] * len(neighbours)),
        np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), first_byte,
    )


def _hash_of(piece: str) -> np.uint64:
    value = 0
    for char in piece:
        value = (value * _FACTOR + ord(char) + 1) % (1 << 64)
    return mix(np.array([value], np.uint64))[0]


def _stay_apart(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging keeps pieces a and b, side by side, as they are.

    Takes the merges back, the latest first.  If the parts that then touch form a
    piece whose merge comes before the merge just taken back, merging would have
    joined them instead.
    """
    keys, back = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
    a, b = keys >> 32, keys & 0xFFFFFFFF
    apart, open_ = np.ones(len(keys), bool), np.arange(len(keys))
    until_a, until_b = np.full(len(keys), _NEVER), np.full(len(keys), _NEVER)
    while len(open_):
        rank = np.full(len(a), _NEVER)
        joins, ranks = v.pairs.find(mix((a << 32 | b).astype(np.uint64)))
        rank[joins] = ranks
        joined = (rank < until_a) & (rank <= until_b)
        apart[open_[joined]] = False
        go = ~joined & ((v.rank[a] >= 0) | (v.rank[b] >= 0))
        open_, a, b, until_a, until_b = open_[go], a[go], b[go], until_a[go], until_b[go]
        later = v.rank[a] > v.rank[b]
        until_a, until_b = np.where(later, v.rank[a], until_a), np.where(later, until_b, v.rank[b])
        a, b = np.where(later, v.right[a], a), np.where(later, b, v.left[b])
    return apart[back]


def _encode_equal(v: Vocabulary, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that end at each position of the best path, or -1, and characters without a piece, as -2."""
    n, length = chars.shape
    codes = chars.T.astype(np.uint64, order="C") + np.uint64(1)
    last, size = np.full((n, length + 1), -1, np.int32), np.ones((n, length + 1), np.int32)
    for end in range(1, length + 1):
        value = np.zeros(n, np.uint64)
        best = np.zeros(n, np.int32)
        for width in range(1, min(end, v.longest) + 1):
            value += codes[end - width] * np.uint64(pow(_FACTOR, width - 1, 1 << 64))
            rows, pieces = v.pieces.find(mix(value))
            before = last[rows, end - width]
            fits = before < 0
            fits[~fits] = _stay_apart(v, before[~fits], pieces[~fits])
            rows, pieces = rows[fits], pieces[fits]
            best[rows], last[rows, end] = width, pieces
        last[best == 0, end] = -2
        size[:, end] = np.maximum(best, 1)
    on_path, at = np.zeros((n, length + 1), bool), np.full(n, length)
    rows = np.arange(n)
    while len(rows):
        on_path[rows, at] = True
        at = at - size[rows, at]
        rows, at = rows[at > 0], at[at > 0]
    return last[:, 1:], on_path[:, 1:]


def _encode_long(v: Vocabulary, chars: np.ndarray, stays_apart: Callable[[int, int], bool]) -> tuple[np.ndarray, np.ndarray]:
    """The same for one long word, whose positions have no other words to share a pass with."""
    text = np.minimum(chars, 0x10FFFF).astype(np.uint32).tobytes().decode("utf-32-le")
    last, size = [-1], [0]
    for end in range(1, len(text) + 1):
        for width in range(1, min(end, v.longest) + 1):
            piece, before = v.ids.get(text[end - width : end]), last[end - width]
            if piece is not None and (before < 0 or stays_apart(before, piece)):
                break
        else:
            piece, width = -2, 1
        last.append(piece)
        size.append(width)
    on_path, at = np.zeros((1, len(text) + 1), bool), len(text)
    while at:
        on_path[0, at] = True
        at -= size[at]
    return np.array([last[1:]], np.int32), on_path[:, 1:]


def _cut_between_pieces(v: Vocabulary, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the parts that words fall into where no piece can cross, and where each word's parts begin and end."""
    new = np.ones(len(chars) + 1, bool)
    joined, _ = v.neighbours.find(mix(chars[:-1].astype(np.uint64) << np.uint64(32) | chars[1:]))
    new[joined + 1] = False
    limits = np.concatenate([[0], np.cumsum(lengths)])
    new[limits] = True
    starts = np.flatnonzero(new)
    return np.diff(starts), np.searchsorted(starts, limits)


def encode_words(v: Vocabulary, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of words, given as their joined UTF-8 bytes and the size of each; and where each word's ids begin and end."""
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lengths = np.diff(np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[np.concatenate([[0], np.cumsum(sizes)])])
    # A space becomes the mark that stands for it; that mark itself has no piece and is spelt in bytes.
    chars = np.where(chars == 0x20, ord(SPACE), np.where(chars == ord(SPACE), 0x110000, chars)).astype(np.uint32)
    lengths, parts_of = _cut_between_pieces(v, chars, lengths)
    starts = np.cumsum(lengths) - lengths
    stays_apart = lru_cache(1 << 20)(lambda a, b: bool(_stay_apart(v, np.array([a]), np.array([b]))[0]))
    word, place, ids = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        for part in np.array_split(same, len(same) if length > LONG_WORD else -(-len(same) * length // 2_000_000)):
            matrix = chars[starts[part][:, None] + np.arange(length)]
            last, path = _encode_long(v, matrix[0], stays_apart) if length > LONG_WORD else _encode_equal(v, matrix)
            row, at = np.nonzero(path)
            found = last[row, at]
            for r, p in zip(row[found == -2], at[found == -2]):
                char = SPACE if matrix[r, p] == 0x110000 else chr(matrix[r, p])
                spelt = np.frombuffer(char.encode(), np.uint8).astype(np.int32) + v.bytes_from
                word.append(np.full(len(spelt), part[r]))
                place.append(np.full(len(spelt), p))
                ids.append(spelt)
            word.append(part[row[found >= 0]])
            place.append(at[found >= 0])
            ids.append(found[found >= 0])
    word, place, ids = map(np.concatenate, (word, place, ids))
    order = np.lexsort((place, word))
    return ids[order], np.searchsorted(word[order], parts_of)


def _take_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the given ranges of values; also the running total of their lengths."""
    sizes = ends - starts
    totals = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - totals[:-1], sizes) + np.arange(totals[-1])], totals


def _cut_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some texts, each with a space before it; where words start and end; each text's range of words.

    No piece goes on after a space run's end into the next run, nor across a line
    break, so a word is a run of spaces with what follows it, or a single line break.
    """
    filled = np.diff(block.offsets) > 0
    data = np.insert(block.data, block.offsets[:-1][filled], 0x20)
    limits = block.offsets + np.concatenate([[0], np.cumsum(filled)])
    space, line = data == 0x20, data == 0x0A
    new = line.copy()
    new[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    new[limits[:-1][filled]] = True
    starts = np.flatnonzero(new)
    return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, limits)


class WordCodes:
    """Piece ids of the words that a task has met so far; it starts afresh once they are too many."""

    def __init__(self, vocabulary: Vocabulary, most: int = 500_000):
        self.vocabulary, self.most = vocabulary, most
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Piece ids of each text, for a few texts at a time.

        New words of all these texts are encoded together, since few long passes cost
        less than many short ones.  A text gets a leading space, as the vocabulary expects,
        unless it is empty.
        """
        if len(self.hashes) > self.most:
            self.__init__(self.vocabulary, self.most)
        parts, new, sizes = [], [np.empty(0, np.uint8)], [np.empty(0, np.int64)]
        for block in text_blocks(texts, PART_BYTES):
            data, starts, ends, offsets = _cut_words(block)
            hashes = RollingHash(byte_values(data)).spans(starts, ends)
            distinct, first = np.unique(hashes, return_index=True)
            at = np.searchsorted(self.hashes, distinct)
            unknown = np.append(self.hashes, 0)[at] != distinct
            unknown |= at == len(self.hashes)
            first = first[unknown]
            new.append(_take_ranges(data, starts[first], ends[first])[0])
            sizes.append(ends[first] - starts[first])
            self.places = np.insert(self.places, at[unknown], len(self.hashes) + np.arange(len(first)))
            self.hashes = np.insert(self.hashes, at[unknown], distinct[unknown])
            parts.append((hashes, offsets))
        new, sizes = np.concatenate(new), np.concatenate(sizes)
        limits = np.cumsum(sizes)
        for part in np.split(np.arange(len(sizes)), np.searchsorted(limits, np.arange(PASS_BYTES, len(new), PASS_BYTES))):
            if len(part):
                ids, ends = encode_words(self.vocabulary, new[limits[part[0]] - sizes[part[0]] : limits[part[-1]]], sizes[part])
                self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])
                self.ids = np.concatenate([self.ids, ids])
        for hashes, offsets in parts:
            word = self.places[np.searchsorted(self.hashes, hashes)]
            ids, totals = _take_ranges(self.ids, self.ends[word], self.ends[word + 1])
            yield pa.ListArray.from_arrays(pa.array(totals[offsets], pa.int32()), pa.array(ids, pa.int32()))


def decode_ids(v: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The text that each list of piece ids stands for."""
    offsets = ids.offsets.to_numpy()
    flat = ids.values.to_numpy()[offsets[0] : offsets[-1]]
    data, totals = _take_ranges(v.text, v.text_ends[flat], v.text_ends[flat + 1])
    starts, ends = totals[offsets[:-1] - offsets[0]], totals[offsets[1:] - offsets[0]]
    data = data.tobytes()
    return pa.array([data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(starts, ends)], pa.string())


def encode(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts with the vocabulary in a SentencePiece model file.

    Ids are those of the SentencePiece library, except that the mark which stands for
    a space there, if a text has it, is kept apart from a space.

    Returns one row per input row: doc_id, pieces (ids; empty for an empty text, NULL
    for a NULL text) and n_pieces.
    """
    v = read_vocabulary(vocabulary)

    def encode_batches(batches):
        codes = WordCodes(v)
        for batch in batches:
            first = 0
            for ids in codes.encode(batch.column(1)):
                rows = batch.slice(first, len(ids))
                first += len(ids)
                pieces = pc.if_else(rows.column(1).is_null(), None, ids)
                yield pa.RecordBatch.from_arrays([rows.column(0), pieces, pc.list_value_length(ids).cast(pa.int64())], ["doc_id", "pieces", "n_pieces"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode_batches, f"doc_id {kind}, pieces array<int>, n_pieces long")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add to rows with ``pieces`` the text they stand for; the exact inverse of ``encode``."""
    v = read_vocabulary(vocabulary)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        parts, rows = [], max(1, int(len(ids) * 500_000 / max(len(ids.flatten()), 1)))
        for first in range(0, len(ids), rows):
            part = ids.slice(first, rows)
            parts.append(pc.if_else(part.is_null(), None, decode_ids(v, part.fill_null([]))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn("text", text_of("pieces"))


def default_vocabulary() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as vocabulary ids, with a checksum of the text decoded from them."""
    return encoded_with_checksum(spark.read.parquet(table_path(root, "documents")), default_vocabulary())


def encoded_with_checksum(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode documents, and decode them again to give the checksum of what the ids stand for.

    The ids are written in between, so a task holds one Python worker at a time, not one
    for each direction, and a lost executor doesn't make texts be encoded again.
    """
    decoded = decode(stage(encode(docs, vocabulary), "piece-ids"), vocabulary)
    return decoded.select("doc_id", "n_pieces", "pieces", F.sha2("text", 256).alias("decoded_sha256"))
