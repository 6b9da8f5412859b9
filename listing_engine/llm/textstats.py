"""Counts over whole texts that quality rules and classifiers work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .textarrays import RollingHash, TextBlock, find_words, mix, text_blocks, word_hashes

_LINE_BYTES = np.ones(256, bool)
_LINE_BYTES[0x0A] = False


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_CLASSES = {
    "n_symbols": _bytes_in("#*$%&|<>"),
    "n_upper": _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _bytes_in("0123456789"),
    "n_stops": _bytes_in(".,;:?"),
    "n_exclaims": _bytes_in("!"),
}

COUNTS = ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", *_CLASSES)
COUNTS_TYPE = pa.struct([(name, pa.int64()) for name in COUNTS])
COUNTS_DDL = ", ".join(f"{name} long" for name in COUNTS)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their text, and which equal any other."""
    _, first, item, counts = np.unique(mix(hashes + mix(owner.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(hashes), bool)
    again[first] = False
    return again, counts[item] > 1


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """All counts of ``COUNTS`` for each text of a block.

    Words lie between ASCII white space.  ``word_chars`` counts code points in words;
    ``n_lines`` and ``n_dup_lines`` count lines with a word, and those that equal an
    earlier one; ``n_repeat_words`` counts words inside any run of three words that
    the text has at least twice; ``n_distinct_words`` counts different words.
    """
    words, numbers = find_words(block), np.arange(len(block))
    hashes, owner = word_hashes(block, words), np.repeat(numbers, words.counts)
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    code_point = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (block.data & 0xC0 != 0x80)

    lines = find_words(block, _LINE_BYTES)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owner = np.repeat(numbers, lines.counts)[filled]
    line_again = _repeats(word_hashes(block, lines)[filled], line_owner)[0]

    runs = np.flatnonzero(words.left() >= 3)
    repeated = runs[_repeats(RollingHash(hashes).windows(3)[runs], owner[runs])[1]]
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[repeated + i] = True
    out = {
        "n_words": words.counts,
        "word_chars": _per_text(code_point, block.offsets),
        "n_lines": np.bincount(line_owner, minlength=len(block)),
        "n_dup_lines": np.bincount(line_owner[line_again], minlength=len(block)),
        "n_repeat_words": np.bincount(owner[covered], minlength=len(block)),
        "n_distinct_words": np.bincount(owner[~_repeats(hashes, owner)[0]], minlength=len(block)),
    }
    return out | {name: _per_text(table[block.data], block.offsets) for name, table in _CLASSES.items()}


def counts_of(text: Column) -> Column:
    """The counts of a text as one struct column; 0 everywhere for NULL."""

    @F.arrow_udf(f"struct<{COUNTS_DDL}>")
    def count(texts: pa.Array) -> pa.Array:
        parts = [text_counts(block) for block in text_blocks(texts)]
        columns = [np.concatenate([x[name] for x in parts]) if parts else np.empty(0, np.int64) for name in COUNTS]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], fields=list(COUNTS_TYPE))

    return count(text.cast("string"))
