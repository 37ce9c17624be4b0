"""Counts of a text from one pass of a finite-state transducer over its UTF-8 bytes.

Two tables drive the pass. One gives the class of each byte, the other what a byte of
that class does when it follows a byte inside or outside a word: start or end a word,
count as a code point, a capital or a symbol. The words that it marks go into a hash
table, in which words of the same text meet; a word that finds its place taken is
compared byte by byte with the word there, and moves on if they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that are looked at together.
BLOCK_BYTES = 1 << 19
SYMBOLS = b"#$%&*|"
WHITE = b" \t\n\v\f\r"
_FIELDS = "n_words long, n_distinct long, n_chars long, n_capitals long, n_symbols long"

# Byte classes: white space, word bytes (with capitals and symbols apart), and bytes that continue a code point.
_WHITE, _OTHER, _CAPITAL, _SYMBOL, _CONTINUES = range(5)
# What the transducer puts out, as bits.
_STARTS, _ENDS, _CHAR, _IS_CAPITAL, _IS_SYMBOL = (1 << i for i in range(5))

_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[list(WHITE)] = _WHITE
_CLASSES[ord("A"):ord("Z") + 1] = _CAPITAL
_CLASSES[list(SYMBOLS)] = _SYMBOL
_CLASSES[0x80:0xC0] = _CONTINUES
#: Output for each state (0 outside a word, 1 inside) and byte class.
_OUTPUTS = np.array([
    [_CHAR, _CHAR | _STARTS, _CHAR | _STARTS | _IS_CAPITAL, _CHAR | _STARTS | _IS_SYMBOL, _STARTS],
    [_CHAR | _ENDS, _CHAR, _CHAR | _IS_CAPITAL, _CHAR | _IS_SYMBOL, 0]], np.uint8)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def transduce(data: np.ndarray) -> np.ndarray:
    """Output of each byte; the bytes start outside a word."""
    classes = _CLASSES[data]
    inside = np.concatenate([[False], classes[:-1] != _WHITE]).view(np.uint8)
    return _OUTPUTS[inside, classes]


class WordTable:
    """Words as spans of one byte string, which ends in at least eight bytes of padding."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, texts: np.ndarray):
        self.starts, self.sizes, self.texts = starts, sizes, texts
        self._eights = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))

    def _piece(self, words: np.ndarray, at: int) -> np.ndarray:
        """Eight bytes of each word from ``at`` on, zeros after its end."""
        left = np.minimum(self.sizes[words] - at, 8).astype(np.uint64)
        return self._eights[self.starts[words] + at] & (~np.uint64(0) >> ((np.uint64(8) - left) * np.uint64(8)))

    def hashes(self) -> np.ndarray:
        found = (self.texts.astype(np.uint64) + np.uint64(1)) * _SPREAD
        at, words = 0, np.arange(len(self.starts))
        while len(words):
            mixed = (found[words] ^ self._piece(words, at)) * _SPREAD
            found[words] = mixed ^ (mixed >> np.uint64(29))
            at += 8
            words = words[self.sizes[words] > at]
        return found

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words are equal and of the same text, compared byte by byte."""
        equal = (self.sizes[a] == self.sizes[b]) & (self.texts[a] == self.texts[b])
        at, open_ = 0, np.flatnonzero(equal)
        while len(open_):
            matches = self._piece(a[open_], at) == self._piece(b[open_], at)
            equal[open_[~matches]] = False
            at += 8
            open_ = open_[matches & (self.sizes[a[open_]] > at)]
        return equal

    def distinct(self) -> np.ndarray:
        """One word of each set of equal words of a text."""
        bits = max(4, int(2 * len(self.starts)).bit_length())
        slots = np.full(1 << bits, -1)
        place = (self.hashes() >> np.uint64(64 - bits)).astype(np.int64)
        first, words = np.zeros(len(self.starts), bool), np.arange(len(self.starts))
        while len(words):
            at = place[words]
            free = slots[at] < 0
            slots[at[free]] = words[free]  # of several, the last one takes the place
            owner = slots[at]
            first[words[owner == words]] = True
            words = words[~self.same(words, owner)]
            place[words] = (place[words] + 1) & (len(slots) - 1)
        return np.flatnonzero(first)


def _measure_block(texts: list[bytes]) -> tuple[np.ndarray, WordTable, np.ndarray, np.ndarray]:
    """Counts of each text, its words, the distinct ones among them, and all bytes."""
    data = np.frombuffer(b"\n".join([*texts, bytes(8)]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1)
    output = transduce(data[:ends[-1]])  # the line break after each text ends its last word
    starts = np.flatnonzero(output & _STARTS)
    text_of = np.searchsorted(ends, starts, "right")
    words = WordTable(data, starts, np.flatnonzero(output & _ENDS) - starts, text_of)
    distinct = words.distinct()
    edges = np.concatenate([[0], ends[:-1]])
    counts = [np.add.reduceat((output & bit) != 0, edges, dtype=np.int64) for bit in (_CHAR, _IS_CAPITAL, _IS_SYMBOL)]
    n = len(texts)
    return (np.stack([np.bincount(text_of, minlength=n), np.bincount(text_of[distinct], minlength=n),
                      counts[0] - 1, *counts[1:]], axis=1), words, distinct, data)


def _measure_long(text: bytes, block: int) -> np.ndarray:
    """Counts of a text that is read in parts, cut at white space; its distinct words are remembered."""
    known, total, start = set(), np.zeros(5, np.int64), 0
    while start < len(text):
        end = min(start + block, len(text))
        while end < len(text) and text[end] not in WHITE:  # a word is never cut
            end += 1
        counts, words, distinct, data = _measure_block([text[start:end]])
        total += counts[0]
        known.update(data[a:a + n].tobytes() for a, n in zip(words.starts[distinct], words.sizes[distinct]))
        start = end
    total[1] = len(known)
    return total


def measure(texts: list[bytes], block: int = BLOCK_BYTES) -> np.ndarray:
    """One row for each text: words, distinct words, code points, capitals and symbols."""
    rows, waiting, size = [np.empty((0, 5), np.int64)], [], 0
    for text in texts:
        if waiting and size + len(text) > block:
            rows.append(_measure_block(waiting)[0])
            waiting, size = [], 0
        if len(text) > block:
            rows.append(_measure_long(text, block)[None])
        else:
            waiting.append(text)
            size += len(text)
    if waiting:
        rows.append(_measure_block(waiting)[0])
    return np.concatenate(rows)


def text_measures(text: Column) -> Column:
    """Struct column with the counts of each text; a null text counts as empty.

    Words are parted by ASCII white space, capitals are A to Z, symbols those in SYMBOLS.
    """

    @F.pandas_udf(_FIELDS)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = measure([(t or "").encode() for t in texts])
            yield pd.DataFrame(counts, columns=[f.split()[0] for f in _FIELDS.split(", ")])

    return measures(text)
