"""Quality by line labelling: a conditional random field marks each line content or boilerplate.

A linear-chain field scores a document's labels from features of each line and
from how labels follow one another; Viterbi decoding finds the best sequence. A
document is kept when enough of its words lie on content lines and none of the
plain rules rejects it. The weights are fitted on a bounded sample of labelled
documents. There a line is boilerplate if its document is bad or if many sources carry
the same line, and content otherwise. Lines without a word take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import written
from gridmart.llm.line_dedup import boilerplate_lines

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
#: Labelled documents of each label that the field is fitted on.
SAMPLE_PER_LABEL = 400
#: Bytes of a text whose lines are looked at together.
BLOCK_BYTES = 1 << 20
#: Lines that are labelled together, unless one text has more.
BLOCK_LINES = 50_000
CONTENT, BOILERPLATE = 0, 1

FEATURES = (
    "always", "under_4_words", "under_8_words", "under_14_words", "over_40_words",
    "some_symbols", "many_symbols", "some_capitals", "many_capitals", "some_digits", "many_digits",
    "some_marks", "many_marks", "few_distinct_words", "repeats_word_next", "seen_before", "ends_sentence",
    "first", "first_under_14_words", "last", "last_under_14_words",
)
_UNDER_14, _FIRST, _LAST = (FEATURES.index(f) for f in ("under_14_words", "first", "last"))
_BASE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "base_failed boolean, content_share double, kept boolean")


class LineField(NamedTuple):
    """Weights of the field: one for each feature and label, and one for each pair of labels in a row."""

    lines: np.ndarray
    follows: np.ndarray


def untrained() -> LineField:
    """A field without an opinion: every line is content."""
    return LineField(np.zeros((len(FEATURES), 2)), np.zeros((2, 2)))


def _line_blocks(data: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start <= len(data):
        end = data.find(b"\n", start + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split(b"\n")
        start = end + 1


def line_features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and number of words of each line with a word, and how many of them repeat an earlier line."""
    blocks, sizes, seen, repeats = [np.empty((0, len(FEATURES)), np.uint8)], [np.empty(0, np.int32)], set(), 0
    for lines in _line_blocks(text.encode()):
        rows, block_sizes = [], []
        for line in lines:
            words = line.split()
            n = len(words)
            if not n:
                continue
            block_sizes.append(n)
            again = line in seen
            repeats += again
            seen.add(line)
            letters = len(line.translate(None, _NOT_LETTERS)) or 1
            symbols, digits, marks = (len(line.translate(None, others)) / n
                                      for others in (_NOT_SYMBOLS, _NOT_DIGITS, _NOT_MARKS))
            capitals = len(line.translate(None, _NOT_CAPITALS)) / letters
            rows.append((
                1, n < 4, n < 8, n < 14, n > 40, symbols > 0.05, symbols > 0.3, capitals > 0.3, capitals > 0.7,
                digits > 0.3, digits > 1.5, marks > 0.5, marks > 1.2,
                n >= 8 and len(set(words)) < 0.5 * n, n > 1 and sum(map(bytes.__eq__, words, words[1:])) > 0.2 * n,
                again, line.rstrip()[-1:] in (b".", b"!", b"?", b":", b'"'), 0, 0, 0, 0))
        if rows:
            blocks.append(np.array(rows, np.uint8))
            sizes.append(np.array(block_sizes, np.int32))
    features = np.concatenate(blocks)
    for place, name in ((0, _FIRST), (-1, _LAST)) if len(features) > 1 else ():
        features[place, name:name + 2] = 1, features[place, _UNDER_14]
    return features, np.concatenate(sizes), repeats


def line_scores(features: np.ndarray, field: LineField) -> np.ndarray:
    """Score of each label of each line, without its neighbours."""
    parts = [features[low:low + BLOCK_LINES] @ field.lines for low in range(0, len(features), BLOCK_LINES)]
    return np.concatenate(parts) if parts else np.empty((0, 2))


def _all_but(kept: bytes) -> bytes:
    return bytes(set(range(256)) - set(kept))


_NOT_SYMBOLS = _all_but(SYMBOLS.encode())
_NOT_DIGITS = _all_but(b"0123456789")
_NOT_MARKS = _all_but(b"!?,;:.-_=~^+")
_NOT_CAPITALS = _all_but(bytes(range(65, 91)))
_NOT_LETTERS = _all_but(bytes([*range(65, 91), *range(97, 123)]))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found at least twice, the first occurrence included."""
    if len(words) <= window:
        return 0
    codes, _ = pd.factorize(np.array(words, dtype=object))
    keys = codes.astype(np.int64)
    for i in range(1, window):
        joined = keys[:-1] * (len(words) + 1) + codes[i:]
        keys = pd.factorize(joined)[0].astype(np.int64)
    twice = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.add.at(covered, np.flatnonzero(twice) + window, -1)
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))


def viterbi(follows: np.ndarray, documents: list[np.ndarray]) -> list[np.ndarray]:
    """The best label sequence of each document, from its lines' scores; a tie goes to content.

    All documents step forward together, the longest first in the arrays.
    """
    lengths = np.array([len(d) for d in documents], np.int64)
    if not lengths.sum():
        return [np.empty(0, np.int8) for _ in documents]
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum([0, *lengths[:-1]])[order]
    scores = np.concatenate(documents)
    live = np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1), "right")
    came = np.zeros((len(scores), 2), np.int8)
    best = scores[starts[:live[0]]]
    last = best.copy()
    for i, n in enumerate(live[1:], 1):
        through = best[:n, :, None] + follows
        came[starts[:n] + i] = through.argmax(1)
        best = through.max(1) + scores[starts[:n] + i]
        last[:n] = best
    labels = np.zeros(len(scores), np.int8)
    state = last.argmax(1)
    for i in range(lengths.max() - 1, -1, -1):
        n = live[i]
        labels[starts[:n] + i] = state[:n]
        state[:n] = came[starts[:n] + i, state[:n]]
    return np.split(labels, np.cumsum(lengths)[:-1])


def fit_field(documents: list[np.ndarray], labels: list[np.ndarray], steps: int = 150, rate: float = 0.5) -> LineField:
    """Maximise the likelihood of the lines' labels by gradient ascent (forward-backward counts).

    Documents count alike, and so do those with mostly content and those with mostly boilerplate.
    """
    field = untrained()
    truth = np.concatenate(labels).astype(np.int64) if labels else np.empty(0, np.int64)
    if len(np.unique(truth)) < 2:
        return field
    flat = np.concatenate(documents)
    lengths = np.array([len(d) for d in documents])
    mostly = np.array([int(2 * np.sum(own) > len(own)) for own in labels])
    inner = np.ones(len(flat), bool)
    inner[np.cumsum(lengths) - 1] = False  # lines with a next line in the document
    weight = np.repeat(1 / np.bincount(mostly)[mostly] / lengths, lengths)
    wanted = flat.T @ (weight[:, None] * np.eye(2)[truth])
    wanted_follows = np.zeros((2, 2))
    at = np.flatnonzero(inner)
    np.add.at(wanted_follows, (truth[at], truth[at + 1]), weight[at])
    for _ in range(steps):
        single, double = _marginals(field, flat, lengths)
        slope = wanted - flat.T @ (weight[:, None] * single)
        slope_follows = wanted_follows - np.einsum("i,iab->ab", weight[inner], double[inner])
        field = LineField(field.lines + rate * (slope - 0.002 * field.lines),
                          field.follows + rate * (slope_follows - 0.05 * field.follows))
    return field


def _marginals(field: LineField, flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label of each line, and of each pair of labels from that line to the next."""
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum([0, *lengths[:-1]])[order]
    live = np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1), "right")
    score = np.exp(np.clip(flat @ field.lines, -30, 30))
    step = np.exp(np.clip(field.follows, -30, 30))
    ahead, behind = score.copy(), np.ones_like(score)
    ahead /= ahead.sum(1, keepdims=True)
    for i, n in enumerate(live[1:], 1):
        at = starts[:n] + i
        now = (ahead[at - 1] @ step) * score[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for i in range(len(live) - 1, 0, -1):
        at = starts[:live[i]] + i
        now = (score[at] * behind[at]) @ step.T
        behind[at - 1] = now / now.sum(1, keepdims=True)
    single = ahead * behind
    double = np.zeros((len(flat), 2, 2))
    double[:-1] = ahead[:-1, :, None] * step * (score[1:] * behind[1:])[:, None, :]
    total = double.sum((1, 2), keepdims=True)
    return single / single.sum(1, keepdims=True), np.divide(double, total, out=double, where=total > 0)


def train_line_field(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, id_col: str = "doc_id",
                     text_col: str = "text", site_col: str = "source", good_col: str = "quality") -> LineField:
    """Fit the field on up to ``per_label`` documents of each label, 1 for good and 0 for bad.

    Takes those that come first by a hash of their id. How many sources carry their lines is
    counted over all documents. Only features and labels of the sample's lines reach the
    driver. Without lines of both kinds every line counts as content.
    """
    chosen = [labels.where((F.col(good_col) == good) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.lit(label).alias("label")).distinct()
              .orderBy(F.xxhash64("id"), "id").limit(per_label)
              for good, label in ((1, CONTENT), (0, BOILERPLATE))]
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).cast("string").alias("site"))
    sample = written(texts.join(F.broadcast(chosen[0].union(chosen[1])), "id"), "labelled-documents")
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    own = written(sample.select(F.explode(lines).alias("line")).distinct(), "labelled-lines")
    everywhere = texts.select("site", F.explode(F.array_distinct(lines)).alias("line")).join(own, "line", "left_semi")
    widespread = boilerplate_lines(everywhere.select("line", "site"))
    shared = (sample.select("id", F.explode(lines).alias("line")).join(widespread, "line")
              .groupBy("id").agg(F.collect_set("line").alias("shared")))
    marked = F.transform(lines, lambda x: F.coalesce(F.array_contains("shared", x), F.lit(False)))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, label, text, marks in zip(batch["id"], batch["label"], batch["text"], batch["marks"]):
                worded = np.array([bool(line.split()) for line in text.encode().split(b"\n")])
                kinds = np.maximum(np.asarray(marks, np.uint8)[worded], np.uint8(label))
                rows.append((doc, line_features(text)[0].tobytes(), kinds.tobytes()))
            yield pd.DataFrame(rows, columns=["id", "lines", "kinds"])

    found = (sample.join(shared, "id", "left").select("id", "label", "text", marked.alias("marks"))
             .mapInPandas(features, "id long, lines binary, kinds binary").where("octet_length(kinds) > 0").collect())
    found.sort(key=lambda r: (r["id"], bytes(r["lines"]), bytes(r["kinds"])))
    return fit_field([np.frombuffer(r["lines"], np.uint8).reshape(-1, len(FEATURES)).astype(np.float32) for r in found],
                     [np.frombuffer(r["kinds"], np.uint8) for r in found])


def quality(text: Column, field: LineField, min_words: int = MIN_WORDS,
            max_repeat_percent: int = MAX_REPEAT_PERCENT, min_content_share: float = MIN_CONTENT_SHARE) -> Column:
    """Struct column with the counts of the plain rules, the content share and the verdict.

    A null or empty text has no words and is rejected.
    """

    @F.pandas_udf(_BASE)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows, shares, scores, sizes, waiting = [], [], [], [], 0

        def label_waiting() -> None:
            for n, label in zip(sizes, viterbi(field.follows, scores)):
                shares.append(float(n[label == CONTENT].sum() / max(1, n.sum())))
            scores.clear()
            sizes.clear()

        for text in texts:
            text = text or ""
            features, words_of, repeated_lines = line_features(text)
            scores.append(line_scores(features, field))
            sizes.append(words_of)
            waiting += len(words_of)
            if waiting > BLOCK_LINES:
                label_waiting()
                waiting = 0
            words = text.encode().split()
            repeated = repeated_words(words)
            failed = len(words) < min_words or 100 * repeated > max_repeat_percent * len(words)
            rows.append((len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
                         repeated_lines, repeated, failed))
        label_waiting()
        out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words", "base_failed"])
        out["content_share"] = np.array(shares, float)
        out["kept"] = ~out["base_failed"].astype(bool) & (out["content_share"] >= min_content_share)
        return out

    return judge(text)
