"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier over byte n-grams
predicts each bit; the language whose codeword costs the least loss, weighted by
how well each classifier did in training, is chosen, so that single wrong bits are
corrected. A text whose two best languages cost nearly the same is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
#: About so many documents of each language are learned from.
SAMPLE_PER_LANGUAGE = 300
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6
#: Bytes whose n-grams are counted at once.
BLOCK_BYTES = 1 << 20


class LanguageCodes(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # language x bit, 1 or -1
    weights: np.ndarray  # n-gram bucket x bit
    trust: np.ndarray  # of each bit


def ngrams(text: str) -> np.ndarray:
    """Square roots of the counts of a text's hashed 1- to 3-byte sequences, scaled to length 1."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for low in range(0, len(raw), BLOCK_BYTES):
        code = raw[low:low + BLOCK_BYTES + 2].astype(np.uint32)
        new = min(len(raw) - low, BLOCK_BYTES)
        for n in (1, 2, 3):
            if n > 1:
                code = (code[:-1] << np.uint32(8)) | raw[low + n - 1:low + n - 1 + len(code) - 1]
            hashed = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(20)
            counts += np.bincount(hashed[:new], minlength=BUCKETS)
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / max(1.0, float(np.linalg.norm(roots)))


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Codewords that differ in many bits: every split of up to seven languages, else the best of random draws."""
    if n < 2:
        return np.ones((n, 0), np.int8)
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        return (1 - 2 * ((splits[None, :] >> np.arange(n)[:, None]) & 1)).astype(np.int8)
    rng, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    draws = [rng.choice(np.array([-1, 1], np.int8), (n, length)) for _ in range(100)]
    apart = [(length - d.astype(int) @ d.T + length * 3 * np.eye(n)).min() for d in draws]
    return draws[int(np.argmax(apart))]


def fit_codes(texts: np.ndarray, languages: list[str], steps: int = 200, rate: float = 20.0) -> LanguageCodes:
    """Fit one logistic classifier for each bit by gradient descent, all languages counting alike."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    if not codes.shape[1]:
        return LanguageCodes(names, codes, weights, np.ones(0))
    which = np.searchsorted(names, languages)
    wanted = codes[which].astype(np.float32)
    share = (1 / np.bincount(which) / len(names))[which].astype(np.float32)[:, None]
    for _ in range(steps):
        wrong = wanted / (1 + np.exp(np.clip(wanted * (texts @ weights), -30, 30)))
        weights += rate * (texts.T @ (share * wrong) - 1e-4 * weights)
    right = (share * (wanted * (texts @ weights) > 0)).sum(0)
    return LanguageCodes(names, codes, weights, right / right.sum())


def train_codes(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, id_col: str = "doc_id",
                text_col: str = "text", lang_col: str = "lang") -> LanguageCodes:
    """Learn from about ``per_language`` documents of each language, chosen by a hash of their id.

    Rows without a text or language are passed over. The driver sees one count for
    each language and the sample's n-gram counts.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    shares = {r[0]: per_language / r["count"] for r in labelled.groupBy(F.col(lang_col).alias("l")).count().collect()}
    if not shares:
        return fit_codes(np.zeros((0, BUCKETS), np.float32), [])
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col(lang_col))
    draw = F.pmod(F.xxhash64(F.lit(11), id_col), F.lit(1 << 32)) / F.lit(float(1 << 32))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["id", "lang"]].assign(grams=[ngrams(t).tobytes() for t in batch["text"]])

    rows = (labelled.where(draw < share)
            .select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .mapInPandas(count, "id string, lang string, grams binary").collect())
    rows.sort(key=lambda r: (r["id"] or "", r["lang"], bytes(r["grams"])))
    grams = np.array([np.frombuffer(r["grams"], np.float32) for r in rows], np.float32).reshape(-1, BUCKETS)
    return fit_codes(grams, [r["lang"] for r in rows])


def language(text: Column, codes: LanguageCodes) -> Column:
    """Struct column: ``lang_pred``, ``score`` from 0 to 1 and ``ambiguous``.

    Null texts and texts without a letter are ``und`` with score 0, as is every text
    when nothing could be learned. The first language by name wins a tie.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not codes.languages or not text or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, True))
                continue
            bits = ngrams(text) @ codes.weights
            loss = (np.logaddexp(0, -bits * codes.codewords) * codes.trust).sum(1)
            chance = np.exp(8 * (loss.min() - loss))
            best = int(np.argmin(loss))
            score = float(1 / chance.sum())
            rows.append((codes.languages[best], score, score < AMBIGUOUS_BELOW))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return predict(text)
