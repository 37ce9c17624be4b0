"""Exact token counts of texts of any length, from overlapping chunks.

The tokenizer library sees a huge document in chunks that overlap. Both
encodings of an overlap have to end a token at the same place, and that place
has to be the start of a word: the model has no piece that reaches over one, so
what lies before and after it is encoded alike in every context. There the
chunks are spliced. When an overlap holds no such place it is widened, up to
the rest of the document if need be. Memory is bounded by the chunk length for
every text that has word starts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200


class TokenCounter:
    """Counts tokens with one sentencepiece model, without begin, end or other added tokens."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_pb2.ModelProto.FromString(model)
        #: Whether a word start parts a text into stretches that are encoded alone.
        self.words_part = (
            not proto.normalizer_spec.precompiled_charsmap
            and not proto.normalizer_spec.remove_extra_whitespaces
            and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces))

    def count(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        if len(text) <= chunk or not self.words_part:
            return len(self.library.encode(text))
        total, spliced = 0, 0
        start, size = 0, chunk
        tokens = self._token_starts(text, start, size)
        while start + size < len(text):
            end, reach, place = start + size, overlap, None
            while place is None and reach < size:
                ahead = self._token_starts(text, end - reach, reach + chunk)
                place = self._common_word_start(text, tokens, ahead, max(spliced, end - reach), end)
                reach *= 2
            if place is None:  # not even the whole chunk has a word start: look at more text at once
                size *= 2
                tokens = self._token_starts(text, start, size)
                continue
            total += int(np.count_nonzero((tokens >= spliced) & (tokens < place)))
            start, size = end - reach // 2, reach // 2 + chunk
            tokens, spliced = ahead, place
        return total + int(np.count_nonzero(tokens >= spliced))

    def _token_starts(self, text: str, start: int, size: int) -> np.ndarray:
        """Offsets in ``text`` at which the tokens of one chunk start."""
        part = text[start:start + size]
        pieces = self.library.encode(part, return_type="proto").pieces
        starts = np.fromiter((p.begin for p in pieces), np.int64, len(pieces))
        # The library counts bytes; a character starts at each byte that continues none.
        character = np.cumsum((np.frombuffer(part.encode(), np.uint8) & 0xC0) != 0x80) - 1
        return character[np.minimum(starts, len(character) - 1)] + start

    @staticmethod
    def _common_word_start(text: str, tokens: np.ndarray, ahead: np.ndarray, low: int, high: int) -> int | None:
        """The last word start between the limits at which a token starts in both encodings."""
        both = np.intersect1d(tokens[(tokens > low) & (tokens < high)], ahead)
        return next((int(i) for i in both[::-1] if text[i] == " " and text[i - 1] not in (" ", SPACE)), None)


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(text: Column, model: bytes) -> Column:
    """Long column: tokens of each text as the library gives them; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokenizer = counter(model)
        return pd.Series([tokenizer.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
