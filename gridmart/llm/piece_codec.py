"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The encoder gives the ids that the sentencepiece library gives for a BPE
model with byte fallback. Texts are cut into segments at word starts; each
distinct segment is encoded once and remembered. All new segments of a batch
are encoded together: their symbols lie in one flat numpy array, each round
finds the best-ranked pair of every segment, merges its occurrences from the
left at once, and compacts the array, until no segment has a pair left.

A merge can create a pair that outranks the merges still open in its segment.
Such stretches are merged again pair by pair, best rank first, so the result
is exact in every case.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Segments remembered in each Python worker before it starts afresh.
REMEMBERED_SEGMENTS = 400_000
#: Characters of the texts that are cut and encoded together, but for a longer single text.
GROUP_CHARS = 1_000_000

_SEGMENTS = re.compile(f"{SPACE}+[^{SPACE}]*")
_PIECE = model_pb2.ModelProto.SentencePiece


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        normalizer, trainer = proto.normalizer_spec, proto.trainer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback
                or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
                or not normalizer.add_dummy_prefix or trainer.treat_whitespace_as_suffix):
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        kinds = {p.type for p in proto.pieces}
        if kinds & {_PIECE.USER_DEFINED, _PIECE.UNUSED}:
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._known: dict[str, bytes] = {}
        self._build_tables(proto)

    def _build_tables(self, proto) -> None:
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _PIECE.NORMAL}
        self.byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == _PIECE.BYTE], np.uint32)
        # A symbol is a piece, or a single character that only longer pieces hold.
        symbols = dict(pieces)
        for ch in sorted({c for p in pieces for c in p}):
            symbols.setdefault(ch, len(proto.pieces) + len(symbols))
        scores = sorted({-proto.pieces[i].score for i in pieces.values()})
        rank_of = {s: r for r, s in enumerate(scores)}
        keys, merged, ranks = [], [], []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(i)
                    ranks.append(rank_of[-proto.pieces[i].score])
        self._pairs = pd.Index(np.array(keys, np.int64))
        self._place_of_pair = {key: place for place, key in enumerate(keys)}
        self._merged = np.array(merged, np.int64)
        self._ranks = np.array([*ranks, NO_PAIR], np.int32)  # the last answers for "no such pair"
        # Characters beyond the symbols get ids above every symbol; they never merge.
        self._n_pieces = len(proto.pieces)
        self._foreign = 1 << 24
        self._symbol_of_char = np.arange(self._foreign, self._foreign + 0x110000, dtype=np.int64)
        for text, i in symbols.items():
            if len(text) == 1:
                self._symbol_of_char[ord(text)] = i
        self._char_of_symbol = {i: text for text, i in symbols.items() if i >= self._n_pieces}
        # Two neighbouring characters that no piece holds side by side are never merged.
        self._neighbours = pd.Index(np.unique(np.array(
            [ord(a) << 32 | ord(b) for p in pieces for a, b in zip(p, p[1:])], np.int64)))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers, without begin and end ids."""
        return next(self.encode_batch([text]))

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text; texts are taken in groups, so that a group's new segments merge together."""
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and chars < GROUP_CHARS:
                chars += len(texts[end])
                end += 1
            group = [_SEGMENTS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[start:end]]
            self._learn(group)
            for segments in group:
                yield b"".join(map(self._known.__getitem__, segments))
            start = end

    def _learn(self, group: list[list[str]]) -> None:
        if len(self._known) > REMEMBERED_SEGMENTS:
            self._known.clear()
        new = list(set().union(*group).difference(self._known))
        self._known.update(zip(new, self.merge_rounds(new)))

    def decode(self, ids: bytes) -> str:
        """Text of ids given as little-endian unsigned 32-bit integers."""
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())

    def merge_rounds(self, segments: list[str]) -> list[bytes]:
        """Ids of each segment; a segment holds word-start marks only at its start."""
        if not segments:
            return []
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        chars = np.frombuffer("".join(segments).encode("utf-32-le"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(segments)), lengths)
        symbols = self._symbol_of_char[chars]
        # Parts: stretches of a segment that no merge can leave.
        apart = np.ones(len(chars), bool)
        apart[1:] = (owner[1:] != owner[:-1]) | (
            self._neighbours.get_indexer(chars[:-1] << 32 | chars[1:]) < 0)
        part = np.cumsum(apart) - 1
        order = np.arange(len(chars))
        done_symbols, done_order = [], []
        again = self._rounds(symbols.copy(), part, order, done_symbols, done_order)
        if len(again):
            keep = [~np.isin(part[o], again) for o in done_order]
            done_symbols = [s[k] for s, k in zip(done_symbols, keep)]
            done_order = [o[k] for o, k in zip(done_order, keep)]
            bounds = np.searchsorted(part, np.stack([again, again + 1]))
            for start, end in bounds.T.tolist():
                merged, places = self._merge_in_order(symbols[start:end].tolist())
                done_symbols.append(np.array(merged, np.int64))
                done_order.append(np.array(places, np.int64) + start)
        final, order = np.concatenate(done_symbols), np.concatenate(done_order)
        by_place = np.argsort(order)
        return self._ids(final[by_place], owner[order[by_place]], len(segments))

    def _merge_in_order(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Merge one part pair by pair, the best rank first and the leftmost among equals."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                pair = self._place_of_pair.get(symbols[left] << 32 | symbols[after[left]])
                if pair is not None:
                    heapq.heappush(queue, (int(self._ranks[pair]), left, symbols[left], pair))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, left, was, pair = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != was or right < 0 or self._place_of_pair.get(was << 32 | symbols[right]) != pair:
                continue
            symbols[left], symbols[right] = int(self._merged[pair]), -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        places = [i for i, s in enumerate(symbols) if s >= 0]
        return [symbols[i] for i in places], places

    def _rounds(self, symbols, part, order, done_symbols, done_order) -> np.ndarray:
        """Merge until no pair remains; gives the parts whose merges have to be done again in order."""
        again = []
        while len(symbols):
            pair = np.full(len(symbols), len(self._merged), np.int64)
            inside = part[1:] == part[:-1]
            found = self._pairs.get_indexer(symbols[:-1] << 32 | symbols[1:])
            pair[:-1] = np.where(inside & (found >= 0), found, len(self._merged))
            rank = self._ranks[pair]
            starts = np.flatnonzero(np.r_[True, ~inside])
            sizes = np.diff(np.r_[starts, len(symbols)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NO_PAIR
            if over.any():
                done_symbols.append(symbols[over])
                done_order.append(order[over])
                symbols, part, order, pair, rank, best = (
                    x[~over] for x in (symbols, part, order, pair, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of candidates that overlap in a row, every second one merges, from the left.
            first = np.r_[True, np.diff(at) > 1]
            row_start = np.maximum.accumulate(np.where(first, at, 0))
            at = at[(at - row_start) % 2 == 0]
            merged_rank = rank[at]
            symbols[at] = self._merged[pair[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep)[at] - 1
            symbols, part, order = symbols[keep], part[keep], order[keep]
            again.append(self._overtaken(symbols, part, place, merged_rank))
        return np.unique(np.concatenate(again)) if again else np.array([], np.int64)

    def _overtaken(self, symbols, part, place, merged_rank) -> np.ndarray:
        """Parts with several merges in this round, one of which made a pair of equal or better rank."""
        owner = part[place]
        several = np.zeros(len(place), bool)
        same = owner[1:] == owner[:-1]
        several[1:] |= same
        several[:-1] |= same
        place, merged_rank = place[several], merged_rank[several]
        found = []
        for left in (place - 1, place):
            ok = (left >= 0) & (left + 1 < len(symbols))
            a, r = left[ok], merged_rank[ok]
            a, r = a[part[a] == part[a + 1]], r[part[a] == part[a + 1]]
            pair = self._pairs.get_indexer(symbols[a] << 32 | symbols[a + 1])
            found.append(part[a[self._ranks[pair] <= r]])
        return np.concatenate(found)

    def _ids(self, symbols: np.ndarray, owner: np.ndarray, n: int) -> list[bytes]:
        """Ids by segment; a symbol that is no piece gives one id for each of its UTF-8 bytes."""
        if (symbols >= self._n_pieces).any():
            ids, repeats = [], np.ones(len(symbols), np.int64)
            last = 0
            for i in np.flatnonzero(symbols >= self._n_pieces):
                s = int(symbols[i])
                ch = self._char_of_symbol[s] if s < self._foreign else chr(s - self._foreign)
                raw = self.byte_ids[np.frombuffer(ch.encode(), np.uint8)]
                ids += [symbols[last:i], raw]
                repeats[i] = len(raw)
                last = i + 1
            symbols, owner = np.concatenate([*ids, symbols[last:]]), np.repeat(owner, repeats)
        raw = symbols.astype("<u4").tobytes()
        ends = (np.searchsorted(owner, np.arange(n), "right") * 4).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file as bytes, which travel to the executors with the function that uses them."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(text: Column, model: bytes, begin_end: bool = True) -> Column:
    """Binary column: the ids of each text as little-endian unsigned 32-bit integers.

    A null text counts as empty; an empty text has the begin and end ids alone.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        tokenizer = codec(model)
        begin, end = (np.array([i], "<u4").tobytes() if begin_end else b""
                      for i in (tokenizer.library.bos_id(), tokenizer.library.eos_id()))
        return pd.Series([begin + ids + end for ids in tokenizer.encode_batch(
            [t or "" for t in texts])], dtype=object)

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text column: what the ids written by ``encode_pieces`` spell; null stays null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        tokenizer = codec(model)
        return pd.Series([None if r is None else tokenizer.decode(r) for r in rows], dtype=object)

    return decode(ids)


def piece_digests(text: Column, model: bytes) -> Column:
    """Struct column: number of ids and SHA-256 of the ids and of the text decoded from them.

    Encodes and decodes in one pass, so that ids of long texts need not
    leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tokenizer = codec(model)
        begin, end = (np.array([i], "<u4").tobytes()
                      for i in (tokenizer.library.bos_id(), tokenizer.library.eos_id()))
        rows = []
        for ids in tokenizer.encode_batch([t or "" for t in texts]):
            ids = begin + ids + end
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
