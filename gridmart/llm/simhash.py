"""SimHash near-duplicates: fingerprints that differ in few bits, found with pigeonring filtering.

For fingerprints within ``k`` bits of each other, cut into ``k + 1`` segments on a
ring, some segment starts a chain in which every stretch of ``n`` segments differs
in at most ``n * k / (k + 1)`` bits. So the first segment of such a chain is equal on
both sides, and the second one differs in one bit at most. Each fingerprint is at home
in the bucket of its two segments, and visits those that differ from it by one more bit
set in the second one: there every candidate pair meets. Pairs whose chain breaks its
budget are dropped before all bits are compared.

Only distinct fingerprints are compared. A bucket of many fingerprints is dealt into
blocks, and each pair of blocks is a tile of its own, so that no task holds a whole
bucket. A tile gives the links that join what it found, at most one for each of its
fingerprints, so dense groups never become a list of all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import connected_components, written

BITS = 64
#: Fingerprints of one bucket that are compared with as many others in one tile.
TILE = 1 << 14
#: Pairs of fingerprints that a task compares at once.
BLOCK_PAIRS = 4_000_000
#: Shingles whose bits are counted at once.
BLOCK_SHINGLES = 100_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the hashes of the text's shingles.

    Words are parted by ASCII white space and A to Z are lower-cased. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    ends = starts[min(shingle_words, len(words)):]
    count, set_bits, digest = len(ends), np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for low in range(0, count, BLOCK_SHINGLES):
        block = zip(starts[low:low + BLOCK_SHINGLES], ends[low:low + BLOCK_SHINGLES])
        hashes = np.array([digest(line[a:b - 1], seed) for a, b in block], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Long column: the fingerprint's 64 bits as a signed integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def ring_segments(max_bits: int) -> list[int]:
    """Masks of ``max_bits + 1`` neighbouring segments of almost equal length."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]


def close_pairs(prints: np.ndarray, others: np.ndarray, segment: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs within ``max_bits`` whose chain from ``segment`` keeps its budgets."""
    masks = ring_segments(max_bits)
    differ = prints[:, None] ^ others[None, :]
    chain = np.uint64(masks[segment] | masks[(segment + 1) % len(masks)])
    left, right = np.nonzero(np.bitwise_count(differ & chain) <= 2 * max_bits // len(masks))
    differ = differ[left, right]
    for n in range(3, len(masks) + 1):
        chain |= np.uint64(masks[(segment + n - 1) % len(masks)])
        within = np.bitwise_count(differ & chain) <= n * max_bits // len(masks)
        left, right, differ = left[within], right[within], differ[within]
    within = np.bitwise_count(differ) <= max_bits
    return left[within], right[within]


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest place that the pairs connect it with."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if (root == before).all():
            return root


def _links_in_tile(segment: int, prints: np.ndarray, block: np.ndarray, home: np.ndarray,
                   max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of one tile, whose rows are ordered by block: those at home against all, in its one or between its two blocks."""
    root, places = np.arange(len(prints)), np.arange(len(prints))
    first = int(np.searchsorted(block, block[0], "right"))
    low, high = places[:first], places[first:]
    meetings = [(low[home[low]], high), (high[home[high]], low[~home[low]])] if len(high) else [(low[home[low]], low)]
    for hosts, guests in meetings:
        rows = max(1, BLOCK_PAIRS // max(1, len(guests)))
        for start in range(0, len(hosts), rows):
            left, right = close_pairs(prints[hosts[start:start + rows]], prints[guests], segment, max_bits)
            left, right = hosts[start:start + rows][left], guests[right]
            if (left != right).any():
                hung = np.flatnonzero(root != places)
                root = roots(len(root), np.r_[left, hung], np.r_[right, root[hung]])
    hung = np.flatnonzero(root != places)
    return prints[hung], prints[root[hung]]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint in its own bucket of every ``segment`` and in those that it visits: ``value``, ``home``."""
    masks, places = ring_segments(max_bits), []
    for i, mask in enumerate(masks):
        after = masks[(i + 1) % len(masks)] if max_bits else 0
        own = F.col("print").bitwiseAND(_signed(mask | after))
        bits = [_signed(1 << b) for b in range(BITS) if after >> b & 1]
        visited = [F.when(own.bitwiseAND(bit) == 0, own.bitwiseOR(bit)) for bit in bits]
        places += [F.struct(F.lit(i).alias("segment"), value.alias("value"), F.lit(value is own).alias("home"))
                   for value in (own, *visited)]
    return (prints.select("print", F.explode(F.array(*places)).alias("place"))
            .where("place.value IS NOT NULL").select("place.*", "print"))


def bucket_tiles(prints: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Each row of :func:`buckets` once for every tile it takes part in, with ``low``, ``high`` and ``block``.

    A tile compares the blocks ``low`` and ``high`` of a bucket.
    """
    rows = buckets(prints, max_bits)
    crowded = written(rows.groupBy("segment", "value").agg(F.ceil(F.count("*") / tile).alias("blocks"))
                      .where("blocks > 1"), "crowded-buckets")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = (rows.join(crowded, ["segment", "value"], "left")
             .withColumn("block", F.pmod(F.xxhash64("print"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    return dealt.select("segment", "value", F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high"), "block", "home", "print")


def fingerprint_links(prints: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values ``print``.
    """
    keys = ["segment", "value", "low", "high"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            tiles = rows[keys].to_numpy()
            starts = np.flatnonzero(np.r_[True, (tiles[1:] != tiles[:-1]).any(axis=1)])
            yield found(rows[:starts[-1]], starts)
            rest = rows[starts[-1]:]  # its tile may go on
        if rest is not None:
            yield found(rest, np.array([0, len(rest)]))

    def found(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        segments, blocks, homes = (rows[c].to_numpy() for c in ("segment", "block", "home"))
        values = rows["print"].to_numpy().view(np.uint64)
        hosts = np.r_[0, np.cumsum(homes)]
        pairs = (np.diff(starts) > 1) & (hosts[starts[1:]] > hosts[starts[:-1]])  # someone at home, and someone else
        links = [_links_in_tile(int(segments[a]), values[a:b], blocks[a:b], homes[a:b], max_bits)
                 for a, b in zip(starts[:-1][pairs].tolist(), starts[1:][pairs].tolist())]
        empty = np.empty(0, np.uint64)
        return pd.DataFrame({"a": np.concatenate([empty, *(x for x, _ in links)]).view(np.int64),
                             "b": np.concatenate([empty, *(x for _, x in links)]).view(np.int64)})

    return (bucket_tiles(prints, max_bits, tile).repartition(*keys).sortWithinPartitions(*keys, "block")
            .mapInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component``, the smallest id reachable by links.

    Texts without words have fingerprint zero and link like all others. One row for
    each row of ``docs``; a row with a null id joins a component but never names it, so a
    component without any id has none.
    """
    prints = written(docs.select(F.col(id_col).cast("long").alias("id"),
                                 fingerprint(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    classes = written(prints.groupBy("print").agg(F.min("id").alias("id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes.select("print"), max_bits))
    grouped = classes.join(groups, classes["print"] == groups["node"], "left").select(
        "print", "id", F.coalesce("component", "print").alias("group"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("id").alias("component")), "group")
    return (prints.join(named.select("print", "component"), "print")
            .select("id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component"))
