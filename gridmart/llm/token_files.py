"""Token-id files: flat unsigned integers with 64-bit document offsets, read by memory mapping.

``write_token_files`` lays a table out in id order over numbered parts of about equal
size, whose number follows from the text's bytes. A part has three flat little-endian files:

- ``part-0000000000.u2`` or ``.u4``: the token ids of its documents, one after the other,
  each document closed by the end id (16-bit integers while they suffice, else 32-bit);
- ``part-0000000000.offsets``: 64-bit starts of its documents in the ids file, and the file's length;
- ``part-0000000000.docs``: the 64-bit document ids, the smallest of all for a missing one.

``token_index`` turns the parts' lengths into the place of each part in the
whole token stream by a prefix sum over the parts, one number a part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words remembered in each Python worker before it starts afresh.
REMEMBERED_WORDS = 900_000
#: Words that the library encodes in one call, and what stands between them.
WORDS_A_CALL, SEPARATOR = 256, "="
#: Text that a task encodes, and ids after which it begins another part, in bytes.
TASK_BYTES, PART_BYTES = 64 << 20, 64 << 20
_PARTS = "part long, n_docs long, n_tokens long"
_NO_ID = -(1 << 63)


class WordwiseEncoder:
    """Ids of texts by a tokenizer that drops white space, so that words are encoded alone.

    The library encodes each distinct word once, many in one call: they stand in a line, with a
    separator that always is one id of its own. The ids of a text are those of its words.
    """

    def __init__(self, tokenizer_json: str, id_type: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.id_type = np.dtype(id_type)
        self._known: dict[str, bytes] = {}
        (self.separator,) = self._ids(SEPARATOR)
        if self._ids(f"a a\nb {SEPARATOR} a") != [
                i for w in ("a", "a", "b", SEPARATOR, "a") for i in self._ids(w)]:
            raise ValueError("the tokenizer does not encode words alone")

    def _ids(self, text: str) -> list[int]:
        return self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words."""
        ids = np.array(self._ids(f" {SEPARATOR} ".join(words)), self.id_type)
        ends = np.flatnonzero(ids == self.separator)
        if len(ends) == len(words) - 1:
            size, flat = self.id_type.itemsize, ids.tobytes()
            starts = [0, *((ends + 1) * size).tolist()]
            for word, start, end in zip(words, starts, [*(ends * size).tolist(), len(flat)]):
                self._known[word] = flat[start:end]
        else:  # a word has the separator's id itself
            for word in words:
                self._known[word] = np.array(self._ids(word), self.id_type).tobytes()

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = set(words).difference(self._known)
            if new:
                if len(self._known) > REMEMBERED_WORDS:
                    self._known.clear()
                    new = set(words)
                new = list(new)
                for low in range(0, len(new), WORDS_A_CALL):
                    self._learn(new[low:low + WORDS_A_CALL])
            yield b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, id_type: str) -> WordwiseEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    return WordwiseEncoder(tokenizer_json, id_type)


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _map(uri: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted, else read."""
    store, folder = _folder(uri)
    if isinstance(store, fs.LocalFileSystem):
        path = f"{folder}/{name}"
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with store.open_input_file(f"{folder}/{name}") as file:
        return np.frombuffer(file.read(), dtype)


class _PartWriter:
    """Writes one part under a name of its attempt, and gives it its own name once it is whole."""

    def __init__(self, out_dir: str, part: int, attempt: int, dtype: str):
        self.store, self.folder = _folder(out_dir)
        self.part, self.dtype = part, np.dtype(dtype)
        self.own = f"{self.folder}/attempt-{attempt}-{part:010d}"
        self.doc_ids, self.ends, self.size = [], [0], 0
        self.file = self.store.open_output_stream(f"{self.own}.ids", compression=None, buffer_size=1 << 20)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.file.write(ids)
        self.size += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.size // self.dtype.itemsize)

    def finish(self) -> tuple[int, int, int]:
        self.file.close()
        for kind, values in (("offsets", self.ends), ("docs", self.doc_ids)):
            with self.store.open_output_stream(f"{self.own}.{kind}", compression=None) as file:
                file.write(np.array(values, "<i8").tobytes())
        for kind, name in (("ids", f"u{self.dtype.itemsize}"), ("offsets", "offsets"), ("docs", "docs")):
            self.store.move(f"{self.own}.{kind}", f"{self.folder}/part-{self.part:010d}.{name}")
        return self.part, len(self.doc_ids), self.ends[-1]


def write_token_files(docs: DataFrame, out_dir: str, tokenizer_json: str, end_id: int, task_bytes: int = TASK_BYTES,
                      part_bytes: int = PART_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode the texts, write them as token files in ascending id order, and return the parts.

    ``out_dir`` is a new folder, a path or URI that every executor reaches. A null text
    counts as empty, so that its document has the end id alone; documents without an id
    come first, and repeated ids stay side by side. Each task takes a range of ids and begins
    another part whenever one has ``part_bytes`` of ids. Parts get their names when they are
    whole, so a task that runs twice leaves one copy. The rows returned, one a part, are
    ``part``, ``n_docs`` and ``n_tokens``.
    """
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    id_type = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    store, folder = _folder(out_dir)
    store.create_dir(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_json, id_type)
        end = np.array([end_id], id_type).tobytes()
        context = TaskContext.get()
        part, writer, found = context.partitionId() << 12, None, []
        for batch in batches:
            for doc_id, ids in zip(batch["id"].tolist(), encoder.encode_batch([t or "" for t in batch["text"]])):
                if writer is None:
                    writer = _PartWriter(out_dir, part, context.taskAttemptId(), id_type)
                writer.add(doc_id, ids + end)
                if writer.size >= part_bytes:
                    found.append(writer.finish())
                    part, writer = part + 1, None
        if writer is not None:
            found.append(writer.finish())
        yield pd.DataFrame(found, columns=["part", "n_docs", "n_tokens"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (rows.repartitionByRange(1 + size // task_bytes, "id").sortWithinPartitions("id")
            .mapInPandas(write, _PARTS))


def token_index(parts: DataFrame) -> list[tuple[int, int]]:
    """(part, tokens before it) for the parts in order; the driver sees one number a part."""
    sizes = sorted((r["part"], r["n_tokens"]) for r in parts.collect())
    bases = np.cumsum([0, *(n for _, n in sizes)])
    return [(part, int(base)) for (part, _), base in zip(sizes, bases)]


def _ids_of(uri: str, name: str) -> np.ndarray:
    """The ids of a part, in the integer type that its file name tells."""
    store, folder = _folder(uri)
    small = store.get_file_info(f"{folder}/{name}.u2").type == fs.FileType.File
    return _map(uri, f"{name}.u2", "<u2") if small else _map(uri, f"{name}.u4", "<u4")


def read_token_digests(spark, out_dir: str, index: list[tuple[int, int]]) -> DataFrame:
    """Read the files back: each document's place in the whole stream, length and CRC-32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, base in zip(batch["part"].tolist(), batch["base"].tolist()):
                name = f"part-{part:010d}"
                doc_ids, offsets = _map(out_dir, f"{name}.docs", "<i8"), _map(out_dir, f"{name}.offsets", "<i8")
                ids = _ids_of(out_dir, name)
                bounds = offsets.tolist()
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds, bounds[1:])]
                yield pd.DataFrame({"doc_id": np.array(doc_ids), "start": offsets[:-1] + base,
                                    "n_tokens": np.diff(offsets), "ids_crc32": np.array(crcs, "int64")})

    rows = spark.createDataFrame(index, "part long, base long").repartition(max(1, len(index)), "part")
    return (rows.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))
