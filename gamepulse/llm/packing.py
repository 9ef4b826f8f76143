"""Token ids in binary files: every id takes the fewest bits that hold the vocabulary.

A file holds the documents of one range of ids, in ascending order::

    blocks   BLOCK_IDS ids each, packed without gaps, lowest bit first; a block begins on a byte
    index    where blocks begin; per document its id, whether it has one, and where its tokens begin
    trailer  counts, the index's place, bits an id, ids a block, and a mark

Fixed-width ids are unpacked by one vectorised pass, and the block places let a
reader fetch any stretch of tokens without the rest of the file.

Files are written where the documents are encoded and renamed when complete, so
a task that is run again leaves the same files.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.batches import in_parts
from gamepulse.llm.words import ID, ByteTokenizer
from gamepulse.operators.pages import ship_package

BLOCK_IDS = 1 << 16
END_ID = 0
SUFFIX = ".tokens"
_TRAILER = struct.Struct("<QQQQII8s")
_MARK = b"tokens-1"
_TOKENS = "doc_id long, start long, n_tokens long, token_ids binary"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, without gaps, lowest bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    own = np.unpackbits(np.ascontiguousarray(ids, dtype=ID).view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=bits)
    return np.packbits(own, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block."""
    at = np.arange(start, stop, dtype=np.int64) * bits
    first, shift = at >> 3, (at & 7).astype(np.uint64)
    data = np.frombuffer(packed + bytes(8), dtype=np.uint8)
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range((bits + 14) // 8):
        value |= data[first + k].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> shift) & np.uint64((1 << bits) - 1)).astype(ID)


# ---------------------------------------------------------------- files


class TokenWriter:
    """Packs the ids of one document after another into a file."""

    def __init__(self, file, bits: int):
        self._file, self._bits = file, bits
        self._open: list[np.ndarray] = []
        self._waiting = 0
        self._blocks, self._docs, self._known, self._starts = [0], [], [], [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append(doc_id or 0)
        self._known.append(doc_id is not None)
        self._starts.append(self._starts[-1] + len(ids))
        self._open.append(ids)
        self._waiting += len(ids)
        if self._waiting >= BLOCK_IDS:
            self._write(self._waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate([np.zeros(0, dtype=ID), *self._open])
        for at in range(0, count, BLOCK_IDS):
            packed = pack(ids[at : min(at + BLOCK_IDS, count)], self._bits)
            self._file.write(packed)
            self._blocks.append(self._blocks[-1] + len(packed))
        self._open, self._waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self._waiting)
        for values, kind in ((self._blocks, "<u8"), (self._docs, "<i8"), (self._known, "u1"), (self._starts, "<u8")):
            self._file.write(np.array(values, dtype=kind).tobytes())
        place = self._blocks[-1]
        self._file.write(
            _TRAILER.pack(self._starts[-1], len(self._docs), len(self._blocks) - 1, place, self._bits, BLOCK_IDS, _MARK)
        )


class TokenFile:
    """A file of packed ids, open for reading at any place."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        self.n_ids, n_docs, n_blocks, place, self.bits, self._block_ids, mark = _TRAILER.unpack(
            self._read(size - _TRAILER.size, size)
        )
        if mark != _MARK:
            raise ValueError("this is no file of packed token ids")
        index, at = self._read(place, size - _TRAILER.size), 0

        def column(count: int, kind: str) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(index, dtype=kind, count=count, offset=at)
            at += found.nbytes
            return found

        self._blocks = column(n_blocks + 1, "<u8").astype(np.int64)
        self.doc_ids, self.has_id = column(n_docs, "<i8"), column(n_docs, "u1").astype(bool)
        self.starts = column(n_docs + 1, "<u8").astype(np.int64)

    def _read(self, start: int, stop: int) -> bytes:
        self._file.seek(start)
        return self._file.read(stop - start)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only their blocks are read."""
        if start >= stop:
            return np.zeros(0, dtype=ID)
        first, last = start // self._block_ids, (stop - 1) // self._block_ids
        data = self._read(int(self._blocks[first]), int(self._blocks[last + 1]))
        found = []
        for block in range(first, last + 1):
            own = data[self._blocks[block] - self._blocks[first] : self._blocks[block + 1] - self._blocks[first]]
            begin = block * self._block_ids
            found.append(unpack(own, self.bits, max(start - begin, 0), min(stop - begin, self._block_ids)))
        return np.concatenate(found)

    def document(self, place: int) -> np.ndarray:
        """Ids of one document by its place in the file."""
        return self.ids(int(self.starts[place]), int(self.starts[place + 1]))


# ---------------------------------------------------------------- DataFrames


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole ``text`` and write the ids, each document's with ``end_id`` behind, to new files in ``path``.

    Documents are in ascending order of ``doc_id`` over all files by name, a
    null id first; rows with one id are ordered by text. A null or empty text
    has the end id alone. Special-token strings stand for their tokens. An
    empty table writes no file. Other columns are ignored. ``path`` must be
    storage that all executors share.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = ByteTokenizer(spark, tokenizer_file)
    bits = bits_for(max(tokenizer.size, end_id + 1))
    home, top = fs.FileSystem.from_uri(path)
    home.create_dir(top)

    def write(batches):
        store, folder = fs.FileSystem.from_uri(path)
        name = f"{TaskContext.get().partitionId():08d}{SUFFIX}"
        part = f"{folder}/_{uuid.uuid4().hex}"  # hidden until it is complete
        encoder, end, writer, file = tokenizer.encoder(), np.array([end_id], dtype=ID), None, None
        for rows in in_parts(batches, 256):
            if writer is None:
                file = store.open_output_stream(part)
                writer = TokenWriter(file, bits)
            packed = encoder.encode(rows.column("text").to_pylist())
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), packed):
                writer.add(doc_id, np.concatenate([np.frombuffer(ids, dtype=ID), end]))
        if writer:
            writer.close()
            file.close()
            store.move(part, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"name": pa.array([name])})

    text = F.coalesce("text", F.lit(""))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    ordered.select("doc_id", "text").mapInArrow(write, "name string").count()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of all files in ``path``: ``doc_id``, ``start``, ``n_tokens``, ``token_ids``.

    ``start`` counts the ids of all documents before; ``token_ids`` are
    little-endian 32-bit numbers.
    """
    ship_package(spark)

    def opened(name: str) -> TokenFile:
        store, folder = fs.FileSystem.from_uri(path)
        return TokenFile(store.open_input_file(f"{folder}/{name}"))

    def totals(batches):
        for batch in batches:
            names = batch.column("name").to_pylist()
            yield pa.RecordBatch.from_pydict({"name": pa.array(names), "n_ids": pa.array([opened(n).n_ids for n in names], pa.int64())})

    def documents(batches):
        for batch in batches:
            for name, base in zip(batch.column("name").to_pylist(), batch.column("base").to_pylist()):
                file, place = opened(name), 0
                while place < len(file.doc_ids):  # about as many ids at a time as a block has
                    stop = max(place + 1, int(np.searchsorted(file.starts, file.starts[place] + BLOCK_IDS, side="right")) - 1)
                    bounds = file.starts[place : stop + 1]
                    ids = file.ids(int(bounds[0]), int(bounds[-1]))
                    own = [ids[a:b].tobytes() for a, b in zip(bounds - bounds[0], bounds[1:] - bounds[0])]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids[place:stop], mask=~file.has_id[place:stop]),
                        "start": pa.array(base + bounds[:-1]), "n_tokens": pa.array(np.diff(bounds)), "token_ids": pa.array(own, pa.binary()),
                    })
                    place = stop

    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(path)
    names = files.select(F.element_at(F.split("path", "/"), -1).alias("name"))
    counted = sorted(names.mapInArrow(totals, "name string, n_ids long").collect())  # a short row for each file
    bases, total = [], 0
    for row in counted:
        bases.append((row["name"], total))
        total += row["n_ids"]
    return spark.createDataFrame(bases, "name string, base long").repartition(max(1, len(bases))).mapInArrow(documents, _TOKENS)
