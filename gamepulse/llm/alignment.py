"""How the tokens of two tokenizers line up over a corpus, with inverted bitmaps of documents per token pair.

A byte-level tokenizer (A) and a piece tokenizer (B) read the same bytes. Where
tokens of both end together, the two tokens are linked, and such places cut a
text into groups. How strong a pair of token ids is, is seen in the whole corpus.

Documents are numbered within buckets of bounded size. For each pair of ids, a
bucket has a bitmap of the documents that link it, and further bitmaps (planes)
that hold, bit by bit, how many more times they do. Bitmaps are compressed: only
words with a set bit are kept. Popcounts over all buckets count a pair's
documents and links, and the same bitmaps carry the pair's strength back to its
documents. No text and no list of links is ever shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.words import ByteTokenizer, PieceEncoder, joinable, pieces
from gamepulse.operators.pages import ship_package
from gamepulse.sources.storage import stored

PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text and documents that one bucket holds; a longer text has a bucket of its own.
BUCKET_BYTES = 4 << 20
BUCKET_DOCS = 8192
#: Pieces of text whose alignment a worker remembers.
REMEMBERED = 300_000
_PAIRS_AT_ONCE = 1000
_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string"
#: Words of bitmaps: the plane, which 64 documents the word covers, and their bits.
_WORDS = "array<struct<plane: int, place: int, bits: long>>"


# ---------------------------------------------------------------- one bucket


class PieceTokenizer:
    """A piece tokenizer file, read once on the driver and built once in each Python worker."""

    _built: dict = {}

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
            self._file = spark.sparkContext.broadcast(file.read())

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        data = self._file.value
        if data not in self._built:
            self._built.clear()
            self._built[data] = sentencepiece.SentencePieceProcessor(model_proto=data)
        return self._built[data]


def piece_tokens(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, by id: the blank mark is a blank, a byte piece its byte."""
    ids = range(processor.vocab_size())
    return [
        bytes([int(processor.id_to_piece(k)[3:5], 16)]) if processor.is_byte(k) else processor.id_to_piece(k).replace("▁", " ").encode()
        for k in ids
    ]


class Aligner:
    """Aligns the tokens of pieces of text, each starting with a blank, and remembers the last ones.

    ``place`` has the row of every piece, -1 where a tokenizer changes its
    bytes. Rows have ``n_a``, ``n_b`` and ``n_links`` in ``counts``, the ids as
    text in ``groups`` and their links, A's id times 2^32 plus B's, in ``pairs``
    from ``first`` on.
    """

    def __init__(self, encoder: PieceEncoder, processor: sentencepiece.SentencePieceProcessor):
        self._encoder, self._processor = encoder, processor
        self._b_tokens = piece_tokens(processor)
        self._a_lengths = np.array([len(t) for t in encoder.tokens], dtype=np.int64)
        self._b_lengths = np.array([len(t) for t in self._b_tokens], dtype=np.int64)
        #: Ids as text with what follows them: another token of the side, the other side, the next group, the next piece.
        self._names = {
            mark: [f"{k}{mark}" for k in range(max(len(self._a_lengths), len(self._b_lengths)))] for mark in ",|;\n"
        }
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((3, 0), dtype=np.int64)
        self.first = self.pairs = np.zeros(0, dtype=np.int64)

    def _b_ids(self, words: list[str]) -> tuple[list[list[int]], list[bool]]:
        """B's ids in runs of pieces that are encoded together, and for every piece whether they stand for its bytes."""
        together = [words[k : k + _PAIRS_AT_ONCE] for k in range(0, len(words), _PAIRS_AT_ONCE)]
        runs: list[list[str]] = []
        for run in together:
            runs += [run] if all(map(joinable, run)) else [[w] for w in run]
        ids, right = [], []
        for run, own in zip(runs, self._processor.encode(["".join(run)[1:] for run in runs], num_threads=1)):
            if b"".join(map(self._b_tokens.__getitem__, own)) == "".join(run).encode():
                ids.append(own)
                right += [True] * len(run)
            else:  # find the pieces to blame
                for word, alone in zip(run, self._processor.encode([w[1:] for w in run], num_threads=1)):
                    same = b"".join(map(self._b_tokens.__getitem__, alone)) == word.encode()
                    ids.append(alone if same else [])
                    right.append(same)
        return ids, right

    def learn(self, words: list[str]) -> None:
        """Align the pieces that are not known yet."""
        if len(self.place) + len(words) > REMEMBERED:
            self._forget()
        words = [w for w in words if w not in self.place]
        if not words:
            return
        words = sorted(words, key=joinable)  # so that few runs are split
        b_runs, right = self._b_ids(words)
        good = [w for w, r in zip(words, right) if r]
        a, first = self._encoder.encode_pieces(good)
        a = a.astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_runs), dtype=np.int64)
        a_end, b_end = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        bounds = np.cumsum(np.array([0] + [len(w.encode()) for w in good], dtype=np.int64))
        at = np.searchsorted(b_end, a_end)
        shared = b_end[at] == a_end
        ends = a_end[shared]
        # every token in order of its group, A's before B's, with the mark that follows it
        group = np.concatenate([np.searchsorted(ends, a_end) * 2, np.searchsorted(ends, b_end) * 2 + 1])
        order = np.argsort(group, kind="stable")
        last = np.append(np.diff(group[order]) != 0, True)[: len(order)]
        piece_end = np.isin(np.concatenate([a_end, b_end])[order], bounds[1:])
        side_b = group[order] % 2 == 1
        names = self._names
        text = "".join(
            names["," if not l else "|" if not s else "\n" if p else ";"][k]
            for k, l, s, p in zip(np.concatenate([a, b])[order].tolist(), last.tolist(), side_b.tolist(), piece_end.tolist())
        )
        count = lambda found: np.diff(np.searchsorted(found, bounds, side="right"))
        links, known = count(ends), len(self.groups)
        self.place.update((w, -1) for w, r in zip(words, right) if not r)
        self.place.update(zip(good, range(known, known + len(good))))
        self.groups += text.split("\n")[: len(good)]
        self.counts = np.hstack([self.counts, [np.diff(first), count(b_end), links]])
        self.first = np.append(self.first, len(self.pairs) + np.cumsum(links) - links)
        self.pairs = np.append(self.pairs, (a[shared] << 32) | b[at[shared]])


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, in a row."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def bitmaps(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of links: the distinct keys, where the words of each begin, and the words (plane, place, bits).

    Plane 0 holds the documents with a link of the key. Plane k above holds
    those whose number of further links has bit k - 1.
    """
    n_docs = int(documents.max(initial=0)) + 1
    names, key = np.unique(keys, return_inverse=True)
    entry, times = np.unique(key * n_docs + documents, return_counts=True)
    key, doc, more = entry // n_docs, entry % n_docs, times - 1
    planes = [(0, np.arange(len(entry)))]
    planes += [(k + 1, np.flatnonzero(more >> k & 1)) for k in range(int(more.max(initial=0)).bit_length())]
    words = np.zeros(0, dtype=[("key", np.int64), ("plane", np.int32), ("place", np.int32), ("bits", np.uint64)])
    for plane, held in planes:
        place = key[held] * (n_docs // 64 + 1) + doc[held] // 64
        start = np.flatnonzero(np.append(True, np.diff(place) != 0)[: len(place)])
        merged = np.zeros(len(start), dtype=words.dtype)
        merged["key"], merged["plane"], merged["place"] = key[held][start], plane, doc[held][start] // 64
        if len(start):
            merged["bits"] = np.bitwise_or.reduceat(np.uint64(1) << (doc[held] % 64).astype(np.uint64), start)
        words = np.concatenate([words, merged])
    words = words[np.argsort(words["key"], kind="stable")]
    return names, np.searchsorted(words["key"], np.arange(len(names) + 1)), words


def documents_of(words: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """Sum of ``weight`` over the links that bitmap words (plane, place, bits) hold, for each document."""
    total = np.zeros((n_docs + 63) // 64 * 64, dtype=np.int64)
    times = np.left_shift(1, np.maximum(words["plane"] - 1, 0))
    step = 1 << 16
    for at in range(0, len(words), step):
        part = words[at : at + step]
        bits = np.unpackbits(part["bits"].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, bit = np.nonzero(bits)
        np.add.at(total, part["place"][word] * 64 + bit, (weight * times)[at : at + step][word])
    return total[:n_docs]


# ---------------------------------------------------------------- DataFrames


def _buckets(batches):
    """Rows of Arrow batches in parts of bounded text."""
    for batch in batches:
        size = np.cumsum(np.array([len(t or "") for t in batch.column("text").to_pylist()]))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = min(max(start + 1, int(np.searchsorted(size, before + BUCKET_BYTES, side="right"))), start + BUCKET_DOCS, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def _aligned(docs: DataFrame, a_file: str | None, b_file: str | None) -> DataFrame:
    """A row ``doc`` for every document and a row ``pair`` for every bucket and pair of ids linked in it."""
    spark = docs.sparkSession
    ship_package(spark)
    a, b = ByteTokenizer(spark, a_file, special=False), PieceTokenizer(spark, b_file)
    doc_type = T.StructType.fromDDL(f"doc_id long, place int, {_COUNTS}")
    pair_type = T.StructType.fromDDL(f"a int, b int, words {_WORDS}")
    schema = T.StructType().add("bucket", "long").add("doc", doc_type).add("pair", pair_type)
    word_arrow = pa.struct([("plane", pa.int32()), ("place", pa.int32()), ("bits", pa.int64())])
    doc_arrow = pa.struct([("doc_id", pa.int64()), ("place", pa.int32()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string())])
    pair_arrow = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("words", pa.list_(word_arrow))])

    def batch(bucket: int, docs: pa.Array | None, pairs: pa.Array | None) -> pa.RecordBatch:
        rows = len(docs if docs is not None else pairs)
        columns = [pa.array(np.full(rows, bucket)), docs if docs is not None else pa.nulls(rows, doc_arrow), pairs if pairs is not None else pa.nulls(rows, pair_arrow)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "doc", "pair"])

    def align(batches):
        aligner = Aligner(a.encoder(), b.processor())
        for number, rows in enumerate(_buckets(batches)):
            bucket = (TaskContext.get().partitionId() << 32) + number
            cut = [pieces(f" {t}") if t else [] for t in rows.column("text").to_pylist()]
            aligner.learn(list(dict.fromkeys(chain.from_iterable(cut))))
            sizes = np.array([len(own) for own in cut], dtype=np.int64)
            word = np.fromiter(map(aligner.place.__getitem__, chain.from_iterable(cut)), dtype=np.int64, count=int(sizes.sum()))
            of = np.repeat(np.arange(len(cut)), sizes)
            right = ~np.isin(of, of[word < 0])
            word, of = word[right], of[right]
            sums = np.zeros((3, len(cut)), dtype=np.int64)
            for total, count in zip(sums, aligner.counts):
                np.add.at(total, of, count[word])
            bounds = np.searchsorted(of, np.arange(len(cut) + 1)).tolist()
            named = [";".join(map(aligner.groups.__getitem__, word[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
            sums = [*sums[:2], sums[2], sums[2]]  # every group ends with one link
            columns = [rows.column("doc_id"), pa.array(np.arange(len(cut), dtype=np.int32)), *map(pa.array, sums), pa.array(named, pa.string())]
            yield batch(bucket, pa.StructArray.from_arrays(columns, fields=list(doc_arrow)), None)
            links = aligner.counts[2][word]
            keys, first, bits = bitmaps(aligner.pairs[spread(aligner.first[word], links)], np.repeat(of, links))
            values = pa.StructArray.from_arrays([pa.array(bits["plane"]), pa.array(bits["place"]), pa.array(bits["bits"].view(np.int64))], fields=list(word_arrow))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)
            ids = [pa.array((keys >> 32).astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32))]
            yield batch(bucket, None, pa.StructArray.from_arrays([*ids, lists], fields=list(pair_arrow)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``n_docs`` and ``n_links`` of every pair of ids, and whether no other pair of its ``b`` has more links."""
    held = F.expr("aggregate(filter(words, w -> w.plane = 0), 0L, (total, w) -> total + bit_count(w.bits))")
    links = F.expr(
        "aggregate(words, 0L, (total, w) -> total + shiftleft(cast(bit_count(w.bits) as bigint), greatest(w.plane - 1, 0)))"
    )
    counted = pairs.groupBy("a", "b").agg(F.sum(held).alias("n_docs"), F.sum(links).alias("n_links"))
    counted = stored(counted, "pair_counts")
    most = counted.groupBy("b").agg(F.max("n_links").alias("most"))
    return counted.join(most, "b").select("a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def align_documents(
    docs: DataFrame,
    a_file: str | None = None,
    b_file: str | None = None,
    groups_as: Callable[[Column], Column] = lambda groups: groups,
) -> tuple[DataFrame, DataFrame]:
    """Alignment of every document, and the counts of every pair of ids (see ``pair_counts``).

    Documents have ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their B id), ``count_sum``
    (of the counts of all links) and ``groups`` (ids of A and B, as
    ``a1,a2|b1;a3|b2``). ``groups_as`` turns the last into what is to be kept
    before it is stored, such as a digest.

    Both tokenizers read the text with a blank in front. A null or empty text,
    or one whose bytes a tokenizer changes, has no tokens: zeros and an empty
    string. Rows, repeated ones too, map one to one; an empty table gives
    empty tables; other columns are ignored.
    """
    found = _aligned(docs, a_file, b_file)
    kept = F.when(F.col("doc").isNotNull(), F.col("doc").withField("groups", groups_as(F.col("doc.groups"))))
    found = stored(found.select("bucket", kept.alias("doc"), "pair"), "alignment")
    pairs = found.filter("pair is not null").select("bucket", "pair.*")
    counts = stored(pair_counts(pairs), "pair_strengths")

    def gather(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table.column("words").combine_chunks()
        flat, sizes = lists.flatten(), lists.value_lengths().to_numpy()
        words = np.zeros(len(flat), dtype=[("plane", np.int64), ("place", np.int64), ("bits", np.uint64)])
        words["plane"], words["place"] = flat.field("plane").to_numpy(), flat.field("place").to_numpy()
        words["bits"] = flat.field("bits").to_numpy().view(np.uint64)
        n_docs = (int(words["place"].max()) + 1) * 64
        sums = [documents_of(words, np.repeat(table.column(n).to_numpy(), sizes), n_docs) for n in ("best", "n_links")]
        held = np.flatnonzero(sums[1])
        bucket = np.full(len(held), table.column("bucket")[0].as_py())
        return pa.table({"bucket": bucket, "place": held.astype(np.int32), "n_best": sums[0][held], "count_sum": sums[1][held]})

    strengths = counts.select("a", "b", F.col("best").cast("long").alias("best"), "n_links")
    back = (
        pairs.join(strengths, ["a", "b"])
        .select("bucket", "words", "best", "n_links")
        .groupBy("bucket")  # at most the pairs of BUCKET_BYTES of text
        .applyInArrow(gather, "bucket long, place int, n_best long, count_sum long")
    )
    own = found.filter("doc is not null").select("bucket", "doc.*").join(back, ["bucket", "place"], "left")
    none = F.lit(0).cast("long")
    return (
        own.select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
            F.coalesce("count_sum", none).alias("count_sum"), "groups",
        ),
        counts,
    )
