"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint has 64 bits; a bit is set when more than half of the
hashes of its word shingles have it set. Fingerprints that differ in at most
``max_bits`` bits are linked, and documents in one connected component of links
are near-duplicates.

Links are found on distinct fingerprints only, through a two-part index:

* Upper nodes are Spark groups. The 64 bits are cut into blocks; two
  fingerprints within the allowed distance agree on all but ``max_bits`` of the
  blocks, so each fingerprint enters one group for every choice of blocks to
  leave out, keyed by its remaining masked bits. The bits left open bound the
  size of a group, whatever the data holds.
* Inside a group, fingerprints are sorted by Gray rank, which puts similar
  codes side by side. Runs of neighbours become nodes that hold the bits all
  their members share, runs of nodes become higher nodes, and a search adds up
  differences from the top down and drops a whole node once they exceed the
  allowed distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.components import components
from gamepulse.sources.storage import stored
from gamepulse.operators.pages import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Blocks beyond the allowed distance: with 2 bits, 6 blocks of 10 or 11 bits leave at most 22 bits open.
EXTRA_BLOCKS = 4
FANOUT = 16
_SHINGLES_AT_ONCE = 1 << 16
_QUERIES_AT_ONCE = 1 << 12


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        stop = min(start + _SHINGLES_AT_ONCE, count)
        shingles = map(b" ".join, zip(*(words[start + k : stop + k] for k in range(width))))
        hashes = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a string column, computed in Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


# ---------------------------------------------------------------- index


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Codes sorted by Gray rank under levels of nodes that factor out shared bits."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        shared, pattern = np.full(len(codes), full), self.codes
        levels = [(shared, pattern)]
        while len(pattern) > FANOUT:
            starts = np.arange(0, len(pattern), FANOUT)
            ones = np.bitwise_and.reduceat(pattern, starts)
            zeros = ~np.bitwise_or.reduceat(pattern, starts)
            shared = np.bitwise_and.reduceat(shared, starts) & (ones | zeros)
            pattern = ones & shared
            levels.append((shared, pattern))
        self.levels = levels[::-1]

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``queries``, position in ``self.codes``) within ``max_bits`` bits."""
        top = len(self.levels[0][1])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(node), dtype=np.uint8)
        above = np.zeros(len(node), dtype=np.uint64)
        for depth, (shared, pattern) in enumerate(self.levels):
            if depth:
                query, above, differing = (np.repeat(x, FANOUT) for x in (query, above, differing))
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(pattern)
                query, node, above, differing = query[there], node[there], above[there], differing[there]
            own = shared[node] & ~above
            differing = differing + np.bitwise_count((queries[query] ^ pattern[node]) & own)
            near = differing <= max_bits
            query, node, differing, above = query[near], node[near], differing[near], shared[node[near]]
        return query, node


def _lowest_linked(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code of the index order, the position of the first code it is chained to."""
    index = GrayIndex(codes)
    label = np.arange(len(codes))
    for start in range(0, len(codes), _QUERIES_AT_ONCE):
        query, found = index.search(index.codes[start : start + _QUERIES_AT_ONCE], max_bits)
        query = query + start
        while True:
            low = np.minimum(label[query], label[found])
            before = label.copy()
            np.minimum.at(label, label[query], low)
            np.minimum.at(label, label[found], low)
            label = label[label]
            if np.array_equal(before, label):
                break
    while not np.array_equal(label, label[label]):
        label = label[label]
    return np.stack([index.codes, index.codes[label]])


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that chain all fingerprints of ``codes`` within ``max_bits`` bits.

    ``codes`` has one column of distinct signed 64-bit fingerprints. Codes that
    are near each other come out connected, by a link or by a chain of true
    links' ends, without all pairs of a dense group being listed.
    """
    ship_package(codes.sparkSession)
    code = F.col(codes.columns[0])
    blocks = max_bits + EXTRA_BLOCKS
    edges = [64 * k // blocks for k in range(blocks + 1)]
    keys = []
    for number, left_out in enumerate(combinations(range(blocks), max_bits)):
        open_bits = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in left_out)
        mask = ~open_bits & 0xFFFFFFFFFFFFFFFF
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), code.bitwiseAND(F.lit(signed)).alias("bits")))
    groups = (
        codes.select(code.alias("code"), F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.choice", "key.bits")
        .agg(F.collect_list("code").alias("codes"))
        .filter(F.size("codes") > 1)
        .select("codes")
    )

    def link(batches):
        for batch in batches:
            found = [_lowest_linked(np.asarray(c, dtype=np.int64).view(np.uint64), max_bits) for c in batch["codes"]]
            pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.uint64)
            pairs = pairs[:, pairs[0] != pairs[1]].view(np.int64)
            yield pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    return groups.mapInPandas(link, "a long, b long")


# ---------------------------------------------------------------- documents


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` among all documents reachable through links.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows each keep their row. A null ``doc_id`` keeps its row
    and takes part in links; it is never a component's id unless no other id
    is there. An empty table gives an empty table.
    """
    marked = _components(stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("code")), "fingerprints"), max_bits)
    return marked.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component_id`` to stored ``rows`` of (``doc_id``, ``code``, ...)."""
    codes = stored(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = components(fingerprint_links(codes.select("code"), max_bits))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("code", "component_id"), "code")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates: the one with the smallest ``doc_id``.

    ``docs`` must be read straight from stored files, as it is read twice and
    its rows are told apart by their file and their place there, which do not
    depend on how a scan is split. Among rows that share the smallest id, the
    first one by file name and place stays. All columns are kept as they are.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    rows = stored(
        docs.select(place.alias("row"), "doc_id", fingerprint_column(F.col("text"), shingle_words).alias("code")), "fingerprints"
    )
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    codes = stored(rows.groupBy("code").agg(F.min(first).alias("first")), "codes")
    roots = components(fingerprint_links(codes.select("code"), max_bits))
    kept = (
        codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
        .groupBy(F.coalesce("root", "code").alias("root"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.row.file").alias("kept_file"), F.col("first.row.at").alias("kept_at"))
    )
    columns = [F.col(f"docs.`{c}`") for c in docs.columns]
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("docs"), place.alias("row"))
    same_row = (F.col("row.file") == F.col("kept_file")) & (F.col("row.at") == F.col("kept_at"))
    return numbered.join(kept, same_row, "left_semi").select(*columns)
