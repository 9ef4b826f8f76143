"""Ranked lexical search by scanning the documents themselves for the terms of all items.

There is no index over documents. An Aho-Corasick automaton of the items' terms,
each guarded by a blank on either side, reads every text once and counts the
terms in it; texts are first mapped so that blanks stand exactly between terms.
Each term leads to the items that hold it, so a second pass over the counts
scores a document against all its items at once and keeps the best of each task.

Items are taken in blocks of bounded size, so the broadcast automaton does not
grow with the number of items; more items mean more scans.
"""

from __future__ import annotations

from itertools import accumulate, chain
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.batches import in_parts
from gamepulse.operators.pages import ship_package
from gamepulse.sources.storage import stored

#: Bytes of item text whose terms one automaton holds.
BLOCK_BYTES = 16 << 20
TOP = 10
_FOUND = "doc_id long, n_terms long, terms array<int>, counts array<long>"
_BEST = "item int, doc_id long, score long"
_SCORES_AT_ONCE = 1 << 22

# letters A-Z in lower case, digits, a-z and all bytes of non-ASCII characters as they are, blanks for the rest
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def guarded_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds the terms, each only between two blanks, and gives their places in the list."""
    automaton = ahocorasick.Automaton()
    for place, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", place)
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, texts: list[bytes], n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text; then, sorted by text, text * ``n_terms`` + term of all found terms and how often each occurs."""
    joined = b" ".join([b"", *texts, b""]).translate(_TERM_BYTES)
    starts = np.fromiter(accumulate((len(t) + 1 for t in texts), initial=1), dtype=np.int64, count=len(texts) + 1)
    blank = np.frombuffer(joined, dtype=np.uint8) == 32
    ends = np.flatnonzero(blank[1:] & ~blank[:-1])
    sizes = np.diff(np.searchsorted(ends, starts))
    hits = np.fromiter(automaton.iter(joined.decode("latin-1")), dtype=[("end", np.int64), ("term", np.int64)])
    of = np.searchsorted(starts, hits["end"] - 1, side="right") - 1
    return sizes, *np.unique(of * n_terms + hits["term"], return_counts=True)


class ItemBlock:
    """Terms of some items and the way from a term to its items; small enough to broadcast."""

    def __init__(self, texts: dict[object, list[str | None]]):
        held = {item: set(chain.from_iterable(map(terms_of, parts))) for item, parts in texts.items()}
        self.items = [item for item, terms in held.items() if terms]
        self.terms = sorted(set().union(*held.values()))
        place = {term: k for k, term in enumerate(self.terms)}
        links = np.array(
            sorted((place[term], k) for k, item in enumerate(self.items) for term in held[item]), dtype=np.int64
        ).reshape(-1, 2)
        self.item_of = links[:, 1]
        self.first = np.searchsorted(links[:, 0], np.arange(len(self.terms) + 1))

    def scores(self, document: np.ndarray, term: np.ndarray, gain: np.ndarray, documents: int) -> np.ndarray:
        """(documents, items): the gains of each document's terms, added up for every item that holds them."""
        width = self.first[term + 1] - self.first[term]
        entry = np.repeat(np.arange(len(term)), width)
        behind = np.arange(len(entry)) - np.repeat(np.cumsum(width) - width, width)
        total = np.zeros(documents * len(self.items), dtype=np.int64)
        np.add.at(total, document[entry] * len(self.items) + self.item_of[self.first[term[entry]] + behind], gain[entry])
        return total.reshape(documents, len(self.items))


def best_of(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` entries of each item by falling score, equal scores by document."""
    found = found[np.lexsort((found["doc"], found["known"], -found["score"], found["item"]))]
    first = np.searchsorted(found["item"], found["item"])
    return found[np.arange(len(found)) - first < top]


def _item_blocks(items: DataFrame, block_bytes: int):
    """Items with their texts, in blocks of about ``block_bytes``. Rows of one item share a block."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    keyed = items.select("item_id", "text").distinct()
    for block in range(blocks):
        rows = keyed.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts: dict[object, list[str | None]] = {}
        for row in rows.toLocalIterator():
            texts.setdefault(row["item_id"], []).append(row["text"])
        yield ItemBlock(texts)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. Each term of an item adds its weight in the corpus times a share
    that rises with its count in the document and falls with the document's
    length. Only scores above 0 count; equal ones rank by ``doc_id``, a null id
    first. Null and empty texts have no terms: such documents are found by no
    item, such items find none. Rows of one item are one item with the terms of
    all; repeated documents rank one by one. Empty tables give an empty table.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    item_type = items.schema["item_id"].dataType
    ranked = spark.createDataFrame([], T.StructType([T.StructField("item_id", item_type)]).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for block in _item_blocks(items, block_bytes):
        if not block.items:
            continue
        found = stored(_count(texts, block), "term_counts")
        best = _best_documents(found, block, top)
        names = spark.createDataFrame(list(enumerate(block.items)), T.StructType().add("item", "integer").add("item_id", item_type))
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
        ranks = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        ranked = ranked.unionByName(ranks.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return ranked


def _count(texts: DataFrame, block: ItemBlock) -> DataFrame:
    """Length of each document in terms, and the counts of the block's terms in it."""
    automaton = texts.sparkSession.sparkContext.broadcast(guarded_automaton(block.terms))
    n_terms = len(block.terms)

    def count(batches):
        for part in in_parts(batches, 256):
            own = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
            sizes, keys, counts = count_terms(automaton.value, own, n_terms)
            bounds = pa.array(np.searchsorted(keys, np.arange(len(own) + 1) * n_terms).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in ((keys % n_terms).astype(np.int32), counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return texts.mapInArrow(count, _FOUND)


def _best_documents(found: DataFrame, block: ItemBlock, top: int) -> DataFrame:
    """The best documents of every task for each item of the block."""
    spark = found.sparkSession
    n_docs, length = found.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    weights = np.zeros(len(block.terms), dtype=np.int64)
    for term, holding in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * holding + 1)))
    known = spark.sparkContext.broadcast((block, weights))
    # in decimals, as the product can pass 64 bits in a large corpus
    damping = F.expr(f"10 + (90 * cast(n_terms as decimal(20, 0)) * {n_docs}) div {length or 1}").cast("long")
    entry = np.dtype([("item", np.int32), ("known", bool), ("doc", np.int64), ("score", np.int64)])

    def best(batches):
        block, weights = known.value
        kept, floor_of = np.zeros(0, dtype=entry), np.zeros(len(block.items), dtype=np.int64)
        for part in in_parts(batches, max(1, min(256, _SCORES_AT_ONCE // len(block.items)))):
            terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
            of = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
            term = terms.flatten().to_numpy()
            gain = weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * part.column("damping").to_numpy()[of]))
            scores = block.scores(of, term, gain, len(part))
            row, item = np.nonzero((scores > 0) & (scores >= floor_of))
            more = np.zeros(len(row), dtype=entry)
            ids = part.column("doc_id")
            more["item"], more["score"] = item, scores[row, item]
            more["known"], more["doc"] = ids.is_valid().to_numpy(False)[row], ids.fill_null(0).to_numpy()[row]
            kept = best_of(np.concatenate([kept, more]), top)
            last = np.flatnonzero(np.arange(len(kept)) - np.searchsorted(kept["item"], kept["item"]) == top - 1)
            floor_of[kept["item"][last]] = kept["score"][last]
        ids = pa.array(kept["doc"], mask=~kept["known"])
        yield pa.RecordBatch.from_arrays([pa.array(kept["item"]), ids, pa.array(kept["score"])], ["item", "doc_id", "score"])

    scored = found.filter(F.size("terms") > 0).select("doc_id", "terms", "counts", damping.alias("damping"))
    return scored.mapInArrow(best, _BEST)
