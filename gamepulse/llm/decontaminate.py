"""Benchmark passages inside documents, found in spite of a few edits.

An item of a benchmark may differ from its copy in a document by an edit budget
in proportion to its length. Cut into one piece more than the budget, at least
one piece must survive every allowed set of edits unchanged. All pieces are
looked up in a document at once, and around each hit the whole item is compared
by Myers' bit-parallel edit distance. An item too short for any edit must stand
as whole words, so that it is not found inside longer ones.

Texts are compared in lower case with white space collapsed to single blanks.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators.pages import ship_package

#: Edits allowed for each character of an item.
ERROR_SHARE = 0.05
#: Benchmark rows that one pass over the documents looks for.
ITEMS_PER_PASS = 50_000
#: Characters from which on a passage says that a document holds benchmark text; a shorter one may stand anywhere.
SHORTEST_LEAK = 20


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a passage."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not inside(start) and not inside(end)


class Item:
    """A benchmark text with its edit budget, pieces and character masks."""

    def __init__(self, item_id, text: str, error_share: float):
        self.item_id, self.text = item_id, text
        self.budget = int(len(text) * error_share)
        cuts = [len(text) * k // (self.budget + 1) for k in range(self.budget + 2)]
        self.pieces = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.masks: dict[str, int] = defaultdict(int)
        for k, char in enumerate(text):
            self.masks[char] |= 1 << k

    def best_match(self, text: str) -> tuple[int, int]:
        """Smallest edit distance between the item and any part of ``text``, and where that part ends."""
        size = len(self.text)
        last, full = 1 << (size - 1), (1 << size) - 1
        masks = self.masks
        more, less, distance = full, 0, size
        best = (size, 0)
        for place, char in enumerate(text, 1):
            equal = masks.get(char, 0)
            diagonal = (((equal & more) + more) ^ more) | equal | less
            up = less | (full & ~(diagonal | more))
            down = more & diagonal
            if up & last:
                distance += 1
            elif down & last:
                distance -= 1
            up, down = (up << 1) & full, (down << 1) & full
            more = down | (full & ~(diagonal | up))
            less = up & diagonal
            if distance < best[0]:
                best = (distance, place)
        return best


class Matcher:
    """All pieces of a set of items in one automaton."""

    def __init__(self, rows: list[tuple], error_share: float):
        self.items = [Item(i, text, error_share) for i, text in rows]
        places = defaultdict(list)
        for number, item in enumerate(self.items):
            for offset, piece in item.pieces:
                places[piece].append((number, offset + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple]:
        """(item id, edit distance, place where the passage ends) of each item found in ``text``."""
        if not self.items or not text:
            return []
        text = normalized(text)
        starts = defaultdict(set)
        for end, found in self.automaton.iter(text):
            for number, within in found:
                starts[number].add(end + 1 - within)
        out = []
        for number, begins in starts.items():
            item = self.items[number]
            if not item.budget:
                places = [b + len(item.text) for b in begins if _whole_words(text, b, b + len(item.text))]
                out += [(item.item_id, 0, min(places))] if places else []
                continue
            best = None
            for low, high in _joined(sorted(begins), len(item.text)):
                low = max(low - item.budget, 0)
                distance, place = item.best_match(text[low : high + len(item.text) + item.budget])
                if distance <= item.budget and (best is None or distance < best[0]):
                    best = (distance, low + place)
            if best:
                out.append((item.item_id, *best))
        return out


def _joined(starts: list[int], reach: int):
    """First and last of each run of starts that lie within ``reach`` of the one before."""
    first = last = starts[0]
    for start in starts[1:]:
        if start > last + reach:
            yield first, last
            first = start
        last = start
    yield first, last


def _matchers(benchmark: DataFrame, error_share: float, items_per_pass: int, shortest: int = 1):
    """A matcher for each block of ``benchmark``; each block is of bounded size. Items of under ``shortest`` characters are left out."""
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    blocks = max(1, -(-items.count() // items_per_pass))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = [(r["item_id"], normalized(r["text"])) for r in rows]
        yield sorted((x for x in texts if len(x[1]) >= shortest), key=repr)


def _built(rows: list[tuple], error_share: float):
    """The matcher for ``rows``, built once in each Python worker that asks for it."""
    kept: list[Matcher] = []

    def matcher() -> Matcher:
        if not kept:
            kept.append(Matcher(rows, error_share))
        return kept[0]

    return matcher


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, items_per_pass: int = ITEMS_PER_PASS
) -> DataFrame:
    """Each document (``doc_id``, ``text``) with each item of ``benchmark`` (``item_id``, ``text``) that it holds.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits of the closest copy)
    and ``ends_at`` (the character of the normalised text where it ends).

    Null and blank texts hold nothing and items without text are found nowhere.
    Repeated documents each give their rows; repeated items count once; items
    of equal text and different ids are all reported.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType(
        [docs.schema["doc_id"], benchmark.schema["item_id"]]
        + [T.StructField("distance", T.IntegerType()), T.StructField("ends_at", T.LongType())]
    )
    result = None
    for rows in _matchers(benchmark, error_share, items_per_pass):
        build = _built(rows, error_share)

        def find(batches, build=build):
            for batch in batches:
                found = [(d, *m) for d, t in zip(batch["doc_id"], batch["text"]) for m in build().matches(t)]
                yield pd.DataFrame(found, columns=schema.names)

        part = docs.select("doc_id", "text").mapInPandas(find, schema)
        result = part if result is None else result.unionByName(part)
    return result


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = ERROR_SHARE,
    items_per_pass: int = ITEMS_PER_PASS,
    shortest: int = SHORTEST_LEAK,
) -> DataFrame:
    """``docs`` without the rows that hold a passage of ``benchmark``; columns stay as they are.

    Items of under ``shortest`` characters, such as one-word answers, remove
    nothing. Null and blank texts stay, repeated rows stay or go together, and
    an empty table on either side changes nothing.
    """
    ship_package(docs.sparkSession)
    for rows in _matchers(benchmark, error_share, items_per_pass, shortest):
        docs = docs.filter(_holds_none(_built(rows, error_share))("text"))
    return docs


def _holds_none(build):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        matcher = build()
        return pd.Series([not matcher.matches(t) for t in texts], dtype=bool)

    return clean
