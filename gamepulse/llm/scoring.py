"""Probability of texts under a model of word sequences, by online context mixing.

Tokens are the lower-cased words of a text and one end mark. A text is coded
token by token, each as the bits of its Huffman code, and one bit after another
is predicted. Several predictors, each a table of bit counts under a hashed
context of preceding words, give a logistic vote; a gate chosen by how much the
longer contexts have seen picks the weights that combine them; and the mixed
probability is refined by how such predictions turned out so far. Weights and
refinement are learned online, in one pass over all training texts in which each
bit is first taken out of the counts, so that it is as new to the predictors as
an unseen one.

Words beyond the frequent ones share one code. Which of them it is costs its
share of the training tokens or, for new words, its spelling: the same mixing over
bits of letters, run once per distinct token and joined to the documents.

Tables of word contexts grow with the training tokens up to ``MOST_SLOT_BITS``;
beyond it, contexts share slots more often, and the gate and the weights learn to
trust them less. Every training text is counted at any size.
"""

from __future__ import annotations

from collections import Counter
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import in_parts
from gamepulse.sources.storage import stored
from gamepulse.operators.pages import ship_package

END = b"\n"
#: Tokens with a code of their own, known to every task; rarer ones, and those of more bytes, are joined.
#: Words seen once stand for the new ones of other texts, so they share the code of rarer tokens.
FREQUENT_TOKENS = 1 << 17
LEAST_FREQUENT = 2
LONGEST_FREQUENT = 64
#: Preceding words that the longest context holds, and the size its table may grow to.
WORD_ORDERS = 2
#: A further context is the latest of the most common words, which tells a text's language.
COMMON_WORDS = 64
MOST_SLOT_BITS = 22
MOST_SPELLING_BITS = 20
SMOOTHING = 0.5

#: Preceding bytes that each predictor of spellings sees.
ORDERS = (1, 2, 3, 5)
GATES = 16
STEPS = 24
_TOKENS_AT_ONCE = 1 << 15
_WORDS_AT_ONCE = 1 << 13
_COUNTED_AT_ONCE = 250_000
_PRIOR = 0.4
_RATE = 0.2


# ---------------------------------------------------------------- spelling


def spelled(tokens: list[bytes], slot_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits, table slots and token starts of tokens spelled with a blank behind each.

    Bits are (8, bytes); slots are (predictors, 8, bytes).
    """
    text = np.frombuffer(b" ".join(tokens) + b" ", dtype=np.uint8)
    sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = np.arange(len(text)) - np.repeat(starts, sizes)
    shifts = np.arange(7, -1, -1, dtype=np.uint8)[:, None]
    bits = (text >> shifts) & 1
    so_far = (np.uint32(256) | text) >> (shifts + 1).astype(np.uint32)
    slots = np.empty((len(ORDERS), 8, len(text)), dtype=np.uint32)
    context, row = np.zeros(len(text), dtype=np.uint32), 0
    for back in range(1, ORDERS[-1] + 1):
        before = np.zeros(len(text), dtype=np.uint32)
        before[back:] = text[:-back]
        before[place < back] = 0
        context = (context + before + np.uint32(back)) * np.uint32(0x9E3779B1)
        if back in ORDERS:
            slots[row] = ((context ^ (so_far * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - slot_bits)
            row += 1
    return bits, slots, starts


# ---------------------------------------------------------------- words


class WordCodes:
    """Bits that spell out frequent words, and the contexts that their predictors see.

    A word's bits are its way through a Huffman tree of the training counts, so
    frequent words take few. ``counts[0]`` belongs to all rarer tokens together,
    whose code is shared.
    """

    def __init__(self, tokens: list[bytes], counts: np.ndarray, slot_bits: int):
        self.ids = {token: k for k, token in enumerate(tokens, 1)}
        self.slot_bits = slot_bits
        leaves = len(counts)
        above, side = np.full(2 * leaves - 1, -1), np.zeros(2 * leaves - 1, dtype=np.uint8)
        heap = [(int(n), k) for k, n in enumerate(counts)]
        heapify(heap)
        pairs = np.zeros((leaves - 1, 2), dtype=np.int64)
        for node in range(leaves, 2 * leaves - 1):
            for bit in (0, 1):
                n, child = heappop(heap)
                above[child], side[child] = node, bit
                pairs[node - leaves, bit] = n
            heappush(heap, (int(pairs[node - leaves].sum()), node))
        self.node_counts = packed(pairs)
        # all leaves climb to the root together
        at, words, nodes, bits = np.arange(leaves), [], [], []
        word = np.arange(leaves)
        while len(at := at[keep := above[at] >= 0]):
            word = word[keep]
            words.append(word)
            nodes.append(above[at] - leaves)
            bits.append(side[at])
            at = above[at]
        words = np.concatenate(words) if words else np.zeros(0, dtype=np.int64)
        order = np.argsort(words, kind="stable")
        self.nodes = (np.concatenate(nodes) if nodes else words)[order].astype(np.uint32)
        self.bits = (np.concatenate(bits) if bits else words)[order].astype(np.uint8)
        self.length = np.bincount(words, minlength=leaves)
        self.start = np.cumsum(self.length) - self.length

    def read(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.get, tokens, repeat(0)), dtype=np.int32, count=len(tokens))

    def events(self, texts: list[np.ndarray]):
        """Yields bits, table slots (predictors, bits) and each bit's text, for texts given as word ids."""
        ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
        for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // (8 * _WORDS_AT_ONCE))) + 1):
            if len(group):
                yield from self._group_events([texts[k] for k in group], group)

    def _group_events(self, texts: list[np.ndarray], places: np.ndarray):
        ids = np.concatenate(texts)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        owner = np.repeat(places, sizes)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = []
        for back in range(1, WORD_ORDERS + 1):
            words = np.zeros(len(ids), dtype=np.uint32)
            words[back:] = ids[:-back] + 1
            words[place < back] = 0
            before.append(words)
        common = np.where((before[0] > 1) & (before[0] <= COMMON_WORDS + 1), np.arange(len(ids)), 0)
        latest = np.maximum.accumulate(common)
        context = np.where(latest >= np.arange(len(ids)) - place, before[0][latest], 0).astype(np.uint32) * np.uint32(0x27D4EB2F)
        contexts = [context ^ (context >> np.uint32(15))]
        context = np.zeros(len(ids), dtype=np.uint32)
        for back, words in enumerate(before, 1):
            context = (context ^ words) * np.uint32(0x9E3779B1) + np.uint32(back)
            contexts.append(context ^ (context >> np.uint32(15)))
        for k in range(0, len(ids), _WORDS_AT_ONCE):
            part = ids[k : k + _WORDS_AT_ONCE]
            length = self.length[part]
            at = np.repeat(self.start[part] - np.cumsum(length) + length, length)
            at += np.arange(len(at))
            node = self.nodes[at]
            mark = node * np.uint32(0x85EBCA6B)
            slots = [node]
            for context in contexts:
                slot = np.repeat(context[k : k + len(part)], length)
                slot ^= mark
                slot *= np.uint32(0xC2B2AE35)
                slot >>= np.uint32(32 - self.slot_bits)
                slots.append(slot)
            yield self.bits[at], slots, np.repeat(owner[k : k + len(part)], length)


# ---------------------------------------------------------------- mixing


def packed(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts as two bytes each: exact below 128, then in steps of a quarter of a doubling."""
    steps = 128 + np.rint(4 * np.log2(np.maximum(counts, 128) / 128))
    small = np.where(counts < 128, counts, steps).astype(np.uint16)
    return small[..., 0] * np.uint16(256) + small[..., 1]


def _by_packed_counts() -> tuple[np.ndarray, np.ndarray]:
    """The logistic vote, and how much a context has seen (0 to 3), for all packed counts.

    Three tables in a row: for counts as they are, without a sighted 0, and
    without a sighted 1.
    """
    byte = np.arange(256)
    count = np.where(byte < 128, byte, 128 * 2.0 ** ((byte - 128) / 4))
    zeros, ones = np.repeat(count, 256), np.tile(count, 256)
    zeros, ones = np.concatenate([zeros, np.maximum(zeros - 1, 0), zeros]), np.concatenate([ones, ones, np.maximum(ones - 1, 0)])
    return np.log((ones + _PRIOR) / (zeros + _PRIOR)).astype(np.float32), np.searchsorted([1, 4, 31], zeros + ones, side="right").astype(np.uint8)


_VOTE, _SEEN = _by_packed_counts()


def _mixed(bits: np.ndarray, slots, counts, weights: np.ndarray, own: bool):
    """Votes of the predictors, the gate and the mixed logistic value; with ``own``, each bit is taken out of its counts."""
    table = (bits.astype(np.int32) + 1) << 16 if own else np.int32(0)
    votes, gate = [], np.zeros(bits.shape, dtype=np.uint8)
    for k, slot in enumerate(slots):
        found = (counts[k].take(slot) + table).astype(np.intp)
        votes.append(_VOTE[found])
        if k >= len(slots) - 2:
            gate = gate * np.uint8(4) + _SEEN[found]
    gate, total = gate.astype(np.intp), np.zeros(bits.shape, dtype=np.float32)
    for by_gate, vote in zip(np.ascontiguousarray(weights.T, dtype=np.float32), votes):
        total += by_gate[gate] * vote
    return votes, gate, np.clip(total, -11.99, 11.99, out=total)


def _outcome(bits: np.ndarray, gate: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Where ``outcomes`` counts each bit: by gate, step of the mixed value, and the bit itself."""
    return (gate * STEPS + (total + np.float32(12)).astype(np.uint8)) * 2 + bits


def learn_online(bits: np.ndarray, slots, counts, weights: np.ndarray, outcomes: np.ndarray) -> None:
    """One online step over ``bits``: moves ``weights`` and adds to ``outcomes`` in place."""
    votes, gate, total = _mixed(bits, slots, counts, weights, own=True)
    seen = np.bincount(_outcome(bits, gate, total).ravel(), minlength=outcomes.size)
    size = np.maximum(seen.reshape(GATES, -1).sum(axis=1), 100)
    error, flat = bits - 1 / (1 + np.exp(-total)), gate.ravel()
    for k, vote in enumerate(votes):
        weights[:, k] += _RATE * np.bincount(flat, (error * vote).ravel(), minlength=GATES) / size
    outcomes += seen


def bits_log10(bits: np.ndarray, slots, counts, weights: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """log10 of the probability of each bit: predictors mixed by the gate's weights, then refined by earlier outcomes."""
    _, gate, total = _mixed(bits, slots, counts, weights, own=False)
    place = _outcome(bits, gate, total)
    # half the mixed chance, half what came of such chances, with the mixed one counting as 20 outcomes
    seen = np.repeat(outcomes.reshape(-1, 2).sum(axis=1), 2) + 20
    own, shift = (0.5 + 10 / seen).astype(np.float32), (0.5 * outcomes / seen).astype(np.float32)
    chance = 1 / (1 + np.exp(total * (1 - 2 * bits.astype(np.float32))))
    chance = own[place] * chance + shift[place]
    return np.log10(np.clip(chance, 1e-6, 1 - 1e-6, out=chance), out=chance)


def spelling_log10(tokens: list[bytes], slot_bits: int, counts, weights: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """log10 of the probability of each token's spelling."""
    bits, slots, starts = spelled(tokens, slot_bits)
    return np.add.reduceat(bits_log10(bits, slots, counts, weights, outcomes).sum(axis=0, dtype=np.float64), starts)


def _bit_counts(rows: DataFrame, events, predictors: int, slot_bits: int) -> np.ndarray:
    """How often each slot of each predictor saw a 0 and a 1, packed: (predictors, slots).

    ``events`` turns a batch of rows into bits and slots. Tasks count by
    themselves; their tables are then added up block by block. As every task
    sends whole tables, there are only two for each core.
    """
    blocks = min(1024, 1 << slot_bits)
    block = (2 << slot_bits) // blocks

    def count(batches):
        counts = np.zeros((predictors, 2 << slot_bits), dtype=np.int32)
        for batch in batches:
            for bits, slots in events(batch):
                for k, slot in enumerate(slots):
                    np.add.at(counts[k], (slot * np.uint32(2) + bits).astype(np.intp).ravel(), np.int32(1))
        counts = counts.reshape(-1, block)
        seen = np.flatnonzero([part.any() for part in counts])
        for k in range(0, len(seen), 64):
            sent = [counts[p].astype(np.min_scalar_type(counts[p].max())).tobytes() for p in seen[k : k + 64]]
            yield pa.RecordBatch.from_pydict({"part": pa.array(seen[k : k + 64], pa.int32()), "counts": pa.array(sent, pa.binary())})

    def add(batches):
        totals: dict = {}
        for batch in (part for whole in batches for part in in_parts([whole], 64)):
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total = totals.setdefault(part, np.zeros(block, dtype=np.int64))
                total += np.frombuffer(counts, dtype=f"u{len(counts) // block}")
        sums = [packed(total.reshape(-1, 2)).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int32()), "counts": pa.array(sums, pa.binary())})

    schema = "part int, counts binary"
    few = rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
    added = few.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    table = np.zeros((predictors * blocks, block // 2), dtype=np.uint16)
    for row in added.toLocalIterator():  # as large as the table, whatever the corpus
        table[row["part"]] = np.frombuffer(row["counts"], dtype=np.uint16)
    return table.reshape(predictors, -1)


def _mixer(rows: DataFrame, events, counts, predictors: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights per gate, learned online in every task and averaged, and outcomes per gate and step, summed."""

    def learn(batches):
        weights = np.full((GATES, predictors), 1 / predictors)
        outcomes = np.zeros(GATES * STEPS * 2)
        seen = 0
        for batch in batches:
            for bits, slots in events(batch):
                learn_online(bits, slots, counts.value, weights, outcomes)
                seen += bits.size
        values = np.concatenate([weights.ravel() * seen, outcomes, [seen]])
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(values)), pa.int32()), "value": pa.array(values)})

    summed = rows.mapInArrow(learn, "place int, value double").groupBy("place").agg(F.sum("value").alias("v"))
    values = np.array([r["v"] for r in summed.orderBy("place").collect()])  # of fixed size
    if not len(values) or not values[-1]:
        return np.full((GATES, predictors), 1 / predictors), np.zeros(GATES * STEPS * 2)
    cut = GATES * predictors
    return (values[:cut] / values[-1]).reshape(GATES, -1), values[cut:-1]


# ---------------------------------------------------------------- documents


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _vocabulary(rows: DataFrame) -> DataFrame:
    """Every distinct token with its count in training texts (0: only found elsewhere)."""

    def batch_of(counts: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"token": pa.array(counts, pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches):
        counts: Counter = Counter()
        for batch in in_parts(batches, 256):
            for text, train in zip(batch.column("text").to_pylist(), batch.column("train").to_pylist()):
                found = _tokens(text)
                if train:
                    counts.update(found)
                else:
                    for token in found:
                        counts.setdefault(token, 0)
                if len(counts) > _COUNTED_AT_ONCE:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    counted = rows.select("text", "train").mapInArrow(count, "token binary, n long")
    return stored(counted.groupBy("token").agg(F.sum("n").alias("n")), "vocabulary")


def score_documents(docs: DataFrame, train: Column, frequent_tokens: int = FREQUENT_TOKENS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``; others are ignored) by a model of the rows where ``train`` holds.

    Returns ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens found
    in training texts), ``train_tokens``, ``base_score`` (smoothed word
    frequencies), ``score`` (this model; both sums of log10 probabilities) and
    ``bits_per_byte``.

    A null or empty text is one end mark. Rows where ``train`` is null are not
    learned from. Repeated rows each count and each get a score. Without any
    training text, spelling alone decides.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    words = _vocabulary(rows)
    known = words.filter("n > 0")
    total, distinct, once = known.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)
    ).first()
    letter_bits = min(max(int(distinct).bit_length() + 3, 12), MOST_SPELLING_BITS)
    letters = lambda size: lambda batch: (
        spelled(part.column("token").to_pylist(), letter_bits)[:2] for part in in_parts([batch], size)
    )
    spellings = known.select("token")
    counts = spark.sparkContext.broadcast(_bit_counts(spellings, letters(_TOKENS_AT_ONCE), len(ORDERS), letter_bits))
    weights, outcomes = _mixer(spellings, letters(1024), counts, len(ORDERS))
    new = (once + 1) / (total + 2) if total else 1.0
    unit = log10(total + SMOOTHING * (distinct + 1))

    def score(batches):
        for part in in_parts(batches, _TOKENS_AT_ONCE):
            spelling = spelling_log10(part.column("token").to_pylist(), letter_bits, counts.value, weights, outcomes)
            n = part.column("n").to_numpy().astype(np.float64)
            model = np.log10((1 - new) * n / max(total, 1) + new * 10 ** np.maximum(spelling, -300))
            model = np.where(n > 0, model, np.log10(new) + spelling)
            yield part.append_column("base", pa.array(np.log10(n + SMOOTHING) - unit)).append_column("model", pa.array(model))

    scored = stored(words.mapInArrow(score, "token binary, n long, base double, model double"), "scored_tokens")
    # bounded by frequent_tokens and LONGEST_FREQUENT, whatever the size of the vocabulary
    listed = (F.col("n") >= LEAST_FREQUENT) & (F.length("token") <= LONGEST_FREQUENT)
    top = scored.filter(listed).orderBy(F.desc("n"), "token").limit(frequent_tokens).collect()
    others = total - sum(r["n"] for r in top) + 1
    slot_bits = min(max(int(total).bit_length() + 2, 12), MOST_SLOT_BITS)
    codes = WordCodes([bytes(r["token"]) for r in top], np.array([others, *(r["n"] for r in top)]), slot_bits)
    base_of = np.array([0.0, *(r["base"] for r in top)])
    log_others = log10(max(1 - sum(10 ** r["model"] for r in top), 1e-12))
    shared = spark.sparkContext.broadcast(codes)

    def read(batches):
        codes = shared.value
        for batch in in_parts(batches, 256):
            found = [_tokens(text) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(own) for own in found])
            flat = list(chain.from_iterable(found))
            ids, owner = codes.read(flat), np.repeat(np.arange(len(found)), sizes)
            unlisted = np.flatnonzero(ids == 0)
            rare = Counter(zip(owner[unlisted].tolist(), map(flat.__getitem__, unlisted.tolist())))
            n_unlisted = np.bincount(owner[unlisted], minlength=len(found))
            ends = np.cumsum(np.bincount([k for k, _ in rare], minlength=len(found)) if rare else 0 * sizes)
            times = pa.StructArray.from_arrays(
                [pa.array([token for _, token in rare], pa.binary()), pa.array(rare.values(), pa.int64())], ["token", "n"]
            )
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "train": batch.column("train"),
                "n_tokens": pa.array(sizes),
                "n_bytes": pa.array([sum(map(len, own)) + len(own) - 1 for own in found], pa.int64()),
                "n_known": pa.array(sizes - n_unlisted),
                "base": pa.array(np.bincount(owner, base_of[ids], minlength=len(found))),
                "model": pa.array(-log_others * n_unlisted),
                "ids": pa.array([own.tobytes() for own in np.split(ids, np.cumsum(sizes)[:-1])], pa.binary()),
                "rare": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), times),
            })

    columns = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, train boolean, n_tokens long, n_bytes long, n_known long, "
        "base double, model double"
    )
    coded = rows.mapInArrow(read, f"{columns}, ids binary, rare array<struct<token: binary, n: long>>")
    coded = stored(coded.withColumn("row", F.monotonically_increasing_id()), "coded_documents")

    def events_of(part):
        return shared.value.events([np.frombuffer(own, dtype=np.int32) for own in part.column("ids").to_pylist()])

    def words_of(batch):
        return ((bits, slots) for part in in_parts([batch], 1000) for bits, slots, _ in events_of(part))

    texts = coded.filter("train").select("ids")
    tables = _bit_counts(texts, lambda batch: ((bits, slots[1:]) for bits, slots in words_of(batch)), WORD_ORDERS + 1, slot_bits)
    word_counts = spark.sparkContext.broadcast([codes.node_counts, *tables])
    word_weights, word_outcomes = _mixer(texts, words_of, word_counts, WORD_ORDERS + 2)

    def score_words(batches):
        for part in in_parts(batches, 1000):
            model = part.column("model").to_numpy().copy()
            for bits, slots, owner in events_of(part):
                model += np.bincount(owner, bits_log10(bits, slots, word_counts.value, word_weights, word_outcomes), minlength=len(model))
            kept = part.drop_columns(["ids", "model"])
            yield kept.append_column("model", pa.array(model))

    in_order = coded.select("row", "doc_id", "train", "n_tokens", "n_bytes", "n_known", "base", "model", "ids")
    partial = stored(in_order.mapInArrow(score_words, f"row long, {columns}"), "partly_scored")
    rare = coded.select("row", F.explode("rare").alias("r")).select("row", "r.token", F.col("r.n").alias("times"))
    rest = (
        rare.join(scored, "token")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.col("base")).alias("more_base"),
            F.sum(F.col("times") * F.col("model")).alias("more_model"),
        )
    )
    whole = partial.join(rest, "row", "left")
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    model_score = plus("model", "more_model")
    return whole.select(
        "doc_id",
        F.col("train").alias("trained_on"),
        "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"),
        model_score.alias("score"),
        (-model_score / F.lit(log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
