"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

A feature is whether a hashed run of 4, 6 or 8 bytes of the lower-cased text
occurs in it. Over the labelled texts each feature gets a log-count ratio: how
much likelier it is in toxic texts than in others. A logistic regression then
learns weights on the presence of features multiplied by their ratios, so it
begins from naive Bayes and corrects it.

The longer a text, the more features it holds by chance. Long texts are
therefore read in overlapping windows of bounded size, both for fitting and for
scoring, and a text is as toxic as its most toxic window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.sources.storage import stored
from gamepulse.operators.pages import ship_package

#: Labelled texts that the classifier is fitted on at most; beyond, those with the lowest hash of their id are taken.
SAMPLE_ROWS = 20_000
#: A text is called toxic from this score on.
THRESHOLD = 0.7

NGRAM_BYTES = (4, 6, 8)
BUCKET_BITS = 21
#: Features that enter the regression: those that speak most surely for toxic texts.
MAX_FEATURES = 10_000
MIN_TEXTS = 3
#: Log-count ratio over its standard error from which a feature counts as more than chance.
MIN_STRENGTH = 2.5
_SLICES = 64
#: Tasks that count the sample, each with a table of all buckets.
_COUNTERS = 16
#: Bytes of half a window; few texts are longer than a whole one.
_BLOCK = 1 << 13
_STEPS = 300
_ENTRIES = 1 << 20


def ngram_buckets(text: bytes):
    """For each block of a text, arrays of its hashed n-grams, one per n-gram length."""
    text = b" %b " % b" ".join(text.lower().split())
    for start in range(0, max(len(text) - 2, 0), _BLOCK):
        codes = np.frombuffer(text[start : start + _BLOCK + NGRAM_BYTES[-1] - 1], dtype=np.uint8).astype(np.uint32)
        rolled, block = codes, []
        for width in range(2, NGRAM_BYTES[-1] + 1):
            if len(rolled) < 2:
                break
            rolled = rolled[:-1] * np.uint32(0x01000193) + codes[width - 1 :]
            if width in NGRAM_BYTES:
                block.append((rolled * np.uint32(0x9E3779B1) + np.uint32(width)) >> np.uint32(32 - BUCKET_BITS))
        if block:
            yield block


def present(text: bytes, wanted: np.ndarray):
    """For each window of ``text``, its distinct buckets for which ``wanted`` is true.

    A window is two neighbouring blocks, so each passage of up to a block lies
    whole in one. Every text has at least one window.
    """
    before, windows = None, 0
    for block in ngram_buckets(text):
        found = np.unique(np.concatenate([b[wanted[b]] for b in block]))
        if before is not None:
            yield np.union1d(before, found)
            windows += 1
        before = found
    if not windows:
        yield np.zeros(0, dtype=np.uint32) if before is None else before


def _windows_per_bucket(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each label and bucket, the windows of ``sample`` that hold it: (2, buckets); and all windows of each label."""
    size = 1 << BUCKET_BITS

    def count(batches):
        counts = np.zeros((2, size), dtype=np.int32)
        windows = np.zeros(2, dtype=np.int32)
        everything = np.ones(size, dtype=bool)
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                for found in present(text, everything):
                    counts[int(label), found] += 1
                    windows[int(label)] += 1
        parts = [*counts.reshape(2, _SLICES, -1).transpose(1, 0, 2), windows]
        yield pd.DataFrame({"slice": range(len(parts)), "counts": [p.tobytes() for p in parts]})

    def add(key, group):
        total = sum(np.frombuffer(c, dtype=np.int32) for c in group["counts"])
        return pd.DataFrame({"slice": [key[0]], "counts": [total.astype(np.int32).tobytes()]})

    partial = sample.coalesce(_COUNTERS).mapInPandas(count, "slice int, counts binary")
    rows = partial.groupBy("slice").applyInPandas(add, "slice int, counts binary").collect()  # of fixed size
    *parts, windows = [np.frombuffer(r["counts"], dtype=np.int32).reshape(2, -1) for r in sorted(rows)]
    return np.concatenate(parts, axis=1), windows.ravel()


def _regression(columns: np.ndarray, sizes: np.ndarray, labels: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L2-regularised logistic regression on scaled presence features.

    ``columns`` holds the features of all rows end to end, ``sizes`` their
    number in each row. Rows are taken in blocks of bounded size, over and over.
    """
    # both labels weigh alike, so that rare toxic texts are not outvoted
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    ends = np.cumsum(sizes)
    blocks = np.split(np.arange(len(sizes)), np.searchsorted(ends, np.arange(_ENTRIES, ends[-1], _ENTRIES)))
    blocks = [b for b in blocks if len(b)]
    w, bias = np.zeros(len(scale)), 0.0
    step_w, step_b = np.full(len(scale), 1e-12), 1e-12
    for step in range(max(_STEPS, len(blocks))):  # AdaGrad
        rows = blocks[step % len(blocks)]
        own = columns[ends[rows[0]] - sizes[rows[0]] : ends[rows[-1]]]
        of_row = np.repeat(np.arange(len(rows)), sizes[rows])
        z = np.bincount(of_row, (scale * w)[own], minlength=len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]) * weight[rows] / len(rows)
        gradient = scale * np.bincount(own, error[of_row], minlength=len(scale)) + 1e-5 * w
        step_w += gradient**2
        step_b += error.sum() ** 2
        w -= 0.1 * gradient / np.sqrt(step_w)
        bias -= 0.1 * error.sum() / np.sqrt(step_b)
    return w * scale, bias


class ToxicityModel:
    """Weights of hashed n-grams; ``score`` gives a column from 0 to 1."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.buckets = np.nonzero(weights)[0].astype(np.uint32)
        self.weights = weights[self.buckets].astype(np.float32)
        self.bias = bias

    def score(self, text: Column) -> Column:
        """Score of a string column; null and empty texts score like a text without any known n-gram."""
        buckets, weights, bias = self.buckets, self.weights, self.bias

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            table = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
            table[buckets] = weights
            wanted = table != 0
            sums = np.array([max(table[w].sum(dtype=np.float64) for w in present(t or b"", wanted)) for t in texts])
            return pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

        return scored(text.cast("binary"))


def _telling_features(counts: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that speak surely for toxic texts, in order, with their log-count ratios."""
    common = np.nonzero(counts.sum(axis=0) >= MIN_TEXTS)[0]
    rates = (counts[:, common] + np.float32(0.5)) / (windows[:, None] + 1).astype(np.float32)
    ratio = np.log(rates[1] / rates[0])
    strength = ratio / np.sqrt((1 - rates[1]) / (rates[1] * windows[1]) + (1 - rates[0]) / (rates[0] * windows[0]))
    best = np.argsort(-strength, kind="stable")[:MAX_FEATURES]
    best = np.sort(best[strength[best] >= MIN_STRENGTH])
    return common[best].astype(np.uint32), ratio[best].astype(np.float64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    At most ``sample_rows`` labelled ids are used, half of them toxic where
    there are enough. Null labels and ids and rows without a partner are
    ignored; an id labelled twice counts as toxic if any label says so. With no
    labelled text, or only one kind, every text scores the share of toxic
    labels.
    """
    ship_package(docs.sparkSession)
    clean = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = clean.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    halves = [
        known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2) for kind in (0, 1)
    ]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))  # at most sample_rows pairs of numbers
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sample = stored(texts.join(chosen, "doc_id").select("doc_id", "text", "toxic"), "toxicity_sample")

    if sample.select("toxic").distinct().count() < 2:
        only = sample.agg(F.avg("toxic")).first()[0]
        share = min(max(only if only is not None else 0.0, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), float(np.log(share / (1 - share))))
    counts, windows = _windows_per_bucket(sample)
    features, ratio = _telling_features(counts, windows)
    # very long texts have many windows; the regression takes those with the lowest hash, as many as it may take texts twice over
    share = int(min(1.0, 2 * sample_rows / windows.sum()) * (1 << 20))

    def find(batches):
        wanted = np.zeros(1 << BUCKET_BITS, dtype=bool)
        wanted[features] = True
        for batch in batches:
            out = [
                (doc_id, toxic, number, np.searchsorted(features, w).astype(np.int32).tobytes())
                for doc_id, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["text"])
                for number, w in enumerate(present(text, wanted))
            ]
            yield pd.DataFrame(out, columns=["doc_id", "toxic", "number", "found"])

    # bounded: at most about two windows for each text of the largest sample, with the few features they hold
    found = sample.mapInPandas(find, "doc_id long, toxic int, number int, found binary")
    taken = found.filter(F.pmod(F.xxhash64("doc_id", "number"), F.lit(1 << 20)) < share)
    rows = taken.select("doc_id", "toxic", "found").orderBy("doc_id", "found").collect()
    sizes, labels_found = np.array([len(r["found"]) // 4 for r in rows]), np.array([r["toxic"] for r in rows])
    columns = np.frombuffer(b"".join(r["found"] for r in rows), dtype=np.int32)
    del rows
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    weights[features], bias = _regression(columns, sizes, labels_found, ratio)
    return ToxicityModel(weights, bias)


def toxicity_report(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every row of ``docs``."""
    ship_package(docs.sparkSession)
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; columns stay as they are."""
    ship_package(docs.sparkSession)
    return docs.filter(model.score(F.col("text")) < threshold)
