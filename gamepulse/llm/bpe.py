r"""Byte-level BPE encoding of texts of any length, and decoding.

A rank file (one base64 token and its rank per line) defines the vocabulary.
A text is cut into pre-tokens by ``SPLIT_PATTERN`` and each pre-token is merged
on its own, so ids depend only on where pre-tokens begin.

Texts longer than a window are encoded in overlapping windows that run as
separate rows on all executors. A window may begin inside a pre-token, so its
first boundaries can be wrong; but the pattern never looks back, so from the
first boundary that two neighbouring windows share, both read on alike. The
windows are stitched there. Windows that share no boundary (a pre-token longer
than the overlap) are joined into one and encoded again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from bisect import bisect_left
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.batches import in_parts
from gamepulse.operators.pages import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
WINDOW_CHARS = 16_384
OVERLAP_CHARS = 512
#: Characters after a pre-token's first one that can decide where it ends (as in 'll).
_LOOK_AHEAD = 2

# ids are packed 32-bit numbers, boundaries packed pairs of 64-bit ones: as Python objects they would take ten times the memory
_WINDOW = "start long, text string, ids binary, head binary, tail binary"


def default_rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Ranks:
    """A vocabulary read once on the driver and built once in each Python worker."""

    _encodings: dict = {}

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self._name = hashlib.sha256(data).hexdigest()
        self._file = spark.sparkContext.broadcast(data)

    def tokens(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._file.value.splitlines())}

    def encoding(self) -> tiktoken.Encoding:
        if self._name not in self._encodings:
            self._encodings.clear()
            self._encodings[self._name] = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.tokens(), special_tokens={}
            )
        return self._encodings[self._name]


# ---------------------------------------------------------------- windows


def encode_window(encoding, text: str, start: int, tail_from: int, overlap: int) -> dict:
    """Ids of one window, with the pre-token boundaries in its first and last ``overlap`` characters.

    ``start`` is the window's place in the whole text and ``tail_from`` the
    place where the next window begins. Boundaries are (place in the whole
    text, tokens of this window before it).
    """
    begins = [m.start() for m in regex.finditer(SPLIT_PATTERN, text)]
    cut = tail_from - start
    heads = bisect_left(begins, overlap)
    sure = bisect_left(begins, len(text) - _LOOK_AHEAD + 1)  # later ones may change with what follows
    tails = max(bisect_left(begins, cut), heads)
    # One piece per pre-token near the ends, one for all that lies between them. That one must not
    # end in white space, whose split depends on the character after it.
    while heads < tails < len(begins) and text[begins[tails] - 1].isspace():
        tails -= 1
    stops = [*begins[: heads + 1], *begins[max(tails, heads + 1) :], len(text)]
    parts = [encoding.encode_ordinary(text[a:b]) for a, b in zip(stops, stops[1:])]
    before = dict(zip(stops, accumulate(map(len, parts), initial=0)))
    head, tail = begins[:heads], begins[bisect_left(begins, cut) : sure]
    return {
        "start": start,
        "text": text,
        "ids": np.fromiter(chain.from_iterable(parts), dtype=np.int32).tobytes(),
        "head": np.array([(start + b, before[b]) for b in head], dtype=np.int64).tobytes(),
        "tail": np.array([(start + b, before[b]) for b in tail], dtype=np.int64).tobytes(),
    }


def _boundaries(packed: bytes) -> dict[int, int]:
    """Tokens of a window before each of its boundaries, by place in the whole text."""
    return dict(np.frombuffer(packed, dtype=np.int64).reshape(-1, 2).tolist())


def _unbroken_joined(encoding, windows: list[dict], overlap: int) -> list[dict]:
    """The windows in order, with neighbours that share no boundary joined and encoded once, however many they are."""
    runs = [[windows[0]]]
    for before, following in pairwise(windows):
        if _boundaries(before["tail"]).keys().isdisjoint(_boundaries(following["head"])):
            runs[-1].append(following)
        else:
            runs.append([following])
    joined = []
    for run in runs:
        if len(run) > 1:
            last = run[-1]
            text = "".join([*(w["text"][: after["start"] - w["start"]] for w, after in pairwise(run)), last["text"]])
            tail_from = last["start"] + max(len(last["text"]) - overlap, 0)
            run = [encode_window(encoding, text, run[0]["start"], tail_from, overlap)]
        joined += run
    return joined


def stitch(encoding, windows: list[dict], overlap: int) -> np.ndarray:
    """Ids of the whole text from its overlapping windows in order."""
    found: list[np.ndarray] = []
    windows = _unbroken_joined(encoding, windows, overlap)
    current, first = windows[0], 0
    for following in windows[1:]:
        ours, theirs = _boundaries(current["tail"]), _boundaries(following["head"])
        shared = next((at for at in theirs if ours.get(at, -1) >= first), None)
        if shared is not None:
            found.append(np.frombuffer(current["ids"], dtype=np.int32)[first : ours[shared]])
            current, first = following, theirs[shared]
        else:
            text = current["text"][: following["start"] - current["start"]] + following["text"]
            start = current["start"]
            if first:  # begin where this window took over, a boundary for certain
                taken = next(at for at, token in _boundaries(current["head"]).items() if token == first)
                text, start = text[taken - start :], taken
            tail_from = following["start"] + max(len(following["text"]) - overlap, 0)
            current, first = encode_window(encoding, text, start, tail_from, overlap), 0
    found.append(np.frombuffer(current["ids"], dtype=np.int32)[first:])
    return np.concatenate(found)


# ---------------------------------------------------------------- DataFrames


def encode(
    docs: DataFrame,
    rank_file: str | None = None,
    keep: tuple = ("doc_id",),
    window_chars: int = WINDOW_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``token_ids``, the ids of the whole ``text``.

    Special-token strings in a text are ordinary text. A null or empty text has
    an empty list; rows, repeated ones included, map one to one; an empty
    table gives an empty table. Columns not in ``keep`` are ignored.
    """
    if not 0 < overlap_chars < window_chars:
        raise ValueError("the overlap must be shorter than the window")
    spark = docs.sparkSession
    ship_package(spark)
    ranks = Ranks(spark, rank_file or default_rank_file())
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(kept, text.alias("text"))
    kept_field = rows.schema["kept"]
    encoded = T.StructType([kept_field, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    arrow_ids = pa.list_(pa.int32())
    arrow_window = pa.struct(
        [("start", pa.int64()), ("text", pa.string()), ("ids", pa.binary()), ("head", pa.binary()), ("tail", pa.binary())]
    )

    def id_lists(ids: list[np.ndarray]) -> pa.Array:
        offsets = np.fromiter(accumulate(map(len, ids), initial=0), dtype=np.int32, count=len(ids) + 1)
        flat = np.concatenate([np.zeros(0, dtype=np.int32), *ids])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)).cast(arrow_ids)

    def encode_short(batches):
        encoding = ranks.encoding()
        for part in in_parts(batches, 512):
            ids = [np.array(encoding.encode_ordinary(t.as_py()), dtype=np.int32) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("kept"), id_lists(ids)], ["kept", "token_ids"])

    def encode_windows(batches):
        encoding = ranks.encoding()
        for part in in_parts(batches, 64):
            starts = part.column("start").to_pylist()
            found = [
                encode_window(encoding, t.as_py(), s, s + window_chars, overlap_chars) for t, s in zip(part.column("text"), starts)
            ]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, arrow_window)], ["row", "window"])

    def stitch_windows(batches):
        encoding = ranks.encoding()
        for part in in_parts(batches, 16):
            ids = [stitch(encoding, w.as_py(), overlap_chars) for w in part.column("windows")]
            yield pa.RecordBatch.from_arrays([part.column("kept"), id_lists(ids)], ["kept", "token_ids"])

    fits = F.length("text") <= window_chars
    short = rows.filter(fits).mapInArrow(encode_short, encoded)
    long = rows.withColumn("row", F.struct(F.monotonically_increasing_id().alias("id"), "kept")).filter(~fits)
    windows = long.select(
        "row", "text", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(window_chars))).alias("start")
    ).select("row", F.col("start").cast("long"), F.substring("text", F.col("start") + 1, F.lit(window_chars + overlap_chars)).alias("text"))
    window_schema = T.StructType([windows.schema["row"]]).add("window", T.StructType.fromDDL(_WINDOW))
    joined = (
        windows.repartition("row.id", "start")  # one text's windows go to many tasks
        .mapInArrow(encode_windows, window_schema)
        .groupBy("row.id")
        .agg(F.first("row.kept").alias("kept"), F.array_sort(F.collect_list("window")).alias("windows"))
        .select("kept", "windows")
        .mapInArrow(stitch_windows, encoded)
    )
    return short.unionByName(joined).select("kept.*", "token_ids")


def decode(ids: Column, spark: SparkSession, rank_file: str | None = None) -> Column:
    """The bytes that a column of token ids stands for; null ids give null.

    Bytes are joined as they are: an id list cut inside a character decodes to
    the first bytes of that character.
    """
    ship_package(spark)
    ranks = Ranks(spark, rank_file or default_rank_file())

    @F.pandas_udf("binary")
    def decoded(lists: pd.Series) -> pd.Series:
        token = {rank: token for token, rank in ranks.tokens().items()}.__getitem__
        return pd.Series([None if x is None else b"".join(map(token, x.tolist())) for x in lists], dtype=object)

    return decoded(ids)
