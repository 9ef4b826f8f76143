r"""Conversations as single training texts with a loss mask, by Spark expressions only.

A formatted conversation is a run of messages::

    <|turn|>role<|says|>text<|more|>text<|end|>

Adjacent turns of one role form one message whose texts are parted by
``<|more|>``. Inside roles and texts, ``<|`` becomes ``<\|`` (and ``<\|``
becomes ``<\\|``, and so on), so no text can pose as a mark and every text can
be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, MORE, END = "<|turn|>", "<|says|>", "<|more|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    Returns ``conv_id``, ``formatted`` and ``segments``: consecutive pieces of
    ``formatted``, each with ``loss`` true where a model should learn to write
    it, which is on the texts of ``learned_role``.

    Turns are ordered by number, then role, then text; null numbers come first.
    Null roles and texts are empty. Repeated rows are repeated turns. Rows with
    a null ``conv_id`` form one conversation. An empty table gives an empty
    table.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def same_role_before(k: Column) -> Column:
        return (k > 0) & (F.get("turns", k - 1)["role"] == F.get("turns", k)["role"])

    def mark(turn: Column, k: Column) -> Column:
        opened = F.concat(F.when(k > 0, F.lit(END)).otherwise(empty), F.lit(TURN), escape(turn["role"]), F.lit(SAYS))
        return F.struct(F.when(same_role_before(k), F.lit(MORE)).otherwise(opened).alias("text"), F.lit(False).alias("loss"))

    def body(turn: Column) -> Column:
        return F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("loss"))

    pieces = F.flatten(F.transform("turns", lambda turn, k: F.array(mark(turn, k), body(turn))))
    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = sorted_turns.select("conv_id", F.concat(pieces, closing).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""

    def parts(text: Column, mark: str) -> Column:
        return F.split(text, "\\Q" + mark + "\\E", -1)

    def turns(message: Column) -> Column:
        role = unescape(F.substring_index(message, SAYS, 1))
        texts = parts(F.get(parts(message, SAYS), F.lit(1)), MORE)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    whole = F.regexp_replace(formatted, "\\Q" + END + "\\E", "")
    messages = parts(whole, TURN)
    return F.flatten(F.transform(F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))), turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of turns and learned text, read back from formatted conversations."""
    turns = formatted.select("conv_id", "formatted", "segments", read_turns(F.col("formatted")).alias("turns"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    texts = turns.select(
        "conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(told, "").alias("told"), F.array_join(learned, "").alias("learned"),
    )
    return texts.select(
        "conv_id",
        "n_turns",
        F.sha2(F.col("told").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
