"""Line-first cleaning: judge every line by rules, drop the failing ones, reject texts that lose too much.

A word is a run of characters other than ASCII white space. A line is what
stands between line feeds; lines without words are neither judged nor counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.batches import in_parts
from gamepulse.operators.pages import ship_package

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A text is rejected when failing lines hold more than this share of its words.
MAX_LOST = 0.5

#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
#: Words that only separate the entries of a menu.
SEPARATORS = frozenset("| > < / » « · • › ‹ – —".encode().split())
#: What may end a line of prose, after closing quotes and brackets.
SENTENCE_ENDS = tuple(x.encode() for x in (".", "!", "?", ":", ";", ",", "…", "。", "！", "？", "؟", "।"))
INNER_STOPS = (b". ", b"! ", b"? ", "。".encode())
CLOSERS = "\"')]}»”’›".encode()
#: Phrases of page furniture in English, French, German and Spanish, in lower case.
BOILERPLATE = tuple(
    x.encode()
    for x in (
        "all rights reserved", "accept all cookies", "cookie policy", "privacy policy", "terms of service", "terms of use",
        "enable javascript", "javascript is disabled", "click here to", "sign in to", "log in to", "subscribe to our",
        "share this", "read more", "back to top", "skip to content", "lorem ipsum",
        "tous droits réservés", "accepter les cookies", "accepter tous les cookies", "politique de confidentialité",
        "conditions d'utilisation", "conditions d’utilisation", "mentions légales", "activer javascript", "cliquez ici pour",
        "abonnez-vous à", "partager cet article", "lire la suite", "retour en haut", "aller au contenu",
        "alle rechte vorbehalten", "cookies akzeptieren", "cookie-richtlinie", "datenschutzerklärung", "nutzungsbedingungen",
        "aktivieren sie javascript", "klicken sie hier", "newsletter abonnieren", "artikel teilen", "artikel weiterlesen",
        "zum seitenanfang", "zum inhalt springen",
        "todos los derechos reservados", "aceptar las cookies", "aceptar todas las cookies", "política de cookies",
        "política de privacidad", "términos de uso", "condiciones de uso", "aviso legal", "activar javascript", "haga clic aquí",
        "haz clic aquí", "suscríbete a", "compartir este artículo", "leer más", "volver arriba", "ir al contenido",
    )
)
#: Boilerplate phrases condemn a line of at most this many words; longer lines only mention them.
BOILERPLATE_WORDS = 25
#: Lines shorter than this are headings or fragments, judged by what they hold but not by how they end.
PROSE_WORDS = 8

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lost_words long"


def failed_rule(line: bytes, words: list[bytes]) -> str | None:
    """The first rule that a line with ``words`` breaks, or None."""
    count = len(words)
    if count >= 3:
        if sum(w in SEPARATORS for w in words) * 5 >= count:
            return "navigation"
        size = len(line)
        if (size - len(line.translate(None, SYMBOLS))) * 2 >= count:
            return "symbols"
        upper = size - len(line.translate(None, _UPPER))
        if upper >= 8 and upper > size - len(line.translate(None, _LOWER)):
            return "capitals"
        if sum(map(bytes.__eq__, words, words[1:])) * 3 >= count:
            return "repetition"
    if count <= BOILERPLATE_WORDS:
        lower = line.lower()
        if any(phrase in lower for phrase in BOILERPLATE):
            return "boilerplate"
    if count >= PROSE_WORDS and not line.rstrip().rstrip(CLOSERS).endswith(SENTENCE_ENDS):
        # a paragraph that only lacks its last stop still holds whole sentences
        if not any(stop in line for stop in INNER_STOPS):
            return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, its first place included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    windows = pairs[:-1] * len(numbers) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k : k + len(starts)] |= starts
    return int(covered.sum())


def assess(text: bytes | None) -> tuple[tuple, list[bytes]]:
    """The ``COUNTS`` of a UTF-8 text, and its lines that break no rule."""
    good, seen = [], set()
    words: list[bytes] = []
    repeated_lines = lost = 0
    for line in (text or b"").split(b"\n"):
        own = line.split()
        if own:
            words += own
            again = line in seen
            seen.add(line)
            repeated_lines += again
            if again or failed_rule(line, own):
                lost += len(own)
                continue
        good.append(line)
    joined = b"".join(words)
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    chars = len(joined.decode("utf-8", "replace"))
    return (len(words), chars, symbols, repeated_lines, repeated_words(words), lost), good


def _failed_base(counts) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _kept(counts) -> Column:
    return ~_failed_base(counts) & (counts["lost_words"] <= MAX_LOST * counts["n_words"])


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in repeated three-word windows), ``lost_words`` (words in failing lines),
    ``base_failed`` (too short or mostly repeated) and ``kept``.

    A null, empty or blank text has no words and is rejected. Repeated rows are
    judged alike; an empty table gives an empty table.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(COUNTS)
    def counted(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in COUNTS.split(", ")]
        return pd.DataFrame([assess(t)[0] for t in texts], columns=names, dtype="int64")

    found = docs.select("doc_id", counted(F.col("text").cast("binary")).alias("c"))
    c = F.col("c")
    return found.select("doc_id", "c.*", _failed_base(c).alias("base_failed"), _kept(c).alias("kept"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected rows, and without the failing lines of the others.

    ``text`` holds the remaining lines and ``n_chars``, where there is such a
    column, their length; all other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col("text").cast("binary").alias("text"))
    fields = T.StructType.fromDDL(f"{COUNTS}, text string").fields

    def clean(batches):
        names = [f.name for f in fields]
        for part in in_parts(batches, 256):
            found = [assess(t.as_py()) for t in part.column("text")]
            counts = [pa.array([c[k] for c, _ in found], pa.int64()) for k in range(len(names) - 1)]
            texts = pa.array([b"\n".join(lines).decode("utf-8", "replace") for _, lines in found], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("row"), *counts, texts], ["row", *names])

    cleaned = rows.mapInArrow(clean, T.StructType([rows.schema["row"], *fields]))
    judged = cleaned.filter(_kept(cleaned))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return judged.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
