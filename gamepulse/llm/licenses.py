"""License mentions in texts: many ordered rules behind keyword filters, with overlaps resolved.

Texts are reduced to lower-case words. Each rule is a regular expression over
words with a keyword that every match holds, so a rule runs only on texts with
its keyword, and texts without the keyword of any rule are done at once. Rules come
from a table of license names and one of phrasings; a phrasing's priority says
how surely it grants the license. A match that lies inside another one of equal
or higher priority is dropped, so that "gnu general public license version 3"
is not also reported as one without version.

Licenses are also found by sentences of their own texts and by the addresses of
those texts. A phrase that denies a license ("not licensed under ...") is a
match of the highest priority without a label: it drops the grants inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Label, keyword and name of each license. Names are regular expressions over words with single blanks.
#: A keyword is one or more whole words; with a star, its last word may go on.
LICENSES = (
    ("mit", "mit", "(?:the )?mit(?: x11| expat)?"),
    ("mit-0", "mit", "mit no attribution|mit 0"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("apache-1-1", "apache", "apache(?: software)?(?: licen[sc]e)?(?: version)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: licen[sc]e)?(?: version ?| v ?| )2(?: 0)?(?! [1-9] (?!clause))"),
    ("apache-2", "apache2", "apache2(?: 0)?"),
    ("apache-2", "apachev2", "apachev2(?: 0)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("bsd-2", "bsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)"),
    ("bsd-2", "freebsd", "freebsd"),
    ("bsd-3", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd"),
    ("gpl-2", "general public", "gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v) ?2(?: 0)?"),
    ("gpl-3", "general public", "gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v) ?3(?: 0)?"),
    ("gpl-2", "gpl*", "(?:gnu )?gpl(?: version| ?v)? ?2(?: 0)?"),
    ("gpl-3", "gpl*", "(?:gnu )?gpl(?: version| ?v)? ?3(?: 0)?"),
    ("gpl", "general public", "gnu general public"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2-1", "lesser general public", "gnu lesser general public licen[sc]e(?: version| v) ?2 1"),
    ("lgpl-3", "lesser general public", "gnu lesser general public licen[sc]e(?: version| v) ?3(?: 0)?"),
    ("lgpl", "lesser general public", "gnu lesser general public"),
    ("lgpl-2-1", "lgpl*", "(?:gnu )?lgpl(?: version| ?v)? ?2 1"),
    ("lgpl-3", "lgpl*", "(?:gnu )?lgpl(?: version| ?v)? ?3(?: 0)?"),
    ("lgpl", "lgpl*", "(?:gnu )?lgpl(?:v?2)?"),
    ("agpl-3", "affero", "gnu affero general public licen[sc]e(?: version| v) ?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("agpl-3", "agpl*", "(?:gnu )?agpl(?: version| ?v)? ?3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "free documentation", "gnu free documentation"),
    ("mpl-1-1", "mozilla public*", "mozilla public(?: licen[sc]e)?(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla public*", "mozilla public(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("mpl", "mozilla public", "mozilla public"),
    ("mpl-1-1", "mpl*", "mpl(?: version| ?v)? ?1 1"),
    ("mpl-2", "mpl*", "mpl(?: version| ?v)? ?2(?: 0)?"),
    ("mpl", "mpl", "mpl"),
    ("epl-1", "eclipse public*", "eclipse public(?: licen[sc]e)?(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse public*", "eclipse public(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("epl", "eclipse public", "eclipse public"),
    ("cddl", "development and distribution", "common development and distribution"),
    ("eupl", "european union public", "european union public"),
    ("artistic-2", "artistic*", "artistic(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("artistic", "artistic", "artistic(?! (?:direct|leader|guid|supervis|vision|control|name))"),
    ("boost", "boost software", "boost software"),
    ("python", "python software", "python software foundation"),
    ("postgresql", "postgresql", "postgresql"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl", "open font", "sil open font"),
    ("odbl", "open database", "open database"),
    ("odbl", "open data commons", "open data commons database"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", "cc by(?: [1234] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1234] [05])?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1234] [05])?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1234] [05])?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
)

#: Label, keyword and wording of sentences that stand in a license's own text or in its usual notice, and of its address.
TEXTS = (
    ("mit", "associated documentation files", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "accompanying documentation", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse or promote", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("isc", "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "without a written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "origin of this software", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("gpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e"),
    ("agpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("cc0", "this deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("gpl-2", "gnu org", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3", "gnu org", "gnu org licenses gpl 3 0"),
    ("cc-by", "creativecommons org", "creativecommons org licenses by [1234] [05]"),
    ("cc-by-sa", "creativecommons org", "creativecommons org licenses by sa [1234] [05]"),
    ("cc-by-nd", "creativecommons org", "creativecommons org licenses by nd [1234] [05]"),
    ("cc-by-nc", "creativecommons org", "creativecommons org licenses by nc [1234] [05]"),
    ("cc-by-nc-sa", "creativecommons org", "creativecommons org licenses by nc sa [1234] [05]"),
    ("cc-by-nc-nd", "creativecommons org", "creativecommons org licenses by nc nd [1234] [05]"),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
)

#: Priority and wording of each way to name a license; {} is the license's name.
PHRASINGS = (
    (4, "(?:licen[sc]ed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms of (?:the )?)?{}(?: (?:international|unported))?(?: licen[sc]e)?"),
    (4, "spdx licen[sc]e identifier {}(?: only| or later)?"),
    (3, "(?:under|subject to|governed by) (?:the )?(?:terms of (?:the )?)?{}(?: licen[sc]e)?"),
    (2, "(?:the )?{} licen[sc]e"),
    (2, "licen[sc]e (?:is )?(?:the )?{}"),
)
TOP_PRIORITY = 4
#: A name with a version says which license is meant without further words.
VERSION_ALONE = 2
#: Keywords that name software as well, and mean a license only in one of the phrasings.
ALSO_SOFTWARE = ("apache2", "freebsd")

#: ASCII characters that stand between words: all but letters and digits.
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules() -> list[tuple[str, str, int, str]]:
    """Label, keyword, priority and pattern of every rule, in order."""
    phrased = [
        (label, keyword, priority, f" {wording.format(f'(?:{name})')}(?= )") for priority, wording in PHRASINGS for label, keyword, name in LICENSES
    ]
    versions = [
        (label, keyword, VERSION_ALONE, f" (?:the )?(?:{name})(?= )")
        for label, keyword, name in LICENSES
        if label[-1].isdigit() and keyword not in ALSO_SOFTWARE
    ]
    texts = [(label, keyword, TOP_PRIORITY, f" {wording}(?= )") for label, keyword, wording in TEXTS]
    return phrased + versions + texts


#: Label of matches that deny a license.
DENIED = ""


def denials() -> list[tuple[str, str, int, str]]:
    """Rules, in the form of ``rules``, for phrases that deny a license."""
    names = "|".join(sorted((name for _, _, name in LICENSES), key=len, reverse=True))
    granted = "(?:be |been |being |yet )?(?:licen[sc]ed |released |distributed |published |available |provided |shared )?(?:under|subject to|governed by)"
    return [
        (DENIED, word, TOP_PRIORITY, f" {word} {granted} (?:the |an |a )?(?:terms of (?:the )?)?(?:{names})(?: (?:international|unported))?(?: licen[sc]e)?(?= )")
        for word in ("not", "never", "no longer")
    ]


def _in_words(keyword: str) -> str:
    """What reduced words hold where ``keyword`` stands."""
    return f" {keyword[:-1]}" if keyword.endswith("*") else f" {keyword} "


def any_keyword() -> str:
    """Pattern of reduced words that hold the keyword of a rule; all others name no license."""
    by_letter: dict[str, list[str]] = {}  # few words get past their first letter
    for keyword in sorted({_in_words(k) for _, k, _ in LICENSES + TEXTS}):
        by_letter.setdefault(keyword[1], []).append(keyword[2:])
    return f" (?:{'|'.join(f'{letter}(?:{"|".join(rest)})' for letter, rest in by_letter.items())})"


def _reduced(text: Column) -> Column:
    """The lower-case words of ``text``, with one blank around each."""
    plain = F.translate(text, _UPPER + _BETWEEN, _LOWER + " " * len(_BETWEEN))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, "  +", " ")), F.lit(" "))


def _rules_to_try(words: Column) -> Column:
    """The rules of each keyword that ``words`` holds, if any of them matches.

    One fixed pattern asks this for all rules of a keyword, so only few texts
    are searched for the places of single rules.
    """
    by_keyword: dict[str, list[tuple[str, int, str]]] = {}
    for label, keyword, priority, pattern in rules() + denials():
        by_keyword.setdefault(keyword, []).append((label, priority, pattern))
    groups = []
    for keyword, group in by_keyword.items():
        any_rule = f" (?:{'|'.join(pattern[1:] for _, _, pattern in group)})"
        each = [F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(pattern).alias("pattern")) for label, priority, pattern in group]
        groups.append(F.when(words.contains(_in_words(keyword)) & words.rlike(any_rule), F.array(*each)))
    return F.flatten(F.array_compact(F.array(*groups)))


def _word_count(words: Column) -> Column:
    return (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, pattern: Column) -> Column:
    """First and last word of each match of ``pattern``; every word in ``words`` has one blank before it."""
    between = F.split(words, pattern, -1)
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<first:long,last:long>>").alias("places"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + _word_count(pair["between"])
        after = first + _word_count(pair["found"])
        place = F.array(F.struct(first.alias("first"), (after - 1).alias("last")))
        return F.struct(after.alias("at"), F.concat(state["places"], place).alias("places"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("between"), found.alias("found"))
    return F.aggregate(pairs, start, add, lambda state: state["places"])


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda place: F.struct(place["first"].alias("first"), F.lit(label).alias("label")))


def _outermost(matches: Column) -> Column:
    """Matches that do not lie inside another one of equal or higher priority.

    Sorted by start, and longer and higher ones first, a match is inside an
    earlier one exactly if one of at least its priority reaches as far.
    """
    match_type = "array<struct<first:long,back:long,below:int,label:string>>"
    start = F.struct(
        F.array_repeat(F.lit(-1).cast("long"), TOP_PRIORITY + 1).alias("reach"), F.array().cast(match_type).alias("kept")
    )

    def add(state: Column, match: Column) -> Column:
        last, priority = -match["back"], -match["below"]
        inside = F.get(state["reach"], priority) >= last
        reach = F.transform(state["reach"], lambda r, level: F.when(level <= priority, F.greatest(r, last)).otherwise(r))
        return F.when(inside, state).otherwise(
            F.struct(reach.alias("reach"), F.concat(state["kept"], F.array(match)).alias("kept"))
        )

    return F.aggregate(F.array_sort(matches), start, add, lambda state: state["kept"])


def license_report(docs: DataFrame) -> DataFrame:
    """License phrases and detections of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (smallest and largest start of those, from
    0), ``base_labels``, ``labels`` (with those of the rules; both sorted and
    joined by commas), ``score`` (how surely a license is granted, 0 to 1; a
    denied license counts for nothing) and
    ``detections`` (label, first and last word, priority).

    A null or empty text has no words, empty labels, null places and score 0.
    Repeated rows are judged alike; an empty table gives an empty table.
    """
    words = F.col("words")
    rows = docs.select("doc_id", _reduced(F.coalesce("text", F.lit(""))).alias("words")).select(
        "doc_id",
        F.when(words == "  ", F.lit(0)).otherwise(_word_count(words) - 1).cast("long").alias("n_words"),
        F.when(words.rlike(any_keyword()), words).alias("words"),
    )

    phrase_places = [_labelled(_places(words, F.lit(f" {phrase}(?= )")), label) for phrase, label in PHRASES]
    matches = F.flatten(
        F.transform(
            _rules_to_try(words),
            lambda r: F.transform(
                _places(words, r["pattern"]),
                lambda x: F.struct(
                    x["first"].alias("first"), (-x["last"]).alias("back"), (-r["priority"]).alias("below"), r["label"].alias("label")
                ),
            ),
        )
    )
    there = words.isNotNull()
    found = rows.select(
        "doc_id", "n_words", F.when(there, F.concat(*phrase_places)).alias("base"), F.when(there, matches).alias("matches")
    )
    kept = found.select("doc_id", "n_words", "base", F.when(F.size("matches") > 0, _outermost(F.col("matches"))).alias("kept"))
    kept = kept.withColumns(
        {"kept": F.filter("kept", lambda m: m["label"] != DENIED), "denied": F.exists("kept", lambda m: m["label"] == DENIED)}
    )
    none = F.array().cast("array<string>")
    base_labels = F.coalesce(F.col("base.label"), none)
    labels = F.concat(base_labels, F.coalesce(F.col("kept.label"), none))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    surest = F.coalesce(-F.array_min("kept.below"), F.lit(0)) / TOP_PRIORITY
    named = (F.size("base") > 0) & ~F.coalesce("denied", F.lit(False))
    return kept.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("base.first").alias("first_word"),
        F.array_max("base.first").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(labels).alias("labels"),
        F.greatest(surest, F.when(named, F.lit(0.5)).otherwise(F.lit(0.0))).cast("double").alias("score"),
        F.transform(
            F.coalesce("kept", F.array().cast("array<struct<first:long,back:long,below:int,label:string>>")),
            lambda m: F.struct(
                m["label"].alias("label"), m["first"].alias("first_word"), (-m["back"]).alias("last_word"), (-m["below"]).alias("priority")
            ),
        ).alias("detections"),
    )
