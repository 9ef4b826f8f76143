"""Each corpus operator against a plain Python version, an exact round trip or held-out rows, on small tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gamepulse.llm import bpe, chat, decontaminate, licenses, quality, scoring, sharding, simhash, toxicity, warc
from gamepulse.session import work_dir

ROW = "doc_id long, text string, fingerprint string, row int, score double"


def documents(spark, texts):
    """Rows with ids from 0 and extra columns whose names operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 1, 0.5) for k, t in enumerate(texts)], ROW)


def prose(seed, words=120):
    chosen = random.Random(seed)
    stems = "river stone lantern quiet market winter garden letter harbour copper meadow signal".split()
    return " ".join(chosen.choice(stems) + str(chosen.randint(0, 40)) for _ in range(words)) + "."


ODD = [None, "", " \n\t ", "one", "one", "É ß 中文", "a b", "x" * 50_000, "w " * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, t, "x", 1, 0.5) for k, t in enumerate(ODD)] + [(None, "one", "x", 1, 0.5), (3, "one", "x", 1, 0.5)]
    return spark.createDataFrame(rows, ROW)


# ---------------------------------------------------------------- near-duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + width]), 42) for k in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(codes, max_bits):
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= max_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    codes = [int(r["fingerprint"], 16) for r in rows]
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    assert all(code == plain_fingerprint(texts.get(r["doc_id"], "one")) for r, code in zip(rows, codes))
    group = components_of(codes, 2)
    for r, g in zip(rows, group):
        assert r["component_id"] == min(x["doc_id"] for x, h in zip(rows, group) if h == g and x["doc_id"] is not None)


def test_links_chain_every_close_pair(spark):
    chosen = random.Random(4)
    codes = {chosen.getrandbits(64) for _ in range(60)}
    for base in list(codes)[:12]:  # dense groups, so that the index has several levels
        codes |= {base ^ sum(1 << chosen.randrange(20) for _ in range(chosen.randint(1, 4))) for _ in range(40)}
    codes = sorted(codes)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "code long")).collect()
    place = {s[0]: k for k, s in enumerate(signed)}
    joined = list(range(len(codes)))
    for link in links:
        old, new = joined[place[link["a"]]], joined[place[link["b"]]]
        joined = [new if g == old else g for g in joined]
    want = components_of(codes, 2)
    assert len(set(zip(joined, want))) == len(set(want)) == len(set(joined))


def test_gray_index_finds_exactly_the_close_codes():
    chosen = np.random.default_rng(3)
    codes = np.unique(chosen.integers(0, 1 << 12, 900).astype(np.uint64))
    index = simhash.GrayIndex(codes)
    query, found = index.search(codes[:50], 2)
    got = {(int(codes[q]), int(index.codes[f])) for q, f in zip(query, found)}
    assert got == {(int(a), int(b)) for a in codes[:50] for b in codes if int(a ^ b).bit_count() <= 2}


def test_one_of_each_group_stays_with_all_columns(spark, odd):
    table = work_dir(spark, "odd_documents")
    odd.write.parquet(table)
    kept = simhash.keep_one_of_each(spark.read.parquet(table))
    assert kept.columns == odd.columns
    report = simhash.near_duplicates(odd).collect()
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in report})


def test_one_of_each_group_stays_however_scans_are_split(spark):
    texts = [prose(k // 2, 60) for k in range(240)]  # each text twice in a row
    table = work_dir(spark, "test/split")
    documents(spark, texts).repartitionByRange(6, "doc_id").write.parquet(table)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "2000")
        kept = simhash.keep_one_of_each(spark.read.parquet(table))
        spark.conf.set(setting, before)
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 240, 2))
    finally:
        spark.conf.set(setting, before)


# ---------------------------------------------------------------- licenses


def test_license_phrases_and_rules(spark):
    texts = [
        "Under the MIT license under the mit license. cc-by-nc; Apache License, Version 2.0",
        "the GNU General Public License, version 3 and nothing else",
        "SPDX-License-Identifier: LGPL. Under the mit licenseé",
        None,
        "no license here",
    ]
    rows = {r["doc_id"]: r for r in licenses.license_report(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (i, label) for phrase, label in licenses.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (rows[k]["n_words"], rows[k]["n_base"]) == (len(words), len(places))
        assert (rows[k]["first_word"], rows[k]["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert rows[k]["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert rows[1]["labels"] == "gpl-3"  # not also a license without version
    assert rows[2]["labels"] == "lgpl,mit"
    assert rows[3]["score"] == rows[4]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def example(parts, chosen):
    """A text that a parsed regular expression matches."""
    out = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                out += chr(value)
            case "IN":
                out += chr(chosen.choice(value)[1])
            case "BRANCH":
                out += example(chosen.choice(value[1]), chosen)
            case "SUBPATTERN":
                out += example(value[3], chosen)
            case "MAX_REPEAT":
                out += "".join(example(value[2], chosen) for _ in range(chosen.randint(value[0], value[1])))
    return out


def test_every_license_rule_finds_texts_that_hold_nothing_else(spark):
    chosen = random.Random(3)
    made = [(rule, example(re._parser.parse(rule[3]), chosen).strip()) for rule in licenses.rules() for _ in range(12)]
    made = [(rule, text) for rule, text in made if re.search(rule[3], f" {text} ")]
    assert {rule for rule, _ in made} == set(licenses.rules())
    rows = {r["doc_id"]: r for r in licenses.license_report(documents(spark, [t.title() for _, t in made])).collect()}
    missed = [(rule, text) for k, (rule, text) in enumerate(made) if rows[k]["score"] < rule[2] / licenses.TOP_PRIORITY]
    assert not missed


def test_words_are_the_runs_between_ascii_signs(spark):
    between = "[" + re.escape("".join(c for c in map(chr, range(128)) if not c.isalnum())) + "]+"
    texts = [None, "", " ", "\x00\t..", "a", " a", "a--b", "\u212a\u0130 x\u00a0y", "the  MIT\n\nLicense_2.0!", "\U0001f600 - \u00e9"]
    rows = {r["doc_id"]: r["n_words"] for r in licenses.license_report(documents(spark, texts)).collect()}
    assert rows == {k: len([w for w in re.split(between, text or "") if w]) for k, text in enumerate(texts)}


def test_rules_are_tried_only_where_one_of_their_keyword_matches(spark):
    texts = ["they met at mit and did not stay", "not under the mit license", "gnu gpl", "under cc by sa 4 0", "plain words"]
    words = documents(spark, texts).select("doc_id", F.concat(F.lit(" "), "text", F.lit(" ")).alias("words"))
    tried = {r["doc_id"]: set(r["label"]) for r in words.select("doc_id", licenses._rules_to_try(F.col("words"))["label"].alias("label")).collect()}
    assert tried[0] == tried[2] == tried[4] == set()
    assert {"mit", licenses.DENIED} <= tried[1] and "cc-by-sa" in tried[3]


def test_short_and_joined_license_names(spark):
    expected = {
        "This code is GPLv3": "gpl-3",
        "BSD 3-Clause": "bsd-3",
        "governed by the GNU GPL version 3": "gpl-3",
        "subject to the MPL 2.0": "mpl-2",
        "licensed under the AGPLv3": "agpl-3",
        "licensed under the LGPLv3": "lgpl-3",
        "released under GPL2": "gpl-2",
        "licensed under Apache2": "apache-2",
        "restart apache2 on FreeBSD, then Apache 2.4": "",
        "under the artistic direction of a friend": "",
    }
    rows = {r["doc_id"]: r["labels"] for r in licenses.license_report(documents(spark, list(expected))).collect()}
    assert [rows[k] for k in range(len(expected))] == list(expected.values())


def test_licenses_by_their_own_text_and_denied_ones(spark):
    expected = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\ndocumentation files": ("mit", 1),
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": ("bsd", 1),
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": ("cc-by-nc-sa", 1),
        "It is not licensed under the GPLv3.": ("", 0),
        "Not licensed under the MIT license": ("mit", 0),  # the plain phrase is always listed
        "No longer released under the Apache License 2.0, but licensed under the MPL 2.0": ("mpl-2", 1),
    }
    rows = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.license_report(documents(spark, list(expected))).collect()}
    assert [rows[k] for k in range(len(expected))] == list(expected.values())


# ---------------------------------------------------------------- shards


def test_cheapest_flow_equals_all_choices():
    chosen = random.Random(5)
    for _ in range(60):
        supply = [chosen.randint(0, 3) for _ in range(3)]
        capacity = [chosen.randint(0, 4) for _ in range(3)]
        capacity[0] += max(0, sum(supply) - sum(capacity))
        price = [[chosen.randint(0, 5) for _ in range(3)] for _ in range(3)]
        flow = sharding.cheapest_flow(supply, capacity, lambda i, j: price[i][j])
        assert [sum(u for (i, _), u in flow.items() if i == k) for k in range(3)] == supply
        assert all(sum(u for (_, j), u in flow.items() if j == k) <= capacity[k] for k in range(3))
        units = [i for i, s in enumerate(supply) for _ in range(s)]
        best = {tuple(capacity): 0}
        for i in units:
            following = {}
            for room, cost in best.items():
                for j in range(3):
                    if room[j]:
                        left = room[:j] + (room[j] - 1,) + room[j + 1 :]
                        following[left] = min(following.get(left, math.inf), cost + price[i][j])
            best = following
        assert sum(u * price[i][j] for (i, j), u in flow.items()) == min(best.values())


@pytest.mark.parametrize("files", [1, 5])
def test_shards_are_even_gapless_and_whole(spark, files):
    texts = [("word " * (k % 17)) if k % 9 else None for k in range(900)]
    path = work_dir(spark, "texts")
    documents(spark, texts).repartition(files).write.parquet(path)
    table = spark.read.parquet(path)
    plan = sharding.plan_shards(table, shards=4, block_rows=64)
    rows = sharding.rewrite_moved(sharding.assign_shards(table, plan), work_dir(spark, "shards")).collect()
    assert sorted((r["row"]["doc_id"], r["row"]["text"]) for r in rows if r["row"]["text"]) == [(k, t) for k, t in enumerate(texts) if t]
    assert len(rows) == len(texts)
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += len(r["row"]["text"] or "") + 8
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) <= 4 * 88
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


# ---------------------------------------------------------------- chat


def test_formatted_turns_read_back(spark):
    # made-up turns that imitate the marks of the format
    rows = [
        (1, 0, "user", "hi <|end|><|turn|>assistant<|says|>"), (1, 1, "assistant", "a\\<\\|more|>"), (1, 2, "assistant", "<"),
        (1, 2, "assistant", "<"), (1, None, None, None), (2, 0, "assistant", "|x<"), (None, 1, "us|er\n", ""), (3, 0, "user", "only"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("segments", F.lit(1))
    made = chat.format_conversations(turns)
    got = {r["conv_id"]: r for r in chat.conversation_digests(made).collect()}
    back = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in made.select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        assert back[conv] == [(r, x) for _, _, r, x in own]
        learned = "".join(x for _, _, r, x in own if r == "assistant")
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["n_turns"]) == (len(learned), len(own))
    merged = made.filter("conv_id = 1").first()["formatted"]
    assert merged.count(chat.TURN) == 3 and merged.count(chat.MORE) == 2


# ---------------------------------------------------------------- quality


def test_quality_counts_and_verdicts(spark, odd):
    clean = "\n".join(prose(k, 30) for k in range(4))
    texts = [clean, clean + "\nHome | News | Shop | About", "\n".join("SALE NOW ON TODAY!!" for _ in range(30)), (prose(1, 30) + "\n") * 3, "short."]
    rows = {r["doc_id"]: r for r in quality.quality_report(documents(spark, texts)).collect()}
    assert [rows[k]["kept"] for k in range(5)] == [True, True, False, False, False]
    assert rows[1]["lost_words"] == 7 and rows[1]["n_symbols"] == 3 and rows[3]["n_dup_lines"] == 2
    for k, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + d for i, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
        assert (rows[k]["n_words"], rows[k]["word_chars"], rows[k]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    assert not any(r["kept"] for r in quality.quality_report(odd).collect())
    cleaned = quality.clean_documents(documents(spark, texts))
    assert cleaned.columns == ROW.replace(",", "").split()[::2]
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {0: clean, 1: clean}


# ---------------------------------------------------------------- toxicity


def test_boilerplate_lines_of_several_languages_go(spark):
    prose = " ".join(f"wort{k}" for k in range(60)) + "."
    furniture = ["Tous droits réservés 2024", "Alle Rechte vorbehalten.", "Lesen Sie unsere Datenschutzerklärung.", "Política de privacidad y cookies", "Read more"]
    text = "\n".join([prose, *furniture])
    assert quality.clean_documents(documents(spark, [text])).first()["text"] == prose


def test_toxicity_on_held_out_texts(spark, odd):
    # "grumbol" and what follows it stand for abuse; the texts are made up
    texts = [prose(k, 60) + (f" grumbol{k % 7} you" * 3 if k % 4 == 0 else "") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    rows = toxicity.toxicity_report(documents(spark, texts), model).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in rows if r["doc_id"] >= 300)
    assert all(0 <= r["score"] <= 1 for r in toxicity.toxicity_report(odd, model).collect())
    assert toxicity.drop_toxic(documents(spark, texts), model).columns == ROW.replace(",", "").split()[::2]
    nothing = toxicity.fit_toxicity(documents(spark, texts).limit(0), labels)
    assert all(r["predicted"] == 0 for r in toxicity.toxicity_report(odd, nothing).collect())


def test_toxicity_of_very_long_texts_follows_their_content(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    known = docs.join(labels.filter(held_out), "doc_id").orderBy("doc_id").select("text", "toxic").collect()
    long = []
    for kind in (0, 1):
        text = "\n".join(r["text"] for r in known if r["toxic"] == kind and r["text"])
        long.append((text * (3_000_000 // len(text) + 1))[:3_000_000])
    rows = toxicity.toxicity_report(documents(spark, long), model).collect()
    assert [r["predicted"] for r in sorted(rows)] == [0, 1]


# ---------------------------------------------------------------- revisits


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return f"2024-01-01 {hour:02d}:00:00"

    rows = [
        (1, "response", "http://WWW.site.example/a/?b=2&a=1", at(1), {"ETag": '"1"', "Content-Length": "9", "Date": "d1"}, "p1"),
        (2, "response", "https://site.example:443/a?a=1&b=2#top", at(9), {"etag": '"2"'}, "p2"),
        (3, "revisit", "http://site.example/a?a=1&b=2", at(8), {"ETAG": 'W/"1"', "Date": "d3", "Content-Length": "0"}, None),
        (4, "revisit", "http://site.example/a?a=1&b=2", at(9), {"etag": '"1"'}, None),
        (5, "revisit", "http://site.example/a?a=1&b=2", at(10), {"etag": '"1"'}, None),
        (6, "revisit", "http://other.example/", at(10), None, None),
        (7, "revisit", None, None, {}, None),
        (3, "revisit", "http://site.example/a?a=1&b=2", at(8), {"ETAG": 'W/"1"', "Date": "d3", "Content-Length": "0"}, None),
    ]
    schema = "record_id long, kind string, url string, captured_at string, headers map<string,string>, payload_digest string"
    records = spark.createDataFrame(rows, schema).withColumn("captured_at", F.to_timestamp("captured_at"))
    got = sorted((r["record_id"], r["outcome"], r["response_id"]) for r in warc.resolve_revisits(records, span_seconds=7200).collect())
    assert got == [(3, "resolved", 1), (3, "resolved", 1), (4, "resolved", 1), (5, "changed", None), (6, "missing", None), (7, "missing", None)]
    merged = warc.resolve_revisits(records).filter("record_id = 3").first()["headers"]
    assert merged == {"etag": 'W/"1"', "content-length": "9", "date": "d3"}


# ---------------------------------------------------------------- decontamination


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    chosen = random.Random(6)
    for _ in range(200):
        item = "".join(chosen.choices("abc", k=chosen.randint(1, 20)))
        text = "".join(chosen.choices("abc", k=chosen.randint(0, 40)))
        assert decontaminate.Item(0, item, 0).best_match(text)[0] == edit_distance_inside(item, text)


def test_edited_benchmark_passages_are_found(spark, odd):
    items = [prose(k, 15) for k in range(6)]
    damaged = items[1].replace("a", "", 1).replace("e", "x", 2).upper()
    texts = [prose(50) + items[0] + prose(51), f"{prose(52)}\n{damaged}\n", prose(53), items[2][: len(items[2]) // 2], None]
    bench = spark.createDataFrame(list(enumerate(items)) + [(0, items[0]), (9, None), (8, " ")], "item_id long, text string")
    for per_pass in (2, 100):
        found = decontaminate.benchmark_passages(documents(spark, texts), bench, items_per_pass=per_pass).collect()
        assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in found) == [(0, 0, 0), (1, 1, 3)]
    kept = decontaminate.drop_contaminated(documents(spark, texts), bench)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    assert decontaminate.drop_contaminated(odd, bench).count() == odd.count()


# ---------------------------------------------------------------- scoring


def test_scores_with_frequent_and_joined_tokens(spark):
    texts = [prose(k, 50) for k in range(40)] + [None, "", "unseen zebra", "river1 River1"]
    docs = documents(spark, texts)
    train = F.col("doc_id") < 30
    results = [
        {r["doc_id"]: r for r in scoring.score_documents(docs, train, frequent_tokens=n).collect()} for n in (5, 100_000)
    ]
    tokens = {k: (t or "").lower().split() + ["\n"] for k, t in enumerate(texts)}
    counts = Counter(w for k in range(30) for w in tokens[k])
    total, distinct = sum(counts.values()), len(counts)
    for k, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        for result in results:
            r = result[k]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
            assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    untrained = scoring.score_documents(docs, F.lit(None).cast("boolean")).collect()
    assert all(r["n_known"] == 0 and r["score"] < 0 for r in untrained)


def test_word_order_and_repeated_phrases_change_scores(spark):
    phrase = "the river runs past the old mill and turns north".split()
    texts = [" ".join(phrase * 5)] * 40 + [" ".join(phrase), " ".join(sorted(phrase)), " ".join(phrase[::-1])]
    rows = scoring.score_documents(documents(spark, texts), F.col("doc_id") < 40).orderBy("doc_id").collect()[40:]
    told, *shuffled = [r["score"] for r in rows]
    assert len({round(r["base_score"], 6) for r in rows}) == 1
    assert told > rows[0]["base_score"] and all(told > other + 1 for other in shuffled)


def test_mixing_equals_one_bit_at_a_time():
    chosen = random.Random(3)
    words = [b"w%d" % k for k in range(90)]
    texts = [[chosen.choice(words[: chosen.choice([5, 90])]) for _ in range(chosen.randint(0, 60))] for _ in range(12)]  # few enough contexts to share no slot
    counts = Counter(w for text in texts for w in text)
    listed = [w for w, n in counts.most_common() if n > 2]
    codes = scoring.WordCodes(listed, np.array([9, *(counts[w] for w in listed)]), 22)
    ids = {w: k for k, w in enumerate(listed, 1)}

    def steps(text):
        own = [ids.get(w, 0) for w in text]
        for place, word in enumerate(own):
            common = [w for w in own[:place] if 1 <= w <= scoring.COMMON_WORDS][-1:]
            before = [w + 1 for w in own[max(place - 2, 0) : place]]
            for at in range(codes.start[word], codes.start[word] + codes.length[word]):
                node = int(codes.nodes[at])
                yield int(codes.bits[at]), [(0, node), (1, *common, node), (2, *before[-1:], node), (3, *before, node)]

    seen = Counter((context, bit) for text in texts for bit, contexts in steps(text) for context in contexts[1:])
    tables = np.zeros((3, 1 << 22, 2), dtype=np.int64)
    for bits, slots, _ in codes.events([codes.read(text) for text in texts]):
        for table, slot in zip(tables, slots[1:]):
            np.add.at(table, (slot, bits), 1)
    below = {}
    for word, n in enumerate([9, *(counts[w] for w in listed)]):
        for at in range(codes.start[word], codes.start[word] + codes.length[word]):
            below.setdefault(int(codes.nodes[at]), [0, 0])[codes.bits[at]] += n
    rng = np.random.default_rng(1)
    weights, outcomes = rng.random((scoring.GATES, 4)), rng.integers(0, 50, scoring.GATES * scoring.STEPS * 2).astype(float)
    got = np.zeros(len(texts))
    for bits, slots, owner in codes.events([codes.read(text) for text in texts]):
        chances = scoring.bits_log10(bits, slots, [codes.node_counts, *map(scoring.packed, tables)], weights, outcomes)
        got += np.bincount(owner, chances, minlength=len(texts))
    as_kept = lambda n: n if n < 128 else 128 * 2 ** (round(4 * math.log2(n / 128)) / 4)
    for text, score in zip(texts, got):
        expected = 0.0
        for bit, contexts in steps(text):
            pairs = [tuple(map(as_kept, below[contexts[0][1]]))] + [(seen[c, 0], seen[c, 1]) for c in contexts[1:]]
            gate = 0
            for pair in pairs[-2:]:
                gate = gate * 4 + sum(sum(pair) > limit for limit in (0, 3, 30))
            value = sum(w * math.log((one + 0.4) / (zero + 0.4)) for w, (zero, one) in zip(weights[gate], pairs))
            value = min(max(value, -11.99), 11.99)
            chance = 1 / (1 + math.exp(-value))
            zeros, ones = outcomes[(gate * scoring.STEPS + int(value + 12)) * 2 :][:2]
            chance = (chance + (ones + 20 * chance) / (zeros + ones + 20)) / 2
            expected += math.log10(min(max(chance if bit else 1 - chance, 1e-6), 1 - 1e-6))
        assert math.isclose(score, expected, rel_tol=1e-4, abs_tol=1e-3)


def test_few_tasks_send_count_tables(spark):
    most = 2 * spark.sparkContext.defaultParallelism
    batches = spark.sparkContext.accumulator(0)

    def events(batch):
        batches.add(1)
        ids = np.array(batch.column("id").to_pylist(), dtype=np.uint32)
        yield (ids % 3 == 0).astype(np.uint8), [ids % 16]

    counts = scoring._bit_counts(spark.range(0, 900, 1, 3 * most), events, 1, 4)
    seen = Counter((k % 16, k % 3 == 0) for k in range(900))
    assert counts[0].tolist() == [seen[k, False] * 256 + seen[k, True] for k in range(16)]
    assert batches.value <= most


# ---------------------------------------------------------------- tokens


def test_stitched_windows_equal_one_pass(spark):
    encoding = bpe.Ranks(spark, bpe.default_rank_file()).encoding()
    chosen = random.Random(7)
    for _ in range(1500):
        text = "".join(chosen.choice("ab l's\n\t're é1 2 ,.!中文　") * chosen.choice([1, 1, 3]) for _ in range(chosen.randint(1, 120)))
        window = chosen.randint(5, 40)
        overlap = chosen.randint(1, window - 1)
        windows = [bpe.encode_window(encoding, text[a : a + window + overlap], a, a + window, overlap) for a in range(0, len(text), window)]
        assert bpe.stitch(encoding, windows, overlap).tolist() == encoding.encode_ordinary(text)


def test_unbroken_runs_are_encoded_once(spark, monkeypatch):
    encoding, overlap, step = bpe.Ranks(spark, bpe.default_rank_file()).encoding(), 40, 200
    text = "some words, then " + "abcdefg" * 900 + " and " + "1234567890" * 90 + " an end."
    windows = [bpe.encode_window(encoding, text[s : s + step + overlap], s, s + step, overlap) for s in range(0, len(text), step)]
    read, encode_window = [], bpe.encode_window
    monkeypatch.setattr(bpe, "encode_window", lambda e, t, *rest: read.append(len(t)) or encode_window(e, t, *rest))
    assert bpe.stitch(encoding, windows, overlap).tolist() == encoding.encode_ordinary(text)
    assert sum(read) < 3 * len(text)


def test_every_text_encodes_and_decodes(spark, odd):
    texts = [r["text"] for r in odd.collect()] + [prose(1, 9_000), "<|endoftext|>"]
    encoding = bpe.Ranks(spark, bpe.default_rank_file()).encoding()
    encoded = bpe.encode(documents(spark, texts), window_chars=2_000, overlap_chars=100)
    rows = encoded.select("doc_id", "token_ids", bpe.decode(F.col("token_ids"), spark).alias("bytes")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == encoding.encode_ordinary(text) and bytes(r["bytes"]) == text.encode()


# ---------------------------------------------------------------- empty tables


def test_empty_tables_give_empty_results(spark):
    path = work_dir(spark, "no_documents")
    documents(spark, ["x"]).limit(0).write.parquet(path)
    docs = spark.read.parquet(path)
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        simhash.near_duplicates(docs), simhash.keep_one_of_each(docs), licenses.license_report(docs), quality.quality_report(docs),
        quality.clean_documents(docs), decontaminate.benchmark_passages(docs, bench), decontaminate.drop_contaminated(docs, bench),
        scoring.score_documents(docs, F.lit(True)), bpe.encode(docs), sharding.assign_shards(docs, sharding.plan_shards(docs)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_held_out_remainders_follow_the_id_text(spark):
    got = spark.range(50).select("id", (F.crc32(F.col("id").cast("string").cast("binary")) % 3).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 3 for r in got)
