"""Revisits and benchmark passages against plain versions, with the odd rows that they may meet."""

import datetime as dt
import random

from gamepulse.llm import decontaminate, warc

RECORD = "record_id long, kind string, url string, captured_at timestamp, headers map<string,string>, payload_digest string"


def test_revisits_equal_a_search_of_all_responses(spark):
    chosen = random.Random(5)
    start, made = dt.datetime(2024, 1, 1), []
    for k in range(400):
        kind = chosen.choice(["response", "revisit", "revisit"])
        ident = chosen.choice([k, k, None, 7])
        url = chosen.choice([f"https://www.a.invalid/{chosen.randint(0, 5)}/", "http://b.invalid", None])
        at = chosen.choice([start + dt.timedelta(hours=chosen.randint(0, 40)), start, None])
        made.append((ident, kind, url, at, chosen.choice([{"ETag": str(k % 2)}, None, {}]), f"d{k}"))
    frame = spark.createDataFrame(made, RECORD).repartition(4)
    want = []
    for ident, kind, url, at, headers, _ in made:
        if kind != "revisit":
            continue
        earlier = [r for r in made if r[1] == "response" and url and at and r[2] == url and r[3] and r[3] < at]
        if not earlier:
            want.append((ident, at, "missing", None))
            continue
        tags = lambda r: sorted(((r[4] or {}).items()))
        best = max(earlier, key=lambda r: (r[3], r[0] is not None, r[0] or 0, tags(r), r[5]))
        ours, theirs = (headers or {}).get("ETag"), (best[4] or {}).get("ETag")
        same = ours is None or theirs is None or ours == theirs
        want.append((ident, at, "resolved" if same else "changed", best[5] if same else None))
    for span in (3600, 10**6):
        got = warc.resolve_revisits(frame, span_seconds=span).select("record_id", "captured_at", "outcome", "payload_digest").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_short_items_are_whole_words_and_remove_nothing(spark):
    texts = ["a plain banana story", "want more", 'they said "an".', "An apple", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "an")], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, bench).collect()
    assert sorted((r["doc_id"], r["distance"]) for r in found) == [(2, 0), (3, 0)]
    assert decontaminate.drop_contaminated(docs, bench).count() == len(texts)


def test_passages_equal_the_distance_to_every_part(spark):
    chosen = random.Random(9)
    word = lambda: "".join(chosen.choices("abcde", k=chosen.randint(2, 6)))
    items = [" ".join(word() for _ in range(chosen.randint(6, 14))) for _ in range(12)]
    items = [i for i in items if len(i) >= 20]
    texts = []
    for _ in range(60):
        passage = list(chosen.choice(items))
        for _ in range(chosen.randint(0, 4)):
            passage[chosen.randrange(len(passage))] = chosen.choice(["", "x", "yy"])
        texts.append(" ".join([word(), "".join(passage), word()]))

    def distance(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontaminate.benchmark_passages(docs, bench).collect()}
    near = {(d, i): distance(item, " ".join(text.split())) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == {key: n for key, n in near.items() if n <= int(len(items[key[1]]) * decontaminate.ERROR_SHARE)}
