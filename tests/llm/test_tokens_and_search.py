"""Search, packed token files and token alignment against plain Python versions, on small tables."""

import io
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamepulse.llm import alignment, packing, search, words
from gamepulse.session import work_dir

ROW = "doc_id long, text string, score double, item int, place int, start long"
ODD = [None, "", " ", "  \n\t ", "one", "one", "É ß 中文 ☃ é", "a  b ", " a b", "x" * 30_000, "w " * 5_000, "it's <|endoftext|> 'll",
       "a▁b", "tab\tand\x1cmarks !\x1c? 　 \xa0.", "<s> </s> <unk> <0x41>", "nul\0l", "ﬁ ½ ́ e"]


def documents(spark, texts):
    """Rows with ids from 0 and extra columns whose names operators use themselves."""
    return spark.createDataFrame([(k, t, 0.5, 1, 2, 3) for k, t in enumerate(texts)], ROW)


def prose(seed, n=60):
    chosen = random.Random(seed)
    stems = "river stone lantern quiet market winter garden letter harbour copper meadow signal".split()
    return " ".join(chosen.choice(stems) + chosen.choice(["", "s", ",", ".\n", " 7", "'s"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    return ODD + [prose(k) for k in range(40)] + [prose(3), prose(99, 9_000)]


# ---------------------------------------------------------------- search


def plain_search(docs, items, top=10):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(doc_id, Counter(terms(t))) for doc_id, t in docs]
    total, n_docs = sum(sum(c.values()) for _, c in counts), sum(1 for _, c in counts if c)
    df = Counter(w for _, c in counts for w in c)
    held = defaultdict(set)
    for item, text in items:
        held[item] |= set(terms(text))
    rows = []
    for item, own in held.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in own if c[w])
            if s > 0:
                scores.append((-s, doc_id))
        rows += [(item, k + 1, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, texts):
    items = [(0, "the River, stone!"), (1, "ONE one"), (2, None), (3, "…"), (4, "é É absentterm"), (5, prose(3)), (5, "lantern"), (5, "lantern"), (6, "river stones")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = plain_search(list(enumerate(texts)), items)
    for size in (search.BLOCK_BYTES, 100):  # one block of items, and several
        got = search.search_documents(documents(spark, texts).repartition(5), bench, block_bytes=size).collect()
        assert sorted(map(tuple, got)) == want


def test_search_ties_and_repeats(spark):
    docs = [(k, "same words here") for k in range(50)] + [(7, "same words here"), (60, "other")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    bench = spark.createDataFrame([("q", "words")], "item_id string, text string")
    got = search.search_documents(frame, bench).orderBy("rank").collect()
    assert [r["doc_id"] for r in got] == [0, 1, 2, 3, 4, 5, 6, 7, 7, 8] and [r["rank"] for r in got] == list(range(1, 11))


def test_search_of_nothing(spark):
    docs, bench = documents(spark, ["a"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search_documents(docs.limit(0), bench).count() == 0
    assert search.search_documents(docs, bench.limit(0)).count() == 0


# ---------------------------------------------------------------- packed ids


def test_packed_ids_of_every_width():
    chosen = np.random.default_rng(2)
    for bits in range(1, 33):
        ids = chosen.integers(0, 1 << bits, 1001).astype(words.ID)
        packed = packing.pack(ids, bits)
        assert len(packed) == -(-1001 * bits // 8)
        assert (packing.unpack(packed, bits, 0, 1001) == ids).all() and (packing.unpack(packed, bits, 333, 700) == ids[333:700]).all()
    with pytest.raises(ValueError):
        packing.pack(np.array([4], dtype=words.ID), 2)


class Opened(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_files_of_packed_ids_open_anywhere(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_IDS", 64)
    chosen = np.random.default_rng(5)
    docs = [chosen.integers(0, 50_257, n).astype(words.ID) for n in [0, 1, 63, 64, 65, 1, 1000, 0, 5]]
    file = Opened()
    writer = packing.TokenWriter(file, packing.bits_for(50_257))
    for k, ids in enumerate(docs):
        writer.add(k if k != 3 else None, ids)
    writer.close()
    read, flat = packing.TokenFile(file), np.concatenate(docs)
    assert read.n_ids == len(flat) and read.has_id.tolist() == [k != 3 for k in range(len(docs))]
    assert all((read.document(k) == ids).all() for k, ids in enumerate(docs))
    for _ in range(200):
        a, b = sorted(chosen.integers(0, len(flat) + 1, 2).tolist())
        assert (read.ids(a, b) == flat[a:b]).all()


def tokenizer(special):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], words.BYTE_FILE))
    found.encode_special_tokens = not special
    return found


def test_written_tokens_read_back(spark, texts):
    encode = tokenizer(special=True).encode
    path = work_dir(spark, "test/tokens")
    packing.write_tokens(documents(spark, texts).repartition(5), path)
    rows = packing.read_tokens(spark, path).orderBy("doc_id").collect()
    start = 0
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts):
        want = encode(text or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"]) == (start, len(want))
        assert np.frombuffer(r["token_ids"], dtype=words.ID).tolist() == want
        start += len(want)
    empty = work_dir(spark, "test/no_tokens")
    packing.write_tokens(documents(spark, texts).limit(0), empty)
    assert packing.read_tokens(spark, empty).count() == 0


def test_new_words_reach_the_tokenizer_in_short_texts(spark, monkeypatch):
    encoder, whole = words.ByteTokenizer(spark).encoder(), tokenizer(special=True)
    text = " ".join(f"w{k * 7919 % 100_003}x{k}" for k in range(12_000))
    sizes, ids_of = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: sizes.extend(map(len, texts)) or ids_of(texts))
    assert np.frombuffer(encoder.encode([text])[0], dtype=words.ID).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == len(text) and max(sizes) < 20_000


def test_pieces_encode_like_whole_texts(spark):
    encoder, whole = words.ByteTokenizer(spark, special=False).encoder(), tokenizer(special=False)
    chosen = random.Random(11)
    made = ["".join(chosen.choices(["a", "B", " ", "  ", "\n", "\t", "'s", "'", "é", "7", "!", "中", "\x1c", "\x85", "\xa0", "　", "<|endoftext|>"], k=chosen.randint(0, 30))) for _ in range(3000)]
    assert [np.frombuffer(ids, dtype=words.ID).tolist() for ids in encoder.encode(made)] == [e.ids for e in whole.encode_batch(made, add_special_tokens=False)]


def test_plain_texts_are_cut_by_one_split(monkeypatch):
    chosen = random.Random(5)
    texts = ["".join(chosen.choices("aé   \n\t\0\u3000", k=chosen.randint(0, 9))) for _ in range(5000)]
    for text in texts:
        assert words.pieces(text) == re.split(r"(?<=\S)(?= \S)", text)
    monkeypatch.setattr(words, "_CUT", None)  # only for texts with wider gaps
    assert words.pieces(" one two\nthree four") == [" one", " two\nthree", " four"]
    assert words.pieces("") == [""]


# ---------------------------------------------------------------- alignment


def plain_alignment(texts):
    a, b = tokenizer(special=False), sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE))
    a_bytes, b_bytes = words.byte_level_tokens(a), alignment.piece_tokens(b)
    found = []
    for text in texts:
        own_a, own_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        if not text or not b"".join(a_bytes[k] for k in own_a) == b"".join(b_bytes[k] for k in own_b) == f" {text}".encode():
            found.append(([], [], [], []))
            continue
        ends = [dict(zip(np.cumsum([len(size[k]) for k in own]).tolist(), own)) for size, own in ((a_bytes, own_a), (b_bytes, own_b))]
        shared = sorted(ends[0].keys() & ends[1].keys())
        groups = [
            "|".join(",".join(str(t) for e, t in side.items() if low < e <= high) for side in ends) for low, high in zip([0, *shared], shared)
        ]
        found.append((own_a, own_b, groups, [(ends[0][e], ends[1][e]) for e in shared]))
    return found


def test_alignment_equals_plain_version(spark, texts, monkeypatch):
    found = plain_alignment(texts)
    counts = Counter(pair for *_, links in found for pair in links)
    docs_of = Counter(pair for *_, links in found for pair in set(links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    aligned, pairs = alignment.align_documents(documents(spark, texts).repartition(3))
    rows = {r["doc_id"]: r for r in aligned.collect()}
    assert len(rows) == len(texts) == aligned.count()
    for k, (a, b, groups, links) in enumerate(found):
        want = (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        assert tuple(rows[k][1:]) == want, texts[k]
    got = {(r["a"], r["b"]): (r["n_docs"], r["n_links"], r["best"]) for r in pairs.collect()}
    assert got == {p: (docs_of[p], n, n == best[p[1]]) for p, n in counts.items()}


def test_alignment_of_no_documents(spark):
    aligned, pairs = alignment.align_documents(documents(spark, ["a"]).limit(0))
    assert aligned.count() == pairs.count() == 0


def test_bitmaps_give_every_link_back():
    chosen = np.random.default_rng(8)
    keys, docs = chosen.integers(0, 9, 5000), chosen.integers(0, 300, 5000)
    names, first, bits = alignment.bitmaps(keys, docs)
    for k, key in enumerate(names):
        own = bits[first[k] : first[k + 1]]
        assert alignment.documents_of(own, np.ones(len(own), dtype=np.int64), 300).tolist() == np.bincount(docs[keys == key], minlength=300).tolist()
