"""Importance resampling agrees with a plain version that counts n-grams one by one."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from folioscope.llm import importance

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_draw(docs, target, percent, min_words):
    counts = [Counter(crc32(f.encode()) % 10_000 for text in texts for f in features(text)) for texts in ([t for _, t in docs], target)]
    total, aim = (sum(c.values()) for c in counts)
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (total + 10_000) / ((counts[0][b] + 1) * (aim + 10_000))))
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain(crc32(f.encode()) % 10_000) for f in found) // max(len(found), 1)
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(found), weight, score))
    ranked = sorted((-r[3], r[0]) for r in rows if r[1] >= 2 * min_words - 1)
    rank = {doc_id: i for i, (_, doc_id) in enumerate(ranked[:len(ranked) * percent // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


WORDS = "the Cat sat,on a mat: große Öfen 東京 x1 it's Iİ end\u0085of \x1f line".split(" ")
TEXTS = [" ".join(WORDS[(i * j) % len(WORDS)] for j in range(i % 40)) for i in range(120)] + [
    None, "", " .,;\n", "one", "word " * 3000, "x" * 5000, *["the same text again and again"] * 5]


@pytest.mark.parametrize("piece", [1, 50, importance.PIECE])
def test_pieces_hold_all_features(monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE", piece)
    found = Counter()
    for places, grams in importance.gram_pieces(TEXTS):
        found.update(zip(places.tolist(), grams.buckets[grams.slots].tolist()))
    assert found == Counter((i, crc32(f.encode()) % 10_000) for i, text in enumerate(TEXTS) for f in features(text))


def test_draw_matches_plain_count(spark):
    docs = list(enumerate(TEXTS))
    target = ["the cat sat on a mat", None, "", "Öfen in 東京"]
    found = importance.resample(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=5)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_draw(docs, target, 30, 5)


def test_grams_that_meet_in_one_slot_stay_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    table = importance.GramTable([b"ab", b"cd", b"ab", b"e", b"cd", b"ab"])
    assert len(set(table.slots.tolist())) == 3
    assert table.counts[table.slots].tolist() == [3, 2, 3, 1, 2, 3]
    assert table.buckets[table.slots].tolist() == [crc32(g) % 10_000 for g in (b"ab", b"cd", b"ab", b"e", b"cd", b"ab")]


def test_rows_without_id_and_repeated_rows(spark):
    text = "a few words that are enough to be drawn"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    rows = importance.resample(docs, docs, percent=100, min_words=3).collect()
    assert sorted(r["rank"] for r in rows if r["doc_id"] is not None) == [1, 2, 3]
    assert [r["rank"] for r in rows if r["doc_id"] is None] == [None]
    assert importance.resample(docs.limit(0), docs).collect() == []
