"""The text operators against plain versions, on rows built for these tests (personal data is invented)."""

import base64
import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from folioscope.llm import fingerprints, license_scan, line_dedup, near_duplicates, pii, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_lines string, key string, version string"


def rows():
    """Texts with shared lines, near and exact copies, repetition, and odd ones."""
    rng = random.Random(5)
    words = ["the", "Órgano", "of", "river", "Stone", "and", "ÉTÉ", "light", "über", "x1", "grey,", "sum."] + [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(12) for _ in range(4)]
    out = []
    for i in range(60):
        lines = [text(rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        lines += [rng.choice(("", "  ", "\t")) + rng.choice(shared).title() * (i % 2) or shared[0] for _ in range(i % 4)]
        out.append("\n".join(lines))
    base = text(200).split(" ")
    for i in range(40):  # copies with a few words changed
        copy = list(base)
        for _ in range(i % 9):
            copy[rng.randrange(len(copy))] = text(1)
        out.append(" ".join(copy))
    out += [out[3], out[3], "", None, " \n\t", "one", "One", "a b", "\n\n", "again and again " * 60, "z" * 5000,
            "All Rights Reserved. CC-BY, cc by. general public license general public license",
            "Licensed under the new Apache License, Version 2.0", "all rights  not reserved"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def texts():
    return rows()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_shared_by_documents_stay_in_the_last_one(docs, texts, empty):
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(n for _, n, _ in want.values()) > 20
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()} == want
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_later_documents_lose_lines_that_stored_runs_know(spark, scratch):
    notice, news = "this notice stands below every page of the site", "a line of the second delivery, found in five of its texts"
    frame = lambda texts, start: spark.createDataFrame([(start + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    first = frame([f"page {i}\n{notice}" for i in range(6)], 0)
    later = frame([f"page {i}\n{news}" for i in range(5)] + [f"one more\n{notice.upper()} "], 10)
    kept = lambda docs: {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, runs=f"{scratch}/line-runs").collect()}
    for _ in range(2):  # the second time as after a stop
        assert kept(first) == {i: f"page {i}" + f"\n{notice}" * (i == 5) for i in range(6)}
    for _ in range(2):
        assert kept(later) == {10 + i: f"page {i}" + f"\n{news}" * (i == 4) for i in range(5)} | {15: "one more"}


def test_a_very_common_line_is_dealt_over_tasks(spark):
    lines = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        F.concat(F.lit("k"), F.col("id") % 1000)).cast("binary").alias("key"))
    counted = lines.groupBy("key").count().where("count > 1")
    found = line_dedup._matching(lines, counted)
    assert found.count() == lines.join(counted, "key").count()
    sizes = found.where(F.col("key") == F.lit(b"hot")).groupBy(F.spark_partition_id()).count()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert max(r["count"] for r in sizes.collect()) < 500
    finally:
        for name in settings:
            spark.conf.unset(name)


def similar_groups(texts, width, threshold):
    """Size of every text's shingle set and the smallest id reachable over links, by comparing all pairs."""
    def shingles(text):
        words = WORD.findall((text or "").translate(LOWER))
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicate_groups(docs, texts, width, threshold):
    found = near_duplicates.near_duplicates(docs, width, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_groups(texts, width, threshold)


def test_a_family_wider_than_a_block_loses_no_link(spark, monkeypatch):
    """Copies of several versions of a letter, some of them just below the threshold to others."""
    rng = random.Random(11)
    letter = [f"w{rng.randrange(400)}" for _ in range(150)]
    versions = [letter[:at] + [f"v{at}x{i}" for i in range(n)] + letter[at + n:] for at, n in ((0, 0), (20, 10), (60, 14), (100, 22))]
    texts = []
    for i in range(160):
        copy = list(versions[i % 4])
        for _ in range(rng.choice((0, 1, 2, 4, 6))):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(30)}"
        texts.append((i, " ".join(copy)))
    want = similar_groups(texts, 3, 0.85)
    assert 3 < len({group for _, group in want.values()}) < 100
    monkeypatch.setattr(near_duplicates, "BLOCK", 20 * near_duplicates.EACH)
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_near_duplicates_of_an_empty_table(empty):
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_quality_measures(docs, texts, empty):
    want = {}
    for i, text in texts:
        text = text or ""
        words, seen, again, covered = WORD.findall(text), set(), 0, set()
        for line in text.split("\n"):
            if line.strip(SPACES):
                again += line in seen
                seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        for at, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                covered |= {at, at + 1, at + 2}
        want[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered))
    found = quality_rules.apply_quality_rules(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == want
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_clean_prose_of_any_language_is_kept(spark):
    prose = {
        "ru": "Вчера мы шли по берегу реки и долго говорили о том, как он жил в старом доме на горе, где не было ни света, ни воды.",
        "tr": "Dün akşam eve geldim ve bir süre kitap okudum, çünkü o gün çok yorgundum ama yine de uyumak istemedim.",
        "fi": "Hän asui talossa joen rannalla ja kertoi, että se on ollut tyhjä jo monta vuotta, vaikka katto oli ehjä.",
        "en": "We walked along the river and talked about the old house on the hill, which had no light and no water for years."}
    # Each sentence comes with other numbers, so that nothing repeats.
    texts = [" ".join(" ".join(f"{w} {i}{j}" if j % 4 == 0 else w for j, w in enumerate(t.split())) for i in range(4)) for t in prose.values()]
    junk = ["word" + " longer-token" * 3 + " ".join(f" item{i}code" for i in range(80)), "| a | b " * 40, " ".join(f"${i}#" for i in range(90))]
    docs = spark.createDataFrame(list(enumerate(texts + junk)), "doc_id long, text string")
    thresholds = [rule for rule in quality_rules.THRESHOLDS if rule[0] != "repeat_share"]
    assert {r.doc_id for r in quality_rules.apply_quality_rules(docs, thresholds).collect() if r.kept} == {0, 1, 2, 3}


def test_licence_phrases_and_notices(docs, texts, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = set()
    for i, text in texts:
        words = word.findall((text or "").translate(LOWER))
        for label, phrase in license_scan.PHRASES.items():
            p = phrase.split()
            want |= {(i, label, at) for at in range(len(words)) if words[at:at + len(p)] == p}
    found = license_scan.scan_licenses(docs).collect()
    assert {(r.doc_id, r.label, r.first_word) for r in found if r.exact} == want
    changed = next(i for i, t in texts if t and t.startswith("Licensed under the new"))
    assert {(r.doc_id, r.label) for r in found if not r.exact} == {(changed, "apache")}
    assert license_scan.scan_licenses(empty).count() == 0


def test_licences_by_name_and_by_parts_of_their_text(spark):
    part = lambda name, a, b: " ".join((license_scan.TEXTS / name).read_text().split()[a:b])
    cases = [("CC BY-NC 4.0", "cc-by-nc"), ("see the Apache License, Version 2.0", "apache"), ("Licensed under the Apache License 2.0", "apache"),
             ("MIT License", "mit"), (part("mit.text.txt", 60, 130), "mit"), (part("apache.txt", 700, 800), "apache"),
             (part("bsd.txt", 90, 170), "bsd"), (part("mpl.txt", 900, 1000), "mpl"), (part("gpl.3.txt", 2000, 2100), "gpl"),
             ("a licence of version 2 0 of the work", None), ("GNU license version 2 0", None)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {(r.doc_id, r.label) for r in license_scan.scan_licenses(docs).collect() if not r.exact}
    assert found == {(i, label) for i, (_, label) in enumerate(cases) if label}


def test_every_passage_of_a_licence_is_searched_for(spark):
    passages = license_scan._passages()
    docs = spark.createDataFrame([(i, " ".join(words)) for i, (_, words) in enumerate(passages)], "doc_id long, text string")
    found = {(r.doc_id, r.label) for r in license_scan.scan_licenses(docs).collect()}
    assert {(i, label) for i, (label, _) in enumerate(passages)} <= found


@pytest.mark.parametrize("text, want", [
    ("x@y.co.m_z@q.w a@b a.b@c.d", ["email:0:8", "email:8:14", "email:19:26"]),
    ("1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4", ["ip:0:7", "ip:8:15", "ip:26:36"]),
    ("é😀 +49 30 123456789 or 4111 1111 1111 1111", ["phone:3:19", "card:23:42"]),
    ("4111111111111112 +1 (0) 12-34", []), (None, []),
])
def test_personal_data_spans(spark, text, want):
    row = pii.sanitise(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [f"{s.kind}:{s.start}:{s.end}" for s in row.base] == want
    assert all(s.found not in row.text for s in row.base)


def test_a_text_of_very_many_addresses_is_cleaned_in_time(spark):
    # Invented addresses, among letters of several bytes; some numbers lie inside an address.
    text = " ".join(f"é😀 user{i}@host{i % 7}.example 10.0.{i % 256}.1@x.y" for i in range(40_000))
    began = time.monotonic()
    row = pii.sanitise(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - began < 300
    assert all(text[s.start:s.end] == s.found for s in row.spans) and len(row.spans) == 120_000
    assert row.text == " ".join(["é😀 [email] [email]"] * 40_000)


def test_a_term_that_only_goes_with_one_number_is_removed(spark):
    near = [f"{a} calls Zebulon at +1 555 010 9999 about {a}" for a in ("rain", "snow", "wind", "hail", "heat", "mist")]
    other = [f"calls about the weather at number {i}" for i in range(60)]
    found = pii.sanitise(spark.createDataFrame(list(enumerate(near + other)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s.found for s in r.spans if s.kind == "term"] for r in found} == {
        i: ["Zebulon"] * (i < len(near)) for i in range(len(near + other))}


@pytest.mark.parametrize("name", ["Li", "王小明"])
def test_a_telling_name_is_removed_wherever_it_stands(spark, name):
    # Invented letters: the name in the greeting, the number far below, and one letter without the number.
    words = [f"word{i}" for i in range(30)]
    letter = lambda i, end: f"dear {name}, " + " ".join(words[i % 7:] + words) + f" {end}"
    texts = [letter(i, "+1 555 010 9999") for i in range(6)] + [letter(6, "bye")]
    texts += [f"dear all, {i} " + " ".join(words) for i in range(300)] + [f"dear all, 0 {' '.join(words)}"] * 5
    found = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if any(s.found == name for s in r.spans)} == set(range(7))
    assert all(name not in r.text for r in found)
    assert {s.found for r in found for s in r.spans if s.kind == "term"} == {name}


def test_fingerprints_of_texts_and_edits(docs, texts, empty):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = [(i, t or "") for i, t in reversed(texts)]
    assert len(found) == len(order)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
        assert 0 <= found[i].near_next <= 1 and (text != after or found[i].near_next == 1)
    by_text = defaultdict(set)
    for i, text in texts:
        by_text[text or ""].add(found[i].fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_a_short_passage_is_found_and_placed_in_long_texts(spark):
    rng = random.Random(9)
    invented = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    passage = invented(300)
    texts = [invented(60_000) + passage + invented(40_000), invented(20_000) + passage + invented(80_000)]
    found = fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    numbers = lambda column: np.frombuffer(base64.b64decode(column), "<u4").tolist()
    a, b = [dict(zip(numbers(r.fingerprint), numbers(r.positions), strict=True)) for r in sorted(found, key=lambda r: r.doc_id)]
    shifts = Counter(a[mark] - b[mark] for mark in a.keys() & b.keys())
    assert shifts[40_000] > 40 and all(r.near_next > 0 for r in found)
