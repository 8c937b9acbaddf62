"""Language, toxicity, packing, mixing and the pipeline; the texts are invented for the tests."""

import os
import random
import time
import zlib

import numpy as np
import pytest

from folioscope.llm import language_id, packing, source_mix, toxicity

LETTERS = {"aa": "aeioulmnr", "bb": "kzstpxvw", "cc": "йцукенгшщ"}


def invented(rng, alphabet, n):
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, LETTERS[lang], rng.randint(5, 60)), lang) for i in range(300) for lang in [rng.choice(list(LETTERS))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.fit_prototypes(docs.where("doc_id < 200"), per_language=40)
    found = {r.doc_id: r for r in language_id.predict_language(docs.where("doc_id >= 200"), prototypes).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[200:]) >= 99
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict_language(odd, prototypes).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in language_id.predict_language(docs, {}).collect()} == {"und"}


def test_toxic_texts_get_higher_grades(spark):
    rng = random.Random(2)
    insults = ["grobnik", "zlomp", "furgle"]  # made-up words stand for insults
    rows, labels = [], []
    for i in range(600):
        words = invented(rng, LETTERS["aa"], 30).split()
        n = i % 4 if i % 3 == 0 else 0
        words[:n] = rng.sample(insults, n)
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, 0, int(n > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(docs, known)
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i].toxic == bool(toxic) for i, _, toxic in labels)
    grades = [np.mean([found[i].severity for i in range(0, 600, 3) if i % 4 == n]) for n in range(4)]
    assert grades == sorted(grades)
    assert toxicity.fit_toxicity(docs, known.where("toxic = 0")) is None
    assert {r.severity for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_every_telling_word_counts_however_many_there_are(spark):
    rng = random.Random(6)
    insults = [f"zl{a}{b}x" for a in "aeiouyäöü" for b in "bdfgklmnprstvwz"]  # made-up words stand for insults
    rows = [(i, f"{invented(rng, LETTERS['aa'], 20)} {rng.choice(insults) if i % 2 else ''}", 7) for i in range(4000)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, severity int")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(3000)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == len(rows) + 9 and sum(r.toxic != (r.doc_id % 2) for r in found) < 0.01 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, f"{insults[0]} " * 300_000), (4, insults[0])], "doc_id long, text string")
    severity = {r.doc_id: r.severity for r in toxicity.score_toxicity(odd, model).collect()}
    assert severity[1] == severity[2] < severity[3] == severity[4]
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(64, 8, 64), packing.Limits(64, 3, 40)])
@pytest.mark.parametrize("last", [True, False])
def test_packing_keeps_every_limit_and_token(limits, last):
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 150, 80)
    prompt = (tokens * rng.random(80) * 0.6).astype(int)
    seen = [np.zeros(n, int) for n in tokens]
    for sequence in packing.pack(tokens, prompt, limits, last):
        assert len(sequence) <= limits.segments and sum(n for *_, n in sequence) <= limits.tokens
        assert sum(max(0, s + n - max(s, prompt[i])) for i, s, n in sequence) <= limits.loss_tokens
        for i, start, n in sequence:
            seen[i][start:start + n] += 1
    counts = np.concatenate(seen)
    assert counts.max() == 1 and (not last or counts.min() == 1)


@pytest.mark.parametrize("tokens", [np.ones(300_000, int), np.arange(300_000) % 40 + 1], ids=["empty texts", "short texts"])
def test_packing_of_very_many_short_examples(tokens):
    placed = np.zeros(len(tokens), int)
    start = time.process_time()
    for sequence in packing.pack(tokens, np.zeros(len(tokens), int), packing.Limits(), last=True):
        for i, _, n in sequence:
            placed[i] += n
    assert (placed == tokens).all() and time.process_time() - start < 120


def test_packed_documents_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    texts = [None, "", "It's I'LL Ünïcode ΣΑΣ 你好! \x1cq\x1d a\x85b", "q\x00z r", "<|endoftext|> hi", "🙂🙂 x", "a\ua7cee x\u1c89 \U0001e5d0b ok", "ab " * 9000]
    texts += [invented(rng, LETTERS[lang], rng.randint(1, 400)) for lang in LETTERS for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.packed_report(docs).toPandas().sort_values(["sequence_id", "offset"])
    ids = {i: np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(texts)}
    assert rows["length"].sum() == sum(map(len, ids.values()))
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows.itertuples())
    sizes = rows.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 4096 and all(n & (n - 1) == 0 for n in sizes)
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()


def test_prompts_bear_no_loss_in_packed_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, rng = Tokenizer.from_file(path), random.Random(12)
    # Invented questions and answers.
    pairs = [(i, invented(rng, LETTERS["aa"], rng.randint(1, 60)), invented(rng, LETTERS["aa"], rng.randint(1, 40))) for i in range(80)]
    docs = spark.createDataFrame([*pairs, (80, None, "only text")], "doc_id long, question string, text string").coalesce(1)
    limits = packing.Limits(256, 16, 100)
    rows = packing.pack_documents(docs, path, 2, limits, block_tokens=3000, prompt="question").toPandas()
    asked = {i: len(whole.encode(q, add_special_tokens=False).ids) for i, q, _ in pairs} | {80: 0}
    assert all(asked[r.doc_id] == r.prompt_tokens for r in rows.itertuples())
    bearing = (rows["start"] + rows["length"] - rows[["start", "prompt_tokens"]].max(axis=1)).clip(lower=0)
    sums = bearing.groupby(rows["sequence_id"]).sum()
    assert sums.max() == limits.loss_tokens and rows.groupby("sequence_id")["length"].sum().max() <= limits.tokens
    assert (rows.groupby("doc_id")["length"].sum() == rows.groupby("doc_id")["doc_tokens"].first()).all()


def test_targets_stop_at_three_times_a_source():
    assert source_mix.source_targets({"a": 100, "b": 10, None: 10}) == {"a": 60, "b": 30, None: 30}
    assert source_mix.source_targets({"b": 60, "a": 60}) == {"a": 40, "b": 80}
    assert source_mix.source_targets({"a": 0, "b": 5}) == {"a": 0, "b": 5}


def test_mix_comes_near_its_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK", 200)  # several rounds
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([0, 3, 20, 20, 400]), rng.choice(["a", "a", "a", "a", "b", None])) for i in range(1500)] + [(7, None, "b")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix_sources(docs)
    first = found.toPandas()
    assert len(first) == len(rows) and first["copies"].between(0, 3).all()
    sums = first.assign(taken=first["size"] * first["copies"]).groupby("target").agg({"taken": "sum"})
    assert all(abs(r.taken - target) < 0.01 * target + 20 for target, r in sums.iterrows())
    assert source_mix.mix_sources(docs).exceptAll(found).count() == 0


def test_pipeline_stages_on_small_and_empty_tables(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    line = invented(rng, LETTERS["bb"], 12)
    rows = [(i, invented(rng, LETTERS["aa"], 50) + f"\n{line}", "aa", f"s{i % 3}", 1) for i in range(40)]
    rows += [(100, rows[5][1].split("\n")[0], "aa", "s1", 1), (101, None, None, None, None), (102, "...", "aa", "s1", 3), (5, *rows[5][1:])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, data in (("some", rows), ("none", [])):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert all(len(r.ids) == 4 * r.length for r in pieces)
    packed = {r.doc_id for r in pieces}
    # 100 is what remains of 5 once the shared line is gone; 101 and 102 have no language.
    assert packed <= set(range(40)) and len(packed) > 20
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
