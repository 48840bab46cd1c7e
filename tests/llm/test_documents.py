"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import (
    exact_dedup, language_id, language_model, mixing, near_dedup, packing, quality, substring_dedup, token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def frame(spark, texts, parts=3):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)


def every_job(vocabularies):
    bpe, word_bpe = f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/word_bpe_49k.json"
    return {
        "languages": lambda d: language_id.identify_languages(d, language_id.fit_network(d), [F.col("doc_id")]),
        "tokens": lambda d: token_counts.count_tokens(d, bpe),
        "packing": lambda d: packing.pack_documents(d, word_bpe),
        "scores": lambda d: language_model.score_texts(d, F.lit(False)),
        "verdicts": quality.quality_verdicts,
        "good": quality.drop_low_quality,
        "copies": exact_dedup.copy_groups,
        "distinct": exact_dedup.drop_copies,
        "repeats": substring_dedup.cut_repeats,
        "mixed": mixing.mix_sources,
        "components": near_dedup.near_duplicate_components,
        "far apart": near_dedup.drop_near_copies,
    }


def test_odd_rows_and_empty_tables(odd_documents, tokenizer_dir):
    n = odd_documents.count()
    for name, job in every_job(tokenizer_dir).items():
        result = job(odd_documents)
        rows = result.collect()
        if name in ("languages", "tokens", "scores", "verdicts", "copies", "repeats", "components"):
            assert len(rows) == n, name
        if name in ("good", "distinct", "mixed", "far apart"):
            assert result.columns == odd_documents.columns, name
        assert job(odd_documents.limit(0)).collect() == [], name


def test_exact_copies(spark):
    texts = ["A b", "a B", "a  b", None, "", "x" * 500, "X" * 500, "é", "É"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = {r[0]: tuple(r)[1:] for r in exact_dedup.copy_groups(frame(spark, texts)).collect()}
    assert got == want
    assert sorted(r["doc_id"] for r in exact_dedup.drop_copies(frame(spark, texts)).collect()) == sorted(max(g) for g in groups.values())


def test_buckets_that_do_not_fit_are_split():
    import pyarrow as pa

    texts = [f"text {i % 700} " * 20 for i in range(3000)]
    table = pa.table({"text": texts, "doc_id": range(3000), "copies": [1] * 3000})
    found = list(exact_dedup.distinct_rows(iter(table.to_batches(max_chunksize=100)), 0, 1, budget=20_000))
    assert len(found) > 16
    rows = [row for part in found for row in zip(*(c.to_pylist() for c in part.columns))]
    assert sorted(r[1] for r in rows) == list(range(2300, 3000))
    assert sum(r[2] for r in rows) == 3000


def test_near_copies_reach_every_link(spark):
    random.seed(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = ["", "one", "two words"]
    for _ in range(12):
        base = random.choices(vocabulary, k=120)
        for _ in range(25):
            copy = list(base)
            for _ in range(random.randrange(5)):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts.append(" ".join(copy))
    prints = []
    for text in texts:
        tokens = WORD.findall(lower(text))
        shingles = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_dedup.near_duplicate_components(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", find(i)) for i, p in enumerate(prints)}


def test_a_text_stays_when_another_with_its_id_is_a_near_copy(spark):
    copied, other = " ".join(f"w{i}" for i in range(90)), " ".join(f"v{i}" for i in range(90))
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, other)], "doc_id long, text string")
    assert sorted(map(tuple, near_dedup.drop_near_copies(docs).collect())) == [(1, copied), (2, other)]


def test_keys_bring_all_near_fingerprints_together():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    others = values.copy()
    for i in range(len(others)):
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            others[i] ^= np.uint64(1) << np.uint64(bit)
    pairs = [set(zip(*(x.tolist() for x in near_dedup.bucket_keys(v)))) for v in (values, others)]
    assert {row for row, _ in pairs[0] & pairs[1]} == set(range(500))


def test_repeated_passages(spark):
    random.seed(3)
    base = [" ".join(random.choices(["ab", "the", "xyz", "q", "é", "hello", "\n"], k=200)) for _ in range(5)]
    noise = lambda n: "".join(random.choices("abcdef ", k=n))
    texts = [None, "x" * 300, "x" * 150]
    for _ in range(30):
        a = random.randrange(200)
        texts += [random.choice(base)[a : a + random.randrange(400)], "su " * random.randrange(150), noise(random.randrange(1, 130)) * random.randrange(1, 7)]
        texts.append(noise(90) + random.choice(base)[a : a + random.randrange(95, 180)] + random.choice(base)[:150])
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[i] = len(data), bytes(b for b, g in zip(data, gone) if not g)
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in substring_dedup.cut_repeats(frame(spark, texts, 5)).collect()}
    assert got == want


def test_a_phrase_in_many_texts_does_not_crowd_one_key(spark, monkeypatch):
    random.seed(10)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    noise = lambda n: "".join(random.choices("abcdefghij ", k=n))
    short, long, line = noise(40), noise(99), noise(130)
    texts = [noise(110) + random.choice([short, long, line, "xy" * random.randrange(99), "z" * random.randrange(199)]) + noise(110) for _ in range(1500)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(text[at : at + 100])
        want[i] = "".join(c for c, g in zip(text, gone) if not g)
    docs = frame(spark, texts)
    assert {r["doc_id"]: r["kept"].decode() for r in substring_dedup.cut_repeats(docs).collect()} == want
    rows = docs.select(F.xxhash64("doc_id").alias("text_id"), "doc_id", "text")
    cut_outs = substring_dedup._cut_out(rows, substring_dedup._find_runs(rows, 100), 100).where("string is not null")
    assert max(r["n"] for r in cut_outs.groupBy("bucket").agg(F.countDistinct("string").alias("n")).collect()) <= substring_dedup.CROWD


def test_a_long_stretch_with_an_apostrophe_is_counted_in_seconds(tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    pick = random.Random(9)
    text = "it's" + "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(60_000)) + "<|endoftext|>they're"
    started = time.process_time()
    counts = counter.prefix_counts(text)
    assert time.process_time() - started < 20
    assert counts[-1] == len(library.encode(text).ids) and counts[3] == len(library.encode("it's").ids)


def test_token_counts_at_every_prefix(tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    random.seed(4)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'", "<|endoftext|>", "é", "中文", "12", "...", "\t", " ", "\x1c", "ing", "🙂", "don't"]
    for _ in range(400):
        text = "".join(random.choices(parts, k=random.randrange(9)))
        counts, at, fits = counter.prefix_counts(text), 0, 0
        for i, character in enumerate(text):
            at += len(character.encode())
            assert counts[at - 1] == count(text[: i + 1]), text[: i + 1]
            fits = at if counts[at - 1] <= 3 else fits
        units = counter.learn([text])[0]
        assert counter.cut(units, counter.unit_totals(units), 3) == fits


def test_packed_pieces_hold_every_token_once(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    random.seed(5)
    texts = [" ".join(random.choices(["Salt", "river's", "9", "é!", "<|endoftext|>", "\n"], k=random.randrange(900))) for _ in range(300)] + [None]
    rows = packing.pack_documents(frame(spark, texts, 2), path, window=256).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(by_document[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at : at + r["length"]]))
            at += r["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256
    assert sum(r["length"] for r in rows) > 0.97 * 256 * len(by_sequence)


def test_least_squares_solution_is_the_best_one():
    rng = np.random.default_rng(6)
    matrix, target = rng.random((8, 20)), rng.random(8)
    x = packing.solve_nnls(matrix, target)
    slope = matrix.T @ (matrix @ x - target)
    assert (x >= 0).all() and (slope > -1e-8).all() and abs(slope @ x) < 1e-8


def test_word_statistics():
    for text in ("", "a b c a b c d", "x\nx\n\n \nx", "# $5 é|é\x85\n", "a b c\ta b c a b"):
        tokens = WORD.findall(text)
        count = Counter(zip(tokens, tokens[1:], tokens[2:]))
        covered = {j for i in range(len(tokens) - 2) if count[tuple(tokens[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert quality.word_statistics(text.encode()) == want


def test_smoothed_probabilities_add_up():
    codes = quality.code_points("the cat sat on the mat and the rat ran at the cat " * 3)
    alphabet = quality.Languages({}, {"en": (np.arange(97, 117), np.arange(7, 27))}, []).alphabet("en")
    counts = np.bincount(quality.packed_ngrams(codes, alphabet), minlength=quality.SYMBOLS**4)
    model = quality.NgramModel.estimate(counts)
    sums = (2.0 ** model.log_probabilities(np.arange(quality.SYMBOLS**4)).astype(float)).reshape(-1, quality.SYMBOLS).sum(axis=1)
    assert sums == pytest.approx(np.ones(len(sums)), abs=1e-4)


def test_noise_and_repetition_are_rejected(spark):
    random.seed(7)
    vocabulary = "the of and river stone house water garden morning evening letter window people little under over".split()
    good = [" ".join(random.choices(vocabulary, k=120)) for _ in range(200)]
    bad = ["".join(random.choices("qxzjkvwy ", k=900)), "spam " * 200]
    docs = frame(spark, good + bad).withColumn("lang", F.lit("en"))
    kept = {r["doc_id"] for r in quality.drop_low_quality(docs).collect()}
    assert not kept & {200, 201} and len(kept) >= 198
    assert kept == {r["doc_id"] for r in quality.quality_verdicts(docs).where("kept").collect()}


def test_mixing_meets_the_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 10 = 0 THEN 'small' ELSE 'large' END AS source")
    mixed = mixing.mix_sources(docs, {"small": 3.0, "large": 1.0})
    counts = dict(mixed.groupBy("source").count().collect())
    assert counts["small"] == pytest.approx(4500, rel=0.07) and counts["large"] == pytest.approx(1500, rel=0.1)
    assert mixed.exceptAll(mixing.mix_sources(docs, {"small": 3.0, "large": 1.0})).count() == 0
    assert mixing.mix_sources(docs, {"small": 1.0}).where("source = 'large'").count() == 0


def test_rows_without_ids_are_drawn_one_by_one(spark):
    docs = spark.range(6000).selectExpr("CAST(NULL AS LONG) AS doc_id", "CASE WHEN id % 10 = 0 THEN 'small' ELSE 'large' END AS source", "id AS other")
    counts = dict(mixing.mix_sources(docs, {"small": 3.0, "large": 1.0}).groupBy("source").count().collect())
    assert counts["small"] == pytest.approx(4500, rel=0.07) and counts["large"] == pytest.approx(1500, rel=0.1)


def test_languages_of_held_out_texts(spark):
    random.seed(8)
    words = {"one": "the and of ing tion with".split(), "two": "der und die ung keit mit".split(), "three": "de la que ción los".split()}
    rows = [(i, "".join(random.choices(w + [" "], k=80)), name) for i, (name, w) in enumerate(list(words.items()) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit_network(docs.where("doc_id % 3 <> 1 OR doc_id > 250"))
    found = language_id.identify_languages(docs.where("doc_id < 150"), network, [F.col("lang")]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert network.predict([None, "", "12 !"]) == [("und", 0.0)] * 3


def test_text_scores(spark):
    random.seed(9)
    pairs = [("red", "apple"), ("blue", "sky"), ("green", "tree"), ("old", "house")]
    texts = [" ".join(w for p in random.choices(pairs, k=30) for w in p) for _ in range(300)]
    docs = frame(spark, texts + ["never seen words", None])
    scored = {r["doc_id"]: r for r in language_model.score_texts(docs, (F.col("doc_id") % 7 == 2) | (F.col("doc_id") >= 300)).collect()}
    training = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*t.split(), None])
    n, types = sum(training.values()), len(training)
    for i, text in enumerate([*texts, "never seen words", ""]):
        tokens = [*text.split(), None]
        base = sum(np.log10((training[w] + 1) / (n + types + 1)) for w in tokens)
        row = scored[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in training for w in tokens), n)
        assert row["base_score"] == pytest.approx(base)
    held_out = [scored[i] for i in range(300) if i % 7 == 2]
    assert sum(r["score"] for r in held_out) > 0.85 * sum(r["base_score"] for r in held_out)


def test_symbol_probabilities_add_up():
    model = language_model.BilinearModel(np.ones(language_model.SYMBOLS))
    near, far, normaliser = model.tables
    assert np.exp(near[5] + far[9] - normaliser[9, 5]).sum() == pytest.approx(1, abs=1e-3)


def test_remembered_words_are_bounded_by_their_characters(monkeypatch, tokenizer_dir):
    monkeypatch.setattr(packing, "REMEMBERED_CHARACTERS", 1_000)
    tokens = packing.WordTokens(f"{tokenizer_dir}/word_bpe_49k.json")
    for i in range(20):
        text = f"{i} " + chr(0x4E00 + i) * 900
        whole = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.ids([text], 1)[0].tolist() == [*whole, 1]
        assert sum(map(len, tokens.known)) < 2_000


def test_words_of_a_class_follow_the_symbol_before_them():
    """Words 0 to 9 mostly follow symbol 5, words 10 to 19 symbol 7; ten more occur once each."""
    likely = [(w, 5 if w < 10 else 7, 30) for w in range(20)] + [(w, 7 if w < 10 else 5, 2) for w in range(20)]
    word, before, n = map(np.array, zip(*likely, *[(w, 5, 1) for w in range(20, 30)]))
    vectors, contexts, normalisers = language_model.fit_class(word, before, n)
    counts = np.bincount(word, n) + 1
    for symbol in (5, 7, 9):
        chances = [c / counts.sum() * np.exp(vectors[w] @ contexts[symbol] - normalisers[symbol]) for w, c in enumerate(counts)]
        assert sum(chances) == pytest.approx(1, abs=1e-4)
        left, right = sum(chances[:10]), sum(chances[10:20])
        if symbol == 9:
            assert chances == pytest.approx(list(counts / counts.sum()), abs=1e-6)
        else:
            assert (left > 5 * right) if symbol == 5 else (right > 5 * left)


def test_words_beyond_the_most_frequent_are_learned(spark):
    """Each of six frequent words is followed by 400 words of its own, far more than have a symbol."""
    pick = random.Random(4)
    texts = [" ".join(f"m{m} w{m}{pick.randrange(400)}" for m in pick.choices(range(6), k=200)) for _ in range(600)]
    scored = language_model.score_texts(frame(spark, texts), F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    pairs = 200 * sum(i % 7 == 2 for i in range(600))
    best = -np.log10(6 * 400)
    assert best - 0.35 < scored[0] / pairs < best  # knowing only the classes costs 0.5 more


def test_each_language_has_its_own_band_in_any_script(spark):
    """Prose is made of a small vocabulary for each language; noise shuffles the letters of all its words."""
    pick = random.Random(11)
    scripts = {"Cyrillic": "абвгдежзийклмнопрстуфхцчшщыьэюя", "Greek": "αβγδεζηθικλμνξοπρστυφχψω", "Han": "".join(map(chr, range(0x4E00, 0x5A00)))}
    rows, noise = [], set()
    for i in range(40):
        letters = scripts[list(scripts)[i % 3]]
        vocabulary = ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(60)]
        for _ in range(25):
            rows.append((len(rows), f"l{i}", " ".join(pick.choices(vocabulary, k=200))))
        noise.add(len(rows))
        rows.append((len(rows), f"l{i}", " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(200))))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    kept = {r["doc_id"] for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert not kept & noise and len(kept) >= 0.97 * (len(rows) - len(noise))
    assert quality.perplexity_bands(quality.text_statistics(docs, quality.fit_languages(docs))).count() == 40


def test_smoothed_probabilities_equal_a_plain_computation():
    """Modified Kneser-Ney by dictionaries over a short text."""
    pick = random.Random(12)
    symbols = [pick.choice([0, 7, 7, 8, 9, 10]) for _ in range(400)]
    padded = [0] * 3 + symbols
    grams = Counter(tuple(padded[i : i + 4]) for i in range(len(symbols)))
    orders = [grams]
    while len(next(iter(orders[0]))) > 1:
        orders.insert(0, Counter(g[1:] for g in orders[0]))

    def discounts(table):
        n = [sum(v == k for v in table.values()) for k in (1, 2, 3, 4)]
        base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        return [min(k, max(0.1, k - (k + 1) * base * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3)]

    cuts = [discounts(t) for t in orders]

    def probability(gram):
        if not gram:
            return 1 / quality.SYMBOLS
        table, cut = orders[len(gram) - 1], cuts[len(gram) - 1]
        after = {g: n for g, n in table.items() if g[:-1] == gram[:-1]}
        if not after:
            return probability(gram[1:])
        total = sum(after.values())
        held = sum(cut[min(n, 3) - 1] for n in after.values()) / total
        n = after.get(gram, 0)
        return max(0, n - (cut[min(n, 3) - 1] if n else 0)) / total + held * probability(gram[1:])

    pack = lambda gram: sum(s * quality.SYMBOLS ** (3 - i) for i, s in enumerate(gram))
    counts = np.zeros(quality.SYMBOLS**4, np.int64)
    for gram, n in grams.items():
        counts[pack(gram)] = n
    asked = [*grams, (7, 7, 7, 31), (1, 2, 3, 4), (9, 9, 9, 9), (1, 2, 3, 7)]
    got = quality.NgramModel.estimate(counts).log_probabilities(np.array([pack(g) for g in asked]))
    assert np.allclose(got, np.log2([probability(g) for g in asked]), atol=1e-4)
