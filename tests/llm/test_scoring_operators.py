"""Operators that look at one document at a time, against plain versions.

All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skein.llm import decontamination, language, licences, linear, mixing, quality_model, quality_rules, toxicity

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
ODD = [None, "", "   \n\t ", "one", "É ñ　ß", "a b c d e a b c d e", "x\n\nx\nx \n" * 3, "# $ & word " * 5,
       "long " * 30_000, " ".join(WORDS), " ".join(WORDS)]


def words_of(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(i, t, "en", "s", 1, "mine") for i, t in enumerate(ODD)],
                                 "doc_id long, text string, lang string, source string, n_chars int, labels string")


def test_licence_phrases_count_every_place(spark):
    text = "Licensed under the MIT\n License; under the mit license. CC-BY-NC cc by nc, cc by nc!"
    df = spark.createDataFrame([(text,), (None,), ("",), ("all of it is emitted under the permit license",)], "text string")
    got = [r.f for r in df.select(licences.licences("text").alias("f")).collect()]
    assert (got[0].n_base, got[0].first_word, got[0].last_word) == (5, 1, 15)
    assert got[0].base_labels == "cc-by-nc,mit" == got[0].labels and got[0].n_words == 18
    assert [(g.n_words, g.n_base, g.first_word, g.labels, g.score) for g in got[1:3]] == [(0, 0, None, "", 0.0)] * 2
    assert got[3].labels == ""


@pytest.mark.parametrize(("text", "label"), [
    ("// SPDX-License-Identifier: MIT", "mit"), ("This tool is licensed under MIT.", "mit"), ("An MIT-licensed tool", "mit"),
    ("SPDX-License-Identifier: ISC", "isc"), ("SPDX-License-Identifier: Zlib", "zlib"), ("licensed under the PHP 3.01", "php-3"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"), ("SPDX-License-Identifier: MIT-0", "mit-0"),
    ("SPDX-License-Identifier: EPL-2.0", "epl-2"), ("licensed under the MIT license", "mit"), ("a license, then Ruby and MIT", None),
    ("code is MIT-0", "mit-0"), ("BSD-3-Clause", "bsd-3-clause"), ("the GPLv3", "gpl-3"), ("see CC0", "cc0"), ("permit 0", None)])
def test_short_licence_names(text, label):
    assert {d[2] for d in licences.detections(licences.normalised(text.encode()))} == ({label} if label else set())


def test_licence_overlaps_leave_the_widest_mention():
    labels = lambda t: {d[2] for d in licences.detections(licences.normalised(t.encode()))}
    assert labels("released under the GNU Lesser General Public License, version 2.1") == {"lgpl-2.1"}
    assert labels("Creative Commons Attribution-NonCommercial-ShareAlike 4.0") == {"cc-by-nc-sa"}
    assert labels("SPDX-License-Identifier: Apache-2.0 and the BSD 3-Clause License") == {"apache-2", "bsd-3-clause"}
    assert len(licences.signatures()) > 200


def test_licence_rules_are_resolved_by_priority(monkeypatch):
    rule = lambda priority, label, pattern: (priority, 1.0, label, (), re.compile(pattern))
    # The wide rule has the last word only where no rule of a higher priority found the same mention.
    monkeypatch.setattr(licences, "signatures", lambda: [
        rule(2, "wide", rb"a b c d"), rule(1, "inner", rb"b c"), rule(1, "longer", rb"b c d"), rule(3, "bare", rb"c")])
    assert [d[2] for d in licences.detections(b" a b c d ")] == ["longer"]
    assert [d[2] for d in licences.detections(b" a b c x c ")] == ["inner", "bare"]


def test_keywords_lose_no_signature():
    spaced = ["MIT-0", "Licensed under the Apache License, Version 2.0", "Boost Software License", "EUPL v1.2", "wtfpl", "The Unlicense",
              "This is free and unencumbered software released into the public domain.", "CC BY-SA 4.0", "MPL2", "freebsd bsd",
              "Creative Commons Attribution", "All rights reserved", "PHP licensed", "SPDX-License-Identifier: ODbL-1.0"]
    for text in map(lambda t: licences.normalised(t.encode()), spaced):
        ungated = {(m.span(), r[2]) for r in licences.signatures() for m in r[4].finditer(text)}
        gated = {(m.span(), r[2]) for r in licences.signatures() if all(w in text for w in r[3]) for m in r[4].finditer(text)}
        assert gated == ungated != set(), text


def test_language_is_learnt_from_labelled_texts(spark):
    parts = {"aa": ["ba", "do", "mi"], "bb": ["xu", "qe", "zy"]}
    rng = np.random.default_rng(1)
    make = lambda lang: " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(60))
    train = spark.createDataFrame([(lang, make(lang)) for lang in parts for _ in range(20)] + [(None, "zz"), ("aa", None)],
                                  "lang string, text string")
    prototypes = language.learn_prototypes(train)
    tests = [(lang, make(lang)) for lang in parts for _ in range(20)]
    got = spark.createDataFrame(tests + [("und", None), ("und", "12 !?"), ("und", "")], "lang string, text string").select(
        "lang", language.language("text", prototypes).alias("f")).collect()
    assert all(r.lang == r.f.lang_pred and 0 <= r.f.score <= 1 for r in got)
    nothing = language.learn_prototypes(train.limit(0))
    assert train.select(language.language("text", nothing).alias("f")).first().f.lang_pred == "und"


def test_languages_of_other_scripts_are_told_apart(spark):
    rng = np.random.default_rng(5)
    first_letter = {"zh": 0x4E00, "ja": 0x4E00 + 37 * 40, "ru": 0x430, "ka": 0x10D0, "ko": 0xAC00}
    # Each language has 60 made-up words; those of different scripts follow the same patterns.
    patterns = rng.integers(24, size=(60, 4))
    words = {lang: ["".join(chr(first + i) for i in p) for p in patterns] for lang, first in first_letter.items()}

    def make(lang):
        return " ".join(rng.choice(words[lang], 40))

    train = spark.createDataFrame([(lang, make(lang)) for lang in first_letter for _ in range(60)], "lang string, text string")
    tests = spark.createDataFrame([(lang, make(lang)) for lang in first_letter for _ in range(20)], "lang string, text string")
    prototypes = language.learn_prototypes(train.repartition(3))
    got = tests.select("lang", language.language("text", prototypes)["lang_pred"].alias("found")).collect()
    assert all(r.lang == r.found for r in got)


def plain_measures(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        covered |= set(range(i, i + 5)) if counts[w] > 1 else set()
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_text_measures_match_a_plain_count(odd):
    got = {r.doc_id: tuple(r.m)[:5] for r in odd.select("doc_id", quality_rules.text_measures("text").alias("m")).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(ODD)}


def test_cutoffs_need_proof(spark):
    rows = [("en", i, words_of(i, 40)) for i in range(3000)] + [("fr", i, words_of(i, 40)) for i in range(20)]
    good = spark.createDataFrame(rows, "lang string, doc_id long, text string").withColumn(
        "measures", quality_rules.text_measures("text"))
    cutoffs = quality_rules.certified_cutoffs(good)
    assert cutoffs["en", "symbol_share"] == min(quality_rules.LADDERS["symbol_share"])
    assert not any(lang == "fr" for lang, _ in cutoffs)
    assert quality_rules.binomial_tail(1, 10, 0.1) == pytest.approx(0.9**10 + 10 * 0.1 * 0.9**9)


def test_quality_verdict_on_odd_rows(spark, odd):
    labels = spark.createDataFrame([(0, 1), (None, 1), (99, None)], "doc_id long, quality int")
    got = {r.doc_id: r.verdict.kept for r in quality_rules.judged(odd, labels).collect()}
    assert len(got) == len(ODD) and got[9] and not got[0] and not got[8]


def test_tiling_finds_reordered_passages_only(spark):
    item = words_of(1, 40)
    w = item.split()
    moved = " ".join([words_of(2, 50), *w[20:], words_of(3, 7), *w[:20]])
    half = " ".join([words_of(4, 50), *w[:15], words_of(5, 50)])
    docs = spark.createDataFrame([(1, moved.upper()), (2, half), (3, None), (4, ""), (5, item), (5, item)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).where(decontamination.leaked()).collect()
    assert sorted(r.doc_id for r in found) == [1, 5, 5]
    assert {tuple(r.leaks[0]["items"]) for r in found} == {(7,)}
    assert decontamination.contaminated(docs, items.limit(0)).where(decontamination.leaked()).count() == 0


def test_greedy_tiling_takes_the_longest_match_first():
    seeds = [(i, 100 + i) for i in range(6)] + [(i, 200 + i - 3) for i in range(3, 16)]  # words 0-9 and 3-19
    covered, tiles = decontamination.tiled_words(*map(np.array, zip(*seeds, strict=True)), 20)
    assert (covered, tiles) == (17, 1)  # the three words left of the shorter match are no tile


def plain_tiling(item, text):
    """Mark the longest free match, first in the item and then in the text, until none of five words is left."""
    item_free, text_free, tiles = [True] * len(item), [True] * len(text), 0
    while True:
        best = (-4, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                       and item_free[i + n] and text_free[t + n]):
                    n += 1
                best = min(best, (-n, i, t))
        n, i, t = -best[0], *best[1:]
        if n < 5:
            return item_free.count(False) / len(item), tiles
        item_free[i:i + n], text_free[t:t + n], tiles = [False] * n, [False] * n, tiles + 1


def test_tiling_equals_a_plain_one_on_random_texts(monkeypatch):
    monkeypatch.setattr(decontamination, "PORTION", 7)  # matches go on from one portion to the next
    rng = np.random.default_rng(3)
    items = [" ".join(rng.choice(list("abc")[:2 + i % 2], 12 + i)) for i in range(12)]
    texts = [" ".join(rng.choice(list("abc")[:2 + i % 2], 40)) for i in range(12)] + ["a " * 60, "", None, items[3]]
    want = [{i: plain_tiling(item.split(), (text or "").split()) for i, item in enumerate(items)} for text in texts]
    want = [{i: (pytest.approx(c), n) for i, (c, n) in w.items() if c >= 0.8} for w in want]
    found = decontamination._Block(list(range(12)), items).find(pa.array(texts, pa.string()))
    assert [{i: (c, n) for i, c, n in zip(*f, strict=True)} for f in zip(*found, strict=True)] == want
    assert any(want) and not all(want)


def test_words_repeated_in_item_and_text_fit_in_memory():
    block = decontamination._Block([1, 2], ["again " * 3000, "again " * 300 + words_of(1, 40)])
    assert block.find(pa.array(["again " * 50_000]))[0] == [[1, 2]]


def test_blocks_of_the_benchmark_find_the_same_leaks(spark, monkeypatch):
    items = [(i, words_of(100 + i, 30)) for i in range(9)]
    docs = spark.createDataFrame([(1, items[2][1] + " and " + items[5][1]), (2, items[7][1]), (2, items[7][1]), (3, None), (4, "")],
                                 "doc_id long, text string")
    leaks = lambda: sorted((r.doc_id, sorted(i for leak in r.leaks for i in leak["items"])) for r in decontamination.contaminated(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    whole = leaks()
    assert whole == [(1, [2, 5]), (2, [7]), (2, [7]), (3, []), (4, [])]
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 3)
    assert leaks() == whole


def insults(seed, n, rude):
    """Made-up harmless words, with one invented rude word in ten if asked."""
    words = words_of(seed, n).split()
    return " ".join(f"grobword{i % 3}" if rude and i % 10 == 0 else w for i, w in enumerate(words))


def test_toxicity_is_learnt_and_graded(spark, odd):
    rows = [(i, insults(i, 50, i % 2 == 1), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = toxicity.labelled_sample(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), "toxic", {1: 150, 0: 150})
    assert len(sample) == 300
    model = toxicity.fit_severity(sample)
    got = docs.select("toxic", toxicity.severity("text", model).alias("f")).collect()
    assert np.mean([r.f.toxic == bool(r.toxic) for r in got]) > 0.95
    assert all(0 <= r.f.severity <= 3 for r in got)
    assert odd.select(toxicity.severity("text", model).alias("f")).first().f.severity == 0
    assert odd.select(toxicity.severity("text", toxicity.fit_severity([])).alias("f")).first().f.severity == 0


def test_ordinal_fit_orders_grades():
    grade = np.arange(400) % 4
    x = linear.Sparse([np.array([0, 1 + i % 5]) for i in range(400)], [np.array([g, 0.1]) for g in grade], 8)
    weights, thresholds = linear.fit_ordinal(x, grade, 4, steps=300)
    score = x.dot(weights)
    assert (np.diff(thresholds) > 0).all() and [score[grade == g].mean() for g in range(4)] == sorted(
        score[grade == g].mean() for g in range(4))


def test_quality_model_uses_both_views(spark, odd):
    poor = lambda i: i % 3 == 0
    rows = [(i, words_of(i, 40) + (" %%% &&&" * 8 if poor(i) else ""), "web" if poor(i) else "book", "en", 200)
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    model = quality_model.fit_quality(docs, labels)
    got = docs.select("doc_id", quality_model.quality("text", "source", "lang", "n_chars", model).alias("q")).collect()
    assert np.mean([r.q.kept != poor(r.doc_id) for r in got if r.doc_id >= 300]) > 0.95
    assert quality_model.fit_quality(docs, labels.limit(0)) is None
    assert odd.select(quality_model.quality("text", "source", "lang", "n_chars", model).alias("q")).count() == len(ODD)


def test_mix_meets_its_targets(spark):
    rows = [(i, words_of(i, 1 + i % 90), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(2000)] + [
        (1, None, "a"), (None, "x y", "b"), (5, "dup dup", "c"), (5, "dup dup", "c"), (6, "", "only empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture(docs).collect()
    assert len(got) == len(rows) and sum(r.size for r in got) == sum(len((t or "").split()) for _, t, _ in rows)
    total, by = sum(r.size for r in got), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(p.words for p in r.pieces)
        by.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    assert all(abs(taken - target) <= 1 and target <= 3 * size + 1e-6 for target, size, taken in by.values())
    assert sum(t for t, _, _ in by.values()) == pytest.approx(total)
    again = mixing.mixture(docs.repartition(5)).collect()
    assert Counter((r.doc_id, r.taken) for r in got) == Counter((r.doc_id, r.taken) for r in again)
    assert mixing.mixture(docs.limit(0)).collect() == []


def test_cut_texts_keep_their_white_space(spark):
    texts = {i: "\n\t" + "".join(f"w{i}_{k}" + [" ", "\n", "\n\n    ", "\t"][k % 4] for k in range(6000)) for i in range(3)}
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    pieces = {}
    for r in mixing.mixed_texts(docs).collect():
        pieces.setdefault(r.doc_id, []).append(r.text)
    first_word = lambda t: int(t.split(maxsplit=1)[0].split("_")[1])
    assert {i: "".join(sorted(p, key=first_word)) for i, p in pieces.items()} == texts
    assert sum(map(len, pieces.values())) > 3


def test_rows_with_missing_or_repeated_ids_give_their_own_texts(spark):
    rows = [(None, "no id one", "en", "s"), (None, "no id two", "de", "s"), (7, "first of seven", "en", "s"),
            (7, "second of seven", "en", "s"), (8, "twice", "en", "s"), (8, "twice", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mixed_texts(docs).select("doc_id", "text", "lang", "source").collect()
    assert Counter(map(tuple, got)) == Counter(rows)


def test_blocks_are_split_without_loss(spark):
    quotas = {0: 500, 1: 3, 2: 0, 3: 81}
    got = {r["rank"]: r.bounds for r in mixing.shard_quotas(
        spark.createDataFrame(list(quotas.items()), "rank int, blocks long"), 3).collect()}
    assert {k: b[-1] for k, b in got.items()} == quotas
    sizes = np.diff([[0, *b] for b in got.values()], axis=1).sum(axis=0)
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1


def test_words_beside_each_other_stay_apart():
    data, _ = linear.text_bytes(pa.array(["ab", "cd", None, "ef"]))
    assert bytes(data) == b"abcdef"
    assert [len(b) > 0 for b, _ in linear.text_features(pa.array(["ab", "", None, "ef"]))] == [True, False, False, True]
