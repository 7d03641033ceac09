"""Source distances against plain Python over dictionaries.

All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from skein.llm import divergence


def plain(rows):
    groups, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    kept = {g: {t for t, n in docs[g].items() if n >= 10} for g in langs | {g: 0 for g, _ in groups}}

    def share(counts, lang, term):
        total = sum(counts[t] for t in kept[lang])
        return 1 + 10**9 * (counts[term] + 2) // (total + 2 * len(kept[lang]))

    out, f = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for (lang, source), counts in groups.items():
        parts = {"pair": [], "term": []}
        p = {t: share(counts, lang, t) for t in kept[lang]}
        for (other_lang, other), theirs in groups.items():
            if other_lang == lang and other != source:
                parts["pair"].append((-sum(f(p[t], share(theirs, lang, t)) for t in kept[lang]), other.encode(), other))
        q = {t: share(langs[lang], lang, t) for t in kept[lang]}
        parts["term"] = [(-f(p[t], q[t]), t.encode(), t) for t in kept[lang] if counts[t] and p[t] > q[t]]
        for part, items in parts.items():
            for rank, (value, _, item) in enumerate(sorted(items), 1):
                if part == "pair" or rank <= 10:
                    out.add((lang, source, part, item, -value, rank))
    return out


def made_up(seed, n=400):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "aBéxж" for b in ("", "an", "O", "ß", "猫")]
    rows = [(rng.choice([" ", ", ", "-", "1"]).join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30))),
             rng.choice(["en", "en", "fr", None]), rng.choice(["web", "books", "é", None, "news"])) for _ in range(n)]
    return rows + [(None, "en", "silent"), ("", "rare", "x"), ("one two", "rare", "y"), ("só", "single", "z")] + rows[:20]


@pytest.mark.parametrize("block,tile", [(1 << 15, 16), (4, 2)])
def test_distances_match_plain_python(spark, monkeypatch, block, tile):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    rows = made_up(3) + [("an aan " * 3000, "en", "long")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = [tuple(r) for r in divergence.source_divergence(docs.repartition(3)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_shares_of_huge_counts_are_exact(spark):
    n, total, terms = 10**15 + 1, 3 * 10**15 + 7, 10**8
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert row.select(divergence._share("n", "total", "terms")).first()[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_no_documents_no_distances(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
