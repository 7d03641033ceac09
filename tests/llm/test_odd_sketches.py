"""Near-duplicates by odd sketches against brute force.

All texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from skein.llm import odd_sketches

SCHEMA = "doc_id long, text string, key int, n string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghijklmnopé"), rng.integers(2, 9))) for _ in range(n)]


def changed(rng, words, n):
    words = list(words)
    for at in rng.choice(len(words), n, replace=False):
        words[at] = f"new{rng.integers(1 << 40)}"
    return words


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in words).split(" ") if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain(rows):
    sets = [plain_set(r[1]) for r in rows]
    label = list(range(len(rows)))
    linked = [[j for j, b in enumerate(sets) if a and len(a & b) * 100 >= 80 * len(a | b)] or [i] for i, a in enumerate(sets)]
    while (new := [min(label[j] for j in near) for near in linked]) != label:
        label = new
    least = {}
    for group, (doc_id, *_) in zip(label, rows, strict=True):
        least[group] = min((x for x in (least.get(group), doc_id) if x is not None), default=None)
    return sorted((r[0] or -1, len(s), least[g] or -1, r[0] == least[g]) for r, s, g in zip(rows, sets, label, strict=True))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    texts = [None, "", " \n", None, "One", "one", "one two", "two one", "a b c", "A  b\tc", "a b c d", "a a a a a a a", "a a a a"]
    for group in range(6):  # chains of edits, so that many pairs lie near the limit
        chain = [prose(group, 90)]
        for _ in range(25):
            chain.append(changed(rng, chain[rng.integers(len(chain))], rng.integers(1, 6)))
        texts += [" ".join(c) for c in chain] + [" ".join(chain[0]).upper()]
    texts += [" ".join(prose(100 + i, 60)) for i in range(30)]
    return [(i + 1, t, 7, "x") for i, t in enumerate(texts)] + [(None, texts[13], 0, None), (None, "alone here", 0, None), (3, "one", 1, "")]


@pytest.mark.parametrize("block", [3, 256])
def test_components_match_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(odd_sketches, "BLOCK", block)
    got = odd_sketches.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1, r.kept) for r in got) == plain(rows)


@pytest.mark.parametrize("n,edits", [(40, 1), (200, 5), (3000, 75)])
def test_similar_sets_share_a_band_and_most_of_their_samples(n, edits):
    rng = np.random.default_rng(n)
    words = np.array(prose(0, 5000))
    base = [words[rng.integers(0, 5000, n)] for _ in range(200)]
    pairs = [(" ".join(b), " ".join(changed(rng, b, k * edits))) for b in base for k in (1, 4)]
    scores = []
    found = [odd_sketches._summaries(pa.array(side)) for side in zip(*pairs, strict=True)]
    for a, b in pairs:
        a, b = plain_set(a), plain_set(b)
        scores.append(len(a & b) / len(a | b))
    assert all(set(a) & set(b) for a, b, s in zip(*(f[3].to_pylist() for f in found), scores, strict=True) if s >= 0.8)
    likely = odd_sketches._likely(*(odd_sketches._Sketches.made(f[0], f[2], f[4], f[5]) for f in found))
    assert all(x for x, s in zip(likely, scores, strict=True) if s >= 0.8) and sum(s >= 0.8 for s in scores) > 50
    assert not any(x for x, s in zip(likely, scores, strict=True) if s < (0.4 if n < 100 else 0.6))


def test_empty_table(spark):
    assert odd_sketches.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
