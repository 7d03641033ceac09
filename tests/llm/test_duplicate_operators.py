"""Operators that compare documents, against brute force.

All texts are made up for the tests."""

import hashlib
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from skein.llm import components, paragraphs, simhash, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnopé"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage, base = prose(1, 60), prose(2, 120)
    texts = [None, "", " ", "short", "short", "a" * 450, "ab" * 300, base, base, base.replace(" ", "  ", 1)]
    texts += [f"{prose(10 + i, 40)}\n{passage}\n{prose(50 + i, 40)}" for i in range(6)]
    words = base.split()
    texts += [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in range(0, 120, 3)]
    texts += [prose(100 + i, 80) for i in range(20)]
    return [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [
        (None, base, None, None, None), (3, "short", "en", "s0", 5)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}
    assert components.components(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_fingerprint(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, ids):
    label = list(range(len(prints)))
    for _ in label:
        new = [min(label[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
        if new == label:
            break
        label = new
    least = {}
    for g, i in zip(label, ids, strict=True):
        least[g] = min(x for x in (least.get(g), i, 1 << 60) if x is not None)
    return [least[g] for g in label]


def test_near_duplicates_match_brute_force(spark, rows):
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_fingerprint(r[1]) for r in rows]
    want = Counter(zip((r[0] for r in rows), (f"{p:016x}" for p in prints), grouped(prints, [r[0] for r in rows]), strict=True))
    assert Counter(tuple(r) for r in got) == want
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("pairwise", [2, 64])
def test_links_of_a_crowded_key(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = np.random.default_rng(3)
    bits = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in (0, -1, 1 << 40) for i, j in rng.integers(0, 62, (40, 2))})
    found = components.components(simhash.links(spark.createDataFrame([(b,) for b in bits], "bits long")))
    got = {r.node: r.component for r in found.collect()}
    want = grouped([b & (1 << 64) - 1 for b in bits], bits)
    same = lambda label: {frozenset(b for b in bits if label[b] == k) for k in set(label.values())}
    assert same({b: got.get(b, b) for b in bits}) == same(dict(zip(bits, want, strict=True)))


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 500)
    near = simhash.near_codewords(words)
    assert max(len(set(r)) for r in near) <= 6
    for i, j in rng.integers(0, 23, (20, 2)):
        other = simhash.near_codewords(words ^ ((1 << i) | (1 << j)))
        assert all(set(a) & set(b) for a, b in zip(near, other, strict=True))


def stripped(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int((gone & np.append(True, ~gone[:-1])).sum()) if len(d) else 0
        yield len(d), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest()


def check_stripped(spark, rows, parts):
    got = suffixes.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(parts)).select("doc_id", "stripped.*").collect()
    have = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got)
    assert have == Counter((r[0], *s) for r, s in zip(rows, stripped([r[1] for r in rows]), strict=True))


@pytest.mark.parametrize("parts", [1, 7])
def test_repeated_passages_match_brute_force(spark, rows, parts):
    check_stripped(spark, rows, parts)


def test_a_short_notice_in_every_text_is_spread_over_tasks(spark):
    notice = prose(3, 40)[:150]
    texts = [f"{prose(3000 + i, 40)} {notice} {prose(6000 + i % 400, 40)}" for i in range(420)]
    check_stripped(spark, [(i, t, "en", "s", 1) for i, t in enumerate(texts)], 5)
    docs = pa.record_batch({"text": texts, "ref": range(420)})
    found = pa.Table.from_batches(suffixes._suffixes(iter([docs]))).sort_by([("bucket", "ascending"), ("whole", "ascending")])
    assert max(Counter(found["bucket"].to_pylist()).values()) <= suffixes.KINDS_PER_BUCKET
    open_runs = [[] for _ in texts]
    for r in pa.Table.from_batches(suffixes._refine(iter(found.combine_chunks().to_batches()))).to_pylist():
        if r["run"] & suffixes._COMPARE:
            open_runs[r["ref"]].append(r["run"])
    assert sum(map(bool, open_runs)) > 200
    for width in suffixes.PART_WINDOWS:
        dealt = pa.Table.from_batches(suffixes._shares(iter([docs.append_column("runs", pa.array(open_runs))]), width))
        assert max(Counter(dealt["key"].to_pylist()).values()) <= 2


def test_buckets_tell_strings_apart_by_all_their_bytes():
    text = (prose(31, 90)[:400] * 2).encode()
    buckets = suffixes.SuffixBuckets(np.frombuffer(text, np.uint8))
    for length in (185, 200, 250, 300):
        starts = np.arange(len(text) - length + 1)
        named = list(zip(buckets.of(starts, starts + length, min(length, 200)).tolist(), starts, strict=True))
        strings = {(name, text[i:i + length]) for name, i in named}
        assert len(strings) == len({name for name, _ in strings}) == len({t for _, t in strings})


def test_texts_longer_than_a_piece(spark, rows, monkeypatch):
    long_text = prose(7, 1200)
    data = np.frombuffer(long_text.encode() * 2, np.uint8)
    monkeypatch.setattr("skein.llm.textbytes.PIECE_BYTES", 1 << 11)
    cut = list(suffixes.pieces(np.array([0, len(data)]), 199))
    assert len(cut) > 5 and all(a[3] - b[2] == 199 for a, b in zip(cut, cut[1:], strict=False)) and cut[-1][3] == len(data)
    check_stripped(spark, [(1, long_text * 2, "en", "s", 1), (2, prose(8, 300), "en", "s", 1)], 1)


@pytest.mark.parametrize("block", [3, 256])
def test_repeated_paragraphs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(paragraphs, "BLOCK", block)
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, SCHEMA)).collect()
    by_cluster = {}
    for r in got:
        by_cluster.setdefault(r.cluster_id, []).append(r)
    assert all(len(c) == c[0].copies > 1 and sum(not r.removed for r in c) == 1 for c in by_cluster.values())
    members = {frozenset((r.doc_id, r.paragraph) for r in c) for c in by_cluster.values()}
    assert frozenset((i, 1) for i in range(10, 16)) in members  # the shared passage
    assert any({(7, 0), (8, 0), (None, 0)} | {(i, 0) for i in range(16, 56)} <= m for m in members)  # near copies
    assert len(members) == 2
    assert paragraphs.bands_needed(0.8, 4, 0.99) == 9


def test_wrapped_paragraphs_repeat_whatever_their_width(spark):
    passage = prose(21, 90)
    texts = [f"Title\n \n{textwrap.fill(passage, 72)}\n\n{textwrap.fill(prose(22, 60), 72)}",
             f"{prose(23, 30)}\n{textwrap.fill(passage, 60)}\n", f"{prose(24, 5)}\n\n{passage}", "few words\n" * 3, "", None]
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.n_words, r.copies, r.removed) for r in got} == {
        (0, 2, 90, 3, False), (1, 1, 90, 3, True), (2, 2, 90, 3, True)}


def test_passages_are_found_wherever_they_stand(spark):
    docs, planted = [], set()
    for k in range(24):
        passage = prose(900 + k, 60)
        wrapped = "\n".join(textwrap.wrap(f"{prose(4000 + k, 14)} {passage} {prose(5000 + k, 11)}", 60))
        for shape in (f"{prose(1000 + k, 30)}\n{passage}\n{prose(2000 + k, 9)}", f"{prose(3000 + k, 80)} {passage.replace("a", "A")}.", wrapped):
            planted.add(len(docs))
            docs.append((len(docs), shape))
    docs += [(len(docs) + i, prose(7000 + i, 150)) for i in range(40)] + [(None, None), (500, ""), (501, "few words")]
    got = paragraphs.repeated_stretches(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id for r in got} == planted
    by_cluster = {}
    for r in got:
        by_cluster.setdefault(r.cluster_id, []).append(r)
    assert all(len(c) == c[0].copies and sum(not r.removed for r in c) == 1 for c in by_cluster.values())
    assert paragraphs.ANCHOR_WORDS + paragraphs.STRETCH_WORDS - 1 == 51


def test_one_row_of_each_group_stays(spark):
    a, b, c = (prose(60 + i, 50) for i in range(3))
    rows = [(3, b, "x"), (7, a, "x"), (7, b, "x"), (7, a, "x"), (None, c, "x"), (None, c, "x"), (None, b, "x"), (8, None, "x"), (9, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    want = [(None, c), (3, b), (7, a), (8, None)]
    for more in ([], [(50, prose(70, 50), "x")] * 2):  # other rows make no difference
        got = simhash.one_per_group(docs.union(spark.createDataFrame(more, docs.schema))).collect()
        assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(want + [m[:2] for m in more[:1]], key=str)


@pytest.mark.parametrize("block", [4, 256])
def test_no_similar_pair_of_a_bucket_stays_apart(spark, monkeypatch, block):
    monkeypatch.setattr(paragraphs, "BLOCK", block)
    rng, words = np.random.default_rng(5), prose(77, 60).split()
    lines = []
    for k in range(90):  # each a few changes away from an earlier one, so that most pairs are not similar
        line = (lines[rng.integers(0, len(lines))] if lines else " ".join(words)).split()
        for at in rng.integers(0, 60, 1 + k % 2):
            line[at] = f"other{k}"
        lines.append(" ".join(line))
    keyed = next(paragraphs._paragraphs(iter([pa.record_batch({"doc_id": range(90), "text": lines})]), ("bands",)))
    bands = [set(b) for b in keyed["bands"].to_pylist()]
    pairs = [(i, j) for i in range(90) for j in range(i) if bands[i] & bands[j]]
    scores = paragraphs._similar(*(pa.array([lines[p[k]] for p in pairs]) for k in (0, 1)))[0]
    want = components.components(spark.createDataFrame([p for p, s in zip(pairs, scores, strict=True) if s >= 0.8], "a long, b long"))
    grouped_by = lambda found: {frozenset(i for i, c in found if c == k) for k in {c for _, c in found}}
    got = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    got = grouped_by([(r.doc_id, r.cluster_id) for r in got.collect()])
    assert got == grouped_by([(r.node, r.component) for r in want.collect()]) and len(got) > 1


def test_pipeline_keeps_clean_documents(spark, rows, tmp_path):
    clean = [(1000 + i, prose(1000 + i, 60), "en", "s1", 300) for i in range(30)]
    leak = prose(5000, 30)
    docs = spark.createDataFrame(rows + clean + [(2000, prose(9, 30) + " " + leak, "en", "s2", 300)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1000, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert {c[0] for c in clean} <= {r.doc_id for r in docs.select("doc_id").collect()}, name
    assert 2000 not in {r.doc_id for r in docs.collect()}
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert mix and all(r.words == len(r.text.split()) for r in mix)
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_pipeline_keeps_columns_of_any_name_and_rows_that_share_an_id(spark, tmp_path):
    names = ["measures", "verdict", "stripped", "leaks", "_skein_row"]
    texts = [prose(8000 + i, 60) for i in range(12)]
    rows = [(i // 2 if i < 8 else None, t, "en", "s", len(t), *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(map(tuple, docs.collect()), key=lambda r: r[1]) == sorted(rows, key=lambda r: r[1]), name
    assert len(corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()) >= len(rows)


def test_line_similarity_equals_sets_of_shingles():
    words = [f"w{i * i % 37}" for i in range(60)]
    lines = [" ".join(words[:40]), " ".join(words[5:45]), " ".join(words[:20] * 3), "One, two three four five SIX!", "a b"]
    others = [" ".join(words[:40]), " ".join(words[:40]), " ".join(words[:22]), "one two three four five six", "a b"]

    def shingles(line):
        found = "".join(c if c.isalnum() else " " for c in line.lower()).split()
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}

    want = [len(shingles(a) & shingles(b)) / max(1, len(shingles(a) | shingles(b))) for a, b in zip(lines, others, strict=True)]
    assert paragraphs._similar(pa.array(lines), pa.array(others))[0].tolist() == pytest.approx(want)
    assert len(paragraphs._similar(pa.array([], pa.string()), pa.array([], pa.string()))[0]) == 0
