"""Near-duplicate documents by MinHash bands and odd sketches.

Documents are linked when the sets of their four-word shingles have a Jaccard
similarity of ``SIMILARITY`` or more, and linked documents form components.

MinHash finds the pairs in two ways.  ``BANDS`` keys of ``ROWS_PER_BAND`` samples
each bring similar sets together; all but one pair in twenty million share a key.
For the comparison a set is cut into ``BINS`` by hash, and the least hash of each
bin is a sample.  An odd sketch folds the samples into a bitmap in which each one
flips a bit: equal samples cancel out, so the bits in which two sketches differ
count the samples that do.  Pairs that differ by more than similar sets ever do
are dropped before any text is looked at; the rest are confirmed on full sets.

Equal sets are one from the start.  Every set then meets the one of its band that
has most company over all its bands.  Such a set lies in the middle of a group of
near copies, so large groups are settled with a comparison or two for each
member.  Only bands that still hold several components go on.  Their members are
dealt into blocks, components apart, and blocks are compared with each other
unless both belong to one component.

Words are runs of anything but ASCII white space, A to Z in lower case.  A text
with fewer than four words is one shingle; one without words has none and is
linked with nothing, not even with its like.  Repeated rows link as equal
texts do.  A row without an id takes part but cannot name a component, unless
no other row in it has one.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.blocks import open_blocks
from skein.llm.columns import struct_column
from skein.llm.components import components
from skein.llm.textbytes import SubstringHashes, mixed, text_bytes, whole_texts, window_hashes, word_spans
from skein.session import cut_lineage
from skein.sources.tables import table_path

SHINGLE_WORDS = 4
#: Percent of the joint set that two sets must share.
SIMILARITY = 80
ROWS_PER_BAND = 4
BANDS = 32
#: Samples and bits of an odd sketch.
BINS = 2048
SKETCH_BITS = 2048
#: Standard deviations by which the equal samples of similar sets may stay behind.
DEVIATIONS = 5
#: Sets of a band in one block, and pairs that one copy of a text is compared in.
BLOCK = 256

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SOLID = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SALTS = mixed(np.arange(1, BANDS * ROWS_PER_BAND + 1, dtype=np.uint64))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and their text, text by text."""
    part = _LOWER[data]
    starts, ends, owner = word_spans(part, offsets, _SOLID[part])
    words = SubstringHashes(part).of(starts, ends)
    shingles = window_hashes(words, SHINGLE_WORDS)
    inside = owner[:len(shingles)] == owner[SHINGLE_WORDS - 1:]
    n_words = np.bincount(owner, minlength=len(offsets) - 1)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    first = np.cumsum(n_words) - n_words
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE_WORDS - 1):  # the text's words and their number, in place of a shingle
        has = n_words[short] > k
        whole[has] = mixed(whole[has] + words[first[short[has]] + k] + np.uint64(k + 7))
    shingles = np.concatenate([shingles[inside], whole])
    owner = np.concatenate([owner[:len(inside)][inside], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[:len(shingles)]
    return shingles[new], owner[new]


def _odd_sketches(shingles: np.ndarray, owner: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Samples and odd sketch of each set; shingles are in order, so a bin's
    least one comes first."""
    of_set = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(owner))))
    bins = of_set * BINS + (shingles // np.uint64((1 << 64) // BINS)).astype(np.int64)
    least = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    bit = (mixed(shingles[least]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount(of_set[least] * SKETCH_BITS + bit, minlength=len(first) * SKETCH_BITS) & 1
    return (np.bincount(of_set[least], minlength=len(first)),
            np.packbits(flips.astype(np.uint8).reshape(len(first), -1), axis=1).view(np.int64))


def _shortened(bands: np.ndarray) -> np.ndarray:
    """Half of each band key, enough to see which bands two sets share."""
    return np.ascontiguousarray(bands.astype(np.uint32)).view(np.int64)


def _summaries(texts: pa.Array) -> list:
    """Size, a hash, the number of samples, the band keys, the odd sketch and the
    shortened band keys of each text's set."""
    data, offsets = text_bytes(texts)
    sizes, keys, samples = (np.zeros(len(texts), np.int64) for _ in range(3))
    bands, sketches = (np.zeros((len(texts), n), np.int64) for n in (BANDS, SKETCH_BITS // 64))
    for i, j in whole_texts(offsets):
        shingles, owner = _shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        if not len(shingles):
            continue
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        at = owner[first] + i
        sizes[at] = np.diff(np.append(first, len(owner)))
        keys[at] = mixed(np.add.reduceat(mixed(shingles), first)).view(np.int64)
        samples[at], sketches[at] = _odd_sketches(shingles, owner, first)
        least = np.stack([np.minimum.reduceat((shingles ^ salt) * _ODD, first) for salt in _SALTS], axis=1)
        for b in range(BANDS):
            band = np.full(len(first), b, np.uint64)
            for row in range(b * ROWS_PER_BAND, (b + 1) * ROWS_PER_BAND):
                band = mixed(band + least[:, row])
            bands[at, b] = band.view(np.int64)
    lists = lambda rows: pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.int64()))
    return [sizes, keys, samples, lists(bands), lists(sketches), lists(_shortened(bands))]


def _confirmed(first: pa.Array, second: pa.Array) -> list:
    """Whether the full sets of two texts are similar enough."""
    out = np.zeros(len(first), bool)
    (a, at_a), (b, at_b) = (text_bytes(c) for c in (first, second))
    for i, j in whole_texts(at_a + at_b):
        sets = []
        for data, at in ((a, at_a), (b, at_b)):
            shingles, owner = _shingles(data[at[i]:at[j]], at[i:j + 1] - at[i])
            sets.append((mixed(shingles ^ mixed(owner.astype(np.uint64))), owner))
        (keys_a, owner_a), (keys_b, owner_b) = sets
        n_a, n_b, common = (np.bincount(o, minlength=j - i) for o in (owner_a, owner_b, owner_a[np.isin(keys_a, keys_b)]))
        out[i:j] = (common > 0) & (100 * common >= SIMILARITY * (n_a + n_b - common))
    return [out]


class _Sketches(NamedTuple):
    n: np.ndarray
    samples: np.ndarray
    bits: np.ndarray
    bands: np.ndarray

    @classmethod
    def of(cls, column: pa.StructArray) -> _Sketches:
        return cls.made(*(column.field(f) for f in ("n", "samples", "sketch", "short")))

    @classmethod
    def made(cls, n: pa.Array, samples: pa.Array, sketch: pa.Array, short: pa.Array) -> _Sketches:
        rows = lambda lists: lists.flatten().to_numpy().reshape(len(lists), -1)
        return cls(np.asarray(n), np.asarray(samples), rows(sketch).view(np.uint64), rows(short).view(np.uint32))

    def at(self, where: np.ndarray | slice) -> _Sketches:
        return _Sketches(*(values[where] for values in self))


def _samples_of(n: np.ndarray) -> np.ndarray:
    """Bins that ``n`` shingles fill, on average."""
    return BINS * (1 - np.exp(-n / BINS))


def _likely(a: _Sketches, b: _Sketches) -> np.ndarray:
    """Whether sketches may belong to similar sets: no more bits differ than chance
    allows at a similarity just enough."""
    flips = np.bitwise_count(a.bits ^ b.bits).sum(axis=-1, dtype=np.int64)
    share, held, union = SIMILARITY / 100, a.samples + b.samples, (a.n + b.n) * 100 / (100 + SIMILARITY)
    filled = _samples_of(union)
    differ = held * (1 - 2 * share * filled / (_samples_of(a.n) + _samples_of(b.n)))
    # Small sets are sampled nearly whole; the bits' own error grows with what differs.
    spread = np.sqrt(share * (1 - share) * filled * (1 - filled / (union + 1)) + differ * differ / SKETCH_BITS)
    most = differ + 2 * DEVIATIONS * spread + 4
    # Samples that fall on the same bit hide each other.
    return ((100 * np.minimum(a.n, b.n) >= SIMILARITY * np.maximum(a.n, b.n))
            & (flips <= SKETCH_BITS / 2 * (1 - np.exp(-2 * most / SKETCH_BITS))))


def _likely_pairs(first: pa.Array, second: pa.Array) -> list:
    return [_likely(_Sketches.of(first), _Sketches.of(second)) if len(first) else []]


def _meetings(rows: pa.Table, sketches: _Sketches) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The members of each meeting, and the likely pairs among them that are still
    in different components.  A pair that meets in several bands counts in the
    first.  Where two blocks meet, their members are not compared among themselves."""
    order = np.argsort(rows["meeting"].to_numpy(), kind="stable")
    rows, sketches = rows.take(order), sketches.at(order)
    meeting, band, block, component, key = (rows[c].to_numpy() for c in ("meeting", "band", "block", "component", "key"))
    bands = sketches.bands
    edges = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
    for start, end in zip(edges, edges[1:], strict=False):
        two_blocks = block[start:end].min() != block[start:end].max()
        found = [(np.zeros(0, np.int64),) * 2]
        for i in range(start, end, 32):
            one, other = slice(i, min(i + 32, end)), slice(start, end)
            open_pair = (component[one, None] != component[None, other]) & (key[one, None] < key[None, other])
            if two_blocks:
                open_pair &= block[one, None] != block[None, other]
            a, b = np.nonzero(open_pair)
            for at in range(0, len(a), 1 << 14):
                x, y = a[at:at + (1 << 14)] + i, b[at:at + (1 << 14)] + start
                near = _likely(sketches.at(x), sketches.at(y))
                x, y = x[near], y[near]
                first = bands[x, (bands[x] == bands[y]).argmax(axis=1)] == band[start].astype(np.uint32)
                found.append((x[first] - start, y[first] - start))
        a, b = (np.concatenate(c) for c in zip(*found, strict=True))
        if len(a):
            yield rows.slice(start, end - start), a, b


def _candidates(rows: pa.Table) -> pa.Table:
    """Members that have a likely pair in a meeting, each once."""
    found = [members.take(np.unique(np.concatenate([a, b]))).select(["task", "meeting", "key"])
             for members, a, b in _meetings(rows, _Sketches.of(rows["sketch"].combine_chunks()))]
    return pa.concat_tables(found) if found else rows.slice(0, 0).select(["task", "meeting", "key"])


def _links(rows: pa.Table) -> pa.Table:
    """Pairs of a meeting whose full sets are similar enough."""
    out = [(np.zeros(0, np.int64),) * 2]
    n, _, samples, _, sketch, short = _summaries(rows["text"].combine_chunks())
    for members, a, b in _meetings(rows, _Sketches.made(n, samples, sketch, short)):
        data, offsets = text_bytes(members["text"])
        sets = []
        for i, j in whole_texts(offsets):
            shingles, owner = _shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            sets += np.split(shingles, np.searchsorted(owner, np.arange(1, j - i)))
        common = np.array([(np.append(sets[y], sets[x][-1:] + np.uint64(1))[np.searchsorted(sets[y], sets[x])] == sets[x]).sum()
                           for x, y in zip(a, b, strict=True)])
        sizes, key = np.array([len(s) for s in sets]), members["key"].to_numpy()
        linked = 100 * common >= SIMILARITY * (sizes[a] + sizes[b] - common)
        out.append((key[a[linked]], key[b[linked]]))
    a, b = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.table({"a": a, "b": b})


def _similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) of sets that are linked.  A set that stands
    in very many pairs is compared in several tasks, each with a copy of its text."""
    likely = cut_lineage(
        pairs.join(sketches.select(F.col("key").alias("a"), F.col("sketch").alias("s")), "a")
        .join(sketches.select(F.col("key").alias("b"), F.col("sketch").alias("t")), "b")
        .select("a", "b", struct_column("likely boolean", _likely_pairs, "s", "t")["likely"].alias("likely"))
        .where("likely").select("a", "b"))
    shares = likely.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("shares"))
    first = (shares.join(texts.select(F.col("key").alias("a"), F.col("text").alias("first")), "a")
             .withColumn("share", F.explode(F.expr("sequence(0, shares - 1)"))).drop("shares"))
    sides = (likely.join(shares, "a").withColumn("share", F.pmod(F.xxhash64("b"), "shares").cast("int"))
             .join(texts.select(F.col("key").alias("b"), F.col("text").alias("second")), "b").join(first, ["a", "share"]))
    linked = struct_column("linked boolean", _confirmed, "first", "second")["linked"]
    return cut_lineage(sides.select("a", "b", linked.alias("linked")).where("linked").select("a", "b"))


def _open_links(members: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that meet in a band.  ``members`` are (band, key,
    component).  Pairs never leave the task that compares them: a first round
    names the members that have a likely partner, a second brings their texts."""
    dealt, meet = open_blocks(members, BLOCK)
    # Bands of a single block share tasks of a few thousand rows; meetings of two blocks have one each.
    tasks = 1 + dealt.count() // (4 * BLOCK)
    alone = F.col("i") == F.col("j")
    meet = meet.withColumn("meeting", F.xxhash64("band", "i", "j")).withColumn(
        "task", F.when(alone, F.pmod("meeting", F.lit(tasks))).otherwise(F.col("meeting")))
    both = meet.select("band", "meeting", "task", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    present = cut_lineage(both.join(dealt, ["band", "block"]))
    columns = ["task", "meeting", "band", "block", "component", "key"]
    likely = cut_lineage(present.join(sketches, "key").select(*columns, "sketch").groupBy("task").applyInArrow(
        _candidates, "task long, meeting long, key long"))
    return cut_lineage(present.join(likely, ["task", "meeting", "key"]).join(texts, "key")
                       .select(*columns, "text").groupBy("task").applyInArrow(_links, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per row of ``docs`` (doc_id,
    text): the size of its set, the smallest id that links reach, and whether
    that is its own."""
    summary = struct_column("n long,key long,samples long,bands array<long>,sketch array<long>,short array<long>", _summaries, "text")
    known = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("ref"), summary.alias("s")).select(
        "doc_id", "ref", "s.*")
    known = cut_lineage(known)
    sets = known.where("n > 0").groupBy("key").agg(
        F.min("doc_id").alias("least_id"), F.min_by(F.struct("ref", "bands", F.struct("n", "samples", "sketch", "short").alias("sketch")), "ref").alias("s"))
    sets = cut_lineage(sets.select("key", "least_id", "s.*"))
    keyed = sets.select("key", F.explode("bands").alias("band"))
    company = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(keyed.join(company, "band"))
    known_by = shared.groupBy("key").agg(F.sum("n").alias("n"))
    middle = (shared.select("band", "key").join(known_by, "key").groupBy("band")
              .agg(F.max(F.struct("n", "key"))["key"].alias("a")))
    met = sets.join(known_by.select("key"), "key", "left_semi")
    sketches = cut_lineage(met.select("key", "sketch"))
    wanted = met.select("key", "ref")
    texts = cut_lineage(docs.select(F.xxhash64("text").alias("ref"), "text").join(wanted, "ref")
                        .groupBy("key").agg(F.first("text").alias("text")))

    near = _similar(shared.join(middle, "band").where("a <> key").select("a", F.col("key").alias("b")).distinct(), sketches, texts)
    groups = components(near)
    members = shared.join(groups, F.col("key") == F.col("node"), "left").select(
        "band", "key", F.coalesce("component", "key").alias("component"))
    groups = components(near.union(_open_links(members, sketches, texts)))
    named = sets.join(groups, F.col("key") == F.col("node"), "left").select(
        "key", "least_id", F.coalesce("component", "key").alias("component"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = named.join(names, "component").select("key", "component_id")
    component_id = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return known.select("doc_id", "key", "n").join(by_set, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
