"""Near-duplicate paragraphs and repeated passages, by banded MinHash.

Equal paragraphs are one from the start.  The others get a MinHash signature
over their five-word shingles, cut into as many bands as it takes to find
``RECALL`` of the pairs at the similarity wanted.  Paragraphs that agree in a
band are compared by exact Jaccard similarity, and what is similar enough forms
clusters; all but the first paragraph of a cluster are marked for removal.

Every paragraph is first compared with the smallest one in any of its buckets.
That settles large groups of near copies in one comparison each.  In buckets
that still hold several clusters all members are then compared, block by block,
so every pair that shares a bucket is either joined already or compared itself.

A paragraph is a line of at least ``MIN_WORDS`` words, or a stretch of shorter
lines between blank or long ones, as in text wrapped at a fixed width.  A passage
can also repeat inside paragraphs that have nothing else in common.  So the least
hash among ``ANCHOR_WORDS`` neighbouring places picks stretches of
``STRETCH_WORDS`` words, wherever lines break.  The choice depends on the words
there only: a passage of 51 words or more has the same stretches in every text,
and those that are found more than once are reported like paragraphs.

Shorter lines and stretches are no passages and stay, as do null and empty
texts.  Paragraphs of repeated rows repeat each other; rows without an id come
first in their cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.blocks import open_blocks
from skein.llm.columns import struct_column
from skein.llm.components import components
from skein.llm.textbytes import (SubstringHashes, mixed, sliding_least, text_bytes, whole_texts, window_hashes,
                                 word_spans)
from skein.session import cut_lineage
from skein.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 20
ROWS_PER_BAND = 4
RECALL = 0.99
#: A stretch starts at one of so many neighbouring words, and has so many itself: 51 together hold a whole one.
ANCHOR_WORDS = 24
STRETCH_WORDS = 28
#: Paragraphs of a bucket in one block; a task compares two blocks at a time.
BLOCK = 256
#: Shingles that a block comparison looks at together.
SHINGLES_AT_ONCE = 4096

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SOLID = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_BLANK = np.array([b < 0x80 and chr(b).isspace() for b in range(256)])


def bands_needed(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` MinHashes that let a pair of that similarity meet with
    the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _band_keys(shingles: np.ndarray, first: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Band keys of each paragraph, whose shingles begin at ``first``."""
    found = []
    for b in range(0, len(salts), ROWS_PER_BAND):
        band = np.zeros(len(first), np.uint64)
        for salt in salts[b:b + ROWS_PER_BAND]:
            band = mixed(band + np.minimum.reduceat((shingles ^ salt) * np.uint64(0x9E3779B97F4A7C15), first))
        found.append(band + np.uint64(b))
    return np.stack(found, axis=1).ravel()


def _joined_lines(part: np.ndarray, lines: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where paragraphs begin, as places in ``lines``, the edges of all lines:
    a line joins the one before unless either is long or blank, or a text ends."""
    if len(lines) < 2:
        return np.zeros(0, np.int64)
    n = np.bincount(word_spans(part, lines, _SOLID[part])[2], minlength=len(lines) - 1)
    alone = (n >= MIN_WORDS) | ~np.logical_or.reduceat(~_BLANK[part], lines[:-1])
    return np.flatnonzero(alone | np.append(True, alone[:-1]) | np.isin(lines[:-1], texts))


def _paragraphs(batches: Iterator[pa.RecordBatch], wanted: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Long paragraphs of each text, with the columns ``wanted``: document, number
    of the first line, the words, a hash of them (key), the band keys of the
    signature, and the paragraph itself (line)."""
    bands = bands_needed(SIMILARITY, ROWS_PER_BAND, RECALL)
    salts = mixed(np.arange(1, bands * ROWS_PER_BAND + 1, dtype=np.uint64))
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for i, j in whole_texts(offsets):
            part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            breaks = np.flatnonzero(part == 10) + 1
            every_line = np.unique(np.concatenate([at, breaks]))
            lines = np.append(every_line[_joined_lines(part, every_line, at)], len(part))
            starts, ends, line = word_spans(part, lines, _SOLID[part])
            n = np.bincount(line, minlength=max(1, len(lines) - 1))
            long_lines = np.flatnonzero(n >= MIN_WORDS)
            if not len(long_lines):
                continue
            keep = n[line] >= MIN_WORDS
            words, line = SubstringHashes(_LOWER[part]).of(starts, ends)[keep], line[keep]
            shingles = window_hashes(words, SHINGLE_WORDS)
            inside = line[:len(shingles)] == line[SHINGLE_WORDS - 1:]
            shingles, line_of = shingles[inside], line[:len(inside)][inside]
            first = np.searchsorted(line_of, long_lines)
            # Order matters for equality, so the shingles' places take part.
            place = np.arange(len(shingles)) - first[np.searchsorted(long_lines, line_of)]
            key = mixed(np.add.reduceat(mixed(shingles ^ mixed(place.astype(np.uint64))), first))
            owner = np.searchsorted(at, lines[long_lines], "right") - 1
            columns = {"key": pa.array(key.view(np.int64))}
            if "doc_id" in wanted:
                number = np.searchsorted(every_line, lines[long_lines]) - np.searchsorted(every_line, at[owner])
                columns |= {"doc_id": batch["doc_id"].take(pa.array(owner + i)), "paragraph": pa.array(number),
                            "n_words": pa.array(n[long_lines])}
            if "bands" in wanted:
                columns["bands"] = pa.ListArray.from_arrays(
                    np.arange(len(first) + 1, dtype=np.int32) * bands, _band_keys(shingles, first, salts).view(np.int64))
            if "line" in wanted:
                columns["line"] = pa.array([part[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(
                    lines[long_lines], lines[long_lines + 1], strict=True)], pa.string())
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in wanted})


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text that its own words choose: document, number of the
    line and of the word they start at, and a hash of their words."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for i, j in whole_texts(offsets):
            part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            starts, ends, owner = word_spans(part, at, _SOLID[part])
            reach = ANCHOR_WORDS + STRETCH_WORDS - 1
            if len(starts) < reach:
                continue
            words = SubstringHashes(_LOWER[part]).of(starts, ends)
            anchors = window_hashes(words, 3)
            ranked = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
            least = sliding_least(ranked, ANCHOR_WORDS)[:len(words) - reach + 1] & np.uint64(0xFFFFFFFF)
            first = np.unique(least[owner[:len(least)] == owner[reach - 1:]].astype(np.int64))
            key = np.zeros(len(first), np.uint64)
            for k in range(STRETCH_WORDS):
                key = mixed(key + words[first + k] + np.uint64(k))
            doc, breaks = owner[first], np.concatenate([[0], np.cumsum(part == 10)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc + i)), pa.array(breaks[starts[first]] - breaks[at[doc]]),
                 pa.array(first - np.searchsorted(owner, doc)), pa.array(key.view(np.int64))],
                names=["doc_id", "paragraph", "word", "key"])


def _line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line of every shingle."""
    data, offsets = text_bytes(lines)
    starts, ends, owner = word_spans(data, offsets, _SOLID[data])
    shingles = window_hashes(SubstringHashes(_LOWER[data]).of(starts, ends), SHINGLE_WORDS)
    inside = owner[:len(shingles)] == owner[SHINGLE_WORDS - 1:]
    return shingles[inside], owner[:len(shingles)][inside]


def _shingle_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each line: keys that also tell lines apart, in
    order, and the line of each."""
    shingles, owner = _line_shingles(lines)
    keys, at = np.unique(mixed(shingles ^ mixed(owner.astype(np.uint64))), return_index=True)
    return keys, owner[at]


def _similar(first: pa.Array, second: pa.Array) -> list:
    """Exact Jaccard similarity of the shingle sets of two lines."""
    (a, line_a), (b, line_b) = _shingle_sets(first), _shingle_sets(second)
    shared = line_a[np.intersect1d(a, b, assume_unique=True, return_indices=True)[1]]
    common, in_a, in_b = (np.bincount(line, minlength=len(first)) for line in (shared, line_a, line_b))
    return [common / np.maximum(1, in_a + in_b - common)]


def _joined(block: pa.Table) -> pa.Table:
    """Clusters among the paragraphs of a block: each one's key and the smallest
    key that it reaches over similar pairs, where that is another one."""
    block = block.sort_by("key")
    found = []
    for i, j in whole_texts(text_bytes(block["line"])[1]):
        shingles, owner = _line_shingles(block["line"][i:j])
        found.append((shingles, owner + i))
    shingles, owner = (np.concatenate(parts) for parts in zip(*found, strict=True))
    _, column = np.unique(shingles, return_inverse=True)
    cells = np.unique(column * len(block) + owner)  # each shingle of a paragraph once
    column, owner = cells // len(block), cells % len(block)
    sizes, common = np.bincount(owner, minlength=len(block)), np.zeros((len(block), len(block)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + SHINGLES_AT_ONCE])
        has = np.zeros((len(block), SHINGLES_AT_ONCE), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    near = common / np.maximum(1, sizes[:, None] + sizes - common) >= SIMILARITY
    np.fill_diagonal(near, True)
    label, before = np.arange(len(block)), None
    while before is None or (label != before).any():
        before, label = label, np.where(near, label, len(block)).min(axis=1)
    moved = np.flatnonzero(label != np.arange(len(block)))
    keys = block["key"].combine_chunks()
    return pa.table({"a": keys.take(pa.array(label[moved])), "b": keys.take(pa.array(moved))})


def _block_links(apart: DataFrame, lines: DataFrame) -> DataFrame:
    """Links between paragraphs (band, key, component) that share a bucket and are
    similar, for buckets with more than one component."""
    dealt, meet = open_blocks(apart, BLOCK)
    both = meet.withColumn("block", F.explode(F.array_distinct(F.array("i", "j"))))
    return (both.join(dealt, ["band", "block"]).join(lines, "key").select("band", "i", "j", "key", "line")
            .groupBy("band", "i", "j").applyInArrow(_joined, "a long, b long"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of ``docs`` that stand more than once, whatever surrounds them, in
    the form of :func:`repeated_paragraphs`."""
    found = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _stretches, "doc_id long, paragraph long, word long, key long"))
    # Counted before anything is joined, so what stands in every text is one row by then.
    place = F.struct("doc_id", "paragraph", "word")
    twice = found.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = cut_lineage(found.join(twice, "key"))
    first = repeated.groupBy("key").agg(F.min(place).alias("first"))
    return repeated.join(first, "key").select(
        "doc_id", "paragraph", F.lit(STRETCH_WORDS).cast("long").alias("n_words"), F.col("key").alias("cluster_id"),
        "copies", (~place.eqNullSafe(F.col("first"))).alias("removed"))


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``docs`` (doc_id, text) that have near copies, without the
    stretches inside them: document, number of the first line (from 0), words,
    cluster, its size, and whether the paragraph goes (all do but the first)."""
    def every(columns: str) -> DataFrame:
        wanted = tuple(c.split()[0] for c in columns.split(","))
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_paragraphs, wanted=wanted), columns)

    places = cut_lineage(every("doc_id long, paragraph long, n_words long, key long"))
    distinct = every("key long, bands array<long>").groupBy("key").agg(F.first("bands").alias("bands"))
    keyed = cut_lineage(distinct.select("key", F.explode("bands").alias("band")))
    shared = keyed.join(keyed.groupBy("band").count().where("count > 1").select("band"), "band")
    shared = cut_lineage(shared)
    lines = cut_lineage(every("key long, line string").join(shared.select("key").distinct(), "key", "left_semi")
                        .groupBy("key").agg(F.first("line").alias("line")))

    def similar(pairs: DataFrame) -> DataFrame:
        sides = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                 .join(lines.select(F.col("key").alias("a"), F.col("line").alias("first")), "a")
                 .join(lines.select(F.col("key").alias("b"), F.col("line").alias("second")), "b"))
        score = struct_column("similarity double", _similar, "first", "second")["similarity"]
        return cut_lineage(sides.select("a", "b", score.alias("s")).where(F.col("s") >= SIMILARITY).select("a", "b"))

    # First everyone meets the smallest paragraph of all its buckets, which settles large groups of near copies.
    least = shared.groupBy("band").agg(F.min("key").alias("a"))
    near = similar(shared.join(least, "band").groupBy(F.col("key").alias("b")).agg(F.min("a").alias("a")).where("a <> b"))
    groups = components(near)
    apart = cut_lineage(shared.join(groups, shared["key"] == groups["node"], "left").select(
        "band", "key", F.coalesce("component", "key").alias("component")))
    groups = components(near.union(_block_links(apart, lines)))
    clustered = places.join(groups, places["key"] == groups["node"], "left").select(
        "doc_id", "paragraph", "n_words", F.coalesce("component", "key").alias("cluster_id"))
    sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "paragraph")).alias("first")).where("copies > 1")
    return clustered.join(sizes, "cluster_id").select(
        "doc_id", "paragraph", "n_words", "cluster_id", "copies",
        (~F.struct("doc_id", "paragraph").eqNullSafe(F.col("first"))).alias("removed"))


def document_paragraph_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that has near copies, and every stretch that is repeated
    inside paragraphs, in any document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return repeated_paragraphs(docs).union(repeated_stretches(docs))
