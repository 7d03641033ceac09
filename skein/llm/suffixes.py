"""Removal of repeated passages by bucket-pointer refinement of suffixes.

A byte goes when a 200-byte string over it also starts anywhere else.  Suffixes
start in buckets of those that begin with the same 25 bytes.  A bucket is refined
by the identifiers of the buckets that its members point to further on, and the
refined identifiers serve the next refinement in turn, so that three of them tell
suffixes apart over 200 bytes.  An identifier depends on the bytes alone and is
the same in every task.  Most suffixes need not be sorted: of all 100-byte strings
inside a 200-byte window, the one with the least identifier stands for the
window.  Equal windows choose the same one, so only suffixes that start at a
chosen string are sorted: about one in fifty.

1. Each task finds the chosen suffixes of its texts with the run of windows
   each stands for.  They are sorted by their bucket over 100 bytes and, within
   it, by the buckets that the two ends of the run point to.  Equal runs are
   repeats at once.  What one batch already holds twice skips the bucket, and so
   do all but a few of the different runs that a batch has for one bucket, so a
   passage found in every document does not fill a task.
2. Runs that share a bucket but differ as a whole are cut at the edge of a
   repeated passage, or have little more than their chosen suffix in common.
   One of each kind is fetched from its text and refined: first into parts of a
   few windows, by the bytes these share, then into single windows.  Equal ones
   are counted over all texts, so a crowded bucket is spread over the tasks.
3. The repeated windows of a text meet the text, which loses their bytes.

Texts are compared as UTF-8 bytes and matches never cross documents; a cut may
fall inside a character.  Null texts are empty.  Texts under 200 bytes, and
tables without repeats, come back whole.  Repeated rows repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import struct_column, text_values
from skein.llm.textbytes import SubstringHashes, mixed, pieces, sliding_least, text_bytes, whole_texts
from skein.session import cut_lineage
from skein.sources.tables import table_path

MATCH_BYTES = 200
SEED_BYTES = 100
#: Bytes that the members of a first bucket share; every refinement doubles them.
GRAM_BYTES = 25
#: Different runs that a batch sends to one bucket; the others are compared without it.
KINDS_PER_BUCKET = 8
_WINDOWS = MATCH_BYTES - SEED_BYTES + 1
#: Windows of an open run that are looked up together, turn by turn; the last turn looks up each one.
PART_WINDOWS = (16, 1)
#: A run is one number: where it starts in its text, how many windows it has, and two flags.
_REPEATED, _COMPARE = 1, 2
_REF, _RUNS = "_skein_text_ref", "_skein_runs"


def _run(start: np.ndarray, windows: np.ndarray, flags: np.ndarray | int = 0) -> np.ndarray:
    return (start.astype(np.int64) << 16) | (windows.astype(np.int64) << 2) | flags


def _refined_by(buckets: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets that ``buckets`` fall into when their members
    are told apart by the buckets they point to."""
    return mixed(buckets * np.uint64(0x9FB21C651E98DF25) + later)


class SuffixBuckets:
    """Identifiers of the buckets of every suffix of ``data``, by the number of
    bytes that a bucket's members share."""

    def __init__(self, data: np.ndarray):
        depth, buckets = GRAM_BYTES, SubstringHashes(data).every(GRAM_BYTES)
        self._over = {}
        while depth < MATCH_BYTES:
            buckets = _refined_by(buckets[:-depth], buckets[depth:])
            depth *= 2
            if depth >= SEED_BYTES:
                self._over[depth] = buckets
        self.seeds = self._over[SEED_BYTES]

    def of(self, starts: np.ndarray, ends: np.ndarray, at_least: int) -> np.ndarray:
        """One identifier for each string of ``at_least`` bytes or more, up to
        half as many again, from the buckets at its start and before its end."""
        depth = max(d for d in self._over if d <= at_least)
        over = self._over[depth]
        return _refined_by(over[starts], over[ends - depth]) + (ends - starts).astype(np.uint64)


def _chosen(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their chosen suffix: bucket, identifier of the
    whole run, first window and number of windows."""
    buckets = SuffixBuckets(data)
    seeds = buckets.seeds
    ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    least = (sliding_least(ranked, _WINDOWS) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    long_enough = ends - starts >= MATCH_BYTES
    inside[starts[long_enough]] += 1
    np.subtract.at(inside, ends[long_enough] - MATCH_BYTES + 1, 1)
    at = np.flatnonzero(np.cumsum(inside)[:len(least)] > 0)
    if not len(at):
        return (np.zeros(0, np.uint64),) * 2 + (at, at)
    chosen = least[at]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1))
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(at)))
    begin = at[first]
    return seeds[chosen[first]], buckets.of(begin, begin + windows - 1 + MATCH_BYTES, MATCH_BYTES), begin, windows


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        refs = batch["ref"].to_numpy(zero_copy_only=False)
        found = []
        for i, j, start, end in pieces(offsets, MATCH_BYTES - 1):
            if end - start < MATCH_BYTES:
                continue
            bucket, whole, begin, windows = _chosen(data[start:end], np.clip(offsets[i:j] - start, 0, None),
                                                    np.minimum(offsets[i + 1:j + 1], end) - start)
            owner = np.searchsorted(offsets, begin + start, "right") - 1
            found.append((bucket, whole, refs[owner], _run(begin + start - offsets[owner], windows)))
        if not found:
            continue
        bucket, whole, ref, run = (np.concatenate(c) for c in zip(*found, strict=True))
        _, first, inverse, counts = np.unique(mixed(bucket) ^ whole, return_index=True, return_inverse=True,
                                              return_counts=True)
        run |= np.where(counts[inverse] > 1, _REPEATED, 0)
        kinds = first[np.argsort(bucket[first], kind="stable")]
        opens = np.flatnonzero(np.append(True, bucket[kinds][1:] != bucket[kinds][:-1]))
        place = np.arange(len(kinds)) - np.repeat(opens, np.diff(np.append(opens, len(kinds))))
        skips = np.ones(len(run), bool)
        skips[kinds[place < KINDS_PER_BUCKET]] = False
        # The bucket holds others that differ from these, so they are to be compared in any case.
        run[kinds[place >= KINDS_PER_BUCKET]] |= _COMPARE
        bucket = np.where(skips, mixed(whole + np.arange(len(run), dtype=np.uint64) + ref.view(np.uint64)), bucket)
        yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(whole.view(np.int64)),
                                          pa.array(ref), pa.array(run)], names=["bucket", "whole", "ref", "run"])


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by bucket and whole run.  Holds one row back between
    batches, however many rows a bucket has."""
    held, others_before = None, False

    def judged(rows: np.ndarray, last: bool) -> pa.RecordBatch:
        nonlocal held, others_before
        bucket, whole, ref, run = rows
        new = np.append(True, (bucket[1:] != bucket[:-1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(new)
        kind = np.cumsum(new) - 1
        repeated = (np.bitwise_or.reduceat(run, first) & _REPEATED > 0) | (np.diff(np.append(first, len(run))) > 1)
        same = bucket[first][1:] == bucket[first][:-1]
        differs = np.append(same, False) | np.append(others_before, same)
        run = run | np.where(repeated[kind], _REPEATED, 0) | np.where(new & differs[kind], _COMPARE, 0)
        give = (run & (_REPEATED | _COMPARE)) > 0
        if not last:
            i = first[-1]
            give[i] = False
            held, others_before = np.array([[bucket[i]], [whole[i]], [ref[i]], [run[i]]]), bool(differs[-1])
        return pa.RecordBatch.from_arrays([pa.array(ref[give]), pa.array(run[give])], names=["ref", "run"])

    for batch in batches:
        if batch.num_rows:
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("bucket", "whole", "ref", "run")])
            yield judged(rows if held is None else np.concatenate([held, rows], axis=1), last=False)
    if held is not None:
        yield judged(held, last=True)


def _shares(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each text's open runs in parts of up to ``width`` windows, with an
    identifier of the bytes that all windows of a part have in common.  Parts are counted from
    the chosen suffix, so equal windows lie in parts with equal hashes."""
    for batch in batches:
        passages, refs, runs = [], [], []
        for ref, text, found in zip(batch["ref"].to_pylist(), text_values(batch["text"]), batch["runs"].to_pylist(),
                                    strict=True):
            passages += [text[r >> 16:(r >> 16) + (r >> 2 & 0x3FFF) - 1 + MATCH_BYTES] for r in found]
            refs += [ref] * len(found)
            runs += found
        data, offsets = text_bytes(pa.array(passages, pa.large_binary()))
        refs, runs = np.array(refs, np.int64), np.array(runs, np.int64)
        for i, j in whole_texts(offsets):
            buckets, at, run = SuffixBuckets(data[offsets[i]:offsets[j]]), offsets[i:j] - offsets[i], runs[i:j]
            seeds = buckets.seeds >> np.uint64(32)
            chosen = seeds[at[:, None] + np.arange(_WINDOWS)].argmin(axis=1)
            n = run >> 2 & 0x3FFF
            owner = np.repeat(np.arange(j - i), n)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            part = (chosen[owner] - step) // width
            first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])))
            windows, owner, step, part = np.diff(np.append(first, len(owner))), owner[first], step[first], part[first]
            begin = at[owner] + chosen[owner] - part * width
            key = buckets.of(begin, begin + MATCH_BYTES - width + 1, MATCH_BYTES - width + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(refs[i:j][owner]),
                 pa.array(_run((run[owner] >> 16) + step, windows, run[owner] & _REPEATED))], names=["key", "ref", "run"])


def _refined(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """The parts of ``runs`` (ref, run) whose common bytes are found twice."""
    by_text = runs.groupBy("ref").agg(F.collect_list("run").alias("runs"))
    parts = (texts.join(by_text, F.col(_REF) == F.col("ref")).select("ref", "text", "runs")
             .mapInArrow(partial(_shares, width=width), "key long, ref long, run long"))
    # Counted in part before they are dealt out, so what stands in every text fills no task.
    twice = parts.groupBy("key").count().where("count > 1").select("key")
    return parts.join(twice, "key", "left_semi").select("ref", "run")


def _strip(texts: pa.Array, runs: pa.Array) -> list[list]:
    out = []
    for text, found in zip(text_values(texts), runs.to_pylist(), strict=True):
        if not found:
            out.append((len(text), 0, 0, text))
            continue
        run = np.array(found, np.int64)
        start = run >> 16
        edges = np.zeros(len(text) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.subtract.at(edges, start + (run >> 2 & 0x3FFF) - 1 + MATCH_BYTES, 1)
        gone = np.cumsum(edges)[:-1] > 0
        out.append((len(text), int(gone.sum()), int((gone & np.append(True, ~gone[:-1])).sum()),
                    np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return [list(c) for c in zip(*out, strict=True)] or [[]] * 4


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``stripped``: n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (the remaining bytes)."""
    columns = docs.columns
    # Tells rows apart without relying on unique ids; rows that share it are copies of each other.
    known = docs.withColumn(_REF, F.xxhash64("doc_id", "text"))
    found = cut_lineage(known.select(F.col(_REF).alias("ref"), "text")
                        .mapInArrow(_suffixes, "bucket long, whole long, ref long, run long")
                        .repartition("bucket").sortWithinPartitions("bucket", "whole")
                        .mapInArrow(_refine, "ref long, run long"))
    edges = found.where(F.col("run").bitwiseAND(_COMPARE) > 0)
    for width in PART_WINDOWS:
        edges = _refined(known, edges, width)
    edges = edges.where(F.col("run").bitwiseAND(_REPEATED) == 0)
    repeated = found.where(F.col("run").bitwiseAND(_REPEATED) > 0).select("ref", "run").union(edges)
    runs = repeated.groupBy(F.col("ref").alias(_REF)).agg(F.collect_list("run").alias(_RUNS))
    return known.join(runs, _REF, "left").select(*columns, struct_column(
        "n_bytes long,n_removed long,n_spans long,kept binary", _strip, "text", _RUNS).alias("stripped"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    s = without_repeats(docs)
    return s.select("doc_id", "stripped.n_bytes", "stripped.n_removed", "stripped.n_spans",
                    F.sha2("stripped.kept", 256).alias("kept_sha256"))
