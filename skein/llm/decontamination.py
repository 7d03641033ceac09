"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when passages common to both
cover most of the item, in whatever order they stand.  Shared seeds of five
words, found by their hashes, say where to look.  Seeds that follow each other
in both texts form one match; the longest match whose words are still free is
marked as a tile again and again until none of five words is left.

The items are taken in blocks of a fixed size.  Every block meets all documents
in a job of its own, so the driver and the tasks hold one block of any benchmark.
Seeds are joined to matches a portion at a time, so words that one text repeats
thousands of times don't fill a task's memory.

Words are compared in lower case without punctuation.  Items under five words,
null ones included, are too short to tell and match nothing; repeated items
count once.  Null and empty documents are clean.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import small_side, struct_column
from skein.llm.textbytes import SubstringHashes, text_bytes, whole_texts, window_hashes, word_spans
from skein.session import cut_lineage
from skein.sources.tables import table_path

TILE_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_ITEMS = 20_000
#: Places of shared seeds that are laid out at once.
PORTION = 1 << 20

_SOLID = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_FILTER_BITS = 22


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, owner = word_spans(data, offsets, _SOLID[data])
    return SubstringHashes(data).of(starts, ends), owner


def _seeds(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every seed inside one text."""
    at = np.flatnonzero(owner[:max(0, len(owner) - TILE_WORDS + 1)] == owner[TILE_WORDS - 1:])
    return window_hashes(words, TILE_WORDS)[at], at


def _joined(pair: np.ndarray, item_at: np.ndarray, text_at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join runs of ``n`` seeds that follow each other in both texts of a pair."""
    order = np.lexsort((text_at, text_at - item_at, pair))
    pair, item_at, text_at, n = (x[order] for x in (pair, item_at, text_at, n))
    follows = (pair[1:] == pair[:-1]) & (np.diff(item_at) == n[:-1]) & (np.diff(text_at) == n[:-1])
    first = np.flatnonzero(np.append(True, ~follows)[:len(pair)])
    return pair[first], item_at[first], text_at[first], np.add.reduceat(n, first) if len(n) else n


def tiled_words(item_at: np.ndarray, text_at: np.ndarray, item_words: int, n: np.ndarray | None = None) -> tuple[int, int]:
    """Greedy tiling from shared seeds, or runs of ``n`` seeds, given by the word
    each starts at in the item and in the text: number of item words covered, and
    of tiles."""
    one = np.ones(len(item_at), np.int64)
    _, item_at, text_at, n = _joined(0 * one, item_at, text_at, one if n is None else n)
    matches = [(-m, i, t) for m, i, t in zip((n + TILE_WORDS - 1).tolist(), item_at.tolist(), text_at.tolist(), strict=True)]
    heapq.heapify(matches)
    item_free, text_taken, tiles = np.ones(item_words, bool), set(), 0
    while matches:
        n, i, t = heapq.heappop(matches)
        free = item_free[i:i - n].copy()
        if text_taken and free.any():
            free &= np.fromiter((x not in text_taken for x in range(t, t - n)), bool, -n)
        if free.all():
            item_free[i:i - n] = False
            text_taken.update(range(t, t - n))
            tiles += 1
            if not item_free.any():
                break
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= TILE_WORDS:
                heapq.heappush(matches, (a - b, i + a, t + a))
    return int((~item_free).sum()), tiles


class _Block:
    """Seeds of a block of items, sorted by hash."""

    def __init__(self, ids: list, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        words, owner = _words(data, offsets)
        seeds, at = _seeds(words, owner)
        order = np.argsort(seeds, kind="stable")
        self.ids = np.array(ids, np.int64)
        self.lengths = np.bincount(owner, minlength=len(ids))
        begins = np.searchsorted(owner, np.arange(len(ids)))
        self.seeds, self.item = seeds[order], owner[at][order]
        self.at = at[order] - begins[self.item]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def _matches(self, seeds: np.ndarray, at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of seeds that texts share with items: pair, first word in the item
        and in the text, number of seeds."""
        low, high = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
        portion = np.cumsum(high - low) // PORTION
        runs = [(np.zeros(0, np.int64),) * 4]
        for own in np.split(np.arange(len(seeds)), np.flatnonzero(np.diff(portion)) + 1):
            count = (high - low)[own]
            where = np.repeat(low[own], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text_at = np.repeat(at[own], count)
            runs.append(_joined(owner[text_at] * len(self.ids) + self.item[where], self.at[where], text_at,
                                np.ones(len(where), np.int64)))
        return _joined(*map(np.concatenate, zip(*runs, strict=True)))

    def find(self, texts: pa.Array) -> list[list]:
        data, offsets = text_bytes(texts)
        items, shares, tiles = ([[] for _ in range(len(texts))] for _ in range(3))
        for i, j in whole_texts(offsets):
            words, owner = _words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            seeds, at = _seeds(words, owner)
            maybe = self.filter[seeds & np.uint64((1 << _FILTER_BITS) - 1)]
            pair, item_at, text_at, n = self._matches(seeds[maybe], at[maybe], owner)
            first = np.flatnonzero(np.append(True, np.diff(pair) != 0)[:len(pair)])
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(pair)], strict=False):
                text, item = divmod(int(pair[a]), len(self.ids))
                length = int(self.lengths[item])
                shared = np.zeros(length + 1, np.int64)  # begins less ends of runs at each word
                np.add.at(shared, item_at[a:b], 1)
                np.add.at(shared, item_at[a:b] + n[a:b], -1)
                if np.count_nonzero(np.cumsum(shared)) * TILE_WORDS < MIN_COVERAGE * length:
                    continue
                covered, n_tiles = tiled_words(item_at[a:b], text_at[a:b], length, n[a:b])
                if covered >= MIN_COVERAGE * length:
                    items[i + text].append(int(self.ids[item]))
                    shares[i + text].append(covered / length)
                    tiles[i + text].append(n_tiles)
        return [items, shares, tiles]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with an array ``leaks``, a struct for each block of the benchmark
    (``item_id``, ``text``) or for those with findings: parallel arrays of the items
    that a document covers, the shares covered and the numbers of tiles.  Use :func:`leaked`
    to tell whether there are any."""
    items = benchmark.where("text IS NOT NULL").groupBy(F.lower("text").alias("text")).agg(
        F.coalesce(F.min("item_id"), F.lit(-1)).alias("item_id"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))

    def leaks(b: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        block = _Block([r["item_id"] for r in rows], [r["text"] for r in rows])
        return struct_column("items array<long>,shares array<double>,tiles array<long>", block.find, F.lower("text"))

    if blocks == 1:
        return docs.select("*", F.array(leaks(0)).alias("leaks"))
    # What a document covers depends on its text alone, so only digests of the texts that leak are kept.
    digest = F.md5(F.lower("text").cast("binary"))
    found = [cut_lineage(docs.select(digest.alias("_digest"), leaks(b).alias("leak")).where(F.size("leak.items") > 0).distinct())
             for b in range(blocks)]
    every = reduce(DataFrame.unionByName, found).groupBy("_digest").agg(F.collect_list("leak").alias("leaks"))
    return docs.withColumn("_digest", digest).join(small_side(every), "_digest", "left").select(
        *docs.columns, F.coalesce("leaks", F.array().cast(every.schema["leaks"].dataType)).alias("leaks"))


def leaked() -> F.Column:
    """Whether the ``leaks`` of a row name any item."""
    return F.exists("leaks", lambda x: F.size(x["items"]) > 0)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that covers benchmark items, with the items, the greatest
    share covered and the number of tiles."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).where(leaked())
    every = lambda name: F.flatten(F.transform("leaks", lambda x: x[name]))
    return found.select("doc_id", every("items").alias("item_ids"), F.array_max(every("shares")).alias("coverage"),
                        F.aggregate(every("tiles"), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tiles"))
