"""How the sources of a language differ in their wording.

Every group, the documents of one source in one language, gives each common term
of the language a share of its words, in billionths and never zero.  The distance
of two shares p and q is (p - q)^2 / (p + q), rounded down.  Two reports follow:
how far each source is from every other one of its language, summed over all
terms, and the terms a source uses more than its language as a whole.

A group's counts form an array sorted by term id, without the terms it lacks.
Each unordered pair of groups is one task's small job: the shorter array gallops
through the longer one by binary search.  Terms in both, in one and in neither
are priced apart, the last all at once.  The distance is the same both ways.

Arrays never grow with the vocabulary: term ids are dealt into blocks of about
``BLOCK_TERMS``, priced block by block.  Where a language has many sources,
these are dealt into tiles, so that a task sees a few dozen of them together.

Terms are runs of letters with A to Z in lower case; every character beyond
ASCII counts as a letter.  Null texts, languages and sources are empty ones.
Groups without terms still get a distance; repeated rows count each time.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.columns import small_side
from skein.llm.textbytes import SubstringHashes, mixed, text_bytes, whole_texts, word_spans
from skein.session import cut_lineage
from skein.sources.tables import table_path

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Bytes of text whose terms are summed before they leave a task.
COUNTED_BYTES = 8 << 20
BLOCK_TERMS = 1 << 13
TILE_SOURCES = 16
#: Shares are whole numbers of this fraction.
UNIT = 1_000_000_000

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """First place of each distinct key, and each of ``values`` summed over it."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return order[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and term of up to ``COUNTED_BYTES`` of text: the documents
    that hold it, and its occurrences in each source."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
        of_lang, of_source = (c.indices.to_numpy().astype(np.uint64) for c in (lang, source))
        found, since = [], 0
        for i, j in whole_texts(offsets):
            part = _LOWER[data[offsets[i]:offsets[j]]]
            starts, ends, owner = word_spans(part, offsets[i:j + 1] - offsets[i], _LETTER[part])
            if len(starts):
                term = SubstringHashes(part).of(starts, ends)
                at, n = _summed(mixed(term ^ mixed(owner.astype(np.uint64))), np.ones(len(term), np.int64))
                key, doc = mixed(term[at] ^ mixed(of_lang[owner[at] + i])), owner[at] + i
                first, n, docs = _summed(mixed(key ^ mixed(of_source[doc])), n, np.ones(len(at), np.int64))
                at = at[first]
                found.append((key[first], doc[first], n, docs, _substrings(part, starts[at], ends[at])))
            if found and (j == len(batch) or offsets[j] - since >= COUNTED_BYTES):
                yield _by_term(batch, of_source, found)
                found, since = [], offsets[j]


def _by_term(batch: pa.RecordBatch, of_source: np.ndarray, found: list[tuple]) -> pa.RecordBatch:
    *numbers, terms = zip(*found, strict=True)
    key, doc, n, docs = (np.concatenate(c) for c in numbers)
    first, n, docs = _summed(mixed(key ^ mixed(of_source[doc])), n, docs)
    order = np.argsort(key[first], kind="stable")  # the sources of a term side by side
    first, n, docs = first[order], n[order], docs[order]
    begin = np.flatnonzero(np.append(True, key[first][1:] != key[first][:-1]))
    lists = pa.array(np.append(begin, len(first)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [batch["lang"].take(pa.array(doc[first[begin]])),
         pa.chunked_array(terms).take(pa.array(first[begin])).combine_chunks().cast(pa.string()),
         pa.array(np.add.reduceat(docs, begin)),
         pa.ListArray.from_arrays(lists, batch["source"].take(pa.array(doc[first]))),
         pa.ListArray.from_arrays(lists, pa.array(n))], names=["lang", "term", "docs", "source", "n"])


def _share(n: str, total: str, terms: str) -> Column:
    """A term's share of a group's words, exact whatever the counts."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(38,0)) * ({n} + 2)) DIV (CAST({total} AS DECIMAL(20,0)) + 2 * {terms})")


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _price(one: tuple, other: tuple, n_terms: int) -> int:
    """Distance of two groups over a block of ``n_terms`` terms.  A group is its
    term ids in order, their shares, and the share of a term that it lacks."""
    (ids, p, p0), (long_ids, q, q0) = sorted((one, other), key=lambda group: len(group[0]))
    at = np.searchsorted(long_ids, ids)
    both = np.append(long_ids, -1)[at] == ids
    alone = np.ones(len(long_ids), bool)
    alone[at[both]] = False
    neither = n_terms - len(ids) - int(alone.sum())
    return (int(_distance(p[both], q[at[both]]).sum()) + int(_distance(p[~both], q0).sum())
            + int(_distance(p0, q[alone]).sum()) + neither * _distance(p0, q0))


def _priced(left: pa.Table, right: pa.Table) -> pa.Table:
    """Distances between the groups of two tiles, each unordered pair once."""
    def groups(tile: pa.Table) -> list[tuple[str, tuple]]:
        held = tile["held"].combine_chunks()
        ids, shares = (held.flatten().field(f).to_numpy() for f in ("id", "p"))
        ends = np.cumsum([0, *held.value_lengths().to_numpy()])
        return [(source, (ids[a:b], shares[a:b], none)) for source, none, a, b in zip(
            tile["source"].to_pylist(), tile["none"].to_pylist(), ends, ends[1:], strict=False)]

    others = groups(right) if len(right) else []
    pairs = [(a, b, _price(one, other, left["n_terms"][0].as_py()))
             for a, one in (groups(left) if len(left) else []) for b, other in others if a.encode() < b.encode()]
    a, b, value = zip(*pairs, strict=True) if pairs else ((), (), ())
    lang = (left if len(left) else right)["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": pa.array(a, pa.string()),
                     "b": pa.array(b, pa.string()), "value": pa.array(value, pa.int64())})


def _ranked(items: DataFrame, part: str, limit: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = items.withColumn("rank", F.row_number().over(order))
    return (ranked if limit is None else ranked.where(F.col("rank") <= limit)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def source_divergence(docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs`` (lang, source,
    text).  Part ``pair``: the distance to each other source of the language.
    Part ``term``: up to ``TOP_TERMS`` terms that the source uses more than its
    language does, by distance.  Only terms in ``MIN_DOCUMENTS`` documents of the
    language count.  Ranks run from the largest value, ties by item."""
    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Rare terms, most of all there are, end here: one shuffle counts documents and brings the sources of a term together.
    per_term = Window.partitionBy("lang", "term")
    counts = cut_lineage(
        known.mapInArrow(_counted, "lang string, term string, docs long, source array<string>, n array<long>")
        .withColumn("docs", F.sum("docs").over(per_term)).where(F.col("docs") >= MIN_DOCUMENTS)
        .select("lang", "term", F.inline(F.arrays_zip("source", "n")))
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n")))
    common = cut_lineage(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")))
    languages = (known.select("lang", "source").distinct().groupBy("lang").agg(F.count("*").alias("sources"))
                 .join(common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
                 .na.fill(0, ["terms", "lang_total"])
                 .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("int"))
                 .withColumn("tiles", F.ceil(F.col("sources") / TILE_SOURCES).cast("int")))
    # A row per language: joined without dealing the terms out by language.
    languages = small_side(cut_lineage(languages))
    numbered = (common.join(languages.select("lang", "terms", "lang_total", "blocks"), "lang")
                .withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
                .withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))))
    used = cut_lineage(counts.join(numbered, ["lang", "term"]))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = cut_lineage(known.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total"]))
    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    q = _share("lang_n", "lang_total", "terms")
    telling = shares.withColumn("q", q).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))

    arrays = shares.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "p"))).alias("held"))
    sizes = numbered.groupBy("lang", "block").agg(F.count("*").alias("n_terms"))
    dealt = (groups.join(languages, "lang").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
             .join(sizes, ["lang", "block"], "left").join(arrays, ["lang", "source", "block"], "left")
             .select("lang", "source", "block", "tiles", F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
                     F.coalesce("held", F.expr("CAST(array() AS array<struct<id: int, p: bigint>>)")).alias("held"),
                     F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(1).alias("none"),
                     F.pmod(F.xxhash64("source"), "tiles").cast("int").alias("tile")))
    dealt = cut_lineage(dealt)
    every_tile = F.explode(F.expr("sequence(0, tiles - 1)"))
    held = ["lang", "block", "source", "n_terms", "none", "held"]
    tasks = [dealt.select(*held, F.col("tile").alias(mine), every_tile.alias(theirs)).groupBy("lang", "block", "i", "j")
             for mine, theirs in (("i", "j"), ("j", "i"))]
    pairs = (tasks[0].cogroup(tasks[1]).applyInArrow(_priced, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both_ways = pairs.select("lang", "value", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))))
    return _ranked(both_ways.select("lang", "source", "item", "value"), "pair").union(_ranked(telling, "term", TOP_TERMS))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of all documents, compared within each language."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
