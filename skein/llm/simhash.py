"""SimHash near-duplicates, found through Golay-code keys.

A text's fingerprint has 64 bits; a bit is set when it is set in more than half
of the hashes of the text's word shingles.  Fingerprints that differ in two
bits at most are linked, and linked documents form components.

To find the links, a fingerprint is cut into three segments.  Two errors leave
one segment untouched, and the (23, 12) Golay code absorbs what falls into the
next: every 23-bit word is within three bits of exactly one codeword, so two
words that differ in two bits share the codeword of a word between them.  The
key of a fingerprint is therefore one exact segment with one codeword near the
following segment; at most eighteen keys each.  Fingerprints with a common key
are compared bit by bit.  Where very many share a key, they meet instead in the
fingerprints one bit away from them (two that differ in two bits have such a
neighbour in common), which is exact too and grows with their number only.

Null, empty and blank texts have fingerprint zero and link like any other.
Fewer words than a shingle count as one shingle.  Rows without an id take part
but cannot name a component.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import struct_column, text_values
from skein.llm.components import components
from skein.session import cut_lineage
from skein.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Lowest bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b110001110101
#: Up to so many fingerprints of one key are compared pair by pair.
PAIRWISE = 64
_SHINGLES_AT_ONCE = 1 << 16
_ROW, _COPIES = "_skein_row", "_skein_copies"


def fingerprint_of(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text's UTF-8 bytes."""
    w = text.lower().split()
    if not w:
        return 0
    shingles = list(map(b" ".join, zip(*(w[i:] for i in range(words)), strict=False))) or [b" ".join(w)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), _SHINGLES_AT_ONCE):
        digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles[i:i + _SHINGLES_AT_ONCE]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text column, as a long."""
    return struct_column("bits long", lambda texts: [[fingerprint_of(t, words) for t in text_values(texts)]],
                         text)["bits"]


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - 11))
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The error of up to three bits that belongs to each of the 2,048 remainders."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(4) for bits in combinations(range(23), k)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainder(patterns)] = patterns
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the indices of the codewords of itself and of the
    23 words one bit away: a row of 24 with at most six different values."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])[None]
    return (near ^ _errors()[_remainder(near)]) >> 11


def _keys(bits: pa.Array) -> list[list]:
    value = bits.to_numpy(zero_copy_only=False).astype(np.int64)
    parts = [(value >> low) & ((1 << n) - 1) for low, n in SEGMENTS]
    out = []
    for i, exact in enumerate(parts):
        near = np.sort(near_codewords(parts[(i + 1) % 3]), axis=1)
        out.append((i << 60) | (exact[:, None] << 12) | near)
    return [[np.unique(row) for row in np.concatenate(out, axis=1)] if len(value) else []]


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that connect all of the distinct ``bits`` that lie
    within two bits of each other."""
    keyed = cut_lineage(fingerprints.select("bits", F.explode(struct_column("keys array<long>", _keys, "bits")["keys"])
                                            .alias("key")))
    sizes = keyed.groupBy("key").count().where("count > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("count") <= PAIRWISE).select("key", "bits")
    pairs = (few.select("key", F.col("bits").alias("a")).join(few.select("key", F.col("bits").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
             .select("a", "b"))
    many = shared.where(F.col("count") > PAIRWISE).select("bits").distinct()
    flips = F.array(*[F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)]])
    meeting = (many.select("bits", F.explode(flips).alias("flip"))
               .select(F.col("bits").alias("a"), F.col("bits").bitwiseXOR(F.col("flip")).alias("at")))
    least = meeting.groupBy("at").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").select("at", "b")
    return pairs.union(meeting.join(least, "at").where("a <> b").select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``: documents in
    one component reach each other through links, and the component bears the
    smallest id among them."""
    marked = cut_lineage(docs.select("doc_id", fingerprint("text", words).alias("bits")))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = components(links(distinct))
    named = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = named.join(least, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                                               "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each component one row stays, that
    with the smallest id, by its text where rows share the id.  A row without an
    id stays only if no other in its component has one."""
    # Rows are told apart by id and text, so rows that share only one of them are judged each on its own.
    row = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce(F.col("doc_id"), F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    winners = cut_lineage(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(_ROW)).agg(
        F.count("*").alias(_COPIES)))
    known = docs.withColumn(_ROW, row)
    once = known.join(winners.where(F.col(_COPIES) == 1), _ROW, "left_semi")
    repeated = known.join(winners.where(F.col(_COPIES) > 1), _ROW, "left_semi").dropDuplicates([_ROW])
    return once.union(repeated).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
