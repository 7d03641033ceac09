"""Mixing sources to target weights, with DataFrame functions only.

Each source's documents stand in random order on a line of words.  The mix
takes the line from its start up to the source's target, going round again
where the target exceeds the line, so a source gives its target to the word.

The words taken are cut into blocks.  How many blocks of each source an output
shard gets is drawn by a splitting tree: the root holds every source's quota,
and each node hands half of its blocks to either child, source by source, from
the multivariate hypergeometric distribution, as if all blocks had been
shuffled together.  A shard then takes its own stretch of each source's
permuted blocks and orders them at random.

Null and empty texts have no words and are never taken; a null source is a
source of its own, the last one.  Without any words all targets are zero.
Repeated rows are documents of their own.  All choices follow from hashes, so a
rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.columns import small_side
from skein.session import cut_lineage
from skein.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it; the first one also has what stands before it.
SPACED_WORD = rf"(?:\A[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"
COLUMNS = ("doc_id", "source", "lang", "text")
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
#: Halvings of the splitting tree: two to this power output shards.
LEVELS = 4
#: A prime above any number of blocks; multiplying by it permutes them.
_STEP = (1 << 31) - 1
_DOCS_PER_SLOT = 1000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add rank, weight and target to ``(source, source_size, ...)``.

    Targets share all words by weight; none exceeds ``MAX_REPEATS`` times its
    source, and what a full source leaves goes to the others by weight."""
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * MAX_REPEATS
    fullest_first = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    every = Window.partitionBy()
    spoken_for = F.coalesce(F.sum("limit").over(fullest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(fullest_first.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumns({"weight": weight, "limit": limit})
            .withColumn("per_weight", (F.sum("source_size").over(every) - spoken_for) / weight_left)
            .withColumn("per_weight", F.min(F.when(F.col("limit") / F.col("weight") >= F.col("per_weight"),
                                                   F.struct(F.col("limit") / F.col("weight"), "rank", "per_weight")))
                        .over(every)["per_weight"])
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("per_weight") * F.col("weight")))
            .drop("limit", "per_weight", "weight"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it
    is used: inside a lambda, Spark would repeat it at every mention."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``marked`` blocks are among ``drawn`` of ``total``, for a
    uniform ``chance``.  Counts over twelve deviations from the mean, whose
    chance no double can hold, are left out."""
    total, marked, drawn = (c.cast("double") for c in (total, marked, drawn))
    mean = drawn * marked / F.greatest(total, F.lit(1.0))
    spread = F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1.0)))) * 12 + 12
    low = F.greatest(F.lit(0.0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")

    def following(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    def start(**more: Column) -> Column:
        return F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), *[c.alias(n) for n, c in more.items()])

    counts = F.sequence(low, high)
    mass = F.aggregate(counts, start(), lambda s, k: F.struct(
        following(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")), lambda s: s["sum"])
    return once(chance * mass, lambda goal: F.aggregate(counts, start(at=low), lambda s, k: F.struct(
        following(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum"),
        F.when(s["sum"] + s["weight"] < goal, F.least(k + 1, high)).otherwise(s["at"]).alias("at")),
        lambda s: s["at"]))


def shard_quotas(quotas: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Split ``(rank, blocks)`` among ``2 ** levels`` shards: ``(rank, bounds)``,
    where shard ``i`` has the permuted blocks from ``bounds[i - 1]`` (or 0) up
    to ``bounds[i]``.  A tree node is one row with a number per source."""
    nodes = quotas.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", F.col("blocks").cast("long").alias("blocks")))),
                                   lambda s: s["blocks"]).alias("held")).withColumn("shard", F.lit(0).cast("long"))
    add = lambda a, b: a + b
    nothing = F.lit(0).cast("long")
    for level in range(levels):
        held, total = F.col("held"), F.aggregate("held", nothing, add)
        half = F.floor((total + F.col("shard") % 2) / 2).cast("long")

        def give(state: Column, i: Column) -> Column:
            mine = F.get(F.col("held"), i)
            chance = F.pmod(F.xxhash64(F.lit(level), "shard", i), F.lit(1 << 52)) / float(1 << 52)
            return once(hypergeometric(state["total"], mine, state["left"], chance), lambda got: F.struct(
                (state["total"] - mine).alias("total"), (state["left"] - got).alias("left"),
                F.concat(state["out"], F.array(got)).alias("out")))

        first = F.aggregate(
            F.sequence(F.lit(0), F.size("held") - 1),
            F.struct(total.alias("total"), half.alias("left"), F.array().cast("array<long>").alias("out")),
            give, lambda s: s["out"])
        nodes = (nodes.where(F.size("held") > 0).withColumn("first", first)
                 .select("shard", F.explode(F.array(
                     F.struct(F.lit(0).alias("side"), F.col("first").alias("held")),
                     F.struct(F.lit(1).alias("side"),
                              F.zip_with("held", "first", lambda a, b: a - b).alias("held")))).alias("child"))
                 .select((F.col("shard") * 2 + F.col("child.side")).alias("shard"), "child.held"))
    shares = nodes.select("shard", F.posexplode("held").alias("rank", "blocks"))
    up_to = F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard"))
    return (shares.withColumn("upto", up_to).groupBy("rank")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("shard", "upto"))), lambda s: s["upto"]).alias("bounds")))


def _pieces() -> Column:
    """What the mix takes of a document: one struct per round of its source's
    line and block, with the shard, the first word and the number of words."""
    begin = lambda r: r * F.col("source_size") + F.col("start")
    end = lambda r: F.least(begin(r) + F.col("size"), F.col("target_words"))

    def piece(r: Column, block: Column) -> Column:
        first = F.greatest(begin(r), block * BLOCK_WORDS)
        permuted = F.pmod(block * _STEP + F.xxhash64("rank") % 1_000_003, F.col("blocks"))
        return F.struct(F.size(F.filter("bounds", lambda b: b <= permuted)).alias("shard"),
                        F.xxhash64("shuffle_key", r, block).alias("position"), (first - begin(r)).alias("first_word"),
                        (F.least(end(r), (block + 1) * BLOCK_WORDS) - first).alias("words"))

    taken = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(MAX_REPEATS - 1).cast("long")), lambda r: end(r) > begin(r))
    return F.flatten(F.transform(taken, lambda r: F.transform(
        F.sequence(F.floor(begin(r) / BLOCK_WORDS), F.floor((end(r) - 1) / BLOCK_WORDS)), lambda b: piece(r, b))))


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart without relying on unique ids.  Nulls take part."""
    return F.xxhash64(*[c for name in docs.columns for c in (F.col(name), F.col(name).isNull())])


def mixture(docs: DataFrame) -> DataFrame:
    """``(row_key, doc_id, source, size, source_size, target, taken, pieces)`` per
    row of ``docs``.  ``pieces`` says which words go to which shard, and where.
    Only rows that are equal in all columns share a ``row_key``."""
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _row_key(docs).alias("shuffle_key")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    sources = cut_lineage(sources.withColumn("target_words", F.round("target").cast("long"))
                          .withColumn("blocks", F.ceil(F.col("target_words") / BLOCK_WORDS)))
    sources = small_side(cut_lineage(sources.join(shard_quotas(sources.select("rank", "blocks")), "rank")
                                     .withColumnRenamed("source", "named")))
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("named"))).withColumn(
        "slot", F.pmod("shuffle_key", F.floor(F.col("n") / _DOCS_PER_SLOT) + 1))
    # A document's place on its source's line: all earlier slots, then the earlier documents of its own.
    slots = placed.groupBy("rank", "slot").agg(F.sum("size").alias("slot_size")).withColumn(
        "before", F.sum("slot_size").over(Window.partitionBy("rank").orderBy("slot")) - F.col("slot_size"))
    own = Window.partitionBy("rank", "slot").orderBy("shuffle_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    lined = (placed.withColumn("upto", F.sum("size").over(own)).join(slots.drop("slot_size"), ["rank", "slot"])
             .withColumn("start", F.col("before") + F.col("upto") - F.col("size")))
    return (lined.withColumn("pieces", _pieces())
            .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda s, p: s + p["words"]))
            .select(F.col("shuffle_key").alias("row_key"), "doc_id", "source", "size", "source_size", "target", "taken",
                    "pieces"))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: one row per piece taken, with its shard and its place in
    it, ordered by both.  Texts keep their white space: the pieces of one cut by
    a block's edge, put end to end, are the text."""
    docs = docs.select(*COLUMNS)
    pieces = mixture(docs).where("taken > 0").select("row_key", "size", F.explode("pieces").alias("piece"))
    texts = docs.withColumn("row_key", _row_key(docs)).where(F.length("text") > 0).dropDuplicates(["row_key"])
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    whole = F.col("piece.words") == F.col("size")
    part = F.array_join(F.slice(words, (F.col("piece.first_word") + 1).cast("int"), F.col("piece.words").cast("int")), "")
    return (pieces.join(texts, "row_key")
            .select("piece.shard", "piece.position", "doc_id", "source", "lang", "piece.words",
                    F.when(whole, F.col("text")).otherwise(part).alias("text"))
            .repartitionByRange("shard", "position").sortWithinPartitions("shard", "position"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(*COLUMNS)
    return mixture(docs).select("doc_id", "size", "source_size", "target", "taken")
