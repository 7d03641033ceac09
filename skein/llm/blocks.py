"""Comparing what shares a bucket, where a bucket may hold any number of members.

Members of one component are linked already, so only buckets with several
components are left to compare.  Their members are dealt into blocks by hash, and
two blocks at a time meet in a task.  A component that fills more than a block
gets blocks of its own, which need not meet each other; the small components of a
bucket share some.  No task sees, numbers or sorts a whole bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage


def open_blocks(members: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Deal ``members`` (band, key, component) into blocks of about ``size``.

    Returns the members of buckets with several components with their ``block``,
    and the blocks that have to meet: (band, i, j), with i = j where a block's
    members are to be compared among themselves."""
    several = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    members = cut_lineage(members.join(several.select("band"), "band", "left_semi"))
    parts = members.groupBy("band", "component").agg(F.count("*").alias("n")).withColumn("own", F.col("n") > size)
    pooled = parts.where("NOT own").groupBy("band").agg(F.ceil(F.sum("n") / size).alias("pools"))
    placed = (parts.join(pooled, "band", "left")
              .withColumn("owner", F.when(F.col("own"), F.col("component")))
              .withColumn("blocks", F.when(F.col("own"), F.ceil(F.col("n") / size)).otherwise(F.col("pools"))))
    number = F.pmod(F.when(F.col("owner").isNull(), F.xxhash64("component")).otherwise(F.xxhash64("key")), "blocks")
    dealt = cut_lineage(members.join(placed.select("band", "component", "owner", "blocks"), ["band", "component"])
                        .withColumn("block", F.xxhash64("owner", number)))
    blocks = dealt.select("band", "block", "owner").distinct()
    meet = (blocks.toDF("band", "i", "owner_i").join(blocks.toDF("band", "j", "owner_j"), "band")
            .where("i < j AND NOT coalesce(owner_i = owner_j, false) OR i = j AND owner_i IS NULL"))
    return dealt.select("band", "key", "component", "block"), meet.select("band", "i", "j")
