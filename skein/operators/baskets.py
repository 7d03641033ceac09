"""Association rules between items that are bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.pairing import lower_items
from skein.session import cut_lineage


def association_rules(lines: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """``(item, then_item, n_both, confidence, lift)`` for every ordered pair of
    items that at least ``min_baskets`` baskets hold together.

    A pair cannot be more frequent than its rarer item, so items below the limit
    go before anything is paired, and with them the long tail of the catalogue.
    Each pair is counted in the task where the baskets of its higher item meet,
    and turned into its two rules at the end."""
    held = cut_lineage(lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct())
    n_baskets = held.agg(F.count_distinct("basket")).first()[0]
    sizes = cut_lineage(held.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets))
    frequent = held.join(sizes.select("item"), "item", "left_semi")
    pairs = (lower_items(frequent.withColumnRenamed("basket", "group"))
             .groupBy(F.col("lo").alias("a"), F.col("hi").alias("b"))
             .agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_baskets))
    with_sizes = (pairs.join(sizes.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a")
                  .join(sizes.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b"))
    rule = lambda first, then: F.struct(F.col(first).alias("item"), F.col(then).alias("then_item"),
                                        F.col(f"n_{first}").alias("n"), F.col(f"n_{then}").alias("n_then"))
    rules = with_sizes.select("n_both", F.inline(F.array(rule("a", "b"), rule("b", "a"))))
    confidence = F.col("n_both") / F.col("n")
    return rules.select("item", "then_item", "n_both", confidence.alias("confidence"),
                        (confidence / (F.col("n_then") / F.lit(n_baskets))).alias("lift"))
