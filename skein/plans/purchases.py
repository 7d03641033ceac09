"""Jobs over purchase lines: cleaning, exact per-customer totals, a merged totals
table, association rules and customer segments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.baskets import association_rules
from skein.operators.merge import TotalsTable
from skein.operators.quality import ingest
from skein.operators.segments import segments
from skein.operators.stats import total_by
from skein.session import new_run_dir
from skein.sources.tables import read_table


def purchases(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "purchases", columns)


def customer_total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total of non-null amounts per customer, as a double."""
    return total_by(purchases(spark, data_dir, ["cust_id", "amount"]), "cust_id", "amount", out="total_spent")


def customer_total_spent_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals first, smallest total first (nulls first), ties by customer."""
    t = customer_total_spent(spark, data_dir)
    return t.select("total_spent", "cust_id").orderBy(F.col("total_spent").asc_nulls_first(), "cust_id")


def customer_total_spent_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals rounded to two places on the exact decimal, ordered by total."""
    t = total_by(purchases(spark, data_dir, ["cust_id", "amount"]), "cust_id", "amount", out="total_spent", places=2)
    return t.orderBy(F.col("total_spent").asc_nulls_first(), "cust_id")


def merge_purchase_batches(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], table_dir: str | None = None) -> DataFrame:
    """Merge delivered purchase batches, one at a time, into a per-customer
    totals table; a batch id seen before is skipped.  Returns the table."""
    table = TotalsTable(spark, table_dir or new_run_dir(spark, "customer_totals"), key="cust_id")
    for batch_id, df in batches:
        table.merge(df, batch_id)
    return table.current()


def product_association_rules(spark: SparkSession, data_dir: str, min_customers: int = 10) -> DataFrame:
    """Rules between products that at least ``min_customers`` customers bought
    both of, at any time: ``(item_id, then_item_id, n_both, confidence, lift)``."""
    rules = association_rules(purchases(spark, data_dir, ["cust_id", "item_id"]), "cust_id", "item_id", min_customers)
    return rules.withColumnsRenamed({"item": "item_id", "then_item": "then_item_id"})


def ingest_purchases(spark: SparkSession, data_dir: str, factor: int = 100, out_dir: str | None = None) -> DataFrame:
    """Accept purchases of a usual size and quarantine the rest with their reason:
    null amounts, and amounts beyond ``factor`` times the median of the product's
    positive amounts.  Equal rows are separate purchases and all stay."""
    lines = purchases(spark, data_dir)
    cents = (F.col("amount") * 100).cast("long")  # whole cents keep the comparison exact
    usual = lines.where("amount > 0").groupBy("item_id").agg(F.median(cents).alias("_usual"))
    rules = [("null amount", F.col("amount").isNull()),
             ("amount out of line for the product", F.abs(cents) > F.col("_usual") * factor)]
    res = ingest(lines.join(usual, "item_id", "left"), rules, out_dir or new_run_dir(spark, "ingest_purchases"),
                 columns=lines.columns, distinct=False)
    return res.accepted(spark)


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every customer with purchases above 0, their number and mean amount, and
    the one of ``k`` segments with customers who buy about as often and as much."""
    paid = purchases(spark, data_dir, ["cust_id", "amount"]).where("amount > 0")
    customers = paid.groupBy("cust_id").agg(F.count("*").alias("n_lines"), F.sum("amount").cast("double").alias("total"))
    customers = customers.select("cust_id", "n_lines", (F.col("total") / F.col("n_lines")).alias("avg_amount"))
    return segments(customers, {"often": F.log("n_lines"), "much": F.log("avg_amount")}, k)


# Reference SQL (DuckDB dialect) over views named after the stored tables.
CUSTOMER_TOTAL_SPENT_SQL = "SELECT cust_id, CAST(SUM(amount) AS DOUBLE) AS total_spent FROM purchases GROUP BY cust_id"
CUSTOMER_TOTAL_SPENT_SORTED_SQL = """
SELECT CAST(SUM(amount) AS DOUBLE) AS total_spent, cust_id FROM purchases GROUP BY cust_id
ORDER BY total_spent NULLS FIRST, cust_id
"""
CUSTOMER_TOTAL_SPENT_ROUNDED_SQL = """
SELECT cust_id, CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS total_spent FROM purchases GROUP BY cust_id
ORDER BY total_spent NULLS FIRST, cust_id
"""
CUSTOMER_TOTALS_TABLE_SQL = """
SELECT cust_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_spent, COUNT(*) AS n_lines FROM purchases GROUP BY cust_id
"""
INGEST_PURCHASES_SQL = """
WITH usual AS (SELECT item_id, median(CAST(amount * 100 AS BIGINT)) AS cents FROM purchases WHERE amount > 0 GROUP BY item_id)
SELECT cust_id, item_id, amount FROM purchases LEFT JOIN usual USING (item_id)
WHERE amount IS NOT NULL AND (cents IS NULL OR abs(CAST(amount * 100 AS BIGINT)) <= 100 * cents)
"""
PRODUCT_ASSOCIATION_RULES_SQL = """
WITH held AS (SELECT DISTINCT cust_id, item_id FROM purchases),
sizes AS (SELECT item_id, COUNT(*) AS n FROM held GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS then_item_id, COUNT(*) AS n_both FROM held a JOIN held b USING (cust_id)
          WHERE a.item_id <> b.item_id GROUP BY ALL HAVING COUNT(*) >= 10)
SELECT p.item_id, p.then_item_id, n_both, n_both / x.n AS confidence,
       n_both / x.n / (y.n / (SELECT COUNT(DISTINCT cust_id) FROM purchases)) AS lift
FROM pairs p JOIN sizes x ON x.item_id = p.item_id JOIN sizes y ON y.item_id = p.then_item_id
"""
