"""Retention: how many of those who began in one month are active in a later one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage


def month_of_epoch_seconds(c: Column) -> Column:
    """Months since year 0 (UTC) of a Unix-seconds column."""
    day = F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def retention(events: DataFrame, user: str, month: Column) -> DataFrame:
    """``(cohort, months_since, n_users, n_active, retention)`` for every month in
    which users began and every month from then to the latest one.

    A user's months are gathered as a set inside the tasks that read them, so one
    row per user and task is shuffled, however active the user is."""
    users = events.select(F.col(user).alias("user"), month.alias("month")).groupBy("user").agg(
        F.collect_set("month").alias("months"))
    began = F.array_min("months").alias("began")
    active = cut_lineage(users.select(began, F.explode("months").alias("month"))
                         .groupBy("began", "month").agg(F.count("*").alias("n_active")))
    latest = active.agg(F.max("month")).first()[0]
    grid = (active.where("month = began").select("began", F.col("n_active").alias("n_users"))
            .withColumn("month", F.explode(F.sequence("began", F.lit(latest).cast("int")))))
    n = F.coalesce("n_active", F.lit(0))
    first_day = F.make_date(F.floor(F.col("began") / 12).cast("int"), F.col("began") % 12 + 1, F.lit(1))
    return grid.join(active, ["began", "month"], "left").select(
        first_day.alias("cohort"), (F.col("month") - F.col("began")).alias("months_since"), "n_users",
        n.alias("n_active"), (n / F.col("n_users")).alias("retention"))
