"""Jobs over station readings: per-station minima, cleaning, daily values,
months against their normal and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import daily
from skein.operators.quality import ingest, year_of_yyyymmdd
from skein.operators.stats import min_reading, min_temperature_f
from skein.session import new_run_dir
from skein.sources.tables import read_table

MISSING_VALUE = -9999.0


def readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings", columns)


def min_tenths_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest exact-``TMIN`` reading per station, in tenths of °C."""
    df = readings(spark, data_dir, ["station_id", "measure", "value"])
    return min_reading(df, kind="TMIN", match="equals", out="min_tenths_c")


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest exact-``TMIN`` reading per station in °F (2 places), coldest first."""
    df = readings(spark, data_dir, ["station_id", "measure", "value"])
    return min_temperature_f(df, kind="TMIN", match="equals", ordered=True)


def min_temperature_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`min_temperature_by_station` but over every measure containing
    ``TMIN`` (case-sensitive); unordered."""
    df = readings(spark, data_dir, ["station_id", "measure", "value"])
    return min_temperature_f(df, kind="TMIN", match="contains", ordered=False)


def weather_rules() -> list:
    """Ordered (reason, condition) rejection rules."""
    return [
        ("null value", F.col("value").isNull()),
        ("missing-value code", F.col("value") == F.lit(MISSING_VALUE)),
        ("failed quality check", F.col("q_flag").isNotNull()),
    ]


def ingest_weather_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept usable readings (value present, not -9999, no quality flag),
    write each distinct row once partitioned by observation year, and
    quarantine the rest with their reason."""
    out = out_dir or new_run_dir(spark, "ingest_weather")
    df = readings(spark, data_dir)
    res = ingest(df, weather_rules(), out, partition_by={"obs_year": year_of_yyyymmdd(F.col("obs_date"))})
    return res.accepted(spark, df.columns)


DAILY_MEASURES = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "prcp"}


def station_days(spark: SparkSession, data_dir: str, measures: dict[str, str] | None = None) -> DataFrame:
    """High, low and precipitation per station and day, corrections applied."""
    df = readings(spark, data_dir, ["station_id", "obs_date", "measure", "value", "q_flag", "loaded_at"])
    return daily.daily_values(df, weather_rules(), measures or DAILY_MEASURES)


def station_daily_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write :func:`station_days` as a table and read it back."""
    out = out_dir or new_run_dir(spark, "station_days")
    days = station_days(spark, data_dir)
    days.write.mode("overwrite").parquet(out)
    return spark.read.schema(days.schema).parquet(out)


def monthly_highs_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily high per station and month beside the station's mean for that
    calendar month over all years."""
    return daily.monthly_vs_normal(station_days(spark, data_dir, {"TMAX": "tmax"}), "tmax")


def forecast_station_highs(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Each station's daily high for the 365 days after ``cutoff`` (yyyymmdd, by
    default the latest observation day), from its readings up to that day."""
    if cutoff is None:
        cutoff = readings(spark, data_dir, ["obs_date"]).agg(F.max("obs_date")).first()[0] or 19700101
    highs = station_days(spark, data_dir, {"TMAX": "tmax"})
    return daily.forecast(highs, "tmax", cutoff).withColumnRenamed("estimate", "tmax_est")


# Reference SQL (DuckDB dialect) over views named after the stored tables.
MIN_TENTHS_BY_STATION_SQL = """
SELECT station_id, MIN(value) AS min_tenths_c FROM weather_readings
WHERE measure = 'TMIN' AND value IS NOT NULL GROUP BY station_id
"""
MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, ROUND(CAST(MIN(value) AS DOUBLE) * 1e-1 * 1.8e0 + 32e0, 2) AS temp_f FROM weather_readings
WHERE measure = 'TMIN' AND value IS NOT NULL GROUP BY station_id ORDER BY temp_f, station_id
"""
MIN_TEMPERATURE_CONTAINS_SQL = """
SELECT station_id, ROUND(CAST(MIN(value) AS DOUBLE) * 1e-1 * 1.8e0 + 32e0, 2) AS temp_f FROM weather_readings
WHERE contains(measure, 'TMIN') AND value IS NOT NULL GROUP BY station_id
"""
INGEST_WEATHER_READINGS_SQL = """
SELECT DISTINCT station_id, obs_date, measure, value, m_flag, q_flag, s_flag, obs_time, loaded_at
FROM weather_readings WHERE value IS NOT NULL AND value <> -9999 AND q_flag IS NULL
"""
# The four leading fields a declared-schema read of the readings returns.
READ_BACK_READINGS_SQL = "SELECT station_id, obs_date, measure, value FROM weather_readings"
STATION_DAILY_TABLE_SQL = """
WITH usable AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, measure ORDER BY loaded_at DESC, value DESC) AS age
  FROM weather_readings
  WHERE value IS NOT NULL AND value <> -9999 AND q_flag IS NULL AND measure IN ('TMAX', 'TMIN', 'PRCP'))
SELECT station_id, obs_date, MAX(value) FILTER (measure = 'TMAX') AS tmax,
       MAX(value) FILTER (measure = 'TMIN') AS tmin, MAX(value) FILTER (measure = 'PRCP') AS prcp
FROM usable WHERE age = 1 GROUP BY station_id, obs_date
"""
MONTHLY_HIGHS_VS_NORMAL_SQL = f"""
WITH highs AS (SELECT station_id, obs_date // 100 AS month, CAST(tmax AS DOUBLE) AS high
               FROM ({STATION_DAILY_TABLE_SQL}) WHERE tmax IS NOT NULL),
normal AS (SELECT station_id, month % 100 AS calendar_month, AVG(high) AS normal_high FROM highs GROUP BY ALL)
SELECT h.station_id, h.month, COUNT(*) AS n_days, AVG(h.high) AS mean_high, ANY_VALUE(n.normal_high) AS normal_high
FROM highs h JOIN normal n ON n.station_id = h.station_id AND n.calendar_month = h.month % 100
GROUP BY h.station_id, h.month
"""
