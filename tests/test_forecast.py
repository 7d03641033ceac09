"""Daily values, normals and the seasonal forecast on small made-up readings and on stored ones."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from skein.operators import daily
from skein.plans import weather

CUTOFF = 20231231


@pytest.fixture(scope="module")
def scored(spark, data_root):
    """Squared errors of the forecast and of each station's mean, over the days after the cutoff."""
    folder = f"{data_root}/sf0.01"
    highs = weather.station_days(spark, folder).where("tmax IS NOT NULL")
    means = highs.where(F.col("obs_date") <= CUTOFF).groupBy("station_id").agg(F.avg("tmax").alias("mean"))
    forecast = weather.forecast_station_highs(spark, folder, CUTOFF)
    met = forecast.join(highs, ["station_id", "obs_date"]).join(means, "station_id")
    return met.agg(F.count("*").alias("n"), F.sum((F.col("tmax") - F.col("tmax_est")) ** 2).alias("ours"),
                   F.sum((F.col("tmax") - F.col("mean")) ** 2).alias("plain")).first()


def test_error_after_the_cutoff(scored):
    assert scored.n > 100 and math.sqrt(scored.ours / scored.plain) <= 0.6


def test_every_station_gets_every_day(spark, sf001):
    got = weather.forecast_station_highs(spark, sf001)
    stations = weather.station_days(spark, sf001).where("tmax IS NOT NULL").select("station_id").distinct().count()
    days = got.groupBy("station_id").agg(F.count_distinct("obs_date").alias("n"), F.min("obs_date").alias("first"))
    assert days.where("n = 365 AND first = 20250101").count() == stations == got.count() / 365
    assert got.where("tmax_est IS NULL OR isnan(tmax_est)").count() == 0


def seasonal_days(station, start, n, high=lambda d: 150 - 100 * math.cos(d / 365.25 * 2 * math.pi)):
    first = datetime.date(2022, 1, 1) + datetime.timedelta(days=start)
    return [(station, int(f"{first + datetime.timedelta(days=i):%Y%m%d}"), float(high(start + i))) for i in range(n)]


def test_later_days_play_no_part_and_short_series_get_seasons(spark):
    schema = "station_id string, obs_date int, tmax float"
    past = seasonal_days("long", 0, 730) + seasonal_days("week", 723, 7) + [("none", 20230101, None)]
    later = [(s, d + 10000, 900.0) for s, d, _ in past if d > 20230000] + [("new", 20240601, 5.0)]
    forecast = lambda rows: {(r.station_id, r.obs_date): r.estimate for r in daily.forecast(
        spark.createDataFrame(rows, schema), "tmax", CUTOFF).collect()}
    got = forecast(past)
    assert forecast(past + later) == pytest.approx(got)
    assert {s for s, _ in got} == {"long", "week"}
    for station, error in (("long", 5), ("week", 60)):
        assert got[station, 20240105] == pytest.approx(50, abs=error)
        assert got[station, 20240705] == pytest.approx(250, abs=error)
    assert daily.forecast(spark.createDataFrame([], schema), "tmax", CUTOFF).collect() == []


def test_the_last_usable_correction_counts(spark):
    at = lambda day: datetime.datetime(2024, 3, day)
    rows = [("a", 20240101, "TMAX", 10.0, None, at(1)), ("a", 20240101, "TMAX", 12.0, None, at(5)),
            ("a", 20240101, "TMAX", 11.0, None, at(5)), ("a", 20240101, "TMAX", 99.0, "X", at(9)),
            ("a", 20240101, "TMIN", -9999.0, None, at(1)), ("a", 20240101, "TMIN ", 4.0, None, at(1)),
            ("a", 20240102, "SNOW", 3.0, None, at(1)), ("b", 20240101, "PRCP", 0.0, None, at(2))]
    readings = spark.createDataFrame(rows * 2, "station_id string, obs_date int, measure string, value float, "
                                               "q_flag string, loaded_at timestamp")
    got = daily.daily_values(readings, weather.weather_rules(), weather.DAILY_MEASURES).collect()
    assert sorted(map(tuple, got)) == [("a", 20240101, 12.0, None, None), ("b", 20240101, None, None, 0.0)]
