"""Analysis, audit and model jobs, each taking ``(spark, tables_dir)``.

They read the raw tables of ``tables_dir``, derive rides, readings and
daily facts with the same operators as the daily pipeline, and return one
result DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cyclestat.operators import audits as A
from cyclestat.operators import conditions as C
from cyclestat.operators import models as M
from cyclestat.operators import sketches as S
from cyclestat.operators import weather as W
from cyclestat.operators.facts import daily_facts as join_facts
from cyclestat.operators.facts import station_daily_facts as station_facts
from cyclestat.operators.facts import unmatched_days
from cyclestat.operators.rides import daily_rides, dedup_rides as dedup
from cyclestat.plans.common import daily_weather_of, facts_of, materialize, readings_of, rides_of, trip_records
from cyclestat.schemas import DEFAULT_AGE_YEAR, REPORT_YEAR

log = logging.getLogger(__name__)


def condition_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact days and trips per year and weather condition, 'none' included."""
    return C.condition_day_counts(facts_of(spark, tables_dir))


def condition_pair_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and trips with two weather flags at once, per year and flag pair."""
    return C.condition_pair_trips(facts_of(spark, tables_dir))


def rain_vs_clear_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily trips on rainy versus clear days, per year and month."""
    return C.rain_vs_clear_by_month(facts_of(spark, tables_dir))


def rider_age_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-weighted mean rider age per year and condition."""
    return C.rider_age_by_condition(facts_of(spark, tables_dir))


def rider_gender_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed trips and mean duration per year, weather condition and rider gender."""
    return C.rider_gender_by_condition(rides_of(spark, tables_dir), daily_weather_of(spark, tables_dir))


def trip_duration_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed trips and mean duration per year, weather condition and user type (customers included)."""
    return C.trip_duration_by_user_type(trip_records(spark, tables_dir), daily_weather_of(spark, tables_dir))


def trips_by_temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact days and trips per ten-degree band of mean daily temperature."""
    return C.trips_by_temperature_band(facts_of(spark, tables_dir))


def trips_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year correlation of daily trips with temperature, visibility and wind."""
    return C.trips_weather_correlation(facts_of(spark, tables_dir))


def monthly_trip_means_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ride means over individual rides of the fact days, without daily rounding."""
    return C.monthly_trip_means_unrounded(rides_of(spark, tables_dir), daily_weather_of(spark, tables_dir), DEFAULT_AGE_YEAR)


def station_daily_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and duration per start station and day next to the day's weather."""
    rides = rides_of(spark, tables_dir, keep=["from_station_id"])
    return station_facts(rides, daily_weather_of(spark, tables_dir))


def station_rain_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start station on rainy days, and as many as its clear days of the same months lead one to expect."""
    return C.station_rain_effect(materialize(spark, station_daily_facts(spark, tables_dir), "station_days"))


def trip_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip record by user type and outcome: published, or where it is lost on the way to the views."""
    return A.trip_outcomes(trip_records(spark, tables_dir), daily_weather_of(spark, tables_dir))


def unmatched_trip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride groups and days dropped by the daily join, with their trips."""
    return unmatched_days(daily_rides(rides_of(spark, tables_dir)), daily_weather_of(spark, tables_dir))


def dedup_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides of the distinct trip records."""
    return dedup(trip_records(spark, tables_dir))


def daily_weather_all_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather of every station, with reading counts."""
    return W.daily_weather_all_stations(readings_of(spark, tables_dir))


def station_day_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and disagreeing flags per day of the weather station."""
    return W.station_day_readings(readings_of(spark, tables_dir))


def weather_sentinel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station days whose readings include missing-value sentinels."""
    return W.sentinel_days(readings_of(spark, tables_dir))


def weather_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct days with readings and readings per station and year."""
    return W.station_coverage(readings_of(spark, tables_dir))


def trip_value_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete trips whose typed columns did not read as numbers."""
    return A.value_parse_failures(spark, trip_records(spark, tables_dir))


def trip_start_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes of start-time text and how many yield full date parts."""
    return A.start_format_audit(trip_records(spark, tables_dir))


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids occurring in several records: copies, variants and files."""
    return A.duplicate_trip_ids(trip_records(spark, tables_dir))


def trips_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept, dated and timed per source file."""
    return A.trips_per_source_file(trip_records(spark, tables_dir))


def out_of_period_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides outside their quarterly file's quarter, per file."""
    return A.out_of_period_trips(trip_records(spark, tables_dir))


def approx_duration_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per month."""
    return S.duration_quantiles_by_month(rides_of(spark, tables_dir))


def approx_duration_median_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median duration per year and weather condition."""
    return S.duration_median_by_condition(rides_of(spark, tables_dir), daily_weather_of(spark, tables_dir))


def approx_distinct_trip_ids_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trip ids per year and month."""
    return S.distinct_trip_ids_by_month(rides_of(spark, tables_dir))


def approx_distinct_bikes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bikes per day."""
    return S.distinct_bikes_by_day(rides_of(spark, tables_dir, keep=["bikeid"]))


def approx_busy_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start stations carrying a large share of rides, from a frequent-items summary."""
    return S.busy_start_stations(rides_of(spark, tables_dir, keep=["from_station_id"]))


def sampled_monthly_view(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Monthly view estimated from a sample of the trip records."""
    return S.sampled_monthly_view(trip_records(spark, tables_dir), daily_weather_of(spark, tables_dir), fraction)


def stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily facts written once, for jobs that go over them several times."""
    return materialize(spark, facts_of(spark, tables_dir), "daily_facts")


def fit_ridership_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of daily trips on the day's weather."""
    fit = M.fit_linear(facts_of(spark, tables_dir))
    return M.coefficient_table(spark, fit.terms, fit.coefficients, fit.days)


def fit_trip_count_poisson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson log-linear coefficients of daily trips on temperature and conditions."""
    terms, coefficients, days = M.fit_poisson(spark, stored_facts(spark, tables_dir))
    return M.coefficient_table(spark, terms, coefficients, days)


def predict_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted trips for every weather day from the linear ridership model."""
    weather = materialize(spark, daily_weather_of(spark, tables_dir), "daily_weather")
    facts = join_facts(daily_rides(rides_of(spark, tables_dir)), weather)
    return M.predict_days(weather, M.fit_linear(facts))


def anomalous_ridership_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose trips are far from the weather model's expectation."""
    facts = stored_facts(spark, tables_dir)
    return M.anomalous_days(facts, M.fit_linear(facts))


def weather_day_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact days grouped into weather types, with ridership per type."""
    return M.weather_day_clusters(stored_facts(spark, tables_dir))


def ridership_backtest(spark: SparkSession, tables_dir: str, training_year: int = REPORT_YEAR) -> DataFrame:
    """Daily trips of later years as weather alone predicts them, next to plain monthly means; logs the error of both."""
    tested = materialize(spark, M.backtest_poisson(spark, stored_facts(spark, tables_dir), training_year), "backtest")
    errors = M.mean_absolute_errors(tested).first()
    log.warning("backtest of %d days: mean absolute error %s, of monthly means %s", *errors)
    return tested
