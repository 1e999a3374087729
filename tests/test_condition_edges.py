"""Edge cases of the temperature-band and correlation operators on hand-built fact days."""

import math

from cyclestat.operators import conditions as C

FACT_COLUMNS = "year INT, numtrips BIGINT, temp DOUBLE, visibility DOUBLE, windspeed DOUBLE"


def test_temperature_bands_floor_negative_and_keep_null(spark):
    facts = spark.createDataFrame(
        [
            (2014, 10, -0.5, 1.0, 1.0),   # just below zero: band -10
            (2014, 20, -10.0, 1.0, 1.0),  # on an edge: band -10
            (2014, 30, 0.0, 1.0, 1.0),    # band 0
            (2014, 40, 9.99, 1.0, 1.0),   # band 0
            (2014, 50, None, 1.0, 1.0),   # NULL temp: band NULL
            (2014, 60, None, 1.0, 1.0),
        ],
        FACT_COLUMNS,
    )
    rows = {r["band"]: r for r in C.trips_by_temperature_band(facts).collect()}
    assert set(rows) == {-10.0, 0.0, None}
    assert (rows[-10.0]["days"], rows[-10.0]["trips"], rows[-10.0]["trips_per_day"]) == (2, 30, 15.0)
    assert (rows[0.0]["days"], rows[0.0]["trips"], rows[0.0]["trips_per_day"]) == (2, 70, 35.0)
    assert (rows[None]["days"], rows[None]["trips"], rows[None]["trips_per_day"]) == (2, 110, 55.0)


def test_correlation_nulls_for_constant_series_and_single_days(spark):
    facts = spark.createDataFrame(
        [
            # 2014: trips rise with temp, fall with wind; visibility constant.
            (2014, 10, 1.0, 0.1, 3.0),
            (2014, 20, 2.0, 0.1, 2.0),
            (2014, 30, 3.0, 0.1, 1.0),
            (2014, 99, None, 0.1, None),  # left out of the temp and wind pairs
            # 2015: only one day has a temperature.
            (2015, 5, 4.0, None, None),
            (2015, 7, None, None, None),
        ],
        FACT_COLUMNS,
    )
    rows = {r["year"]: r for r in C.trips_weather_correlation(facts).collect()}
    first = rows[2014]
    assert first["days"] == 4
    assert math.isclose(first["corr_temp"], 1.0)
    assert math.isclose(first["corr_windspeed"], -1.0)
    assert first["corr_visibility"] is None
    second = rows[2015]
    assert second["days"] == 2
    assert second["corr_temp"] is None
    assert second["corr_visibility"] is None
    assert second["corr_windspeed"] is None


FLAG_COLUMNS = "year INT, numtrips BIGINT, fog INT, rain INT, snow INT, hail INT, thunder INT, tornado INT"


def test_condition_pairs_cover_every_pair_and_ignore_null_flags(spark):
    facts = spark.createDataFrame(
        [
            (2014, 100, 1, 1, 1, 0, 0, 0),       # fog, rain and snow: three pairs
            (2014, 40, 0, 1, 1, 0, 0, 0),        # rain and snow
            (2014, 7, None, 1, None, 0, 0, 0),   # NULL flags are not set
            (2014, None, 0, 0, 0, 0, 1, 1),      # thunder and tornado, no trip count
            (2015, 5, 0, 0, 0, 0, 0, 0),         # a year with no pair at all
        ],
        FLAG_COLUMNS,
    )
    rows = {(r["year"], r["first"], r["second"]): (r["days"], r["trips"])
            for r in C.condition_pair_trips(facts).collect()}
    assert len(rows) == 30
    assert rows[(2014, "fog", "rain")] == (1, 100)
    assert rows[(2014, "fog", "snow")] == (1, 100)
    assert rows[(2014, "rain", "snow")] == (2, 140)
    assert rows[(2014, "thunder", "tornado")] == (1, 0)
    assert not any(k[1:] == ("rain", "fog") for k in rows)
    assert rows[(2014, "hail", "thunder")] == (0, 0)
    assert all(v == (0, 0) for k, v in rows.items() if k[0] == 2015)


AGE_COLUMNS = (
    "year INT, month INT, numtrips BIGINT, avgage BIGINT, "
    "fog INT, rain INT, snow INT, hail INT, thunder INT, tornado INT, clear INT"
)


def test_rain_and_clear_means_skip_null_flags(spark):
    facts = spark.createDataFrame(
        [
            (2014, 6, 10, 30, 0, 1, 0, 0, 0, 0, 0),
            (2014, 6, 20, 30, 0, 1, 0, 0, 0, 0, 0),
            (2014, 6, 99, 30, 0, None, 0, 0, 0, 0, None),  # NULL flags: in neither group
            (2014, 7, 8, 30, 0, 0, 0, 0, 0, 0, 1),
        ],
        AGE_COLUMNS,
    )
    rows = {(r["year"], r["month"]): r for r in C.rain_vs_clear_by_month(facts).collect()}
    june, july = rows[(2014, 6)], rows[(2014, 7)]
    assert (june["rain_days"], june["rain_trips_per_day"]) == (2, 15.0)
    assert (june["clear_days"], june["clear_trips_per_day"]) == (0, None)
    assert (july["rain_days"], july["rain_trips_per_day"]) == (0, None)
    assert (july["clear_days"], july["clear_trips_per_day"]) == (1, 8.0)


def test_rider_age_weights_by_trips_and_truncates(spark):
    facts = spark.createDataFrame(
        [
            (2014, 6, 3, 30, 0, 1, 0, 0, 0, 0, 0),
            (2014, 6, 2, 31, 0, 1, 0, 0, 0, 0, 0),
            (2014, 6, 5, None, 0, 1, 0, 0, 0, 0, 0),  # counts in trips, not in the age sum
            (2014, 6, 4, None, 1, 0, 0, 0, 0, 0, 0),  # fog: trips but no age at all
            (2014, 6, 1, 40, 0, 0, 1, 0, 0, 0, 0),
            (2014, 6, 2, 41, 0, 0, 1, 0, 0, 0, 0),
        ],
        AGE_COLUMNS,
    )
    rows = {r["condition"]: (r["trips"], r["avgage"])
            for r in C.rider_age_by_condition(facts).collect() if r["year"] == 2014}
    assert rows["rain"] == (10, 15)     # (90 + 62) / 10 = 15.2
    assert rows["fog"] == (4, None)
    assert rows["snow"] == (3, 40)      # (40 + 82) / 3 = 40.67, truncated
    assert rows["clear"] == (0, None)
    assert rows["tornado"] == (0, None)


def test_condition_day_counts_include_none_and_multi_condition_days(spark):
    facts = spark.createDataFrame(
        [
            (2014, 6, 10, 30, 1, 1, 0, 0, 0, 0, 0),              # fog and rain
            (2014, 6, 20, 30, None, None, None, None, None, None, None),  # all NULL: none
            (2014, 6, 5, 30, 0, 0, 0, 0, 0, 0, 0),               # no flag set: none
            (2014, 7, 8, 30, 0, 0, 0, 0, 0, 0, 1),
        ],
        AGE_COLUMNS,
    )
    rows = {r["condition"]: (r["days"], r["trips"]) for r in C.condition_day_counts(facts).collect()}
    assert len(rows) == 8
    assert rows["fog"] == (1, 10)
    assert rows["rain"] == (1, 10)
    assert rows["clear"] == (1, 8)
    assert rows["none"] == (2, 25)
    assert rows["snow"] == rows["hail"] == rows["thunder"] == rows["tornado"] == (0, 0)
