"""Analyses of the daily facts by weather condition, temperature and month."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.numeric import int_divide, is_one, round_half_up, total_from_mean
from cyclestat.functions.text import all_present, lenient_int
from cyclestat.operators.facts import join_on_day, on_days
from cyclestat.operators.rides import with_date_parts
from cyclestat.schemas import CONDITIONS, DAY_KEYS, FLAGS, REQUIRED_TRIP_FIELDS


def wide_to_long(df: DataFrame, keys: list[str], rows: list[tuple[dict[str, Column], dict[str, Column]]]) -> DataFrame:
    """Turn one wide row per key into several rows: ``rows`` lists (labels, values) per output row.

    Implemented as ``inline`` of an array of structs, a per-row generator
    with no shuffle.
    """
    structs = [F.struct(*[c.alias(n) for n, c in {**labels, **values}.items()]) for labels, values in rows]
    return df.select(*keys, F.inline(F.array(*structs)))


def condition_day_counts(facts: DataFrame) -> DataFrame:
    """Per year and condition (the seven plus 'none'): fact days with it and their trips.

    'none' counts days where no condition column equals 1 (NULLs count as
    not 1).  All sixteen counts come from one aggregation pass, then one
    row per condition is generated, so every condition appears with 0 when
    no day qualifies.
    """
    none = ~F.greatest(*[is_one(c) for c in CONDITIONS])
    tests = {c: is_one(c) for c in CONDITIONS}
    tests["none"] = none
    aggs = []
    for name, test in tests.items():
        aggs.append(F.count(F.when(test, True)).alias(f"{name}_days"))
        aggs.append(F.sum(F.when(test, F.col("numtrips")).otherwise(0)).cast("bigint").alias(f"{name}_trips"))
    per_year = facts.groupBy("year").agg(*aggs)
    rows = [({"condition": F.lit(name)}, {"days": F.col(f"{name}_days"), "trips": F.col(f"{name}_trips")})
            for name in tests]
    return wide_to_long(per_year, ["year"], rows)


def condition_pair_trips(facts: DataFrame) -> DataFrame:
    """Per year and pair of flags (in flag order): days with both and their trips."""
    pairs = list(combinations(FLAGS, 2))
    aggs = []
    for a, b in pairs:
        both = is_one(a) & is_one(b)
        aggs.append(F.count(F.when(both, True)).alias(f"{a}_{b}_days"))
        aggs.append(F.sum(F.when(both, F.col("numtrips")).otherwise(0)).cast("bigint").alias(f"{a}_{b}_trips"))
    per_year = facts.groupBy("year").agg(*aggs)
    rows = [({"first": F.lit(a), "second": F.lit(b)},
             {"days": F.col(f"{a}_{b}_days"), "trips": F.col(f"{a}_{b}_trips")}) for a, b in pairs]
    return wide_to_long(per_year, ["year"], rows)


def rain_vs_clear_by_month(facts: DataFrame) -> DataFrame:
    """Per year and month: rainy and clear days and the mean trips per day of each."""
    return facts.groupBy("year", "month").agg(
        F.count(F.when(is_one("rain"), True)).alias("rain_days"),
        F.avg(F.when(is_one("rain"), F.col("numtrips"))).alias("rain_trips_per_day"),
        F.count(F.when(is_one("clear"), True)).alias("clear_days"),
        F.avg(F.when(is_one("clear"), F.col("numtrips"))).alias("clear_trips_per_day"),
    )


def rider_age_by_condition(facts: DataFrame) -> DataFrame:
    """Per year and condition: trips and trip-weighted mean rider age (truncating division)."""
    aggs = []
    for c in CONDITIONS:
        trips = F.sum(F.when(is_one(c), F.col("numtrips")).otherwise(0))
        years = F.sum(F.when(is_one(c), total_from_mean("avgage", "numtrips")))
        aggs += [trips.cast("bigint").alias(f"{c}_trips"), int_divide(years, trips).alias(f"{c}_avgage")]
    per_year = facts.groupBy("year").agg(*aggs)
    rows = [({"condition": F.lit(c)}, {"trips": F.col(f"{c}_trips"), "avgage": F.col(f"{c}_avgage")})
            for c in CONDITIONS]
    return wide_to_long(per_year, ["year"], rows)


def _day_conditions(daily_weather: DataFrame) -> DataFrame:
    """Each day with the names of the conditions it has."""
    return daily_weather.select(*DAY_KEYS, F.array_compact(F.array(*[F.when(is_one(c), F.lit(c)) for c in CONDITIONS])).alias("conds"))


def rider_gender_by_condition(rides: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Per year, condition and rider gender: timed trips on days with the condition and their mean duration.

    Rides are reduced to per-(day, gender) sums first, so the join with the
    day's weather sees a table of days times genders, not ride rows.  A day counts under each
    condition it has; gender text is kept as typed (a lone space is a value
    of its own).  avgtrip is the mean duration rounded half up.
    """
    per_day = rides.groupBy(*DAY_KEYS, "gender").agg(
        F.sum("tripduration").alias("trip_sum"), F.count("tripduration").alias("trips"))
    joined = join_on_day(per_day, _day_conditions(daily_weather))
    exploded = joined.select("year", "gender", "trips", "trip_sum",
                             F.explode("conds").alias("condition"))
    per_group = exploded.groupBy("year", "condition", "gender").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("trip_sum").alias("trip_sum"))
    mean = F.when(F.col("trips") > 0, F.col("trip_sum").cast("double") / F.col("trips"))
    return per_group.select("year", "condition", "gender", "trips", round_half_up(mean).alias("avgtrip"))


# Fields a trip needs for the user-type view; customers have no gender or birth year.
TIMED_TRIP_FIELDS = ["trip_id", "starttime", "stoptime", "tripduration"]


def trip_duration_by_user_type(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Per year, condition and user type: timed trips on days with the condition and their mean duration.

    Unlike the rider views, trips need only an id, start, stop and duration
    (customers carry no gender or birth year), so casual riders are
    included; the start date and duration are typed by the cleaning rules.
    Rides are reduced to per-(day, user type) sums before the join with the
    day's weather; as in the other views, a day needs at least one complete
    trip, and counts under each condition it has.  avgtrip is the mean
    duration rounded half up.
    """
    timed = trips.where(all_present(TIMED_TRIP_FIELDS)).select(
        "starttime", "tripduration", "usertype", all_present(REQUIRED_TRIP_FIELDS).alias("complete"))
    dated_rides = with_date_parts(timed, ["tripduration", "usertype", "complete"]).select(
        *DAY_KEYS, "usertype", "complete", lenient_int("tripduration").alias("tripduration"))
    per_day = dated_rides.groupBy(*DAY_KEYS, "usertype").agg(
        F.sum("tripduration").alias("trip_sum"), F.count("tripduration").alias("trips"), F.max("complete").alias("complete"))
    per_day = per_day.withColumn("complete", F.max("complete").over(Window.partitionBy(*DAY_KEYS))).where("complete")
    joined = join_on_day(per_day, _day_conditions(daily_weather))
    exploded = joined.select("year", "usertype", "trips", "trip_sum",
                             F.explode("conds").alias("condition"))
    per_group = exploded.groupBy("year", "condition", "usertype").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("trip_sum").alias("trip_sum"))
    mean = F.when(F.col("trips") > 0, F.col("trip_sum").cast("double") / F.col("trips"))
    return per_group.select("year", "condition", "usertype", "trips", round_half_up(mean).alias("avgtrip"))


def station_rain_effect(station_days: DataFrame) -> DataFrame:
    """Per start station: trips on rainy days against what clear days of the same months lead one to expect.

    ``station_days`` has one row per station and fact day, with the timed
    ``numtrips`` and the day's ``rain`` and ``clear`` flags.  Months without a
    clear day are left out; days on which a station had no ride count as days.
    """
    days = station_days.select(*DAY_KEYS, "rain", "clear").distinct()
    months = days.groupBy("year", "month").agg(
        F.count_if(is_one("rain")).alias("rain_days"), F.count_if(is_one("clear")).alias("clear_days"))
    per_month = station_days.groupBy("from_station_id", "year", "month").agg(
        F.sum("numtrips").alias("trips"), F.sum(F.when(is_one("rain"), F.col("numtrips")).otherwise(0)).alias("rain_trips"),
        F.sum(F.when(is_one("clear"), F.col("numtrips")).otherwise(0)).alias("clear_trips"))
    expected = F.col("clear_trips") / F.col("clear_days") * F.col("rain_days")
    per_station = (per_month.join(months.where("clear_days > 0"), ["year", "month"]).groupBy("from_station_id")
                   .agg(F.sum("trips").alias("trips"), F.sum("rain_trips").alias("rain_trips"), F.sum(expected).alias("expected_trips")))
    return per_station.where("trips > 0").select(
        "from_station_id", "rain_trips", "expected_trips", F.try_divide("rain_trips", "expected_trips").alias("ratio"))


def trips_by_temperature_band(facts: DataFrame, width: float = 10.0) -> DataFrame:
    """Fact days in bands of mean daily temperature: days, trips and trips per day."""
    band = (F.floor(F.col("temp") / F.lit(width)) * F.lit(width)).cast("double")
    per_band = facts.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("numtrips").cast("bigint").alias("trips")
    )
    return per_band.withColumn("trips_per_day", F.col("trips") / F.col("days"))


def _pearson(x: str, y: str) -> Column:
    # Population moments with a NULL-safe division: NULL for fewer than two
    # pairs or a constant series, where Spark's corr() raises under ANSI mode.
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(pair, F.col(x).cast("double")), F.when(pair, F.col(y).cast("double"))
    r = F.try_divide(F.covar_pop(xs, ys), F.sqrt(F.var_pop(xs) * F.var_pop(ys)))
    return F.when(F.count(xs) >= 2, r)


def trips_weather_correlation(facts: DataFrame) -> DataFrame:
    """Per year: Pearson correlation of daily trips with temperature, visibility and wind."""
    return facts.groupBy("year").agg(
        F.count(F.lit(1)).alias("days"),
        _pearson("numtrips", "temp").alias("corr_temp"),
        _pearson("numtrips", "visibility").alias("corr_visibility"),
        _pearson("numtrips", "windspeed").alias("corr_windspeed"),
    )


def monthly_trip_means_unrounded(rides: DataFrame, daily_weather: DataFrame, age_year: int) -> DataFrame:
    """Monthly ride means over individual rides of the fact days, without daily rounding.

    Rides are first reduced to per-day sums and counts (map-side partial
    aggregation), those days are restricted to days with weather by a semi-join
    of two per-day tables, and the sums are added up per month: the same
    means as averaging the rides, without shuffling ride rows for the join.
    """
    per_day = rides.groupBy(*DAY_KEYS).agg(
        F.sum("tripduration").alias("trip_sum"), F.count("tripduration").alias("trip_n"),
        F.sum("birthyear").alias("born_sum"), F.count("birthyear").alias("born_n"),
    )
    kept = on_days(per_day, daily_weather)
    per_month = kept.groupBy(F.col("month").alias("key")).agg(
        F.sum("trip_n").alias("numtrips"), F.sum("trip_sum").alias("trip_sum"),
        F.sum("born_sum").alias("born_sum"), F.sum("born_n").alias("born_n"),
    )
    return per_month.select(
        "key", F.col("numtrips").cast("bigint").alias("numtrips"),
        F.when(F.col("numtrips") > 0, F.col("trip_sum").cast("double") / F.col("numtrips")).alias("avgtrip"),
        F.when(F.col("born_n") > 0, F.lit(float(age_year)) - F.col("born_sum").cast("double") / F.col("born_n"))
        .alias("avgage"),
    )
