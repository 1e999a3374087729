"""Trips as movements of bikes through time: where each bike was, and how many were out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.text import all_present, present

TIMED_RIDE = ["trip_id", "bikeid", "start_time", "stop_time", "from_station_id", "to_station_id", "usertype"]
_TIME = r"\A(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?(?: [AP]M)?\z"


def _time_parts(text: str) -> Column:
    # Splitting at a single character needs no regular expression, which would be compiled anew for each text.
    spaced = F.when(F.col(text).rlike(_TIME), F.col(text))
    for mark in "-/:":
        spaced = F.replace(spaced, F.lit(mark), F.lit(" "))
    return F.split(spaced, " ")


def _time_of(parts: Column) -> Column:
    part = lambda number: F.get(parts, F.lit(number)).try_cast("int")
    year_first = F.length(F.get(parts, F.lit(0))) == 4
    year, month, day = (F.when(year_first, part(dashed)).otherwise(part(slashed)) for dashed, slashed in ((0, 2), (1, 0), (2, 1)))
    half = F.element_at(parts, -1)
    hour = F.when(~half.isin("AM", "PM"), part(3)).when(part(3).between(1, 12), part(3) % 12 + F.when(half == "PM", 12).otherwise(0))
    second = F.coalesce(part(5), F.lit(0))
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, part(4), second))


def local_time(text: str) -> Column:
    """A time written as month/day/year or year-month-day, then hours and minutes, perhaps seconds and AM or PM.

    NULL for any other text and for dates or times that do not exist.
    """
    return _time_of(_time_parts(text))


def read_times(trips: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Trip records with a :func:`local_time` column for each text column, e.g. ``{"start_time": "starttime"}``.

    A text is split once a row.  The times come out of a one-row generator, so later filters and
    aggregations test the finished time instead of reading the text anew each time they name it.
    """
    kept = [column for column in trips.columns if column not in texts]
    split = trips.select(*kept, *[_time_parts(text).alias(f"_{time}") for time, text in texts.items()])
    times = F.inline(F.array(F.struct(*[_time_of(F.col(f"_{time}")).alias(time) for time in texts])))
    return split.select(*kept, times)


def with_times(trips: DataFrame) -> DataFrame:
    """Trip records with ``start_time`` and ``stop_time``, and the ``reason`` why a record is no usable trip (else NULL)."""
    timed = read_times(trips, {"start_time": "starttime", "stop_time": "stoptime"})
    return timed.withColumn("reason", F.when(~all_present(["trip_id"]), "no trip id").when(~all_present(["bikeid"]), "no bike id")
                            .when(F.col("start_time").isNull(), "unreadable start time").when(F.col("stop_time").isNull(), "unreadable stop time")
                            .when(F.col("stop_time") < F.col("start_time"), "stops before it starts"))


def timed_rides(timed: DataFrame) -> DataFrame:
    """One row per trip, from records with times (see :func:`with_times`); of a trip sent again the last file's version counts.

    All versions of a trip are brought together and sorted once: the last file's come first, and equal ones follow each other.
    """
    versions = timed.where("reason IS NULL").select(*TIMED_RIDE, "source_file").repartition("trip_id")
    in_order = Window.partitionBy("trip_id").orderBy(F.desc("source_file"), *TIMED_RIDE[1:])
    placed = versions.select("*", F.first("source_file").over(in_order).alias("latest"), F.rank().over(in_order).alias("rank"), F.row_number().over(in_order).alias("row"))
    # Equal versions share the rank of the first of them.
    return placed.where(F.col("source_file").eqNullSafe(F.col("latest")) & (F.col("rank") == F.col("row"))).select(*TIMED_RIDE)


def bike_relocations(rides: DataFrame) -> DataFrame:
    """Trips that start at another station than the one where the bike's trip before ended."""
    in_order = Window.partitionBy("bikeid").orderBy("start_time", "stop_time", "trip_id", "from_station_id", "to_station_id")
    moved = rides.withColumn("before", F.lag(F.struct("to_station_id", "stop_time")).over(in_order)).select(
        "bikeid", "trip_id", F.col("before.to_station_id").alias("left_at"), F.col("before.stop_time").alias("left_time"),
        F.col("from_station_id").alias("found_at"), F.col("start_time").alias("found_time"))
    return moved.where(all_present(["left_at", "found_at"])).where("left_at <> found_at AND left_time <= found_time")


def bikes_out_at_once(rides: DataFrame) -> DataFrame:
    """Per hour, the most trips under way at one moment, and the first moment at which so many were.

    Starts and stops are summed up per moment and hour first.  The running total over all time then
    needs one row per hour only; within an hour the moments are counted on from there.
    """
    change = F.explode(F.array(F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("change")),
                               F.struct(F.col("stop_time").alias("moment"), F.lit(-1).alias("change"))))
    changes = rides.where("stop_time > start_time").select(change.alias("at")).groupBy("at.moment").agg(F.sum("at.change").alias("change"))
    changes = changes.select(F.date_trunc("hour", "moment").cast("timestamp_ntz").alias("hour_start"), "moment", "change")
    hours = changes.groupBy("hour_start").agg(
        F.sum("change").alias("change"), F.sort_array(F.collect_list(F.struct("moment", "change"))).alias("moments"))
    by_hour = Window.orderBy("hour_start")
    hours = hours.withColumn("out", F.sum("change").over(by_hour) - F.col("change")).withColumn("next", F.lead("hour_start").over(by_hour))
    running = F.aggregate("moments", F.struct(F.col("out").alias("out"), F.col("out").alias("most_out"), F.col("hour_start").alias("reached_at")), _count_on)
    # A change at the full hour holds from its first moment on, so the number before it does not count.
    first = F.when(F.col("moments")[0]["moment"] == F.col("hour_start"), F.col("moments")[0]["change"]).otherwise(0)
    hours = hours.withColumn("out", F.col("out") + first).withColumn(
        "moments", F.filter("moments", lambda moment: moment["moment"] > F.col("hour_start")))
    busy = hours.select("hour_start", running.alias("found")).select("hour_start", "found.most_out", "found.reached_at")
    hour = F.expr("INTERVAL 1 HOUR")
    quiet = hours.where(F.col("next") > F.col("hour_start") + hour).select(
        F.explode(F.sequence(F.col("hour_start") + hour, F.col("next") - hour, hour)).alias("hour_start"),
        (F.col("out") + F.aggregate("moments", F.lit(0).cast("long"), lambda total, moment: total + moment["change"])).alias("most_out"))
    return busy.unionByName(quiet.withColumn("reached_at", F.col("hour_start"))).where("most_out > 0")


def _count_on(found: Column, moment: Column) -> Column:
    out = found["out"] + moment["change"]
    more = out > found["most_out"]
    return F.struct(out.alias("out"), F.when(more, out).otherwise(found["most_out"]).alias("most_out"),
                    F.when(more, moment["moment"]).otherwise(found["reached_at"]).alias("reached_at"))


def station_bike_need(rides: DataFrame) -> DataFrame:
    """Per station and day, the bikes and free docks that must be there at midnight so that it never runs empty or full."""
    ends = F.explode(F.array(F.struct(F.col("from_station_id").alias("station_id"), F.col("start_time").alias("moment"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
                             F.struct(F.col("to_station_id").alias("station_id"), F.col("stop_time").alias("moment"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals"))))
    # Brought together by station and day once, which serves all steps below.
    events = rides.select(ends.alias("end")).select("end.*").where(present("station_id")).withColumn("day", F.to_date("moment")).repartition("station_id", "day")
    moments = events.groupBy("station_id", "day", "moment").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    so_far = Window.partitionBy("station_id", "day").orderBy("moment")
    balance = moments.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
    return balance.groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(-F.min("balance"), F.lit(0)).alias("bikes_needed"), F.greatest(F.max("balance"), F.lit(0)).alias("docks_needed"))


def ridership_totals(rides: DataFrame) -> DataFrame:
    """Trips and different bikes by day, month, year and in all, for each user type and for all together.

    A bike's trips are added up within each group first, so that bikes can then be counted without a distinct count.
    """
    date = F.col("start_time")
    per_bike = rides.groupBy(F.year(date).alias("year"), F.month(date).alias("month"), F.day(date).alias("day"), "usertype", "bikeid").agg(F.count("*").alias("trips"))
    periods = [["year", "month", "day"], ["year", "month"], ["year"], []]
    sets = [[*period, *users, "bikeid"] for period in periods for users in ([], ["usertype"])]
    level = F.when(F.grouping("day") == 0, "day").when(F.grouping("month") == 0, "month").when(F.grouping("year") == 0, "year").otherwise("all")
    groups = per_bike.groupingSets(sets, "year", "month", "day", "usertype", "bikeid").agg(
        level.alias("level"), (F.grouping("usertype") == 0).alias("by_usertype"), F.sum("trips").alias("trips"))
    return groups.groupBy("level", "by_usertype", "year", "month", "day", "usertype").agg(F.sum("trips").alias("trips"), F.count("*").alias("bikes"))
