"""Stations compared with each other: flow between them, their names, and their share of all trips over time."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.text import all_present, present
from cyclestat.operators.bikes import read_times
from cyclestat.plans.common import materialize

_STEPS = 5


def flow_rank(rides: DataFrame, damping: float = 0.85, precision: float = 1e-8) -> DataFrame:
    """Stations with departures, arrivals and a ``rank``: the share of time that an endless ride spends there.

    At each station the ride goes on with one of its trips, or, with a chance of 1 - ``damping`` and
    wherever nothing departs, from any station.  Such restarts reach all stations alike, so
    they can be left out until the end, when ranks are scaled to add up to 1.  Trips are added up per pair of
    stations first; ranks are written every few steps, until the relative error is below ``precision``.
    """
    spark = rides.sparkSession
    flows = materialize(spark, rides.where(all_present(["from_station_id", "to_station_id"])).groupBy("from_station_id", "to_station_id").agg(
        F.count("*").alias("trips")), "flow_rank")
    zero = F.lit(0).cast("long")
    ends = flows.select(F.col("from_station_id").alias("station_id"), F.col("trips").alias("departures"), zero.alias("arrivals")).unionByName(
        flows.select(F.col("to_station_id").alias("station_id"), zero.alias("departures"), F.col("trips").alias("arrivals")))
    stations = materialize(spark, ends.groupBy("station_id").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")), "flow_rank")
    moves = flows.join(stations, flows["from_station_id"] == stations["station_id"]).select(
        "from_station_id", "to_station_id", (damping * F.col("trips") / F.col("departures")).alias("share"), F.lit(False).alias("stays"))
    # One more row from each station to itself moves nothing.  It keeps stations without arrivals, and their flow before the step.
    stays = stations.select(F.col("station_id").alias("from_station_id"), F.col("station_id").alias("to_station_id"), F.lit(0.0).alias("share"), F.lit(True).alias("stays"))
    shares = materialize(spark, moves.unionByName(stays), "flow_rank")

    # If trips depart everywhere, this is the mean of the flows sought.  What is left to correct then fades much faster than by damping alone.
    ranks = stations.select("station_id", F.lit(1 / (1 - damping)).alias("flow"))
    while True:
        for _ in range(_STEPS):
            before = ranks.select(F.col("station_id").alias("from_station_id"), F.col("flow").alias("before"))
            ranks = shares.join(before, "from_station_id").groupBy(F.col("to_station_id").alias("station_id")).agg(
                F.max(F.when(F.col("stays"), F.col("before"))).alias("last"), (1 + F.sum(F.col("share") * F.col("before"))).alias("flow"))
        ranks = materialize(spark, ranks, "flow_rank")
        # What is still to come is at most the last change carried on by all flows.
        change, most, total = ranks.agg(F.max(F.abs(F.col("flow") - F.col("last")) / F.col("flow")), F.max("flow"), F.sum("flow")).first()
        if change is None or change * most <= precision:
            return stations.join(ranks, "station_id").select("station_id", "departures", "arrivals", (F.col("flow") / F.lit(total or 1.0)).alias("rank"))


def name_variants(records: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of station names at most ``most`` edits apart, spaces and the case of A to Z aside.

    If a text is cut into one piece more than there may be edits, one piece stays whole and moves by at most as
    many places.  Names are joined on such pieces, so only names that share one are compared.
    """
    names = F.explode(F.array(F.struct(F.col("from_station_name").alias("name"), F.col("from_station_id").alias("id")),
                              F.struct(F.col("to_station_name").alias("name"), F.col("to_station_id").alias("id"))))
    plain = F.translate(F.replace("name", F.lit(" "), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    # Once each with each id: a name has few ids, however many trips there are.
    pairs = records.select(names.alias("end")).select("end.*").where(present("name")).distinct()
    names = materialize(records.sparkSession, pairs.groupBy("name").agg(F.collect_set(F.when(present("id"), F.col("id"))).alias("ids")).withColumn("plain", plain), "names")

    texts = names.select("plain", F.length("plain").alias("size")).distinct()
    pieces = most + 1
    start = F.expr(f"length * piece DIV {pieces}")
    width = F.expr(f"length * (piece + 1) DIV {pieces} - length * piece DIV {pieces}")
    number = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("piece")
    held = texts.select("plain", F.col("size").alias("length"), number).select(
        F.col("plain").alias("plain_a"), "length", "piece", F.substr("plain", start + 1, width).alias("part"))
    lengths = F.explode(F.sequence(F.greatest(F.col("size") - most, F.lit(0)), F.col("size") + most)).alias("length")
    sought = texts.select("plain", "size", lengths).select("*", number).select("*", F.explode(F.sequence(start - most, start + most)).alias("at"), width.alias("width"))
    sought = sought.where("at >= 0 AND at + width <= size").select(
        F.col("plain").alias("plain_b"), "length", "piece", F.substr("plain", F.col("at") + 1, F.col("width")).alias("part")).distinct()
    near = held.join(sought, ["length", "piece", "part"]).where("plain_a <= plain_b").select("plain_a", "plain_b").distinct()
    near = near.withColumn("distance", F.levenshtein("plain_a", "plain_b", most)).where("distance >= 0")

    side = lambda which: names.select(F.col("plain").alias(f"plain_{which}"), F.struct("name", "ids").alias(which))
    found = near.join(side("a"), "plain_a").join(side("b"), "plain_b").where("plain_a < plain_b OR a.name < b.name")
    return found.select(F.least("a.name", "b.name").alias("name_a"), F.greatest("a.name", "b.name").alias("name_b"), "distance",
                        F.arrays_overlap("a.ids", "b.ids").alias("same_id"))


def best_runs(trips: np.ndarray, everyone: np.ndarray, penalty: float) -> list[int]:
    """Where runs of days start so that a station's share of trips is best told by one number for each run.

    A run with T of S trips scores T ln(T / S), less ``penalty``.  Of equal scores the fewest runs win, then the
    earliest starts.
    """
    own, total = (np.concatenate([[0], np.cumsum(days)]) for days in (trips, everyone))
    best, starts = np.zeros(len(own)), [[]]
    for end in range(1, len(own)):
        inside = (own[end] - own[:end]).astype(float)
        shares = np.log(np.maximum(inside, 1) / (total[end] - total[:end]))
        scores = best[:end] + np.where(inside > 0, inside * shares, 0) - penalty
        best[end] = scores.max()
        tied = np.flatnonzero(scores >= best[end] - 1e-9 * max(1, abs(best[end])))
        starts.append(min(([*starts[low], int(low)] for low in tied), key=lambda found: (len(found), found)))
    return starts[-1]


def share_runs(rides: DataFrame, penalty: float = 10.0) -> DataFrame:
    """For each station, the runs of days between lasting changes of its share of all trips.

    Trips are counted per station and day first, so a station brings one row for each day of the calendar
    to its task, and the trips of all stations together are one number a day.
    """
    days = rides.where(present("from_station_id")).groupBy("from_station_id", F.to_date("start_time").alias("day")).agg(F.count("*").alias("trips"))
    days = materialize(rides.sparkSession, days, "share_runs")
    everyone = days.groupBy("day").agg(F.sum("trips").alias("trips")).orderBy("day").toPandas()

    def runs(key, own: pd.DataFrame) -> pd.DataFrame:
        trips = own.set_index("day")["trips"].reindex(everyone["day"], fill_value=0).to_numpy()
        total, day = everyone["trips"].to_numpy(), everyone["day"]
        starts = best_runs(trips, total, penalty)
        ends = [*starts[1:], len(day)]
        counts = [int(trips[low:high].sum()) for low, high in zip(starts, ends, strict=True)]
        return pd.DataFrame({"from_station_id": key[0], "first_day": [day[low] for low in starts], "last_day": [day[high - 1] for high in ends],
                             "trips": counts, "share": [count / total[low:high].sum() for count, low, high in zip(counts, starts, ends, strict=True)]})

    return days.groupBy("from_station_id").applyInPandas(runs, "from_station_id string, first_day date, last_day date, trips long, share double")


def departure_spells(trips: DataFrame, limit_hours: int) -> DataFrame:
    """First and last departure of each station in each stretch of ``limit_hours``.

    Departures within one stretch are never further apart than the limit, so
    nothing between the first and the last of them can be a silence.
    """
    departures = read_times(trips.select("from_station_id", "starttime"), {"start_time": "starttime"}).where(present("from_station_id"))
    stretch = F.window("start_time", f"{limit_hours} hours").start.alias("stretch")
    return departures.groupBy("from_station_id", stretch).agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))


def silences(spells: DataFrame, limit_hours: int) -> DataFrame:
    """Times after which a station had no departure for more than ``limit_hours``, and when it had the next one.

    A station's last departure counts once another station has one that is later by more than the limit.
    """
    following = F.lead("first").over(Window.partitionBy("from_station_id").orderBy("stretch"))
    latest = spells.agg(F.max("last").alias("latest"))
    return (spells.withColumn("resumed_at", following).join(F.broadcast(latest))
            .where(F.coalesce("resumed_at", "latest") > F.col("last") + F.make_dt_interval(hours=F.lit(limit_hours)))
            .select("from_station_id", F.col("last").alias("silent_since"), "resumed_at"))
