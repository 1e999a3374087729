"""Comparisons of stations and periods against brute force, on the tables and on small made-up trips."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclestat.operators import facts, sketches, stations
from cyclestat.plans import bikes
from cyclestat.plans.common import materialize
from cyclestat.schemas import DAILY_RIDES, DAILY_WEATHER


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_name_variants_match_brute_force(spark):
    # Invented names, some a typing error or two apart.
    rng = np.random.default_rng(8)
    made_up = {"".join(rng.choice(list("ab É"), rng.integers(1, 9))) for _ in range(60)} | {"Oak St & Main", "oak st&main", "Oak St & Man", "Elm", "É", " "}
    rows = [(name, str(n % 7) if n % 5 else None, "Elm", "") for n, name in enumerate(sorted(made_up))]
    ids = {name: {i for other, i, _, _ in rows if other == name and i} for name in made_up}
    plain = {name: "".join(c.lower() if c.isascii() else c for c in name if c != " ") for name in made_up}
    expected = {(a, b, edits(plain[a], plain[b]), bool(ids[a] & ids[b])) for a, b in itertools.combinations(sorted(made_up), 2) if edits(plain[a], plain[b]) <= 2}
    records = spark.createDataFrame([*rows, (None, "1", "", "1")], "from_station_name string, from_station_id string, to_station_name string, to_station_id string")
    got = [tuple(row) for row in stations.name_variants(records).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_flow_rank_solves_its_equations(spark):
    trips = [("a", "b")] * 5 + [("b", "a")] * 2 + [("b", "c"), ("c", "c"), ("a", "sink"), ("x", "y"), ("y", "x"), ("a", ""), (None, "a")]
    got = {row["station_id"]: row for row in stations.flow_rank(spark.createDataFrame(trips, "from_station_id string, to_station_id string")).collect()}
    names = sorted({name for trip in trips if all(trip) for name in trip})
    moves = np.zeros((len(names), len(names)))
    for a, b in (trip for trip in trips if all(trip)):
        moves[names.index(b), names.index(a)] += 1
    left = moves.sum(axis=0)
    moves = np.where(left > 0, moves / np.maximum(left, 1), 1 / len(names))
    rank = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    assert [got[name]["rank"] for name in names] == pytest.approx(rank.tolist(), rel=1e-7)
    assert [got[name]["departures"] for name in names] == left.tolist() and sum(row["arrivals"] for row in got.values()) == left.sum()
    assert stations.flow_rank(spark.createDataFrame([], "from_station_id string, to_station_id string")).count() == 0


def test_flow_rank_of_a_busy_network_takes_few_steps(spark, monkeypatch):
    # Made-up trips between all pairs of twelve stations, some far busier than others.
    trips = [(str(a), str(b)) for a in range(12) for b in range(12) for _ in range(1 + a * b % 7)]
    written = []
    monkeypatch.setattr(stations, "materialize", lambda *given: written.append(given) or materialize(*given))
    ranks = stations.flow_rank(spark.createDataFrame(trips, "from_station_id string, to_station_id string"))
    assert abs(ranks.agg({"rank": "sum"}).first()[0] - 1) < 1e-9 and len(written) <= 8


def test_best_runs_match_every_split():
    rng = np.random.default_rng(9)
    for _ in range(20):
        total = rng.integers(20, 60, 8)
        trips = rng.binomial(total, np.repeat(rng.choice([0.0, 0.1, 0.6], 2), 4))

        def score(starts):
            found = 0
            for low, high in zip(starts, [*starts[1:], 8], strict=True):
                own, everyone = trips[low:high].sum(), total[low:high].sum()
                found += (own * math.log(own / everyone) if own else 0) - 3
            return round(found, 7)

        splits = [[0, *cuts] for count in range(8) for cuts in itertools.combinations(range(1, 8), count)]
        assert stations.best_runs(trips, total, 3.0) == min(splits, key=lambda starts: (-score(starts), len(starts), starts))


def test_runs_cover_all_days(spark, data_root):
    runs = bikes.ridership_changepoints(spark, f"{data_root}/sf0.01").toPandas().sort_values(["from_station_id", "first_day"])
    assert len(runs) > runs["from_station_id"].nunique() > 1
    for _, own in runs.groupby("from_station_id"):
        assert (own["first_day"].iloc[0], own["last_day"].iloc[-1]) == (runs["first_day"].min(), runs["last_day"].max())
        assert (own["first_day"].iloc[1:].to_numpy() > own["last_day"].iloc[:-1].to_numpy()).all()


def test_periods_share_as_many_bikes_as_counted(spark, data_root):
    rides = bikes.rides_with_times(spark, f"{data_root}/sf0.01").checkpoint()
    months = rides.select(F.trunc("start_time", "month").alias("month"), "bikeid").distinct().toPandas().groupby("month")["bikeid"].agg(set)
    summaries = sketches.bike_summaries(rides).checkpoint()
    got = sketches.bikes_in_both(summaries).collect()
    assert len(got) == len(months) * (len(months) - 1) // 2
    for first, second, in_first, in_second, in_both in got:
        a, b = months[first], months[second]
        assert max(abs(in_first - len(a)), abs(in_second - len(b)), abs(in_both - len(a & b))) <= 0.05 * len(a | b)
    years = sketches.bikes_in_both(sketches.merged_summaries(summaries, F.trunc("month", "year"))).collect()
    of_year = {year: set().union(*(found for month, found in months.items() if month.year == year)) for year in (2014, 2015)}
    assert abs(years[0]["in_both"] - len(of_year[2014] & of_year[2015])) <= 0.05 * len(of_year[2014] | of_year[2015])


def test_last_weather_serves_later_days_only(spark):
    rides = spark.createDataFrame([(2014, 2, day, 10, 1, 30) for day in (27, 28, 30)] + [(2014, 3, day, 10, 1, 30) for day in (1, 3, 4)] + [(None, 3, 1, 1, 1, 1)], DAILY_RIDES)
    weather = spark.createDataFrame([(2014, 2, 28, 1.0, None, 2.0, *[0] * 7), (2014, 3, 3, None, 5.0, 2.0, *[1] * 7), (2014, 2, 31, 9.0, 9.0, 9.0, *[0] * 7)], DAILY_WEATHER)
    got = {(row["month"], row["day"]): (row["temp"], row["weather_age"]) for row in facts.facts_with_last_weather(rides, weather).collect()}
    assert got == {(2, 28): (1.0, 0), (3, 1): (1.0, 1), (3, 3): (None, 0), (3, 4): (None, 1)}
