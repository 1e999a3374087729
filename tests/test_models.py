"""Ridership models against direct numpy solutions on the same training days."""

import numpy as np
import pytest
from cyclestat.plans import analysis
from cyclestat.plans.common import facts_of


def design(rows, features):
    x = np.array([[1.0] + [float(r[f]) for f in features] for r in rows])
    y = np.array([float(r["numtrips"]) for r in rows])
    return x, y


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return facts_of(spark, sf001)


def test_weather_day_clusters_cover_days(spark, sf001, facts):
    got = analysis.weather_day_clusters(spark, sf001).collect()
    assert 1 <= len(got) <= 4
    usable = facts.dropna(subset=["numtrips", "temp", "visibility", "windspeed", "fog", "rain", "snow", "thunder"]).count()
    assert sum(r["days"] for r in got) == usable
