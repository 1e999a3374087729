"""Command line: run the whole application on a folder of input tables.

    python -m cyclestat --tables /data/bikeshare --out hdfs:///jobs/bikeshare/run-2027-01-09

Reads trip_records, weather_records, stored_month_view and stored_weather_view
from ``--tables``; writes the rides table, decoded readings, the weather
quarantine, the daily facts and both keyed stores under ``--out`` (or a new
folder under ``spark.checkpoint.dir``); prints the month store.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cyclestat.plans.ingest import refresh_views
from cyclestat.schemas import DEFAULT_AGE_YEAR, DEFAULT_STATION, REPORT_YEAR


def main() -> None:
    parser = argparse.ArgumentParser(prog="cyclestat", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="folder for this run's output tables")
    parser.add_argument("--month-store", help="existing month store to publish into")
    parser.add_argument("--weather-store", help="existing weather store to publish into")
    parser.add_argument("--station", type=int, default=DEFAULT_STATION)
    parser.add_argument("--age-year", type=int, default=DEFAULT_AGE_YEAR)
    parser.add_argument("--weather-year", type=int, default=REPORT_YEAR)
    args = parser.parse_args()
    spark = SparkSession.builder.appName("cyclestat-refresh").getOrCreate()
    store = refresh_views(spark, args.tables, args.out, station=args.station, age_year=args.age_year,
                          weather_year=args.weather_year, month_store=args.month_store,
                          weather_store=args.weather_store)
    store.orderBy("key").show(truncate=False)


if __name__ == "__main__":
    main()
