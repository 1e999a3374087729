"""Jobs run again on the same folder, and values at the edge of what a format allows."""

import struct

from cyclestat.functions.numeric import exact_mean
from cyclestat.operators.sketches import approx_distinct, sampled_monthly_view
from cyclestat.plans import daily, ingest
from cyclestat.schemas import MONTHLY_VIEW, RIDES
from cyclestat.sources import keyed_store
from cyclestat.sources.text_tables import read_delimited, text_lines, write_lines
from cyclestat.sources.trip_csv import ingest_trip_files, read_trip_csv, split_records
from cyclestat.sources.weather_records import _skip
from cyclestat.streaming import jobs


def lines(df):
    return {row["key"]: tuple(row) for row in df.collect()}


def test_publishing_again_keeps_other_keys(spark, sf001, scratch):
    store = f"{scratch}/months"
    daily.publish_monthly_view(spark, sf001, store)
    other = spark.createDataFrame([(13, "other", 77, 1, 1, 1.0, 1.0, 1.0)], MONTHLY_VIEW)
    keyed_store.publish(other, store)
    assert lines(daily.publish_monthly_view(spark, sf001, store))[13] == tuple(other.first())


def test_restarted_publish_stream_keeps_fresh_months(spark, sf001, scratch):
    first = lines(jobs.stream_monthly_view_publish(spark, sf001, scratch))
    assert lines(jobs.stream_monthly_view_publish(spark, sf001, scratch)) == first


def test_merge_and_refresh_run_again_in_place(spark, sf001, scratch):
    key = lambda df: sorted(map(str, df.collect()))
    merged = key(ingest.merge_daily_facts(spark, sf001, f"{scratch}/merge"))
    assert key(ingest.merge_daily_facts(spark, sf001, f"{scratch}/merge")) == merged
    refreshed = key(ingest.refresh_views(spark, sf001, f"{scratch}/refresh"))
    assert key(ingest.refresh_views(spark, sf001, f"{scratch}/refresh")) == refreshed


def test_deeply_nested_unknown_field_is_skipped():
    # A made-up field of 100 structs, each the first field of the one around it.
    nested = (b"\x0c" + struct.pack(">h", 1)) * 99 + b"\x00" * 100
    assert _skip(nested + b"rest", 0, 12) == len(nested)
    lists = b"\x0f\x00\x00\x00\x01" * 5 + b"\x08\x00\x00\x00\x02" + b"\x00" * 8
    assert _skip(lists, 0, 15) == len(lists)


def test_huge_reading_counts_in_the_mean(spark):
    rows = spark.createDataFrame([(1, 1e25), (1, 1.0), (2, 0.1), (2, 0.2), (3, None)], "k int, x double")
    means = {row["k"]: row["m"] for row in rows.groupBy("k").agg(exact_mean("x").alias("m")).collect()}
    assert means[1] == 5e24 and abs(means[2] - 0.15) < 1e-15 and means[3] is None


def test_carriage_returns_are_data_unless_they_end_a_line(spark, tmp_path):
    body = 'h1,h2\r\na\rb,"x\r\ny"\r\n"p\rq","r\ns"\r\n'
    expected = [["h1", "h2"], ["a\rb", "x\r\ny"], ["p\rq", "r\ns"]]
    assert split_records(body) == expected
    (tmp_path / "t2014.csv").write_bytes(body.encode())
    (tmp_path / "t2015.csv").write_bytes(b"h1,h2\nother,year\n")
    got = read_trip_csv(spark, f"{tmp_path}/*2014.csv").collect()
    assert [[row[0], row[1]] for row in got] == expected[1:]


def test_csv_files_are_streamed_and_read_like_whole_files(spark, tmp_path):
    # Made-up records: short, long, blank, with empty and quoted fields, in both kinds of line ends.
    full = ",".join(f"v{n}" for n in range(12))
    lines = ["h1,h2", full, full + ",extra", "a,b", "", 'a,"",,"say ""x"", y"', ",,", " a , b ", full[:-3] + '"q\nr"', full[:-3]]
    for name, end in (("lf", "\n"), ("crlf", "\r\n")):
        body = end.join(lines) + end
        (tmp_path / f"{name}.csv").write_bytes(body.encode())
        got = read_trip_csv(spark, f"{tmp_path}/{name}.csv")
        whole = ingest_trip_files(spark.createDataFrame([(name, body)], "file_name string, body string")).drop("file_name")
        assert [tuple(row) for row in got.collect()] == [tuple(row) for row in whole.collect()], name
        assert "MapInArrow" not in got._jdf.queryExecution().toString()


def test_text_export_with_line_breaks_in_the_first_record_reads_back(spark, tmp_path):
    texts = [field.name for field in RIDES.fields if field.dataType.simpleString() == "string"]
    rows = [tuple(value if field.name in texts else 1 for field in RIDES.fields) for value in ("a\r\nb", "c\rd", "e\nf", "g")]
    df = spark.createDataFrame(rows, RIDES).coalesce(1)
    write_lines(text_lines(df), f"{tmp_path}/out")
    assert sorted(map(tuple, read_delimited(spark, f"{tmp_path}/out", RIDES).collect())) == sorted(rows)


def test_empty_text_is_a_distinct_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), ("b",), (None,)], "bike string")
    assert rows.agg(approx_distinct("bike")).first()[0] == 3


def test_sample_does_not_depend_on_partitions(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet")
    weather = daily.daily_weather(spark, sf001)
    views = [sorted(map(str, sampled_monthly_view(trips.repartition(parts), weather).collect())) for parts in (2, 5)]
    assert views[0] == views[1]
