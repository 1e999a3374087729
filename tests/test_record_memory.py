"""Jobs on raw records bound what one task holds.  All records here are made up."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cyclestat.schemas import TRIP_FIELDS
from cyclestat.sources import trip_csv
from cyclestat.sources.tables import path_exists
from cyclestat.streaming import jobs


@pytest.fixture
def records(spark):
    return spark.range(3).select(*[F.col("id").cast("string").alias(name) for name in [*TRIP_FIELDS, "source_file"]])


def test_files_are_parsed_in_bounded_parts():
    body = "trip_id,starttime\n" + "".join(f"{number},x\n" for number in range(10_000))
    parts = list(trip_csv._parse_batches([pa.record_batch({"file_name": ["a.csv", "b.csv"], "body": [body, None]})]))
    assert max(part.num_rows for part in parts) <= 4096
    table = pa.Table.from_batches(parts)
    assert table["record_no"].to_pylist() == [*range(10_001), 0]
    assert table["trip_id"].to_pylist() == [None, *map(str, range(10_000)), None]


def test_seen_records_are_kept_in_the_output_alone(spark, records, scratch):
    records.union(records).write.parquet(f"{scratch}/trip_records.parquet")
    found = jobs.stream_dedup_trip_records(spark, scratch, f"{scratch}/out")
    assert found.count() == 3 and not path_exists(spark, f"{scratch}/out/_checkpoint/state")
    records.union(records.withColumn("gender", F.lit(None).cast("string"))).write.mode("append").parquet(f"{scratch}/trip_records.parquet")
    assert jobs.stream_dedup_trip_records(spark, scratch, f"{scratch}/out").count() == 6
