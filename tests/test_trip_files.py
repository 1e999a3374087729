"""Raw trip CSV files: parsing against Python's csv module, header audit, dirty layouts."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from cyclestat.plans import ingest
from cyclestat.schemas import TRIP_FIELDS
from cyclestat.sources.trip_csv import header_audit, ingest_trip_files


def brute_force(tables_dir):
    table = pq.read_table(f"{tables_dir}/trip_files.parquet").to_pydict()
    records, audit = [], []
    for name, body in zip(table["file_name"], table["body"]):
        text = body[1:] if body.startswith("﻿") else body
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header, data = (rows[0], rows[1:]) if rows else (None, [])
        for r in data:
            records.append((name, *(r + [None] * 12)[:12]))
        audit.append((name, None if header is None else ",".join(header), None if header is None else len(header),
                      len(data), sum(len(r) < 12 for r in data), sum(len(r) > 12 for r in data)))
    return records, audit


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ingest_matches_python_csv(spark, data_root, tables):
    expected, expected_audit = brute_force(f"{data_root}/{tables}")
    got = [tuple(r) for r in ingest.ingest_trip_files(spark, f"{data_root}/{tables}").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    audit = [tuple(r) for r in ingest.trip_file_header_audit(spark, f"{data_root}/{tables}").collect()]
    assert sorted(audit) == sorted(expected_audit)


def test_dirty_layouts(spark):
    # Made-up export files: BOM, CRLF, quoted line break, blank lines, short and long records.
    body = ("﻿trip_id,a,b,c,d,e,f,g,h,i,j,k\r\n"
            '1,"x, ""y""",s,t,"two\r\nlines",5,6,7,8,9,10,11\r\n'
            "\r\n"
            "2,short\r\n"
            "3,a,b,c,d,e,f,g,h,i,j,k,extra,more\r\n"
            ',"",,,,,,,,,,\r\n')
    files = spark.createDataFrame([("f.csv", body), ("empty.csv", "")], "file_name string, body string")
    got = [tuple(r) for r in ingest_trip_files(files).orderBy("trip_id").collect()]
    assert got[0] == ("f.csv", "", "", "", "", "", "", "", "", "", "", "", "")
    assert got[1] == ("f.csv", "1", 'x, "y"', "s", "t", "two\r\nlines", "5", "6", "7", "8", "9", "10", "11")
    assert got[2] == ("f.csv", "2", "short", *[None] * 10)
    assert got[3][:2] == ("f.csv", "3") and got[3][-1] == "k"
    audit = {r["file_name"]: tuple(r) for r in header_audit(files).collect()}
    assert audit["f.csv"][2:] == (12, 4, 1, 1)
    assert audit["empty.csv"][1:] == (None, 0, 0, 0, 0)


def test_rides_from_files_equal_clean_rides_of_parsed_records(spark, sf001):
    from cyclestat.operators.rides import clean_rides
    parsed = ingest.ingest_trip_files(spark, sf001)
    expected = sorted(tuple(r) for r in clean_rides(parsed.select(*TRIP_FIELDS)).collect())
    got = sorted(tuple(r) for r in ingest.clean_rides_from_files(spark, sf001).collect())
    assert got == expected and len(got) > 0
