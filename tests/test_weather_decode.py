"""Thrift weather records: decoding rules, reject reasons and full coverage of the input."""

import struct

import pytest
from pyspark.sql import functions as F

from thrift_encoding import BOOL, BYTE, DOUBLE, I16, I32, I64, LIST, STRING, STRUCT, field, reading
from cyclestat.sources.weather_records import decode_payload, decode_weather

FULL = {"station": 725340, "year": 2014, "month": 7, "day": 4, "meanTemperature": 80.5, "meanVisibility": 9.0,
        "meanWindSpeed": 6.25, "fog": 0, "rain": 1, "snow": 0, "hail": 0, "thunder": 1, "tornado": 0}
EXPECTED = [725340, 2014, 7, 4, 80.5, 9.0, 6.25, 0, 1, 0, 0, 1, 0]


def test_canonical_record():
    assert decode_payload(reading(FULL)) == (EXPECTED, None)


def test_any_field_order_and_integer_width():
    order = list(reversed(list(FULL)))
    assert decode_payload(reading(FULL, order=order))[0] == EXPECTED
    assert decode_payload(reading(FULL, int_type=I64))[0] == EXPECTED
    small = dict(FULL, station=7253)
    assert decode_payload(reading(small, int_type=I16))[0][0] == 7253


def test_unknown_fields_are_skipped():
    extra = field(STRING, 14, b"abc") + field(I64, 21, 5)
    nested = struct.pack(">bh", STRUCT, 30) + field(I32, 1, 9) + b"\x00"
    listed = struct.pack(">bhbi", LIST, 31, I32, 2) + struct.pack(">ii", 1, 2)
    assert decode_payload(reading(FULL, extra=extra + nested + listed))[0] == EXPECTED


def test_absent_field_is_null():
    values, reason = decode_payload(reading({k: v for k, v in FULL.items() if k != "hail"}))
    assert reason is None and values[10] is None


def test_bool_byte_nonzero_is_one():
    payload = bytearray(reading({"fog": 1}))
    payload[3] = 7
    assert decode_payload(bytes(payload))[0][7] == 1


@pytest.mark.parametrize("payload,reason", [
    (None, "null"),
    (b"", "empty"),
    (reading(FULL)[:-1], "truncated"),
    (reading(FULL)[:10], "truncated"),
    (b"\x08\x00", "truncated"),
    (reading(FULL) + b"\x00", "trailing"),
    (struct.pack(">bh", 7, 1) + b"\x00" * 5, "bad_type"),
    (field(DOUBLE, 1, 1.0) + b"\x00", "bad_type"),
    (field(BYTE, 2, 5) + b"\x00", "bad_type"),
    (field(I32, 5, 1) + b"\x00", "bad_type"),
    (field(I64, 1, 2**31) + b"\x00", "out_of_range"),
    (field(I64, 1, -(2**31) - 1) + b"\x00", "out_of_range"),
    (struct.pack(">bhi", STRING, 14, -1) + b"\x00", "truncated"),
    (struct.pack(">bhi", STRING, 14, 100) + b"abc\x00", "truncated"),
])
def test_rejects(payload, reason):
    assert decode_payload(payload) == (None, reason)


def test_first_reason_wins():
    # An out-of-range station comes before a truncated tail.
    assert decode_payload(field(I64, 1, 2**40) + field(I32, 2, 2014)[:3])[1] == "out_of_range"
    assert decode_payload(field(BOOL, 8, 1) + b"\x09")[1] == "bad_type"


def test_decoded_and_rejected_cover_every_row(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/weather_records.parquet")
    decoded = decode_weather(raw)
    assert decoded.count() == raw.count()
    accepted = decoded.where("reason IS NULL").count()
    rejected = decoded.where("reason IS NOT NULL").count()
    assert accepted + rejected == raw.count() and rejected > 0
    reasons = {r["reason"] for r in decoded.where("reason IS NOT NULL").select("reason").distinct().collect()}
    assert reasons <= {"null", "empty", "truncated", "trailing", "bad_type", "out_of_range"}
    sizes = decoded.where("reason = 'null'").where(F.col("size").isNotNull()).count()
    assert sizes == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_columnwise_path_equals_field_reader(data_root, tables):
    import pyarrow.parquet as pq
    from cyclestat.sources.weather_records import decode_batch, decode_canonical

    payloads = pq.read_table(f"{data_root}/{tables}/weather_records.parquet").column("payload").to_pylist()
    fast, _ = decode_canonical(payloads)
    assert fast.mean() > 0.5
    arrays, reasons, sizes = decode_batch(payloads)
    got = [tuple(a[i].as_py() for a in arrays) for i in range(len(payloads))]
    for i, payload in enumerate(payloads):
        values, reason = decode_payload(payload)
        assert reasons[i] == reason
        assert got[i] == tuple(values or [None] * 13)
        assert sizes[i] == (None if payload is None else len(payload))


def test_columnwise_path_handles_edge_values():
    from cyclestat.sources.weather_records import decode_batch
    extreme = dict(FULL, station=-(2**31), year=2**31 - 1, meanTemperature=float("-inf"), fog=1)
    payloads = [reading(FULL), reading(extreme), None, b"", reading(FULL)[:-1]]
    arrays, reasons, _ = decode_batch(payloads)
    assert [a[1].as_py() for a in arrays][:5] == [-(2**31), 2**31 - 1, 7, 4, float("-inf")]
    assert reasons == [None, None, "null", "empty", "truncated"]
