"""Binary weather records: Thrift binary-protocol structs to typed readings.

Each record is one flat struct.  Known field ids:

==========  ===================================  =====================
id          column                               wire types accepted
==========  ===================================  =====================
1-4         station, year, month, day            i16, i32, i64
5-7         meanTemperature, meanVisibility,     double
            meanWindSpeed
8-13        fog, rain, snow, hail, thunder,      bool (byte 0 -> 0,
            tornado                              other -> 1)
==========  ===================================  =====================

Fields may come in any order; unknown ids of any valid type are skipped
(nested structs and containers included); absent fields are NULL.  A record
is rejected, with the first reason met reading from the start, when it is
NULL ('null') or empty ('empty'), ends early or declares a negative length
('truncated'), has bytes after the stop byte ('trailing'), uses a type code
that is not a Thrift type or sends a known id with another type
('bad_type'), or holds an integer outside 32 bits ('out_of_range').

Decoding runs in :func:`decode_weather` as a ``mapInArrow`` over record
batches: a narrow, shuffle-free stage.  Records in the common layout
(fields 1-13 in order, i32 integers) are decoded column-wise with numpy;
the rest go through the field-by-field reader.  Filters on decoded columns cannot be
pushed below it, so large inputs should be decoded once to Parquet
(:func:`cyclestat.plans.ingest.decode_weather_records`) and queried there.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cyclestat.schemas import FLAGS

STOP, BOOL, BYTE, DOUBLE, I16, I32, I64, STRING, STRUCT, MAP, SET, LIST = 0, 2, 3, 4, 6, 8, 10, 11, 12, 13, 14, 15
# Width in bytes of each fixed-size Thrift type on the wire.
FIXED_WIDTH = {BOOL: 1, BYTE: 1, DOUBLE: 8, I16: 2, I32: 4, I64: 8}
VALID_TYPES = set(FIXED_WIDTH) | {STRING, STRUCT, MAP, SET, LIST}

READING_COLUMNS = ["station", "year", "month", "day", "meanTemperature", "meanVisibility", "meanWindSpeed"] + FLAGS
# Field id -> (column index, kind) of the weather summary struct.
FIELD_IDS = {i + 1: (i, "int") for i in range(4)}
FIELD_IDS.update({i + 1: (i, "double") for i in range(4, 7)})
FIELD_IDS.update({i + 1: (i, "bool") for i in range(7, 13)})

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

DECODED = T.StructType(
    [T.StructField("record_key", T.LongType())]
    + [T.StructField(n, T.IntegerType()) for n in READING_COLUMNS[:4]]
    + [T.StructField(n, T.DoubleType()) for n in READING_COLUMNS[4:7]]
    + [T.StructField(n, T.IntegerType()) for n in FLAGS]
    + [T.StructField("reason", T.StringType()), T.StructField("size", T.IntegerType())]
)


class Rejected(Exception):
    """A record that cannot be decoded; ``args[0]`` is the reason."""


def _need(buf: bytes, pos: int, width: int) -> None:
    if width < 0 or pos + width > len(buf):
        raise Rejected("truncated")


def _read_int(buf: bytes, pos: int, width: int) -> int:
    _need(buf, pos, width)
    return int.from_bytes(buf[pos:pos + width], "big", signed=True)


def _skip(buf: bytes, pos: int, ttype: int) -> int:
    """Position after a value of type ``ttype`` starting at ``pos``, however deeply it nests."""
    # Values still to skip: their types, taken in turn, and how many are left; a struct (None) ends with a stop byte.
    open_values: list[list] = [[(ttype,), 1]]
    while open_values:
        types, left = open_values[-1]
        if types is None:
            _need(buf, pos, 1)
            kind = buf[pos]
            pos += 1
            if kind == STOP:
                open_values.pop()
                continue
        elif left == 0:
            open_values.pop()
            continue
        else:
            kind = types[-left % len(types)]
            open_values[-1][1] = left - 1
        if kind not in VALID_TYPES:
            raise Rejected("bad_type")
        if types is None:
            _need(buf, pos, 2)
            pos += 2
        if kind in FIXED_WIDTH:
            _need(buf, pos, FIXED_WIDTH[kind])
            pos += FIXED_WIDTH[kind]
        elif kind == STRING:
            length = _read_int(buf, pos, 4)
            _need(buf, pos + 4, length)
            pos += 4 + length
        elif kind == STRUCT:
            open_values.append([None, 0])
        else:
            # A map names the types of its keys and values; a set or list that of its elements.
            count = 2 if kind == MAP else 1
            _need(buf, pos, count)
            types = tuple(buf[pos:pos + count])
            size = _read_int(buf, pos + count, 4)
            pos += count + 4
            if size < 0:
                raise Rejected("truncated")
            if size and not all(inner in VALID_TYPES for inner in types):
                raise Rejected("bad_type")
            if all(inner in FIXED_WIDTH for inner in types):
                width = size * sum(FIXED_WIDTH[inner] for inner in types)
                _need(buf, pos, width)
                pos += width
            else:
                open_values.append([types, size * count])
    return pos


def decode_payload(buf: bytes | None) -> tuple[list | None, str | None]:
    """Decode one payload into the 13 reading values, or return the reject reason."""
    if buf is None:
        return None, "null"
    if len(buf) == 0:
        return None, "empty"
    values: list = [None] * len(READING_COLUMNS)
    pos = 0
    try:
        while True:
            _need(buf, pos, 1)
            ftype = buf[pos]
            pos += 1
            if ftype == STOP:
                break
            if ftype not in VALID_TYPES:
                raise Rejected("bad_type")
            fid = _read_int(buf, pos, 2)
            pos += 2
            known = FIELD_IDS.get(fid)
            if known is None:
                pos = _skip(buf, pos, ftype)
                continue
            index, kind = known
            if kind == "int":
                if ftype not in (I16, I32, I64):
                    raise Rejected("bad_type")
                width = FIXED_WIDTH[ftype]
                value = _read_int(buf, pos, width)
                if value < INT32_MIN or value > INT32_MAX:
                    raise Rejected("out_of_range")
            elif kind == "double":
                if ftype != DOUBLE:
                    raise Rejected("bad_type")
                width = 8
                _need(buf, pos, width)
                value = struct.unpack_from(">d", buf, pos)[0]
            else:
                if ftype != BOOL:
                    raise Rejected("bad_type")
                width = 1
                _need(buf, pos, width)
                value = 0 if buf[pos] == 0 else 1
            pos += width
            values[index] = value
        if pos != len(buf):
            raise Rejected("trailing")
    except Rejected as rejected:
        return None, rejected.args[0]
    return values, None


def _canonical_layout() -> tuple[list[tuple[int, int, int, int]], int]:
    """(offset, wire type, field id, value width) of each field of the common record layout.

    Most writers send fields 1-13 in order with i32 integers, so those
    records all have one byte layout and can be decoded column-wise.
    """
    layout, offset = [], 0
    for fid in range(1, 14):
        ttype, width = (I32, 4) if fid <= 4 else (DOUBLE, 8) if fid <= 7 else (BOOL, 1)
        layout.append((offset, ttype, fid, width))
        offset += 3 + width
    return layout, offset + 1


CANONICAL_LAYOUT, CANONICAL_SIZE = _canonical_layout()


def decode_canonical(payloads: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """Vectorised decoding of the payloads in the common layout.

    Returns a mask over ``payloads`` of the records decoded here and one
    array of values per reading column (rows of the mask only).  Records in
    any other layout are left to :func:`decode_payload`; both give the same
    values for a record in this layout.
    """
    sizes = np.fromiter((-1 if p is None else len(p) for p in payloads), dtype=np.int64, count=len(payloads))
    candidates = np.flatnonzero(sizes == CANONICAL_SIZE)
    mask = np.zeros(len(payloads), dtype=bool)
    if candidates.size == 0:
        return mask, []
    grid = np.frombuffer(b"".join(payloads[i] for i in candidates), dtype=np.uint8).reshape(-1, CANONICAL_SIZE)
    ok = grid[:, CANONICAL_SIZE - 1] == STOP
    for offset, ttype, fid, _ in CANONICAL_LAYOUT:
        ok &= (grid[:, offset] == ttype) & (grid[:, offset + 1] == 0) & (grid[:, offset + 2] == fid)
    grid = grid[ok]
    mask[candidates[ok]] = True
    values = []
    for offset, ttype, _, width in CANONICAL_LAYOUT:
        cells = np.ascontiguousarray(grid[:, offset + 3:offset + 3 + width])
        if ttype == I32:
            values.append(cells.view(">i4").ravel().astype(np.int32))
        elif ttype == DOUBLE:
            values.append(cells.view(">f8").ravel().astype(np.float64))
        else:
            values.append((cells.ravel() != 0).astype(np.int32))
    return mask, values


def _arrow_schema() -> pa.Schema:
    fields = [("record_key", pa.int64())]
    fields += [(n, pa.int32()) for n in READING_COLUMNS[:4]]
    fields += [(n, pa.float64()) for n in READING_COLUMNS[4:7]]
    fields += [(n, pa.int32()) for n in FLAGS]
    fields += [("reason", pa.string()), ("size", pa.int32())]
    return pa.schema(fields)


def decode_batch(payloads: list) -> tuple[list[pa.Array], list, list]:
    """Reading columns (Arrow arrays), reject reasons and sizes of a list of payloads."""
    schema = _arrow_schema()
    width = len(READING_COLUMNS)
    n = len(payloads)
    fast, fast_values = decode_canonical(payloads)
    columns = [np.zeros(n, dtype=schema.field(j + 1).type.to_pandas_dtype()) for j in range(width)]
    present = [fast.copy() for _ in range(width)]
    if fast_values:
        for j in range(width):
            columns[j][fast] = fast_values[j]
    reasons: list = [None] * n
    sizes = [None if p is None else len(p) for p in payloads]
    for i in np.flatnonzero(~fast):
        values, reasons[i] = decode_payload(payloads[i])
        if values is None:
            continue
        for j, v in enumerate(values):
            if v is not None:
                columns[j][i] = v
                present[j][i] = True
    arrays = [pa.array(columns[j], schema.field(j + 1).type, mask=~present[j]) for j in range(width)]
    return arrays, reasons, sizes


def _decode_batches(batches):
    schema = _arrow_schema()
    for batch in batches:
        arrays, reasons, sizes = decode_batch(batch.column("payload").to_pylist())
        columns = [batch.column("record_key"), *arrays, pa.array(reasons, pa.string()), pa.array(sizes, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def decode_weather(weather_records: DataFrame) -> DataFrame:
    """Decode every record: the reading columns plus ``reason`` (NULL when accepted) and ``size``."""
    return weather_records.select("record_key", "payload").mapInArrow(_decode_batches, DECODED)


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Readings of the records that decoded, with their record key."""
    return decoded.where("reason IS NULL").drop("reason", "size")


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records that did not decode: key, reason and payload size."""
    return decoded.where("reason IS NOT NULL").select("record_key", "reason", "size")


def readings(weather_records: DataFrame) -> DataFrame:
    """Accepted readings of raw weather records (rejects dropped)."""
    return accepted_readings(decode_weather(weather_records))
