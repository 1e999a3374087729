"""A tiny Thrift binary-protocol writer for building weather payloads in tests."""

import struct

BOOL, BYTE, DOUBLE, I16, I32, I64, STRING, STRUCT, LIST = 2, 3, 4, 6, 8, 10, 11, 12, 15

COLUMNS = ["station", "year", "month", "day", "meanTemperature", "meanVisibility", "meanWindSpeed",
           "fog", "rain", "snow", "hail", "thunder", "tornado"]


def field(ttype: int, fid: int, value) -> bytes:
    head = struct.pack(">bh", ttype, fid)
    if ttype == BOOL or ttype == BYTE:
        return head + struct.pack(">B", value)
    if ttype == I16:
        return head + struct.pack(">h", value)
    if ttype == I32:
        return head + struct.pack(">i", value)
    if ttype == I64:
        return head + struct.pack(">q", value)
    if ttype == DOUBLE:
        return head + struct.pack(">d", value)
    if ttype == STRING:
        return head + struct.pack(">i", len(value)) + value
    raise ValueError(ttype)


def reading(values: dict, order=None, int_type=I32, extra: bytes = b"") -> bytes:
    """Payload of one reading; ``values`` maps column names to values (absent names are omitted)."""
    parts = []
    for name in order or COLUMNS:
        if name not in values or values[name] is None:
            continue
        fid = COLUMNS.index(name) + 1
        if fid <= 4:
            parts.append(field(int_type, fid, values[name]))
        elif fid <= 7:
            parts.append(field(DOUBLE, fid, values[name]))
        else:
            parts.append(field(BOOL, fid, values[name]))
    return b"".join(parts) + extra + b"\x00"


def row_payload(row: dict, **kwargs) -> bytes:
    return reading(row, **kwargs)
