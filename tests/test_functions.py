"""Column functions: presence, date text, lenient casts, rounding, division, cells."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.functions import (
    clear_from_means, csv_field, date_part_texts, date_text, double_text, int_divide, lenient_int, month_name,
    present, round_half_up,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    ("902", 902), ("902.9", 902), ("-902.9", -902), ("07", 7), ("1974.0", 1974), (".5", 0), ("-.5", 0),
    ("+5", 5), ("5.", 5), ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
    ("3000000000", None), ("1,234", None), ("", None), (" 12", None), ("12 ", None), ("12\n", None),
    ("n/a", None), ("1e3", None), ("NaN", None), ("0x10", None), ("-", None), (None, None),
])
def test_lenient_int(spark, text, expected):
    assert one(spark, lenient_int(F.col("v")), text) == expected


@pytest.mark.parametrize("start,date,parts", [
    ("1/2/2014 9:00", "1/2/2014", ("1", "2", "2014")),
    ("1/2/2014 9:00 AM", "1/2/2014 9:00", ("1", "2", "2014 9:00")),
    ("1/2/2014", None, (None, None, None)),
    ("2014-01-02 09:00", "2014-01-02", (None, None, None)),
    ("a/b/c/d e", "a/b/c/d", ("a/b", "c", "d")),
    ("1/2 3/4 5", "1/2 3/4", ("1", "2 3", "4")),
    (" 1/2/3", "", (None, None, None)),
    ("1/2/ x", "1/2/", ("1", "2", "")),
    ("a/b c", "a/b", (None, None, None)),
    ("x/y/z\nq w", "x/y/z\nq", ("x", "y", "z\nq")),
])
def test_date_text_and_parts(spark, start, date, parts):
    df = spark.createDataFrame([(start,)], "s string").select(date_text("s").alias("date"))
    assert df.first()["date"] == date
    got = df.select(*[c.alias(f"p{i}") for i, c in enumerate(date_part_texts("date"))]).first()
    assert tuple(got) == parts


def test_present_keeps_space(spark):
    assert one(spark, present("v"), " ") is True
    assert one(spark, present("v"), "") is False
    assert one(spark, present("v"), None) is False


@pytest.mark.parametrize("x,expected", [(100.5, 101), (-2.5, -2), (-2.6, -3), (1980.5, 1981), (None, None)])
def test_round_half_up(spark, x, expected):
    assert one(spark, round_half_up("v"), x, "v double") == expected


@pytest.mark.parametrize("a,b,expected", [(704, 4, 176), (-7, 2, -3), (5, 0, None), (None, 3, None), (5, None, None)])
def test_int_divide(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a bigint, b bigint")
    assert df.select(int_divide("a", "b").alias("q")).first()["q"] == expected


@pytest.mark.parametrize("n,name", [(1, "January"), (12, "December"), (0, None), (-1, None), (13, None), (None, None)])
def test_month_name(spark, n, name):
    assert one(spark, month_name("v"), n, "v int") == name


@pytest.mark.parametrize("means,expected", [
    ((0.0, 0.0), 1), ((0.0, 1 / 3), 0), ((None, 0.0), None), ((None, 1.0), 0), ((None, None), None),
])
def test_clear_from_means(spark, means, expected):
    df = spark.createDataFrame([means], "a double, b double")
    assert df.select(clear_from_means([F.col("a"), F.col("b")]).alias("c")).first()["c"] == expected


@pytest.mark.parametrize("value,field", [
    ("plain", "plain"), ("a,b", '"a,b"'), ('say "hi"', '"say ""hi"""'), ("two\nlines", '"two\nlines"'),
    (" padded ", " padded "), (None, ""), ("", ""),
])
def test_csv_field(spark, value, field):
    assert one(spark, csv_field("v"), value) == field


@pytest.mark.parametrize("x,text", [(21.0, "21.0"), (32.2422, "32.2422"), (1e7, "10000000.0"), (0.1 + 0.2, "0.30000000000000004"),
                                    (-0.5, "-0.5"), (1e-4, "0.0001"), (None, None)])
def test_double_text(spark, x, text):
    assert one(spark, double_text(F.col("v")), x, "v double") == text


def test_ternary_with_null_test_is_null(spark):
    from cyclestat.functions import ternary
    df = spark.createDataFrame([(True,), (False,), (None,)], "t boolean")
    got = [r["v"] for r in df.select(ternary(F.col("t"), F.lit(1), F.lit(0)).alias("v")).collect()]
    assert got == [1, 0, None]


def test_regex_capture_keeps_empty_apart_from_no_match(spark):
    from cyclestat.functions import regex_capture
    df = spark.createDataFrame([("a-",), ("zz",)], "s string")
    got = [r["c"] for r in df.select(regex_capture("s", r"^a-(.*)$", 1).alias("c")).collect()]
    assert got == ["", None]


def test_select_positions(spark):
    from cyclestat.operators.rides import select_positions
    df = spark.createDataFrame([tuple(str(i) for i in range(12))], ",".join(f"_c{i} string" for i in range(12)))
    picked = select_positions(df, {0: "trip_id", 1: "starttime", 2: "stoptime", 4: "tripduration", 10: "gender", 11: "birthyear"})
    assert picked.columns == ["trip_id", "starttime", "stoptime", "tripduration", "gender", "birthyear"]
    assert tuple(picked.first()) == ("0", "1", "2", "4", "10", "11")


def test_long_columns_truncate_decimals_as_int_columns_do(spark, scratch):
    from cyclestat.sources.text_tables import read_delimited, write_lines
    lines = spark.createDataFrame([("902.9,902.9",), ("3000000000.5,3000000000",), ("1e3,-7.9",), (",99999999999999999999",)], "line string")
    write_lines(lines.coalesce(1), f"{scratch}/lines")
    got = read_delimited(spark, f"{scratch}/lines", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))
    assert {tuple(r) for r in got.collect()} == {(902, 902), (3000000000, 3000000000), (None, -7), (None, None)}
