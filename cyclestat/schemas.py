"""Table layouts and the fixed vocabularies the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve positional fields of a trip export record, in file order.
TRIP_FIELDS = [
    "trip_id", "starttime", "stoptime", "bikeid", "tripduration",
    "from_station_id", "from_station_name", "to_station_id",
    "to_station_name", "usertype", "gender", "birthyear",
]

# Fields a trip must carry to be kept by the cleaning job, in check order.
REQUIRED_TRIP_FIELDS = ["trip_id", "starttime", "stoptime", "tripduration", "gender", "birthyear"]

# The six weather flags, then the seven conditions (the flags plus clear).
FLAGS = ["fog", "rain", "snow", "hail", "thunder", "tornado"]
CONDITIONS = FLAGS + ["clear"]

# English month names for month numbers 1 to 12.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Weather station whose readings the daily jobs keep.
DEFAULT_STATION = 725340
# Year that rider ages are measured against.
DEFAULT_AGE_YEAR = 2015
# Year that the report titles name and the weather store publishes.
REPORT_YEAR = 2014

DAY_KEYS = ["year", "month", "day"]

RIDES = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("tripduration", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
])

TRIP_RECORD = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRIP_FIELDS]
    + [T.StructField("source_file", T.StringType())]
)

WEATHER_READING = T.StructType(
    [T.StructField("record_key", T.LongType())]
    + [T.StructField(n, T.IntegerType()) for n in ("station", "year", "month", "day")]
    + [T.StructField(n, T.DoubleType()) for n in ("meanTemperature", "meanVisibility", "meanWindSpeed")]
    + [T.StructField(f, T.IntegerType()) for f in FLAGS]
)

DAILY_WEATHER = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in DAY_KEYS]
    + [T.StructField(n, T.DoubleType()) for n in ("temp", "visibility", "windspeed")]
    + [T.StructField(c, T.IntegerType()) for c in CONDITIONS]
)

DAILY_RIDES = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in DAY_KEYS]
    + [T.StructField(n, T.LongType()) for n in ("avgtrip", "numtrips", "avgage")]
)

DAILY_FACTS = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in DAY_KEYS]
    + [T.StructField(n, T.LongType()) for n in ("avgtrip", "numtrips", "avgage")]
    + [T.StructField(n, T.DoubleType()) for n in ("temp", "visibility", "windspeed")]
    + [T.StructField(c, T.IntegerType()) for c in CONDITIONS]
)

MONTHLY_VIEW = T.StructType([
    T.StructField("key", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("avgtrip", T.LongType()),
    T.StructField("numtrips", T.LongType()),
    T.StructField("avgage", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
])

WEATHER_VIEW_CELLS = [f"{prefix}{c}" for c in CONDITIONS for prefix in ("avg", "total")]

WEATHER_VIEW = T.StructType(
    [T.StructField("key", T.IntegerType())]
    + [T.StructField(name, T.LongType()) for name in WEATHER_VIEW_CELLS]
)


def names(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
