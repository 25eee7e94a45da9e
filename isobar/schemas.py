"""Fixed schemas of the weather inputs and the clean table."""

from pyspark.sql import types as T

# The 21 fields of the weather CSV, in file order.  Files are bound by
# position: the header's names (for example ``temperature_2m_mean`` for
# field 5) are never trusted.
WEATHER_FIELDS = [
    ("location_id", "bigint"),
    ("date", "string"),
    ("weather_code", "int"),
    ("temperature_max", "float"),
    ("temperature_min", "float"),
    ("temperature_mean", "float"),
    ("apparent_temp_max", "float"),
    ("apparent_temp_min", "float"),
    ("apparent_temp_mean", "float"),
    ("daylight_duration", "float"),
    ("sunshine_duration", "float"),
    ("precipitation_sum", "float"),
    ("rain_sum", "float"),
    ("precipitation_hours", "float"),
    ("wind_speed_max", "float"),
    ("wind_gusts_max", "float"),
    ("wind_direction", "int"),
    ("shortwave_radiation", "float"),
    ("evapotranspiration", "float"),
    ("sunrise", "string"),
    ("sunset", "string"),
]

WEATHER_COLUMNS = [name for name, _ in WEATHER_FIELDS]
INTEGER_FIELDS = [name for name, kind in WEATHER_FIELDS if kind in ("int", "bigint")]
FLOAT_FIELDS = [name for name, kind in WEATHER_FIELDS if kind == "float"]
TEXT_FIELDS = [name for name, kind in WEATHER_FIELDS if kind == "string"]

# The 17 measured fields that make up one reading, weather_code to
# evapotranspiration.
READING_FIELDS = WEATHER_COLUMNS[2:19]

# Where and when a landed reading arrived.
LANDING_FIELDS = [("source_file", "string"), ("line_no", "bigint"), ("received_at", "timestamp_ntz")]

# Location attributes carried into the clean table, in order.
LOCATION_FIELDS = [
    ("latitude", "double"),
    ("longitude", "double"),
    ("elevation", "int"),
    ("utc_offset_seconds", "int"),
    ("timezone", "string"),
    ("timezone_abbreviation", "int"),
    ("city_name", "string"),
]
LOCATION_COLUMNS = [name for name, _ in LOCATION_FIELDS]

CALENDAR_COLUMNS = ["year", "month", "week", "day"]

# Columns of the clean table: weather fields with ``date`` typed, the
# calendar parts, then the location attributes.
CLEAN_COLUMNS = WEATHER_COLUMNS + CALENDAR_COLUMNS + LOCATION_COLUMNS

# The regression's features, in model order, and its label.
MODEL_FEATURES = ["precipitation_hours", "sunshine_duration", "wind_speed_max"]
MODEL_LABEL = "evapotranspiration"


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def ddl(fields):
    """DDL string for a list of (name, type) pairs."""
    return ", ".join(f"{name} {kind}" for name, kind in fields)


def struct_type(fields):
    """StructType of nullable fields for a list of (name, type) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


FEED_LINE_FIELDS = [
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("line", "string"),
    ("received_at", "timestamp_ntz"),
]

WEATHER_SCHEMA = struct_type(WEATHER_FIELDS)
OBSERVATION_SCHEMA = struct_type(WEATHER_FIELDS + LANDING_FIELDS)
FEED_LINE_SCHEMA = struct_type(FEED_LINE_FIELDS)
