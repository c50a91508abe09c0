"""Column names and types of the accident record, shared by every module.

The record has 46 columns as the national feed delivers them. Everything
downstream refers to columns through these lists, so a renamed or added
column is a one-line change here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 46 delivered columns, in stored order, with their Spark types.
ACCIDENT_FIELDS: list[tuple[str, str]] = [
    ("id", "string"),
    ("source", "string"),
    ("severity", "int"),
    ("start_time", "string"),
    ("end_time", "string"),
    ("start_lat", "double"),
    ("start_lng", "double"),
    ("end_lat", "double"),
    ("end_lng", "double"),
    ("distance_mi", "double"),
    ("description", "string"),
    ("street", "string"),
    ("city", "string"),
    ("county", "string"),
    ("state", "string"),
    ("zipcode", "string"),
    ("country", "string"),
    ("timezone", "string"),
    ("airport_code", "string"),
    ("weather_timestamp", "string"),
    ("temperature_f", "double"),
    ("wind_chill_f", "double"),
    ("humidity_pct", "double"),
    ("pressure_in", "double"),
    ("visibility_mi", "double"),
    ("wind_direction", "string"),
    ("wind_speed_mph", "double"),
    ("precipitation_in", "double"),
    ("weather_condition", "string"),
    ("amenity", "boolean"),
    ("bump", "boolean"),
    ("crossing", "boolean"),
    ("give_way", "boolean"),
    ("junction", "boolean"),
    ("no_exit", "boolean"),
    ("railway", "boolean"),
    ("roundabout", "boolean"),
    ("station", "boolean"),
    ("stop", "boolean"),
    ("traffic_calming", "boolean"),
    ("traffic_signal", "boolean"),
    ("turning_loop", "boolean"),
    ("sunrise_sunset", "string"),
    ("civil_twilight", "string"),
    ("nautical_twilight", "string"),
    ("astronomical_twilight", "string"),
]

ACCIDENT_COLUMNS: list[str] = [name for name, _ in ACCIDENT_FIELDS]
ACCIDENT_TYPES: dict[str, str] = dict(ACCIDENT_FIELDS)

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType for (name, simple type name) pairs."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in fields])


ACCIDENT_SCHEMA: T.StructType = struct_of(ACCIDENT_FIELDS)

# Text columns holding a time of day as 'YYYY-MM-DD HH:MM:SS[.fraction]'.
TIME_TEXT_COLUMNS = ["start_time", "end_time", "weather_timestamp"]

# Numeric columns of the raw record: the severity level and the twelve doubles.
DOUBLE_COLUMNS = [n for n, t in ACCIDENT_FIELDS if t == "double"]
NUMERIC_COLUMNS = ["severity"] + DOUBLE_COLUMNS

# Columns the analysis never uses; dropping ignores any that are absent.
UNUSED_COLUMNS = [
    "end_lat",
    "end_lng",
    "id",
    "description",
    "wind_chill_f",
    "precipitation_in",
    "weather_timestamp",
    "turning_loop",
    "airport_code",
    "zipcode",
    "country",
    "number",
]

# Road-feature flags used as model features, alphabetically.
ROAD_FLAGS = [
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
]

# The 22 model features, in model order; the last one is the encoded day/night text.
FEATURE_COLUMNS = [
    "hour",
    "month",
    "is_weekend",
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "distance_mi",
    *ROAD_FLAGS,
    "sunrise_sunset",
]

# Weekday names in calendar order from Monday.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Weather variables of the correlation matrix, followed by severity.
CORRELATION_COLUMNS = [
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "severity",
]

# Lower-48 bounding box: latitude and longitude limits, inclusive.
LOWER48_LAT = (24.0, 50.0)
LOWER48_LNG = (-130.0, -65.0)

# Header names used by the provider's CSV files, mapped to record columns.
CSV_HEADER_NAMES: dict[str, str] = {
    "ID": "id",
    "Source": "source",
    "Severity": "severity",
    "Start_Time": "start_time",
    "End_Time": "end_time",
    "Start_Lat": "start_lat",
    "Start_Lng": "start_lng",
    "End_Lat": "end_lat",
    "End_Lng": "end_lng",
    "Distance(mi)": "distance_mi",
    "Description": "description",
    "Street": "street",
    "City": "city",
    "County": "county",
    "State": "state",
    "Zipcode": "zipcode",
    "Country": "country",
    "Timezone": "timezone",
    "Airport_Code": "airport_code",
    "Weather_Timestamp": "weather_timestamp",
    "Temperature(F)": "temperature_f",
    "Wind_Chill(F)": "wind_chill_f",
    "Humidity(%)": "humidity_pct",
    "Pressure(in)": "pressure_in",
    "Visibility(mi)": "visibility_mi",
    "Wind_Direction": "wind_direction",
    "Wind_Speed(mph)": "wind_speed_mph",
    "Precipitation(in)": "precipitation_in",
    "Weather_Condition": "weather_condition",
    "Amenity": "amenity",
    "Bump": "bump",
    "Crossing": "crossing",
    "Give_Way": "give_way",
    "Junction": "junction",
    "No_Exit": "no_exit",
    "Railway": "railway",
    "Roundabout": "roundabout",
    "Station": "station",
    "Stop": "stop",
    "Traffic_Calming": "traffic_calming",
    "Traffic_Signal": "traffic_signal",
    "Turning_Loop": "turning_loop",
    "Sunrise_Sunset": "sunrise_sunset",
    "Civil_Twilight": "civil_twilight",
    "Nautical_Twilight": "nautical_twilight",
    "Astronomical_Twilight": "astronomical_twilight",
}

# Tokens a delivered file uses for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN"]
