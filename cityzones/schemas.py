"""Declared schemas of the raw inputs.

Inputs are always read with these schemas, never inferred, so a file with
missing or extra columns fails fast or is pruned at the scan.
"""

from pyspark.sql import types as T

ACTIVITY_CHANNELS = (
    "sms_in_activity",
    "sms_out_activity",
    "call_in_activity",
    "call_out_activity",
    "internet_traffic_activity",
)

# Telecom activity counters per grid square, ten-minute slot and caller country.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("square_id", T.LongType()),
        T.StructField("time_interval", T.LongType()),
        T.StructField("country_code", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in ACTIVITY_CHANNELS]
)

# The same counters as they arrive: one delivery file a day, with corrections and resends.
DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.LongType()),
        *ACTIVITY_SCHEMA.fields,
    ]
)

# One delivered GeoJSON file per row: its relative path and its whole text.
GRID_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Air-quality sensor metadata.
SENSOR_LEGEND_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_street_name", T.StringType()),
        T.StructField("sensor_lat", T.DoubleType()),
        T.StructField("sensor_long", T.DoubleType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("uom", T.StringType()),
    ]
)

# Hourly sensor measurements; time_instant is local wall-clock time.
SENSOR_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("time_instant", T.TimestampNTZType()),
        T.StructField("measurement", T.DoubleType()),
    ]
)

# The parts of a GeoJSON FeatureCollection the grid jobs use.  Feature
# properties are kept as a map of JSON values (variants): the map keeps the
# key spellings apart (cellId and cellID) and records which keys are present,
# and each value keeps its JSON type, so a text id can be told from a number.
RING = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(RING)

GEOJSON_FEATURE = T.StructType(
    [
        T.StructField("properties", T.MapType(T.StringType(), T.VariantType())),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", POLYGON),
                ]
            ),
        ),
    ]
)

GEOJSON_COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(GEOJSON_FEATURE)),
    ]
)
