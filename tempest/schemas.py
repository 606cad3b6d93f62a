"""Schemas of the tables the pipeline reads and writes.

Reading with an explicit schema skips footer inference over thousands of
files and pins the types the reports rely on: UTC wall times as
TIMESTAMP_NTZ and measures as exact DECIMAL(18,6).
"""

from pyspark.sql import types as T

MEASURE = T.DecimalType(18, 6)

CITIES = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("fetch_minutes", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

WEATHER_RAW = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

LOAD_REJECTS = T.StructType(WEATHER_RAW.fields + [
    T.StructField("reject_reason", T.StringType()),
    T.StructField("rejected_at", T.TimestampNTZType()),
])

# The 17 reading fields a payload is flattened into, in table order.
READING_FIELDS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("lat", MEASURE),
    T.StructField("lon", MEASURE),
    T.StructField("temp_c", MEASURE),
    T.StructField("feels_like_c", MEASURE),
    T.StructField("pressure_hpa", T.IntegerType()),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("wind_speed_ms", MEASURE),
    T.StructField("wind_deg", T.IntegerType()),
    T.StructField("cloud_pct", T.IntegerType()),
    T.StructField("visibility_m", T.IntegerType()),
    T.StructField("rain_1h_mm", MEASURE),
    T.StructField("snow_1h_mm", MEASURE),
    T.StructField("condition_main", T.StringType()),
    T.StructField("condition_description", T.StringType()),
])

WEATHER_READINGS = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(READING_FIELDS.fields)
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("departure_time", T.TimestampNTZType()),
    T.StructField("arrival_time", T.TimestampNTZType()),
    T.StructField("actual_arrival_time", T.TimestampNTZType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

DELAYS = T.StructType([
    T.StructField("delay_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("delay_minutes", T.IntegerType()),
    T.StructField("delay_reason", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

TABLES = {
    "cities": CITIES,
    "weather_raw": WEATHER_RAW,
    "load_rejects": LOAD_REJECTS,
    "weather_readings": WEATHER_READINGS,
    "trips": TRIPS,
    "delays": DELAYS,
}

READING_COLUMNS = [f.name for f in WEATHER_READINGS.fields]
