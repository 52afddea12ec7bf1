"""Declared schemas of the input and derived tables.

Reading with a declared schema keeps the jobs independent of what one file
happens to infer, keeps station ids as text (leading zeros matter), and lets
Parquet prune columns from the start.
"""

from __future__ import annotations

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensors_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The nine columns held in a landed reading file (the rest describe the file).
READING_FILE_COLUMNS = ["location_id", "sensors_id", "location", "datetime", "lat", "lon", "parameter", "units", "value"]

WEATHER_VALUE_COLUMNS = [
    "temp", "dewp", "slp", "stp", "visib", "wdsp", "mxspd", "gust",
    "temp_max", "temp_min", "prcp", "sndp",
]

WEATHER = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("name", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_VALUE_COLUMNS]
    + [T.StructField("frshtt", T.StringType())]
)

WEATHER_COLUMNS = [f.name for f in WEATHER.fields]

MONITOR_SITES = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("is_mobile", T.BooleanType()),
        T.StructField("is_monitor", T.BooleanType()),
        T.StructField("sensors_json", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

STATION_REGISTRY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("name", T.StringType()),
    ]
)

ARCHIVE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PROFILE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("pref_key", T.StringType()),
        T.StructField("pref_value", T.StringType()),
    ]
)

POSTER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("aqi", T.DoubleType()),
        T.StructField("theme", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CITY_LANDMARKS = T.StructType([T.StructField("city", T.StringType()), T.StructField("landmark", T.StringType())])

ADVICE_LEVELS = T.StructType(
    [T.StructField("aqi_from", T.LongType()), T.StructField("level", T.StringType()), T.StructField("advice", T.StringType())]
)

TABLES = {
    "aq_readings": READINGS,
    "weather_days": WEATHER,
    "monitor_sites": MONITOR_SITES,
    "station_registry": STATION_REGISTRY,
    "archive_listing": ARCHIVE_LISTING,
    "cities": CITIES,
    "city_landmarks": CITY_LANDMARKS,
    "advice_levels": ADVICE_LEVELS,
    "forecast_requests": FORECAST_REQUESTS,
    "profile_updates": PROFILE_UPDATES,
    "poster_requests": POSTER_REQUESTS,
}

# Sensor payload of a monitor: {"meta": ..., "results": [{"id", "name", "parameter": {...}}]}
SENSOR_PAYLOAD = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField(
                            "parameter",
                            T.StructType(
                                [
                                    T.StructField("name", T.StringType()),
                                    T.StructField("units", T.StringType()),
                                    T.StructField("displayName", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

DAILY_FEATURES = ["pm25_24h", "pm10_24h", "so2_24h", "o3_8h", "co_8h", "o3_1h", "so2_1h", "no2_1h"]
SUB_INDEX_COLUMNS = ["o3_aqi", "so2_aqi", "pm25_aqi", "pm10_aqi", "co_aqi", "no2_aqi"]
