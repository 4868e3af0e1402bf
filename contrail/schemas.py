"""Field layouts and fixed values shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

# The twelve fields of a booking line, in order. Lines carry no header and no
# quoting; fields past the twelfth are ignored.
BOOKING_FIELDS = (
    "booking_id", "booking_ts", "carrier_code", "flight_id", "customer_id",
    "age_category", "departure_airport", "destination_airport",
    "departure_date", "return_date", "nb_passengers", "ticket_price",
)

# The four fields of an airport dimension line.
AIRPORT_FIELDS = ("airport_code", "airport_name", "city", "country")

# The 29 fields of an on-time performance line, in file order.
FLIGHT_FIELDS = (
    "year", "month", "day_of_month", "day_of_week",
    "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay",
    "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out",
    "cancelled", "cancellation_code", "diverted",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
)

# The six model features, in the order the weights use them.
FEATURES = ("month", "day_of_month", "day_of_week", "dep_hour", "distance",
            "holiday_days")

# Holiday calendar of the delay model: the 22 dates of 2007 and 2008 that the
# feature "days to the nearest holiday" measures against.
HOLIDAYS = (
    "2007-01-01", "2007-01-15", "2007-02-19", "2007-05-28", "2007-06-07",
    "2007-07-04", "2007-09-03", "2007-10-08", "2007-11-11", "2007-11-22",
    "2007-12-25",
    "2008-01-01", "2008-01-21", "2008-02-18", "2008-05-22", "2008-05-26",
    "2008-07-04", "2008-09-01", "2008-10-13", "2008-11-11", "2008-11-27",
    "2008-12-25",
)
# Days to the nearest holiday never exceed this value.
HOLIDAY_CAP = 3000

# A flight counts as delayed when it leaves at least this many minutes late.
DELAY_THRESHOLD = 15

# Schema of a booking feed as a table: one received line per row.
BOOKING_LINE_SCHEMA = StructType([
    StructField("line_id", LongType(), False),
    StructField("arrived_at", TimestampType(), False),
    StructField("value", StringType(), False),
])

# Schema of bookings that arrive as JSON documents, one per row.
JSON_BOOKING_SCHEMA = StructType([
    StructField("message_id", LongType(), False),
    StructField("arrived_at", TimestampType(), False),
    StructField("value", StringType(), False),
])

# Schema of recorded flight feed rows: intake id, file name and 29 text fields.
FLIGHT_ROW_SCHEMA = StructType(
    [StructField("line_id", LongType(), False),
     StructField("src_file", StringType(), False)]
    + [StructField(name, StringType(), True) for name in FLIGHT_FIELDS])

# Schema of 29 text fields as read from a flight CSV file.
FLIGHT_CSV_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in FLIGHT_FIELDS])

AIRPORT_CSV_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in AIRPORT_FIELDS])
