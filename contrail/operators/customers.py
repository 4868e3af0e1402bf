"""Different customers per route, from summaries that are stored day by day.

A summary is a sketch of the customers who booked a route on one day: a few kilobytes
at most, whatever their number, from which their count can be estimated within a few
per cent. Sketches of several days combine into one that counts a customer once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.bookings import parse_booking_lines

SKETCH_SIZE = 12  # a standard error of about 1.6 per cent
DAYS = 7
ROUTE = ["departure_airport", "destination_airport"]


def add_customer_summaries(lines: DataFrame, store: str) -> None:
    """Summarise booking ``lines`` per UTC day of arrival and route, and store the result.

    Only the given lines are read. Lines that arrive late, or are loaded again, may be
    added later: summaries of the same day and route count as one.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    customer = F.concat(F.lit("="), "customer_id")  # a sketch would pass over an empty text
    (parse_booking_lines(lines, keep=("arrived_at",)).groupBy(day.alias("day"), *ROUTE)
     .agg(F.hll_sketch_agg(customer, F.lit(SKETCH_SIZE)).alias("customers"))
     .write.mode("append").partitionBy("day").parquet(store))


def route_customers(spark: SparkSession, store: str) -> DataFrame:
    """Estimated customers per day and route, on that day and over seven days up to it."""
    stored = spark.read.parquet(store)
    # Every summary counts for its own day and for the six that follow.
    ahead = stored.select(F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))).alias("ahead"), "*")
    own = F.when(F.col("ahead") == 0, F.col("customers"))
    days = ahead.groupBy(F.date_add("day", F.col("ahead")).alias("day"), *ROUTE).agg(
        F.hll_union_agg(own).alias("own"), F.hll_union_agg("customers").alias("week"), F.min("ahead").alias("ahead"))
    return days.where("ahead = 0").select(
        "day", *ROUTE, F.hll_sketch_estimate("own").alias("customers_day"), F.hll_sketch_estimate("week").alias("customers_7d"))
