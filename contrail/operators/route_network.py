"""How central airports are in the network of booked routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import kept_table

FOLLOWED = 0.85
SETTLED = 1e-11
STEPS = 5  # steps of the walk between two looks at what has changed


def airport_importance(counts: DataFrame) -> DataFrame:
    """``(airport_code, importance)`` for every code in route ``counts``.

    Importance is the share of time that an endless walk spends at an airport. Each
    step follows a route from the present airport, chosen by its bookings, or with
    probability 0.15 jumps to any airport, as it always does where no route departs.
    Importances sum to 1. The walk's shares are followed step by step until they
    settle; each step is a join of one row per route.
    """
    routes = counts.select(F.col("departure_airport").alias("start"), F.col("destination_airport").alias("end"), "num_bookings")
    leaving = routes.groupBy("start").agg(F.sum("num_bookings").alias("leaving"))
    routes = kept_table(routes.join(leaving, "start").select(
        "start", "end", (F.col("num_bookings") / F.col("leaving")).alias("share")), "route-shares")
    codes = kept_table(routes.select(F.explode(F.array("start", "end")).alias("airport_code")).distinct(), "airport-codes")

    def followed(visits: DataFrame) -> DataFrame:
        """One step: everyone begins once at each airport, and some go on along the routes."""
        arrived = (routes.join(visits.withColumnRenamed("airport_code", "start"), "start")
                   .groupBy(F.col("end").alias("airport_code")).agg(F.sum(F.col("visits") * F.col("share")).alias("arrived")))
        return codes.join(arrived, "airport_code", "left").select(
            "airport_code", (1.0 + FOLLOWED * F.coalesce("arrived", F.lit(0.0))).alias("visits"))

    # Walks end where they would jump. As jumps lead to any airport alike, the visits of
    # walks that begin once everywhere have the same shares as those of the endless walk.
    visits = codes.select("airport_code", F.lit(1.0).alias("visits"))
    total, change = visits.count(), 1.0
    while total and change > SETTLED:
        after = visits
        for _ in range(STEPS):
            after = followed(after)
        after = kept_table(after.join(visits.withColumnRenamed("visits", "before"), "airport_code"), "airport-visits")
        whole = after.agg(F.sum("visits")).first()[0]
        change = after.agg(F.sum(F.abs(F.col("visits") / whole - F.col("before") / total))).first()[0]
        visits, total = after.drop("before"), whole
    return visits.select("airport_code", (F.col("visits") / (total or 1.0)).alias("importance"))
