"""The chance of a delay from what is known before departure.

The model starts from the overall share of delayed flights and adds one effect per
value of each field: by how much flights with this value are delayed more often than
the fields before it explain. Every effect is pulled towards zero by an amount that
the data decide: the less a field's values differ beyond chance, and the fewer flights
a value has, the smaller its effect. Fields with thousands of values, such as tail
numbers, so add no noise, and values never seen in training have no effect.

A fitted model is a table of effects. It is joined to the flights to be scored, so it
may be as large as it needs to be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.flights import eligible_flights

KEPT = ("unique_carrier", "flight_num", "tail_num", "origin", "dest")


def _fields() -> dict[str, Column]:
    """What effects are fitted for, coarse fields first."""
    return {"hour": F.col("dep_hour"), "month": F.col("month"), "weekday": F.col("day_of_week"),
            "holiday": F.least("holiday_days", F.lit(30.0)), "carrier": F.col("unique_carrier"), "origin": F.col("origin"),
            "destination": F.col("dest"), "route": F.concat_ws(" ", "origin", "dest"),
            "flight": F.concat_ws(" ", "unique_carrier", "flight_num"), "aircraft": F.col("tail_num")}


def risk_fields(rows: DataFrame) -> DataFrame:
    """``line_id``, ``year``, the model's fields as text, and ``label``, for eligible flights."""
    fields = [F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in _fields().items()]
    return eligible_flights(rows, KEPT).select("line_id", "year", *fields, "label")


def fit_delay_risk(flights: DataFrame) -> DataFrame:
    """``(field, value, effect)``; the overall share is the effect of field ``all``."""
    start = flights.agg(F.coalesce(F.avg("label"), F.lit(0.5)).alias("effect"))
    share = start.first()["effect"]
    effects = [start.select(F.lit("all").alias("field"), F.lit("").alias("value"), "effect")]
    rows = flights.select(*_fields(), (F.col("label") - share).alias("unexplained")).checkpoint(eager=True)
    for field in _fields():
        values = rows.groupBy(F.col(field).alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("unexplained").alias("total"), F.sum(F.col("unexplained") ** 2).alias("squares")) \
            .checkpoint(eager=True)
        whole = values.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"), F.sum("squares").alias("squares"),
                           F.sum(F.col("total") ** 2 / F.col("n")).alias("between"), F.sum(F.col("n") * F.col("n")).alias("n2")).first()
        if not whole["n"] or whole["values"] < 2 or whole["n"] <= whole["values"]:
            continue
        within = (whole["squares"] - whole["between"]) / (whole["n"] - whole["values"])
        differing = (whole["between"] - (whole["values"] - 1) * within) / (whole["n"] - whole["n2"] / whole["n"])
        if differing <= 0:  # the values differ no more than chance makes them
            continue
        own = values.select(F.lit(field).alias("field"), "value", (F.col("total") / (F.col("n") + within / differing)).alias("effect"))
        effects.append(own)
        rows = (rows.join(own.select(F.col("value").alias(field), "effect"), field)
                .withColumn("unexplained", F.col("unexplained") - F.col("effect")).drop("effect").checkpoint(eager=True))
    return reduce(DataFrame.unionByName, effects)


def delay_risk(flights: DataFrame, effects: DataFrame) -> DataFrame:
    """``flights`` (as from ``risk_fields``) with ``delay_probability``."""
    found = {r["field"]: r["effect"] for r in effects.groupBy("field").agg(F.max("effect").alias("effect")).collect()}
    total = F.lit(found.pop("all"))
    for field in sorted(found):
        own = effects.where(F.col("field") == field).select(F.col("value").alias(field), F.col("effect").alias(f"_{field}"))
        flights = flights.join(own, field, "left")
        total = total + F.coalesce(f"_{field}", F.lit(0.0))
    return flights.withColumn("delay_probability", F.greatest(F.lit(0.0), F.least(F.lit(1.0), total)))
