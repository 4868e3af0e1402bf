"""Feed jobs against plain Python over small rows and the recorded tables.

Bookings and flights staged here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators import bookings as bk
from contrail.operators.flights import eligible_flights
from contrail.operators.route_network import airport_importance
from contrail.plans import bookings, delay_model, flights
from contrail.schemas import  FLIGHT_FIELDS

HOUR = dt.timedelta(hours=1)


def test_delay_risk_depends_on_the_schedule_alone(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.01/flight_rows.parquet")
    scores = {r["line_id"]: r for r in delay_model.delay_risk_scores(rows, f"{scratch}/model").collect()}
    eligible = eligible_flights(rows)
    labels = {r["line_id"]: r["label"] for r in eligible.where("year = 2008").collect()}
    assert {i: r["label"] for i, r in scores.items()} == labels
    assert all(0 <= r["delay_probability"] <= 1 for r in scores.values())
    share = eligible.where("year = 2007").agg(F.avg("label")).first()[0]
    error = lambda p: np.mean([(p(r) - r["label"]) ** 2 for r in scores.values()])
    assert error(lambda r: r["delay_probability"]) < error(lambda r: share)
    of_2008 = F.trim("year") == "2008"
    changed = rows.withColumns({c: F.when(of_2008 & (F.trim("dep_delay").rlike("^-?[0-9]+$")), F.lit("77")).otherwise(F.col(c))
                                for c in ("dep_delay", "arr_delay", "dep_time", "taxi_out")}
                               ).withColumn("origin", F.when(F.col("line_id") == min(scores), "???").otherwise(F.col("origin")))
    again = {r["line_id"]: r["delay_probability"] for r in delay_model.delay_risk_scores(changed, f"{scratch}/again").collect()}
    assert set(again) == set(scores)
    assert all(math.isclose(p, scores[i]["delay_probability"], abs_tol=1e-9) for i, p in again.items() if i != min(scores))


def test_importance_matches_a_transition_matrix(spark):
    routes = [("A", "B", 5), ("B", "A", 1), ("B", "C", 3), ("C", "C", 2), ("A", "D", 1), ("", "A", 4), ("E", "A", 1)]
    codes = sorted({c for r in routes for c in r[:2]})
    step = np.zeros((len(codes),) * 2)
    for a, b, n in routes:
        step[codes.index(a), codes.index(b)] += n
    leaving = step.sum(1, keepdims=True)
    step = np.where(leaving > 0, 0.85 * step / np.maximum(leaving, 1) + 0.15 / len(codes), 1 / len(codes))
    expected = np.linalg.matrix_power(step, 500)[0]
    table = spark.createDataFrame(routes, "departure_airport string, destination_airport string, num_bookings long")
    found = {r["airport_code"]: r["importance"] for r in airport_importance(table).collect()}
    assert np.allclose([found[c] for c in codes], expected, atol=1e-10) and math.isclose(sum(found.values()), 1)
    assert airport_importance(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_levels_add_up(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/airline_booking_lines.parquet")
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in bk.parse_booking_lines(lines).collect():
        carrier, route = r["carrier_code"], (r["departure_airport"], r["destination_airport"])
        for key in (("carrier_route", carrier, *route), ("carrier", carrier, None, None), ("route", None, *route), ("total", None, None, None)):
            for i, x in enumerate((1, r["nb_passengers"], r["ticket_price"])):
                expected[key][i] += x
    found = bookings.booking_revenue_totals_report(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r)[:4]: list(r)[4:] for r in found} == expected and len(found) == len(expected)
    assert any(key[:2] == ("carrier", "") for key in expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_chains_follow_each_aircraft(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/airline_flight_rows.parquet")
    eligible = {r["line_id"] for r in eligible_flights(rows).select("line_id").collect()}
    once = {}
    for r in rows.where("cancelled = '0'").collect():
        if r["line_id"] in eligible:
            key = tuple(r[c] for c in FLIGHT_FIELDS)
            once[key] = min(once.get(key, r), r, key=lambda x: x["line_id"])
    days = defaultdict(list)
    for r in once.values():
        if r["tail_num"] not in (None, "", "NA", "0"):
            days[r["tail_num"], dt.date(*(int(r[c]) for c in ("year", "month", "day_of_month")))].append(r)
    expected, late_flights = {}, 0
    for (tail, day), own in days.items():
        before = None
        for r in sorted(own, key=lambda r: (int(r["crs_dep_time"]), r["line_id"])):
            late = int(r["dep_delay"]) >= 15
            late_flights += late
            if late:
                if before is None or before["dest"] is None or before["dest"] != r["origin"]:
                    start = r["line_id"]
                    expected[start] = [r["unique_carrier"], tail, day, r["origin"], 0, 0]
                expected[start][4] += 1
                expected[start][5] += int(r["dep_delay"])
            before = r if late else None
    found = flights.aircraft_delay_chains_report(spark, f"{data_root}/{folder}").collect()
    assert {r["line_id"]: list(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert sum(r["late_flights"] for r in found) == late_flights
