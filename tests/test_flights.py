"""Flight parsing, eligibility, calendar, quotas and raw file readers.

All booking lines, airports, flights and prediction lines here are made up for
the tests.
"""

from __future__ import annotations

import bz2
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail.functions.calendar import departure_hour, holiday_distance
from contrail.operators import flights as fl
from contrail.schemas import FLIGHT_FIELDS, FLIGHT_ROW_SCHEMA
from contrail.sources.files import flight_csv


def flight(line_id, src="f1.csv", **fields):
    base = {"year": "2007", "month": "1", "day_of_month": "15", "day_of_week": "1",
            "crs_dep_time": "930", "flight_num": "80", "dep_delay": "3", "origin": "ORD",
            "dest": "LGA", "distance": "733", "cancelled": "0", "diverted": "0"}
    base.update(fields)
    return (line_id, src) + tuple(base.get(name, "NA") for name in FLIGHT_FIELDS)


def frame(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_ROW_SCHEMA)


@pytest.mark.parametrize("day,expected", [
    ("2007-01-01", 0), ("2007-01-08", 7), ("2007-04-09", 49), ("2007-12-30", 2),
    ("2008-02-29", 11), ("2008-12-31", 6), ("2009-01-10", 16), ("1995-01-01", 3000),
    (None, None)])
def test_holiday_distance(spark, day, expected):
    df = spark.createDataFrame([(day,)], "d string").selectExpr("CAST(d AS DATE) AS d")
    assert df.select(holiday_distance(df.d).alias("h")).first()["h"] == expected


@pytest.mark.parametrize("hhmm,hour", [(5, 0), (930, 9), (2359, 23), (2400, 24)])
def test_departure_hour(spark, hhmm, hour):
    df = spark.createDataFrame([(hhmm,)], "t int")
    assert df.select(departure_hour(df.t).alias("h")).first()["h"] == hour


def test_eligibility_labels_and_drops(spark):
    rows = [
        flight(0, dep_delay="14"), flight(1, dep_delay="15"), flight(2, dep_delay=" 16"),
        flight(3, dep_delay="-1"),
        flight(4, **{name: name.title().replace("_", "") for name in ("year",)},
               month="Month"),                      # header line in mid-file
        flight(5, cancelled="1", dep_delay="NA"),   # cancelled, delay NA
        flight(6, cancelled="NA"), flight(7, crs_dep_time="9:30"),
        flight(8, year="2007", month="2", day_of_month="30"),  # no such date
        flight(9, diverted="1"), flight(10, distance="NA"), flight(11, month=""),
        flight(12, cancelled=" 0"),
    ]
    rows[4] = flight(4, year="Year", month="Month")
    out = {r["line_id"]: r for r in fl.flight_features(frame(spark, rows)).collect()}
    assert sorted(out) == [0, 1, 2, 3, 9]
    assert [out[i]["label"] for i in (0, 1, 2, 3)] == [0.0, 1.0, 1.0, 0.0]
    assert out[2]["dep_delay"] == 16 and out[3]["dep_delay"] == -1
    assert out[0]["dep_hour"] == 9.0 and out[0]["holiday_days"] == 0.0
    kept = fl.sentinel_delay_counts(fl.flight_features(frame(spark, rows))).first()
    assert (kept["kept"], kept["dropped"]) == (4, 1)
    assert fl.drop_sentinel_delay(fl.flight_features(frame(spark, rows))).count() == 4


def test_parse_flight_rows_types_and_keeps_bad_values(spark):
    rows = [flight(0, crs_dep_time="9:30", origin="NA", dest="", dep_delay=" 7"),
            flight(1, year="Year"), flight(2, year=None, cancelled=None)]
    out = {r["line_id"]: r for r in fl.parse_flight_rows(frame(spark, rows)).collect()}
    assert sorted(out) == [0, 2]
    assert out[0]["crs_dep_time"] is None and out[0]["origin"] is None
    assert out[0]["dest"] is None and out[0]["dep_delay"] == 7
    assert out[2]["year"] is None and out[2]["cancelled"] is None


def test_operated_counts_and_file_intake(spark):
    rows = [flight(0), flight(1, cancelled="1"), flight(2, cancelled="NA"),
            flight(3, year="Year"), flight(4, origin=None, cancelled=None),
            flight(5, src="_hidden.csv"), flight(6, src=".tmp.csv"),
            flight(7, src="f2.csv._COPYING_"), flight(8, src="f3.csv.bz2", year="Year")]
    counts = {r[0]: tuple(r[1:]) for r in fl.operated_counts(frame(spark, rows)).collect()}
    assert counts == {"ORD": (4, 1, 1), None: (0, 0, 1)}
    intake = {r[0]: tuple(r[1:]) for r in fl.file_intake(frame(spark, rows)).collect()}
    assert intake == {"f1.csv": (4, 1), "f3.csv.bz2": (0, 1)}


def test_quota_sample_cutoff_and_short_supply(spark):
    rows = [flight(i, origin="ORD" if i in (1, 3, 6, 9) else "LGA") for i in range(12)]
    rows[3] = flight(3, origin="ORD", cancelled="1")
    out = sorted(tuple(r) for r in fl.quota_sample(frame(spark, rows), "ORD", 2, 3).collect())
    assert out == [(0, "other"), (1, "match"), (2, "other"), (3, "other"), (6, "match")]
    few = sorted(tuple(r) for r in fl.quota_sample(frame(spark, rows), "ORD", 5, 2).collect())
    assert few == [(0, "other"), (1, "match"), (2, "other"), (6, "match"), (9, "match")]


def test_flight_csv_reads_plain_and_bzip2_with_headers(spark, scratch):
    header = ",".join(name.title() for name in FLIGHT_FIELDS)
    def line(num, quoted=False):
        values = ["2007", "1", "15", "1", "935", "930", "1200", "1155", "AA",
                  f'"{num},9"' if quoted else str(num), "N1", "NA", "NA", "NA", "5", "5",
                  "ORD", "LGA", "733", "NA", "NA", "0", "", "0", "NA", "NA", "NA", "NA", "NA"]
        return ",".join(values)
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("Year" + header[4:] + "\n" + line(1) + "\n" + line(2, quoted=True) + "\n")
    with bz2.open(os.path.join(scratch, "b.csv.bz2"), "wt") as f:
        f.write(line(3) + "\n" + "Year" + header[4:] + "\n")
    with open(os.path.join(scratch, "_skip.csv"), "w") as f:
        f.write(line(4) + "\n")
    rows = flight_csv(spark, scratch)
    assert rows.count() == 5
    numbered = rows.withColumn("line_id", F.monotonically_increasing_id())
    features = fl.eligible_flights(numbered, ("flight_num", "src_file"))
    got = sorted((r["flight_num"], r["src_file"]) for r in features.collect())
    assert got == [("1", "a.csv"), ("2,9", "a.csv"), ("3", "b.csv.bz2")]


def test_flight_date_must_be_real(spark):
    from contrail.functions.parsing import calendar_date
    df = spark.createDataFrame([(2008, 2, 29), (2007, 2, 29), (2007, 13, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(calendar_date(df.y, df.m, df.d)).collect()]
    assert got == [dt.date(2008, 2, 29), None, None]


def test_flight_date_key(spark):
    from contrail.functions.calendar import flight_date_key
    df = spark.createDataFrame([(2007, 1, 5), (2008, 12, 31)], "y int, m int, d int")
    assert [r[0] for r in df.select(flight_date_key(df.y, df.m, df.d)).collect()] == [
        "20070105", "20081231"]
