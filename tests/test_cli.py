"""Command-line jobs over raw files.

All booking lines, airports, flights and prediction lines here are made up for
the tests.
"""

from __future__ import annotations

import bz2
import os
import random

import pytest

from contrail.cli import main
from contrail.schemas import FLIGHT_FIELDS


def test_rank_routes_from_text_files(spark, scratch):
    src = os.path.join(scratch, "bookings")
    os.makedirs(src)
    with open(os.path.join(src, "part1.csv"), "w") as f:
        for dep, dest, n in (("OSL", "KEF", 3), ("TLL", "RIX", 2), ("BRU", "SXB", 2)):
            for i in range(n):
                f.write(f"{i},20230611-074512,QX,9020,55301,CHILD,{dep},{dest},20230702,"
                        f"20230716,1,99\n")
        f.write("short,line\n")
    with pytest.raises(Exception, match="field_count"):
        main(["rank-routes", src, os.path.join(scratch, "failed")])
    assert main(["rank-routes", src, os.path.join(scratch, "out"), "--mode", "drop"]) == 0
    assert [r.value for r in spark.read.text(os.path.join(scratch, "out")).collect()] == [
        "((OSL,KEF),3)", "((BRU,SXB),2)", "((TLL,RIX),2)"]
    assert main(["rank-routes", src, os.path.join(scratch, "sql"), "--sql",
                 "--mode", "drop"]) == 0
    assert spark.read.text(os.path.join(scratch, "sql")).first().value == "[OSL,KEF,3]"


def flight_line(rng, year, origin):
    hour = rng.randint(5, 22)
    delay = rng.randint(-10, 10) + 3 * (hour - 12)
    values = {"year": str(year), "month": str(rng.randint(1, 12)),
              "day_of_month": str(rng.randint(1, 28)), "day_of_week": str(rng.randint(1, 7)),
              "crs_dep_time": str(hour * 100 + 5), "flight_num": str(rng.randint(1, 999)),
              "dep_delay": str(delay), "origin": origin, "dest": "LGA",
              "distance": str(rng.randint(200, 2500)), "cancelled": "0", "diverted": "0"}
    return ",".join(values.get(name, "NA") for name in FLIGHT_FIELDS)


def test_train_and_holdout_jobs_from_csv(spark, scratch):
    rng = random.Random(3)
    src = os.path.join(scratch, "flights")
    os.makedirs(src)
    header = ",".join(name.title() for name in FLIGHT_FIELDS)
    with open(os.path.join(src, "2007.csv"), "w") as f:
        f.write(header + "\n")
        for _ in range(150):
            f.write(flight_line(rng, 2007, rng.choice(["ORD", "SFO"])) + "\n")
    with bz2.open(os.path.join(src, "2008.csv.bz2"), "wt") as f:
        for _ in range(100):
            f.write(flight_line(rng, 2008, rng.choice(["ORD", "SFO"])) + "\n")
    model, metrics = os.path.join(scratch, "model"), os.path.join(scratch, "metrics")
    assert main(["train-delay-model", src, model, metrics]) == 0
    line = spark.read.text(metrics).first().value
    assert line.startswith("precision = ") and ", accuracy = " in line
    assert spark.read.parquet(model).count() == 6
    assert main(["holdout-delay-model", src, "--origin", "ORD"]) == 0
    predictions = os.path.join(scratch, "predictions")
    for _ in range(2):  # the second start finds nothing new
        assert main(["score-stream", src, model, predictions, "--once"]) == 0
    lines = [r.value for r in spark.read.text(os.path.join(predictions, "lines")).collect()]
    assert len(lines) == 250
    assert all(":prediction for delay= " in line for line in lines)
    per_file = os.path.join(scratch, "per-file")
    assert main(["score-stream", src, model, per_file, "--per-file-scaling", "--once"]) == 0
    scored = spark.read.text(os.path.join(per_file, "lines")).groupBy("feed_file").count().collect()
    assert {r["feed_file"]: r["count"] for r in scored} == {"2007.csv": 150, "2008.csv.bz2": 100}
