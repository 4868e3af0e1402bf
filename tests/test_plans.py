"""Physical plans: built-in expressions only, pushed filters, pruned scans."""

from __future__ import annotations

import pytest

from contrail.plans import bookings, flights, prediction_log

BATCH_JOBS = [
    bookings.parse_booking_lines_report, bookings.route_counts_report,
    bookings.route_counts_with_cities_report, bookings.unknown_airport_codes_report,
    bookings.token_counts_report, bookings.price_per_segment_report,
    flights.flight_features_report, flights.parse_flight_rows_report,
    flights.delay_rate_by_hour_report, flights.route_delay_rates_report,
    flights.quota_sample_report, flights.holiday_distance_report,
    prediction_log.prediction_log_origin_metrics_report,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in text


def test_flight_filters_reach_the_scan_and_columns_are_pruned(spark, small_dir):
    df = flights.delay_rate_by_hour_report(spark, small_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [Not(EqualNullSafe(year,Year)), EqualNullSafe(cancelled,0)]" in text
    scan_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("origin", "dest", "tail_num", "arr_delay", "flight_num"):
        assert unused not in scan_schema


def test_booking_counts_read_only_the_line(spark, small_dir):
    text = plan_text(bookings.route_counts_report(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in text


def test_airport_lookup_is_broadcast_after_counting(spark, small_dir):
    df = bookings.route_counts_with_cities_report(spark, small_dir)
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert text.index("HashAggregate") > 0
