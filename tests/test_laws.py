"""Invariants between jobs, checked on the tables with nulls and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from contrail.operators.flights import not_header, visible_file
from contrail.plans import delay_model, flights, prediction_log
from contrail.sources import tables


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_flight_laws(spark, odd):
    rows = tables.flight_rows(spark, odd)
    data_rows = rows.where(not_header()).count()
    counts = flights.operated_flight_counts_report(spark, odd)
    assert total(counts, "operated") + total(counts, "cancelled") + total(counts, "other") == \
        data_rows
    assert flights.parse_flight_rows_report(spark, odd).count() == data_rows
    intake = flights.watched_file_intake_report(spark, odd)
    visible = rows.where(visible_file(F.col("src_file"))).count()
    assert total(intake, "data_lines") + total(intake, "header_lines") == visible
    eligible = flights.flight_features_report(spark, odd).count()
    for job in (flights.delay_rate_by_hour_report, flights.delay_rate_by_weekday_report,
                flights.delay_rate_by_holiday_distance_report, flights.route_delay_rates_report):
        assert total(job(spark, odd), "flights") == eligible
    sentinel = flights.drop_sentinel_delay_report(spark, odd).first()
    assert sentinel["kept"] + sentinel["dropped"] == eligible
    split = delay_model.train_test_split_report(spark, odd)
    assert split.count() == eligible == split.select("line_id").distinct().count()
    share = split.where("split = 'train'").count() / eligible
    assert abs(share - 0.6) <= 3 * (0.24 / eligible) ** 0.5
    z = flights.standardize_features_report(spark, odd)
    means = z.agg(*[F.avg(c) for c in z.columns if c.startswith("z_")]).first()
    assert all(abs(m) < 1e-9 for m in means)


def test_prediction_log_laws(spark, odd):
    overall = prediction_log.confusion_matrix_report(spark, odd).first()
    for job in (prediction_log.prediction_log_batch_metrics_report,
                prediction_log.prediction_log_origin_metrics_report):
        per = job(spark, odd)
        assert [total(per, c) for c in ("tp", "tn", "fp", "fn")] == \
            [overall.tp, overall.tn, overall.fp, overall.fn]
    assert overall.total == overall.tp + overall.tn + overall.fp + overall.fn
