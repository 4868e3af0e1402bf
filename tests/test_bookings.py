"""Booking parsing, quarantine, route counts, ranking, lookups and tokens.

All booking lines, airports, flights and prediction lines here are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from contrail.operators import bookings as bk
from contrail.plans.bookings import rank_booking_routes, rank_booking_routes_sql, \
    write_booking_summaries

T0 = dt.datetime(2026, 5, 4, 10, 0, 0)


def lines(spark, values):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=30 * i), v) for i, v in enumerate(values)],
        "line_id bigint, arrived_at timestamp, value string")


GOOD = "8817,20230611-074512,QX,9020,55301,CHILD,OSL,KEF,20230702,20230716,4,312.5"


def test_parse_keeps_well_formed_and_types_fields(spark):
    df = lines(spark, [
        GOOD,
        "2,20230611-074512,QX,9020,55301,ADULT,OSL,KEF,20230702,20230716, 2 ,0.125,EXTRA",
        "3,20230230-074512,QX,1,1,ADULT,osL, KEF,2023,,+3,10.135",
        "4,20230611-074512,QX,1,1,ADULT,OSL,KEF,20230702,20230716,1",
        "", ",,,", "5,x,AF,1,1,ADULT,OSL,KEF,20230702,20230716,two,10",
        "6,x,AF,1,1,ADULT,OSL,KEF,20230702,20230716,2,N/A",
    ])
    out = {r["line_id"]: r for r in bk.parse_booking_lines(df).collect()}
    assert sorted(out) == [0, 1, 2]
    assert out[0]["booking_ts"] == dt.datetime(2023, 6, 11, 7, 45, 12)
    assert out[0]["departure_date"] == dt.date(2023, 7, 2)
    assert out[0]["ticket_price"] == Decimal("312.50")
    assert out[1]["nb_passengers"] == 2 and out[1]["ticket_price"] == Decimal("0.13")
    assert out[2]["booking_ts"] is None and out[2]["departure_date"] is None
    assert out[2]["return_date"] is None
    assert out[2]["departure_airport"] == "osL" and out[2]["destination_airport"] == " KEF"
    assert out[2]["nb_passengers"] == 3 and out[2]["ticket_price"] == Decimal("10.14")


def test_quarantine_reasons_and_disjoint_cover(spark):
    values = [GOOD, "a,b", "", ",,,",
              "5,x,AF,1,1,ADULT,OSL,KEF,20230702,20230716,two,10",
              "6,x,AF,1,1,ADULT,OSL,KEF,20230702,20230716,2,N/A",
              "7,x,AF,1,1,ADULT,OSL,KEF,20230702,20230716,2,1.",
              "ligne libre, sans champs, Ünïcode"]  # made-up junk lines for the test
    df = lines(spark, values)
    bad = {r["line_id"]: r["reason"] for r in bk.booking_quarantine(df).collect()}
    assert bad == {1: "field_count", 2: "field_count", 3: "field_count",
                   4: "nb_passengers", 5: "ticket_price", 6: "ticket_price",
                   7: "field_count"}
    good = {r["line_id"] for r in bk.parse_booking_lines(df).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == set(range(len(values)))


def test_strict_mode_fails_on_a_bad_line(spark):
    df = lines(spark, [GOOD, "1,2,3"])
    with pytest.raises(Exception, match="field_count"):
        bk.parse_booking_lines(df, mode="strict").collect()
    assert bk.parse_booking_lines(lines(spark, [GOOD]), mode="strict").count() == 1


def test_route_counts_keep_direction_repeats_and_exact_codes(spark):
    rows = [GOOD, GOOD, GOOD.replace("OSL,KEF", "KEF,OSL"), GOOD.replace("OSL,KEF", "osl,KEF")]
    counts = {(r[0], r[1]): r[2] for r in bk.route_counts(
        bk.parse_booking_lines(lines(spark, rows))).collect()}
    assert counts == {("OSL", "KEF"): 2, ("KEF", "OSL"): 1, ("osl", "KEF"): 1}


def test_rank_routes_orders_ties_by_codes(spark):
    counts = spark.createDataFrame(
        [("OSL", "AES", 1), ("TLL", "RIX", 4), ("ARN", "HEL", 4), ("OSL", "KEF", 9), ("ARN", "BGO", 4)],
        "departure_airport string, destination_airport string, num_bookings bigint")
    ranked = sorted(bk.rank_routes(counts).collect(), key=lambda r: r["position"])
    assert [(r["departure_airport"], r["destination_airport"]) for r in ranked] == [
        ("OSL", "KEF"), ("ARN", "BGO"), ("ARN", "HEL"), ("TLL", "RIX"), ("OSL", "AES")]
    assert [r["position"] for r in ranked] == list(range(1, 6))


def test_ranking_jobs_write_text_in_rank_order(spark, scratch):
    rows = [GOOD] * 3 + [GOOD.replace("OSL,KEF", "TLL,RIX")] * 2 + ["bad"]
    ranked = rank_booking_routes(spark, lines(spark, rows), f"{scratch}/rdd")
    assert ranked.count() == 2
    text = [r.value for r in spark.read.text(f"{scratch}/rdd").collect()]
    assert text == ["((OSL,KEF),3)", "((TLL,RIX),2)"]
    with pytest.raises(Exception):
        rank_booking_routes(spark, lines(spark, rows), f"{scratch}/rdd")
    sql_ranked = rank_booking_routes_sql(spark, lines(spark, rows), f"{scratch}/sql")
    assert sorted(sql_ranked.collect()) == sorted(ranked.collect())
    assert [r.value for r in spark.read.text(f"{scratch}/sql").collect()] == [
        "[OSL,KEF,3]", "[TLL,RIX,2]"]


def airport_rows(spark):
    return spark.createDataFrame(
        [Row("OSL", "Gardermoen", "OSLO", "North"),
         Row("KEF", "Keflavik", "REYKJAVIK", "North"),
         Row("AES", "Downtown", "REYKJAVIK", "North"),
         Row("AES", "Downtown", "REYKJAVIK", "North"),
         Row("XYZ", "Other", "ZETA", "Nowhere"),
         Row("XYZ", "Other", "ALPHA", "Nowhere"),
         Row("NUL", "No city", None, "Nowhere")],
        "airport_code string, airport_name string, city string, country string")


def test_token_counts_sum_to_all_tokens(spark):
    df = lines(spark, ["a,b", "a,,", ",,", "", "A"])
    counts = {r["token"]: r["n"] for r in bk.token_counts(df.select("value")).collect()}
    assert counts == {"a": 2, "b": 1, "": 1, "A": 1}


def test_summary_tables_are_written_once_each(spark, scratch):
    rows = [GOOD, GOOD.replace("OSL,KEF", "OSL,AES"), GOOD.replace(",QX,", ",ZK,"), "bad"]
    out = {r[0]: r[1] for r in write_booking_summaries(
        spark, lines(spark, rows), airport_rows(spark), scratch).collect()}
    assert out == {"city_pairs": 1, "segments": 2, "carriers": 2}
    segments = spark.read.parquet(f"{scratch}/segments")
    assert dict(((r[0], r[1]), r[3]) for r in segments.collect())[("OSL", "KEF")] == \
        Decimal("625.00")
