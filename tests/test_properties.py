"""Generated lines checked against brute-force statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from contrail.operators import bookings as bk

ALPHABET = st.sampled_from(list("ab ,,,,09+-.Ü\t"))
LINES = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=60)


def tokens_brute_force(line: str) -> list[str]:
    """Split at commas, drop trailing empty pieces; an empty line is one piece."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def check_brute_force(line: str) -> str | None:
    fields = line.split(",")
    if len(fields) < 12:
        return "field_count"
    if not re.fullmatch(r"[+-]?[0-9]+", fields[10].strip(" ")):
        return "nb_passengers"
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", fields[11].strip(" ")):
        return "ticket_price"
    return None


BOOKING_PIECE = st.sampled_from(["1", " 2 ", "+3", "-4", "two", "", "1.5", "1.", " 7.25",
                                 "N/A", "NCE", "ab", "20260504-101010", "\t5", "5\n", " ",
                                 "+", ".5", "1 2", "Ü"])
BOOKING_LINES = st.lists(st.lists(BOOKING_PIECE, min_size=0, max_size=14).map(",".join),
                         min_size=1, max_size=60)


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(BOOKING_LINES)
def test_booking_checks_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)],
                               "line_id bigint, value string")
    bad = {r["line_id"]: r["reason"] for r in bk.booking_quarantine(df).collect()}
    good = {r["line_id"] for r in bk.parse_booking_lines(df).collect()}
    expected = {i: check_brute_force(v) for i, v in enumerate(lines)}
    assert bad == {i: r for i, r in expected.items() if r is not None}
    assert good == {i for i, r in expected.items() if r is None}
