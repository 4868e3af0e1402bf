"""Booking feed operators: validation, typing, route counts and summaries.

A booking line is well-formed when it has at least 12 comma-separated fields
(no quoting; pieces past the twelfth are ignored), field 11 is an integer and
field 12 a decimal number after trimming spaces. Drop mode skips other lines
(and ``booking_quarantine`` lists them); strict mode fails the job on the
first one. Dates never make a line bad: an unreadable date becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.parsing import (comma_fields, compact_date,
                                        compact_timestamp, decimal_text,
                                        field, int_text, is_decimal_text,
                                        is_int_text)
from contrail.functions.text import comma_tokens
from contrail.schemas import BOOKING_FIELDS
from contrail.session import checkpoint_root

MODES = ("drop", "strict")

# A well-formed line as one pattern over the whole line: ten comma-free fields,
# field 11 an optionally signed integer and field 12 a decimal number (both
# between optional spaces), then the end of the line or more fields. Testing it
# costs one pass over the line; the line is split once, afterwards.
WELL_FORMED_LINE = (r"(?s)^(?:[^,]*,){10} *[+-]?[0-9]+ *, *[0-9]+(?:\.[0-9]+)? *"
                    r"(?:,.*)?\z")


def booking_check(fields: Column) -> Column:
    """The first failed check of a split booking line, or NULL when it passes."""
    return (F.when(F.size(fields) < 12, F.lit("field_count"))
            .when(~is_int_text(field(fields, 10), allow_plus=True), F.lit("nb_passengers"))
            .when(~is_decimal_text(field(fields, 11)), F.lit("ticket_price")))


def _well_formed(lines: DataFrame, mode: str) -> DataFrame:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    ok = F.coalesce(F.col("value").rlike(WELL_FORMED_LINE), F.lit(False))
    if mode == "drop":
        return lines.where(ok)
    # Strict mode: the first bad line a task meets fails the job with its reason.
    failure = F.when(
        ~ok, F.raise_error(F.concat(F.lit("bad booking line ("),
                                    booking_check(comma_fields(F.col("value"))),
                                    F.lit("): "), F.col("value"))))
    return lines.where(failure.isNull())


def _typed_fields(fields: Column) -> list[Column]:
    text = {name: field(fields, i) for i, name in enumerate(BOOKING_FIELDS)}
    typed = []
    for name in BOOKING_FIELDS:
        if name == "booking_ts":
            typed.append(compact_timestamp(text[name]).alias(name))
        elif name in ("departure_date", "return_date"):
            typed.append(compact_date(text[name]).alias(name))
        elif name == "nb_passengers":
            typed.append(int_text(text[name], allow_plus=True).alias(name))
        elif name == "ticket_price":
            typed.append(decimal_text(text[name], 12, 2).alias(name))
        else:
            typed.append(text[name].alias(name))
    return typed


def parse_booking_lines(lines: DataFrame, mode: str = "drop",
                        keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed bookings, one row per well-formed line.

    ``keep`` names input columns carried through (the line id by default; a
    stream adds its arrival time). Strings are kept as written.
    """
    split = _well_formed(lines, mode).select(*keep, comma_fields(F.col("value")).alias("_fields"))
    return split.select(*[F.col(c) for c in keep], *_typed_fields(F.col("_fields")))


def parse_json_bookings(documents: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Typed bookings from JSON documents, one row per well-formed ``value``.

    A value must be one complete JSON object whose top-level passengers and price are
    numbers, or texts that hold them. Its other fields may be missing; nested
    objects and further fields are not looked at. Other values give no row.
    """
    # A reader stops at the end of the first value it finds. Inside a list, and with
    # something after it, text that follows an object makes the list invalid.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(", true]")))
    documents = documents.select(*keep, parsed.alias("_parsed")).where(
        F.coalesce(F.try_variant_get("_parsed", "$[1]", "boolean"), F.lit(False)))
    fields = F.array(*[F.try_variant_get("_parsed", f"$[0].{name}", "string") for name in BOOKING_FIELDS])
    split = documents.select(*keep, fields.alias("_fields")).where(booking_check(F.col("_fields")).isNull())
    return split.select(*keep, *_typed_fields(F.col("_fields")))


def booking_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, unchanged, with the first failed check.

    The whole-line pattern picks the bad lines; only those are split to name
    the check they fail.
    """
    bad = lines.where(~F.coalesce(F.col("value").rlike(WELL_FORMED_LINE), F.lit(False)))
    return bad.select("line_id", "value",
                      booking_check(comma_fields(F.col("value"))).alias("reason"))


def route_counts(bookings: DataFrame) -> DataFrame:
    """Well-formed lines per directed route; codes compared exactly as written."""
    return (bookings.groupBy("departure_airport", "destination_airport")
            .agg(F.count(F.lit(1)).alias("num_bookings")))


def rank_routes(counts: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank by count descending, then by codes.

    A single global window would pull every route into one task. Instead the
    rank is assembled from three bounded parts: routes with a higher count
    (one row per distinct count), routes with the same count and a smaller
    departure code (one row per count and departure code), and the position
    within the same count and departure code (at most one row per
    destination code). Every window below is partitioned or runs over a table
    whose size is bounded by the number of distinct counts or airports.
    """
    levels = counts.groupBy("num_bookings").agg(F.count(F.lit(1)).alias("_level_size"))
    higher = F.sum("_level_size").over(
        _window_desc("num_bookings")) - F.col("_level_size")
    levels = levels.select("num_bookings", higher.alias("_before_level"))

    by_dep = counts.groupBy("num_bookings", "departure_airport") \
        .agg(F.count(F.lit(1)).alias("_dep_size"))
    w_dep = (Window.partitionBy("num_bookings").orderBy("departure_airport")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_dep = by_dep.select("num_bookings", "departure_airport",
                           (F.sum("_dep_size").over(w_dep) - F.col("_dep_size"))
                           .alias("_before_dep"))

    w_dest = Window.partitionBy("num_bookings", "departure_airport") \
        .orderBy("destination_airport")
    ranked = (counts.withColumn("_in_dep", F.row_number().over(w_dest))
              .join(by_dep, ["num_bookings", "departure_airport"])
              .join(levels, ["num_bookings"]))
    position = (F.col("_before_level") + F.col("_before_dep") + F.col("_in_dep")).cast("int")
    return ranked.select(position.alias("position"), "departure_airport",
                         "destination_airport", "num_bookings")


def _window_desc(col: str):
    return (Window.orderBy(F.col(col).desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def format_route_tuple(ranked: DataFrame) -> DataFrame:
    """One text line per route, ``((DEP,DEST),N)``, with its position."""
    return ranked.select("position", F.format_string(
        "((%s,%s),%d)", "departure_airport", "destination_airport",
        "num_bookings").alias("value"))


def format_route_row(ranked: DataFrame) -> DataFrame:
    """One text line per route, ``[DEP,DEST,N]``, with its position."""
    return ranked.select("position", F.format_string(
        "[%s,%s,%d]", "departure_airport", "destination_airport",
        "num_bookings").alias("value"))


def price_per_segment(bookings: DataFrame) -> DataFrame:
    """Bookings and total ticket price per directed route segment."""
    return (bookings.groupBy("departure_airport", "destination_airport")
            .agg(F.count(F.lit(1)).alias("num_bookings"),
                 F.sum("ticket_price").cast("decimal(22,2)").alias("total_price")))


def passengers_per_route(bookings: DataFrame) -> DataFrame:
    """Bookings and passengers per directed route (well-formed lines)."""
    return (bookings.groupBy("departure_airport", "destination_airport")
            .agg(F.count(F.lit(1)).alias("num_bookings"),
                 F.sum("nb_passengers").cast("bigint").alias("passengers")))


def carrier_counts(bookings: DataFrame) -> DataFrame:
    """Well-formed lines per carrier code as written."""
    return bookings.groupBy("carrier_code").agg(F.count(F.lit(1)).alias("num_bookings"))


def carrier_route_counts(bookings: DataFrame) -> DataFrame:
    """Well-formed lines per carrier and directed route, all codes as written."""
    return (bookings.groupBy("carrier_code", "departure_airport", "destination_airport")
            .agg(F.count(F.lit(1)).alias("num_bookings")))


def booking_revenue_totals(bookings: DataFrame) -> DataFrame:
    """Bookings, passengers and revenue per airline and route, per airline, per
    route and overall.

    ``level`` says what a row sums up, as an empty code is a code like any other. The
    bookings are summed once per airline and route; all levels come from those sums.
    """
    route = ["departure_airport", "destination_airport"]
    keys = ["carrier_code", *route]
    fine = bookings.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_bookings"), F.sum("nb_passengers").alias("passengers"),
                                       F.sum("ticket_price").alias("total_price"))
    columns = [[F.col(c) for c in group] for group in (keys, keys[:1], route, [])]
    no_carrier, no_route = F.grouping("carrier_code") == 1, F.grouping("departure_airport") == 1
    level = (F.when(no_carrier & no_route, "total").when(no_carrier, "route").when(no_route, "carrier")
             .otherwise("carrier_route"))
    return fine.groupingSets(columns, *keys).agg(
        level.alias("level"), F.sum("num_bookings").cast("bigint").alias("num_bookings"),
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.sum("total_price").cast("decimal(22,2)").alias("total_price")).select(
        "level", *keys, "num_bookings", "passengers", "total_price")


def booking_lead_time(bookings: DataFrame) -> DataFrame:
    """Calendar days from booking to departure per directed route.

    Bookings without a readable booking time or departure date are left out; a
    departure before the booking counts as a negative number of days.
    """
    days = F.datediff(F.col("departure_date"), F.col("booking_ts").cast("date"))
    return (bookings.withColumn("_days", days).where(F.col("_days").isNotNull())
            .groupBy("departure_airport", "destination_airport")
            .agg(F.count(F.lit(1)).alias("num_bookings"), F.min("_days").alias("min_lead_days"),
                 F.avg("_days").alias("avg_lead_days"), F.max("_days").alias("max_lead_days")))


def clean_booking_feed(lines: DataFrame) -> DataFrame:
    """Typed bookings without replayed lines.

    Equal lines become one row with the id and time of the earliest arrival and
    ``times_received``. ``shared_id`` marks bookings whose id other, different
    lines use too; all of them stay.
    """
    checkpoint_root(lines.sparkSession)
    earliest = F.min(F.struct("arrived_at", "line_id"))
    kept = (_well_formed(lines, "drop").groupBy("value")
            .agg(F.count(F.lit(1)).alias("times_received"), earliest.alias("_first"))
            .select(F.col("_first.line_id").alias("line_id"),
                    F.col("_first.arrived_at").alias("arrived_at"), "times_received", "value"))
    kept = parse_booking_lines(kept, keep=("line_id", "arrived_at", "times_received")) \
        .checkpoint(eager=True)
    shared = (kept.groupBy("booking_id").agg(F.count(F.lit(1)).alias("_lines"))
              .where(F.col("_lines") > 1))
    keep = ("line_id", "arrived_at", "times_received")
    return kept.join(shared, "booking_id", "left").select(
        *keep, F.col("_lines").isNotNull().alias("shared_id"),
        *[c for c in kept.columns if c not in keep])


def token_counts(lines: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each comma token over all lines (optionally per group).

    The aggregation combines map-side, so a token that fills a third of the
    feed still leaves each task with one partial count per token.
    """
    tokens = lines.select(*group_cols, F.explode(comma_tokens(F.col("value"))).alias("token"))
    return tokens.groupBy(*group_cols, "token").agg(F.count(F.lit(1)).alias("n"))
