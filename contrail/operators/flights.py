"""On-time flight operators: header removal, typing, eligibility and features.

Flight fields arrive as text. A header line (``year`` exactly ``Year``) may sit
at the top of a file or anywhere inside a recorded feed and is dropped
wherever it occurs. Integer fields are read after trimming spaces and become
NULL when they are not an optional minus sign and digits (``NA``, empty,
``9:30``), so no bad value ever fails a job.

A row is *eligible* for the delay model when it is not a header, its cancelled
field is exactly ``0`` (diverted flights stay), the seven numeric fields the
model reads are integers and (year, month, day_of_month) is a real date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.calendar import departure_hour, flight_date_key, holiday_distance
from contrail.functions.parsing import calendar_date, int_text, is_int_text, na_to_null
from contrail.schemas import DELAY_THRESHOLD, FEATURES
from contrail.session import checkpoint_root

# Text fields typed as integers by ``parse_flight_rows``.
INT_FIELDS = ("year", "month", "day_of_month", "day_of_week", "crs_dep_time",
              "dep_delay", "distance", "cancelled")
# Text fields kept as written by ``parse_flight_rows`` ('NA' and empty -> NULL).
TEXT_FIELDS = ("flight_num", "origin", "dest")
# Numeric fields that must all be integers for a row to be eligible.
MODEL_INT_FIELDS = ("year", "month", "day_of_month", "day_of_week",
                    "crs_dep_time", "distance", "dep_delay")


def not_header() -> Column:
    return ~F.col("year").eqNullSafe("Year")


def visible_file(name: Column) -> Column:
    """Whether a watched-directory stream takes in a file of this name.

    Names starting with ``_`` or ``.`` and names ending with ``._COPYING_``
    (files still being copied) are skipped, as Spark's file sources do.
    """
    return ~(name.startswith("_") | name.startswith(".") | name.endswith("._COPYING_"))


def parse_flight_rows(rows: DataFrame) -> DataFrame:
    """Rows minus header lines, with the fields the delay jobs use typed."""
    typed = {name: int_text(F.col(name)).alias(name) for name in INT_FIELDS}
    typed.update({name: na_to_null(F.col(name)).alias(name) for name in TEXT_FIELDS})
    order = ("year", "month", "day_of_month", "day_of_week", "crs_dep_time",
             "flight_num", "dep_delay", "origin", "dest", "distance", "cancelled")
    return rows.where(not_header()).select("line_id", "src_file",
                                           *[typed[name] for name in order])


def eligible_flights(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Eligible operated flights with the model's features and label.

    Output: ``line_id``, the ``keep`` columns as written, ``year`` (int), the
    six features as doubles in model order, ``dep_delay`` (int) and ``label``
    (1.0 when the departure delay is at least 15 minutes).

    The plain text tests (header, cancelled) come first and reach the Parquet
    scan as pushed filters; each numeric field's pattern is then tested once.
    The typed fields and the flight date are materialised as columns, so the
    calendar lookup reads a date column instead of re-parsing the date for
    each of the 22 holidays.
    """
    operated = rows.where(not_header() & F.col("cancelled").eqNullSafe("0"))
    # The pattern test sits in the filter only; after it a plain cast is exact,
    # so each field's regex runs once per row.
    readable = F.lit(True)
    for name in MODEL_INT_FIELDS:
        readable = readable & is_int_text(F.col(name)) \
            & F.trim(F.col(name)).try_cast("int").isNotNull()
    typed = operated.where(readable).select(
        "line_id", *keep,
        *[F.trim(F.col(name)).try_cast("int").alias(name) for name in MODEL_INT_FIELDS])
    dated = typed.withColumn("flight_date", calendar_date(F.col("year"), F.col("month"),
                                                          F.col("day_of_month")))
    ok = F.col("flight_date").isNotNull()
    features = {
        "month": F.col("month"),
        "day_of_month": F.col("day_of_month"),
        "day_of_week": F.col("day_of_week"),
        "dep_hour": departure_hour(F.col("crs_dep_time")),
        "distance": F.col("distance"),
        "holiday_days": holiday_distance(F.col("flight_date")),
    }
    return dated.where(ok).select(
        "line_id", *keep, "year",
        *[features[name].cast("double").alias(name) for name in FEATURES],
        "dep_delay",
        (F.col("dep_delay") >= DELAY_THRESHOLD).cast("double").alias("label"))


def flight_features(rows: DataFrame) -> DataFrame:
    """The six features, the delay and the label of every eligible flight."""
    return eligible_flights(rows).select("line_id", *FEATURES, "dep_delay", "label")


def holiday_distance_by_date(rows: DataFrame) -> DataFrame:
    """Days to the nearest holiday for each distinct real flight date.

    Dates are made distinct first, so the calendar is evaluated once per date.
    """
    date = calendar_date(int_text(F.col("year")), int_text(F.col("month")),
                         int_text(F.col("day_of_month")))
    dates = (rows.where(not_header()).select(date.alias("flight_date"))
             .where(F.col("flight_date").isNotNull()).distinct())
    return dates.select("flight_date",
                        holiday_distance(F.col("flight_date")).cast("int").alias("holiday_days"))


def operated_counts(rows: DataFrame) -> DataFrame:
    """Per origin as written: operated ('0'), cancelled ('1') and other lines."""
    cancelled = F.col("cancelled")
    return (rows.where(not_header()).groupBy("origin").agg(
        F.count_if(cancelled.eqNullSafe("0")).alias("operated"),
        F.count_if(cancelled.eqNullSafe("1")).alias("cancelled"),
        F.count_if(~(cancelled.eqNullSafe("0") | cancelled.eqNullSafe("1"))).alias("other")))


def file_intake(rows: DataFrame) -> DataFrame:
    """Data and header lines of each file a watched-directory stream takes in."""
    header = F.col("year").eqNullSafe("Year")
    return (rows.where(visible_file(F.col("src_file"))).groupBy("src_file").agg(
        F.count_if(~header).alias("data_lines"),
        F.count_if(header).alias("header_lines")))


def delay_rates(features: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Flights, delayed flights and their share per key."""
    return (features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("label") == 1.0).alias("delayed"))
        .withColumn("delay_rate", F.col("delayed") / F.col("flights")))


def daily_delay_trend(features: DataFrame) -> DataFrame:
    """Delay rate per origin and flight date, and over the seven days up to it.

    ``features`` are eligible flights with their ``origin``. Days are counted
    first, so the window holds one row per origin and calendar day.
    """
    year, month, day = (F.col(c).cast("int") for c in ("year", "month", "day_of_month"))
    daily = delay_rates(features, ["origin", calendar_date(year, month, day).alias("_date"),
                                   flight_date_key(year, month, day).alias("date_key")])
    week = (Window.partitionBy("origin").orderBy(F.unix_date("_date")).rangeBetween(-6, 0))
    return (daily.withColumn("flights_7d", F.sum("flights").over(week))
            .withColumn("delay_rate_7d", F.sum("delayed").over(week) / F.col("flights_7d"))
            .drop("_date"))


DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def delay_cause_minutes(rows: DataFrame) -> DataFrame:
    """Flights and delay minutes per origin and cause, and the cause's share of
    the origin's minutes. Only whole numbers above 0 count as minutes.

    All causes are summed in one aggregation by origin and then made rows.
    """
    minutes = {cause: int_text(F.col(f"{cause}_delay")) for cause in DELAY_CAUSES}
    sums = rows.where(not_header()).groupBy("origin").agg(*[
        F.struct(F.lit(cause).alias("cause"), F.count_if(m > 0).alias("flights"),
                 F.coalesce(F.sum(F.when(m > 0, m)), F.lit(0)).alias("minutes")).alias(cause)
        for cause, m in minutes.items()])
    total = sum((F.col(f"{cause}.minutes") for cause in DELAY_CAUSES), F.lit(0))
    return (sums.select("origin", total.alias("_total"), F.inline(F.array(*DELAY_CAUSES)))
            .where(F.col("flights") > 0)
            .select("origin", "cause", "flights", "minutes",
                    (F.col("minutes") / F.col("_total")).alias("share")))


def aircraft_delay_chains(flights: DataFrame) -> DataFrame:
    """Where delays start, and how many flights of the same aircraft they make late.

    ``flights`` are eligible flights with their ``tail_num``, ``origin``, ``dest``,
    ``unique_carrier``, the scheduled time as ``scheduled`` and the ``line_digest``. Lines
    with one digest are one flight, under their least id; lines without an id are left
    out. A late flight continues the delay of the one before it if the aircraft left from
    where that one landed.

    Equal lines name the same aircraft and day, so rows move once, to the task that drops
    the repeats and follows the aircraft. A flight on time only takes its place in the
    day; its other fields stay behind. Windows hold one aircraft's flights of one day.
    """
    day = calendar_date(*[F.col(c).cast("int") for c in ("year", "month", "day_of_month")])
    aircraft_day = ["tail_num", "flight_date"]
    late = F.col("label") == 1.0
    if_late = [F.when(late, F.col(c)).alias(c) for c in ("unique_carrier", "origin", "dest", "dep_delay")]
    named = ~F.coalesce(F.col("tail_num").isin("", "NA", "0"), F.lit(True))
    # Half of a SHA-256 digest still tells all lines apart.
    flights = (flights.where(named & F.col("line_id").isNotNull())
               .select("tail_num", day.alias("flight_date"), "scheduled", "line_id", late.alias("late"), *if_late,
                       F.substring("line_digest", 1, 16).alias("digest"))
               .repartition(*aircraft_day))
    repeats = Window.partitionBy(*aircraft_day, "digest").orderBy("line_id")
    once = flights.withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1").drop("_copy", "digest")

    order = Window.partitionBy(*aircraft_day).orderBy("scheduled", "line_id")
    follows = F.lag("late").over(order) & (F.lag("dest").over(order) == F.col("origin"))
    chains = (once.withColumn("_starts", (F.col("late") & ~F.coalesce(follows, F.lit(False))).cast("int"))
              .withColumn("_chain", F.sum("_starts").over(order)))
    first = F.min_by(F.struct("line_id", "unique_carrier", "origin"), F.struct("scheduled", "line_id"))
    return (chains.where("late").groupBy(*aircraft_day, "_chain")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("late_flights"), F.sum("dep_delay").alias("delay_minutes"))
            .select("first.line_id", "first.unique_carrier", "tail_num", "flight_date", "first.origin", "late_flights", "delay_minutes"))


def sentinel_delay_counts(features: DataFrame, sentinel: int = -1) -> DataFrame:
    """Eligible flights kept and dropped by removing a placeholder delay value."""
    is_sentinel = F.col("dep_delay") == sentinel
    return features.agg(F.count_if(~is_sentinel).alias("kept"),
                        F.count_if(is_sentinel).alias("dropped"))


def drop_sentinel_delay(features: DataFrame, sentinel: int = -1) -> DataFrame:
    """Remove flights whose delay equals the placeholder the old jobs used."""
    return features.where(F.col("dep_delay") != sentinel)


def first_feature_rows(features: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` feature rows with the smallest line ids (a top-k, not a sort)."""
    return features.orderBy("line_id").limit(n)


def quota_sample(rows: DataFrame, origin: str = "ORD", matches: int = 1001,
                 others: int = 199) -> DataFrame:
    """The first ``matches`` operated flights from ``origin`` in line order, and
    the first ``others`` other lines that come before the last of them.

    Both quotas are top-k selections, so no task ever holds more than the
    quota. The selected matches (at most ``matches`` rows) are checkpointed, so
    the cutoff and the result read them without scanning the feed again; when
    fewer than ``matches`` rows match there is no cutoff.
    """
    checkpoint_root(rows.sparkSession)
    is_match = F.col("origin").eqNullSafe(origin) & F.col("cancelled").eqNullSafe("0")
    first = rows.where(is_match).select("line_id").orderBy("line_id").limit(matches) \
        .checkpoint(eager=True)
    cutoff = first.agg(F.when(F.count(F.lit(1)) == matches, F.max("line_id"))).scalar()
    before_cutoff = F.coalesce(F.col("line_id") < cutoff, F.lit(True))
    rest = (rows.where(~is_match).where(before_cutoff)
            .select("line_id").orderBy("line_id").limit(others))
    return (first.select("line_id", F.lit("match").alias("class"))
            .unionByName(rest.select("line_id", F.lit("other").alias("class"))))
