"""Booking feed jobs: typed bookings, route rankings, lookups and summaries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import airports as ap
from contrail.operators import bookings as bk
from contrail.operators import flights as fl
from contrail.operators.customers import add_customer_summaries, route_customers
from contrail.operators.route_network import airport_importance
from contrail.plans.flights import ELIGIBLE_CTE
from contrail.session import fresh_folder
from contrail.sources import tables

# -- building blocks ---------------------------------------------------------


def well_formed_bookings(spark: SparkSession, data_dir: str,
                         mode: str = "drop") -> DataFrame:
    return bk.parse_booking_lines(tables.booking_lines(spark, data_dir), mode=mode)


def write_ranking_text(formatted: DataFrame, path: str,
                       overwrite: bool = False) -> None:
    """Write ranked text lines in rank order; refuse an existing folder by default."""
    (formatted.orderBy("position").select("value")
     .write.mode("overwrite" if overwrite else "errorifexists").text(path))


def rank_booking_routes(spark: SparkSession, lines: DataFrame, output: str,
                        mode: str = "drop", overwrite: bool = False) -> DataFrame:
    """The route ranking job over a booking line DataFrame.

    Counts well-formed lines per directed route, ranks routes by count and
    writes one ``((DEP,DEST),N)`` line per route in rank order to ``output``.
    The ranking is checkpointed once, so writing the text and returning the
    table do not repeat the scan and the aggregation.
    """
    counts = bk.route_counts(bk.parse_booking_lines(lines, mode=mode))
    # The rank reads the (small) route counts three times; keep them once.
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranked = bk.rank_routes(counts).checkpoint(eager=True)
    finally:
        counts.unpersist()
    write_ranking_text(bk.format_route_tuple(ranked), output, overwrite)
    return ranked


# Route ranking as Spark SQL over a named table of parsed bookings. The counts are
# kept, as the ranking reads them three times. The rank is built from bounded pieces (see ``operators.bookings.rank_routes``) instead of
# one global window that would run in a single task.
ROUTE_COUNTS_SPARK_SQL = """
SELECT departure_airport, destination_airport, count(*) AS num_bookings
FROM {table} GROUP BY departure_airport, destination_airport"""

RANKING_SPARK_SQL = """
WITH levels AS (
  SELECT num_bookings,
         sum(count(*)) OVER (ORDER BY num_bookings DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - count(*) AS before_level
  FROM {counts} GROUP BY num_bookings
), deps AS (
  SELECT num_bookings, departure_airport,
         sum(count(*)) OVER (PARTITION BY num_bookings ORDER BY departure_airport
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - count(*) AS before_dep
  FROM {counts} GROUP BY num_bookings, departure_airport
)
SELECT CAST(l.before_level + d.before_dep
            + row_number() OVER (PARTITION BY c.num_bookings, c.departure_airport
                                 ORDER BY c.destination_airport) AS INT) AS position,
       c.departure_airport, c.destination_airport, c.num_bookings
FROM {counts} c
JOIN deps d ON c.num_bookings = d.num_bookings AND c.departure_airport = d.departure_airport
JOIN levels l ON c.num_bookings = l.num_bookings
"""


def rank_booking_routes_sql(spark: SparkSession, lines: DataFrame, output: str,
                            table: str = "bookings", mode: str = "drop",
                            overwrite: bool = False) -> DataFrame:
    """The route ranking through SQL over a named table; writes ``[DEP,DEST,N]``."""
    bk.parse_booking_lines(lines, mode=mode).createOrReplaceTempView(table)
    counts = spark.sql(ROUTE_COUNTS_SPARK_SQL.format(table=table)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranked = spark.sql(RANKING_SPARK_SQL, counts=counts).checkpoint(eager=True)
    finally:
        counts.unpersist()
    write_ranking_text(bk.format_route_row(ranked), output, overwrite)
    return ranked


AIRPORT_TRAFFIC_SPARK_SQL = """
WITH routes AS (
  SELECT departure_airport, destination_airport, count(*) AS n
  FROM bookings GROUP BY departure_airport, destination_airport
), ends AS (
  SELECT inline(array(
    named_struct('airport_code', departure_airport, 'departures', n, 'arrivals', 0L),
    named_struct('airport_code', destination_airport, 'departures', 0L, 'arrivals', n)))
  FROM routes
), traffic AS (
  SELECT airport_code, sum(departures) AS departures, sum(arrivals) AS arrivals
  FROM ends GROUP BY airport_code
), listed AS (
  SELECT airport_code, min(city) AS city FROM airports GROUP BY airport_code
)
SELECT l.airport_code, l.city, coalesce(t.departures, 0L) AS departures,
       coalesce(t.arrivals, 0L) AS arrivals
FROM listed l LEFT JOIN traffic t ON t.airport_code = l.airport_code"""


def airport_traffic_sql(spark: SparkSession, lines: DataFrame, airports: DataFrame) -> DataFrame:
    """Bookings leaving and reaching every listed airport, through SQL.

    Names two tables for this and later statements of the session: ``bookings``
    (typed, well-formed lines) and ``airports``.
    """
    bk.parse_booking_lines(lines).createOrReplaceTempView("bookings")
    airports.createOrReplaceTempView("airports")
    return spark.sql(AIRPORT_TRAFFIC_SPARK_SQL)


def write_booking_summaries(spark: SparkSession, lines: DataFrame,
                            airports: DataFrame, output: str,
                            mode: str = "drop") -> DataFrame:
    """Read and validate the feed once and write three summary tables.

    One aggregation at the finest grain needed (carrier and route, with count
    and price) is checkpointed; the city-pair, segment and carrier tables are
    small roll-ups of it, so the feed is scanned and shuffled only once.
    Returns one row per written table with its row count.
    """
    bookings = bk.parse_booking_lines(lines, mode=mode)
    fine = (bookings.groupBy("carrier_code", "departure_airport", "destination_airport")
            .agg(F.count(F.lit(1)).alias("num_bookings"),
                 F.sum("ticket_price").alias("total_price"))
            .checkpoint(eager=True))
    routes = (fine.groupBy("departure_airport", "destination_airport")
              .agg(F.sum("num_bookings").cast("bigint").alias("num_bookings"),
                   F.sum("total_price").cast("decimal(22,2)").alias("total_price")))
    cities = ap.airport_cities(airports)
    city_pairs = ap.city_pair_counts(
        ap.attach_cities(routes.select("departure_airport", "destination_airport",
                                       "num_bookings"), cities))
    carriers = (fine.groupBy("carrier_code")
                .agg(F.sum("num_bookings").cast("bigint").alias("num_bookings")))
    written = []
    for name, table in (("city_pairs", city_pairs), ("segments", routes),
                        ("carriers", carriers)):
        path = f"{output.rstrip('/')}/{name}"
        table.write.mode("errorifexists").parquet(path)
        written.append(spark.read.parquet(path)
                       .agg(F.count(F.lit(1)).alias("rows_written"))
                       .select(F.lit(name).alias("summary"), "rows_written"))
    result = written[0]
    for more in written[1:]:
        result = result.unionByName(more)
    return result


# -- jobs over a data folder -------------------------------------------------


def parse_booking_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed booking records of every well-formed feed line."""
    return well_formed_bookings(spark, data_dir)


def booking_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines rejected by drop mode, with the first failed check."""
    return bk.booking_quarantine(tables.booking_lines(spark, data_dir))


def route_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed bookings per directed route."""
    return bk.route_counts(well_formed_bookings(spark, data_dir))


def booking_route_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked route counts, also written as ``((DEP,DEST),N)`` text lines."""
    return rank_booking_routes(spark, tables.booking_lines(spark, data_dir),
                               fresh_folder(spark, "route-ranking"))


def booking_route_ranking_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked route counts through SQL, also written as ``[DEP,DEST,N]`` lines."""
    return rank_booking_routes_sql(spark, tables.booking_lines(spark, data_dir),
                                   fresh_folder(spark, "route-ranking-sql"))


def airport_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One city per airport code."""
    return ap.airport_cities(tables.airports(spark, data_dir))


def route_counts_with_cities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts with the city at both ends."""
    counts = bk.route_counts(well_formed_bookings(spark, data_dir))
    return ap.attach_cities(counts, ap.airport_cities(tables.airports(spark, data_dir)))


def unknown_airport_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by bookings that the airport dimension does not know."""
    counts = bk.route_counts(well_formed_bookings(spark, data_dir))
    return ap.unknown_airport_codes(counts, tables.airports(spark, data_dir))


def token_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma token counts over every feed line."""
    return bk.token_counts(tables.booking_lines(spark, data_dir).select("value"))


def bookings_per_city_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed bookings per directed city pair."""
    return ap.city_pair_counts(route_counts_with_cities_report(spark, data_dir))


def price_per_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and total ticket price per directed route segment."""
    return bk.price_per_segment(well_formed_bookings(spark, data_dir))


def passengers_per_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and the passengers they carry per directed route.

    Route counts count lines; this adds the passengers of those lines, which
    is what seat planning needs.
    """
    return bk.passengers_per_route(well_formed_bookings(spark, data_dir))


def bookings_per_carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed bookings per carrier code."""
    return bk.carrier_counts(well_formed_bookings(spark, data_dir))


def carrier_route_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed bookings per carrier and directed route, over several airlines' feed."""
    lines = tables.read_table(spark, data_dir, "airline_booking_lines")
    return bk.carrier_route_counts(bk.parse_booking_lines(lines, keep=()))


def booking_revenue_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, passengers and revenue at four levels, over several airlines' feed."""
    lines = tables.read_table(spark, data_dir, "airline_booking_lines")
    return bk.booking_revenue_totals(bk.parse_booking_lines(lines))


def airport_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every booked airport in the route network, with its city."""
    importance = airport_importance(bk.route_counts(well_formed_bookings(spark, data_dir)))
    cities = ap.airport_cities(tables.airports(spark, data_dir))
    return importance.join(cities, "airport_code", "left").select(
        "airport_code", F.coalesce("city", F.lit(ap.UNKNOWN_CITY)).alias("city"), "importance")


def route_customers_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers per route, per day and over seven days."""
    store = fresh_folder(spark, "route-customers")
    add_customer_summaries(tables.booking_lines(spark, data_dir), store)
    return route_customers(spark, store)


def booking_lead_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between booking and departure per directed route."""
    return bk.booking_lead_time(well_formed_bookings(spark, data_dir))


def clean_booking_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per distinct booking line, with its number of deliveries."""
    return bk.clean_booking_feed(tables.booking_lines(spark, data_dir))


def airport_traffic_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departing and arriving bookings of every listed airport."""
    return airport_traffic_sql(spark, tables.booking_lines(spark, data_dir),
                               tables.airports(spark, data_dir))


def route_delay_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booked route, its passengers and how many can expect a delay.

    Both feeds are counted per route before they are joined.
    """
    booked = bk.passengers_per_route(well_formed_bookings(spark, data_dir))
    flown = fl.delay_rates(
        fl.eligible_flights(tables.flight_rows(spark, data_dir), ("origin", "dest")),
        [F.col("origin").alias("departure_airport"), F.col("dest").alias("destination_airport")])
    return booked.join(flown, ["departure_airport", "destination_airport"], "left").select(
        "departure_airport", "destination_airport", "num_bookings", "passengers",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("delayed", F.lit(0)).cast("bigint").alias("delayed"), "delay_rate",
        (F.col("passengers") * F.col("delay_rate")).alias("expected_delayed_passengers"))


def booking_summary_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three booking summary tables; returns their row counts."""
    return write_booking_summaries(spark, tables.booking_lines(spark, data_dir),
                                   tables.airports(spark, data_dir),
                                   fresh_folder(spark, "booking-summaries"))


# -- statements of the results (DuckDB SQL over the same tables) -------------------

# Well-formed booking lines with their fields as a 1-based list ``f``.
_GOOD_BOOKINGS = r"""
good AS (
  SELECT line_id, arrived_at, value, string_split(value, ',') AS f
  FROM booking_lines
  WHERE len(string_split(value, ',')) >= 12
    AND regexp_full_match(trim(string_split(value, ',')[11]), '[+-]?[0-9]+')
    AND regexp_full_match(trim(string_split(value, ',')[12]), '[0-9]+(\.[0-9]+)?')
)"""

_CITIES = """
cities AS (SELECT airport_code, min(city) AS city FROM airports GROUP BY airport_code)"""

PARSED_BOOKINGS_SQL = "WITH " + _GOOD_BOOKINGS + r"""
SELECT line_id, f[1] AS booking_id,
  CASE WHEN regexp_full_match(f[2], '[0-9]{8}-[0-9]{6}')
       THEN try_strptime(f[2], '%Y%m%d-%H%M%S') END AS booking_ts,
  f[3] AS carrier_code, f[4] AS flight_id, f[5] AS customer_id, f[6] AS age_category,
  f[7] AS departure_airport, f[8] AS destination_airport,
  CASE WHEN regexp_full_match(f[9], '[0-9]{8}')
       THEN CAST(try_strptime(f[9], '%Y%m%d') AS DATE) END AS departure_date,
  CASE WHEN regexp_full_match(f[10], '[0-9]{8}')
       THEN CAST(try_strptime(f[10], '%Y%m%d') AS DATE) END AS return_date,
  TRY_CAST(trim(f[11]) AS INTEGER) AS nb_passengers,
  TRY_CAST(trim(f[12]) AS DECIMAL(12, 2)) AS ticket_price
FROM good"""

BOOKING_QUARANTINE_SQL = r"""
SELECT line_id, value,
  CASE WHEN len(string_split(value, ',')) < 12 THEN 'field_count'
       WHEN NOT regexp_full_match(trim(string_split(value, ',')[11]), '[+-]?[0-9]+')
         THEN 'nb_passengers'
       ELSE 'ticket_price' END AS reason
FROM booking_lines
WHERE len(string_split(value, ',')) < 12
   OR NOT regexp_full_match(trim(string_split(value, ',')[11]), '[+-]?[0-9]+')
   OR NOT regexp_full_match(trim(string_split(value, ',')[12]), '[0-9]+(\.[0-9]+)?')"""

ROUTE_COUNTS_SQL = "WITH " + _GOOD_BOOKINGS + """
SELECT f[7] AS departure_airport, f[8] AS destination_airport, count(*) AS num_bookings
FROM good GROUP BY 1, 2"""

ROUTE_RANKING_SQL = "WITH " + _GOOD_BOOKINGS + """,
counts AS (SELECT f[7] AS departure_airport, f[8] AS destination_airport,
                  count(*) AS num_bookings FROM good GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY num_bookings DESC, departure_airport,
                                        destination_airport) AS INTEGER) AS position,
       departure_airport, destination_airport, num_bookings
FROM counts"""

AIRPORT_LOOKUP_SQL = """
SELECT airport_code, min(city) AS city FROM airports GROUP BY airport_code"""

ROUTE_COUNTS_WITH_CITIES_SQL = "WITH " + _GOOD_BOOKINGS + "," + _CITIES + """,
counts AS (SELECT f[7] AS departure_airport, f[8] AS destination_airport,
                  count(*) AS num_bookings FROM good GROUP BY 1, 2)
SELECT c.departure_airport, coalesce(d.city, 'Unknown') AS departure_city,
       c.destination_airport, coalesce(a.city, 'Unknown') AS destination_city,
       c.num_bookings
FROM counts c
LEFT JOIN cities d ON d.airport_code = c.departure_airport
LEFT JOIN cities a ON a.airport_code = c.destination_airport"""

UNKNOWN_AIRPORT_CODES_SQL = "WITH " + _GOOD_BOOKINGS + """,
uses AS (
  SELECT f[7] AS airport_code, 1 AS dep, 0 AS dest FROM good
  UNION ALL
  SELECT f[8] AS airport_code, 0 AS dep, 1 AS dest FROM good
)
SELECT airport_code, CAST(sum(dep) AS BIGINT) AS as_departure,
       CAST(sum(dest) AS BIGINT) AS as_destination
FROM uses
WHERE airport_code NOT IN (SELECT airport_code FROM airports)
GROUP BY airport_code"""

TOKEN_COUNTS_SQL = r"""
WITH tokens AS (
  SELECT unnest(CASE WHEN regexp_full_match(value, ',+') THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ',+\z', ''), ',') END) AS token
  FROM booking_lines
)
SELECT token, count(*) AS n FROM tokens GROUP BY token"""

BOOKINGS_PER_CITY_PAIR_SQL = "WITH " + _GOOD_BOOKINGS + "," + _CITIES + """
SELECT coalesce(d.city, 'Unknown') AS departure_city,
       coalesce(a.city, 'Unknown') AS destination_city, count(*) AS num_bookings
FROM good
LEFT JOIN cities d ON d.airport_code = f[7]
LEFT JOIN cities a ON a.airport_code = f[8]
GROUP BY 1, 2"""

PRICE_PER_SEGMENT_SQL = "WITH " + _GOOD_BOOKINGS + """
SELECT f[7] AS departure_airport, f[8] AS destination_airport, count(*) AS num_bookings,
       CAST(sum(CAST(trim(f[12]) AS DECIMAL(12, 2))) AS DECIMAL(22, 2)) AS total_price
FROM good GROUP BY 1, 2"""

BOOKINGS_PER_CARRIER_SQL = "WITH " + _GOOD_BOOKINGS + """
SELECT f[3] AS carrier_code, count(*) AS num_bookings FROM good GROUP BY 1"""

BOOKING_SUMMARY_TABLES_SQL = "WITH " + _GOOD_BOOKINGS + "," + _CITIES + """
SELECT 'city_pairs' AS summary, count(*) AS rows_written FROM (
  SELECT DISTINCT coalesce(d.city, 'Unknown'), coalesce(a.city, 'Unknown')
  FROM good LEFT JOIN cities d ON d.airport_code = f[7]
            LEFT JOIN cities a ON a.airport_code = f[8])
UNION ALL
SELECT 'segments', count(*) FROM (SELECT DISTINCT f[7], f[8] FROM good)
UNION ALL
SELECT 'carriers', count(*) FROM (SELECT DISTINCT f[3] FROM good)"""

PASSENGERS_PER_ROUTE_SQL = "WITH " + _GOOD_BOOKINGS + """
SELECT f[7] AS departure_airport, f[8] AS destination_airport, count(*) AS num_bookings,
       CAST(sum(CAST(trim(f[11]) AS BIGINT)) AS BIGINT) AS passengers
FROM good GROUP BY 1, 2"""

CARRIER_ROUTE_COUNTS_SQL = "WITH " + _GOOD_BOOKINGS.replace("booking_lines", "airline_booking_lines") \
    .replace("line_id, arrived_at, ", "") + """
SELECT f[3] AS carrier_code, f[7] AS departure_airport, f[8] AS destination_airport,
       count(*) AS num_bookings
FROM good GROUP BY ALL"""

BOOKING_LEAD_TIME_SQL = f"""
WITH parsed AS ({PARSED_BOOKINGS_SQL}),
lead AS (SELECT *, date_diff('day', CAST(booking_ts AS DATE), departure_date) AS days FROM parsed)
SELECT departure_airport, destination_airport, count(*) AS num_bookings,
       CAST(min(days) AS INTEGER) AS min_lead_days, avg(days) AS avg_lead_days,
       CAST(max(days) AS INTEGER) AS max_lead_days
FROM lead WHERE days IS NOT NULL GROUP BY ALL"""

CLEAN_BOOKING_FEED_SQL = "WITH " + _GOOD_BOOKINGS + f""",
kept AS (
  SELECT value, f[1] AS id, count(*) AS times_received,
         first(line_id ORDER BY arrived_at, line_id) AS line_id,
         first(arrived_at ORDER BY arrived_at, line_id) AS arrived_at
  FROM good GROUP BY value, f[1]
)
SELECT kept.line_id, arrived_at, times_received,
       count(*) OVER (PARTITION BY id) > 1 AS shared_id, parsed.* EXCLUDE (line_id)
FROM kept JOIN ({PARSED_BOOKINGS_SQL}) parsed USING (line_id)"""

AIRPORT_TRAFFIC_SQL = "WITH " + _GOOD_BOOKINGS + "," + _CITIES + """
SELECT airport_code, city,
       (SELECT count(*) FROM good WHERE f[7] = airport_code) AS departures,
       (SELECT count(*) FROM good WHERE f[8] = airport_code) AS arrivals
FROM cities"""

ROUTE_DELAY_EXPOSURE_SQL = "WITH " + _GOOD_BOOKINGS + "," + ELIGIBLE_CTE + """,
booked AS (
  SELECT f[7] AS departure_airport, f[8] AS destination_airport, count(*) AS num_bookings,
         CAST(sum(TRY_CAST(trim(f[11]) AS INTEGER)) AS BIGINT) AS passengers
  FROM good GROUP BY ALL
), flown AS (
  SELECT origin, dest, count(*) AS flights, count(*) FILTER (label = 1.0) AS delayed
  FROM eligible GROUP BY ALL
)
SELECT departure_airport, destination_airport, num_bookings, passengers,
       coalesce(flights, 0) AS flights, coalesce(delayed, 0) AS delayed,
       delayed / flights AS delay_rate, passengers * (delayed / flights) AS expected_delayed_passengers
FROM booked LEFT JOIN flown ON origin = departure_airport AND dest = destination_airport"""
