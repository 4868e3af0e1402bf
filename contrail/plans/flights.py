"""Flight feed jobs: typed rows, file intake, features, calendar and delay rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import int_text
from contrail.operators import flights as fl
from contrail.operators.archive import line_digest, load_flight_archive
from contrail.operators.scaling import feature_stats, fit_scaler
from contrail.schemas import FEATURES, HOLIDAY_CAP, HOLIDAYS
from contrail.session import fresh_folder
from contrail.sources import tables


def eligible(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return fl.eligible_flights(tables.flight_rows(spark, data_dir), keep)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flight_features(tables.flight_rows(spark, data_dir))


def flight_archive_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flight lines into a new typed archive; lines and flights per month."""
    out = fresh_folder(spark, "flight-archive")
    return load_flight_archive(tables.flight_rows(spark, data_dir), f"{out}/flights", f"{out}/quarantine")


def aircraft_delay_chains_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts of delays per aircraft and day, with the late flights that follow."""
    rows = tables.read_table(spark, data_dir, "airline_flight_rows")
    rows = rows.withColumn("line_digest", line_digest()).withColumn("scheduled", int_text(F.col("crs_dep_time")))
    keep = ("line_digest", "scheduled", "unique_carrier", "tail_num", "origin", "dest")
    return fl.aircraft_delay_chains(fl.eligible_flights(rows, keep))


def parse_flight_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows without header lines, with the delay jobs' fields typed."""
    return fl.parse_flight_rows(tables.flight_rows(spark, data_dir))


def watched_file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a watched-directory stream takes in, with data and header lines."""
    return fl.file_intake(tables.flight_rows(spark, data_dir))


def operated_flight_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated, cancelled and unreadable lines per origin."""
    return fl.operated_counts(tables.flight_rows(spark, data_dir))


def flight_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features and delay label of every eligible flight."""
    return features(spark, data_dir)


def holiday_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the nearest holiday for every flight date."""
    return fl.holiday_distance_by_date(tables.flight_rows(spark, data_dir))


def feature_preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five feature rows in line order."""
    return fl.first_feature_rows(features(spark, data_dir), 5)


def quota_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 1001 operated ORD lines and up to 199 other lines before the last."""
    return fl.quota_sample(tables.flight_rows(spark, data_dir), "ORD", 1001, 199)


def feature_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature over eligible flights."""
    return feature_stats(features(spark, data_dir), FEATURES)


def standardize_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled with the statistics of all eligible flights."""
    rows = features(spark, data_dir)
    scaler = fit_scaler(rows, FEATURES)
    return rows.select("line_id", *scaler.columns("z_"), "label")


def drop_sentinel_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible flights kept and dropped when delays of -1 are removed."""
    return fl.sentinel_delay_counts(features(spark, data_dir), -1)


def delay_rate_by_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per scheduled departure hour."""
    return fl.delay_rates(features(spark, data_dir),
                          [F.col("dep_hour").cast("int").alias("dep_hour")])


def delay_rate_by_holiday_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per number of days to the nearest holiday."""
    return fl.delay_rates(features(spark, data_dir),
                          [F.col("holiday_days").cast("int").alias("holiday_days")])


def delay_rate_by_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per day of week as written in the data."""
    return fl.delay_rates(features(spark, data_dir),
                          [F.col("day_of_week").cast("int").alias("day_of_week")])


def route_delay_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per directed origin and destination as written."""
    return fl.delay_rates(eligible(spark, data_dir, ("origin", "dest")), ["origin", "dest"])


def carrier_delay_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per carrier code as written, over eligible flights.

    Compares airlines on the same eligibility and label as the delay model.
    """
    return fl.delay_rates(eligible(spark, data_dir, ("unique_carrier",)), ["unique_carrier"])


def daily_delay_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate of each origin's flight dates and of the week up to each date."""
    return fl.daily_delay_trend(eligible(spark, data_dir, ("origin",)))


def delay_cause_minutes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per origin and cause."""
    return fl.delay_cause_minutes(tables.flight_rows(spark, data_dir))


# -- statements of the results (DuckDB SQL over the same tables) -------------------



def _int(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+') "
            f"THEN TRY_CAST(trim({col}) AS INTEGER) END")


def _holiday_days(date: str) -> str:
    terms = ", ".join(f"abs({date} - DATE '{day}')" for day in HOLIDAYS)
    return f"least({HOLIDAY_CAP}, {terms})"


# Eligible flights with features; reused by the delay model statements.
ELIGIBLE_CTE = f"""
typed AS (
  SELECT line_id, src_file, origin, dest, flight_num, unique_carrier, cancelled,
         {_int('year')} AS y, {_int('month')} AS mo, {_int('day_of_month')} AS dm,
         {_int('day_of_week')} AS dw, {_int('crs_dep_time')} AS crs,
         {_int('distance')} AS dist, {_int('dep_delay')} AS delay
  FROM flight_rows WHERE year IS DISTINCT FROM 'Year'
), dated AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', y, mo, dm) AS DATE) AS dt FROM typed
), eligible AS (
  SELECT line_id, src_file, origin, dest, flight_num, unique_carrier, y AS year,
         CAST(mo AS DOUBLE) AS month, CAST(dm AS DOUBLE) AS day_of_month,
         CAST(dw AS DOUBLE) AS day_of_week, CAST(crs // 100 AS DOUBLE) AS dep_hour,
         CAST(dist AS DOUBLE) AS distance,
         CAST({_holiday_days('dt')} AS DOUBLE) AS holiday_days,
         delay AS dep_delay, CAST(CASE WHEN delay >= 15 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label
  FROM dated
  WHERE cancelled = '0' AND dt IS NOT NULL AND y IS NOT NULL AND mo IS NOT NULL
    AND dm IS NOT NULL AND dw IS NOT NULL AND crs IS NOT NULL AND dist IS NOT NULL
    AND delay IS NOT NULL
)"""

PARSE_FLIGHT_ROWS_SQL = f"""
SELECT line_id, src_file, {_int('year')} AS year, {_int('month')} AS month,
       {_int('day_of_month')} AS day_of_month, {_int('day_of_week')} AS day_of_week,
       {_int('crs_dep_time')} AS crs_dep_time,
       CASE WHEN flight_num IN ('NA', '') THEN NULL ELSE flight_num END AS flight_num,
       {_int('dep_delay')} AS dep_delay,
       CASE WHEN origin IN ('NA', '') THEN NULL ELSE origin END AS origin,
       CASE WHEN dest IN ('NA', '') THEN NULL ELSE dest END AS dest,
       {_int('distance')} AS distance, {_int('cancelled')} AS cancelled
FROM flight_rows WHERE year IS DISTINCT FROM 'Year'"""

WATCHED_FILE_INTAKE_SQL = """
SELECT src_file,
       count(*) FILTER (WHERE year IS DISTINCT FROM 'Year') AS data_lines,
       count(*) FILTER (WHERE year IS NOT DISTINCT FROM 'Year') AS header_lines
FROM flight_rows
WHERE NOT (starts_with(src_file, '_') OR starts_with(src_file, '.')
           OR ends_with(src_file, '._COPYING_'))
GROUP BY src_file"""

OPERATED_FLIGHT_COUNTS_SQL = """
SELECT origin,
       count(*) FILTER (WHERE cancelled IS NOT DISTINCT FROM '0') AS operated,
       count(*) FILTER (WHERE cancelled IS NOT DISTINCT FROM '1') AS cancelled,
       count(*) FILTER (WHERE cancelled IS NULL OR cancelled NOT IN ('0', '1')) AS other
FROM flight_rows WHERE year IS DISTINCT FROM 'Year'
GROUP BY origin"""

FLIGHT_FEATURES_SQL = "WITH " + ELIGIBLE_CTE + """
SELECT line_id, month, day_of_month, day_of_week, dep_hour, distance, holiday_days,
       dep_delay, label
FROM eligible"""

HOLIDAY_DISTANCE_SQL = f"""
WITH typed AS (
  SELECT {_int('year')} AS y, {_int('month')} AS mo, {_int('day_of_month')} AS dm
  FROM flight_rows WHERE year IS DISTINCT FROM 'Year'
), dates AS (
  SELECT DISTINCT TRY_CAST(printf('%04d-%02d-%02d', y, mo, dm) AS DATE) AS flight_date
  FROM typed
)
SELECT flight_date, CAST({_holiday_days('flight_date')} AS INTEGER) AS holiday_days
FROM dates WHERE flight_date IS NOT NULL"""

FEATURE_PREVIEW_SQL = FLIGHT_FEATURES_SQL + " ORDER BY line_id LIMIT 5"

QUOTA_SAMPLE_SQL = """
WITH m AS (
  SELECT line_id FROM flight_rows WHERE origin = 'ORD' AND cancelled = '0'
  ORDER BY line_id LIMIT 1001
), cut AS (
  SELECT CASE WHEN count(*) = 1001 THEN max(line_id) END AS c FROM m
), o AS (
  SELECT line_id FROM flight_rows
  WHERE NOT coalesce(origin = 'ORD' AND cancelled = '0', false)
    AND ((SELECT c FROM cut) IS NULL OR line_id < (SELECT c FROM cut))
  ORDER BY line_id LIMIT 199
)
SELECT line_id, 'match' AS class FROM m
UNION ALL
SELECT line_id, 'other' AS class FROM o"""

FEATURE_STATS_SQL = "WITH " + ELIGIBLE_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feature, count(*) AS n, avg({name}) AS mean, "
    f"stddev_samp({name}) AS stddev FROM eligible" for name in FEATURES)

STANDARDIZE_FEATURES_SQL = "WITH " + ELIGIBLE_CTE + """,
stats AS (SELECT """ + ", ".join(
    f"avg({n}) AS m_{n}, stddev_samp({n}) AS s_{n}" for n in FEATURES) + """ FROM eligible)
SELECT line_id, """ + ", ".join(
    f"CASE WHEN s_{n} IS NULL OR s_{n} = 0 THEN 0.0 ELSE ({n} - m_{n}) / s_{n} END AS z_{n}"
    for n in FEATURES) + """, label
FROM eligible, stats"""

DROP_SENTINEL_DELAY_SQL = "WITH " + ELIGIBLE_CTE + """
SELECT count(*) FILTER (WHERE dep_delay <> -1) AS kept,
       count(*) FILTER (WHERE dep_delay = -1) AS dropped
FROM eligible"""


def _rate_sql(key_select: str, key_group: str) -> str:
    return "WITH " + ELIGIBLE_CTE + f"""
SELECT {key_select}, count(*) AS flights,
       count(*) FILTER (WHERE label = 1.0) AS delayed,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS delay_rate
FROM eligible GROUP BY {key_group}"""


DELAY_RATE_BY_HOUR_SQL = _rate_sql("CAST(dep_hour AS INTEGER) AS dep_hour", "1")
DELAY_RATE_BY_HOLIDAY_DISTANCE_SQL = _rate_sql(
    "CAST(holiday_days AS INTEGER) AS holiday_days", "1")
DELAY_RATE_BY_WEEKDAY_SQL = _rate_sql("CAST(day_of_week AS INTEGER) AS day_of_week", "1")
ROUTE_DELAY_RATES_SQL = _rate_sql("origin, dest", "origin, dest")
CARRIER_DELAY_RATES_SQL = _rate_sql("unique_carrier", "unique_carrier")

DAILY_DELAY_TREND_SQL = "WITH " + ELIGIBLE_CTE + """,
daily AS (
  SELECT origin, make_date(year, CAST(month AS INTEGER), CAST(day_of_month AS INTEGER)) AS d,
         count(*) AS flights, count(*) FILTER (label = 1.0) AS delayed
  FROM eligible GROUP BY ALL
)
SELECT a.origin, strftime(a.d, '%Y%m%d') AS date_key, a.flights, a.delayed,
       a.delayed / a.flights AS delay_rate, CAST(sum(b.flights) AS BIGINT) AS flights_7d,
       sum(b.delayed) / sum(b.flights) AS delay_rate_7d
FROM daily a JOIN daily b ON a.origin IS NOT DISTINCT FROM b.origin AND b.d BETWEEN a.d - 6 AND a.d
GROUP BY ALL"""

DELAY_CAUSE_MINUTES_SQL = "WITH causes AS (" + " UNION ALL ".join(
    f"SELECT origin, '{cause}' AS cause, {_int(cause + '_delay')} AS m "
    "FROM flight_rows WHERE year IS DISTINCT FROM 'Year'" for cause in fl.DELAY_CAUSES) + """),
sums AS (SELECT origin, cause, count(*) AS flights, CAST(sum(m) AS BIGINT) AS minutes
         FROM causes WHERE m > 0 GROUP BY ALL)
SELECT *, minutes / sum(minutes) OVER (PARTITION BY origin) AS share FROM sums"""
