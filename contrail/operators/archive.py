"""A typed flight archive that the same lines can be loaded into again.

The archive is a Parquet table partitioned by year and month. Next to the 29 typed
fields it keeps a digest of the line as received, by which a later load knows the
flights that are there already. Lines without a real date go to a quarantine table,
unchanged. Both tables only ever grow by what they lack, so a load that is repeated,
or broken off and started again, leaves them as one complete load would.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import calendar_date, int_text, na_to_null
from contrail.operators.flights import not_header
from contrail.schemas import FLIGHT_FIELDS
from contrail.session import kept_table

TEXT_FIELDS = ("unique_carrier", "tail_num", "origin", "dest", "cancellation_code")
MONTH_PARTS = 32


def line_digest(columns: tuple[str, ...] = FLIGHT_FIELDS) -> Column:
    """A digest of the fields as written, which tells null from every text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def _existing(rows: DataFrame, path: str) -> DataFrame | None:
    try:
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _add(rows: DataFrame, path: str, there: DataFrame | None, keys: list[str], partitions: list[str]) -> None:
    """Append those of ``rows`` whose keys are not ``there`` yet."""
    if there is not None:
        rows = rows.join(there.select(*keys), keys, "left_anti")
        if rows.isEmpty():
            return
        # The join has mixed the months again: those of a partition go to few files.
        rows = rows.hint("rebalance", *[F.col(c) for c in partitions]) if partitions else rows
    rows.write.mode("append").partitionBy(*partitions).parquet(path)


def distinct_flights(lines: DataFrame) -> DataFrame:
    """Typed flights of datable lines, one for all equal lines.

    The wide rows move once: each month is dealt to ``MONTH_PARTS`` groups by the
    lines' digests, so that equal lines meet in the task that also writes their month.
    Nothing is sorted before that, where a task may hold far more than its memory.
    """
    typed = [(na_to_null(F.col(c)) if c in TEXT_FIELDS else int_text(F.col(c))).alias(c) for c in FLIGHT_FIELDS]
    place = ["year", "month", "_part"]
    flights = (lines.select(*typed, line_digest().alias("line_digest"))
               .withColumn("_part", F.pmod(F.xxhash64("line_digest"), F.lit(MONTH_PARTS))).repartition(*place))
    return (flights.groupBy(*place, "line_digest")
            .agg(*[F.first(c).alias(c) for c in FLIGHT_FIELDS if c not in place])
            .select(*FLIGHT_FIELDS, "line_digest"))


def load_flight_archive(rows: DataFrame, archive: str, quarantine: str) -> DataFrame:
    """Load flight lines; return ``(year, month, lines_read, flights_written)``.

    Lines that are equal in all fields as written are one flight. Numbers are stored
    as integers, with null for ``NA`` and anything else that is no integer. Lines set
    aside are counted in a row without year and month.
    """
    lines = rows.where(not_header())
    year, month, day = (int_text(F.col(c)) for c in ("year", "month", "day_of_month"))
    lines = lines.withColumn("_dated", calendar_date(year, month, day).isNotNull())
    flights = distinct_flights(lines.where("_dated"))
    there = _existing(flights, archive)
    if there is not None:
        flights = kept_table(flights, "flight-load")  # compared with the archive, then counted
    _add(flights, archive, there, ["year", "month", "line_digest"], ["year", "month"])
    if there is None:
        flights = _existing(flights, archive)  # a new archive holds the flights of this load alone
    undated = lines.where(~F.col("_dated")).drop("_dated")
    identity = F.struct(F.col("line_id"), line_digest(("src_file", *FLIGHT_FIELDS)))
    undated = undated.withColumn("line_digest", F.unhex(F.sha2(F.to_json(identity), 256)))
    _add(undated, quarantine, _existing(undated, quarantine), ["line_digest"], [])
    read = lines.groupBy(F.when(F.col("_dated"), year).alias("year"), F.when(F.col("_dated"), month).alias("month")).agg(
        F.count(F.lit(1)).alias("lines_read"))
    written = flights.groupBy("year", "month").agg(F.count(F.lit(1)).alias("flights_written"))
    return read.join(written, ["year", "month"], "left").select(
        "year", "month", "lines_read", F.coalesce("flights_written", F.lit(0)).cast("long").alias("flights_written"))
