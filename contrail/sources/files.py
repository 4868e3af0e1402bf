"""Readers for raw text files as the feeds deliver them.

* booking files: headerless comma-separated lines with no quoting;
* airport files: four headerless comma-separated fields;
* on-time flight files: 29 quote-aware CSV fields, plain or bzip2 (the codec
  follows the file suffix and bzip2 splits across tasks), with a header line
  at the top of some files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import AIRPORT_CSV_SCHEMA, FLIGHT_CSV_SCHEMA


def booking_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Booking lines as a ``value`` column, the file name and a line id.

    The id is unique within one read of the files (it is not stable across
    reads); jobs over raw files use it only to name quarantined lines.
    """
    return (spark.read.text(path)
            .select(F.col("value"),
                    F.col("_metadata.file_name").alias("src_file"),
                    F.monotonically_increasing_id().alias("line_id")))


def airport_lines(spark: SparkSession, path: str) -> DataFrame:
    """Airport dimension from headerless four-field lines (no quoting)."""
    return (spark.read.schema(AIRPORT_CSV_SCHEMA)
            .option("quote", "")
            .option("mode", "PERMISSIVE")
            .csv(path))


def flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """All 29 fields of on-time files as text, the source file name and a line id.

    Header lines are read as data (their ``year`` is ``Year``) and removed by
    the flight operators, which also handle files whose header is not first.
    ``NA`` stays as text here so that parsing rules see what the file holds.
    Raw files carry no intake id, so ``line_id`` is a 64-bit hash of the file
    name and the line's fields: stable across reads, equal for identical lines
    of one file.
    """
    rows = (spark.read.schema(FLIGHT_CSV_SCHEMA)
            .option("header", "false")
            .option("quote", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
            .withColumn("src_file", F.col("_metadata.file_name")))
    fields = [F.col(c) for c in FLIGHT_CSV_SCHEMA.fieldNames()]
    return rows.withColumn("line_id", F.xxhash64(F.col("src_file"), *fields))
