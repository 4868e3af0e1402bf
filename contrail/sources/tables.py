"""Recorded feed tables stored as Parquet, one table per name in a folder.

Reading by name keeps every job independent of where the data lives: the
caller passes the folder, Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def booking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking feed: ``line_id``, ``arrived_at``, ``value`` (one line per row)."""
    return read_table(spark, data_dir, "booking_lines")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension: code, name, city, country."""
    return read_table(spark, data_dir, "airports")


def flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight feed rows: ``line_id``, ``src_file`` and 29 text fields."""
    return read_table(spark, data_dir, "flight_rows")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written by the scoring stream: ``log_id``, ``batch_dir``, ``value``."""
    return read_table(spark, data_dir, "prediction_log")
