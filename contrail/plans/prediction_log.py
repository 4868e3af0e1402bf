"""Jobs over the scoring stream's prediction log: confusion counts and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.evaluation import (confusion_counts, metrics_report_line,
                                           parse_prediction_lines, with_metrics)
from contrail.session import fresh_folder
from contrail.sources import tables


def scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_prediction_lines(tables.prediction_log(spark, data_dir), ("batch_dir",))


def confusion_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, tn, fp, fn and their total over every well-formed prediction line."""
    counts = confusion_counts(scored_lines(spark, data_dir))
    return counts.selectExpr("tp", "tn", "fp", "fn", "tp + tn + fp + fn AS total")


def classification_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the delayed class over the log."""
    return with_metrics(confusion_counts(scored_lines(spark, data_dir))) \
        .select("precision", "recall", "f1", "accuracy")


def write_metrics_line(metrics: DataFrame, path: str) -> DataFrame:
    """Write the one-line report as a one-line text output and return it."""
    line = metrics_report_line(metrics).checkpoint(eager=True)
    line.coalesce(1).write.mode("errorifexists").text(path)
    return line


def metrics_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics report line for the log, also written as text."""
    metrics = classification_metrics_report(spark, data_dir)
    return write_metrics_line(metrics, fresh_folder(spark, "metrics-line"))


def prediction_log_batch_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics per output folder of the log."""
    return with_metrics(confusion_counts(scored_lines(spark, data_dir), ["batch_dir"]))


def prediction_log_origin_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics per origin airport of the logged flights."""
    return with_metrics(confusion_counts(scored_lines(spark, data_dir), ["origin"]))


# -- statements of the results (DuckDB SQL over the same tables) -------------------

_GOOD_LINES = r"""
good AS (
  SELECT batch_dir,
         regexp_extract(value, '^Flight Number [0-9]+, from ([^,:]+), destination = ', 1) AS origin,
         CAST(regexp_extract(value, 'prediction for delay= (0\.0|1\.0), actual', 1) AS DOUBLE) AS p,
         CAST(regexp_extract(value, 'actual delay=(0\.0|1\.0)$', 1) AS DOUBLE) AS a
  FROM prediction_log
  WHERE regexp_full_match(value, 'Flight Number [0-9]+, from [^,:]+, destination = [^,:]+:prediction for delay= (0\.0|1\.0), actual delay=(0\.0|1\.0)')
)"""

_COUNTS = """count(*) FILTER (WHERE p = 1 AND a = 1) AS tp,
       count(*) FILTER (WHERE p = 0 AND a = 0) AS tn,
       count(*) FILTER (WHERE p = 1 AND a = 0) AS fp,
       count(*) FILTER (WHERE p = 0 AND a = 1) AS fn"""

_METRICS = """
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
       THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / (tp / (tp + fp) + tp / (tp + fn)) END AS f1,
  CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy"""

CONFUSION_MATRIX_SQL = "WITH " + _GOOD_LINES + f"""
SELECT tp, tn, fp, fn, tp + tn + fp + fn AS total FROM (SELECT {_COUNTS} FROM good)"""

CLASSIFICATION_METRICS_SQL = "WITH " + _GOOD_LINES + f"""
SELECT {_METRICS} FROM (SELECT {_COUNTS} FROM good)"""


def _two_decimals(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN 'NaN' "
            f"ELSE printf('%.2f', round(CAST({expr} AS DECIMAL(38, 10)), 2)) END")


METRICS_LINE_SQL = "WITH " + _GOOD_LINES + f""",
m AS (SELECT {_METRICS} FROM (SELECT {_COUNTS} FROM good))
SELECT 'precision = ' || {_two_decimals('precision')} || ', recall = ' || {_two_decimals('recall')}
       || ', F1 = ' || {_two_decimals('f1')} || ', accuracy = ' || {_two_decimals('accuracy')}
       AS line
FROM m"""

PREDICTION_LOG_BATCH_METRICS_SQL = "WITH " + _GOOD_LINES + f"""
SELECT batch_dir, tp, tn, fp, fn, {_METRICS}
FROM (SELECT batch_dir, {_COUNTS} FROM good GROUP BY batch_dir)"""

PREDICTION_LOG_ORIGIN_METRICS_SQL = "WITH " + _GOOD_LINES + f"""
SELECT origin, tp, tn, fp, fn, {_METRICS}
FROM (SELECT origin, {_COUNTS} FROM good GROUP BY origin)"""
