"""Delay model jobs: split, year holdout, training, evaluation, save and scoring.

The classifier is a linear SVM over six standardised features (see
``operators.svm``); a saved model holds the scaler statistics and the weights
together, so scoring never refits anything.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import flight_description, prediction_line
from contrail.operators import flights as fl
from contrail.operators.delay_model import DelayModel
from contrail.operators.evaluation import metric_columns, metrics_report_line
from contrail.operators.keys import null_safe_join
from contrail.operators.risk import delay_risk, fit_delay_risk, risk_fields
from contrail.operators.scaling import fit_scaler, group_stats, standardize_by_group
from contrail.operators.splits import split_name, split_thresholds
from contrail.operators.svm import predict, train_linear_svm, train_linear_svm_by_group
from contrail.plans.flights import ELIGIBLE_CTE
from contrail.schemas import FEATURES
from contrail.session import fresh_folder, lasting_folder
from contrail.sources import tables

Z_FEATURES = tuple(f"z_{name}" for name in FEATURES)
RESULT_COLUMNS = ("train_rows", "test_rows", "tp", "tn", "fp", "fn",
                  "precision", "recall", "f1", "accuracy")


@dataclass(frozen=True)
class TrainingSettings:
    """The classifier's recipe: 100 full-batch steps, regularisation 1.0, step 1.0."""

    iterations: int = 100
    reg: float = 1.0
    step: float = 1.0


@dataclass(frozen=True)
class SplitSettings:
    seed: int = 11
    weights: tuple[float, float] = (0.6, 0.4)


def with_split(features: DataFrame, split: SplitSettings = SplitSettings()) -> DataFrame:
    return features.withColumn(
        "split", split_name(F.col("line_id"), split.seed, split.weights, ("train", "test")))


def evaluation_row(scored: DataFrame) -> DataFrame:
    """One row: set sizes, confusion counts over the test rows and metrics.

    ``scored`` holds every row of both sets with ``split``, ``prediction`` and
    ``label``; one aggregation computes everything.
    """
    test = F.col("split") == "test"
    p, y = F.col("prediction"), F.col("label")
    counts = scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & (p == 1.0) & (y == 1.0)).alias("tp"),
        F.count_if(test & (p == 0.0) & (y == 0.0)).alias("tn"),
        F.count_if(test & (p == 1.0) & (y == 0.0)).alias("fp"),
        F.count_if(test & (p == 0.0) & (y == 1.0)).alias("fn"))
    return counts.select("*", *metric_columns("test_rows"))


# -- year holdout -------------------------------------------------------------


def holdout_sets(eligible: DataFrame, origin: str = "ORD", train_year: int = 2007,
                 test_year: int = 2008):
    """Scaled training and test sets of one origin, and the fitted scaler.

    The scaler is fitted on the training year only and applied to both years.
    The origin's rows of both years are checkpointed once: fitting, training
    and evaluation then read that narrow table instead of re-parsing the feed.
    """
    rows = eligible.where((F.col("origin") == origin)
                          & F.col("year").isin(train_year, test_year)) \
        .select("line_id", "year", *FEATURES, "label").checkpoint(eager=True)
    scaler = fit_scaler(rows.where(F.col("year") == train_year), FEATURES)
    split = F.when(F.col("year") == train_year, F.lit("train")).otherwise(F.lit("test"))
    sets = rows.select("line_id", split.alias("split"), *scaler.columns("z_"), "label")
    return sets, scaler


def holdout_model(spark: SparkSession, data_dir: str, origin: str = "ORD",
                  train_year: int = 2007, test_year: int = 2008,
                  settings: TrainingSettings = TrainingSettings()):
    """The scaled holdout sets (lazy) and the model trained on their training rows."""
    eligible = fl.eligible_flights(tables.flight_rows(spark, data_dir), ("origin",))
    sets, scaler = holdout_sets(eligible, origin, train_year, test_year)
    weights = train_linear_svm(sets.where(F.col("split") == "train"), Z_FEATURES, "label",
                               settings.iterations, settings.reg, settings.step)
    model = DelayModel(scaler, tuple(weights))
    return sets, model


def score_scaled(sets: DataFrame, weights) -> DataFrame:
    return sets.withColumn("prediction", predict([F.col(z) for z in Z_FEATURES],
                                                 [F.lit(w) for w in weights]))


def year_holdout_sets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ORD flights of 2007 (train) and 2008 (test), scaled with 2007 statistics."""
    eligible = fl.eligible_flights(tables.flight_rows(spark, data_dir), ("origin",))
    return holdout_sets(eligible, "ORD")[0]


def svm_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the classifier trained on the ORD 2007 set."""
    return holdout_model(spark, data_dir)[1].weights_table(spark)


def svm_predict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the ORD 2008 flights with their labels."""
    sets, model = holdout_model(spark, data_dir)
    return (score_scaled(sets.where(F.col("split") == "test"), model.weights)
            .select("line_id", "prediction", "label"))


def delay_model_year_holdout(rows: DataFrame, origin: str = "ORD", train_year: int = 2007,
                             test_year: int = 2008,
                             settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Train on one origin's flights of one year and evaluate on the next year.

    Returns the metrics row (checkpointed, so reading it twice costs nothing).
    Nothing is saved.
    """
    eligible = fl.eligible_flights(rows, ("origin",))
    sets, scaler = holdout_sets(eligible, origin, train_year, test_year)
    sets = sets.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = train_linear_svm(sets.where(F.col("split") == "train"), Z_FEATURES, "label",
                                   settings.iterations, settings.reg, settings.step)
        result = evaluation_row(score_scaled(sets, weights)).checkpoint(eager=True)
    finally:
        sets.unpersist()
    return result.select(*RESULT_COLUMNS)


def delay_model_year_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ORD 2007, evaluate on ORD 2008, print and return the metrics."""
    result = delay_model_year_holdout(tables.flight_rows(spark, data_dir))
    for row in metrics_report_line(result).collect():
        print(row["line"])
    return result


# -- random split -------------------------------------------------------------


def train_random_split_model(spark: SparkSession, rows: DataFrame, model_path: str,
                             metrics_path: str, split: SplitSettings = SplitSettings(),
                             settings: TrainingSettings = TrainingSettings(),
                             drop_sentinel: bool = False, scale_on_all_rows: bool = False,
                             show_preview: bool = True) -> DataFrame:
    """The whole model job over raw flight rows.

    Prepares features of eligible flights, splits them 60/40 by a hash of the
    line id, fits the scaler (on training rows, or on all rows to reproduce
    the old behaviour), trains the classifier, evaluates on the test rows,
    saves scaler and weights as one model, and writes the one-line metrics
    report as text. Returns the metrics row.
    """
    features = fl.flight_features(rows)
    if drop_sentinel:
        features = fl.drop_sentinel_delay(features, -1)
    data = with_split(features, split).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if show_preview:
            fl.first_feature_rows(data.drop("split"), 5).show(truncate=False)
        train = data.where(F.col("split") == "train")
        scaler = fit_scaler(data if scale_on_all_rows else train, FEATURES)
        scaled_train = train.select(*scaler.columns("z_"), "label")
        weights = train_linear_svm(scaled_train, Z_FEATURES, "label", settings.iterations,
                                   settings.reg, settings.step)
        model = DelayModel(scaler, tuple(weights))
        model.save(spark, model_path)
        scored = data.select("split", "label", model.prediction().alias("prediction"))
        result = evaluation_row(scored).checkpoint(eager=True)
    finally:
        data.unpersist()
    metrics_report_line(result).coalesce(1).write.mode("errorifexists").text(metrics_path)
    return result.select(*RESULT_COLUMNS)


def delay_model_random_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-split model job; saves the model and the metrics line.

    Every call trains. Scoring jobs over the same input, also those of later
    sessions, load the newest model saved here.
    """
    out = f"{_models_folder(spark, data_dir, SplitSettings(), TrainingSettings())}/{uuid.uuid4().hex}"
    return train_random_split_model(spark, tables.flight_rows(spark, data_dir),
                                    f"{out}/model", f"{out}/metrics")


def delay_model_legacy_mode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-split job with delays of -1 dropped and the scaler fitted on all rows."""
    out = fresh_folder(spark, "delay-model-compat")
    return train_random_split_model(spark, tables.flight_rows(spark, data_dir),
                                    f"{out}/model", f"{out}/metrics",
                                    drop_sentinel=True, scale_on_all_rows=True)


def train_test_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60/40 split of eligible flights for seed 11."""
    return with_split(fl.flight_features(tables.flight_rows(spark, data_dir))) \
        .select("line_id", "split")


# -- one model per origin -----------------------------------------------------


def holdout_metrics_by_origin(eligible: DataFrame, train_year: int = 2007,
                              test_year: int = 2008,
                              settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Year-holdout evaluation for every origin at once.

    Statistics, training steps and evaluation are grouped by origin, so all
    models advance together and the rows of a large origin are combined
    map-side rather than gathered in one task.
    """
    rows = eligible.where(F.col("year").isin(train_year, test_year)).select(
        "origin", "line_id", "year", *FEATURES, "label").checkpoint(eager=True)
    years = rows.groupBy("origin").agg(
        F.count_if(F.col("year") == train_year).alias("_n_train"),
        F.count_if(F.col("year") == test_year).alias("_n_test"))
    both = years.where((F.col("_n_train") > 0) & (F.col("_n_test") > 0)).select("origin")
    rows = null_safe_join(rows, both, ["origin"], "left_semi")
    stats = group_stats(rows.where(F.col("year") == train_year), ["origin"], FEATURES)
    split = F.when(F.col("year") == train_year, F.lit("train")).otherwise(F.lit("test"))
    scaled = standardize_by_group(rows.withColumn("split", split), stats, ["origin"],
                                  ["origin", "line_id", "split", "label"], FEATURES)
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    weights = train_linear_svm_by_group(scaled.where(F.col("split") == "train"), ["origin"],
                                        Z_FEATURES, "label", settings.iterations,
                                        settings.reg, settings.step)
    wcols = [f"w_{z}" for z in Z_FEATURES]
    scored = null_safe_join(scaled, weights, ["origin"]).withColumn(
        "prediction", predict([F.col(z) for z in Z_FEATURES], [F.col(w) for w in wcols]))
    test = F.col("split") == "test"
    p, y = F.col("prediction"), F.col("label")
    counts = scored.groupBy("origin").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & (p == 1.0) & (y == 1.0)).alias("tp"),
        F.count_if(test & (p == 0.0) & (y == 0.0)).alias("tn"),
        F.count_if(test & (p == 1.0) & (y == 0.0)).alias("fp"),
        F.count_if(test & (p == 0.0) & (y == 1.0)).alias("fn"))
    result = counts.select("origin", *RESULT_COLUMNS[:6], *metric_columns("test_rows")).checkpoint(eager=True)
    scaled.unpersist()
    return result


def holdout_metrics_by_origin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-holdout metrics of one model per origin airport."""
    eligible = fl.eligible_flights(tables.flight_rows(spark, data_dir), ("origin",))
    return holdout_metrics_by_origin(eligible)


# -- scoring with a saved model -----------------------------------------------


def _table_identity(spark: SparkSession, data_dir: str) -> tuple:
    """Number, total size and newest modification time of the flight table's files."""
    return tuple(spark.read.format("binaryFile").load(tables.table_path(data_dir, "flight_rows")).agg(
        F.count(F.lit(1)), F.sum("length"), F.max("modificationTime").cast("string")).first())


def _models_folder(spark: SparkSession, data_dir: str, split: SplitSettings,
                   settings: TrainingSettings) -> str:
    """Where the models trained on this input with these settings are kept."""
    key = repr((data_dir, _table_identity(spark, data_dir), split, settings))
    return lasting_folder(spark, f"delay-models/{hashlib.sha256(key.encode()).hexdigest()[:16]}")


def _newest_model(spark: SparkSession, folder: str) -> str | None:
    try:
        newest = (spark.read.format("binaryFile").load(f"{folder}/*/model/part-*")
                  .select("path").orderBy(F.desc("modificationTime")).first())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return newest["path"].rsplit("/", 1)[0] if newest else None


def trained_model_path(spark: SparkSession, data_dir: str,
                       split: SplitSettings = SplitSettings(),
                       settings: TrainingSettings = TrainingSettings()) -> str:
    """Folder of the random-split model trained on ``data_dir``'s flights.

    Trains and saves it if the shared folder holds none for the same input files
    and settings; otherwise the newest saved model is taken.
    """
    folder = _models_folder(spark, data_dir, split, settings)
    path = _newest_model(spark, folder)
    if path is None:
        out = f"{folder}/{uuid.uuid4().hex}"
        train_random_split_model(spark, tables.flight_rows(spark, data_dir), f"{out}/model",
                                 f"{out}/metrics", split, settings, show_preview=False)
        path = f"{out}/model"
    return path


def evaluate_saved_model(model: DelayModel, rows: DataFrame, year: int) -> DataFrame:
    """Confusion counts and metrics of a loaded model on one year's flights."""
    eligible = fl.eligible_flights(rows).where(F.col("year") == year)
    scored = eligible.select("label", model.prediction().alias("prediction"))
    p, y = F.col("prediction"), F.col("label")
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((p == 1.0) & (y == 1.0)).alias("tp"),
        F.count_if((p == 0.0) & (y == 0.0)).alias("tn"),
        F.count_if((p == 1.0) & (y == 0.0)).alias("fp"),
        F.count_if((p == 0.0) & (y == 1.0)).alias("fn"))
    return counts.select("*", *metric_columns("test_rows"))


def saved_model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 2008's eligible flights with the saved random-split model."""
    model = DelayModel.load(spark, trained_model_path(spark, data_dir))
    return evaluate_saved_model(model, tables.flight_rows(spark, data_dir), 2008)


def delay_risk_scores(rows: DataFrame, model_path: str, train_year: int = 2007, test_year: int = 2008) -> DataFrame:
    """Learn one year's delay risks, save them, and score the next year's flights."""
    flights = risk_fields(rows)
    fit_delay_risk(flights.where(F.col("year") == train_year)).write.parquet(model_path)
    model = rows.sparkSession.read.parquet(model_path)
    return (delay_risk(flights.where(F.col("year") == test_year), model)
            .select("line_id", "delay_probability", "label"))


def delay_risk_scores_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a delay for every eligible flight of 2008, learned from 2007."""
    return delay_risk_scores(tables.flight_rows(spark, data_dir), fresh_folder(spark, "delay-risk"))


def score_flights(model: DelayModel, rows: DataFrame, keep=("line_id",)) -> DataFrame:
    """Prediction lines for every eligible flight, as the scoring stream writes them."""
    eligible = fl.eligible_flights(rows, ("flight_num", "origin", "dest",
                                          *[k for k in keep if k != "line_id"]))
    description = flight_description(F.col("flight_num"), F.col("origin"), F.col("dest"))
    scored = eligible.select(*keep, description.alias("description"),
                             model.prediction().alias("prediction"), "label")
    return scored.withColumn("line", prediction_line(F.col("description"),
                                                     F.col("prediction"), F.col("label")))


def batch_delay_scoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction lines of every eligible flight from the saved model."""
    model = DelayModel.load(spark, trained_model_path(spark, data_dir))
    return score_flights(model, tables.flight_rows(spark, data_dir))



# -- statements of the results (DuckDB SQL over the same tables) -------------------
# The training recipe written as a recursive query: one row of weights per
# step (per group), each step averaging the hinge subgradient over the
# training rows of its group.

_N = len(FEATURES)
_WS = [f"w{i}" for i in range(_N)]
_XS = [f"x{i}" for i in range(_N)]
_MARGIN = " + ".join(f"{w} * {x}" for w, x in zip(_WS, _XS))


def _z(name: str, stats: str = "") -> str:
    return (f"CASE WHEN {stats}s_{name} IS NULL OR {stats}s_{name} = 0 THEN 0.0 "
            f"ELSE ({name} - {stats}m_{name}) / {stats}s_{name} END")


def _stats_select(where: str = "", group: str = "") -> str:
    cols = ", ".join(f"avg({n}) AS m_{n}, stddev_samp({n}) AS s_{n}" for n in FEATURES)
    return f"SELECT {group + ', ' if group else ''}{cols} FROM rows {where} " \
           f"{'GROUP BY ' + group if group else ''}"


def _svm_cte(train: str, group: str = "", settings: TrainingSettings = TrainingSettings()) -> str:
    """CTE ``w`` with the weights after every step (``t``) of training on ``train``."""
    t1 = "(w.t + 1)"
    rate = f"({settings.step} / sqrt({t1}))"
    updates = ", ".join(
        f"w.{w} * (1 - {rate} * {settings.reg}) + {rate} * "
        f"avg(CASE WHEN tr.y * ({' + '.join(f'w.{a} * tr.{b}' for a, b in zip(_WS, _XS))}) < 1 "
        f"THEN tr.y * tr.{x} ELSE 0 END)" for w, x in zip(_WS, _XS))
    zeros = ", ".join(f"CAST(0 AS DOUBLE) AS {w}" for w in _WS)
    if group:
        start = f"SELECT DISTINCT {group}, 0 AS t, {zeros} FROM {train}"
        step = (f"SELECT w.{group}, {t1}, {updates} FROM w JOIN {train} tr "
                f"ON w.{group} IS NOT DISTINCT FROM tr.{group} "
                f"WHERE w.t < {settings.iterations} "
                f"GROUP BY w.{group}, w.t, {', '.join('w.' + w for w in _WS)}")
    else:
        start = f"SELECT 0 AS t, {zeros}"
        step = (f"SELECT {t1}, {updates} FROM w, {train} tr WHERE w.t < {settings.iterations} "
                f"GROUP BY w.t, {', '.join('w.' + w for w in _WS)}")
    return f"w AS ({start} UNION ALL {step})"


def _train_rows(source: str, where: str = "", group: str = "") -> str:
    xs = ", ".join(f"z_{n} AS {x}" for n, x in zip(FEATURES, _XS))
    return (f"SELECT {group + ', ' if group else ''}{xs}, "
            f"CASE WHEN label = 1.0 THEN 1.0 ELSE -1.0 END AS y FROM {source} {where}")


_PREDICTION = (f"CAST(CASE WHEN {' + '.join(f'fw.{w} * z_{n}' for w, n in zip(_WS, FEATURES))} > 1e-12 "
               "THEN 1.0 ELSE 0.0 END AS DOUBLE)")

_RESULT = """count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(*) FILTER (WHERE split = 'test' AND prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE split = 'test' AND prediction = 0 AND label = 0) AS tn,
       count(*) FILTER (WHERE split = 'test' AND prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE split = 'test' AND prediction = 0 AND label = 1) AS fn"""

_METRICS = """
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp > 0 THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn))
                        / (tp / (tp + fp) + tp / (tp + fn)) END AS f1,
  CASE WHEN test_rows > 0 THEN (tp + tn) / test_rows END AS accuracy"""

_HOLDOUT = "WITH RECURSIVE " + ELIGIBLE_CTE + """,
rows AS (SELECT * FROM eligible WHERE origin = 'ORD' AND year IN (2007, 2008)),
st AS (""" + _stats_select("WHERE year = 2007") + """),
sets AS (
  SELECT line_id, CASE WHEN year = 2007 THEN 'train' ELSE 'test' END AS split, """ + \
    ", ".join(f"{_z(n, 'st.')} AS z_{n}" for n in FEATURES) + """, label
  FROM rows, st
),
tr AS (""" + _train_rows("sets", "WHERE split = 'train'") + """),
""" + _svm_cte("tr") + """,
fw AS (SELECT * FROM w WHERE t = 100),
scored AS (SELECT sets.*, """ + _PREDICTION + """ AS prediction FROM sets, fw)
"""

YEAR_HOLDOUT_SETS_SQL = _HOLDOUT + "SELECT line_id, split, " + \
    ", ".join(f"z_{n}" for n in FEATURES) + ", label FROM sets"

SVM_TRAIN_SQL = _HOLDOUT + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feature, {w} AS weight FROM fw" for n, w in zip(FEATURES, _WS))

SVM_PREDICT_SQL = _HOLDOUT + "SELECT line_id, prediction, label FROM scored WHERE split = 'test'"

DELAY_MODEL_YEAR_HOLDOUT_SQL = _HOLDOUT + f"""
SELECT train_rows, test_rows, tp, tn, fp, fn, {_METRICS}
FROM (SELECT {_RESULT} FROM scored)"""


def _split_case(seed: int = 11, weights=(0.6, 0.4)) -> str:
    threshold = format(split_thresholds(weights)[0], "08x")
    return (f"CASE WHEN substr(md5('{seed}:' || CAST(line_id AS VARCHAR)), 1, 8) < "
            f"'{threshold}' THEN 'train' ELSE 'test' END")


TRAIN_TEST_SPLIT_SQL = "WITH " + ELIGIBLE_CTE + f"""
SELECT line_id, {_split_case()} AS split FROM eligible"""


def _random_split(drop_sentinel: bool = False, scale_on_all_rows: bool = False) -> str:
    keep = "WHERE dep_delay <> -1" if drop_sentinel else ""
    stats_where = "" if scale_on_all_rows else "WHERE split = 'train'"
    return "WITH RECURSIVE " + ELIGIBLE_CTE + f""",
rows AS (SELECT *, {_split_case()} AS split FROM eligible {keep}),
st AS ({_stats_select(stats_where)}),
sets AS (
  SELECT rows.*, """ + ", ".join(f"{_z(n, 'st.')} AS z_{n}" for n in FEATURES) + """
  FROM rows, st
),
tr AS (""" + _train_rows("sets", "WHERE split = 'train'") + """),
""" + _svm_cte("tr") + """,
fw AS (SELECT * FROM w WHERE t = 100),
scored AS (SELECT sets.*, """ + _PREDICTION + """ AS prediction FROM sets, fw)
"""


DELAY_MODEL_RANDOM_SPLIT_SQL = _random_split() + f"""
SELECT train_rows, test_rows, tp, tn, fp, fn, {_METRICS}
FROM (SELECT {_RESULT} FROM scored)"""

DELAY_MODEL_LEGACY_MODE_SQL = _random_split(True, True) + f"""
SELECT train_rows, test_rows, tp, tn, fp, fn, {_METRICS}
FROM (SELECT {_RESULT} FROM scored)"""

SAVED_MODEL_EVALUATION_SQL = _random_split() + f"""
SELECT test_rows, tp, tn, fp, fn, {_METRICS}
FROM (SELECT count(*) AS test_rows,
             count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
             count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
      FROM scored WHERE year = 2008)"""

_DESCRIPTION = ("'Flight Number ' || coalesce(flight_num, '') || ', from ' || "
                "coalesce(origin, '') || ', destination = ' || coalesce(dest, '')")
_LINE = (f"{_DESCRIPTION} || ':prediction for delay= ' || CAST(prediction AS VARCHAR) "
         "|| ', actual delay=' || CAST(label AS VARCHAR)")

BATCH_DELAY_SCORING_SQL = _random_split() + f"""
SELECT line_id, {_DESCRIPTION} AS description, prediction, label, {_LINE} AS line
FROM scored"""

_VISIBLE = ("NOT (starts_with(src_file, '_') OR starts_with(src_file, '.') "
            "OR ends_with(src_file, '._COPYING_'))")

STREAM_DELAY_SCORING_SQL = _random_split() + f"""
SELECT src_file, line_id, {_DESCRIPTION} AS description, prediction, label, {_LINE} AS line
FROM scored WHERE {_VISIBLE}"""

STREAM_PREDICTION_TALLY_SQL = _random_split() + f"""
SELECT count(*) AS scored, count(*) FILTER (WHERE prediction = label) AS "right",
       count(*) FILTER (WHERE prediction <> label) AS wrong
FROM scored WHERE {_VISIBLE}"""

STREAM_DELAY_SCORING_LEGACY_MODE_SQL = _random_split() + """,
vis AS (SELECT * FROM eligible WHERE """ + _VISIBLE + """),
fst AS (SELECT src_file, """ + ", ".join(
    f"avg({n}) AS m_{n}, stddev_samp({n}) AS s_{n}" for n in FEATURES) + """
        FROM vis GROUP BY src_file),
per_file AS (SELECT vis.src_file, line_id, label, """ + ", ".join(
    f"{_z(n, 'fst.')} AS z_{n}" for n in FEATURES) + """
             FROM vis JOIN fst ON vis.src_file = fst.src_file)
SELECT src_file, line_id, """ + _PREDICTION + """ AS prediction, label FROM per_file, fw"""

HOLDOUT_METRICS_BY_ORIGIN_SQL = "WITH RECURSIVE " + ELIGIBLE_CTE + """,
yr AS (SELECT * FROM eligible WHERE year IN (2007, 2008)),
ok AS (SELECT origin FROM yr GROUP BY origin
       HAVING count(*) FILTER (WHERE year = 2007) > 0 AND count(*) FILTER (WHERE year = 2008) > 0),
rows AS (SELECT yr.* FROM yr JOIN ok ON yr.origin IS NOT DISTINCT FROM ok.origin),
st AS (""" + _stats_select("WHERE year = 2007", "origin") + """),
sets AS (
  SELECT rows.origin, line_id, CASE WHEN year = 2007 THEN 'train' ELSE 'test' END AS split, """ + \
    ", ".join(f"{_z(n, 'st.')} AS z_{n}" for n in FEATURES) + """, label
  FROM rows JOIN st ON rows.origin IS NOT DISTINCT FROM st.origin
),
tr AS (""" + _train_rows("sets", "WHERE split = 'train'", "origin") + """),
""" + _svm_cte("tr", "origin") + """,
fw AS (SELECT * FROM w WHERE t = 100),
scored AS (SELECT sets.*, """ + _PREDICTION + """ AS prediction
           FROM sets JOIN fw ON sets.origin IS NOT DISTINCT FROM fw.origin)
SELECT origin, train_rows, test_rows, tp, tn, fp, fn, """ + _METRICS + """
FROM (SELECT origin, """ + _RESULT + """ FROM scored GROUP BY origin)"""
