"""Flight feed streams that watch the delay model's ground and keep learning.

``drift``: do arriving flights still look like those the model was trained on? Each
batch adds counts of feature values per feed file. They are compared with the
baseline's distributions, which are saved once.

``learning``: a delay model that scores each feed file with what earlier files have
taught it, and then learns from that file. It keeps flights and delays per value of
``LEARNED``; a flight's probability is the overall share plus what its values add.
What files before each one have taught is a running sum, so the many files of a batch
are scored side by side. Files must arrive whole and in the order of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from contrail.operators.flights import eligible_flights
from contrail.schemas import FEATURES
from contrail.streaming.runner import read_batches, start_foreach_batch, write_batch

ALARM = 2.7
LEARNED = ("all", "dep_hour", "month")
STEADY = 200.0  # flights that an unknown value counts as average

VALUE_COUNTS = StructType([StructField("src_file", StringType()), StructField("feature", StringType()),
                           StructField("value", DoubleType()), StructField("n", LongType())])
TAUGHT = StructType([StructField("feature", StringType()), StructField("value", DoubleType()),
                     StructField("n", LongType()), StructField("delayed", DoubleType())])
LEARNED_SCORES = StructType([StructField("src_file", StringType()), StructField("line_id", LongType()),
                             StructField("delay_probability", DoubleType()), StructField("label", DoubleType())])


def _values(features: tuple[str, ...]):
    """A flight's ``(feature, value)`` pairs; ``all`` has one value."""
    return F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), (F.lit(0.0) if f == "all" else F.col(f)).alias("value"))
                              for f in features]))


def value_counts(flights: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return flights.select(*keys, _values(FEATURES)).groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def start_drift_counts(rows: DataFrame, year: int, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the feature values of arriving flights of ``year`` per feed file."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        flights = eligible_flights(batch, ("src_file",)).where(F.col("year") == year)
        write_batch(value_counts(flights, ("src_file",)), sink, batch_id)

    return start_foreach_batch(rows, handle, checkpoint, trigger)


def drift(spark: SparkSession, sink: str, baseline: DataFrame) -> DataFrame:
    """``(src_file, feature, flights, shift, alarm)`` for all files counted so far.

    ``baseline`` has the ``value_counts`` of the training flights. ``shift`` is the
    largest difference between the file's and the baseline's shares of flights up to
    any value. It raises the alarm if chance would hardly ever make it as large.
    """
    files = (read_batches(spark, sink, VALUE_COUNTS).groupBy("src_file", "feature", "value").agg(F.sum("n").alias("n")))
    # The baseline's share up to and below every value that occurs anywhere; one row per value.
    places = (baseline.select("feature", "value", F.col("n").alias("base"))
              .unionByName(files.select("feature", "value", F.lit(0).cast("long").alias("base")).distinct())
              .groupBy("feature", "value").agg(F.sum("base").alias("base")))
    whole = Window.partitionBy("feature")
    up_to = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    places = places.select("feature", "value", F.sum("base").over(whole).alias("m"), F.sum("base").over(up_to).alias("upto"), "base")
    file = Window.partitionBy("src_file", "feature")
    so_far = file.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = files.join(places, ["feature", "value"]).select(
        "src_file", "feature", "m", F.sum("n").over(file).alias("flights"), "n", F.sum("n").over(so_far).alias("own"), "upto", "base")
    # Between two of its values the file's share stands still, so it is furthest from the baseline at one end.
    apart = F.greatest(F.abs(F.col("own") / F.col("flights") - F.col("upto") / F.col("m")),
                       F.abs((F.col("own") - F.col("n")) / F.col("flights") - (F.col("upto") - F.col("base")) / F.col("m")))
    limit = ALARM * F.sqrt((F.col("flights") + F.col("m")) / (F.col("flights") * F.col("m")))
    return (shares.where("m > 0").groupBy("src_file", "feature", "flights", "m").agg(F.max(apart).alias("shift"))
            .select("src_file", "feature", "flights", "shift", (F.col("shift") > limit).alias("alarm")))


def start_learning(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score each arriving feed file, then learn from it.

    Each batch writes its scores, and all that was learned up to its end. A repeated
    batch begins with what the batch before it had learned, so it changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flights = eligible_flights(batch, ("src_file",))
        learned = read_batches(spark, f"{out_dir}/learned", TAUGHT).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        taught = (flights.select("src_file", _values(LEARNED), "label").groupBy("src_file", "feature", "value")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("delayed")).checkpoint(eager=True))
        # Every file's sums for all values that occur, before it is learned from.
        earlier = Window.partitionBy("feature", "value").orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
        start = learned.select(F.lit("").alias("src_file"), *TAUGHT.fieldNames())
        known = start.unionByName(taught).select(
            "src_file", "feature", "value", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "delayed")])
        parts = {f: known.where(F.col("feature") == f).select(
            "src_file", F.col("value").alias(f), F.col("n").alias(f"{f}_n"), F.col("delayed").alias(f"{f}_delayed")) for f in LEARNED}
        overall = (F.col("all_delayed") + 1.0) / (F.col("all_n") + 2.0)
        scored = flights.join(parts["all"].drop("all"), "src_file")
        chance = overall
        for f in LEARNED[1:]:
            scored = scored.join(parts[f], ["src_file", f])
            chance = chance + (F.col(f"{f}_delayed") + STEADY * overall) / (F.col(f"{f}_n") + STEADY) - overall
        scored = scored.select("src_file", "line_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("delay_probability"), "label")
        write_batch(scored, f"{out_dir}/scores", batch_id)
        total = learned.unionByName(taught.drop("src_file")).groupBy("feature", "value").agg(
            F.sum("n").alias("n"), F.sum("delayed").alias("delayed"))
        write_batch(total, f"{out_dir}/learned", batch_id)

    return start_foreach_batch(rows, handle, checkpoint, trigger)


def read_learned_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/scores", LEARNED_SCORES).drop("batch_id")
