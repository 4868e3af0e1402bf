"""Mix sources to target weights by repeating or thinning their documents.

One aggregation gives the words of each source. Each source's target divided by
its words is its repetition rate: a document is taken ``floor(rate)`` times and
once more when a number seeded by its id falls below the rate's fraction. So
the expected words of a source equal its target, and a rerun takes the same
documents.

Targets share out a total by weight. No source is repeated more than ``most``
times; what it cannot take goes to the others by their weights, again and again
until no target is above its limit.

A null source is a source of its own, null texts have no words, and rows with
equal ids are taken equally often. A source without words gets no copies, as no
repetition could bring it nearer to a target. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import group_key, packed, read_table, seeded_share, stored, unpacked
from contrail.llm.text import word_count

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0


def source_targets(sources: DataFrame, total_share: float = TOTAL_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``weight`` > 0, ``source_size``).

    Sources are sorted by the level at which they reach their limit. ``_level``
    is the words per unit of weight if exactly the sources before this one are
    at their limits; the first one that stays within its limit sets the level
    of all that follow.
    """
    limit = F.col("source_size") * most
    place = F.struct((limit / F.col("weight")).alias("level"), F.col("_source").alias("source"))
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("_level", left / weight)
    within = F.col("_level") * F.col("weight") <= limit
    return (levels.withColumn("_level", F.min_by("_level", F.when(within, place)).over(every))
            .withColumn("target", F.coalesce(F.least(limit, F.col("_level") * F.col("weight")), limit))
            .drop("_level"))


def cyclic_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Weigh sources in code-point order, null last, by repeating ``weights``."""
    place = F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))


def with_copies(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most: float = MOST_COPIES, seed: int = 29) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number of
    times the mix takes the document. ``size`` is what targets are counted in."""
    key = group_key(F.col(source))
    sources = (docs.groupBy(key.alias("_source"), F.col(source).cast("string").alias("source"))
               .agg(F.sum(size).cast("double").alias("source_size")))
    # One row per source, stored so that the join below is planned by its size.
    targets = stored(source_targets(cyclic_weights(sources, weights), total_share, most)
                     .select("_source", "source_size", "target"), "mixture-targets")
    rows = packed(docs).withColumn("_source", group_key(F.col("row").getField(source)))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = seeded_share(seed, F.col("row").getField(doc_id)) < rate - F.floor(rate)
    return unpacked(rows.join(targets, "_source"), docs.columns,
                    source_size=F.col("source_size").cast("long"), target=F.col("target"),
                    copies=(F.floor(rate) + extra.cast("long")).cast("int"))


def mix_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the
    columns of ``docs``."""
    counted = with_copies(docs, word_count(F.col(text)), **options)
    return (packed(counted).withColumn("_copy", F.explode(
        F.array_repeat(F.lit(True), F.col("row").getField("copies"))))
        .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that the mix takes from it."""
    sizes = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "document-words")
    return with_copies(sizes, F.col("size")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
