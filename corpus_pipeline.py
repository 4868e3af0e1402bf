"""Turn raw documents into training shards.

``STAGES`` are applied in order. Each takes the documents that the one before it
kept, as a table in the shared work folder, and all but the last return rows with
the columns of ``documents``. ``run`` applies them all and returns the shards.

1. Quality rules: documents that fail the form checks or the verdict go.
2. Near copies: of each class of similar documents, the one with the smallest id stays.
3. Decontamination: documents that hold a benchmark passage go.
4. Mixing: sources are repeated or thinned to their target weights.
5. Sharding: every shard gets the same mixture.

Every row is judged by itself, also where ids are null or repeated: stages 2 and 3
number the rows and go by these numbers. Of copies, one with an id stays before
those without.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import contamination
from contrail.llm.mixing import mix_documents
from contrail.llm.quality import quality_verdicts
from contrail.llm.sharding import shard_documents
from contrail.llm.similarity import similar_documents
from contrail.llm.tables import numbered, packed, read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_verdicts(docs, read_table(spark, data_dir, "labels")).where("kept").select(*docs.columns)


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("id").alias("doc_id"), F.col("row.text").alias("text"))


def _without(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    return rows.join(stored(ids.select("id"), name), "id", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    rows = numbered(packed(docs), "id")
    others = stored(similar_documents(_texts(rows)).where("component_id <> id").select("id", "component_id"), "classes")
    classes = others.unionByName(others.select(F.col("component_id").alias("id"), "component_id").distinct())
    members = stored(classes.join(rows.select("id", F.col("row.doc_id").alias("doc_id")), "id"), "members")
    stays = members.groupBy("component_id").agg(
        F.min_by("id", F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("id"))
    return _without(rows, members.join(stays.select("id"), "id", "left_anti"), "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    rows = numbered(packed(docs), "id")
    found = contamination(_texts(rows), read_table(spark, data_dir, "benchmark"))
    return _without(rows, found.where("n_hit > 0"), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``: the sharded training corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
