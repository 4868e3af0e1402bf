"""Shards that all hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked, a row's fractional rank ``(rank + 0.5) / rows of the
source`` says how far into its source it lies, and all rows sorted by that
fraction form one sequence in which every stretch has the corpus's mixture. The
sequence is cut into shards whose row counts differ by one at most, so the rows
of a source in a shard also stay within a row or two of its fair share.

A null source is a source of its own. Repeated rows are kept, each with a slot
of its own. An empty table gives an empty result, and with fewer rows than
shards some shards stay empty. Existing columns ``shard`` and ``slot`` are
replaced; all others are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import (group_key, numbered, packed, rank_in_slices, read_table, seeded_hash, stored,
                                 unpacked)

SHARDS = 16


def shard_documents(docs: DataFrame, shards: int = SHARDS, source: str = "source",
                    doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0)."""
    rows = docs.count()
    bits = max(1, math.ceil(math.log2(max(rows, 1)) / 2))
    docs, columns = numbered(packed(docs)), docs.columns
    # Only these few columns are ranked; the documents themselves are joined once at the end.
    keyed = docs.select(
        "number", group_key(F.col("row").getField(source)).alias("_source"),
        seeded_hash(seed, F.col("row").getField(doc_id)).alias("_hash"))
    ranked = rank_in_slices(keyed, "_source", F.shiftright("_hash", 63 - bits),
                            [F.col("_hash"), F.col("number")], "_rank", "_size")
    placed = ranked.select("number", "_source", "_rank",
                           ((F.col("_rank") + 0.5) / F.col("_size")).alias("_part"))
    ordered = rank_in_slices(placed, None, F.floor(F.col("_part") * 2**bits),
                             [F.col("_part"), F.xxhash64(F.lit(seed), "_source"), F.col("_source")],
                             "_place")
    places = stored(ordered.select("number", "_place"), "shard-places")
    shard = F.expr(f"_place * {shards} div {max(rows, 1)}")
    return unpacked(docs.join(places, "number"), columns, shard=shard.cast("int"),
                    slot=F.col("_place") - F.expr(
                        f"((_place * {shards} div {max(rows, 1)}) * {rows} + {shards - 1}) div {shards}"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of equal row counts.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum,
    so that a reader can compare the shards' contents with the corpus.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")), "document-sizes")
    return shard_documents(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
