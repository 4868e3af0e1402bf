"""Find benchmark passages inside training documents by winnowing.

Texts become word sequences (A-Z folded; letters, digits and everything beyond
ASCII). A *window* of an item is any ``WINDOW`` consecutive words of it, or the
whole item when it is shorter. A document word is hit when it lies in an
occurrence of a window.

1. Winnowing: of every ``WINDOW - GRAM + 1`` neighbouring ``GRAM``-word hashes
   the smallest is kept, in documents and items alike. Two texts that share
   ``WINDOW`` words in a row share all hashes of that stretch, so they keep the
   same smallest one: no shared window can be missed. Items too short for this
   are searched by the hash of all their words.
2. The fingerprints of both sides are joined.
3. Each hit is extended to the full windows around it, and these are joined with
   the items' windows. Only windows that match in full count.

Null and empty documents have no words and no hits; null and empty items match
nothing, and neither do items with a null id. Repeated items count by their
distinct ids. Documents are told apart by id: rows that share one are reported
as one, with the words of the longest. Documents without an id show no hits: number
the rows first (see ``tables.numbered``) if ids may be missing. Without documents or items the result has
no rows or no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, stored
from contrail.llm.words import ALPHANUMERIC, Words, grams, words

WINDOW = 10
GRAM = 5


def _winnowed(block: Words) -> np.ndarray:
    """Positions of the gram hashes that winnowing keeps."""
    span = WINDOW - GRAM + 1
    n = len(block.hashes) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64)
    begins = grams(block.hashes, block.offsets, WINDOW)[1]
    hashes = _all_grams(block.hashes, GRAM)
    best, at = hashes[begins], begins.copy()
    for step in range(1, span):
        other = hashes[begins + step]
        lower = other <= best
        best = np.where(lower, other, best)
        at[lower] = begins[lower] + step
    kept = np.zeros(len(hashes), bool)
    kept[at] = True
    return np.flatnonzero(kept)


def _all_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` words from every position, text borders ignored."""
    return grams(hashes, np.array([0, len(hashes)]), n)[0]


def _rows(ids: pa.Array, block: Words, at: np.ndarray, length: int, hashes: np.ndarray) -> pa.RecordBatch:
    row = block.rows()[at]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(row + block.first)), pa.array((at - block.offsets[row]).astype(np.int32)),
         pa.array(np.full(len(at), length, np.int32)), pa.array(hashes.view(np.int64))],
        ["id", "at", "length", "hash"])


def _fingerprints(short: list[int] | None):
    """Rows ``(id, at, length, hash)`` of documents, or of items if ``short`` is
    None. ``length`` is ``WINDOW`` for winnowed grams; otherwise the row stands
    for that many words, which make up a whole short item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(1), ALPHANUMERIC):
                at = _winnowed(block)
                if len(at):
                    yield _rows(batch.column(0), block, at, WINDOW, _all_grams(block.hashes, GRAM)[at])
                for length in range(1, WINDOW) if short is None else short:
                    hashes, at = block.grams(length)
                    if short is None:
                        whole = block.counts[block.rows()[at]] == length
                        hashes, at = hashes[whole], at[whole]
                    if len(at):
                        yield _rows(batch.column(0), block, at, length, hashes)
    return run


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words(batch.column(1), ALPHANUMERIC):
            hashes, at = block.grams(WINDOW)
            yield _rows(batch.column(0), block, at, WINDOW, hashes)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``(id, text, hits)``: the text's number of words, and start and hash
    of every full window that contains a gram at one of the hits."""
    for batch in batches:
        hits = batch.column(2)
        for block in words(batch.column(1), ALPHANUMERIC):
            own = hits.slice(block.first, len(block.counts))
            row = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()) * own.is_valid().to_numpy(False))
            first = own.flatten().to_numpy() + block.offsets[row]
            near = np.zeros(len(block.hashes), bool)
            for back in range(WINDOW - GRAM + 1):
                near[(first - back)[first - back >= block.offsets[row]]] = True
            hashes, at = block.grams(WINDOW)
            hashes, at = hashes[near[at]], at[near[at]]
            rows = np.searchsorted(block.offsets, at, "right") - 1
            bounds = pa.array(np.searchsorted(at, block.offsets).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(own)), pa.array(block.counts),
                 pa.ListArray.from_arrays(bounds, pa.array((at - block.offsets[rows]).astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(hashes.view(np.int64)))],
                ["id", "n_words", "starts", "hashes"])


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                   text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All occurrences of item windows, and the documents' numbers of words.

    The first table has ``(id, start, length, item)``, the second ``(id, n_words)``.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    kind = docs.schema["id"].dataType.simpleString()
    item_kind = items.schema["id"].dataType.simpleString()
    prints = "at int, length int, hash long"

    known = stored(items.mapInArrow(_fingerprints(None), f"id {item_kind}, {prints}")
                   .select("length", "hash", F.col("id").alias("item")).distinct(), "item-fingerprints")
    short = sorted(r["length"] for r in known.where(F.col("length") < WINDOW).select("length").distinct().collect())
    seeds = docs.mapInArrow(_fingerprints(short), f"id {kind}, {prints}").join(known, ["length", "hash"])
    seeds = stored(seeds.select("id", "at", "length", F.when(F.col("length") < WINDOW, F.col("item")).alias("item"))
                   .distinct(), "fingerprint-hits")

    places = stored(seeds.where(F.col("length") == WINDOW).groupBy("id").agg(F.collect_set("at").alias("hits")),
                    "hit-documents")
    around = stored(docs.join(places, "id", "left").select("id", "text", "hits").mapInArrow(
        _extended, f"id {kind}, n_words long, starts array<int>, hashes array<long>"), "hit-windows")
    windows = stored(items.mapInArrow(_item_windows, f"id {item_kind}, {prints}")
                     .select("hash", F.col("id").alias("item")).distinct(), "item-windows")
    full = (around.where(F.size("starts") > 0)
            .select("id", F.explode(F.arrays_zip("starts", "hashes")).alias("w"))
            .select("id", F.col("w.starts").alias("start"), F.lit(WINDOW).alias("length"), F.col("w.hashes").alias("hash"))
            .join(windows, "hash").select("id", "start", "length", "item"))
    whole = seeds.where(F.col("length") < WINDOW).select("id", F.col("at").alias("start"), "length", "item")
    return full.unionByName(whole), around.groupBy("id").agg(F.max("n_words").alias("n_words"))


def contamination(docs: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_hit`` words inside occurrences and
    the sorted list ``items`` of the items that occur."""
    found, sizes = benchmark_hits(docs, items, **columns)
    found = stored(found, "benchmark-hits")
    spans = found.groupBy("id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (spans.select("id", F.greatest(new, F.lit(0)).alias("new"))
               .groupBy("id").agg(F.sum("new").alias("n_hit")))
    named = found.groupBy("id").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return (sizes.join(covered.join(named, "id"), "id", "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it is benchmark text, and of which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
