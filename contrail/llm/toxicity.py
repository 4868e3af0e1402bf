"""Toxicity scores from a sparse logistic regression over hashed word grams.

Features are the presence of words, word pairs and pairs with one word skipped,
hashed into ``FEATURES`` places. The weights are learned by FTRL-proximal: every
coordinate has its own learning rate, and an L1 penalty keeps at exactly zero
all weights without steady evidence. What remains is a short list that travels
to the tasks with the scoring function, whatever the corpus's size.

The classifier is fitted on at most ``MOST_LABELLED`` labelled documents, the ones
whose seeded id hashes are lowest. Only the text is an input of a score. Null and
empty texts have no features and get the score of the intercept. Without labels
all weights are zero and every score is 0.5. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, seeded_hash
from contrail.llm.words import ALPHANUMERIC, Words, mixed, words

FEATURES = 2**20
MOST_LABELLED = 20_000
HELD_OUT_MODULUS = 5


def features(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` of all grams in a block, repeats included."""
    row, h = block.rows(), block.hashes
    rows, values = [row], [h]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        values.append(mixed(h[:-gap][same] * np.uint64(2 * gap + 1) + h[gap:][same]))
    return np.concatenate(rows), (np.concatenate(values) % np.uint64(FEATURES)).astype(np.int32)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words(batch.column(2), ALPHANUMERIC):
            row, feature = features(block)
            unique = np.unique(row.astype(np.int64) * FEATURES + feature)
            bounds = np.searchsorted(unique, np.arange(len(block.counts) + 1) * FEATURES).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).slice(block.first, len(block.counts)) for k in (0, 1)]
                + [pa.ListArray.from_arrays(bounds, pa.array((unique % FEATURES).astype(np.int32)))],
                ["place", "label", "features"])


class Ftrl:
    """FTRL-proximal logistic regression; the last coordinate is the intercept."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        l1 = np.where(at == FEATURES, 0.0, self.l1)
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / rate, 0.0)

    def learn(self, at: np.ndarray, label: float) -> None:
        at = np.append(at, FEATURES)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def _fitted(passes: int):
    """Learn from the rows of one task, in their order; emit weights that are not 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(lists.to_numpy(), label) for b in batches
                for lists, label in zip((x.values for x in b.column(2)), b.column(1).to_pylist())]
        model = Ftrl()
        for _ in range(passes):
            for at, label in rows:
                model.learn(at, label)
        weights = model.weights(np.arange(FEATURES + 1))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])
    return run


def fit(labelled: DataFrame, most: int = MOST_LABELLED, passes: int = 5, seed: int = 3) -> dict[int, float]:
    """Weights by feature, learned from ``(doc_id, text, label)``."""
    place = seeded_hash(seed, F.col("doc_id"))
    rows = (labelled.where("label IS NOT NULL").select(place.alias("place"), F.col("label").cast("double"), "text")
            .mapInArrow(_feature_lists, "place long, label double, features array<int>"))
    return {r["feature"]: r["weight"] for r in rows.orderBy("place").limit(most).coalesce(1)
            .mapInArrow(_fitted(passes), "feature long, weight double").collect()}


def scored(docs: DataFrame, weights: dict[int, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, score)`` for every row, the chance that its text is toxic."""
    at = np.array(sorted(weights), np.int64)
    values = np.array([weights[i] for i in at.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES + 1)
        table[at] = values
        for batch in batches:
            for block in words(batch.column(1), ALPHANUMERIC):
                row, feature = features(block)
                used = table[feature] != 0
                hits = np.unique(row[used].astype(np.int64) * FEATURES + feature[used])
                total = table[FEATURES] + np.bincount(hits // FEATURES, table[hits % FEATURES], len(block.counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(total)),
                     pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["id", "score"])

    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, score double")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document. One labelled document in five, by the
    checksum of its id, is held out from learning so that scores can be tested."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_MODULUS == 0
    chosen = (read_table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").alias("label"))
              .orderBy(seeded_hash(3, F.col("doc_id")), "doc_id").limit(MOST_LABELLED))
    weights = fit(docs.join(F.broadcast(chosen), "doc_id"))
    return scored(docs, weights).select(
        F.col("id").alias("doc_id"), F.coalesce(
            F.crc32(F.col("id").cast("string").cast("binary")) % HELD_OUT_MODULUS == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
