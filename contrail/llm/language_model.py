"""Score documents with a gated recurrent language model and corpus counts.

Word counts come from every training document. The most frequent words become
symbols of their own in the network (see ``recurrent``); all others share classes
by their last letters. The network gives the chance of a word's class and, for
frequent words, of the word within it. For other words the class's chance is
multiplied by the word's smoothed share of the class in the corpus, so every text
has a proper probability, unseen words included.

Counts cover all training documents and stay distributed: tasks hold the
``KNOWN`` most frequent words, and the counts of all rarer ones are joined.

The network learns from all training documents too, ``PASSES`` times. In each pass
every task trains a network of its own on its documents, and the weights are then
averaged by the tokens behind them. Averages only make sense between networks that
use their states alike, so all begin with the weights of one small network, fitted
on the ``FITTED`` documents whose seeded id hashes are lowest.

A text's tokens are its words and one end. Null and empty texts are just an end.
Without training documents all counts are 0 and every token is unseen. Every row
is scored by itself, also where ids are null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.recurrent import MEMBERS, Network
from contrail.llm.tables import read_table, seeded_hash, stored
from contrail.llm.words import Words, words

KNOWN = 2**17
FITTED = 1000
PASSES = 2
MEANS = 16
MEMBER_CLASSES = 64
ENDINGS = 32
SCORED_TOKENS = 2**19
HIDDEN = 12
END = np.uint64(1)


def _tokens(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of all tokens, the ends included, and offsets."""
    last = block.data[block.ends - 1].astype(np.int64) | 0x20
    before = np.where(block.ends - block.starts > 1, block.data[np.maximum(block.ends - 2, 0)], 0) | 0x20
    ending = (last * 31 + before * 17) % ENDINGS
    places = block.offsets[1:]
    offsets = block.offsets + np.arange(len(block.offsets))
    return np.insert(block.hashes, places, END), np.insert(ending, places, 0), offsets


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, ending, n)``, summed over a few million neighbouring tokens."""
    def summed(waiting: list) -> pa.RecordBatch:
        hashes, endings = (np.concatenate(x) for x in zip(*waiting))
        unique, first, n = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(endings[first].astype(np.int32)),
                                           pa.array(n)], ["word", "ending", "n"])
    waiting, size = [], 0
    for batch in batches:
        for block in words(batch.column(0)):
            hashes, endings, _ = _tokens(block)
            waiting.append((hashes, endings))
            size += len(hashes)
            if size > 2**22:
                yield summed(waiting)
                waiting, size = [], 0
    if waiting:
        yield summed(waiting)


class Vocabulary:
    """The known words, their counts, and the symbol of each in the network."""

    def __init__(self, known: np.ndarray, n: np.ndarray):
        """``known`` is sorted by falling count; the end always comes first."""
        order = np.argsort(known)
        self.words, self.n = known[order], n[order]
        self.symbol = np.where(order < MEMBER_CLASSES * MEMBERS, order, -1)

    def find(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (-1 for words that are not known) and network symbols."""
        at = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        known = self.words[at] == hashes
        symbol = np.where(known, self.symbol[at], -1)
        return np.where(known, self.n[at], -1), np.where(symbol < 0, MEMBER_CLASSES * MEMBERS + endings, symbol)


def _network(symbol_counts: np.ndarray, weights: bytes | None) -> Network:
    """A new network, or one with the given weights."""
    net = Network(symbol_counts, MEMBER_CLASSES, MEMBER_CLASSES + ENDINGS, HIDDEN)
    if weights:
        values, at = np.frombuffer(weights, np.float32), 0
        for k in sorted(net.weights):
            shape, size = net.weights[k].shape, net.weights[k].size
            net.weights[k] = values[at: at + size].reshape(shape).copy()
            at += size
    return net


def _fit(vocabulary: Vocabulary, symbol_counts: np.ndarray, weights: bytes | None = None, passes: int = 1):
    """Train a network on the texts of one task; emit ``(n, weights)``, where
    ``n`` is the number of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, n = _network(symbol_counts, weights), 0
        for batch in batches:
            blocks = [_tokens(block) for block in words(batch.column(0))]
            if not blocks:
                continue
            symbols = np.concatenate([vocabulary.find(hashes, endings)[1] for hashes, endings, _ in blocks])
            offsets = np.append(0, np.cumsum(np.concatenate([np.diff(offsets) for *_, offsets in blocks])))
            for _ in range(passes):
                net.learn(symbols, offsets)
            n += len(symbols)
        if n:
            yield _weights_row(n, np.concatenate([net.weights[k].ravel() for k in sorted(net.weights)]))
    return run


def _weights_row(n: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([weights.astype(np.float32).tobytes()])], ["n", "weights"])


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights of several networks, averaged by the tokens they learned from."""
    n, total = 0, 0.0
    for batch in batches:
        for own, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            n, total = n + own, total + own * np.frombuffer(weights, np.float32).astype(float)
    if n:
        yield _weights_row(n, total / n)


def _trained(learned: DataFrame, vocabulary: Vocabulary, symbol_counts: np.ndarray, seed: int) -> bytes | None:
    """The network's weights after all passes; none without training documents."""
    schema = "n long, weights binary"
    order = seeded_hash(seed, F.col("id"))
    chosen = learned.select("id").orderBy(order, "id").limit(FITTED)
    sample = (learned.join(F.broadcast(chosen), "id", "left_semi").select("id", "text").repartition(1)
              .sortWithinPartitions(order, "id").select("text"))
    first = sample.mapInArrow(_fit(vocabulary, symbol_counts, passes=PASSES), schema).first()
    weights = bytes(first["weights"]) if first else None
    for _ in range(PASSES):
        # Tasks average most of the weights, so the driver sees a few networks at any size.
        means = (learned.select("text").mapInArrow(_fit(vocabulary, symbol_counts, weights), schema)
                 .repartition(MEANS).mapInArrow(_mean, schema).toArrow())
        for mean in _mean(means.to_batches()):
            weights = mean.column(1)[0].as_py()
    return weights


def _scored(vocabulary: Vocabulary, symbol_counts: np.ndarray, weights: bytes | None, rest: np.ndarray):
    """Per text: tokens, known ones, the network's log chance, the sums of log
    counts over known words, and the words whose counts must be joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = _network(symbol_counts, weights)  # without weights, the corpus counts decide
        for batch in batches:
            waiting, size, first = [], 0, 0
            for block in words(batch.column(1)):
                hashes, endings, offsets = _tokens(block)
                waiting.append((hashes, endings, *vocabulary.find(hashes, endings), np.diff(offsets)))
                size += len(hashes)
                if size > SCORED_TOKENS:
                    yield scores(net, batch.column(0), first, waiting)
                    first += sum(len(sizes) for *_, sizes in waiting)
                    waiting, size = [], 0
            if waiting:
                yield scores(net, batch.column(0), first, waiting)

    def scores(net: Network, ids: pa.Array, first: int, waiting: list) -> pa.RecordBatch:
        """Of the texts ``waiting``, which begin with row ``first``."""
        hashes, endings, n, symbols, sizes = (np.concatenate(x) for x in zip(*waiting))
        offsets = np.append(0, np.cumsum(sizes))
        row = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda x: np.bincount(row, x, len(sizes))
        logs = np.log(np.maximum(n, 0) + 1)
        outside = symbols >= MEMBER_CLASSES * MEMBERS
        rare = n < 0
        return pa.RecordBatch.from_arrays(
            [ids.slice(first, len(sizes)), pa.array(sizes), pa.array(total(n > 0).astype(np.int64)), pa.array(total(logs)),
             pa.array(net.score(symbols, offsets) + total(np.where(outside, logs - rest[endings], 0.0))),
             pa.ListArray.from_arrays(np.append(0, np.cumsum(total(rare))).astype(np.int32),
                                      pa.array(hashes[rare].view(np.int64)))],
            ["id", "n_tokens", "known", "logs", "net", "rare"])
    return run


def language_scores(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                    seed: int = 11) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    ``training`` selects the documents to learn from. ``score`` is the model's
    log10 probability of the text, ``base_score`` that of smoothed word counts.
    """
    learned = docs.where(training).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    counts = stored(learned.select("text").mapInArrow(_counted, "word long, ending int, n long")
                    .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    top = (counts.orderBy((F.col("word") == int(END)).desc(), F.desc("n"), "word").limit(KNOWN)).toPandas()
    known, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if not len(known):
        known, n = np.array([END]), np.zeros(1, np.int64)
    vocabulary = Vocabulary(known, n)

    # Tokens and distinct words of each ending class, without the network's own words.
    classes = {r["ending"]: r for r in counts.groupBy("ending").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    tokens, distinct = (np.array([classes[k][c] if k in classes else 0 for k in range(ENDINGS)], float)
                        for c in ("n", "words"))
    total, size = int(tokens.sum()), int(distinct.sum())
    own = top.head(MEMBER_CLASSES * MEMBERS)
    tokens -= np.bincount(own["ending"].to_numpy(np.int64), own["n"], ENDINGS)
    distinct -= np.bincount(own["ending"].to_numpy(np.int64), minlength=ENDINGS)
    rest = np.log(tokens + distinct + 1)
    symbol_counts = np.zeros(MEMBER_CLASSES * MEMBERS + ENDINGS)
    symbol_counts[: len(own)] = own["n"]
    symbol_counts[MEMBER_CLASSES * MEMBERS:] = tokens

    weights = _trained(learned, vocabulary, symbol_counts, seed)

    kind = docs.schema["id"].dataType.simpleString()
    texts = stored(docs.mapInArrow(_scored(vocabulary, symbol_counts, weights, rest),
                                   f"id {kind}, n_tokens long, known long, logs double, net double, rare array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log(F.col("n") + 1)).alias("found_logs")))
    nothing = F.lit(0)
    found_logs = F.coalesce("found_logs", F.lit(0.0))
    return texts.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("known") + F.coalesce("found", nothing)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        ((F.col("logs") + found_logs - F.col("n_tokens") * float(np.log(total + size + 1))) / float(np.log(10))).alias("base_score"),
        ((F.col("net") + found_logs) / float(np.log(10))).alias("score"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. One in seven, by the checksum of its id, is held out
    from learning so that scores on unseen texts can be compared."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return language_scores(docs, remainder != 2).select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
