"""Phrases whose words occur together far more often than apart, per language.

Counts of all phrases are kept as streams in two orders: by a phrase's first words
(prefix order) and by its last words (suffix order). In prefix order a phrase lies
beside the one it continues, in suffix order beside the one it precedes. Merging
the streams of neighbouring lengths in step therefore finds, for each phrase, the
counts of its left and right parts and the largest count of a phrase that extends
it. Spark sorts the streams and merge-joins them; no table of phrases is held in
memory.

Only frequent phrases can matter, and every part of a frequent phrase is frequent.
So the texts are read twice. The first pass counts hashed words and pairs and keeps
the frequent ones as a bit table of fixed size. The second counts the phrases
themselves, as text, leaving out those with a part that the table rules out. The
table only saves work: full or empty, it changes no result.

Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
spaces and tabs. A-Z count as lower case. Null and empty texts have no words, a null
language counts as ``und``, repeated rows count each time, and a table without
frequent phrases gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, stored
from contrail.llm.words import Words, mixed, words

LONGEST = 3
LEAST_COUNT = 10
TOP = 2000
ABSORBED_PERCENT = 50
TABLE_BITS = 27
HASH_BITS = 40
BLOCK_WORDS = 2**19
BLOCK_BYTES = 2**20

_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_IN_WORD = ~_ENDS_PIECE & (_BYTES != 0x20) & (_BYTES != 0x09)
_WRITTEN = np.where(_IN_WORD, _BYTES + 32 * ((_BYTES >= 0x41) & (_BYTES <= 0x5A)), 0x20).astype(np.uint8)
_NEXT = np.uint64(0xD1342543DE82EF95)


def _phrases(block: Words, languages: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, the phrases' hashes and the places of their first
    words. Equal phrases of different languages have different hashes."""
    row = block.rows()
    ends = np.cumsum(_ENDS_PIECE[block.data])[block.starts]
    joined = np.append((row[1:] == row[:-1]) & (ends[1:] == ends[:-1]), False)[: len(row)]
    hashes, at = block.hashes + languages[block.first + row], np.arange(len(row))
    found = [(mixed(hashes), at)]
    for n in range(1, LONGEST):
        inside = joined[at + n - 1]
        hashes, at = hashes[inside], at[inside]
        hashes = hashes * _NEXT + block.hashes[at + n]
        found.append((mixed(hashes), at))
    return found


def _texts(block: Words, at: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that begin at the words ``at``, single-spaced."""
    data = np.append(_WRITTEN[block.data], np.uint8(0x20))  # each word is copied with the separator after it
    word = at[:, None] + np.arange(size)
    length = block.ends[word] - block.starts[word] + 1
    length[:, -1] -= 1
    bounds = np.append(0, np.cumsum(length.sum(1))).astype(np.int32)
    length, start = length.ravel(), block.starts[word].ravel()
    copied = data[np.repeat(start - np.cumsum(length) + length, length) + np.arange(bounds[-1])]
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(copied))


def _hashed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(phrase, n)`` for hashed words and all but the longest phrases. A bit table
    needs no more than the first ``HASH_BITS`` of each hash."""
    def summed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(waiting) >> np.uint64(64 - HASH_BITS), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["phrase", "n"])
    waiting, size = [], 0
    for batch in batches:
        languages = batch.column(1).to_numpy().view(np.uint64)
        for block in words(batch.column(0), _IN_WORD, block_bytes=BLOCK_BYTES):
            waiting += [hashes for hashes, _ in _phrases(block, languages)[:-1]]
            size += len(block.hashes)
            if size > BLOCK_WORDS:
                yield summed(waiting)
                waiting, size = [], 0
    if waiting:
        yield summed(waiting)


def _bit_table(counts: DataFrame, least: int) -> np.ndarray:
    """One bit for each range of hashes, set where some phrase is frequent."""
    place = F.shiftrightunsigned("phrase", HASH_BITS - TABLE_BITS)
    cells = (counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .select(F.shiftright(place, 6).cast("int").alias("cell"), (place % 64).cast("int").alias("bit"))
             .groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    cells = stored(cells, "frequent-phrases").toArrow()  # frees the counts' shuffle files before the second pass
    table = np.zeros(2 ** (TABLE_BITS - 6), np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def _text_counts(table: np.ndarray):
    """``(lang, size, phrase, n)`` for phrases whose parts may all be frequent. Size 0
    stands for all words of the language."""
    def frequent(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - TABLE_BITS)
        return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, names = batch.column(1).to_numpy().view(np.uint64), batch.column(2)
            for block in words(batch.column(0), _IN_WORD, block_bytes=BLOCK_BYTES):
                row, per_row = block.rows() + block.first, block.counts
                texts = np.flatnonzero(per_row)
                out = [(names.take(pa.array(texts + block.first)), np.zeros(len(texts), int),
                        pa.array([""] * len(texts)), per_row[texts])]
                usable = None
                for size, (hashes, at) in enumerate(_phrases(block, languages), 1):
                    # A phrase needs both phrases that are one word shorter; the longest are not in the table.
                    fine = np.ones(len(at), bool) if usable is None else usable[at] & usable[at + 1]
                    if size < LONGEST:
                        fine &= frequent(hashes)
                        usable = np.zeros(len(row) + 1, bool)
                        usable[at[fine]] = True
                    _, first, n = np.unique(hashes[fine], return_index=True, return_counts=True)
                    at = at[fine][first]
                    out.append((names.take(pa.array(row[at])), np.full(len(at), size), _texts(block, at, size), n))
                for lang, size, text, n in out:
                    yield pa.RecordBatch.from_arrays([lang, pa.array(size.astype(np.int32)), text, pa.array(n)],
                                                     ["lang", "size", "phrase", "n"])
    return run


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, size, phrase, n)``: exact counts of all phrases found at least ``least``
    times, and with size 0 the number of words of each language."""
    name = F.coalesce(F.col(lang), F.lit("und"))
    docs = docs.select(F.col(text).alias("text"), F.xxhash64(name).alias("hash"), name.alias("lang"))
    table = _bit_table(docs.select("text", "hash").mapInArrow(_hashed_counts, "phrase long, n long"), least)
    return (docs.mapInArrow(_text_counts(table), "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("size") == 0)))


def _merged(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with ``lefts`` and ``rights``, the counts of
    its first and last 1, 2, ... words, and ``extended``, the largest count of a phrase
    that holds it and one word more."""
    stream = lambda size: counts.where(F.col("size") == size).select("lang", "phrase", "n", F.lit(size).alias("size"))
    without_last, without_first = F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substr(phrase, instr(phrase, ' ') + 1)")
    shorter = stream(1).select("*", F.array("n").alias("lefts"), F.array("n").alias("rights"))
    merged = None
    for size in range(2, LONGEST + 1):
        part = lambda c: shorter.select("lang", F.col("phrase").alias("part"), F.col(c).alias(f"_{c}"))
        own = (stream(size).withColumn("part", without_last).join(part("lefts").hint("merge"), ["lang", "part"])
               .withColumn("part", without_first).join(part("rights").hint("merge"), ["lang", "part"])
               .select("lang", "phrase", "size", "n", F.array_append("_lefts", F.col("n")).alias("lefts"),
                       F.array_append("_rights", F.col("n")).alias("rights")))
        if size == LONGEST:
            own = own.withColumn("extended", F.lit(0).cast("long"))
        else:
            shorter = stored(own, "merged-phrases")  # read three times: here, and twice by the phrases one word longer
            extended = (stream(size + 1).select("lang", F.explode(F.array(without_last, without_first)).alias("phrase"), "n")
                        .groupBy("lang", "phrase").agg(F.max("n").alias("extended")))
            own = shorter.join(extended.hint("merge"), ["lang", "phrase"], "left").fillna(0, ["extended"])
        merged = own if merged is None else merged.unionByName(own)
    return merged


def ranked(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of a table of ``phrase_counts``; see ``collocations``."""
    phrases = _merged(counts).where(100 * F.col("extended") < ABSORBED_PERCENT * F.col("n"))
    exact = "cast({} as decimal(19, 0))".format
    score = f"1000000 * {exact('n')} * {exact('n')} div ({exact('lefts[k - 1]')} * {exact('rights[size - k - 1]')})"
    cuts = F.expr(f"""transform(sequence(1, size - 1), k -> named_struct(
        'score', cast({score} as long), 'k', k, 'l', lefts[k - 1], 'r', rights[size - k - 1]))""")
    scored = phrases.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(counts.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                 top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's best phrases.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` the
    language's words. The score is a million times ``a * a / (l * r)``, rounded down: a
    million if the parts never occur apart. A phrase is left out if at least half of
    its occurrences lie in one longer phrase.
    """
    return ranked(stored(phrase_counts(docs, text, lang, least), "phrase-counts"), top)


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words per language."""
    return collocations(read_table(spark, data_dir, "documents"))
