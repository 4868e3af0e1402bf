"""Exact similarity join of documents on word n-grams, by vertical partitioning.

A document's set holds its distinct ``SHINGLE``-word n-grams (a shorter text is
one n-gram). Two documents are linked when their sets' Jaccard similarity is at
least ``PERCENT`` per cent. The result names the classes that links form; it
misses no link and needs no list of all pairs.

All n-grams stand in one global order, rare ones before common ones. The order
is cut into fragments, each of which holds a segment of every set. Overlaps are
counted fragment by fragment and summed per pair:

1. Equal sets become one representative, so exact copies cost nothing further.
2. The leading fragment holds the start of each set, just long enough that linked
   sets must share a known number of n-grams in it, even if only a first part is
   read of the smaller one. Sets that share fewer with all others together are
   done: they have no link. This is done twice. The first order only knows n-grams
   that are common among neighbouring documents. The second one knows which n-grams
   no other remaining set has, and puts them first.
3. For every n-gram of the leading fragment, sets are compared with one chosen
   member. Each set proposes the member with which it shares most. Links found
   so join large groups of near copies without comparing all their pairs.
4. Pairs that still lie in different classes, and share enough of the leading
   fragment, are all compared.

A comparison counts two fragments first; most pairs that merely share a passage
end there.

Which n-grams are taken for common only affects speed, never the result.

Null and empty texts have empty sets and no links. Documents are told apart by
id; of rows that share an id, the class is that of all their texts together. Rows
without an id have no class: number the rows first (see ``tables.numbered``) if ids
may be missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.tables import read_table, seeded_hash, stored
from contrail.llm.words import Words, mixed, words

SHINGLE = 5
PERCENT = 75
FRAGMENT_BITS = 3
EARLY_FRAGMENTS = 2
MOST_COMMON = 2**17
MOST_TABLE_BITS = 29
SETS_AT_ONCE = 500
ROUNDS = 2
COPY_PARTS = 16


def _sets(block: Words) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted."""
    hashes, at = block.grams(SHINGLE)
    cuts = np.searchsorted(at, block.offsets)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for i in np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE)):
        own = block.hashes[block.offsets[i]: block.offsets[i + 1]]
        sets[i] = mixed(np.array([_whole(own)], np.uint64))
    return sets


def _whole(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0xD1342543DE82EF95 + h) % 2**64
    return total


def _lists(ids: pa.Array, sets: list[np.ndarray], *more: pa.Array, names: list[str]) -> pa.RecordBatch:
    bounds = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
    values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([ids, *more, pa.ListArray.from_arrays(bounds, pa.array(values))], names)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams found in several of a few thousand neighbouring documents."""
    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(waiting), return_counts=True)
        often = counts >= 4
        return pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])],
                                          ["gram", "n"])
    waiting, size = [], 0
    for batch in batches:
        for block in words(batch.column(0)):
            waiting += _sets(block)
            size += len(block.hashes)
            if size > 2**21:
                yield counted(waiting)
                waiting, size = [], 0
    if waiting:
        yield counted(waiting)


def least_shared(n: int | Column) -> int | Column:
    """N-grams that two linked sets share in the leading fragment at least, when
    the smaller one has ``n``. A longer fragment asks for more shared n-grams,
    which rules out pairs that only have a passage in common."""
    return F.floor(n / 20) + 1 if isinstance(n, Column) else n // 20 + 1


def leading(n: int) -> int:
    """Length of the leading fragment of a set of ``n``: all that a linked set
    may lack, plus the number that must be shared."""
    return n - (PERCENT * n + 99) // 100 + least_shared(n)


def leading_of_smaller(n: Column) -> Column:
    """How far the smaller of two linked sets is read. At 75 per cent it can lack a
    seventh of its own n-grams at most, while a larger one may lack a quarter."""
    return n - F.ceil(n * (2 * PERCENT) / (100 + PERCENT)) + least_shared(n)


def _leading_fragments(common: np.ndarray, table: np.ndarray | None = None):
    """Rows ``(id, n, digest, check, grams)``: the set's size, two sums that
    tell sets apart, and its leading fragment in the global order. N-grams whose bit
    is not set in ``table`` come first, those in ``common`` last."""
    order = np.argsort(common)
    known = common[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(1)):
                sets = _sets(block)
                n = np.array([len(s) for s in sets])
                starts = np.cumsum(n) - n
                values = np.append(np.concatenate(sets), np.uint64(0))
                place = np.searchsorted(known, values).clip(max=max(len(known) - 1, 0))
                often = known[place] == values if len(known) else np.zeros(len(values), bool)
                late = np.zeros(len(values), np.int32)
                late[often] = len(known) - order[place[often]]
                if table is not None:
                    late = (late + 1) * _held(table, values)
                first = []
                for s, start, size in zip(sets, starts, n):
                    if size:
                        own = late[start: start + size]
                        if own.any():
                            s = s[np.argsort(own, kind="stable")]
                        s = s[: leading(int(size))]
                    first.append(s)
                sums = [np.where(n > 0, np.add.reduceat(mixed(values * np.uint64(k)), starts), np.uint64(0))
                        for k in (1, 3)]
                yield _lists(batch.column(0).slice(block.first, len(sets)), first, pa.array(n),
                             *[pa.array(s.view(np.int64)) for s in sums],
                             names=["id", "n", "digest", "check", "grams"])
    return run


def _bit_table(grams: DataFrame) -> np.ndarray:
    """One bit for each range of n-grams, set where ``grams`` has one. At most one
    bit in eight is set, unless the table would pass ``MOST_TABLE_BITS``."""
    bits = min(max((8 * grams.count()).bit_length(), 6), MOST_TABLE_BITS)
    place = F.shiftrightunsigned("gram", 64 - bits)
    cells = (grams.select(F.shiftright(place, 6).cast("int").alias("cell"), (place % 64).cast("int").alias("bit"))
             .groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    table = np.zeros(2 ** (bits - 6), np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def _held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each n-gram is set in ``table``."""
    bit = hashes >> np.uint64(65 - (64 * len(table)).bit_length())
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _all_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_sets(block)).view(np.int64))], ["gram"])


def _postings(table: np.ndarray):
    """Rows ``(gram, place, id, n)`` for the n-grams whose bit is set in ``table``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SETS_AT_ONCE):
                ids, n, grams = batch.slice(first, SETS_AT_ONCE).columns
                sizes = grams.value_lengths().to_numpy()
                grams = grams.flatten().to_numpy()
                row = np.repeat(np.arange(len(sizes)), sizes)
                at = np.flatnonzero(_held(table, grams.view(np.uint64)))
                row, place = row[at], at - (np.cumsum(sizes) - sizes)[row[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[at]), pa.array(place.astype(np.int32)), ids.take(pa.array(row)), n.take(pa.array(row))],
                    ["gram", "place", "id", "n"])
    return run


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, n, total, fragment, grams)``: each set cut at fixed n-gram
    hashes. Size and total tell apart the texts of rows that share an id."""
    borders = (np.arange(1, 2**FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS))
    for batch in batches:
        for block in words(batch.column(1)):
            parts, row, n, total = [], [], [], []
            for i, s in enumerate(_sets(block)):
                parts += np.split(s, np.searchsorted(s, borders))
                row += [i + block.first] * 2**FRAGMENT_BITS
                n += [len(s)] * 2**FRAGMENT_BITS
                total += [s.sum(dtype=np.uint64)] * 2**FRAGMENT_BITS
            yield _lists(batch.column(0).take(pa.array(row, pa.int64())), parts, pa.array(n, pa.int64()),
                         pa.array(np.array(total, np.uint64).view(np.int64)),
                         pa.array(np.arange(len(parts), dtype=np.int32) % 2**FRAGMENT_BITS),
                         names=["id", "n", "total", "fragment", "grams"])


def _overlaps(pairs: DataFrame, segments: DataFrame, fragments: range) -> DataFrame:
    """What each of ``pairs`` (``a``, ``b``) shares in some fragments, and the
    n-grams each side has there. While pairs are few, the planner sends them to
    the segments, and only segments that some pair needs are shuffled."""
    segments = segments.where(F.col("fragment").between(fragments[0], fragments[-1]))
    left = segments.select(F.col("id").alias("a"), F.struct("n", "total").alias("text_a"), "fragment",
                           F.col("grams").alias("_a"))
    right = segments.join(pairs.select(F.col("b").alias("id")), "id", "left_semi").select(
        F.col("id").alias("b"), F.struct("n", "total").alias("text_b"), "fragment", F.col("grams").alias("_b"))
    # A repeated row brings all its fragments again, so sums are divided by the repeats.
    once = F.lit(len(fragments)) / F.count(F.lit(1))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .select("a", "b", "text_a", "text_b", F.size(F.array_intersect("_a", "_b")).alias("shared"),
                    F.size("_a").alias("seen_a"), F.size("_b").alias("seen_b"))
            .groupBy("a", "b", "text_a", "text_b")
            .agg(*[F.round(F.sum(c) * once).cast("long").alias(c) for c in ("shared", "seen_a", "seen_b")]))


def _enough(shared: Column) -> Column:
    return 100 * shared >= PERCENT * (F.col("text_a.n") + F.col("text_b.n") - shared)


def _linked(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Those of ``pairs`` that are linked. The first fragments rule out pairs that
    would not be linked even if they shared all that the other fragments can hold."""
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    first = _overlaps(pairs, segments, range(EARLY_FRAGMENTS))
    unseen = F.least(F.col("text_a.n") - F.col("seen_a"), F.col("text_b.n") - F.col("seen_b"))
    first = stored(first.where(_enough(F.col("shared") + unseen)), "open-pairs")
    others = _overlaps(first.select("a", "b").distinct(), segments, range(EARLY_FRAGMENTS, 2**FRAGMENT_BITS))
    return (first.unionByName(others).groupBy("a", "b", "text_a", "text_b").agg(F.sum("shared").alias("shared"))
            .where(_enough(F.col("shared"))))


def _similar_size(a: Column, b: Column) -> Column:
    return (100 * F.least(a, b)) >= (PERCENT * F.greatest(a, b))


def _both_lead(a: str, b: str) -> Column:
    """Whether an n-gram shared by two sets stands so early in both that it counts.

    Linked sets share a known part of their joint size. Up to the place where either
    set has only that many n-grams left, and ``least_shared`` more, they must
    therefore meet that often. Sets that each differ from a third in their own way,
    like two edited copies of one text, begin with their rare edits and rarely do.
    """
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    spare = least_shared(F.least(n_a, n_b)) - F.ceil((n_a + n_b) * PERCENT / (100 + PERCENT))
    return (F.col(f"{a}place") < n_a + spare) & (F.col(f"{b}place") < n_b + spare)


def _with_component(postings: DataFrame, components: DataFrame) -> DataFrame:
    return (postings.join(components, "id", "left")
            .withColumn("component", F.coalesce("component", "id")))


def _possible(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The n-grams that leading fragments share, ``(gram, place, id, n)``, and the
    ids of the sets that share enough of them to have a link."""
    sets = sets.select("id", "n", "grams")
    read_first = F.col("place") < leading_of_smaller(F.col("n"))
    shared = stored(sets.select(F.posexplode("grams").alias("place", "gram"), "n")
                    .groupBy("gram").agg(F.count(F.lit(1)).alias("sets"), F.max(read_first).alias("read"))
                    .where("sets > 1 and read").select("gram"), "shared-grams")
    # Most n-grams stand in one set only. The bit table keeps them out of the join's shuffle.
    kind = sets.schema["id"].dataType.simpleString()
    postings = stored(sets.mapInArrow(_postings(_bit_table(shared)), f"gram long, place int, id {kind}, n long")
                      .join(shared, "gram"), "shared-postings")
    # A set's partner in a link may be smaller, down to PERCENT of its size.
    smallest = F.expr(f"({PERCENT} * n + 99) div 100")
    possible = postings.groupBy("id").agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("n")).where(
        F.col("k") >= least_shared(smallest)).select("id")
    return postings, stored(possible, "possible-ids")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document id."""
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    common = (docs.select("text").mapInArrow(_frequent, "gram long, n long").groupBy("gram")
              .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(MOST_COMMON).toPandas())
    common = common["gram"].to_numpy(np.int64).view(np.uint64)
    sets = stored(docs.mapInArrow(
        _leading_fragments(common), f"id {kind}, n long, digest long, check long, grams array<long>"), "leading-fragments")

    # Many copies of one text are dealt to several tasks, each of which finds the
    # smallest id of its own copies first.
    same = ["n", "digest", "check"]
    texts = sets.where("n > 0").select("id", *same, F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)).alias("part"))
    parts = texts.groupBy(*same, "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    first = parts.groupBy(*same).agg(F.min("first").alias("first"), F.sum("copies").alias("copies")).where("copies > 1")
    first = parts.select(*same, "part").join(first.drop("copies"), same)
    copies = stored(texts.join(first, [*same, "part"]).where("id <> first").select("id", "first", *same), "copies")

    # Lists of ids are stored by themselves: they are small enough that the planner
    # often broadcasts them and leaves the wide side of the join where it is.
    # Only the copied text goes; other texts of its id may have links of their own.
    copied = stored(copies.select("id", *same).distinct(), "copied-ids")
    possible = _possible(sets.join(copied, ["id", *same], "left_anti"))[1]

    # Among the sets that are left, n-grams of one set alone now come first. Texts with
    # many edits of their own then share too little of their leading fragments.
    docs = docs.join(possible, "id", "left_semi")
    table = _bit_table(stored(docs.select("text").mapInArrow(_all_grams, "gram long").groupBy("gram")
                              .agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("gram"), "repeated-grams"))
    again = docs.mapInArrow(_leading_fragments(common, table), sets.schema)
    postings, possible = _possible(again.join(copied, ["id", *same], "left_anti"))
    postings = stored(postings.join(possible, "id", "left_semi"), "postings")
    segments = stored(docs.join(possible, "id", "left_semi")
                      .mapInArrow(_segments, f"id {kind}, n long, total long, fragment int, grams array<long>"), "segments")

    links = copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = copies.select("id", F.col("first").alias("component"))
    for seed in range(ROUNDS):
        linked = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
        split = _with_component(postings, components).join(linked, "id", "left")
        # The fewer n-grams of its own stand before a shared one, the closer a set is to all others.
        order = F.struct("place", -F.coalesce("links", F.lit(0)), seeded_hash(seed, F.col("id")), F.col("id"))
        chosen = (split.groupBy("gram").agg(
            F.min_by(F.struct("id", "n", "place", "component"), order).alias("to"),
            F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low <> high").select("gram", "to"))
        proposed = (split.join(chosen, "gram")
                    .where((F.col("component") != F.col("to.component")) & _similar_size(F.col("n"), F.col("to.n"))
                           & _both_lead("", "to."))
                    .groupBy(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("to.id").alias("b"),
                             F.col("to.n").alias("n_b")).agg(F.count(F.lit(1)).alias("k"))
                    .where(F.col("k") >= least_shared(F.least("n_a", "n_b")))
                    .groupBy("a", "n_a").agg(F.max_by(F.struct("b", "n_b"), F.struct("k", "b")).alias("to"))
                    .select("a", "n_a", "to.b", "to.n_b"))
        links = stored(links.unionByName(_linked(proposed, segments).select("a", "b")), "links")
        components = stored(connected_components(links), "components")

    split = _with_component(postings, components)
    open_grams = (split.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low <> high").select("gram"))
    split = stored(split.join(open_grams, "gram"), "open-postings")
    # The smaller set comes first; only its beginning is looked up among the others.
    begins = split.where(F.col("place") < leading_of_smaller(F.col("n")))
    other = split.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "place", "component")])
    rest = (begins.join(other, "gram").where(
        (F.struct("n", "id") < F.struct("other_n", "other_id")) & (F.col("component") != F.col("other_component"))
        & _similar_size(F.col("n"), F.col("other_n")) & _both_lead("", "other_"))
        .groupBy(F.col("id").alias("a"), F.col("other_id").alias("b"), "n").agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") >= least_shared(F.col("n"))))
    links = links.unionByName(_linked(rest, segments).select("a", "b"))
    components = stored(connected_components(links), "components")
    sizes = sets.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return (sizes.join(components, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return similar_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
