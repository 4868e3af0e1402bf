"""Quality rules: base checks on a text's form, then a likelihood-ratio verdict.

Two multinomials over hashed word n-grams (single words and pairs) are counted:
one from trusted documents and one from the whole corpus. A document's score is
the mean log ratio of the two over its words plus that over its pairs, so length
does not matter. It is kept when the score reaches a fixed threshold: the verdict on a document does
not change between runs, and nothing is drawn at random.

The trusted side is fitted on at most ``MOST_TRUSTED`` labelled documents, the
ones whose seeded id hashes are lowest. The corpus side counts every document.
Both are counts in ``BUCKETS`` hash buckets, whatever the corpus's size.

A null or empty text has no words: it fails the base check and its score is 0.
Without any trusted document every score is 0, so the base checks decide alone.
Repeated rows get equal verdicts. Existing columns of the names that are added
are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import packed, read_table, seeded_hash, unpacked
from contrail.llm.text import word_list

BUCKETS = 65_536
ORDERS = (1, 2)
MOST_TRUSTED = 20_000
THRESHOLD = -0.35
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    """The packed rows with the text, its words and the words' hashes."""
    rows = packed(docs).withColumn("_text", F.coalesce(F.col("row").getField(text), F.lit("")))
    return (rows.withColumn("_words", word_list(F.col("_text")))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``_repeated``: words inside 3-word windows that the text holds twice.

    Each window becomes one number, its hash above and its position in as many
    low bits as the text needs. Sorted, equal windows stand side by side; the
    words they cover are counted once each.
    """
    bits = F.length(F.bin(F.size("_hashes")))
    windows = F.slice(F.transform("_hashes", lambda h, i: F.call_function(
        "shiftleft", F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        F.col("_bits")).bitwiseOR(i.cast("long"))), 1, F.greatest(F.size("_hashes") - 2, F.lit(0)))
    rows = rows.withColumn("_bits", bits).withColumn("_windows", F.sort_array(windows))
    part = lambda x: F.call_function("shiftright", x, F.col("_bits"))
    twins = F.filter("_windows", lambda x, i: (
        part(x).eqNullSafe(part(F.get("_windows", i + 1)))
        | part(x).eqNullSafe(part(F.get("_windows", i - 1)))))
    place = lambda x: (x - F.call_function("shiftleft", part(x), F.col("_bits"))).cast("int")
    covered = F.flatten(F.transform(twins, lambda x: F.array(place(x), place(x) + 1, place(x) + 2)))
    return (rows.withColumn("_repeated", F.size(F.array_distinct(covered)).cast("long"))
            .drop("_windows", "_bits"))


def gram_buckets(order: int, buckets: int) -> Column:
    """The hash bucket of the ``order`` words that begin at each word; grams of
    a higher order have buckets of their own above those of lower orders."""
    def bucket(first: Column, i: Column) -> Column:
        gram = first if order == 1 else F.xxhash64(
            first, *[F.get("_hashes", i + k) for k in range(1, order)])
        return F.pmod(gram, F.lit(buckets)) + (order - 1) * buckets
    return F.slice(F.transform("_hashes", bucket), 1,
                   F.greatest(F.size("_hashes") - (order - 1), F.lit(0)))


def _counts(docs: DataFrame, text: str, orders: tuple[int, ...], buckets: int) -> dict[int, int]:
    """N-grams per bucket: the driver gets one number per bucket at most."""
    grams = F.concat(*[gram_buckets(n, buckets) for n in orders])
    return {r["bucket"]: r["n"] for r in _with_words(docs.select(text), text)
            .select(F.explode(grams).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()}


def log_ratios(corpus: DataFrame, trusted: DataFrame, text: str = "text",
               orders: tuple[int, ...] = ORDERS, buckets: int = BUCKETS) -> list[float]:
    """For each bucket, the log of its trusted over its corpus probability."""
    ratios = [0.0] * (max(orders) * buckets)
    target = _counts(trusted, text, orders, buckets)
    if not target:
        return ratios
    raw = _counts(corpus, text, orders, buckets)
    for order in orders:
        own = range((order - 1) * buckets, order * buckets)
        n_target = sum(target.get(b, 0) for b in own) + buckets
        n_raw = sum(raw.get(b, 0) for b in own) + buckets
        for b in own:
            ratios[b] = math.log((target.get(b, 0) + 1) / n_target) - math.log((raw.get(b, 0) + 1) / n_raw)
    return ratios


def judged(docs: DataFrame, ratios: list[float], text: str = "text",
           orders: tuple[int, ...] = ORDERS, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the form counts, ``base_failed``, ``score`` and ``kept``."""
    buckets = len(ratios) // max(orders)
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    score = F.lit(0.0)
    for n in orders:
        total = F.aggregate(gram_buckets(n, buckets), F.lit(0.0),
                            lambda so_far, b: so_far + F.get(table, b.cast("int")))
        score = score + total / F.greatest(F.size("_hashes") - (n - 1), F.lit(1))
    rows = _with_repeats(_with_words(docs, text)).withColumn("_score", score)
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("_lines", lines)
    words = F.size("_words").cast("long")
    failed = (words < LEAST_WORDS) | (100 * F.col("_repeated") > MOST_REPEATED_PERCENT * words)
    verdicts = unpacked(
        rows, docs.columns, n_words=words,
        word_chars=F.length(F.array_join("_words", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        n_repeat_words=F.col("_repeated"), base_failed=failed,
        kept=~failed & (F.col("_score") >= threshold), score=F.col("_score"))
    # A generator between the counts and the caller keeps a filter on ``kept`` from
    # being pushed down, where it would repeat the counts' work for every word.
    return verdicts.select(F.inline(F.array(F.struct(*verdicts.columns))))


def trusted_documents(docs: DataFrame, labels: DataFrame, most: int = MOST_TRUSTED,
                      seed: int = 5) -> DataFrame:
    """Documents labelled as good; of more than ``most``, those hashed lowest."""
    chosen = (labels.where(F.col("quality") == 1).select("doc_id").distinct()
              .orderBy(seeded_hash(seed, F.col("doc_id")), "doc_id").limit(most))
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document against the corpus it belongs to."""
    return judged(docs, log_ratios(docs, trusted_documents(docs, labels)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_verdicts(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")
