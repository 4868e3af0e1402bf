"""Identify page languages by fusing three kinds of evidence by Bayes' rule.

* Text: letter trigrams of the visible text under per-language multinomials that
  are counted over all documents with a declared language.
* Markup: the ``lang`` attribute of the page. How often each declared language
  meets each text language is counted over all pages, so a site builder that
  declares English everywhere carries little weight.
* Address: a prior per host, smoothed towards the prior of the address suffix,
  which is smoothed towards that of all pages. All three are grouped sums of the
  pages' text evidence.

Trigrams of a text depend on one another, so their summed log ratios are tempered.
Pages without text are decided by markup and address; without any evidence the
most common language wins. Null addresses share one host. Ties go to the language
first in alphabetical order. Without documents to learn from there are no
languages, and the language is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, stored

BUCKETS = 2**15
TEMPER = 0.05
STRENGTH = 5.0


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments, tags and entities."""
    html = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(html, r"<[^>]*>|&#?\w+;", " ")


def declared_language(html: Column) -> Column:
    tag = F.regexp_extract(F.coalesce(html, F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    return F.lower(tag)


def _trigrams(text: str | None) -> np.ndarray:
    """Hash buckets of all three-character pieces of letters and single gaps."""
    letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
    codes = np.frombuffer((" " + " ".join(letters.split()) + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    return (codes[:-2] * 961 + codes[1:-1] * 31 * 7919 + codes[2:] * 104729) % BUCKETS


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            own += np.bincount(_trigrams(text.as_py()), minlength=BUCKETS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                                         ["lang", "bucket", "n"])


def language_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Log probabilities of all trigram buckets, by language."""
    rows = (docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(_profiles, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    profiles = {}
    for lang, own in sorted(rows.groupby("lang")):
        counts = np.ones(BUCKETS)
        counts[own["bucket"]] += own["n"]
        profiles[lang] = np.log(counts / counts.sum()).astype(np.float32)
    return profiles


def _text_evidence(profiles: dict[str, np.ndarray]):
    table = np.stack(list(profiles.values()), 1) if profiles else np.zeros((BUCKETS, 0), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.array([table[_trigrams(t.as_py())].sum(0, dtype=float) for t in batch.column(3)]).reshape(len(batch), -1)
            logs = TEMPER * (logs - logs.max(1, keepdims=True)) if table.shape[1] else logs
            bounds = (np.arange(len(batch) + 1) * table.shape[1]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(bounds, pa.array(logs.reshape(-1)))],
                ["page_id", "url", "declared", "logs"])
    return run


def identified(pages: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``(page_id, language, probability, declared, host)`` for every page row."""
    texts = pages.select("page_id", "url", declared_language(F.col("html")).alias("declared"),
                         visible_text(F.col("html")).alias("text"))
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    evidence = stored(
        texts.mapInArrow(_text_evidence(profiles), "page_id long, url string, declared string, logs array<double>")
        .withColumn("host", host).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)), "page-evidence")
    languages = list(profiles)
    if not languages:
        return evidence.select("page_id", F.lit(None).cast("string").alias("language"),
                               F.lit(None).cast("double").alias("probability"), "declared", "host")
    weight = [F.exp(F.get("logs", i)) for i in range(len(languages))]
    shares = F.array(*[w / sum(weight[1:], weight[0]) for w in weight])
    pages = evidence.withColumn("shares", shares)

    def sums(by: list[str], name: str) -> DataFrame:
        return pages.groupBy(*by).agg(F.array(*[F.sum(F.get("shares", i)) for i in range(len(languages))]).alias(name))

    def smoothed(own: str, wider: str) -> Column:
        """Shares of ``own`` after adding ``STRENGTH`` pages spread like ``wider``."""
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + STRENGTH
        return F.zip_with(own, wider, lambda a, b: (a + STRENGTH * b) / total)

    every = pages.agg(F.array(*[(F.sum(F.get("shares", i)) + 1) / (F.count(F.lit(1)) + len(languages))
                                for i in range(len(languages))]).alias("e")).first()["e"]
    every = F.array(*[F.lit(x) for x in every])
    suffixes = stored(sums(["suffix"], "own").withColumn("every", every).select(
        "suffix", smoothed("own", "every").alias("suffix_prior")), "suffix-priors")
    hosts = stored(sums(["host", "suffix"], "own").join(suffixes, "suffix").select(
        "host", smoothed("own", "suffix_prior").alias("prior")), "host-priors")
    # The chance of a declaration given the page's language, smoothed by one page.
    seen = sums(["declared"], "own").withColumn("one", F.lit(1))
    totals = [F.sum(F.get("own", i) + 1).over(Window.partitionBy("one")) for i in range(len(languages))]
    markup = stored(seen.select("declared", F.array(*[
        (F.get("own", i) + 1) / totals[i] for i in range(len(languages))]).alias("markup")), "markup-chances")
    joined = pages.join(hosts, "host").join(markup, "declared")
    fused = [F.get("logs", i) + F.log(F.get("prior", i)) + F.when(
        F.col("declared") != "", F.log(F.get("markup", i))).otherwise(0.0) for i in range(len(languages))]
    best = F.array_max(F.array(*[F.struct(x.alias("log"), F.lit(-i).alias("i")) for i, x in enumerate(fused)]))
    scored = joined.select("page_id", "declared", "host", F.array(*fused).alias("fused"), best.alias("best"))
    return scored.select(
        "page_id", F.get(F.array(*[F.lit(x) for x in languages]), -F.col("best.i")).alias("language"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best.log")))).alias("probability"),
        "declared", "host")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with the fused probability."""
    return identified(read_table(spark, data_dir, "pages"),
                      language_profiles(read_table(spark, data_dir, "documents")))
