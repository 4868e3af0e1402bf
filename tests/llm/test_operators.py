"""Corpus operators against brute-force versions on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import (chat, collocations, decontamination, language_id, language_model, mixing, quality, sharding,
                          similarity, tables, toxicity, url_templates, warc, whitening)
from contrail.session import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, shard int, _rank int"


def folded(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: distinct prose, copies, near copies, odd and very long rows."""
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "ünder", "$%", "<b>"]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    base = [text(n) for n in (3, 5, 60, 120, 400)]
    texts = [None, "", " \n\t ", "one", "One", "same\nsame\n\nsame", "\x0b\x0c", "x" * 70_000, text(9000)]
    for t in base:
        texts += [t, t, t.upper()]
        for _ in range(6):
            words = t.split(" ")
            words[draw.randrange(len(words))] = "changed" + str(draw.randrange(99))
            texts.append(" ".join(words))
    texts += [text(draw.randrange(1, 90)) for _ in range(40)]
    sources = [None, "a", "a", "a", "b", "ü"]
    return [(i, t, None, sources[i % 6], None, "clash", 9, 9) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similarity_matches_all_pairs(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        w = spaced(folded(text))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    found[a] = min(found[a], found[b])
        break_now = all(found[found[i]] == found[i] for i in found)
        if break_now:
            break
    result = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(docs).collect()}
    assert result == {i: (len(s), found[i]) for i, s in sets.items()}
    assert similarity.similar_documents(empty).count() == 0


def test_repeated_rows_do_not_count_as_more_overlap(spark):
    whole = [f"w{i}" for i in range(100)]
    half = whole[:70] + [f"v{i}" for i in range(30)]  # 66 of 126 n-grams in common
    twice = spark.createDataFrame([(1, " ".join(whole)), (2, " ".join(half))] * 2, "doc_id long, text string")
    result = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(twice).collect()}
    assert result == {1: (96, 1), 2: (96, 2)}


def test_other_texts_of_a_copied_id_keep_their_links(spark):
    text = lambda name, n=100: [f"{name}{i}" for i in range(n)]
    near = text("b")[:-1] + ["changed"]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in (
        (1, text("a")), (2, text("a")), (2, text("b")), (3, near), (4, text("c")))], "doc_id long, text string")
    result = {r["id"]: r["component_id"] for r in similarity.similar_documents(docs).collect()}
    assert result == {1: 1, 2: 1, 3: 1, 4: 4}


def test_pipeline_removes_rows_with_null_and_repeated_ids(spark, scratch):
    """Made-up texts: three copies that share an id, three without one, and two that hold a benchmark passage."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(7, text("a"))] * 3 + [(None, text("b"))] * 3 + [(None, text("c")), (9, text("d")), (8, text("d")), (None, text("d"))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [
        (text("a"), 7), (text("b"), None), (text("c"), None), (text("d"), 8)]
    spark.createDataFrame([(1, text("b")), (2, text("d"))], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert {r["text"] for r in clean.collect()} == {text("a"), text("c")} and clean.count() == 4


def test_contamination_matches_word_windows(spark, docs, rows, empty):
    long_text = next(t for _, t, *_ in rows if t and len(spaced(t)) == 400)
    items = [(1, " ".join(long_text.split(" ")[30:55])), (2, "ONE"), (3, None), (4, "..."), (None, "one"), (2, "one")]
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded(t))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w and item else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    expected = {}
    for doc_id, text, *_ in rows:
        w, hit, names = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(w[i:i + size])]
        expected[doc_id] = (len(w), len(hit), sorted(names))
    table = spark.createDataFrame(items, "item_id long, text string")
    result = decontamination.contamination(docs, table).collect()
    assert {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in result} == expected
    assert decontamination.contamination(empty, table).count() == 0
    assert decontamination.contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_quality_counts_and_verdicts(spark, docs, rows, empty):
    def counted(text):
        w = spaced(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if spaced(x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(repeated))
    labels = spark.createDataFrame([(i, 1) for i in range(20, 60)], "doc_id long, quality int")
    result = {r["doc_id"]: r for r in quality.quality_verdicts(docs, labels).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(r[n] for n in names) for i, r in result.items()} == {r[0]: counted(r[1]) for r in rows}
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in result.values())
    assert not any(r["kept"] and r["base_failed"] for r in result.values())
    assert quality.quality_verdicts(docs, labels.limit(0)).where("kept = base_failed").count() == 0
    assert quality.quality_verdicts(empty, labels).count() == 0


def test_mixture_reaches_its_targets(spark, empty):
    sizes = {"a": 3000, "b": 3000, "ü": 500, None: 2000}
    docs = spark.createDataFrame([(i * 10 + k, "w " * 10, s) for k, (s, n) in enumerate(sizes.items())
                                  for i in range(n // 10)], "doc_id long, text string, source string")
    mixed = mixing.with_copies(docs, F.size(F.split(F.trim("text"), " ")))
    found = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * 10).alias("taken")).collect()}
    # 12,750 words at weights 3, 1, 2 and 3: "ü" and null stop at twice their size,
    # 1,000 and 4,000. The other 7,750 are left for "a" and "b" at 3 to 1.
    assert {s: r["target"] for s, r in found.items()} == {"a": 5812.5, "b": 1937.5, "ü": 1000, None: 4000}
    assert all(abs(r["taken"] - r["target"]) <= 0.15 * r["target"] for r in found.values())
    assert mixing.mix_documents(docs).groupBy("doc_id").count().where("count > 2").count() == 0
    assert mixing.mix_documents(docs).count() == mixing.mix_documents(docs.repartition(5)).count()
    assert mixing.mix_documents(empty).count() == 0


def test_shards_are_level_and_hold_the_mixture(docs, rows, empty):
    placed = sharding.shard_documents(docs.unionByName(docs), shards=7)
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    shards = defaultdict(list)
    for r in placed.collect():
        shards[r["shard"]].append(r)
    assert sum(map(len, shards.values())) == 2 * len(rows)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["source"] == "a" for r in own) - len(own) / 2) <= 2
    assert sharding.shard_documents(empty).count() == 0


def test_language_model_counts_and_beats_word_counts(docs, rows, empty):
    result = {r["id"]: r for r in language_model.language_scores(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: spaced(folded(t)) + ["\0end"] for i, t, *_ in rows}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    assert {i: (r["n_tokens"], r["n_known"]) for i, r in result.items()} == {
        i: (len(own), sum(w in counts for w in own)) for i, own in tokens.items()}
    assert {r["train_tokens"] for r in result.values()} == {sum(counts.values())}
    assert sum(r["score"] for r in result.values()) > sum(r["base_score"] for r in result.values())
    assert language_model.language_scores(empty, F.lit(True)).count() == 0


def test_language_model_learns_word_order_from_all_documents(spark, monkeypatch):
    """Made-up texts: eight words in a fixed cycle. No text is set aside to begin with."""
    monkeypatch.setattr(language_model, "FITTED", 0)
    cycle = [f"w{i}" for i in range(8)]
    docs = spark.createDataFrame([(i, " ".join(cycle[(i + k) % 8] for k in range(2000))) for i in range(80)],
                                 "doc_id long, text string").repartition(2)
    result = language_model.language_scores(docs, F.col("doc_id") % 5 != 0).where("id % 5 = 0").collect()
    assert sum(r["score"] for r in result) > 0.5 * sum(r["base_score"] for r in result)


def test_rare_words_count_for_rows_with_null_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 3)
    texts = ["a a a b b c d", "a b c d e", "a b c d e", "e f"]
    docs = spark.createDataFrame(list(zip([None, 1, 1, None], texts)), "doc_id long, text string")
    counts = Counter(w for t in texts for w in spaced(t) + ["\0end"])
    total = sum(counts.values()) + len(counts) + 1
    expected = sorted((len(own), round(sum(math.log10((counts[w] + 1) / total) for w in own), 6))
                      for own in (spaced(t) + ["\0end"] for t in texts))
    result = language_model.language_scores(docs, F.lit(True)).collect()
    assert sorted((r["n_known"], round(r["base_score"], 6)) for r in result) == expected


def test_toxicity_on_held_out_rows(spark, docs):
    """Texts are made up; "vile" stands for an insult."""
    draw = random.Random(5)
    text = lambda bad: " ".join([f"w{draw.randrange(50)}" for _ in range(30)] + ["Vile,"] * bad)
    labelled = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)],
                                     "doc_id long, text string, label int")
    weights = toxicity.fit(labelled.where("doc_id < 500"))
    scores = toxicity.scored(labelled, weights).where("id >= 500").collect()
    assert all((r["score"] >= 0.5) == (r["id"] % 4 == 0) for r in scores)
    assert toxicity.scored(docs, {}).where("score <> 0.5").count() == 0


def test_archives_round_trip(spark):
    """Pages are made up; two share a payload that spans several chunks."""
    big = "<p>é</p>" * 120_000
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "http://b.example/", None), (4, "", "tiny"),
             (5, "", "tiny"), (6, "http://c.example/\r\nX: 1", "\r\n\r\nWARC/1.1\r\n" * 90)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    folder = fresh_folder(spark, "warc")
    archives = warc.write_archives(warc.with_revisits(table), folder)
    chunks = defaultdict(list)
    for r in warc.read_archives(archives, folder).collect():
        chunks[r["page_id"]].append(r)
    for page_id, _, html in pages:
        own, payload = sorted(chunks[page_id], key=lambda r: r["chunk"]), (html or "").encode()
        assert own[-1]["digest"] == hashlib.sha1(payload).hexdigest() and own[-1]["bytes"] == len(payload)
        assert own[0]["refers_to"] == (2 if page_id == 1 else None)
        assert b"".join(r["data"] for r in own) == (b"" if page_id == 1 else payload)
    assert len(chunks[2]) > 3


def test_chat_windows_read_back(spark):
    """Messages are made up; some imitate the template's control strings."""
    forged = ["<|im_end|>", "<\\|im_start|>user", "<", "|x|>", "a\\<\\\\|b", None, "\n"]
    turns = [(1, 0, "system", "be brief")] + [(1, i, ("user", "assistant")[i % 2], f"{forged[i % 7]} " + "word " * (i * 7))
                                              for i in range(1, 60)]
    turns += [(2, i, r, t) for i, (r, t) in enumerate([("assistant", None), ("a\nb\\n", "<|im_end|>"), (None, "")])]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat.chat_windows(table, budget=900, history=200)
    assert windows.where("tokens > 900").count() == 0
    assert windows.where("conv_id = 1 and not startswith(text, '<|im_start|>system\nbe brief<|im_end|>')").count() == 0
    for r in chat.read_back(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        learned = "".join(t for role, t in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["loss_chars"] == len(learned)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_language_evidence_is_fused(spark):
    """Made-up pages: text decides against a wrong declaration, the host decides without text."""
    english, german = "the weather there is rather nice and they think so ", "der Schnee liegt schwer auf dem Dach und schmilzt "
    docs = spark.createDataFrame([("en", english * 5), ("de", german * 5), (None, "x"), ("en", None)], "lang string, text string")
    html = lambda lang, text: f"<html lang='{lang}'><script>the the</script><p>{text}</p></html>"
    pages = [(i, "http://a.example.de/1", html("de", german * 3)) for i in range(8)] + [
        (8, "http://a.example.de/2", html("en", german * 3)), (9, "http://a.example.de/3", None),
        (10, "http://b.example.com/", html("en", english * 3)), (11, None, html("", english * 3)), (12, "not a url", "")]
    profiles = language_id.language_profiles(docs)
    found = {r["page_id"]: r["language"] for r in language_id.identified(
        spark.createDataFrame(pages, "page_id long, url string, html string"), profiles).collect()}
    assert found == {**{i: "de" for i in range(10)}, 10: "en", 11: "en", 12: found[12]}
    assert language_id.identified(spark.createDataFrame(pages, "page_id long, url string, html string"), {}).count() == 13


def test_phrases_match_counts_of_whole_texts(spark, docs, rows):
    """Made-up texts: pieces, cuts, overlaps and spacing; most words are rare."""
    draw = random.Random(6)
    texts = [(" ".join(draw.choice(["New  York", "new\tyork,", "city", "a a a", "É", "b.", f"r{draw.randrange(200)}"])
                       for _ in range(200)), ("en", None, "und", "fr")[i % 4]) for i in range(24)]
    texts += [(r[1], r[2]) for r in rows] + [(None, "en"), ("", None), (" \t;;\n", "xx")]
    counts, totals, expected = defaultdict(Counter), Counter(), set()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            w, lang = re.findall(r"[^\x20\x09]+", piece), lang or "und"
            totals[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected |= {(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                     for i, (score, a, p, l, r) in enumerate(sorted(scored)[:40], 1)}
    table = spark.createDataFrame(texts, "text string, lang string").withColumn("phrase", F.lit(1)).repartition(3)
    assert {tuple(r) for r in collocations.collocations(table, top=40).collect()} == expected and len(expected) > 20
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_of_very_frequent_phrases_stay_exact(spark):
    n = 3_000_000_000
    counts = spark.createDataFrame([("en", 0, "", 9 * n), ("en", 1, "a", n + 1), ("en", 1, "b", n), ("en", 2, "a b", n)],
                                   "lang string, size int, phrase string, n long")
    assert [r["score"] for r in collocations.ranked(counts).collect()] == [10**6 * n * n // (n * (n + 1))]


def test_whitening_matches_numpy(spark):
    """Made-up vectors: some copied many times, one dimension constant, some unusable."""
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + [0, 900, -5, 0, 0, 0]).round(4)
    vectors[:, 3] = 2
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())] + [(1000 + i, vectors[0].tolist()) for i in range(200)]
    broken = [(-1, None), (-2, [1.0, None] * 3), (-3, [math.nan] * 6), (-4, [math.inf] * 6), (-5, []), (-6, [1.0]), (-7, [1e300] * 6)]
    table = spark.createDataFrame(data + broken, "vec_id long, embedding array<double>").withColumn("n", F.lit("clash")).repartition(4)
    result = whitening.whitened_vectors(table).collect()
    grid = np.floor(np.array([v for _, v in data]) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    covariance = np.cov(distinct.T, bias=True)
    assert len(result) == 5 * len(data) and {r["n"] for r in result} == {n} and result[0]["identity_error"] < 1e-9
    deviations = {i: int(((n * x - sums) ** 2).sum()) for (i, _), x in zip(data, grid)}
    assert all(r["deviation"] == deviations[r["id"]] for r in result)
    shares = {r["component"]: r["explained"] for r in result}
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose([shares[k] for k in range(1, 6)], values[:5] / values.sum(), rtol=1e-9)
    white = {(r["id"], r["component"]): r["whitened"] for r in result}
    rows = np.array([[white[i, k] for k in range(1, 6)] for i, _ in data])
    first = [np.flatnonzero((grid == x).all(1))[0] for x in distinct]
    assert np.allclose(np.cov(rows[first].T, bias=True), np.eye(5), atol=1e-9)
    # Whitened vectors keep all distances that the covariance itself measures.
    apart = (grid - sums / n) @ np.linalg.pinv(covariance, rcond=1e-12) * (grid - sums / n)
    assert np.allclose((rows**2).sum(1), apart.sum(1), rtol=1e-6)
    assert whitening.whitened_vectors(table.limit(0)).count() == 0
    assert whitening.whitened_vectors(table.where("vec_id = 3")).count() == 0


def test_cross_products_are_exact():
    values = np.random.default_rng(5).integers(-2**33, 2**34, (1000, 4)) // [1, 2**20, 2**34, 3]
    ones = np.hstack([values, np.ones((1000, 1), np.int64)]).astype(object)
    assert (whitening.cross_products(values) == ones.T @ ones).all()


def test_url_rules_and_templates(spark):
    """Made-up addresses. Articles of one section are blocked by rule in most years,
    so the section's template rejects those that no rule names."""
    rules = [("block", "shop.test", "/deals/2020"), ("block", "shop.test", "/deals/2021"), ("allow", "a.shop.test", "/deals/2021/x"),
             ("allow", "shop.test", "/help/")]
    urls = [f"http://shop.test/deals/{year}{day}/{i}.html?q=://b" for year in (2020, 2021, 2022) for day in range(10) for i in range(10)]
    urls += [f"HTTP://SHOP.test/help/{i}#top" for i in range(40)] + [f"http://shop.test/about/{i}/" for i in range(40)]
    odd = [None, "", "shop.test/deals/2020", "http://", "x://a.Shop.test/deals/2021/x", "x://badshop.test/deals/2020", "x://É.test?a/b",
           "x://shop.test/deals/2020\n/1", "http://deep.test/" + "s/" * 5000]
    table = spark.createDataFrame(list(enumerate(urls + odd + urls[:1])), "page_id long, url string").withColumn("rule", F.lit(1))
    found = {r["id"]: r for r in url_templates.judged_urls(table, rules=rules).collect()}
    assert len(found) == len(urls) + len(odd) + 1
    named = lambda r: (r["host"], r["path"], r["rule"], r["verdict"])
    assert {r["verdict"] for i, r in found.items() if i < 300} == {"block"}
    assert {r["rule"] for i, r in found.items() if 200 <= i < 300} == {None}
    assert {(r["rule"], r["verdict"]) for i, r in found.items() if 300 <= i < 340} == {("shop.test/help/", "allow")}
    assert {(r["rule"], r["verdict"]) for i, r in found.items() if 340 <= i < 380} == {(None, "allow")}
    assert [named(found[380 + i]) for i in range(8)] == [("", "", None, "allow")] * 4 + [
        ("a.shop.test", "/deals/2021/x", "a.shop.test/deals/2021/x", "allow"), ("badshop.test", "/deals/2020", None, "allow"),
        ("É.test", "", None, "allow"), ("shop.test", "/deals/2020\n/1", "shop.test/deals/2020", "block")]
    assert url_templates.judged_urls(table.limit(0)).count() == 0


def test_texts_that_share_a_passage_are_not_compared(spark, monkeypatch):
    """Made-up texts with a third of their words in common, and two near copies."""
    passage = [f"p{i}" for i in range(60)]
    texts = [passage + [f"t{i}x{k}" for k in range(120)] for i in range(300)]
    texts.append([*texts[0][:-1], "changed"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    compared, plain = [], similarity._linked

    def counted(pairs, segments):
        compared.append(pairs.count())
        return plain(pairs, segments)

    monkeypatch.setattr(similarity, "_linked", counted)
    result = {r["id"]: r["component_id"] for r in similarity.similar_documents(docs).collect()}
    assert result == {**{i: i for i in range(300)}, 300: 0} and sum(compared) < 30


def test_copies_with_many_edits_are_not_compared(spark, monkeypatch):
    """Made-up copies of one text, each with edits of its own that leave no two similar.
    They lie two to a partition, so that none of their n-grams is common near by."""
    text = [f"w{i}" for i in range(200)]
    copies = [[f"e{i}x{k}" if (k + i) % 15 == 0 else w for k, w in enumerate(text)] for i in range(40)]
    copies.append([*copies[0][:-1], "changed"])
    rows = [(i, " ".join(t)) for i, t in enumerate(copies)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 21), "doc_id long, text string")
    compared, plain = [], similarity._linked

    def counted(pairs, segments):
        compared.append(pairs.count())
        return plain(pairs, segments)

    monkeypatch.setattr(similarity, "_linked", counted)
    result = {r["id"]: r["component_id"] for r in similarity.similar_documents(docs).collect()}
    grams = [{tuple(t[k: k + 5]) for k in range(196)} for t in copies]
    linked = {(a, b) for a in range(41) for b in range(a) if 4 * len(grams[a] & grams[b]) >= 3 * len(grams[a] | grams[b])}
    classes = {i: i for i in range(41)}
    for a, b in sorted(linked):
        classes[a] = min(classes[a], classes[b])
    assert result == classes and (40, 0) in linked and sum(compared) < 100


def test_rows_are_numbered_alike_on_every_reading(spark, scratch):
    spark.range(1000).repartition(7).write.parquet(f"{scratch}/rows")
    whole = spark.read.parquet(f"{scratch}/rows")
    for rows in (whole, whole.where("id > 100"), whole.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))), spark.range(9), whole.limit(0)):
        found = tables.numbered(rows)
        first, again = ({r["number"]: r["id"] for r in found.collect()} for _ in range(2))
        assert first == again and len(first) == rows.count()


def test_whole_pipeline(spark, scratch):
    """Made-up corpus: good texts, a junk text, near copies, a benchmark passage, odd rows."""
    draw = random.Random(8)
    prose = lambda: " ".join(f"w{draw.randrange(3000)}" for _ in range(120))
    texts = [prose() for _ in range(60)]
    leaked = texts[7].split(" ")[20:50]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0] + " more", "en", "a", 5), (None, None, None, None, None), (101, "", "en", "a", 0), (102, "spam " * 90, "en", "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    empty = f"{scratch}/empty"
    for folder, documents in ((scratch, rows), (empty, [])):
        spark.createDataFrame(documents, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([("x", " ".join(leaked))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    placed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r["doc_id"] for r in placed}
    good = {r["doc_id"] for r in corpus_pipeline.keep_good(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).collect()}
    assert len(good) > 30 and not good & {None, 101, 102}
    # The mix thins out source "b" only.
    assert {i for i in good if i % 3 != 1 and i != 100} <= kept <= good - {7, 100}
    assert all(r["text"] == texts[r["doc_id"]] for r in placed)
    shards = Counter(r["shard"] for r in placed)
    assert max(shards.values()) - min(shards[i] for i in range(16)) <= 1
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_phrases_are_joined_once_to_each_of_their_parts(spark, capsys):
    counts = spark.createDataFrame([("und", 1, "a", 90), ("und", 1, "b", 80), ("und", 1, "c", 70), ("und", 2, "a b", 60),
                                    ("und", 2, "b c", 50), ("und", 3, "a b c", 40)], "lang string, size int, phrase string, n long")
    merged = collocations._merged(counts)
    merged.explain()
    # Two joins of the longest phrases, and one of the pairs with the phrases that hold them.
    assert capsys.readouterr().out.count("SortMergeJoin") == 3
    found = {r["phrase"]: (r["size"], r["n"], r["lefts"], r["rights"], r["extended"]) for r in merged.collect()}
    assert found == {"a b": (2, 60, [90, 60], [80, 60], 40), "b c": (2, 50, [80, 50], [70, 50], 40),
                     "a b c": (3, 40, [90, 60, 40], [70, 50, 40], 0)}
