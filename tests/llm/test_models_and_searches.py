"""Language and quality models on held-out rows; vector search, token files and URL lists against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from tabfit.llm.components import connected_components
from tabfit.llm.language_id import fit_language_model, keep_known_languages, predict_language
from tabfit.llm.quality_model import fit_quality_model, score_quality
from tabfit.llm.token_scan import token_counts
from tabfit.llm.top_k import search, whole_vectors
from tabfit.llm.url_lists import filter_captures, listed_intervals


def _sentences(letters: str, n: int, seed: int) -> list[str]:
    """Made-up words over a few syllables, as different from language to language as real ones."""
    rng = random.Random(seed)
    syllables = letters.split()
    return [" ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(5, 60))) for _ in range(n)]


def test_language_model(spark):
    made = {"xa": "the an of re st", "xb": "ich sch en ung ü", "xc": "que de eau é ou"}
    train = spark.createDataFrame([(t, lang) for lang, s in made.items() for t in _sentences(s, 80, 1)] + [(None, "xa"), ("text", None)], "text string, lang string")
    model = fit_language_model(train)
    tests = [(i, t, lang) for i, (lang, t) in enumerate((lang, t) for lang, s in made.items() for t in _sentences(s, 30, 2))] + [(900, None, "und"), (901, "12 %", "und"), (902, "", "und")]
    documents = spark.createDataFrame(tests, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in predict_language(documents, model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in tests)
    assert {r.doc_id for r in keep_known_languages(documents, model).collect()} == {i for i, r in got.items() if r.accepted} == set(range(90))
    unknown = fit_language_model(train.where(F.lit(False)))
    assert {r.lang_pred for r in predict_language(documents, unknown).collect()} == {"und"} and keep_known_languages(documents, unknown).count() == len(tests)


def test_copies_of_a_text_count_once_for_its_language(spark):
    common, few = _sentences("the an of re st", 40, 5), _sentences("ich sch en ung ü", 3, 6)
    train = spark.createDataFrame([(t, "xa") for t in common] + [(t, "xb") for t in few + few[:1] * 400], "text string, lang string")
    assert fit_language_model(train).languages.count("xb") == 3
    assert fit_language_model(train, sample=5).languages.count("xb") == 3


def test_quality_model(spark):
    good, poor = _sentences("the an of re st", 300, 3), [t.replace(" ", "$$ ").upper() for t in _sentences("the an of re st", 100, 4)]
    texts = [(i, t, int(i < 300)) for i, t in enumerate(good + poor)]
    documents = spark.createDataFrame(texts + [(990, None, 1), (991, "", 0)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i % 3] + [(2, None)], "doc_id long, quality int").where("quality is not null")
    got = {r.doc_id: r.score for r in score_quality(documents, fit_quality_model(documents, labels)).collect()}
    assert all((got[i] >= 0.5) == bool(q) for i, _, q in texts if i % 3 == 0) and 0 <= got[990] == got[991] <= 1
    one_kind = fit_quality_model(documents, labels.where("quality = 1"))
    assert min(r.score for r in score_quality(documents, one_kind).collect()) > 0.9


def test_exact_top_k(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)] + [(i, [1.0] * 8) for i in range(300, 330)] + [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [1.0]), (410, []), (412, [])]
    table = whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(12))
    got = sorted(map(tuple, search(table.where("id % 10 = 0"), table, k=4, lists=3).collect()))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors[:330]}
    expected = [(q, rank + 1, i, int(s)) for q in whole if q % 10 == 0 for rank, (s, i) in enumerate(sorted(((whole[q] @ v, i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:4])]
    assert got == [*expected, (410, 1, 412, 0)]


def test_top_k_sends_each_query_once(spark):
    table = whole_vectors(spark.createDataFrame([(i, [i / 7, 1.0]) for i in range(40)], "vec_id long, embedding array<float>"))
    plan = search(table.where("id % 10 = 0"), table)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan and "explode" not in plan  # no copy of the queries for every task


def test_token_files(spark, scratch):
    rng = np.random.default_rng(6)
    expected = set()
    for name in ("a", "b", "c"):
        ids = rng.choice([5, 6, 7, 9], 400 if name != "c" else 0, p=[0.45, 0.4, 0.05, 0.1])
        ids[100:150] = 5  # one document over several blocks
        for width in (2, 4):
            os.makedirs(f"{scratch}/{width}", exist_ok=True)
            ids.astype(f"<u{width}").tofile(f"{scratch}/{width}/{name}.bin")
        start = 0
        for k, end in enumerate(np.flatnonzero(ids == 9)):
            expected.add((f"{name}.bin", k, start, int(end) - start, True))
            start = int(end) + 1
        if start < len(ids):
            expected.add((f"{name}.bin", int((ids == 9).sum()), start, len(ids) - start, False))
    for width, block in ((4, 7), (2, 16), (4, 1000)):
        assert {tuple(r) for r in token_counts(spark, f"{scratch}/{width}", 9, width, block).collect()} == expected


def test_token_file_of_more_than_two_gigabytes(spark, scratch):
    ends = [10, 300_000_000, 549_999_998]
    with open(f"{scratch}/large file.bin", "wb") as file:  # almost all of it is a hole that takes no disk
        for at in ends:
            file.seek(4 * at)
            file.write((9).to_bytes(4, "little"))
        file.truncate(4 * 550_000_000)
    got = sorted(tuple(r)[1:] for r in token_counts(spark, scratch, 9).collect())
    assert got == [(0, 0, 10, True), (1, 11, 299_999_989, True), (2, 300_000_001, 249_999_997, True), (3, 549_999_999, 1, False)]


def test_url_lists_in_time(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("bad", "Example.com", day(10), True), ("bad", "example.com", day(50), False), ("bad", "example.com", day(50), False), ("bad", "example.com", day(90), True), ("ads", "a.example.com", day(0), True), ("ads", None, day(1), True)]
    urls = [None, "no url", "http://example.com/x", "https://u:p@A.Example.com.:80/?q", "http://notexample.com", "http://b.a.example.com#x"]
    captures = [(100 * i + n, url, day(n)) for i, url in enumerate(urls) for n in (0, 10, 49, 50, 89, 90, 99)] + [(999, urls[2], None)]
    got = {r.page_id: r.lists for r in filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), listed_intervals(spark.createDataFrame(entries, "list string, domain string, dated timestamp, listed boolean"))).collect()}
    for page, _, time in captures:
        i, n = divmod(page, 100)
        bad = page != 999 and i in (2, 3, 5) and (10 <= n < 50 or n >= 90)
        assert got[page] == ["ads"] * (i in (3, 5)) + ["bad"] * bad


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 60), (60, 80), (7, 7), (90, 91), (91, 90)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {60: 60, 80: 60, 100: 60, 90: 90, 91: 90}
