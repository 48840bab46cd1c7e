"""Ranked search against a plain ranking of every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from panelcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in queries:
        found = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if null else doc_id, -score) for rank, (score, null, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=str)


def search(spark, docs, queries, parts=3):
    doc_rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS terms").repartition(parts)
    found = lexical_search.search(doc_rows, spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


def test_equals_a_ranking_of_all_documents(spark, monkeypatch):
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(150)] + ["Éa", "ß", "東京", "a1", "THE", "the"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))][::-1]
    text = lambda most: pick.choice([" ", "-", "_"]).join(pick.choices(vocabulary, weights, k=pick.randint(0, most)))
    docs = [(i, text(60)) for i in range(400)] + [(1000 + i, "the same words w7 w8") for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (2003, "w3 " * 30_000), (None, "w7 w9"), (None, "w7 w9")]
    queries = [(i, text(120)) for i in range(25)] + [(30, None), (31, "nowhere"), (32, "w7 w7 w8")]
    want = plain_ranking(docs, queries)
    assert search(spark, docs, queries) == want
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 800)
    monkeypatch.setattr(lexical_search, "STEP", 2)
    assert search(spark, docs, [*queries, queries[0]], parts=1) == want


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == [] == search(spark, [(1, "a")], [])
