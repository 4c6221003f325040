"""Ranked search against scores worked out for every document and query."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from eventpipe.llm import ranked_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def ranked_by_hand(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = {doc_id: words(text) for doc_id, text in docs if words(text)}
    held = Counter(word for count in counts.values() for word in count)
    n_words, result = sum(c.total() for c in counts.values()), set()
    for item, text in queries:
        scores = []
        for doc_id, count in counts.items():
            m = 75 + 25 * count.total() * len(counts) // n_words
            score = 0
            for word, times in words(text).items():
                if count[word]:
                    weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[word] + 1)))
                    score += times * weight * (10**9 * count[word] // (1000 * count[word] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        result |= {(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return result


def found(spark, docs, queries, k=20):
    docs = spark.createDataFrame(docs, "doc_id BIGINT, text STRING").withColumns({name: F.lit("mine") for name in ("m", "n", "score", "part")})
    queries = spark.createDataFrame(queries, "item_id BIGINT, text STRING").withColumn("query", F.lit("mine"))
    return {tuple(row) for row in ranked_search.top_documents(docs, queries, k).collect()}


def invented(draw: random.Random, size: int) -> str:
    return " ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(size))


def test_ranks_equal_those_of_all_scores(spark, monkeypatch):
    draw = random.Random(8)
    docs = [(i, invented(draw, draw.choice((3, 30, 31, 200)))) for i in range(700)]
    docs += [(700 + i, docs[0][1]) for i in range(40)]
    queries = [(i, invented(draw, draw.randint(1, 40))) for i in range(12)] + [(50, docs[0][1])]
    # Small parts and several passes take the same ways as large tables.
    monkeypatch.setattr(ranked_search, "STRATUM_DOCS", 50)
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 700)
    assert found(spark, docs, queries) == ranked_by_hand(docs, queries, 20)
    assert found(spark, docs, queries, 3) == ranked_by_hand(docs, queries, 3)


def test_odd_texts(spark):
    docs = [(1, None), (2, ""), (3, "..."), (4, "É é É"), (5, "Ab aB"), (6, "a b " * 20_000), (7, "x" * 50_000), (8, "ab"), (9, "ab")]
    queries = [(1, None), (2, ""), (3, "é"), (4, "AB ab"), (5, "a"), (6, "absent")]
    assert found(spark, docs, queries) == ranked_by_hand(docs, queries, 20)
    assert found(spark, docs, []) == found(spark, [], queries) == set()
