"""The similarity join on word n-grams against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import string

from eventpipe.llm import jaccard_join
from eventpipe.llm.jaccard_join import similar_document_groups
from eventpipe.llm.scratch import stored

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCUMENT = "doc_id BIGINT, text STRING, size STRING, gram STRING, id STRING"


def grams(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def all_pairs_groups(texts: list[str | None]) -> set[tuple]:
    sets, group = [grams(text) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    return {(i, len(sets[i]), group[i]) for i in range(len(texts))}


def found(spark, texts):
    docs = spark.createDataFrame([(i, text, "mine", "mine", "mine") for i, text in enumerate(texts)], DOCUMENT)
    return {tuple(row) for row in similar_document_groups(docs).collect()}


def edited(draw: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    passage = [f"common{i}" for i in range(60)]
    texts = []
    for size in (20, 60, 150):
        original = [f"w{draw.randrange(300)}" for _ in range(size)]
        # Edited copies of a text that is not there itself, some just above the threshold and some below.
        texts += [edited(draw, original, draw.randint(1, max(1, size // 40))) for _ in range(80)]
    texts += [" ".join(passage + [f"own{draw.randrange(10**6)}" for _ in range(draw.choice((2, 8, 40)))]) for _ in range(80)]
    texts += [" ".join(f"w{draw.randrange(50)}" for _ in range(draw.randint(0, 6))) for _ in range(60)]
    assert found(spark, texts) == all_pairs_groups(texts)


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One\x0btwo", "two one", "É a b", "é a b", "É A b", "a\x1cb c d", "a b " * 9000, "b a " * 9000, "x" * 50_000]
    assert found(spark, texts) == all_pairs_groups(texts)
    assert found(spark, []) == set()


def test_sets_of_unlike_long_texts_are_not_compared(spark, monkeypatch):
    draw, compared = random.Random(4), []
    # Long texts with one rare passage in common, and copies of one text with too many edits.
    texts = [" ".join(["rare", "common", "passage", *[f"w{draw.randrange(10**6)}" for _ in range(5000)]]) for _ in range(12)]
    original = [f"v{i}" for i in range(400)]
    texts += [edited(draw, original, 14) for _ in range(12)]

    def kept(df, name):
        table = stored(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", kept)
    assert {row[2] for row in found(spark, texts)} == set(range(24))
    assert sum(compared) == 0
