"""The Merkle manifest against a tree built by hand."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from eventpipe.llm.merkle import lower_ascii, prove_documents

DOCUMENT = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, place STRING, node STRING"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)])


def tree(hashes: list[str]) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def climb(levels: list[list[str]], place: int, own: str) -> tuple[list[str], str]:
    siblings = []
    for level in levels[:-1]:
        start = place - place % 16
        run = level[start : start + 16]
        left, right = run[: place - start], run[place - start + 1 :]
        siblings, own, place = siblings + left + right, digest(*left, own, *right), place // 16
    return siblings, own


def proofs_by_hand(rows: list[tuple]) -> set[tuple]:
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        by_source[name].sort(key=lambda row: (row[0], leaf(*row)))
    trees = {name: tree([leaf(*row) for row in by_source[name]]) for name in names}
    top, result = tree([trees[name][-1][0] for name in names]), set()
    for number, name in enumerate(names):
        for place, row in enumerate(by_source[name]):
            now = leaf(row[0], row[1] and row[1].replace("A", "a"), *row[2:])
            below, folded = climb(trees[name], place, now)
            above, folded = climb(top, number, folded)
            root = top[-1][0]
            result.add((row[0], leaf(*row), trees[name][-1][0], root, digest(*below, *above), folded, folded == root))
    return result


def found(spark, rows):
    docs = spark.createDataFrame([(*row, "mine", "mine") for row in rows], DOCUMENT)
    return [tuple(row) for row in prove_documents(docs, lower_ascii(F.col("text"))).collect()]


def test_proofs_equal_those_by_hand(spark):
    rows = [(i, "A" if i % 3 else "é\n", "xx", "large", 1) for i in range(300)]
    rows += [(1000 + i, f"{i}", None, f"small {i}", None) for i in range(17)]
    rows += [(2000, None, "xx", None, 0), (2001, "", "xx", "", 0), (2002, "-", "xx", "", 0), (2003, "A" * 50_000, "xx", "É", 0), (2003, "b", "xx", "É", 0)]
    proofs = found(spark, rows)
    assert len(proofs) == len(rows)
    assert set(proofs) == proofs_by_hand(rows)


def test_one_source_one_row_and_none(spark):
    rows = [(i, "A", "xx", "only", 1) for i in range(17)]
    assert set(found(spark, rows)) == proofs_by_hand(rows)
    assert set(found(spark, rows[:1] * 2)) == proofs_by_hand(rows[:1] * 2)
    assert set(found(spark, rows[:1])) == proofs_by_hand(rows[:1])
    assert found(spark, []) == []
