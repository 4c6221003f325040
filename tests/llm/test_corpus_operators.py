"""Corpus operators on small invented texts, against brute force where there is one."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventpipe.llm import byte_pairs, decontamination, language, line_dedup, near_duplicates, personal_data, quality_rules, sharding, site_quality, toxicity

DOCUMENT = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
SYLLABLES = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["blorg", "zwint", "quap", "drix"]}


def sentence(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


def documents(spark, texts, lang="aa", source="s"):
    rows = [(i, text, lang, source, len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


ODD = [None, "", " ", "\n\n", "7", "one", "one", "é" * 3, "x" * 50_000, "a b " * 9000, "…　😀"]


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_pairs.read_ranks(spark)


@pytest.fixture(scope="module")
def judge(spark):
    return personal_data.train_span_judge(personal_data.example_spans(spark, 600), trees=2)


def test_odd_and_empty_tables(spark, ranks, judge, monkeypatch):
    monkeypatch.setattr(personal_data, "train_span_judge", lambda examples: judge)
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (8, None, None)], "doc_id BIGINT, quality BIGINT, toxic BIGINT")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "a b a b a b")], "item_id BIGINT, text STRING")
    jobs = {
        "shards": sharding.shard_documents,
        "tokens": lambda docs: byte_pairs.encoding_digests(docs, ranks),
        "near": near_duplicates.near_duplicate_classes,
        "languages": language.document_languages,
        "toxicity": lambda docs: toxicity.document_toxicity(docs, labels),
        "personal": personal_data.document_personal_data,
        "rules": quality_rules.document_quality_rules,
        "lines": line_dedup.drop_boilerplate,
        "quality": lambda docs: site_quality.document_quality(docs, labels),
    }
    odd = documents(spark, ODD)
    odd = odd.union(odd.limit(1).select(F.lit(99).cast("bigint"), "text", F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("bigint")))
    odd = odd.withColumns({name: F.lit("mine") for name in ("id", "row", "kept", "host", "score", "text_hash")})
    for name, job in jobs.items():
        assert job(odd).count() == len(ODD) + 1, name
        assert job(odd.limit(0)).count() == 0, name
    leaks = decontamination.find_leaks(odd, benchmark)
    assert [(r["doc_id"], r["item_id"], r["score"]) for r in leaks.collect()] == [(9, 3, 1.0)]
    assert decontamination.find_leaks(odd.limit(0), benchmark).count() == decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["hot"] * 300 + [f"pair {i // 2}" for i in range(200)] + [f"single {i}" for i in range(403)]
    rows = sharding.shard_documents(documents(spark, texts), 7).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(map(len, slots.values())) == [129] * 7
    assert all(sorted(x) == list(range(129)) for x in slots.values())
    placed = {row["doc_id"]: row["shard"] for row in rows}
    together = sum(placed[i] == placed[i + 1] for i in range(300, 500, 2))
    assert together >= 90
    assert len({placed[i] for i in range(300)}) <= 6


def test_encoding_equals_the_tokenizer_library(spark, ranks):
    encoder = byte_pairs._encoder(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    draw = random.Random(5)
    parts = ["a", " ", "  ", "\n", "'s", "'re", "'", "é", "漢字", "😀", "23", "\x1c", "\xa0", " the", "ing", "%%", "\r\n", "z" * 70]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(3000)]
    for text in texts:
        ids = library.encode_ordinary(text)
        assert encoder.encode(text) == ids
        start = draw.randint(0, len(text))
        stop = draw.randint(start, len(text))
        new = "".join(draw.choices(parts, k=2))
        assert encoder.replace(text, ids, start, stop, new) == library.encode_ordinary(text[:start] + new + text[stop:])
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark, texts[:200]), ranks), ranks).collect()
    assert all(bytes(r["decoded"]).decode() == r["text"] and r["token_ids"] == library.encode_ordinary(r["text"]) for r in rows)


def test_encoder_forgets_only_words_that_it_no_longer_meets(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 10)
    encoder = byte_pairs.BytePairEncoder(byte_pairs._encoder(ranks).ranks)
    for i in range(40):
        texts = [f"a often w{i}x w{i}y w{i}z"]
        assert encoder.encode_column(pa.array(texts)).to_pylist() == [encoder.encode(texts[0])]
        assert "often" in encoder.words
    assert len(encoder.words) + len(encoder.older_words) <= 30


def bag(text: str) -> Counter:
    words = re.findall(r"\w+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def all_pairs_classes(texts: list[str]) -> list[int]:
    bags = [bag(text) for text in texts]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = (bags[a] & bags[b]).total()
            if common >= 0.8 * (bags[a].total() + bags[b].total() - common):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    return classes


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(25):
        words = sentence(draw, "aa", draw.randint(30, 150)).split()
        for _ in range(draw.randint(1, 6)):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = sentence(draw, "bb", 1)
            texts.append(" ".join(copy))
    texts += ["same words here", "Same  words, here!", "x y " * 500, "x y " * 480, "x y " * 200]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == all_pairs_classes(texts)


def test_edited_copies_without_their_original_equal_all_pairs(spark):
    draw = random.Random(1)
    texts = []
    for _ in range(3):
        words = sentence(draw, "aa", 100).split()
        for _ in range(300):
            copy = list(words)
            for place in draw.sample(range(100), draw.randint(1, 4)):
                copy[place] = f"w{draw.randrange(10**9)}"
            texts.append(" ".join(copy))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == all_pairs_classes(texts)


def test_a_passage_in_many_texts_links_only_near_copies(spark):
    draw = random.Random(5)
    passage = sentence(draw, "bb", 120)
    texts = [passage + " " + sentence(draw, "aa", 50) for _ in range(150)]
    texts += [text + " more" for text in texts[:40]]
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i % 150 for i in range(190)}


def test_pages_of_one_template_are_not_compared(spark):
    draw = random.Random(6)
    template = sentence(draw, "bb", 160)
    texts = spark.createDataFrame([(i, template + " " + sentence(draw, "aa", 25)) for i in range(300)], "id BIGINT, text STRING")
    features = texts.mapInArrow(near_duplicates._bag, "id BIGINT, bag ARRAY<BIGINT>")
    sized = features.select("id", F.size("bag").alias("size"), F.col("id").alias("class"))
    assert near_duplicates._rare_buckets(sized, features, 0.8).isEmpty()


def test_languages_and_toxicity_on_held_out_texts(spark):
    draw = random.Random(3)
    texts = [(("aa", "bb")[i % 2], i % 6 == 0) for i in range(600)]
    # "grumblefix" is an invented insult.
    rows = [(i, sentence(draw, lang, 30) + (" grumblefix " if toxic else " ") + sentence(draw, lang, 30), lang, "s", 0) for i, (lang, toxic) in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    judged = language.document_languages(docs).where("held_out").collect()
    assert len(judged) > 100 and all(r["lang_pred"] == texts[r["doc_id"]][0] and 0 <= r["score"] <= 1 for r in judged)
    labels = spark.createDataFrame([(i, int(toxic)) for i, (_, toxic) in enumerate(texts)], "doc_id BIGINT, toxic BIGINT")
    judged = toxicity.document_toxicity(docs, labels).where("held_out").collect()
    assert sum(r["predicted"] == texts[r["doc_id"]][1] for r in judged) >= 0.98 * len(judged)


def test_leaks_survive_edits(spark):
    draw = random.Random(4)
    items = [sentence(draw, "aa", 40) for _ in range(5)]
    edited = items[1].split()
    edited[::8] = ["changed"] * len(edited[::8])
    other = [sentence(draw, "bb", 200) for _ in range(6)]
    texts = [other[0] + " " + items[0].upper() + " " + other[1], other[2] + " " + " ".join(edited) + "!", other[3] + " " + " ".join(items[2].split()[:9]), other[4]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)} and found[0, 0] == 1 and found[1, 1] < 1


def exact_spans(text: str) -> str:
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub(r"\D", "", m[0])][::-1]
        if 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_personal_data_equals_plain_patterns(spark, judge, monkeypatch):
    monkeypatch.setattr(personal_data, "train_span_judge", lambda examples: judge)
    draw = random.Random(3)
    # Invented addresses and numbers; the card number is a public test number.
    parts = ["a", "b@c.d", "@", "e.f", "_", ".", "1", "23", "4111111111111111", "4111 1111 1111 1111", " ", "-", "+1", "(068)", "555-7713", "1.2.3.4", "256.1.1.1", "001.", "é", "😀", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(400)] + ["1.2.3.4 " * 700]
    path = f"{spark.conf.get('spark.checkpoint.dir')}/personal"
    documents(spark, texts).write.parquet(path)
    for row in personal_data.document_personal_data(spark.read.parquet(path)).collect():
        exact = exact_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(exact.encode()).hexdigest()
        assert set(filter(None, exact.split(","))) <= set(row["spans"].split(","))


def test_loose_forms_of_personal_data_are_judged(spark):
    # Invented addresses and numbers; the card number is a public test number.
    personal = ["jane (at) example.com", "jane[at]example.com", "JANE AT EXAMPLE DOT COM", "(555)123-4567", "4111.1111.1111.1111"]
    called = ["5551234567", "555-1234", "030 1234567"]
    other = ["4111.1111.1111.1112", "5551234567", "1998-2004"]
    texts = [f"word {x} word" for x in personal] + [f"phone: {x} word" for x in called] + [f"word {x} word" for x in other]
    judge = personal_data.train_span_judge(personal_data.example_spans(spark))
    rows = personal_data.find_personal_data(documents(spark, texts), judge).orderBy("doc_id").collect()
    assert [[span["value"] for span in row["judged"]] for row in rows] == [[x] for x in personal + called] + [[]] * len(other)


def test_rule_counts_equal_brute_force(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choices(["ka ", "to\n", "mi ", "\t", "$", "é ", "x y z u v w\n", "\n"], k=draw.randint(0, 60))) for _ in range(300)]
    for row in quality_rules.document_quality_rules(documents(spark, texts)).collect():
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), len("".join(words)), text.count("$"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[1:6]) == expected
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_boilerplate_goes_and_the_rest_stays(spark):
    rows = [(i, f"Menu\nstory {i}\n\nend {i % 20}", "aa", "site", 0) for i in range(40)] + [(100 + i, f"Menu\nnote {i}", "aa", f"small {i}", 0) for i in range(5)]
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert cleaned[3] == "story 3\n\nend 3" and cleaned[101] == "Menu\nnote 1"


def test_copies_of_a_page_are_not_boilerplate(spark):
    texts = ["Menu\nfirst line\nsecond line"] * 30 + [f"Menu\nstory {i}" for i in range(60)]
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(documents(spark, texts)).collect()}
    assert cleaned[3] == "first line\nsecond line" and cleaned[33] == "story 3"


def edited_copies(draw: random.Random) -> list[str]:
    """Ten copies of an article of twelve lines, with one line changed in each, among 290 pages with menus."""
    article = [sentence(draw, "bb", 12) for _ in range(12)]
    copies = [list(article) for _ in range(10)]
    for i, copy in enumerate(copies):
        copy[i] = sentence(draw, "bb", 12)
    pages = [["Home", "About us", *[sentence(draw, "aa", 9) for _ in range(draw.randint(1, 8))], "All rights reserved"] for _ in range(290)]
    return ["\n".join(lines) for lines in copies + pages]


def test_edited_copies_keep_their_lines(spark):
    texts = edited_copies(random.Random(6))
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(documents(spark, texts)).collect()}
    assert all(cleaned[i] == texts[i] for i in range(10))
    assert all(cleaned[i] == "\n".join(texts[i].split("\n")[2:-1]) for i in range(10, 300))


def boilerplate_by_hand(texts: list[str]) -> set[str]:
    pages = [{line for line in text.split("\n") if line.strip()} for text in set(texts)]
    counts, found = Counter(line for page in pages for line in page), set()
    for line, n in counts.items():
        if n >= 5 and n > 0.02 * len(pages):
            held = [page for page in pages if line in page]
            shares = [len(a & b) / len(a | b) for i, a in enumerate(held) for b in held[:i]]
            if sum(shares) / len(shares) < line_dedup.COPIES_SHARE:
                found.add(line)
    return found


def test_boilerplate_equals_that_of_all_pairs(spark):
    draw = random.Random(2)
    common = [f"line {i}" for i in range(30)]
    texts = ["\n".join([f"own {i}", f"mine {i}"] + [line for k, line in enumerate(common) if draw.random() < 0.3 / (k + 1)]) for i in range(400)]
    cleaned = line_dedup.drop_boilerplate(documents(spark, texts + texts[:50])).collect()
    gone = boilerplate_by_hand(texts)
    assert 3 < len(gone) < 25
    assert {(r["doc_id"], r["text"]) for r in cleaned} == {(i, "\n".join(x for x in text.split("\n") if x not in gone)) for i, text in enumerate(texts + texts[:50])}


def test_a_line_on_few_of_many_pages_is_boilerplate(spark):
    texts = [f"story {i}" + ("\nAll rights reserved" if i % 25 == 0 else "\nmy view" if i % 100 == 1 else "") for i in range(1000)]
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(documents(spark, texts)).collect()}
    assert cleaned[25] == "story 25" and cleaned[101] == "story 101\nmy view"


def test_sites_shift_the_evidence(spark):
    rows = [(i, "good" if i % 2 else "bad", None, 0.9 if i % 2 else 0.1) for i in range(200)] + [(900, "good", None, 0.5), (901, "bad", None, 0.5), (902, "new", "p", 0.5)]
    scored = site_quality.combine_with_sites(spark.createDataFrame(rows, "doc_id BIGINT, host STRING, path STRING, evidence DOUBLE"))
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert score[901] < 0.3 < score[902] < 0.7 < score[900]
