"""Documents whose sets of word n-grams are nearly equal: an exact similarity join.

Sets are put in one order of n-grams, rarest first.  Two similar sets then have an
n-gram in common among the first few of each, their *prefixes*, so texts are joined on
those.  Length, position and suffix filters drop most pairs before sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from eventpipe.llm.components import connected_components
from eventpipe.llm.scratch import stored
from eventpipe.llm.textblocks import WHITE_SPACE, TextBlock, blocks, mix, runs, shingles, span_hashes

GRAM_WORDS = 3
# N-grams are counted in this many cells; which cell is how full only decides the order.
CELLS = 1 << 16
# Members of a bucket that all others are compared with first; each further round takes GROWTH times as many.
FIRST_MEMBERS = 2
GROWTH = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def similar_document_groups(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Group documents that are linked, directly or through others, by nearly equal sets of three-word n-grams.

    Two documents are linked when their sets' intersection is at least
    ``percent`` of their union.  Words are runs of anything but ASCII white space, with A to Z
    lower-cased; a text of one or two words has one n-gram of all its words.
    Returns ``doc_id``, ``n_shingles`` (the size of the set) and ``component_id``
    (the least ``doc_id`` of the group), one row for each input row.

    A null text and one without words have an empty set and are linked with
    nothing.  Different texts under one id count as linked.  Other columns are ignored.

    Equal sets are reduced to one before anything is compared, and texts that
    are in one group by then are not compared any more, so a large group of
    copies takes about as many comparisons as it has members.
    """
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"]
    order = docs.sparkSession.sparkContext.broadcast(_cell_order(source))
    described = StructType(
        [kind, StructField("same", StringType()), StructField("size", IntegerType())]
        + [StructField("prefix", ArrayType(LongType())), StructField("parity", ArrayType(LongType()))]
    )
    signed = stored(source.mapInArrow(lambda batches: _describe(batches, order.value, percent), described), "sets")
    first = F.min_by(F.struct("prefix", "parity"), "doc_id").alias("of")
    texts = signed.where("size > 0").groupBy("same", "size").agg(F.min("doc_id").alias("id"), first)
    texts = stored(texts.select("same", "id", "size", "of.*"), "texts")
    classes = connected_components(_links(source, texts, percent)).withColumnsRenamed({"node": "id", "component": "linked"})
    named = texts.select("same", "id").join(classes, "id", "left").select("same", F.coalesce("linked", "id").alias("component_id"))
    found = signed.select("doc_id", "same", "size").join(named, "same", "left")
    return found.select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(source: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of similar texts that connect every group."""
    posts = texts.select("id", "size", F.posexplode("prefix").alias("place", "gram"))
    crowd = posts.groupBy("gram").agg(F.count("*").alias("crowd")).where("crowd > 1")
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    posts = posts.join(crowd, "gram").withColumn("turn", draw * F.col("crowd")).withColumn("group", F.col("id"))
    posts = stored(posts.withColumn("main", F.lit(None).cast(texts.schema["id"].dataType)), "posts")
    links, met, until = None, 0, FIRST_MEMBERS
    while True:
        found = stored(_verified(_candidates(posts, met, until, percent), source, texts, percent), "links")
        links = found.select("a", "b") if links is None else links.unionByName(found.select("a", "b"))
        merged = connected_components(found.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
        posts = _regrouped(posts, merged, choose=not met)
        met, until = until, until * GROWTH
        # Buckets that are one group by now, or have had all their members' turns, are done.
        posts = stored(posts.where(f"crowd > {met}"), "posts")
        if posts.where("group != main").isEmpty():
            return links


def _regrouped(posts: DataFrame, merged: DataFrame, choose: bool) -> DataFrame:
    """Give posts their new groups; ``choose`` each bucket's main group, the one with most members."""
    for name in ("group",) if choose else ("group", "main"):
        renamed = merged.select(F.col("node").alias(name), "component")
        posts = posts.join(renamed, name, "left").withColumn(name, F.coalesce("component", name)).drop("component")
    if choose:
        sizes = posts.groupBy("gram", "group").agg(F.count("*").alias("n"))
        mains = sizes.groupBy("gram").agg(F.max_by("group", F.struct("n", "group")).alias("main"))
        posts = posts.drop("main").join(mains, "gram")
    return posts


def _candidates(posts: DataFrame, met: int, until: int, percent: int) -> DataFrame:
    """Pairs of posts of a bucket whose groups differ and that may be similar; each pair of texts once.

    Of two members of different groups one is outside the bucket's main group.
    Those outside meet the members whose turn it is.
    """
    outside = F.col("main").isNull() | (F.col("group") != F.col("main"))
    member = F.struct("size", "id", "place", "group", "turn")
    ours = posts.where(outside).select("gram", member.alias("x"))
    theirs = posts.where((F.col("turn") >= met) & (F.col("turn") < until)).select("gram", member.alias("y"), outside.alias("y_outside"))
    once = ~F.col("y_outside") | (F.struct("x.turn", "x.id") > F.struct("y.turn", "y.id"))
    small, large = F.least("x", "y"), F.greatest("x", "y")
    pairs = ours.join(theirs, "gram").where((F.col("x.group") != F.col("y.group")) & once & _possible(F.col("x"), F.col("y"), percent))
    pairs = pairs.select(small.alias("s"), large.alias("l"))
    return pairs.groupBy(F.col("s.id").alias("a"), F.col("l.id").alias("b")).agg(F.first("s.group").alias("group_a"), F.first("l.group").alias("group_b"))


def _possible(x: Column, y: Column, percent: int) -> Column:
    """Length and position filters, for a common n-gram at ``place`` of both.

    What comes before the first common n-gram is not in both sets.  The smaller set needs
    a shorter prefix, as the larger one has at least as many elements to share.
    """
    small, large = F.least(x, y), F.greatest(x, y)
    length = small["size"] * 100 >= large["size"] * percent
    rest = F.least(small["size"] - small["place"], large["size"] - large["place"])
    short = (small["size"] - small["place"]) * (100 + percent) >= small["size"] * 2 * percent
    return length & short & _enough(rest, x["size"] + y["size"], percent)


def _enough(common: Column, sizes: Column, percent: int) -> Column:
    """Whether so many common elements make two sets similar: common / (sizes - common) >= percent / 100."""
    return common.cast("long") * (100 + percent) >= sizes.cast("long") * percent


def _verified(pairs: DataFrame, source: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are similar: first by the parities of their sets, then by the sets."""

    def both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(facts.select(F.col("id").alias(side), *[F.col(name).alias(f"{name}_{side}") for name in facts.columns if name != "id"]), side)
        return pairs

    sizes = F.col("size_a") + F.col("size_b")
    most = ((sizes - _least_difference(F.col("parity_a"), F.col("parity_b"))) / 2).cast("int")
    near = both(pairs, texts.select("id", "size", "parity")).where(_enough(most, sizes, percent))
    near = stored(near.drop("parity_a", "parity_b"), "pairs")
    wanted = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    kind = source.schema["doc_id"]
    sets = source.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, StructType([StructField("id", kind.dataType), StructField("grams", ArrayType(LongType()))]))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    similar = both(near, stored(sets, "grams")).where(_enough(common, F.col("size_a") + F.col("size_b"), percent))
    return similar.select("a", "b", "group_a", "group_b")


def _least_difference(a: Column, b: Column) -> Column:
    """How many elements at least are in one of two sets only, from their parities.

    Where the bits differ, some element is not in both.  The longer parity is folded to the length of the shorter one.
    """
    words, length = F.concat(a, b), F.least(F.size(a), F.size(b))

    def folded(i: Column) -> Column:
        return F.aggregate(F.sequence(i, F.size(words), length), F.lit(0).cast("long"), lambda x, j: x.bitwiseXOR(F.element_at(words, j)))

    return F.aggregate(F.sequence(F.lit(1), length), F.lit(0), lambda total, i: total + F.bit_count(folded(i)))


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct n-gram of each text, ordered by text."""
    data = _LOWER[block.data]
    start, end, text = runs(block, ~WHITE_SPACE[data])
    words = span_hashes(data, start, end)
    found, first = shingles(words, text, GRAM_WORDS)
    owner = text[first]
    n_words = np.bincount(text, minlength=len(block))
    begin = np.cumsum(n_words) - n_words
    for size in range(1, GRAM_WORDS):
        short = np.flatnonzero(n_words == size)
        whole = np.full(len(short), size, np.uint64)
        for k in range(size):
            whole = mix(whole + words[begin[short] + k])
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(CELLS)).astype(np.int64)


def _cell_order(source: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                cells += np.bincount(_cell(_grams(block)[1]), minlength=CELLS)
        full = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(cells[full])], ["cell", "n"])

    # One number for each cell, whatever the size of the table.
    counted = source.select("text").mapInArrow(count, "cell BIGINT, n BIGINT").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    load = np.zeros(CELLS, np.int64)
    load[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return load


def _describe(batches: Iterator[pa.RecordBatch], load: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            text, grams = _grams(block)
            size = np.bincount(text, minlength=len(block))
            ends = np.concatenate([[0], np.cumsum(size)])
            same = [f"{x:016x}{y:016x}" if n else None for x, y, n in zip(_sums(grams, ends), _sums(mix(grams), ends), size)]
            # A similar set has at least this share of the elements, so one of the others or the next is common.
            kept = size - (size * percent + 99) // 100 + (size > 0)
            order = np.lexsort((grams, load[_cell(grams)], text))
            order = order[np.arange(len(order)) - ends[text] < kept[text]]
            prefix = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32), grams[order].view(np.int64))
            doc_id = batch.column("doc_id").slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(same, pa.string()), pa.array(size, pa.int32()), prefix, _parity(text, grams, size)], ["doc_id", "same", "size", "prefix", "parity"])


def _parity(text: np.ndarray, grams: np.ndarray, size: np.ndarray) -> pa.ListArray:
    """For each text, whether odd or even numbers of its n-grams fall into each of as many cells as it has n-grams, or up to twice as many.

    The cells are bits of 64-bit words, whose number is a power of two.
    """
    words = np.int64(1) << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(words)])
    cell = (grams >> np.uint64(20)).astype(np.int64)
    parity = np.zeros(ends[-1], np.uint64)
    np.bitwise_xor.at(parity, ends[text] + (cell & (words[text] - 1)), np.uint64(1) << (grams >> np.uint64(58)))
    return pa.ListArray.from_arrays(ends.astype(np.int32), parity.view(np.int64))


def _sums(values: np.ndarray, ends: np.ndarray) -> list[int]:
    """Sum of each text's values, modulo 2**64."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[ends]).tolist()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            text, grams = _grams(block)
            ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
            doc_id = batch.column("doc_id").slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([doc_id, pa.ListArray.from_arrays(ends, grams.view(np.int64))], ["id", "grams"])
