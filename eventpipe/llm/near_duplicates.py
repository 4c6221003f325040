"""Near-duplicate documents by BagMinHash signatures and exact multiset overlap."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from eventpipe.llm.bagminhash import band_keys, signatures
from eventpipe.llm.components import connected_components
from eventpipe.llm.scratch import stored
from eventpipe.llm.textblocks import blocks
from eventpipe.llm.word_bags import bags, occurrences

# 36 bands of 7 components find a pair of similarity 0.8 with a probability of 0.9998.
BANDS = 36
BAND_SIZE = 7


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """Give each document the class of its near-copies.

    Two texts are linked when the weighted Jaccard similarity of their bags of
    five-word shingles (see ``word_bags``) is at least ``threshold``; a class
    is everything linked directly or through others, and is named by its least
    id.  Returns ``id_column`` and ``class_id``, one row for each input row.

    Equal texts share a class whatever they hold, the empty text included.  A
    null text is a class of its own.  Rows that repeat an id share its class.
    Other columns are ignored.

    Equal texts are reduced to one before anything is compared.  Signatures put
    texts into buckets, and each bucket's members are compared with its most
    central member.  Where that leaves several classes in a bucket, its texts are
    put into new buckets by their rarest shingles, which parts texts that only
    have a widespread passage in common.  There every two texts are compared,
    unless they are in one class by then or too different in size.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = source.schema["id"]
    signed = stored(
        source.select("id", F.md5("text").alias("same"), F.lower("text").alias("text")).mapInArrow(
            _sign, StructType([kind, StructField("same", source.schema["text"].dataType), StructField("buckets", ArrayType(LongType()))])
        ),
        "signatures",
    )
    texts = stored(signed.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("text_id"), F.first("buckets").alias("buckets")), "texts")
    links = _links(source, texts, threshold)
    classes = connected_components(links).withColumnsRenamed({"node": "text_id", "component": "linked"})
    named = texts.select("same", "text_id").join(classes, "text_id", "left").select("same", F.coalesce("linked", "text_id").alias("class_id"))
    found = signed.select("id", "same").join(named, "same", "left")
    return found.select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"))


def _links(source: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) that connect every class."""
    entries = texts.select(F.col("text_id").alias("id"), F.explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(entries.join(crowded, "bucket"), "buckets")
    # Texts that share buckets with many others are the least edited copies: the best leaders.
    central = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    kind = source.schema["id"]
    features = stored(
        source.join(central.select("id"), "id", "left_semi")
        .select("id", F.lower("text").alias("text"))
        .mapInArrow(_bag, StructType([kind, StructField("bag", ArrayType(LongType()))]))
        .dropDuplicates(["id"]),
        "bags",
    )
    central = central.join(features.select("id", F.size("bag").alias("size")), "id")
    members = stored(shared.select("bucket", "id").join(central, "id"), "buckets")
    leaders = members.groupBy("bucket").agg(F.max(F.struct("weight", "id", "size")).alias("leader"))
    near = F.least("size", "leader.size") >= threshold * F.greatest("size", "leader.size") - 1e-6
    tests = members.join(leaders, "bucket").where(near & (F.col("id") != F.col("leader.id")))
    pairs = tests.select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct()
    links = stored(_alike(pairs, features, threshold), "links")

    classes = connected_components(links).withColumnsRenamed({"node": "id", "component": "class"})
    members = members.join(classes, "id", "left").select("bucket", "id", "size", F.coalesce("class", "id").alias("class"))
    # Where a bucket still holds several classes, any two of its texts may be an undiscovered link between them.
    divided = members.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("greatest")).where("least != greatest")
    open_texts = stored(members.join(divided, "bucket", "left_semi").select("id", "size", "class").distinct(), "open_texts")
    return links.unionByName(_links_between_classes(open_texts, features, threshold))


def _alike(pairs: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose bags are similar enough."""
    left = features.select(F.col("id").alias("a"), F.col("bag").alias("bag_a"))
    right = features.select(F.col("id").alias("b"), F.col("bag").alias("bag_b"))
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    return pairs.join(left, "a").join(right, "b").where(common >= threshold * (F.size("bag_a") + F.size("bag_b") - common)).select(*pairs.columns)


def _links_between_classes(texts: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join the classes of ``texts`` (``id``, ``size``, ``class``) wherever two members are similar.

    Each bucket has a main class.  Two texts of different classes are never both
    in it, so it suffices to compare the texts outside with all members.  They
    meet a small share of the members first and ever larger ones after that:
    most have joined the main class by then and need no more comparisons, yet
    every two texts of a bucket that can be similar end up compared or in one
    class.  At least one of the two is ``early`` there (see ``_rare_buckets``).
    """
    members = stored(_rare_buckets(texts, features, threshold), "buckets")
    links, met, n_texts = [], 0.0, texts.count()
    while True:
        outside = F.col("class") != F.col("main")
        pairs = F.count_if(outside & F.col("early")) * F.count("*") + F.count_if(outside & ~F.col("early")) * F.count_if("early")
        load = members.groupBy("bucket").agg(pairs.alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
        if met == 1 or not load:
            return reduce(DataFrame.unionByName, links, texts.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0))
        until = min(1.0, max(met * 8, met + 4 * n_texts / load))
        ours = members.where(outside).select("bucket", "early", F.struct("draw", "id", "size", "place", "class").alias("x"))
        theirs = members.where((F.col("draw") >= met) & (F.col("draw") < until))
        # An early text meets all, any other only the early ones.
        meets = F.explode(F.when(F.col("early"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("early")
        theirs = theirs.select("bucket", meets, F.struct("draw", "id", "size", "place", "class").alias("y"), outside.alias("y_outside"))
        # Elements before a shared one are not common to both; those from there on must suffice for the threshold.
        rest = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
        possible = rest * (1 + threshold) + 1e-6 >= threshold * F.expr("x.size + y.size")
        # Two texts outside meet once, when it is the turn of the one that is drawn first.
        once = ~F.col("y_outside") | (F.struct("x.draw", "x.id") > F.struct("y.draw", "y.id"))
        tests = ours.join(theirs, ["bucket", "early"]).where((F.col("x.class") != F.col("y.class")) & possible & once)
        pairs = tests.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.class").alias("class_a"), F.col("y.class").alias("class_b"))
        found = stored(_alike(stored(pairs.distinct(), "pairs"), features, threshold), "links")
        met = until
        if not found.isEmpty():
            links.append(found.select("a", "b"))
            merged = connected_components(found.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
            for name in ("class", "main"):
                renamed = merged.select(F.col("node").alias(name), "component")
                members = members.join(renamed, name, "left").withColumn(name, F.coalesce("component", name)).drop("component")
            members = stored(members, "buckets")


def _rare_buckets(texts: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """Bucket ``texts`` by the rarest elements of their bags; buckets within one class are left out.

    A text shares at least ``threshold`` of its elements with any text it is
    linked to.  With all elements in one order, rarest first, two such texts
    have one in common before that share of either begins, so no link is lost.
    The smaller of the two shares even more of its own elements, so it is
    ``early``: it has the common one among its first ninth (at 0.8).  A template
    that many texts share comes later in all of them and makes no bucket.
    ``place`` is the number of elements before the shared one, ``main`` the
    bucket's most frequent class and ``draw`` a fraction that is drawn for the text.
    """
    elements = texts.join(features, "id").select(*texts.columns, F.explode("bag").alias("element"))
    common = stored(elements.groupBy("element").agg(F.count("*").alias("members")).where("members > 1"), "elements")
    order = F.array_sort(F.collect_list(F.struct("members", "element"))).alias("order")
    ordered = elements.join(common, "element").groupBy(*texts.columns).agg(order)
    placed = ordered.select(*texts.columns, F.size("order").alias("common"), F.posexplode("order.element").alias("rank", "bucket"))
    # Elements that no other text has come first of all.
    placed = placed.withColumn("place", F.expr("size - common + rank")).where(F.col("place") <= F.col("size") * (1 - threshold) + 1e-6)
    early = F.col("place") <= F.col("size") * (1 - 2 * threshold / (1 + threshold)) + 1e-6
    placed = stored(placed.select("bucket", *texts.columns, "place", early.alias("early")), "placed")
    sizes = placed.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.max("early").alias("early"))
    most = F.max(F.struct("n", "class")).alias("most")
    mains = sizes.groupBy("bucket").agg(most, F.count("*").alias("classes"), F.max("early").alias("early")).where("classes > 1 AND early")
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return placed.join(mains.select("bucket", F.col("most.class").alias("main")), "bucket").withColumn("draw", draw)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            signature = signatures(*bags(block), len(block), BANDS * BAND_SIZE)
            full = np.isfinite(signature[:, 0])
            ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            buckets = pa.ListArray.from_arrays(ends, band_keys(signature[full], BANDS).reshape(-1))
            rows = batch.slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("same"), buckets], ["id", "same", "buckets"])


def _bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            text, elements = occurrences(*bags(block))
            ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
            rows = batch.slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(ends, elements)], ["id", "bag"])
