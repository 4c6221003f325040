"""A Merkle manifest of a table of documents: proof that each row is what was recorded.

Every document is a leaf.  Runs of sixteen successive leaves of a source become
one node, runs of those the next, up to the source's root; the roots of all
sources likewise become the root of the table.  Inner nodes are stored as rows
that name their parent, and a recursive query climbs over them.

Hashes are SHA-256 in lower-case hex; several are hashed together as one text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.llm.scratch import stored

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree whose leaves are the roots of the sources; those have numbers from 0.
TOP = -1

# A row climbs for all leaves of one run: above it they have the same siblings, but each folds a hash of its own.
CLIMB_SQL = """
WITH RECURSIVE climb(run, at, place, folded, siblings) AS (
  SELECT node, parent, place, folded, CAST('' AS BINARY) FROM {runs}
  UNION ALL
  SELECT run, n.parent, n.place,
         transform(folded, x -> sha2(concat(left(children, 64 * c.place), x, substr(children, 64 * c.place + 65)), 256)),
         concat(siblings, unhex(concat(left(children, 64 * c.place), substr(children, 64 * c.place + 65))))
  FROM climb c JOIN {nodes} n ON c.at = n.node
)
SELECT run AS node, folded, siblings FROM climb WHERE at IS NULL
"""


def leaf_hash(text: Column) -> Column:
    """Hash of a document's fields with this text: each is its length in bytes, a colon and its value, or ``-`` for a null."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return _hash(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values])


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prove_documents(docs: DataFrame, text_now: Column | None = None) -> DataFrame:
    """Record every document in a Merkle tree and check its present text against the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``,
    one row for each input row.  ``subroot`` is the root of the document's
    source and ``proof_sha256`` the hash of all siblings on the way to the root.
    ``folded_root`` is the root that follows from these siblings and a document
    whose text is ``text_now`` (by default as recorded); it is ``verified`` if
    that is the recorded root.

    Leaves lie in order of ``doc_id``, rows that repeat one in order of their
    hash.  A null differs from every value; documents without a source make up
    the first source.  Other columns are ignored.  An empty table has no rows.
    """
    text = F.col("text")
    # A letter before each name puts documents without a source first and keeps them apart from the empty name.
    source = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    rows = docs.select(source.alias("source"), "doc_id", leaf_hash(text).alias("leaf"), leaf_hash(text if text_now is None else text_now).alias("now"))
    leaves = _placed(rows, "source", ["doc_id", "leaf"])
    sources = stored(_placed(leaves.groupBy("source").agg(F.lit(TOP).alias("tree")), "tree", ["source"]), "sources")
    n_sources = sources.count()

    member = F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "now")))
    runs = leaves.groupBy("source", F.col("n").alias("n_leaves"), _parent_place("place").alias("pos")).agg(member.alias("members"))
    # A lone leaf is its own root.
    runs = runs.withColumns({"children": F.array_join("members.leaf", ""), "lone": F.col("n_leaves") == 1})
    runs = runs.join(sources.select("source", F.col("place").alias("tree")), "source").select(
        "tree",
        "pos",
        F.ceil(F.col("n_leaves") / RUN).alias("n"),
        F.when(F.col("lone"), F.col("children")).otherwise(_hash("children")).alias("hash"),
        "members",
        F.transform("members", lambda m: F.when(F.col("lone"), m["now"]).otherwise(_hash(_others("children", m["place"] % RUN, m["now"])))).alias("folded"),
        F.transform("members", lambda m: _others("children", m["place"] % RUN, F.lit(""))).alias("others"),
    )
    runs = stored(_linked(runs, 1, n_sources), "runs")
    nodes, subroots = _grown(runs, 1, n_sources)
    above, root = _grown(subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("pos"), F.lit(n_sources).alias("n"), "hash"), 0, n_sources)

    climbed = _climb(runs, nodes.unionByName(above))
    whole = root.first()
    found = runs.drop("folded").join(climbed, "node").join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
    found = found.select(F.explode(F.arrays_zip("members", "others", "folded")).alias("leaf"), "siblings", "subroot", F.lit(whole and whole["hash"]).cast("string").alias("root"))
    return found.select(
        "leaf.members.doc_id",
        "leaf.members.leaf",
        "subroot",
        "root",
        _hash("leaf.others", F.lower(F.hex("siblings"))).alias("proof_sha256"),
        F.col("leaf.folded").alias("folded_root"),
        (F.col("leaf.folded") == F.col("root")).alias("verified"),
    )


def _hash(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _others(children: str, place: Column, instead: Column) -> Column:
    """The hashes in ``children`` with the one at ``place`` replaced."""
    at = (place * 64).cast("int")
    return F.concat(F.substr(children, F.lit(1), at), instead, F.substr(children, at + 65))


def _parent_place(place: str) -> Column:
    return F.floor(F.col(place) / RUN)


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's place in its group, from 0, and the group's size ``n``.

    Rows are dealt out by range and numbered within their partition; the sizes
    of a group's earlier parts are added to that, so a large group is never in one task.
    """
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    numbered = stored(sorted_rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("row", 33)
    parts = numbered.groupBy(group, part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        group,
        "part",
        (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy(group)).alias("n"),
    )
    return numbered.withColumn("part", part).join(parts, [group, "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _linked(nodes: DataFrame, level: int, n_sources: int) -> DataFrame:
    """Name each node of a level and its parent, with its place among the parent's children; the root has none.

    ``n`` is the number of nodes that a tree has on this level.
    """
    lone = F.col("n") == 1
    up = F.when(~lone, F.concat_ws("/", "tree", F.lit(level + 1), _parent_place("pos")))
    if n_sources > 1:
        up = up.when(F.col("tree") != TOP, F.concat_ws("/", F.lit(TOP), F.lit(1), _parent_place("tree")))
    place = F.when(lone, F.col("tree")).otherwise(F.col("pos"))
    return nodes.withColumns({"node": F.concat_ws("/", "tree", F.lit(level), "pos"), "parent": up, "place": F.pmod(place, F.lit(RUN)).cast("int")})


def _grown(nodes: DataFrame, level: int, n_sources: int) -> tuple[DataFrame, DataFrame]:
    """All nodes above a level (``tree``, ``pos``, ``n``, ``hash``) with their children's hashes, and the root of each tree."""
    columns = ["tree", "pos", "n", "hash"]
    grown, roots = None, nodes.where("n = 1").select("tree", "hash")
    while True:
        child = F.array_sort(F.collect_list(F.struct("pos", "hash")))
        higher = nodes.where("n > 1").select(*columns, _parent_place("pos").alias("up")).groupBy("tree", "up", "n").agg(child.alias("child"))
        higher = higher.select("tree", F.col("up").alias("pos"), F.ceil(F.col("n") / RUN).alias("n"), F.array_join("child.hash", "").alias("children"))
        level += 1
        nodes = stored(_linked(higher.withColumn("hash", _hash("children")), level, n_sources), "level")
        rows = nodes.select("node", "parent", "place", "children")
        grown = rows if grown is None else grown.unionByName(rows)
        roots = roots.unionByName(nodes.where("n = 1").select("tree", "hash"))
        if nodes.where("n > 1").isEmpty():
            return grown, roots


def _climb(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each run: its leaves' folded hashes at the root, and all siblings above it as bytes."""
    spark, limit = runs.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    # The limit stops runaway recursion; here every step leads to a parent, and the rows grow with the table.
    spark.conf.set(limit, "-1")
    try:
        return stored(spark.sql(CLIMB_SQL, runs=runs.select("node", "parent", "place", "folded"), nodes=nodes), "climbed")
    finally:
        spark.conf.set(limit, before)
