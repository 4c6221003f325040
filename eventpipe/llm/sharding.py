"""Balanced label propagation: even shards that keep linked documents together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventpipe.llm.scratch import stored

ROUNDS = 3
# Linked documents may fill a shard this far; the rest of the room evens out the sizes.
LINKED_SHARE = 0.9
ROWS_PER_BLOCK = 100_000


def assign_shards(docs: DataFrame, link: Column, n_shards: int) -> DataFrame:
    """Add ``shard`` (0 up to ``n_shards``) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows with the same ``link`` are neighbours; a null link has none.  The
    sizes of any two shards differ by one row at most, whatever the links are:
    neighbours share a shard as far as that allows, and a larger group takes
    several whole shards.  Repeated rows each get a slot.  An empty table gives
    an empty one.  Columns named ``shard`` or ``slot`` are replaced.

    Linked rows start out scattered.  In each round every group's rows are
    counted by shard, and its rows move to the shard where most neighbours are,
    weighed by the room there; when more want to come than fit, a share of the
    groups is let in.  Rows without neighbours then fill what is left.
    """
    kept = [name for name in docs.columns if name not in ("shard", "slot")]
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), link.alias("link"))
    groups = rows.where("link IS NOT NULL").groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    rows = stored(rows.join(groups, "link", "left").withColumn("draw", _fraction(F.xxhash64("row"))), "sharding")
    total = rows.count()
    targets = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]

    linked = rows.where("members IS NOT NULL")
    placed = linked.withColumn("shard", (F.col("draw") * n_shards).cast("int"))
    for _ in range(ROUNDS):
        placed = stored(_moved(placed, targets), "sharding")
    alone = rows.where("members IS NULL").withColumn("shard", F.lit(-1))
    return _balanced(placed.unionByName(alone), targets, max(1, total // ROWS_PER_BLOCK)).select("row.*", "shard", "slot")


def _fraction(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(1 << 40)) / F.lit(float(1 << 40))


def _numbers(values: list, kind: str) -> Column:
    return F.lit(values).cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>")


def _moved(placed: DataFrame, targets: list[int]) -> DataFrame:
    """One round: move linked rows towards their neighbours' shards, within each shard's quota."""
    quota = [max(1, int(target * LINKED_SHARE)) for target in targets]
    votes = stored(placed.groupBy("link", "shard").agg(F.count("*").alias("n"), F.first("members").alias("members")), "votes")
    held = {row["shard"]: row["n"] for row in votes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(quota[s] - held.get(s, 0), 0) / quota[s] for s in range(len(quota))]
    # Ties, as when every neighbour is in another shard, are broken alike for the whole group.
    pull = F.col("n") * (1 + F.element_at(_numbers(room, "double"), F.col("shard") + 1)) + _fraction(F.xxhash64("link", "shard")) / 2
    order = F.reverse(F.array_sort(F.collect_list(F.struct(pull.alias("pull"), "shard"))))
    plans = votes.groupBy("link").agg(F.first("members").alias("size"), order.alias("order"))
    needed = F.least(F.size("order"), F.ceil(F.col("size") / float(min(quota))).cast("int"))
    plans = stored(plans.select("link", F.slice("order.shard", F.lit(1), needed).alias("wanted")), "plans")

    wish = F.element_at("wanted", (F.col("draw") * F.size("wanted")).cast("int") + 1)
    wishes = placed.join(plans, "link").withColumn("wish", wish).drop("wanted")
    flows = wishes.groupBy("wish").agg(F.count("*").alias("n"), F.count_if(F.col("wish") == F.col("shard")).alias("stay")).collect()
    admitted = [1.0] * len(targets)
    for row in flows:
        coming = row["n"] - row["stay"]
        admitted[row["wish"]] = min(1.0, max(0, quota[row["wish"]] - row["stay"]) / coming) if coming else 1.0
    let_in = _fraction(F.xxhash64("link", F.lit("admission"))) < F.element_at(_numbers(admitted, "double"), F.col("wish") + 1)
    large = F.col("members") > min(quota) / 4
    moves = F.when(large, F.col("draw") * 997 % 1 < F.element_at(_numbers(admitted, "double"), F.col("wish") + 1)).otherwise(let_in)
    return wishes.withColumn("shard", F.when(moves, F.col("wish")).otherwise(F.col("shard"))).drop("wish")


def _balanced(rows: DataFrame, targets: list[int], blocks: int) -> DataFrame:
    """Number each shard's rows; those beyond its target, and rows without a shard (-1), fill the free slots.

    Ranks come from the rows' places in small blocks plus the sizes of the
    blocks before, so no task ever sorts a whole shard.
    """
    # Rows without a shard are as many as several shards hold, and get as many more blocks.
    share = F.when(F.col("shard") < 0, blocks * len(targets)).otherwise(blocks)
    rows = rows.withColumn("block", (F.col("draw") * share).cast("int"))
    sizes = stored(rows.groupBy("shard", "block").agg(F.count("*").alias("n")), "blocks")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("draw"))
    ranked = rows.withColumn("place", place - 1).join(starts, ["shard", "block"]).withColumn("rank", F.col("start") + F.col("place"))

    held = {row["shard"]: row["n"] for row in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    stay = [min(held.get(s, 0), target) for s, target in enumerate(targets)]
    surplus = [held.get(s, 0) - n for s, n in enumerate(stay)]
    free_before = list(accumulate((t - n for t, n in zip(targets, stay)), initial=0))
    surplus_before = list(accumulate(surplus, initial=0))

    def of(values: list[int], shard: Column) -> Column:
        return F.element_at(_numbers(values, "bigint"), shard + 1)

    alone = F.col("shard") < 0
    own = F.greatest("shard", F.lit(0))
    stays = ~alone & (F.col("rank") < of(stay, own))
    filler = F.when(alone, F.col("rank") + surplus_before[-1]).otherwise(of(surplus_before, own) + F.col("rank") - of(stay, own))
    ranked = ranked.withColumn("filler", filler).withColumn("stays", stays)
    to = F.size(F.filter(_numbers(free_before[1:], "bigint"), lambda end: end <= F.col("filler")))
    ranked = ranked.withColumn("to", F.when(F.col("stays"), F.col("shard")).otherwise(to))
    slot = F.when(F.col("stays"), F.col("rank")).otherwise(of(stay, F.col("to")) + F.col("filler") - of(free_before, F.col("to")))
    return ranked.select("row", F.col("to").alias("shard"), slot.alias("slot"))


def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Place documents so that equal texts share shards and shards hold equally many rows.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 16 more; a null text has no
    bytes), ``text_crc32``, ``law`` ("rows": sizes differ by one row at most),
    ``shard``, ``slot`` and ``grown_shard`` (null: the law fixes no place under
    another number of shards).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = assign_shards(facts, F.col("text_hash"), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
