"""The whole ingest as one batch run, and the branch writers it shares with streaming.

Outputs live under one root folder:

* ``landing``: lines of uploaded files, landed before decoding;
* ``raw``: good records that fit the raw schema;
* ``cells``: the wide-column table as a cell log (see :mod:`eventpipe.operators.cells`);
* ``rollup``: per-minute counts per event name;
* ``dead_letters``: every failure of every stage, with ``stage`` and ``reason``.

A batch run decodes the input once and writes the routed records to a work
table, so each branch reads decoded rows instead of re-parsing payloads and a
lost executor costs a re-read, not a re-parse of the whole lineage.  Every
write is a retry-safe batch (:mod:`eventpipe.plans.tables`): running the same
run id again adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe import schemas
from eventpipe.operators.cell_log import current_versions, record_versions, snapshot_versions
from eventpipe.operators.cells import CELL_KEY, derive_row_key, unpivot_cells
from eventpipe.operators.conform import conform_raw_rows, conform_rollup_rows
from eventpipe.operators.deadletter import record_dead_letters_once, rollup_dead_letters
from eventpipe.operators.decode import RECORD_ID, good_records, route_records
from eventpipe.operators.rollup import count_per_window
from eventpipe.plans.tables import CatalogTable, append_batch, ensure_table, read_batch, read_table
from eventpipe.sources.files import load_uploaded_files
from eventpipe.sources.merge import file_records, merge_sources
from eventpipe.sources.messages import read_messages
from eventpipe.sources.notifications import read_notifications

# Decoded, routed and checked records, as staged between the decode and the branches.
CHECKED = (
    "origin STRING, source_id BIGINT, line_number INT, publish_time TIMESTAMP, payload STRING, "
    "fields ARRAY<STRUCT<key: STRING, value: VARIANT>>, route STRING, route_reason STRING, event STRING, "
    "raw_event STRING, Name STRING, UUID STRING, UserUUID STRING, Timestamp TIMESTAMP, raw_reason STRING, "
    "row_key STRING"
)


@dataclass(frozen=True)
class IngestTables:
    """The ingest's tables: folders under ``root``, but for outputs that ``named`` puts into the catalog.

    The keys of ``named`` are ``raw``, ``cells``, ``rollup`` and ``dead_letters``.
    """

    root: str
    named: Mapping[str, CatalogTable] = field(default_factory=dict)

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _output(self, name: str) -> str | CatalogTable:
        return self.named.get(name) or self._at(name)

    @property
    def landing(self) -> str:
        return self._at("landing")

    @property
    def raw(self) -> str | CatalogTable:
        return self._output("raw")

    @property
    def cells(self) -> str | CatalogTable:
        return self._output("cells")

    @property
    def rollup(self) -> str | CatalogTable:
        return self._output("rollup")

    @property
    def dead_letters(self) -> str | CatalogTable:
        return self._output("dead_letters")

    @property
    def work(self) -> str:
        return self._at("_work")

    @property
    def checkpoints(self) -> str:
        return self._at("_checkpoints")


def create_tables(spark: SparkSession, tables: IngestTables, cell_snapshot: DataFrame | None = None) -> None:
    """Create missing output tables; import the store's cell versions once, if given."""
    ensure_table(spark, tables.landing, schemas.LANDING)
    ensure_table(spark, tables.raw, schemas.RAW)
    ensure_table(spark, tables.cells, schemas.CELL_LOG)
    ensure_table(spark, tables.rollup, schemas.ROLLUP)
    ensure_table(spark, tables.dead_letters, schemas.DEAD_LETTERS)
    if cell_snapshot is not None:
        append_batch(snapshot_versions(cell_snapshot), tables.cells, "snapshot", 0)


def land_files(notifications: DataFrame, uploads: DataFrame, tables: IngestTables, writer: str, batch_id: int) -> bool:
    """Append the lines of every notified object version to the landing table."""
    landed = load_uploaded_files(read_notifications(notifications), uploads)
    return append_batch(landed.select(*schemas.struct(schemas.LANDING).fieldNames()), tables.landing, writer, batch_id)


def raw_branch(good: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted raw rows and the raw rejects (as conformed rows with ``fields`` and ``reason``)."""
    conformed = conform_raw_rows(good)
    accepted = conformed.filter(F.col("reason").isNull()).select(*[F.col(f"`{c}`") for c in schemas.RAW_COLUMNS])
    return accepted, conformed.filter(F.col("reason").isNotNull())


def check_records(records: DataFrame, raw: bool = True) -> DataFrame:
    """Decode, route, fit to the raw schema and derive the row key, in one pass per record.

    Adds ``fields``, ``route``, ``route_reason``, ``event`` (the Name), the raw
    columns (``raw_event`` for the raw ``event``), ``raw_reason`` and
    ``row_key``.  Raw and key checks only mean something for good records.
    Without ``raw`` nothing is fitted and the raw columns are null.
    """
    routed = route_records(records).withColumnsRenamed({"reason": "route_reason", "event": "route_event"})
    if raw:
        fitted = conform_raw_rows(routed).withColumnsRenamed({"reason": "raw_reason", "event": "raw_event"})
    else:
        none = {"event": "raw_event"}
        fitted = routed.withColumns({none.get(c.name, c.name): F.lit(None).cast(c.dataType) for c in schemas.struct(f"{schemas.RAW}, raw_reason STRING")})
    keyed = derive_row_key(fitted).drop("reason")
    return keyed.withColumnRenamed("route_event", "event")


def accepted_raw_rows(checked: DataFrame) -> DataFrame:
    accepted = checked.filter((F.col("route") == "good") & F.col("raw_reason").isNull())
    return accepted.select(
        F.col("raw_event").alias("event"), *[F.col(f"`{c}`") for c in schemas.RAW_COLUMNS if c != "event"]
    )


def fan_out(checked: DataFrame, tables: IngestTables, writer: str, batch_id: int, clock: Column | None = None) -> None:
    """Write the raw rows, cell versions and dead letters of checked records, one batch per table.

    ``checked`` (from :func:`check_records`) should be read from a table or
    persisted: each branch is a filter and projection over it.  A record
    rejected by one branch still reaches the others.
    """
    letters = record_dead_letters_once(checked, clock)
    append_batch(letters.select(*schemas.struct(schemas.DEAD_LETTERS).fieldNames()), tables.dead_letters, writer, batch_id)
    append_batch(accepted_raw_rows(checked), tables.raw, writer, batch_id)
    write_cells(checked, tables, writer, batch_id)


def write_cells(checked: DataFrame, tables: IngestTables, writer: str, batch_id: int) -> None:
    """Append the cell versions of checked records to the cell log: a projection, no shuffle."""
    keyed = checked.filter((F.col("route") == "good") & F.col("row_key").isNotNull())
    append_batch(record_versions(unpivot_cells(keyed)), tables.cells, writer, batch_id)


def write_rollup_rows(rollups: DataFrame, tables: IngestTables, writer: str, batch_id: int, clock: Column | None = None) -> None:
    """Append rollup rows that fit the rollup schema; refused rows become dead letters (stage rollup).

    They are a batch of their own, apart from the dead letters that the same
    writer adds for single records.
    """
    checked = conform_rollup_rows(rollups)
    accepted = checked.filter(F.col("reason").isNull()).select("event", "total", "timestamp")
    letters = rollup_dead_letters(checked, clock)
    append_batch(letters.select(*schemas.struct(schemas.DEAD_LETTERS).fieldNames()), tables.dead_letters, f"{writer}_counts", batch_id)
    append_batch(accepted, tables.rollup, writer, batch_id)


def stage_checked(
    spark: SparkSession,
    records: DataFrame,
    tables: IngestTables,
    run_id: int,
    writer: str = "ingest",
    report: bool = False,
    raw: bool = True,
):
    """Check records once (:func:`check_records`) into a work table; return that batch's rows.

    Only bad records keep their payload (dead letters need it); good ones carry
    the decoded fields.  ``raw`` is as in :func:`check_records`.  With ``report``, also return whether this call wrote
    the batch (False when it was already staged).
    """
    checked = check_records(records, raw).withColumn("payload", F.when(F.col("route") == "bad", F.col("payload")))
    work = tables.work + "/checked"
    wrote = append_batch(checked.select(*schemas.struct(CHECKED).fieldNames()), work, writer, run_id)
    staged = read_batch(spark, work, CHECKED, writer, run_id)
    return (staged, wrote) if report else staged


def current_cells(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The wide-column table's current cells: the greatest version of each cell in the log."""
    return current_versions(read_table(spark, tables.cells, schemas.CELL_LOG)).select(*CELL_KEY, "value")


def output_counts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Rows per output after a run: raw, cells, wide_rows, rollup, and dead letters per stage and reason."""
    null = F.lit(None).cast("string")
    raw = read_table(spark, tables.raw, schemas.RAW).agg(F.count(F.lit(1)).alias("row_count"))
    per_row = current_cells(spark, tables).groupBy("row_key").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_row.agg(F.sum("n").alias("cells"), F.count(F.lit(1)).alias("rows"))
    cell_count = sizes.select(F.coalesce(F.col("cells"), F.lit(0)).alias("row_count"))
    wide = sizes.select(F.col("rows").alias("row_count"))
    rollup = read_table(spark, tables.rollup, schemas.ROLLUP).agg(F.count(F.lit(1)).alias("row_count"))
    letters = read_table(spark, tables.dead_letters, schemas.DEAD_LETTERS).groupBy("stage", "reason").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    parts = [
        raw.select(F.lit("raw").alias("output"), null.alias("stage"), null.alias("reason"), "row_count"),
        cell_count.select(F.lit("cells").alias("output"), null.alias("stage"), null.alias("reason"), "row_count"),
        wide.select(F.lit("wide_rows").alias("output"), null.alias("stage"), null.alias("reason"), "row_count"),
        rollup.select(F.lit("rollup").alias("output"), null.alias("stage"), null.alias("reason"), "row_count"),
        letters.select(F.lit("dead_letters").alias("output"), "stage", "reason", "row_count"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("row_count") > 0).select(
        "output", "stage", "reason", F.col("row_count").cast("bigint").alias("row_count")
    )


def ingest_events(
    spark: SparkSession,
    messages: DataFrame,
    notifications: DataFrame,
    uploads: DataFrame,
    cell_snapshot: DataFrame | None,
    root: str,
    run_id: int = 0,
    window: str = "1 minute",
) -> DataFrame:
    """Run the whole ingest once and return rows per output.

    Reads live messages and uploaded files, lands file lines, decodes every
    record once, and appends the raw table, the cell log (merged onto the
    store's snapshot), the rollup table and the dead-letter table.
    """
    tables = IngestTables(root)
    create_tables(spark, tables, cell_snapshot)
    land_files(notifications, uploads, tables, "ingest", run_id)
    landed = read_batch(spark, tables.landing, schemas.LANDING, "ingest", run_id)
    records = merge_sources(read_messages(messages), landed)
    checked = stage_checked(spark, records, tables, run_id)
    fan_out(checked, tables, "ingest", run_id)
    good = good_records(checked).withColumn("event_time", F.col("publish_time"))
    write_rollup_rows(count_per_window(good, window), tables, "ingest", run_id)
    return output_counts(spark, tables)


__all__ = [
    "IngestTables",
    "RECORD_ID",
    "create_tables",
    "current_cells",
    "fan_out",
    "file_records",
    "ingest_events",
    "land_files",
    "output_counts",
    "write_rollup_rows",
]
