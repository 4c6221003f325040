"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and a folder holding the input tables as
``<name>.parquet`` (``messages``, ``notifications``, ``uploads``,
``cell_snapshot``) and returns a DataFrame.  Jobs that write tables put them in
a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe import schemas
from eventpipe.operators import cell_log as log_ops
from eventpipe.operators import cells as cell_ops
from eventpipe.operators import conform as conform_ops
from eventpipe.operators import deadletter as letter_ops
from eventpipe.operators import decode as decode_ops
from eventpipe.operators import retention as retention_ops
from eventpipe.operators import rollup as rollup_ops
from eventpipe.operators import sessions as session_ops
from eventpipe.operators.decode import RECORD_ID
from eventpipe.plans import ingest as ingest_plan
from eventpipe.plans import inventory, upkeep
from eventpipe.plans.tables import append_batch, read_table, workspace
from eventpipe.sources import files as file_src
from eventpipe.sources import merge as merge_src
from eventpipe.sources import messages as message_src
from eventpipe.sources import notifications as notification_src


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live messages and file lines merged into one record stream."""
    messages = message_src.read_messages(read_input(spark, tables_dir, "messages"))
    notes = notification_src.read_notifications(read_input(spark, tables_dir, "notifications"))
    landed = file_src.load_uploaded_files(notes, read_input(spark, tables_dir, "uploads"))
    return merge_src.merge_sources(messages, landed)


def routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_ops.route_records(records(spark, tables_dir))


def good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_ops.good_records(routed(spark, tables_dir))


def counted_events(spark: SparkSession, tables_dir: str, client_time: bool = False) -> DataFrame:
    """Good records with just what counts need: record id, publish time, event, and the client's time if asked for.

    Deliveries are decoded before repeated ones are removed, so that no payload is shuffled.
    """
    notes = notification_src.read_notifications(read_input(spark, tables_dir, "notifications"))
    landed = file_src.load_uploaded_files(notes, read_input(spark, tables_dir, "uploads"))
    found = decode_ops.good_records(decode_ops.route_records(merge_src.merge_sources(read_input(spark, tables_dir, "messages"), landed)))
    if client_time:
        found = conform_ops.with_client_time(found)
    return found.select(*RECORD_ID, "publish_time", "event", *["client_time"] * client_time).distinct()


def staged(spark: SparkSession, tables_dir: str, name: str, cell_snapshot: bool = False, raw: bool = True) -> tuple[ingest_plan.IngestTables, DataFrame]:
    """Empty output tables in a fresh folder, and all records, decoded and checked once."""
    tables = ingest_plan.IngestTables(workspace(spark, name))
    ingest_plan.create_tables(spark, tables, read_input(spark, tables_dir, "cell_snapshot") if cell_snapshot else None)
    return tables, ingest_plan.stage_checked(spark, records(spark, tables_dir), tables, 0, raw=raw)


# Sources.

def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_src.read_messages(read_input(spark, tables_dir, "messages"))


def read_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notification_src.read_notifications(read_input(spark, tables_dir, "notifications"))


def notification_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notification_src.notification_uri(read_notifications(spark, tables_dir))


def match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notification_src.match_files(read_notifications(spark, tables_dir), read_input(spark, tables_dir, "uploads"))


def read_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_src.read_file_lines(read_input(spark, tables_dir, "uploads"))


def load_uploaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines of all announced files to a new landing table; read it back."""
    tables = ingest_plan.IngestTables(workspace(spark, "load_uploaded_files"))
    notes, uploads = (read_input(spark, tables_dir, name) for name in ("notifications", "uploads"))
    ingest_plan.land_files(notes, uploads, tables, "files", 0)
    return read_table(spark, tables.landing, schemas.LANDING)


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(spark, tables_dir)


# Decoding and routing.

def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_ops.decode_payloads(records(spark, tables_dir))


def require_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_ops.require_name(records(spark, tables_dir))


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routed(spark, tables_dir).select(*RECORD_ID, "route", "reason", "event")


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.assign_event_time(records(spark, tables_dir)).select(*RECORD_ID, "event_time")


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = rollup_ops.assign_event_time(good(spark, tables_dir))
    return rollup_ops.window_rows(timed, "1 minute")


# Raw table.

def conform_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    conformed = conform_ops.conform_raw_rows(good(spark, tables_dir))
    return conformed.select(*RECORD_ID, *[F.col(f"`{c}`") for c in schemas.RAW_COLUMNS], "reason")


# Counts.

def event_name_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.event_name_totals(counted_events(spark, tables_dir))


def minute_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.minute_rollups(rollup_ops.assign_event_time(counted_events(spark, tables_dir)))


def hourly_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.hourly_rollups(rollup_ops.assign_event_time(counted_events(spark, tables_dir)))


def daily_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.daily_rollups(rollup_ops.assign_event_time(counted_events(spark, tables_dir)))


def client_time_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.count_per_window(counted_events(spark, tables_dir, client_time=True), "1 minute", F.col("client_time"))


def user_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.user_event_totals(good(spark, tables_dir))


def unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.unique_events(good(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = ingest_plan.raw_branch(good(spark, tables_dir))
    return session_ops.user_sessions(accepted)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = ingest_plan.raw_branch(good(spark, tables_dir))
    return retention_ops.user_retention(accepted)


def field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.field_inventory(staged(spark, tables_dir, "field_inventory")[1])


def late_delivery_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_ops.late_deliveries(read_input(spark, tables_dir, "messages"), "2 minutes", "1 minute")


# Wide-column table.

def derive_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.derive_row_key(good(spark, tables_dir)).select(*RECORD_ID, "row_key", "reason")


def unpivot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = cell_ops.derive_row_key(good(spark, tables_dir))
    return cell_ops.unpivot_cells(keyed).select(
        *RECORD_ID, "row_key", "family", "qualifier", "value", "publish_time"
    )


def current_cell_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = cell_ops.current_cell_snapshot(read_input(spark, tables_dir, "cell_snapshot"))
    return snapshot.select("row_key", "family", "qualifier", "value", "version_time")


def _merged_cells(spark: SparkSession, tables_dir: str, name: str) -> ingest_plan.IngestTables:
    """Merge all new cells into a copy of the stored wide-column table; records without a row key become dead letters."""
    tables, checked = staged(spark, tables_dir, name, cell_snapshot=True, raw=False)
    letters = letter_ops.record_dead_letters_once(checked).where(F.col("stage") == letter_ops.CELLS)
    append_batch(letters.select(*schemas.struct(schemas.DEAD_LETTERS).fieldNames()), tables.dead_letters, "cells", 0)
    ingest_plan.write_cells(checked, tables, "cells", 0)
    return tables


def upsert_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_plan.current_cells(spark, _merged_cells(spark, tables_dir, "upsert_cells"))


def cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _merged_cells(spark, tables_dir, "cell_history")
    return log_ops.cell_history(read_table(spark, tables.cells, schemas.CELL_LOG))


def expire_cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upkeep.expire_cell_versions(spark, _merged_cells(spark, tables_dir, "expire_cell_versions"))


def collect_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.collect_wide_rows(upsert_cells(spark, tables_dir))


def user_keyed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.user_keyed_cells(good(spark, tables_dir))


# Dead letters.

def wrap_bad_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = decode_ops.bad_records(routed(spark, tables_dir))
    return letter_ops.wrap_bad_payload(bad).select(*RECORD_ID, "reason", "data")


def dead_letters(records_in: DataFrame, window: str = "1 minute") -> DataFrame:
    """Every failure of every stage for records, in the dead-letter layout with record ids."""
    return checked_dead_letters(ingest_plan.check_records(records_in), window)


def checked_dead_letters(checked: DataFrame, window: str = "1 minute") -> DataFrame:
    """The same for records that are decoded and checked; they should be read from a table, as they are read twice.

    Record failures (decode, raw, cells) come from one pass over the records;
    rollup failures from the per-window counts.
    """
    rollups = rollup_ops.count_per_window(rollup_ops.assign_event_time(decode_ops.good_records(checked)), window)
    return letter_ops.to_dead_letter(
        [
            letter_ops.record_dead_letters_once(checked),
            letter_ops.rollup_dead_letters(conform_ops.conform_rollup_rows(rollups)),
        ]
    )


def to_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_dead_letters(staged(spark, tables_dir, "to_dead_letter")[1])


def merge_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return letter_ops.merge_dead_letters(to_dead_letter(spark, tables_dir))


# Table writes.

def write_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted raw rows to a new raw table, and raw rejects to the dead letters; read it back."""
    tables, checked = staged(spark, tables_dir, "write_raw_events")
    letters = letter_ops.record_dead_letters_once(checked).where(F.col("stage") == letter_ops.RAW)
    append_batch(letters.select(*schemas.struct(schemas.DEAD_LETTERS).fieldNames()), tables.dead_letters, "raw", 0)
    append_batch(ingest_plan.accepted_raw_rows(checked), tables.raw, "raw", 0)
    return read_table(spark, tables.raw, schemas.RAW)


def write_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append minute rollups to a new rollup table (refused rows to the dead letters); read it back."""
    tables, checked = staged(spark, tables_dir, "write_rollups")
    ingest_plan.write_rollup_rows(_minute_counts(checked), tables, "rollup", 0)
    return read_table(spark, tables.rollup, schemas.ROLLUP)


def _minute_counts(checked: DataFrame) -> DataFrame:
    return rollup_ops.minute_rollups(rollup_ops.assign_event_time(decode_ops.good_records(checked)))


def write_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all dead letters of a run to a new dead-letter table; read it back."""
    tables, checked = staged(spark, tables_dir, "write_dead_letters")
    append_batch(checked_dead_letters(checked).select(*schemas.struct(schemas.DEAD_LETTERS).fieldNames()), tables.dead_letters, "run", 0)
    return read_table(spark, tables.dead_letters, schemas.DEAD_LETTERS)


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw and dead-letter tables, then move the letters that fit a raw table with a Metadata column."""
    tables, checked = staged(spark, tables_dir, "replay_dead_letters")
    append_batch(checked_dead_letters(checked).select(*schemas.struct(schemas.DEAD_LETTERS).fieldNames()), tables.dead_letters, "run", 0)
    append_batch(ingest_plan.accepted_raw_rows(checked), tables.raw, "run", 0)
    return upkeep.replay_dead_letters(spark, tables)


def retry_safe_append(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Write the records' raw rows, cells, dead letters and counts in micro-batches, then all of them again; read the raw table back.

    The second time commits nothing, so every table holds each row once.
    """
    tables, checked = staged(spark, tables_dir, "retry_safe_append")
    for _ in range(2):
        for batch in range(batches):
            part = checked.where(F.pmod(F.xxhash64(*RECORD_ID), F.lit(batches)) == batch)
            ingest_plan.fan_out(part, tables, "run", batch)
        ingest_plan.write_rollup_rows(_minute_counts(checked), tables, "run", batches)
    return read_table(spark, tables.raw, schemas.RAW)


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole ingest once into a new folder and report rows per output."""
    root = workspace(spark, "ingest_events")
    return ingest_plan.ingest_events(
        spark,
        read_input(spark, tables_dir, "messages"),
        read_input(spark, tables_dir, "notifications"),
        read_input(spark, tables_dir, "uploads"),
        read_input(spark, tables_dir, "cell_snapshot"),
        root,
    )
