"""Upload payloads in bulk: files in the drop folder, and one notification for each finished file.

Files and notifications are both retry-safe batches.  Notifications are made from
the files that are in place, so a retry at any point announces each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe import schemas
from eventpipe.plans.tables import append_batch, batch_path, read_table
from eventpipe.sources.drop_folder import stored_objects
from eventpipe.sources.files import load_uploaded_files
from eventpipe.sources.notifications import read_notifications

UPLOADER = "upload"
BATCH_IDS = 1 << 40


def upload_payloads(payloads: DataFrame, folder: str, notification_log: str, bucket: str = "bulk", batch_id: int = 0) -> None:
    """Write each ``payload`` as a line of a file in the drop folder and announce the files in the notification log.

    Payloads hold no line ends.  Uploading the same ``batch_id`` again adds nothing.
    """
    spark, drop = payloads.sparkSession, f"{folder.rstrip('/')}/{bucket}"
    append_batch(payloads.select("payload"), drop, UPLOADER, batch_id, file_format="text")
    files = stored_objects(spark, folder, batch_path(bucket, UPLOADER, batch_id))
    attributes = {
        "bucketId": F.col("bucket"),
        "objectId": F.col("object_name"),
        "objectGeneration": F.col("generation").cast("string"),
        "eventType": F.lit("OBJECT_FINALIZE"),
    }
    notes = files.select(
        (F.lit(batch_id * BATCH_IDS) + F.monotonically_increasing_id()).alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.create_map(*[x for name, value in attributes.items() for x in (F.lit(name), value)]).alias("attributes"),
        F.to_json(F.struct(F.col("object_name").alias("name"), "bucket", "generation", "size")).alias("data"),
    )
    append_batch(notes, notification_log, UPLOADER, batch_id)


def load_announced_files(spark: SparkSession, folder: str, notification_log: str) -> DataFrame:
    """The lines of all files that the notification log announces, as ``load_uploaded_files`` gives them."""
    notes = read_notifications(read_table(spark, notification_log, schemas.NOTIFICATIONS))
    return load_uploaded_files(notes, stored_objects(spark, folder))
