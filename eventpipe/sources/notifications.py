"""Upload-finished notifications and the object versions they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SCHEME = "gs"


def _attribute(name: str) -> Column:
    return F.try_element_at(F.col("attributes"), F.lit(name))


def read_notifications(notifications: DataFrame) -> DataFrame:
    """Typed rows naming the finished object version, one per distinct notification.

    Redelivered notifications are identical rows, so a distinct over the typed
    columns removes them without a sort-based aggregate over the map column.
    """
    return notifications.select(
        F.col("message_id").alias("notification_id"),
        "publish_time",
        _attribute("bucketId").alias("bucket"),
        _attribute("objectId").alias("object_name"),
        _attribute("objectGeneration").try_cast("bigint").alias("generation"),
        _attribute("eventType").alias("event_type"),
    ).distinct()


def object_uri(bucket: Column, object_name: Column, scheme: str = DEFAULT_SCHEME) -> Column:
    """``<scheme>://<bucket>/<object>``, both parts exactly as given (no encoding or trimming)."""
    return F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), object_name)


def notification_uri(notifications: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """The object URI each notification points to."""
    return notifications.select(
        "notification_id", object_uri(F.col("bucket"), F.col("object_name"), scheme).alias("uri")
    )


def _missing_object_error(notes: DataFrame) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("no object version matches notification "),
            notes["notification_id"].cast("string"),
            F.lit(": "),
            F.coalesce(notes["bucket"], F.lit("?")),
            F.lit("/"),
            F.coalesce(notes["object_name"], F.lit("?")),
            F.lit("#"),
            F.coalesce(notes["generation"].cast("string"), F.lit("?")),
        )
    )


def _fail_when_missing(joined: DataFrame, otherwise: bool) -> DataFrame:
    """Filter that raises an error at a row without ``size``, and gives ``otherwise`` for the rest.

    A filter runs whatever columns a query selects.  The random term keeps the
    optimizer from moving it below the join, where no row has a size.
    """
    missing = F.col("size").isNull() & (F.rand() >= 0)
    return joined.filter(F.when(missing, _missing_object_error(joined).cast("boolean")).otherwise(otherwise))


def match_files(notifications: DataFrame, uploads: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Resolve each notification to the object version it names; fail when none matches.

    Only the uploads' metadata columns are read.  A notification without a
    matching object makes the query raise an error when it runs.
    """
    objects = uploads.select("bucket", "object_name", "generation", "size")
    joined = notifications.join(objects, ["bucket", "object_name", "generation"], "left")
    return _fail_when_missing(joined, True).select(
        "notification_id", object_uri(F.col("bucket"), F.col("object_name"), scheme).alias("object_uri"), "generation", "size"
    )


def missing_objects_guard(notifications: DataFrame, uploads: DataFrame) -> DataFrame:
    """An empty table that raises an error when a notification has no object.

    Union this into a result to make the query fail on a missing object without
    running a separate job.
    """
    objects = uploads.select("bucket", "object_name", "generation", "size")
    return _fail_when_missing(notifications.join(objects, ["bucket", "object_name", "generation"], "left"), False)


# The same results as the notification readers in DuckDB SQL over the input tables, for tests.
READ_NOTIFICATIONS_SQL = """
SELECT DISTINCT message_id AS notification_id, publish_time,
       attributes['bucketId'] AS bucket, attributes['objectId'] AS object_name,
       try_cast(attributes['objectGeneration'] AS BIGINT) AS generation,
       attributes['eventType'] AS event_type
FROM notifications
"""

NOTIFICATION_URI_SQL = """
SELECT DISTINCT message_id AS notification_id,
       'gs://' || attributes['bucketId'] || '/' || attributes['objectId'] AS uri
FROM notifications
"""

MATCH_FILES_SQL = """
WITH n AS (
  SELECT DISTINCT message_id AS notification_id, attributes['bucketId'] AS bucket,
         attributes['objectId'] AS object_name,
         try_cast(attributes['objectGeneration'] AS BIGINT) AS generation
  FROM notifications)
SELECT n.notification_id, 'gs://' || n.bucket || '/' || n.object_name AS object_uri, n.generation, u.size
FROM n JOIN uploads u
  ON u.bucket = n.bucket AND u.object_name = n.object_name AND u.generation = n.generation
"""
