"""User retention: how many of the users who began on a day come back on each later day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.time import DAY


def user_retention(raw: DataFrame) -> DataFrame:
    """Count users by the UTC day of their first event and the days since: ``first_day, days_after, user_count``.

    Days follow the client's clock.  Rows without a user or time are left out;
    copies of an event change nothing.  A user's days are gathered as a set, combined before
    the shuffle, so a busy user costs no more than the number of days they were active.
    """
    known = raw.where("UserUUID IS NOT NULL AND Timestamp IS NOT NULL")
    days = known.select("UserUUID", F.floor(F.unix_seconds("Timestamp") / DAY).cast("int").alias("day"))
    users = days.groupBy("UserUUID").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
    active = users.select("first", F.explode("days").alias("day"))
    counts = active.withColumn("days_after", F.col("day") - F.col("first")).groupBy("first", "days_after").agg(F.count("*").alias("user_count"))
    return counts.select(F.date_from_unix_date("first").alias("first_day"), "days_after", "user_count")
