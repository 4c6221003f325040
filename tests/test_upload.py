"""Bulk uploads announce each file once, also after an interruption."""

from __future__ import annotations

import pytest

from eventpipe import schemas
from eventpipe.plans import upload
from eventpipe.plans.tables import append_batch, read_table


def test_files_are_announced_once(spark, scratch, monkeypatch):
    payloads = spark.range(1000).selectExpr("concat('{\"Name\":\"é ', id div 2, '\"}') AS payload").repartition(7)
    drop, log = f"{scratch}/drop", f"{scratch}/notifications"

    def stopped(df, table, *rest, **options):
        if table == log:
            raise InterruptedError
        return append_batch(df, table, *rest, **options)

    with monkeypatch.context() as patch:
        patch.setattr(upload, "append_batch", stopped)
        with pytest.raises(InterruptedError):
            upload.upload_payloads(payloads, drop, log)
    for batch in (0, 0, 1):
        upload.upload_payloads(payloads, drop, log, batch_id=batch)
    notes = read_table(spark, log, schemas.NOTIFICATIONS)
    assert notes.count() == notes.select("message_id").distinct().count() == notes.selectExpr("attributes['objectId']").distinct().count() == 14
    lines = upload.load_announced_files(spark, drop, log)
    assert sorted(r["payload"] for r in lines.collect()) == sorted([r["payload"] for r in payloads.collect()] * 2)
