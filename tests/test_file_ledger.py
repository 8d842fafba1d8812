"""Files loaded run by run, each checked once."""

from __future__ import annotations

import os

import pytest

from tests.compare import rows_of_spark
from tidewire.schema import MESSAGES
from tidewire.sources import file_ledger
from tidewire.sources.file_ledger import FileLedger
from tidewire.sources.tables import read_messages


@pytest.fixture()
def log(spark, data_dir):
    return read_messages(spark, os.path.join(data_dir, "odd", "topic_messages.parquet"))


def test_each_run_loads_what_is_new(spark, log, scratch):
    inbox = os.path.join(scratch, "in box")
    ledger = FileLedger(spark, os.path.join(scratch, "loaded"), MESSAGES)
    assert ledger.rows().count() == 0
    log.repartition(3).write.parquet(os.path.join(inbox, "a=1%"))
    ledger.load_new(inbox, "first")
    assert rows_of_spark(ledger.rows()) == rows_of_spark(log)
    log.drop("attributes").coalesce(1).write.parquet(os.path.join(inbox, "b"))
    log.withColumn("publish_ts", log.publish_ts.cast("string")).coalesce(1).write.parquet(os.path.join(inbox, "c"))
    log.limit(5).coalesce(1).write.parquet(os.path.join(inbox, "d"))
    ledger.load_new(inbox, "second")
    ledger.load_new(inbox, "third")
    found = sorted((r.run, r.misfit_column or "", r.n_rows) for r in ledger.files().collect())
    n = log.count()
    assert found[3:] == [("second", "", 5), ("second", "attributes", n), ("second", "publish_ts", n)]
    assert {r[0] for r in found[:3]} == {"first"} and sum(r[2] for r in found[:3]) == n
    assert ledger.rows().count() == n + 5


def test_a_run_cut_short_is_done_again(spark, log, scratch, monkeypatch):
    inbox = os.path.join(scratch, "inbox")
    log.write.parquet(inbox)
    ledger = FileLedger(spark, os.path.join(scratch, "loaded"), MESSAGES)
    with monkeypatch.context() as broken:
        # stops between the rows and their entry in the ledger
        broken.setattr(file_ledger.F, "lit", lambda value: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.load_new(inbox, "first")
    assert os.listdir(ledger.table) and ledger.rows().count() == 0
    ledger.load_new(inbox, "first")
    assert rows_of_spark(ledger.rows()) == rows_of_spark(log)
