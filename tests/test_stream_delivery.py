"""Streams deliver every record, whatever the table's layout and the order of arrival."""

import datetime as dt
import os

from made_logs import make_log
from pyspark.sql import functions as F

from saleslake.operators.orders import clean_orders, decode_records, meets_min_amount
from saleslake.sources.tables import  read_table
from saleslake.streaming import records

NOON_MS = 1709294400000


def write_parts(parts, folder):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(folder))


def test_copies_in_larger_logs_are_found_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(records, "TASK_RECORDS", 100)
    log = make_log(spark, ["{}"] * 1000, NOON_MS)
    twice = log.union(log).repartition(5)
    for found, least in ((records.stored_without_copies(twice), 20), (records.batch_without_copies(twice), 20)):
        assert found.count() == 1000 and found.rdd.getNumPartitions() >= least


def test_numbers_are_read_as_written(spark):
    # Messages made up for this test.
    log = make_log(spark, ['{"pay_amount": 25.00, "extra": {"pay_amount": 5}}', '{"pay\\u005famount":12.50}',
                           '{"a":"\\"pay_amount\\":7","pay_amount":1e2}', '{"pay_amount":"9.9999999999999999999"}',
                           '{"pay_amount":10.0}', '{"pay_amount":[1.50,2]}'])
    texts = {r.offset: r.pay_amount for r in decode_records(log).collect()}
    assert texts == {0: "25.00", 1: "12.50", 2: "1e2", 3: "9.9999999999999999999", 4: "10.0", 5: texts[5]}
    assert {r.offset: r.meets_min for r in meets_min_amount(log).collect()} == {0: True, 1: True, 2: True, 3: False, 4: True, 5: False}
    assert decode_records(log).where(F.col("offset") == 5).first().pay_amount.startswith("[1.5")
