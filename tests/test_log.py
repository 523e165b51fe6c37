import datetime as dt
import json

import duckdb

from made_logs import make_log
from saleslake.operators import log as L
from saleslake.sources.tables import read_table
from saleslake.sources.topic import starting_offsets_json

LEDGER = "topic string, groupid string, prt int, offset bigint"


def test_ranges_ledger_and_resume(spark):
    log = make_log(spark, [f"v{i}" for i in range(5)])
    ranges = L.offset_ranges(log.unionByName(log)).collect()[0]
    assert (ranges.from_offset, ranges.until_offset, ranges.records) == (0, 5, 5)
    ledger = spark.createDataFrame([("orders_raw", "g", 0, 2), ("orders_raw", "g", 0, 1),
                                    ("orders_raw", "other", 3, 9)], LEDGER)
    updated = {(r.groupid, r.prt): r.offset for r in L.update_offset_ledger(ledger, log, "g").collect()}
    assert updated == {("g", 0): 5, ("other", 3): 9}
    longer = make_log(spark, [f"v{i}" for i in range(8)])
    saved = spark.createDataFrame([("orders_raw", "g", 0, 5)], LEDGER)
    resumed = sorted(r.offset for r in L.resume_from_ledger(saved, longer, "g").collect())
    assert resumed == [5, 6, 7]
    assert L.resume_from_ledger(saved, make_log(spark, ["x"], partition=1), "g", reset="latest").count() == 0
    assert L.resume_from_ledger(saved, make_log(spark, ["x"], partition=1), "g").count() == 1


def test_console_lines_and_windows(spark):
    log = make_log(spark, ['{\n "a": 1\n}', None])
    lines = sorted(r.line for r in L.console_lines(log).collect())
    assert lines == ['0:{\n "a": 1\n}', "1:null"]
    windows = L.sliding_arrival_window(log, 180_000, 60_000)
    assert windows.count() == 6
    counts = L.arrival_window_counts(log, 4_200_000, 300_000)
    assert sum(r.records for r in counts.collect()) == 2 * 14


def test_log_jobs_match_reference(spark, small):
    path = f"{small}/order_log.parquet"
    log = read_table(spark, small, "order_log")
    expected = duckdb.sql(f"""SELECT topic, partition, min("offset"), max("offset") + 1, count(DISTINCT "offset")
                              FROM '{path}' GROUP BY ALL""").fetchall()
    got = [(r.topic, r.partition, r.from_offset, r.until_offset, r.records) for r in L.offset_ranges(log).collect()]
    assert sorted(got) == sorted(expected)
    batches = duckdb.sql(f"""SELECT epoch_ms(timestamp) // 5000, count(*) FROM
                             (SELECT DISTINCT topic, partition, "offset", timestamp FROM '{path}') GROUP BY ALL""").fetchall()
    got = {int(r.batch_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // 5000: r.records
           for r in L.batch_counts(log).collect()}
    assert got == dict(batches)


def test_starting_offsets_mark_partitions_without_a_saved_position(spark):
    log = spark.createDataFrame([("t", p, 5) for p in (0, 1, 1, 2)] + [("other", 9, 1)], "topic string, partition int, offset long")
    ledger = spark.createDataFrame([("t", "g", 1, 7), ("t", "g", 1, 90), ("t", "g", 8, 3), ("t", "h", 0, 4)],
                                   "topic string, groupid string, prt int, offset long")
    for reset, mark in (("earliest", -2), ("latest", -1)):
        starts = L.starting_offsets(ledger, log, "g", "t", reset)
        assert sorted(map(tuple, starts.collect())) == [("t", 0, mark), ("t", 1, 90), ("t", 2, mark)]
        assert json.loads(starting_offsets_json(starts, "t")) == {"t": {"0": mark, "1": 90, "2": mark}}
