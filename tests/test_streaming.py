import datetime as dt
import decimal
import os

import duckdb
import pyspark.sql.functions as F

from reference import members, money, reject_reason
from saleslake.operators import log as L
from saleslake.operators import orders as O
from saleslake.sources.tables import  read_table
from saleslake.streaming import log as SL
from saleslake.streaming import orders as SO


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_live_sales_single_pass_equals_batch(spark, small):
    live = SO.live_hourly_sales(spark, small)
    batch = O.hourly_city_sales(read_table(spark, small, "order_log"))
    assert rows(live, "row_key", "hour", "city_code", "sum_amount") == rows(batch, "row_key", "hour", "city_code",
                                                                            "sum_amount")


def _sales_bounds(folder):
    """Lower and upper totals per key: without and with the orders the live job may drop as late."""
    records = duckdb.sql(f"""SELECT DISTINCT topic, partition, "offset", value, timestamp
                             FROM '{folder}/order_log.parquet' ORDER BY timestamp, partition, "offset" """).fetchall()
    lower, upper, seen_max = {}, {}, None
    for _, _, _, value, _ in records:
        m = members(value)
        ok = reject_reason(m) is None
        event_ms = int(m["time"]) if ok else None
        if ok:
            hour_ms = event_ms // 3600000 * 3600000
            key = dt.datetime.fromtimestamp(hour_ms / 1000, dt.timezone.utc).strftime("%Y%m%d%H") + "-" + m["city_code"]
            amount = money(m["pay_amount"])
            upper[key] = upper.get(key, decimal.Decimal(0)) + amount
            late = seen_max is not None and hour_ms + 3600000 <= seen_max - 70 * 60000
            if not late:
                lower[key] = lower.get(key, decimal.Decimal(0)) + amount
            seen_max = event_ms if seen_max is None else max(seen_max, event_ms)
    return lower, upper


def test_restart_stays_within_bounds(spark, small):
    got = {r.row_key: r.sum_amount for r in SO.restart_hourly_sales(spark, small, chunks=6, stop_after=2).collect()}
    lower, upper = _sales_bounds(small)
    assert set(lower) <= set(got) <= set(upper)
    for key, value in got.items():
        assert lower.get(key, decimal.Decimal(0)) <= value <= upper[key]


def test_clean_stream_equals_batch(spark, small):
    stream = SO.clean_order_stream(spark, small)
    batch = O.enriched_orders(read_table(spark, small, "order_log"), read_table(spark, small, "city_cells"))
    cols = ("topic", "partition", "offset", "id", "city_code", "city_name", "amount", "event_ts")
    assert rows(stream, *cols) == rows(batch, *cols)


def test_readers_commit_all_positions(spark, small):
    log = read_table(spark, small, "order_log")
    ranges = rows(L.offset_ranges(log), "topic", "partition", "until_offset", "records")
    committed = rows(SL.committed_log_reader(spark, small, echo=False), "topic", "partition", "committed_offset",
                     "records")
    assert committed == ranges
    assert SO.read_topic(spark, small).count() == O.distinct_records(log.select(*O.POSITION)).count()
    assert SO.read_topic(spark, small, starting="latest").count() == 0


def test_ledger_reader(spark, small):
    ledger = read_table(spark, small, "offset_ledger")
    log = read_table(spark, small, "order_log")
    got = {r.prt: r.offset for r in SL.ledger_offset_reader(spark, small, echo=False).collect()}
    read = L.resume_from_ledger(ledger, log)
    expected = {r.prt: r.offset for r in L.read_offset_ledger(ledger).collect()}
    expected.update({r.partition: r.m + 1 for r in read.groupBy("partition").agg(F.max("offset").alias("m")).collect()})
    assert got == expected
