"""Running totals of streams: the same after any division into batches, restarts, late orders and copies."""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from made_logs import make_log
from pyspark.sql import functions as F

from saleslake.operators.orders import accepted_orders
from saleslake.sources.tables import  read_table
from saleslake.streaming import orders as SO

NOON_MS = 1709294400000


def expected_sales(log):
    """Totals worked out row by row from the accepted records."""
    rows = {(r.topic, r.partition, r.offset): r for r in accepted_orders(log).collect()}.values()
    hours = defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        for level, code in (("area", r.area_code), ("city", r.city_code)):
            total = hours[level, code, r.event_ms // 3_600_000]
            total[0] += r.amount
            total[1] += 1
    out, day, running = [], None, None
    for (level, code, hour), (amount, orders) in sorted(hours.items()):
        if day != (level, code, hour // 24):
            day, running = (level, code, hour // 24), Decimal(0)
        running += amount
        out.append((level, code, hour, amount, orders, running))
    return out


def region_rows(df):
    return sorted((r.level, r.code, r.hour_s // 3600, r.hour_amount, r.orders, r.day_amount)
                  for r in df.withColumn("hour_s", F.unix_seconds("hour")).collect())


def test_region_sales_equal_the_log(spark, odd):
    assert region_rows(SO.live_region_sales(spark, odd)) == expected_sales(read_table(spark, odd, "order_log"))


def order(amount, hour=0, city="021"):
    """An order message made up for the test."""
    fields = ("id", "order_itemid", "dept_code", "brand_code", "general_gds_code", "general_gds_name", "area_code", "area_name", "city_name")
    return json.dumps({**dict.fromkeys(fields, "x"), "city_code": city, "pay_amount": amount, "time": str(NOON_MS + hour * 3_600_000)})


def test_totals_too_large_for_the_table_do_not_stop_the_streams(spark, tmp_path):
    limit = "9999999999999999.99"
    values = [order(limit), order(limit), order("1e17", city="010"), order("12.50", city="010"), order(limit, city="020"), order("11", hour=1)]
    make_log(spark, values).coalesce(1).write.parquet(str(tmp_path / "order_log.parquet"))
    live = {(r.city_code, r.sum_amount) for r in SO.live_hourly_sales(spark, str(tmp_path)).collect()}
    assert live == {("020", Decimal(limit)), ("021", Decimal("11.00"))}
    cities = SO.live_region_sales(spark, str(tmp_path)).where("level = 'city'").orderBy("code", "hour").collect()
    assert [(r.code, r.hour_amount, r.orders, r.day_amount) for r in cities] == [
        ("010", None, 2, None), ("020", Decimal(limit), 1, Decimal(limit)), ("021", None, 2, None), ("021", Decimal("11.00"), 1, None)]


def files_read(df):
    return len(df.inputFiles())
