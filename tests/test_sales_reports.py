"""Reports over orders, cells and sheets against plain Python on the small and odd tables."""

import json
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from made_logs import make_log
from reference import members, money, reject_reason

from saleslake.operators import cells as C
from saleslake.operators import orders as O
from saleslake.plans import cells as PC
from saleslake.plans import orders as P
from saleslake.sources.tables import read_table

NOON_MS = 1709294400000


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("k", [1, 10])
def test_top_goods(spark, folder, k):
    rows = duckdb.sql(f'SELECT DISTINCT topic, partition, "offset", value FROM \'{folder}/order_log.parquet\'').fetchall()
    goods = defaultdict(lambda: defaultdict(lambda: [Decimal(0), 0]))
    for *_, value in rows:
        m = members(value)
        if reject_reason(m) is None:
            total = goods[int(m["time"]) // 86_400_000, m["area_code"]][m["general_gds_code"]]
            total[0] += money(m["pay_amount"])
            total[1] += 1
    expected = [(day, area, rank, code, amount, n) for (day, area), own in goods.items()
                for rank, (code, (amount, n)) in enumerate(sorted(own.items(), key=lambda x: (-x[1][0], x[0]))[:k], 1)]
    got = P.top_goods_by_area(spark, folder, k).selectExpr(
        "unix_date(day)", "area_code", "rank", "general_gds_code", "sum_amount", "orders").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_only_the_best_of_each_task_are_shuffled(spark, small):
    plan = P.top_goods_by_area(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def order(amount, hour=0, city="021"):
    """An order message made up for the test."""
    fields = ("id", "order_itemid", "dept_code", "brand_code", "general_gds_code", "general_gds_name", "area_code", "area_name", "city_name")
    return json.dumps({**dict.fromkeys(fields, "x"), "city_code": city, "pay_amount": amount, "time": str(NOON_MS + hour * 3_600_000)})


def test_sums_that_the_sales_table_cannot_hold(spark):
    limit = "9999999999999999.99"
    log = make_log(spark, [order(limit), order(limit), order("1e300", city="010"), order("12", city="010"), order(limit, city="020"),
                           order("11", hour=-1), order("11", hour=1)])
    assert {(r.row_key, r.orders, r.oversized_orders) for r in O.oversized_sales(log).collect()} == {("2024030112-021", 2, 0), ("2024030112-010", 2, 1)}
    assert {(r.row_key, str(r.sum_amount)) for r in O.hourly_city_sales(log).collect()} == {
        ("2024030112-020", limit), ("2024030111-021", "11.00"), ("2024030113-021", "11.00")}
    assert {(r.city_code, r.hour.hour) for r in O.daily_running_sales(O.hourly_totals(log)).collect()} == {("020", 12), ("021", 11)}
    assert O.area_hourly_sales(log).count() == 2 and O.quarterly_city_sales(log).count() == 1
    assert O.top_goods_by_area(log).count() == 0


def test_name_history_has_no_gaps_and_ends_with_the_current_name(spark, folder):
    periods = defaultdict(list)
    for r in PC.city_name_history(spark, folder).collect():
        periods[r.city_code].append((r.valid_from, r.valid_to, r.city_name))
    for own in periods.values():
        own.sort()
        assert [p[1] for p in own] == [*(p[0] for p in own[1:]), None]
        assert all(a[2] != b[2] for a, b in zip(own, own[1:], strict=False))
    cells = C.upsert_cells(read_table(spark, folder, "city_cells"), read_table(spark, folder, "city_puts"))
    current = {r.row_key: r.value for r in cells.where("family = 'colFmly' and qualifier = 'city_nm'").collect()}
    assert {code: own[-1][2] for code, own in periods.items()} == current


def test_periods_of_returning_and_tied_values(spark):
    day = 86_400_000
    cells = [("a", "f", "q", v, t) for v, t in [("x", 1), ("x", 2), ("y", 3), ("x", 4), ("x", day + 1), ("", 2 * day), ("z", 2 * day + 1)]]
    puts = [("a", "f", "q", "b", 2 * day + 1), ("a", "f", "q", "c", 2 * day + 1), ("a", "f", "other", "n", 9), ("b", "f", "q", None, 5)]
    schema = "row_key string, family string, qualifier string, value string, version long"
    got = C.value_periods(spark.createDataFrame(cells * 2, schema), spark.createDataFrame(puts, schema), "f", "q").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("a", 1, 3, "x"), ("a", 3, 4, "y"), ("a", 4, 2 * day, "x"), ("a", 2 * day, 2 * day + 1, ""), ("a", 2 * day + 1, None, "c"), ("b", 5, None, None)], key=repr)


def test_published_orders_are_messages_keyed_by_id(spark, folder):
    named = {(r.partition, r.offset): r for r in P.enrich_city(spark, folder).collect()}
    fields = {(r.partition, r.offset): r for r in O.decode_records(read_table(spark, folder, "order_log")).collect()}
    messages = P.write_topic(spark, folder).collect()
    assert len(messages) == len(named)
    for m in messages:
        at = (m.source_partition, m.source_offset)
        expected = {**fields[at].asDict(), "city_name": named[at].city_name}
        assert m.key == named[at].id
        assert json.loads(m.value) == {k: v for k, v in expected.items() if k not in O.POSITION and v is not None}
