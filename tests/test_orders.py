import datetime as dt
import decimal
import json

import duckdb
import pytest

from made_logs import make_log
from reference import FIELDS, members, money, reject_reason
from saleslake.operators import orders as O

# Made-up orders for the tests; the broken variants below are corrupted on purpose.
BASE = {"id": "1", "order_itemid": "11", "dept_code": "D1", "brand_code": "B1", "general_gds_code": "G1",
        "general_gds_name": "goods", "area_code": "10001", "area_name": "area", "city_code": "010",
        "city_name": "city", "pay_amount": "25.00", "time": "1709280000000"}


def order(**changes):
    doc = dict(BASE)
    for key, value in changes.items():
        if value is KeyError:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc, ensure_ascii=False)


def reasons(spark, values):
    rows = O.clean_orders(make_log(spark, values)).orderBy("offset").collect()
    return [r.reject_reason for r in rows]


def test_accepted_variants(spark):
    values = [order(), order(city_name=KeyError), order(extra="x"), order(dept_code=" "),
              order(pay_amount="10"), order(pay_amount="1e1"), order().replace('"25.00"', "10")]
    assert reasons(spark, values) == [None] * len(values)


def test_bad_json(spark):
    values = [None, "", order()[:-5], "[" + order() + "]", "null", "12", order() + " x", "{'id':'1'}"]
    assert reasons(spark, values) == ["bad_json"] * len(values)


def test_reason_order(spark):
    values = [order(brand_code=KeyError), "{}", order(city_code=""), order(city_code="-"), order(city_code=None),
              order(pay_amount="abc"), order(pay_amount="NaN"), order(pay_amount="Infinity"),
              order(pay_amount="12,50"), order(pay_amount="9.99"), order(pay_amount="9.999"),
              order(pay_amount="-20"), order(time="noon"), order(time="9223372036854775807"),
              order(time="1.7e12")]
    assert reasons(spark, values) == ["missing_key", "missing_key", "bad_value", "bad_value", "bad_value",
                                      "bad_amount", "bad_amount", "bad_amount", "bad_amount", "below_min",
                                      "below_min", "below_min", "bad_time", "bad_time", "bad_time"]


def test_repeated_member_keeps_last(spark):
    text = order().replace('"pay_amount": "25.00"', '"pay_amount": "25.00", "pay_amount": "5"')
    assert reasons(spark, [text]) == ["below_min"]


def test_literal_number_text_and_decoding(spark):
    text = order().replace('"25.00"', "12.50").replace('"goods"', '"\\u6c40\\t"')
    row = O.decode_records(make_log(spark, [text])).collect()[0]
    assert row.pay_amount == "12.50"
    assert row.general_gds_name == "汀\t"


def test_copies_are_one_record(spark):
    log = make_log(spark, [order(), order()])
    doubled = log.unionByName(log)
    assert O.clean_orders(doubled).count() == 2


def test_encode_sorted_compact(spark):
    log = make_log(spark, [order(city_name="南京市", dept_code="部"), order(city_name=None).replace(
        '"time"', '"extra": 1, "time"')])
    for row in O.encode_records(log).collect():
        parsed = json.loads(row.json)
        assert row.json == json.dumps(parsed, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
        assert "extra" not in parsed
    first, second = [json.loads(r.json) for r in O.encode_records(log).orderBy("offset").collect()]
    assert first["city_name"] == "南京市" and first["dept_code"] == "部"
    assert "city_name" not in second


def test_enrich_city_cases(spark):
    log = make_log(spark, [order(city_code="010", city_name="Old"), order(city_code="999", city_name="Old"),
                           order(city_code="999", city_name=None), order(city_code="10", city_name=KeyError)])
    names = spark.createDataFrame([("010", "North")], "city_code string, dim_name string")
    rows = O.enrich_city(O.distinct_records(O.accepted_orders(log).select(*O.POSITION, "city_code", "city_name")),
                         names).orderBy("offset").collect()
    assert [r.city_name for r in rows] == ["North", "Old", None, None]
    assert [r.dim_hit for r in rows] == [True, False, False, False]


def _ms(h, m):
    return int(dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_hourly_sales_and_snapshot(spark):
    values = [order(city_code="010", pay_amount="10.00", time=str(_ms(10, 1))),
              order(city_code="025", pay_amount="15.50", time=str(_ms(10, 10))),
              order(city_code="010", pay_amount="20.00", time=str(_ms(10, 57)))]
    import pyspark.sql.functions as F
    log = make_log(spark, values).withColumn("timestamp", F.timestamp_millis(F.get_json_object("value", "$.time")
                                                                             .cast("bigint")))
    got = {r.row_key: r.sum_amount for r in O.hourly_city_sales(log).collect()}
    assert got == {"2024010110-010": decimal.Decimal("30.00"), "2024010110-025": decimal.Decimal("15.50")}
    as_of = dt.datetime(2024, 1, 1, 10, 55, tzinfo=dt.timezone.utc)
    snap = {r.city_code: r.sum_amount for r in O.hourly_sales_snapshot(log, as_of).collect()}
    assert snap == {"010": decimal.Decimal("10.00"), "025": decimal.Decimal("15.50")}
    on_hour = dt.datetime(2024, 1, 1, 11, 0, tzinfo=dt.timezone.utc)
    assert O.hourly_sales_snapshot(log, on_hour).count() == 0


def _log_rows(folder):
    return duckdb.sql(f"SELECT DISTINCT topic, partition, \"offset\", value, timestamp "
                      f"FROM '{folder}/order_log.parquet'").fetchall()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_and_decode_match_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    from saleslake.sources.tables import read_table
    log = read_table(spark, folder, "order_log")
    expected = {}
    decoded = {}
    for topic, part, off, value, _ in _log_rows(folder):
        m = members(value)
        expected[(topic, part, off)] = reject_reason(m)
        if m is not None:
            decoded[(topic, part, off)] = tuple(m.get(f) for f in FIELDS)
    got = {(r.topic, r.partition, r.offset): r.reject_reason for r in O.clean_orders(log).collect()}
    assert got == expected
    got_dec = {(r.topic, r.partition, r.offset): tuple(r[f] for f in FIELDS) for r in O.decode_records(log).collect()}
    assert got_dec == decoded


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hourly_sales_match_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    from saleslake.sources.tables import read_table
    totals = {}
    for _, _, _, value, _ in _log_rows(folder):
        m = members(value)
        if reject_reason(m) is None:
            hour = dt.datetime.fromtimestamp(int(m["time"]) // 3600000 * 3600, dt.timezone.utc)
            key = hour.strftime("%Y%m%d%H") + "-" + m["city_code"]
            totals[key] = totals.get(key, decimal.Decimal(0)) + money(m["pay_amount"])
    got = {r.row_key: r.sum_amount for r in O.hourly_city_sales(read_table(spark, folder, "order_log")).collect()}
    assert got == totals


def test_encode_pretty_puts_one_member_per_line(spark):
    row = O.encode_records(make_log(spark, [order()]), pretty=True).collect()[0]
    parsed = json.loads(row.json)
    assert list(parsed) == sorted(parsed)
    assert row.json.count("\n") == len(parsed) + 1
