"""Physical-plan properties the jobs rely on for speed at scale."""

import contextlib
import io
import re

from saleslake.plans import orders as P


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_each_message_is_parsed_once_for_members_and_once_for_numbers(spark, small):
    text = plan_text(P.hourly_city_sales(spark, small))
    assert text.count("parseJson") == 2
    assert len(re.findall(r"parseJson\(concat\(", text)) == len(re.findall(r"parseJson\(regexp_replace\(", text)) == 1


def test_log_scan_reads_only_needed_columns(spark, small):
    text = plan_text(P.hourly_city_sales(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert schemas == ["struct<value:string,topic:string,partition:int,offset:bigint>"]


def test_arrival_window_reaches_the_scan(spark, small):
    text = plan_text(P.hourly_sales_snapshot(spark, small))
    pushed = " ".join(re.findall(r"PushedFilters: (.*)", text))
    assert "GreaterThanOrEqual(timestamp" in pushed and "LessThan(timestamp" in pushed


def test_city_lookup_is_broadcast_and_filtered_at_the_scan(spark, small):
    text = plan_text(P.enrich_city(spark, small))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "EqualTo(family,colFmly)" in text and "EqualTo(qualifier,city_nm)" in text


def test_shuffles_move_only_what_the_result_needs(spark, small):
    def shuffled(df):
        return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df)))
    assert "city_name" in shuffled(P.enrich_city(spark, small))
    assert "general_gds_name" not in shuffled(P.enrich_city(spark, small))
    assert "digest" in shuffled(P.duplicate_orders(spark, small))
    assert "value#" not in shuffled(P.duplicate_orders(spark, small))
