"""Order validation, decoding, enrichment and sales totals.

All functions take the message log as a DataFrame with the columns of
:data:`saleslake.sources.tables.LOG_COLUMNS` and work the same on a batch
or a streaming DataFrame, except where a function says it deduplicates
(a batch-only, shuffled step keyed by the record position).

Validation gives each message the first failing check, in this order:

``bad_json``     the value is null, empty, not parsable or not one object;
``missing_key``  a required member is absent;
``bad_value``    a required member is JSON null, '' or '-' (nothing trimmed);
``bad_amount``   pay_amount is not a finite decimal number;
``below_min``    pay_amount is under 10 (compared unrounded);
``bad_time``     time is not integer epoch milliseconds within years 1-9999.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import messages as M
from saleslake.functions import values as V
from saleslake.functions.dates import quarter_begin

POSITION = ("topic", "partition", "offset")
REASONS = ("bad_json", "missing_key", "bad_value", "bad_amount", "below_min", "bad_time")
CITY_FAMILY = "colFmly"
CITY_NAME_QUALIFIER = "city_nm"


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record position; rows equal in (topic, partition, offset) are copies.

    Every column must be derived from the record alone (copies then agree
    on all of them), so whole-row distinct is the same as distinct
    positions and runs as a hash aggregate. Apply it to the narrowest
    projection a job needs: the shuffle then moves only those columns, and
    map-side partial aggregation drops copies that share an input split
    before anything is sent.
    """
    return df.distinct()


def parse_orders(log: DataFrame, min_amount: float = V.MIN_PAY_AMOUNT,
                 required: Sequence[str] = M.REQUIRED_FIELDS) -> DataFrame:
    """Per log row: position, arrival, raw value, the twelve member texts and validation.

    Added columns: ``members`` (the parsed VARIANT object, null when not an object),
    one text column per order field, ``reject_reason`` (null when accepted),
    ``amount`` (pay_amount rounded half up to DECIMAL(18,2)), ``event_ms``
    and ``event_ts`` (from the time member, UTC).
    """
    base = log.select(*POSITION, "key", "value", "timestamp")
    parsed = M.with_parsed_members(base, "value", "members")
    members = F.col("members")
    extra = [n for n in required if n not in M.ORDER_FIELDS]
    decoded = M.with_member_texts(parsed, [*M.ORDER_FIELDS, *extra])
    cols = {name: F.col(name) for name in [*M.ORDER_FIELDS, *extra]}
    amount_text, time_text = F.col("pay_amount"), F.col("time")
    event_ms = V.epoch_millis(time_text)
    reason = (F.when(members.isNull(), F.lit("bad_json"))
              .when(~M.has_keys(members, required), F.lit("missing_key"))
              .when(~M.has_values(cols, members, required), F.lit("bad_value"))
              .when(~V.is_decimal_text(amount_text), F.lit("bad_amount"))
              .when(~V.at_least(amount_text, min_amount), F.lit("below_min"))
              .when(event_ms.isNull(), F.lit("bad_time")))
    return decoded.drop(*extra).select("*", reason.alias("reject_reason"),
                          V.money(amount_text).alias("amount"),
                          event_ms.alias("event_ms"),
                          V.millis_to_ts(event_ms).alias("event_ts"))


def accepted_orders(log: DataFrame, min_amount: float = V.MIN_PAY_AMOUNT) -> DataFrame:
    """Accepted orders (copies not yet removed), with the columns of :func:`parse_orders`."""
    return parse_orders(log, min_amount).where(F.col("reject_reason").isNull())


# ---------------------------------------------------------------- per record

def clean_orders(log: DataFrame) -> DataFrame:
    """(topic, partition, offset, reject_reason) per distinct record; null when accepted."""
    return distinct_records(parse_orders(log).select(*POSITION, "reject_reason"))


def is_json_object(log: DataFrame) -> DataFrame:
    """Per distinct record: whether its value is standard JSON text for exactly one object."""
    parsed = M.with_parsed_members(log.select(*POSITION, "value"), "value", "members")
    return distinct_records(parsed.select(*POSITION, F.col("members").isNotNull().alias("is_object")))


def has_required_keys(log: DataFrame, fields: Sequence[str] = M.REQUIRED_FIELDS) -> DataFrame:
    """Per distinct record: whether it is an object holding every listed member (JSON null counts)."""
    parsed = M.with_parsed_members(log.select(*POSITION, "value"), "value", "members")
    return distinct_records(parsed.select(
        *POSITION, M.has_keys(F.col("members"), list(fields)).alias("has_keys")))


def has_required_values(log: DataFrame, fields: Sequence[str] = M.REQUIRED_FIELDS) -> DataFrame:
    """Per distinct record: whether every listed member holds a value other than null, '' or '-'."""
    parsed = M.with_parsed_members(log.select(*POSITION, "value"), "value", "members")
    named = M.with_member_texts(parsed, list(dict.fromkeys(fields)))
    texts = {name: F.col(name) for name in fields}
    return distinct_records(named.select(
        *POSITION, M.has_values(texts, F.col("members"), list(fields)).alias("has_values")))


def meets_min_amount(log: DataFrame, min_amount: float = V.MIN_PAY_AMOUNT) -> DataFrame:
    """pay_amount text and whether it is a finite number of at least ``min_amount``; objects only."""
    parsed = M.with_parsed_members(log.select(*POSITION, "value"), "value", "members")
    named = M.with_member_texts(parsed.where(F.col("members").isNotNull()), ["pay_amount"])
    rows = named.select(*POSITION, "pay_amount")
    return distinct_records(rows.select(
        *POSITION, "pay_amount", V.at_least(F.col("pay_amount"), min_amount).alias("meets_min")))


def decode_records(log: DataFrame) -> DataFrame:
    """The twelve member texts of every message that is a JSON object, validated or not."""
    parsed = parse_orders(log).where(F.col("members").isNotNull())
    return distinct_records(parsed.select(*POSITION, *M.ORDER_FIELDS))


def encode_json(fields: Sequence[str] = M.ORDER_FIELDS, pretty: bool = False) -> Column:
    """Compact JSON of the given text columns, members in name order, null members left out."""
    ordered = sorted(fields)
    options = {"ignoreNullFields": "true"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(F.struct(*[F.col(n) for n in ordered]), options)


def encode_records(log: DataFrame, pretty: bool = False) -> DataFrame:
    """Accepted orders written back as JSON text with sorted member names."""
    rows = distinct_records(accepted_orders(log).select(*POSITION, *M.ORDER_FIELDS))
    return rows.select(*POSITION, "id", encode_json(M.ORDER_FIELDS, pretty).alias("json"))


def hour_key(ts: Column, code: Column) -> Column:
    """Sales key: the hour formatted yyyyMMddHH (UTC), a hyphen, then the code as given."""
    return F.concat(F.date_format(ts, "yyyyMMddHH"), F.lit("-"), code)


def hour_city_key(log: DataFrame) -> DataFrame:
    """Per distinct accepted order: its event time and its sales key (event hour and city)."""
    rows = distinct_records(accepted_orders(log).select(*POSITION, "event_ts", "city_code"))
    return rows.select(*POSITION, "event_ts", hour_key(F.col("event_ts"), F.col("city_code")).alias("row_key"))


def in_current_hour(log: DataFrame, as_of) -> DataFrame:
    """Accepted orders whose event hour equals the clock hour of ``as_of``."""
    hour = F.date_trunc("hour", F.lit(as_of).cast("timestamp"))
    rows = accepted_orders(log).where(F.date_trunc("hour", F.col("event_ts")) == hour)
    return distinct_records(rows.select(*POSITION, "id", "city_code", "event_ts"))


# ---------------------------------------------------------------- city names

def latest_city_names(cells: DataFrame, family: str = CITY_FAMILY,
                      qualifier: str = CITY_NAME_QUALIFIER) -> DataFrame:
    """(city_code, dim_name): the newest version of each city's name cell."""
    named = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return (named.groupBy(F.col("row_key").alias("city_code"))
            .agg(F.max_by("value", "version").alias("dim_name")))


def enrich_city(orders: DataFrame, names: DataFrame) -> DataFrame:
    """Replace each order's city_name by the dimension's name when it has one.

    ``names`` is (city_code, dim_name). Adds ``dim_hit``. The dimension is
    unique by code, so the left join neither adds nor drops orders.
    """
    lookup = names.select("city_code", "dim_name", F.lit(True).alias("_hit"))
    joined = orders.join(lookup, "city_code", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumn("city_name", F.when(hit, F.col("dim_name")).otherwise(F.col("city_name"))) \
        .withColumn("dim_hit", hit).drop("_hit", "dim_name")


def enriched_orders(log: DataFrame, cells: DataFrame,
                    columns: Sequence[str] = (*M.ORDER_FIELDS, "amount", "event_ts")) -> DataFrame:
    """Distinct accepted orders with city names from the dimension.

    Only the position and ``columns`` are kept and shuffled; they must hold city_code and city_name.
    """
    rows = distinct_records(accepted_orders(log).select(*POSITION, *columns))
    return enrich_city(rows, latest_city_names(cells))


def city_lookup_misses(log: DataFrame, cells: DataFrame) -> DataFrame:
    """City codes of accepted orders without a name cell, with order counts."""
    known = (cells.where((F.col("family") == CITY_FAMILY) & (F.col("qualifier") == CITY_NAME_QUALIFIER))
             .select(F.col("row_key").alias("city_code")).distinct())
    rows = distinct_records(accepted_orders(log).select(*POSITION, "city_code", "city_name"))
    missing = rows.join(known, "city_code", "left_anti")
    return missing.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("city_name").isNull(), F.lit(1))).alias("without_name"))


# ---------------------------------------------------------------- sales totals

def _sales_rows(log: DataFrame, *cols: str) -> DataFrame:
    return distinct_records(accepted_orders(log).select(*POSITION, "amount", "event_ts", *cols))


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key sum_amount, orders and oversized_orders.

    sum_amount is the exact total, or null if DECIMAL(18,2) can't hold it or one
    of the amounts, which oversized_orders counts.
    """
    sums = rows.groupBy(*keys).agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("orders"),
                                   F.count_if(F.col("amount").isNull()).alias("oversized_orders"))
    return sums.withColumn("sum_amount", F.when(F.col("oversized_orders") == 0, F.col("_sum").try_cast("decimal(18,2)"))).drop("_sum")


def held_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """The totals that the sales table can hold; :func:`oversized_sales` lists the others."""
    return _totals(rows, *keys).where(F.col("sum_amount").isNotNull())


def hourly_totals(log: DataFrame) -> DataFrame:
    """Total per event-time hour and city over distinct accepted orders; null where it is too large."""
    return _totals(_sales_rows(log, "city_code").withColumn("hour", F.date_trunc("hour", "event_ts")), "hour", "city_code")


def hourly_city_sales(log: DataFrame) -> DataFrame:
    """Exact payment total per event-time hour and city, without totals that are too large."""
    return hourly_totals(log).where(F.col("sum_amount").isNotNull()).select(
        hour_key(F.col("hour"), F.col("city_code")).alias("row_key"), "hour", "city_code", "sum_amount")


def oversized_sales(log: DataFrame) -> DataFrame:
    """Hours and cities whose total the sales table can't hold, with how many single amounts it can't hold."""
    return hourly_totals(log).where(F.col("sum_amount").isNull()).select(
        hour_key(F.col("hour"), F.col("city_code")).alias("row_key"), "hour", "city_code", "orders", "oversized_orders")


def area_hourly_sales(log: DataFrame) -> DataFrame:
    """Payment total and order count per event-time hour and sales area."""
    sums = held_totals(_sales_rows(log, "area_code").withColumn("hour", F.date_trunc("hour", "event_ts")), "hour", "area_code")
    return sums.select(hour_key(F.col("hour"), F.col("area_code")).alias("row_key"), "hour", "area_code", "sum_amount", "orders")


def top_goods_by_area(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` goods of each sales area and day with the greatest sales; equal sums by goods code.

    Each task keeps only the first ``k`` goods it has of an area before they are
    ranked together, so an area of many goods is never sorted as a whole.
    """
    rows = _sales_rows(log, "area_code", "general_gds_code").withColumn("day", F.to_date("event_ts"))
    best = Window.partitionBy("day", "area_code").orderBy(F.col("sum_amount").desc(), "general_gds_code")
    ranked = held_totals(rows, "day", "area_code", "general_gds_code").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("day", "area_code", "rank", "general_gds_code", "sum_amount", "orders")


def daily_running_sales(hourly: DataFrame) -> DataFrame:
    """Running total per city within each UTC day, from the hourly city totals.

    The window is partitioned by (city, day), so no partition holds more
    than 24 rows, however skewed the cities are. Hours from an oversized total
    on are left out, as the sum up to them is oversized too.
    """
    day = F.to_date("hour")
    w = Window.partitionBy("city_code", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    rows = hourly.select("city_code", day.alias("day"), "hour", F.col("sum_amount").alias("hour_amount"))
    total = F.when(F.count_if(F.col("hour_amount").isNull()).over(w) == 0, F.sum("hour_amount").over(w).try_cast("decimal(18,2)"))
    return rows.withColumn("running_amount", total).where(F.col("running_amount").isNotNull())


def quarterly_city_sales(log: DataFrame) -> DataFrame:
    """Payment total and order count per city and calendar quarter of the event date."""
    rows = _sales_rows(log, "city_code").withColumn(
        "quarter_begin", quarter_begin(F.date_format("event_ts", "yyyyMMdd")))
    return held_totals(rows, "quarter_begin", "city_code").select("quarter_begin", "city_code", "sum_amount", "orders")


def hourly_sales_snapshot(log: DataFrame, as_of, window_minutes: int = 70) -> DataFrame:
    """Current-hour totals per city as a sliding arrival window sees them at ``as_of``.

    Counts accepted orders that arrived in ``[as_of - window, as_of)`` and
    whose event time lies in the clock hour of ``as_of``. The arrival bounds
    are plain filters on the log's timestamp column, so they reach the scan.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    start = as_of_ts - F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    arrived = log.where((F.col("timestamp") >= start) & (F.col("timestamp") < as_of_ts))
    hour = F.date_trunc("hour", as_of_ts)
    rows = _sales_rows(arrived, "city_code").where(F.date_trunc("hour", "event_ts") == hour)
    return held_totals(rows, "city_code").select(hour_key(hour, F.col("city_code")).alias("row_key"), "city_code", "sum_amount")


def late_order_report(log: DataFrame, max_delay_ms: int = 70 * 60 * 1000) -> DataFrame:
    """Accepted orders whose arrival trails their event time by more than ``max_delay_ms``."""
    delay = F.unix_millis("timestamp") - F.col("event_ms")
    rows = accepted_orders(log).withColumn("delay_ms", delay).where(F.col("delay_ms") > max_delay_ms)
    return distinct_records(rows.select(*POSITION, "id", "city_code", "event_ts",
                                        F.col("timestamp").alias("arrival_ts"), "delay_ms"))


# ---------------------------------------------------------------- reports

def reject_summary(log: DataFrame) -> DataFrame:
    """Distinct records per validation outcome ('accepted' or the reject reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return clean_orders(log).groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def duplicate_orders(log: DataFrame) -> DataFrame:
    """Order ids found in two or more distinct records, with arrival span and sameness.

    One pass over the parsed log: counts, arrival bounds and the least and
    greatest digest of the message text per id come from one partial aggregate,
    so the log is parsed once and no message text is shuffled.
    """
    parsed = M.with_parsed_members(log.select(*POSITION, "value", "timestamp"), "value", "members")
    ids = M.with_member_texts(parsed.where(F.col("members").isNotNull()), ["id"]).select(
        *POSITION, F.sha2("value", 256).alias("digest"), "timestamp", "id")
    rows = distinct_records(ids.where(F.col("id").isNotNull()))
    grouped = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        (F.min("digest") == F.max("digest")).alias("same_value"))
    return grouped.where(F.col("records") > 1)
