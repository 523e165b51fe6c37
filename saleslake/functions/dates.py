"""Date functions: quarter start and day lists of date ranges.

Both exist as Column functions and, through :func:`register_sql_functions`,
as SQL functions callable by name. All calendar work is in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SIGNED_INT = r"^[+-]?[0-9]+$"


def _signed_int(text: Column) -> Column:
    return F.when(F.coalesce(text.rlike(_SIGNED_INT), F.lit(False)), text.try_cast("int"))


def quarter_begin(date_text: Column) -> Column:
    """First day of the quarter as ``yyyyMMdd``, reading only the first six characters.

    Characters 1-4 are the year Y and 5-6 the month M, each a decimal integer
    with an optional sign. The quarter offset is ``int(M / 3.1) * 3`` months
    after January 1 of Y, so months 1-12 map to their quarter, month 0 to
    January and month 13 to January of the next year. A dashed date such as
    ``2019-09-27`` reads M as ``-0`` and gives January 1. Null, short or
    unreadable text gives null.
    """
    year = _signed_int(F.substring(date_text, 1, 4))
    month = _signed_int(F.substring(date_text, 5, 2))
    months = ((month.cast("double") / F.lit(3.1)).cast("int") * F.lit(3))
    start = F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
    ok = (F.length(date_text) >= 6) & start.isNotNull() & months.isNotNull() \
        & (year * 12 + months).between(12, 9999 * 12 + 11)
    return F.when(ok, F.date_format(F.add_months(start, months), "yyyyMMdd"))


def parse_bound(text: Column, fmt: Column) -> Column:
    """TIMESTAMP of ``text`` under the date pattern ``fmt`` (UTC), or null when it does not match."""
    return F.try_to_timestamp(text, fmt)


def day_list(start: Column, end: Column) -> Column:
    """Array of timestamps start, start + 1 day, ... while not after end; empty when reversed or null."""
    return F.when(start.isNotNull() & end.isNotNull() & (start <= end),
                  F.sequence(start, end, F.expr("INTERVAL 1 DAY"))) \
        .otherwise(F.array().cast("array<timestamp>"))


def expand_spans(spans: DataFrame, id_col: str = "span_id", start_col: str = "start_date",
                 start_fmt: str = "start_fmt", end_col: str = "end_date",
                 end_fmt: str = "end_fmt") -> DataFrame:
    """One row per day of each range: ``(id, day_no, day_ts, day)``, both ends included.

    ``day`` is written in the start's format and keeps the start's time of
    day. Reversed ranges, null bounds and unparsable bounds give no rows.
    """
    start = parse_bound(F.col(start_col), F.col(start_fmt))
    end = parse_bound(F.col(end_col), F.col(end_fmt))
    days = spans.select(F.col(id_col), F.col(start_fmt).alias("_fmt"),
                        F.posexplode(day_list(start, end)).alias("day_no", "day_ts"))
    return days.select(id_col, F.col("day_no").cast("int").alias("day_no"), "day_ts",
                       F.expr("date_format(day_ts, _fmt)").alias("day"))


def days_covered(spans: DataFrame) -> DataFrame:
    """(day, spans): how many date ranges cover each calendar day, for days that any covers.

    Ranges are those of :func:`expand_spans`, but not expanded: each adds one on
    its first day and takes it back after its last, and a running sum over the
    days gives the number. Repeated rows of a range count once.
    """
    start = parse_bound(F.col("start_date"), F.col("start_fmt"))
    end = parse_bound(F.col("end_date"), F.col("end_fmt"))
    ranges = spans.select("span_id", start.alias("start"), end.alias("end")).where("start <= end").distinct()
    # A range keeps its start's time of day, so its last day may be the one before its end's.
    length = F.expr("int((unix_micros(end) - unix_micros(start)) div 86400000000)")
    first = F.to_date("start")
    changes = ranges.select(F.inline(F.array(F.struct(first.alias("day"), F.lit(1).alias("change")),
                                             F.struct(F.date_add(first, length + 1).alias("day"), F.lit(-1).alias("change")))))
    # One row per calendar day at most, whatever the number of ranges.
    by_day = changes.groupBy("day").agg(F.sum("change").alias("change"))
    order = Window.orderBy("day")
    levels = by_day.select("day", F.sum("change").over(order).alias("spans"), F.lead("day").over(order).alias("next"))
    return levels.where("spans > 0").select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "spans")


def unparsable_spans(spans: DataFrame, id_col: str = "span_id", start_col: str = "start_date",
                     start_fmt: str = "start_fmt", end_col: str = "end_date",
                     end_fmt: str = "end_fmt") -> DataFrame:
    """Ranges with a present bound that does not parse under its format."""
    bad_start = F.col(start_col).isNotNull() & parse_bound(F.col(start_col), F.col(start_fmt)).isNull()
    bad_end = F.col(end_col).isNotNull() & parse_bound(F.col(end_col), F.col(end_fmt)).isNull()
    return spans.where(bad_start | bad_end).select(
        id_col, start_col, start_fmt, end_col, end_fmt,
        F.when(bad_start, F.lit("start")).otherwise(F.lit("end")).alias("bad_bound"))


# SQL bodies of the functions registered for SQL use.
QUARTER_BEGIN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION quarter_begin(date_text STRING) RETURNS STRING
RETURN CASE
  WHEN length(date_text) >= 6
   AND substring(date_text, 1, 4) RLIKE '^[+-]?[0-9]+$'
   AND substring(date_text, 5, 2) RLIKE '^[+-]?[0-9]+$'
   AND try_cast(substring(date_text, 1, 4) AS INT) BETWEEN 1 AND 9999
   AND try_cast(substring(date_text, 1, 4) AS INT) * 12
       + CAST(try_cast(substring(date_text, 5, 2) AS INT) / 3.1D AS INT) * 3 BETWEEN 12 AND 119999
  THEN date_format(add_months(make_date(try_cast(substring(date_text, 1, 4) AS INT), 1, 1),
                              CAST(try_cast(substring(date_text, 5, 2) AS INT) / 3.1D AS INT) * 3),
                   'yyyyMMdd')
END
"""

INTERVAL_LIST_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION interval_list(start_date STRING, start_fmt STRING,
                                                   end_date STRING, end_fmt STRING)
RETURNS TABLE (day_no INT, col1 STRING)
RETURN SELECT CAST(d.pos AS INT) AS day_no, date_format(d.col, start_fmt) AS col1
FROM (SELECT posexplode(CASE
        WHEN try_to_timestamp(start_date, start_fmt) <= try_to_timestamp(end_date, end_fmt)
        THEN sequence(try_to_timestamp(start_date, start_fmt),
                      try_to_timestamp(end_date, end_fmt), INTERVAL 1 DAY)
        ELSE CAST(array() AS ARRAY<TIMESTAMP>) END)) AS d
"""

COMBINE_DISTINCT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION combine_distinct(texts ARRAY<STRING>) RETURNS STRING
RETURN array_join(array_sort(array_distinct(filter(
         flatten(transform(filter(texts, v -> v IS NOT NULL), v -> split(v, ','))),
         piece -> piece != ''))), ',')
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``quarter_begin``, ``interval_list`` and ``combine_distinct`` callable from SQL.

    ``interval_list`` is a table function used with ``LATERAL``.
    ``combine_distinct`` takes the array a ``collect_set`` of the column
    gives, so the grouping stays a partial, map-side aggregate:
    ``combine_distinct(collect_set(promo_codes))``.
    """
    for statement in (QUARTER_BEGIN_SQL, INTERVAL_LIST_SQL, COMBINE_DISTINCT_SQL):
        spark.sql(statement)
