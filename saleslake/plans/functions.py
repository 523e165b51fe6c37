"""Batch jobs over date ranges: quarter starts and day lists, in Column and SQL form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import session as S
from saleslake.functions import dates as D
from saleslake.sources.tables import read_table


def _spans(spark: SparkSession, folder: str) -> DataFrame:
    S.prepare(spark)
    return read_table(spark, folder, "date_spans")


def quarter_begin(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter start of each range's start date, as the SQL function gives it."""
    spans = _spans(spark, folder)
    return spans.select("span_id", F.col("start_date").alias("input"),
                        D.quarter_begin(F.col("start_date")).alias("quarter_begin"))


def _report_unparsable(spans: DataFrame) -> None:
    bad = D.unparsable_spans(spans).count()
    if bad:
        print(f"{bad} date ranges have a bound that does not parse; they give no days")


def interval_list(spark: SparkSession, folder: str, report: bool = True) -> DataFrame:
    """One row per day of each date range, written in the start's format.

    Ranges with an unparsable bound give no rows; their number is printed
    (the ranges themselves are listed by :func:`unparsable_spans`).
    """
    spans = _spans(spark, folder)
    if report:
        _report_unparsable(spans)
    return D.expand_spans(spans).select("span_id", "day_no", "day")


def unparsable_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Date ranges with a bound that does not parse under its format."""
    return D.unparsable_spans(_spans(spark, folder))


def daily_span_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ranges covering each calendar day (UTC)."""
    return D.days_covered(_spans(spark, folder))


# The day list of every range tagged with the quarter start of each day.
SPAN_QUARTERS_SQL = """
SELECT s.span_id, d.day_no, d.col1 AS day, quarter_begin(d.col1) AS quarter_begin
FROM date_spans AS s,
     LATERAL interval_list(s.start_date, s.start_fmt, s.end_date, s.end_fmt) AS d
"""


def span_quarters_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form: registers the functions and runs :data:`SPAN_QUARTERS_SQL`."""
    spans = _spans(spark, folder)
    _report_unparsable(spans)
    spans.createOrReplaceTempView("date_spans")
    D.register_sql_functions(spark)
    return spark.sql(SPAN_QUARTERS_SQL)


# Reference SQL over the same tables (views named after them), in DuckDB's dialect.
QUARTER_STARTS_SQL = """
SELECT span_id, start_date AS input,
       CASE WHEN length(start_date) >= 6
             AND regexp_full_match(substr(start_date, 1, 4), '[+-]?[0-9]+')
             AND regexp_full_match(substr(start_date, 5, 2), '[+-]?[0-9]+')
            THEN strftime(make_date(CAST(substr(start_date, 1, 4) AS INTEGER), 1, 1)
                          + to_months(CAST(trunc(CAST(substr(start_date, 5, 2) AS INTEGER) / 3.1) AS INTEGER) * 3),
                          '%Y%m%d') END AS quarter_begin
FROM date_spans
"""


def _duck_parse(text: str, fmt: str) -> str:
    return (f"CASE {fmt} "
            f"WHEN 'yyyyMMdd' THEN CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') "
            f"THEN try_strptime({text}, '%Y%m%d') END "
            f"WHEN 'yyyy-MM-dd' THEN CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({text}, '%Y-%m-%d') END "
            f"WHEN 'yyyy-MM-dd HH:mm:ss' THEN CASE WHEN regexp_full_match({text}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END "
            f"WHEN 'yyyyMM' THEN CASE WHEN regexp_full_match({text}, '[0-9]{{6}}') "
            f"THEN try_strptime({text}, '%Y%m') END END")


# Day lists of the ranges; the four date patterns of the data spelled out for DuckDB.
SPAN_DAYS_SQL = f"""
WITH bounds AS (SELECT span_id, start_fmt, {_duck_parse('start_date', 'start_fmt')} AS s,
                       {_duck_parse('end_date', 'end_fmt')} AS e FROM date_spans),
     days AS (SELECT span_id, start_fmt, s + to_days(CAST(i AS INTEGER)) AS d, CAST(i AS INTEGER) AS day_no
              FROM bounds, unnest(range(0, CAST(floor((epoch(e) - epoch(s)) / 86400) AS BIGINT) + 1)) AS r(i)
              WHERE s <= e)
SELECT span_id, day_no, CASE start_fmt WHEN 'yyyyMMdd' THEN strftime(d, '%Y%m%d')
                                       WHEN 'yyyy-MM-dd' THEN strftime(d, '%Y-%m-%d')
                                       WHEN 'yyyy-MM-dd HH:mm:ss' THEN strftime(d, '%Y-%m-%d %H:%M:%S')
                                       WHEN 'yyyyMM' THEN strftime(d, '%Y%m') END AS day
FROM days
"""

DAY_COVERAGE_SQL = f"""
WITH bounds AS (SELECT span_id, {_duck_parse('start_date', 'start_fmt')} AS s,
                       {_duck_parse('end_date', 'end_fmt')} AS e FROM date_spans)
SELECT CAST(s + to_days(CAST(i AS INTEGER)) AS DATE) AS day, count(DISTINCT span_id) AS spans
FROM bounds, unnest(range(0, CAST(floor((epoch(e) - epoch(s)) / 86400) AS BIGINT) + 1)) AS r(i)
WHERE s <= e GROUP BY 1
"""

SPAN_DAY_QUARTERS_SQL = f"""
SELECT span_id, day_no, day,
       CASE WHEN length(day) >= 6
             AND regexp_full_match(substr(day, 1, 4), '[+-]?[0-9]+')
             AND regexp_full_match(substr(day, 5, 2), '[+-]?[0-9]+')
            THEN strftime(make_date(CAST(substr(day, 1, 4) AS INTEGER), 1, 1)
                          + to_months(CAST(trunc(CAST(substr(day, 5, 2) AS INTEGER) / 3.1) AS INTEGER) * 3),
                          '%Y%m%d') END AS quarter_begin
FROM ({SPAN_DAYS_SQL})
"""
