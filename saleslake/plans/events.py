"""Batch jobs over socket event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake import session as S
from saleslake.operators import events as E
from saleslake.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    S.prepare(spark)
    return read_table(spark, folder, "event_lines")


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid name, event time and value tokens of every event line."""
    return E.parse_events(_lines(spark, folder)).select("seq", "pos", "name", "ms", "value")


def rejected_event_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Event tokens that are set aside: too few fields or unreadable numbers."""
    return E.rejected_tokens(_lines(spark, folder))


def tumbling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest event time and value sum per name and 5-second event-time window."""
    return E.tumbling_reduce(E.parse_events(_lines(spark, folder)))


def flag_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the per-event watermark before it and whether its window had closed."""
    flagged = E.flag_late_events(E.parse_events(_lines(spark, folder)))
    return flagged.select("seq", "pos", "name", "ms", "value", "watermark", "late")


def on_time_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling windows over the events that the per-event watermark keeps."""
    flagged = E.flag_late_events(E.parse_events(_lines(spark, folder)))
    return E.tumbling_reduce(flagged.where("NOT late"))


# Reference SQL over the same tables (views named after them), in DuckDB's dialect.
EVENT_TOKENS_SQL = """
WITH pieces AS (
  SELECT seq, arrival_ts, list_filter(regexp_split_to_array(line,
           '[ ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ']'), lambda t: t <> '') AS toks
  FROM event_lines),
tokens AS (SELECT seq, arrival_ts, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
           FROM pieces),
fields AS (SELECT seq, arrival_ts, pos, string_split(token, ',') AS f FROM tokens)
SELECT seq, arrival_ts, pos, f[1] AS name,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ms,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS value
FROM fields WHERE len(f) >= 3
"""

PARSED_EVENTS_SQL = """
SELECT seq, pos, name, ms, value FROM (""" + EVENT_TOKENS_SQL + """) WHERE ms IS NOT NULL AND value IS NOT NULL
"""

WINDOW_SUMS_SQL = """
SELECT name, make_timestamp((ms - ms % 5000) * 1000) AS window_start,
       make_timestamp((ms - ms % 5000 + 5000) * 1000) AS window_end, max(ms) AS max_ms,
       sum(CAST(value AS BIGINT)) AS sum_value
FROM (""" + PARSED_EVENTS_SQL + """) GROUP BY name, ms - ms % 5000
"""

LATE_FLAGS_SQL = """
WITH e AS (SELECT * FROM (""" + EVENT_TOKENS_SQL + """) WHERE ms IS NOT NULL AND value IS NOT NULL),
     w AS (SELECT seq, pos, name, ms, value,
                  greatest(0, coalesce(max(ms) OVER (ORDER BY arrival_ts, seq, pos
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
                    - 3000 AS watermark FROM e)
SELECT seq, pos, name, ms, value, watermark, (ms - ms % 5000) + 4999 <= watermark AS late FROM w
"""

ON_TIME_WINDOW_SUMS_SQL = """
SELECT name, make_timestamp((ms - ms % 5000) * 1000) AS window_start,
       make_timestamp((ms - ms % 5000 + 5000) * 1000) AS window_end, max(ms) AS max_ms,
       sum(CAST(value AS BIGINT)) AS sum_value
FROM (""" + LATE_FLAGS_SQL + """) WHERE NOT late GROUP BY name, ms - ms % 5000
"""

RAW_LINES_SQL = "SELECT seq, timezone('UTC', arrival_ts) AS arrival_ts, line FROM event_lines"

WHITESPACE_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(list_filter(regexp_split_to_array(line,
             '[ ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ']'), lambda t: t <> '')) AS word
      FROM word_lines)
GROUP BY word
"""
