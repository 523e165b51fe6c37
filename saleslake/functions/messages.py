"""Column functions over JSON order messages.

A message is accepted as an object only when it is standard JSON text for
exactly one object (white space around it allowed). Members are read from a
single parse of the text into a VARIANT, so each message is parsed once:

* a repeated member keeps its last value (the parse turns on the session
  setting ``spark.sql.variant.allowDuplicateKeys`` for this);
* a string member gives its decoded text, a JSON null gives null;
* a number member gives its literal text as written (``12.50`` stays
  ``12.50``), from a second parse with the numbers in quotes.

The parse runs in a one-row generator (:func:`with_parsed_members`) so that
filters on the derived columns cannot be pushed below it and copy the parse.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Member names of an order message, in the order of the order record.
ORDER_FIELDS = ("id", "order_itemid", "dept_code", "brand_code", "general_gds_code",
                "general_gds_name", "area_code", "area_name", "city_code", "city_name",
                "pay_amount", "time")
# Members an order must carry; city_name is optional.
REQUIRED_FIELDS = tuple(f for f in ORDER_FIELDS if f != "city_name")
# Values that count as missing although present.
UNUSABLE_VALUES = ("", "-")

# The message is parsed as the array [message, SENTINEL]. Text after the
# object's closing brace then breaks the array, so "one object and nothing
# else" is: an array of exactly two elements whose second is the sentinel.
_SENTINEL = "\u0000end"
_LAST_MEMBER_WINS = "spark.sql.variant.allowDuplicateKeys"
_SENTINEL_JSON = '"\\u0000end"'

# First three letters of the VARIANT type names of numbers (BIGINT, INT, SMALLINT,
# TINYINT, DECIMAL, DOUBLE, FLOAT); no other type name starts with them.
_NUMBER_TYPE_PREFIXES = ("BIG", "INT", "SMA", "TIN", "DEC", "DOU", "FLO")
# Text up to the next number outside of strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*)'


def quoted_numbers(value: Column) -> Column:
    """The message as a VARIANT whose numbers are strings, as written; null when it is not JSON."""
    return F.try_parse_json(F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"'))


def parse_wrapped(value: Column) -> Column:
    """VARIANT of the text ``[value, SENTINEL]``; null when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("," + _SENTINEL_JSON + "]")))


def object_of(wrapped: Column) -> Column:
    """The message object from :func:`parse_wrapped`, or null when it was not exactly one object."""
    whole = F.try_variant_get(wrapped, "$[2]", "variant").isNull() \
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = F.try_variant_get(first, "$", "struct<_probe:variant>").isNotNull()
    return F.when(whole & is_object, first)


def parse_object(value: Column) -> Column:
    """The message as a VARIANT object when ``value`` is one JSON object, else null."""
    return object_of(parse_wrapped(value))


def with_parsed_members(df: DataFrame, value_col: str = "value", out: str = "members") -> DataFrame:
    """Add column ``out``: the message of ``value_col`` as a VARIANT object (null when not an object).

    The text is parsed once per row inside a generator, which keeps later
    filters from being pushed beneath it and copying the parse.
    """
    spark = df.sparkSession
    if spark.conf.get(_LAST_MEMBER_WINS, "false") != "true":
        spark.conf.set(_LAST_MEMBER_WINS, "true")
    wrapped = df.select("*", F.inline(F.array(F.struct(parse_wrapped(F.col(value_col)).alias("_wrapped")))))
    return wrapped.select(*[F.col(c) for c in df.columns], object_of(F.col("_wrapped")).alias(out))


def with_member_texts(df: DataFrame, fields: Iterable[str], members_col: str = "members",
                      value_col: str = "value") -> DataFrame:
    """Add one text column per member name, each computed once per row.

    Like :func:`with_parsed_members`, the texts come out of a one-row
    generator, so predicates on them are not rewritten into copies of the
    extraction.
    """
    names = list(fields)
    quoted = df.select("*", F.inline(F.array(F.struct(quoted_numbers(F.col(value_col)).alias("_quoted")))))
    texts = texts_for(F.col(members_col), F.col("_quoted"), names)
    return quoted.select(*df.columns, F.inline(F.array(F.struct(*[texts[n].alias(n) for n in names]))))


def _member(members: Column, name: str) -> Column:
    if "'" in name or "\\" in name:
        raise ValueError(f"unsupported member name {name!r}")
    return F.try_variant_get(members, f"$['{name}']", "variant")


def member_present(members: Column, name: str) -> Column:
    """True when the object has a member ``name`` (its value may be JSON null)."""
    return _member(members, name).isNotNull()


def member_text(members: Column, quoted: Column, name: str) -> Column:
    """The member's value as text: decoded strings, literal numbers, null for JSON null.

    ``quoted`` is the same message with its numbers as strings (:func:`quoted_numbers`).
    Nested objects and arrays give their JSON text.
    """
    member = _member(members, name)
    as_text = F.try_variant_get(member, "$", "string")
    is_number = F.substring(F.schema_of_variant(member), 1, 3).isin(*_NUMBER_TYPE_PREFIXES)
    literal = F.try_variant_get(_member(quoted, name), "$", "string")
    return F.when(member.isNull(), F.lit(None).cast("string")) \
        .when(is_number, literal).otherwise(as_text)


def has_keys(members: Column, fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Every listed member is present; false for a non-object or an empty list."""
    if not fields:
        return F.lit(False)
    cond = F.lit(True)
    for name in fields:
        cond = cond & member_present(members, name)
    return members.isNotNull() & cond


def usable(text: Column) -> Column:
    """A value that is not null, '' or '-'. Nothing is trimmed."""
    return text.isNotNull() & ~text.isin(*UNUSABLE_VALUES)


def has_values(texts: dict[str, Column], members: Column,
               fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Every listed member holds a usable value; false for a non-object or an empty list."""
    if not fields:
        return F.lit(False)
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.coalesce(usable(texts[name]), F.lit(False))
    return members.isNotNull() & cond


def texts_for(members: Column, quoted: Column, fields: Iterable[str]) -> dict[str, Column]:
    """Text columns of the named members (see :func:`member_text`)."""
    return {name: member_text(members, quoted, name) for name in fields}
