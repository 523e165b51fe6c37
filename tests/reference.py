"""Brute-force, row-at-a-time references used to check the Spark jobs on small tables."""

import decimal
import json
import re

REQUIRED = ["id", "order_itemid", "dept_code", "brand_code", "general_gds_code", "general_gds_name",
            "area_code", "area_name", "city_code", "pay_amount", "time"]
FIELDS = REQUIRED[:9] + ["city_name"] + REQUIRED[9:]
_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _no_constants(_):
    raise ValueError("not standard JSON")


def members(value):
    """Member texts of a message that is exactly one JSON object, else None (last member wins)."""
    if value is None:
        return None
    try:
        obj = json.loads(value, object_pairs_hook=lambda p: ("OBJ", p), parse_float=lambda s: ("NUM", s),
                         parse_int=lambda s: ("NUM", s), parse_constant=_no_constants)
    except ValueError:
        return None
    if not (isinstance(obj, tuple) and obj[0] == "OBJ"):
        return None
    out = {}
    for key, val in obj[1]:
        if isinstance(val, tuple) and val[0] == "NUM":
            out[key] = val[1]
        elif val is None or isinstance(val, str):
            out[key] = val
        else:
            out[key] = json.dumps(val)
    return out


def reject_reason(m):
    if m is None:
        return "bad_json"
    if any(k not in m for k in REQUIRED):
        return "missing_key"
    if any(m[k] is None or m[k] in ("", "-") for k in REQUIRED):
        return "bad_value"
    amount = m["pay_amount"]
    if not _DEC.match(amount):
        return "bad_amount"
    if decimal.Decimal(amount) < 10:
        return "below_min"
    t = m["time"]
    if not re.match(r"^[+-]?[0-9]+$", t) or not -62135596800000 <= int(t) <= 253402300799999:
        return "bad_time"
    return None


def money(text):
    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
