"""Plain-Python statements of payload validation and parsing, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

VARIABLES = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
             "precipitation_sum", "relative_humidity_2m_mean", "wind_speed_10m_max")
MEMBERS = ("time",) + VARIABLES
LIMIT = Decimal("99999999.99")


def _date(x):
    if not isinstance(x, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
        return None
    try:
        return dt.date.fromisoformat(x)
    except ValueError:
        return None


def _num_ok(x):
    if x is None:
        return True
    if isinstance(x, bool) or not isinstance(x, Decimal):
        return False
    return abs(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) <= LIMIT


def classify(http_status, body):
    """(error_class, reason, records) of one response."""
    if http_status is None or http_status < 200 or http_status >= 400:
        return "api", "http", None
    try:
        obj = json.loads(body, parse_float=Decimal, parse_int=Decimal) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "api", "not_json", None
    daily = obj.get("daily")
    if not isinstance(daily, dict):
        return "data", "missing_daily", None
    arrays = [daily.get(m) for m in MEMBERS]
    if any(not isinstance(a, list) for a in arrays):
        return "data", "missing_variable", None
    if len({len(a) for a in arrays}) > 1:
        return "data", "ragged", None
    if len(arrays[0]) == 0:
        return "data", "empty", None
    if any(_date(t) is None for t in arrays[0]):
        return "data", "bad_value", None
    if any(not _num_ok(x) for a in arrays[1:] for x in a):
        return "data", "bad_value", None
    return None, None, len(arrays[0])


def days(body):
    """[(pos, date, six Decimals rounded to 2 places)] of a valid body."""
    daily = json.loads(body, parse_float=Decimal, parse_int=Decimal)["daily"]
    out = []
    for i, t in enumerate(daily["time"]):
        vals = [daily[v][i] for v in VARIABLES]
        out.append((i, _date(t), *[None if x is None else
                                   x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                                   for x in vals]))
    return out
