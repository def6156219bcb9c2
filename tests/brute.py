"""Plain-Python statement of the line rules, one line at a time, for comparison with Spark.

It follows the same rules as parley.operators.validate but shares no code with
it: Python's json module parses the line and each rule is an if statement.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

MIN_SECONDS = -62135596800
END_SECONDS = 253402300800
SITE_TEXT = re.compile(r"[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ABSENT = object()


class Written(Decimal):
    """A JSON number with a fraction or exponent, with its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _constant(name):
    return None if name == "NaN" else name


def _text(value):
    if isinstance(value, str):
        return value
    if isinstance(value, Written):
        return value.text
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _site(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        number = value
    elif isinstance(value, Decimal):
        number = int(value)  # truncates toward zero
    elif isinstance(value, str):
        match = SITE_TEXT.fullmatch(value)
        if not match:
            return None
        number = int(match.group(1))
    else:
        return None
    return number if -(2 ** 63) <= number < 2 ** 63 else None


def _seconds(value):
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        return None
    if not MIN_SECONDS - 1 <= Decimal(value) <= END_SECONDS:
        return None
    seconds = Decimal(value).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return seconds if MIN_SECONDS <= seconds < END_SECONDS else None


def judge_line(value: str) -> dict:
    """reason plus, for accepted lines, kind, system_id, from_id, site_id, status, timestamp."""
    try:
        event = json.loads(value, parse_float=Written, parse_constant=_constant)
    except (ValueError, RecursionError):
        return {"reason": "malformed"}
    if not isinstance(event, dict):
        return {"reason": "malformed"}
    def get(key):
        return event.get(key, _ABSENT)

    if any(get(k) is _ABSENT for k in ("type", "id", "from", "site_id")):
        return {"reason": "missing_key"}
    kind = "message" if event["type"] == "message" else "status"
    if kind == "status":
        if get("data") is _ABSENT:
            return {"reason": "missing_key"}
        if not isinstance(event["data"], dict):
            return {"reason": "bad_value"}
        if "status" not in event["data"]:
            return {"reason": "missing_key"}
    if get("timestamp") is _ABSENT:
        return {"reason": "missing_key"}
    site = _site(event["site_id"])
    seconds = _seconds(event["timestamp"])
    if site is None or seconds is None:
        return {"reason": "bad_value"}
    if event["id"] is None or event["from"] is None:
        return {"reason": "null_field"}
    micros = int(seconds * 1_000_000)
    return {
        "reason": "ok",
        "kind": kind,
        "system_id": _text(event["id"]),
        "from_id": _text(event["from"]),
        "site_id": site,
        "status": (event["data"]["status"] == "online") if kind == "status" else None,
        "timestamp": EPOCH + timedelta(microseconds=micros),
    }
