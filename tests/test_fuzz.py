"""Randomized lines: the Spark judgement equals the plain-Python rules on every line.

The lines are made up for the test: random events with missing keys, odd
types, odd spellings and damaged text.
"""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import judge_line
from parley.operators import validate

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ONE_MICROSECOND = EPOCH.resolution

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=12), st.sampled_from(["7", " 7 ", "007", "+7", "-3", "7.5", "site-7", "", "1e3"]))
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
timestamps = st.one_of(
    st.integers(min_value=-70_000_000_000, max_value=300_000_000_000),
    st.decimals(min_value=-62135596800, max_value=253402300799, places=6, allow_nan=False).map(float),
    values)
types = st.one_of(st.sampled_from(["message", "status", "Message", "STATUS", "presence"]), values)
statuses = st.one_of(st.sampled_from(["online", "offline", "Online", "online ", "away"]), values)
datas = st.one_of(st.fixed_dictionaries({}, optional={"status": statuses, "message": st.text(max_size=5)}), values)


def mostly(draw, good, bad, odds=8):
    """A value from ``good`` about ``odds`` times in ten, else from ``bad``."""
    return draw(good) if draw(st.integers(0, 9)) < odds else draw(bad)


@st.composite
def event_line(draw):
    good = {
        "id": st.one_of(st.uuids().map(str), st.integers(0, 10 ** 9), st.sampled_from(["A", "a", "a ", ""])),
        "type": st.sampled_from(["message", "status"]),
        "from": st.one_of(st.sampled_from(["visitor1", "operator2", "Visitor1", "visitor1 ", ""]),
                          st.text(max_size=6)),
        "site_id": st.one_of(st.integers(0, 50).map(str), st.integers(0, 50),
                             st.sampled_from([" 7 ", "007", "+7", "7.0"]), st.floats(-5, 50)),
        "timestamp": st.one_of(st.integers(1_400_000_000, 1_800_000_000),
                               st.decimals(1_400_000_000, 1_800_000_000, places=6).map(float)),
        "data": st.fixed_dictionaries({"status": statuses}, optional={"message": st.text(max_size=5)}),
        "agent": st.text(max_size=4),
    }
    # Ids and senders stay strings, integers, booleans or null: how other JSON
    # values read back as text is left open.
    names = st.one_of(st.none(), st.booleans(), st.integers(-(2 ** 70), 2 ** 70), st.text(max_size=6))
    # Fractional site numbers stay below 2**53, where a double holds every integer.
    sites = st.one_of(st.none(), st.booleans(), st.integers(-(2 ** 70), 2 ** 70), st.text(max_size=6),
                      st.floats(-(2.0 ** 53), 2.0 ** 53), st.lists(scalars, max_size=2))
    bad = {"id": names, "type": types, "from": names, "site_id": sites, "timestamp": timestamps,
           "data": datas, "agent": values}
    event = {}
    for key in good:
        if draw(st.integers(0, 9)) < 9:
            event[key] = mostly(draw, good[key], bad[key])
    text = json.dumps(event, ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none"] * 14 + ["cut", "trail", "array", "pad", "nul"]))
    if damage == "cut":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    elif damage == "trail":
        text += draw(st.sampled_from(["x", " {}", "}", ","]))
    elif damage == "array":
        text = f"[{text}]"
    elif damage == "pad":
        text = f" \t{text}\r\n "
    elif damage == "nul":
        text = "\x00" + text
    return text


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event_line(), min_size=50, max_size=150))
def test_random_lines_match_plain_python(spark, lines):
    df = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(lines)], "file_id long, line_no long, value string")
    # Times are compared as epoch microseconds: Python cannot represent every
    # instant of the year 1 as a local datetime.
    judged = validate.judge(df).withColumn("micros", F.unix_micros("timestamp")).drop("timestamp")
    for row in judged.collect():
        want = judge_line(row.value)
        assert row.reason == want["reason"], row.value
        if row.reason == "ok":
            got = dict(kind=row.kind, system_id=row.system_id, from_id=row.from_id, site_id=row.site_id,
                       status=row.status, micros=row.micros)
            want_micros = (want.pop("timestamp") - EPOCH) // ONE_MICROSECOND
            assert got == {**{k: v for k, v in want.items() if k != "reason"}, "micros": want_micros}, row.value
