"""Line judgement: the reason of every line and the decoded event columns."""

import os
from datetime import datetime, timezone

import pytest

from brute import judge_line
from parley.operators import validate


def _lines(spark, values):
    return spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(values)],
                                 "file_id long, line_no long, value string")


# Dirty lines and the reason each must get, first applicable rule winning.  The
# lines are made up for the test, corrupted on purpose.
DIRTY = [
    ('{"id":1,"type":"message","from":2,"site_id":7.9,"timestamp":1}', "ok"),
    ('{"id":"a","type":null,"from":"o","site_id":" 7 ","timestamp":1,"data":{"status":null}}', "ok"),
    ('{"id":"b","from":"v","site_id":"1","timestamp":1}', "missing_key"),
    ('{"id":"c","type":"status","from":"o","site_id":"1","timestamp":1,"data":{}}', "missing_key"),
    ('{"id":"d","type":"Message","from":"v","site_id":"1","timestamp":1,"data":{"message":"x"}}', "missing_key"),
    ('{"id":"e","type":"message","from":"v","site_id":"abc"}', "missing_key"),
    ('{"id":null,"type":"message","from":"v","site_id":"1","timestamp":1}', "null_field"),
    ('{"id":"f","type":"message","from":null,"site_id":"1","timestamp":1}', "null_field"),
    ('{"id":"g","type":"message","from":"v","site_id":"7.9","timestamp":1}', "bad_value"),
    ('{"id":"h","type":"message","from":"v","site_id":null,"timestamp":1}', "bad_value"),
    ('{"id":"i","type":"message","from":"v","site_id":"1","timestamp":"100"}', "bad_value"),
    ('{"id":"j","type":"message","from":"v","site_id":"1","timestamp":1429026448000}', "bad_value"),
    ('{"id":"k","type":"status","from":"o","site_id":"1","timestamp":1,"data":null}', "bad_value"),
    ('{"id":"l","type":"mess', "malformed"),
    ("{'id':'m'}", "malformed"),
    ("[1,2]", "malformed"),
    (" ", "malformed"),
    ("", "malformed"),
    ('{"id":"n","type":"message","from":"v","site_id":"1","timestamp":1} {"id":"o"}', "malformed"),
    ('{"id":"p","type":"message","from":"v","site_id":"1","timestamp":1}x', "malformed"),
    ('\x00{"id":"q","type":"message","from":"v","site_id":"1","timestamp":1}', "malformed"),
    ('  {"id":"r","type":"message","from":"v","site_id":"+7","timestamp":1}\t', "ok"),
    ('{"id":"s","type":"message","from":"v","site_id":"9223372036854775808","timestamp":1}', "bad_value"),
    ('{"id":"t","type":"message","from":"v","site_id":-7.9,"timestamp":1}', "ok"),
    ('{"id":"u","type":"message","from":"v","site_id":true,"timestamp":1}', "bad_value"),
    ('{"id":"w","type":"message","from":"v","site_id":"1","timestamp":true}', "bad_value"),
    ('{"id":"x","type":"status","from":"o","site_id":"1","timestamp":1,"data":"online"}', "bad_value"),
    ('{"id":"y","type":"status","from":"o","site_id":"1","timestamp":1,"data":[1]}', "bad_value"),
    ('{"ID":"z","type":"message","from":"v","site_id":"1","timestamp":1}', "missing_key"),
    ('{"id":"a1","id":"a2","type":"message","from":"v","site_id":"1","timestamp":1}', "ok"),
    ('{"id":"a3","type":"message","from":"v","site_id":"1","timestamp":-62135596801}', "bad_value"),
    ('{"id":"a4","type":"message","from":"v","site_id":"1","timestamp":253402300799.999999}', "ok"),
    ('{"id":"b1","type":"message","from":"v","site_id":"1","timestamp":1},"x":1', "malformed"),
    ('{"id":"b2","type":"message","from":"v","site_id":"1","timestamp":1},"k":{"id":"b3"}', "malformed"),
    ('1,"k":{"id":"b4","type":"message","from":"v","site_id":"1","timestamp":1}', "malformed"),
    ('[{"id":"b5","type":"message","from":"v","site_id":"1","timestamp":1}]', "malformed"),
    ('{"id":NaN,"type":"message","from":"v","site_id":"1","timestamp":1}', "null_field"),
    ('{"id":"b6","type":"message","from":"v","site_id":"1","timestamp":-Infinity}', "bad_value"),
    ('{"id":"b7, NaN","type":"message","from":"v","site_id":"1","timestamp":1}', "ok"),
    ('{"id":7.0,"type":"message","from":"v","site_id":7.9999999999999999999,"timestamp":1}', "ok"),
    ('{"id":"a5","type":"message","from":"v","site_id":"1","timestamp":1e400}', "bad_value"),
]


def test_dirty_line_reasons(spark):
    rows = validate.judge(_lines(spark, [v for v, _ in DIRTY])).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [reason for _, reason in DIRTY]
    assert [r.reason for r in rows] == [judge_line(v)["reason"] for v, _ in DIRTY]


def test_decoded_fields(spark):
    rows = {r.line_no: r for r in validate.judge(_lines(spark, [v for v, _ in DIRTY])).collect()}
    first, second = rows[1], rows[2]
    assert (first.kind, first.system_id, first.from_id, first.site_id, first.status) == ("message", "1", "2", 7, None)
    assert (second.kind, second.site_id, second.status) == ("status", 7, False)
    assert rows[22].site_id == 7
    assert rows[24].site_id == -7
    assert rows[30].system_id == "a2"


def test_fractional_numbers_keep_their_text(spark):
    ids = ["7", "7.0", "7.5", "1.50", "0.10", "1e3", "-2.50E-07", "12345678901234567890.1234567890123456789"]
    lines = [f'{{"id":{i},"type":"message","from":{i},"site_id":7.9999999999999999999,"timestamp":1,'
             f'"data":{{"id":9.90,"message":"say \\"id\\": 3.50, {"x" * 20_000}"}}}}' for i in ids]
    rows = validate.decode_events(_lines(spark, lines)).orderBy("line_no").collect()
    assert [(r.system_id, r.from_id, r.site_id) for r in rows] == [(i, i, 7) for i in ids]


def test_kinds_and_times(spark):
    # Events made up for the test.
    lines = ['{"timestamp":86400.25,"data":{"status":"online"},"site_id":"40","from":"anna","type":"status","id":"on"}',
             '{"timestamp":3600,"site_id":"41","from":"bert","type":"message","id":"hi"}',
             '{"timestamp":0,"data":{"status":"offline"},"site_id":"40","from":"anna","type":"status","id":"off"}']
    rows = validate.decode_events(_lines(spark, lines)).orderBy("line_no").collect()
    assert [tuple(r)[2:7] for r in rows] == [("status", "on", "anna", 40, True), ("message", "hi", "bert", 41, None),
                                             ("status", "off", "anna", 40, False)]
    assert [r.timestamp for r in rows] == [datetime(1970, 1, 2, 0, 0, 0, 250000), datetime(1970, 1, 1, 1), datetime(1970, 1, 1)]


def test_routes_and_rejects(spark):
    lines = _lines(spark, ['{"type":"message"}', '{"type":3}', "{}", "[]", '{"id":"a","type":"message","from":"v","site_id":"1","timestamp":1}'])
    assert sorted(map(tuple, validate.route_events(lines).collect())) == [(1, 1, "message"), (1, 2, "status"), (1, 3, None), (1, 5, "message")]
    assert sorted((r.line_no, r.value, r.reason) for r in validate.rejected_events(lines).collect()) == [
        (1, '{"type":"message"}', "missing_key"), (2, '{"type":3}', "missing_key"), (3, "{}", "missing_key"), (4, "[]", "malformed")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_matches_plain_python(spark, data_dir, folder):
    """Every raw line of the tables gets the same reason and fields as the plain-Python rules."""
    path = os.path.join(data_dir, folder, "log_lines.parquet")
    lines = spark.read.parquet(path)
    judged = validate.judge(lines).select("file_id", "line_no", "value", "reason", "kind", "system_id",
                                          "from_id", "site_id", "status", "timestamp").collect()
    mismatches = []
    for row in judged:
        want = judge_line(row.value)
        got = {"reason": row.reason}
        if row.reason == "ok":
            got.update(kind=row.kind, system_id=row.system_id, from_id=row.from_id, site_id=row.site_id,
                       status=row.status, timestamp=row.timestamp.replace(tzinfo=timezone.utc))
        if got != want:
            mismatches.append((row.file_id, row.line_no, row.value[:120], got, want))
    assert not mismatches, mismatches[:5]
