"""Sessions, gaps and conversations: ties, and results that don't depend on how time is cut."""

import os
from datetime import datetime, timedelta, timezone

from parley import jobs, schemas
from parley.operators import sessions

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(hours):
    return T0 + timedelta(hours=hours)


def events(spark, rows, kind):
    """Made-up rows for the test: (from_id, hours) for messages, (from_id, hours, online) for statuses, all of site 1."""
    if kind == "message":
        return spark.createDataFrame([(f"m{i}", who, 1, at(t), 1) for i, (who, t) in enumerate(rows)], schemas.MESSAGES)
    return spark.createDataFrame([(f"s{i}", who, 1, on, at(t), 1) for i, (who, t, on) in enumerate(rows)], schemas.STATUSES)


def hours(df, *columns):
    def value(v):
        return (v.replace(tzinfo=timezone.utc) - T0).total_seconds() / 3600 if isinstance(v, datetime) else v
    return sorted((tuple(value(r[c]) for c in columns) for r in df.collect()), key=str)


STATUSES = [("ann", 1, True), ("ann", 1, False), ("ann", 2, True), ("ann", 5, False), ("ann", 6, False), ("ann", 9, True),
            ("bob", 4, True), ("bob", 7, False), ("cat", 7, True), ("cat", 8, False), ("dan", 0, False)]


def test_sessions_and_gaps(spark):
    statuses = events(spark, STATUSES, "status")
    assert hours(sessions.operator_sessions(statuses), "from_id", "started", "ended", "next_started") == [
        ("ann", 1, 2, 2), ("ann", 2, 5, 9), ("ann", 9, None, None), ("bob", 4, 7, None), ("cat", 7, 8, None)]
    messages = events(spark, [("v", 0), ("v", 1), ("v", 4), ("v", 7), ("v", 8), ("w", 8), ("v", 8.5), ("v", 9)], "message")
    assert hours(sessions.site_coverage_gaps(messages, statuses), "gap_start", "gap_end", "messages", "visitors") == [(8, 9, 3, 2)]
    chats = spark.createDataFrame([("m0", 1, False, 1)], schemas.CHATS)
    assert hours(sessions.operators_online_at_message(messages, statuses, chats), "system_id", "operators", "chat") == [
        ("m0", 0, False), ("m1", 1, None), ("m2", 2, None), ("m3", 1, None), ("m4", 0, None), ("m5", 0, None),
        ("m6", 0, None), ("m7", 1, None)]


def test_conversations_end_after_a_long_pause(spark):
    messages = events(spark, [("v", 0), ("v", 0), ("v", 24), ("v", 47), ("v", 71.5), ("w", 30)], "message")
    chats = spark.createDataFrame([("m0", 1, False, 1), ("m2", 1, True, 1)], schemas.CHATS)
    got = sessions.visitor_conversations(messages, chats)
    assert hours(got, "from_id", "started", "ended", "messages", "chats", "emails") == [
        ("v", 0, 47, 4, 1, 1), ("v", 71.5, 71.5, 1, 0, 0), ("w", 30, 30, 1, 0, 0)]


def test_result_does_not_depend_on_time_slices(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    messages, statuses, chats = (jobs.table(spark, path, t) for t in ("messages", "statuses", "chats"))
    for job, tables in ((sessions.operator_sessions, [statuses]), (sessions.site_coverage_gaps, [messages, statuses]),
                        (sessions.operators_online_at_message, [messages, statuses, chats])):
        assert sorted(job(*tables).collect(), key=str) == sorted(
            job(*tables, bucket_seconds=20 * 86_400, max_rows_per_slice=5).collect(), key=str)
