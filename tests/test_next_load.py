"""The next load and the landing audits, compared with a plain-Python model of one load.

The model reads the tables with pyarrow, judges every line with the plain-Python
rules in brute.py and applies first arrival, insert-if-absent and labeling with
dictionaries.  It shares no code with parley.
"""

import os
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from brute import judge_line
from parley import jobs


def _utc(value):
    return value if value is None or value.tzinfo else value.replace(tzinfo=timezone.utc)


class Model:
    def __init__(self, folder):
        def read(name):
            return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

        self.files = {f["file_id"]: f for f in read("log_files")}
        self.messages = read("messages")
        self.statuses = read("statuses")
        self.chats = read("chats")
        lines = read("log_lines")
        for line in lines:
            landed = self.files[line["file_id"]]["landed_at"]
            line["arrival"] = (landed, line["file_id"], line["line_no"])
            line.update(judge_line(line["value"]))
        self.lines = sorted(lines, key=lambda r: r["arrival"])
        loads = [r["load_id"] for t in (self.messages, self.statuses, self.chats) for r in t]
        loads += [f["load_id"] for f in self.files.values() if f["load_id"] is not None]
        self.n = max(loads, default=0) + 1
        self.first = {}
        for line in self.lines:
            if line["reason"] == "ok":
                self.first.setdefault((line["kind"], line["system_id"]), line)
        stored_m = {m["system_id"] for m in self.messages}
        stored_s = {s["system_id"] for s in self.statuses}
        self.new_messages = [v for (k, i), v in self.first.items() if k == "message" and i not in stored_m]
        self.new_statuses = [v for (k, i), v in self.first.items() if k == "status" and i not in stored_s]
        labeled = {c["message_id"] for c in self.chats}
        first_online = {}
        for s in self.statuses + self.new_statuses:
            if s["status"]:
                ts = _utc(s["timestamp"])
                first_online[s["site_id"]] = min(first_online.get(s["site_id"], ts), ts)
        candidates = [m for m in self.messages if m["system_id"] not in labeled] + self.new_messages
        self.new_labels = {
            m["system_id"]: (m["site_id"], m["site_id"] in first_online
                             and first_online[m["site_id"]] <= _utc(m["timestamp"]))
            for m in candidates}
        stored_sites = {r["site_id"] for r in self.messages + self.statuses}
        self.new_sites = {r["site_id"] for r in self.new_messages + self.new_statuses} - stored_sites


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, Model(folder)


def rows(df):
    return Counter(tuple(_utc(v) if hasattr(v, "tzinfo") else v for v in r) for r in df.collect())


def test_append_new_messages(spark, case):
    folder, model = case
    want = Counter((m["system_id"], m["from_id"], m["site_id"], m["timestamp"], model.n) for m in model.new_messages)
    assert rows(jobs.append_new_messages(spark, folder)) == want


def test_append_new_statuses(spark, case):
    folder, model = case
    want = Counter((s["system_id"], s["from_id"], s["site_id"], s["status"], s["timestamp"], model.n)
                   for s in model.new_statuses)
    assert rows(jobs.append_new_statuses(spark, folder)) == want


def test_append_new_sites_and_labels(spark, case):
    folder, model = case
    assert {r.site_id for r in jobs.append_new_sites(spark, folder).collect()} == model.new_sites
    got = {r.message_id: (r.site_id, r.chat, r.load_id) for r in jobs.append_new_labels(spark, folder).collect()}
    assert got == {k: (site, chat, model.n) for k, (site, chat) in model.new_labels.items()}


def test_load_audit(spark, case):
    folder, model = case
    (row,) = jobs.load_audit(spark, folder).collect()
    reasons = Counter(line["reason"] for line in model.lines)
    ok = reasons["ok"]
    assert row.load_id == model.n and row.lines == len(model.lines)
    for reason in ("malformed", "missing_key", "bad_value", "null_field", "ok"):
        assert row[reason] == reasons[reason]
    assert row.repeated == ok - len(model.first)
    assert row.new_messages == len(model.new_messages) and row.new_statuses == len(model.new_statuses)
    assert row.already_stored == len(model.first) - row.new_messages - row.new_statuses
    assert row.new_sites == len(model.new_sites) and row.new_labels == len(model.new_labels)


def test_dedup_and_conflicts(spark, case):
    folder, model = case
    got = {(r.system_id, r.file_id, r.line_no) for r in jobs.dedup_messages(spark, folder).collect()}
    assert got == {(i, v["file_id"], v["line_no"]) for (k, i), v in model.first.items() if k == "message"}
    groups = defaultdict(list)
    for line in model.lines:
        if line["reason"] == "ok":
            groups[(line["kind"], line["system_id"])].append(line)
    want = {}
    for key, members in groups.items():
        variants = {(m["from_id"], m["site_id"], m["timestamp"], m["status"]) for m in members}
        if len(variants) >= 2:
            want[key] = (len(members), len(variants), members[0]["file_id"], members[0]["line_no"])
    got = {(r.kind, r.system_id): (r.lines, r.variants, r.winner_file_id, r.winner_line_no)
           for r in jobs.conflicting_duplicate_ids(spark, folder).collect()}
    assert got == want


def test_replayed_and_late(spark, case):
    folder, model = case
    stored = {"message": {m["system_id"]: m for m in model.messages},
              "status": {s["system_id"]: s for s in model.statuses}}
    want = set()
    for line in model.lines:
        if line["reason"] == "ok" and line["system_id"] in stored[line["kind"]]:
            s = stored[line["kind"]][line["system_id"]]
            fields = ["from_id", "site_id"] + (["status"] if line["kind"] == "status" else [])
            same = all(line[f] == s[f] for f in fields) and line["timestamp"] == _utc(s["timestamp"])
            want.add((line["kind"], line["file_id"], line["line_no"], line["system_id"], same))
    got = {tuple(r) for r in jobs.replayed_event_ids(spark, folder).collect()}
    assert got == want

    latest = {}
    for r in model.messages + model.statuses:
        ts = _utc(r["timestamp"])
        latest[r["site_id"]] = max(latest.get(r["site_id"], ts), ts)
    want_late = set()
    for kind, new in (("message", model.new_messages), ("status", model.new_statuses)):
        for e in new:
            if e["site_id"] in latest and e["timestamp"] < latest[e["site_id"]]:
                want_late.add((kind, e["system_id"], e["site_id"], e["timestamp"], latest[e["site_id"]]))
    got_late = {(r.kind, r.system_id, r.site_id, _utc(r.timestamp), _utc(r.site_latest))
                for r in jobs.late_arrivals(spark, folder).collect()}
    assert got_late == want_late


def test_per_file_counts_and_scans(spark, case):
    folder, model = case
    per_file = defaultdict(Counter)
    for line in model.lines:
        per_file[line["file_id"]][line["reason"]] += 1
    got = {(r.file_id, r.reason): r.lines for r in jobs.rejected_reason_counts(spark, folder).collect()}
    assert got == {(f, reason): n for f, c in per_file.items() for reason, n in c.items()}
    for compression, job in (("txt", jobs.scan_text_log), ("gzip", jobs.scan_gzip_log)):
        chosen = [line for line in model.lines if model.files[line["file_id"]]["compression"] == compression]
        want = {(line["file_id"], line["line_no"]): rank + 1 for rank, line in enumerate(chosen)}
        got = {(r.file_id, r.line_no): r.arrival for r in job(spark, folder).collect()}
        assert got == want


def test_report_from_logs(spark, case):
    folder, model = case
    first_online = {}
    for (kind, _), e in model.first.items():
        if kind == "status" and e["status"]:
            first_online[e["site_id"]] = min(first_online.get(e["site_id"], e["timestamp"]), e["timestamp"])
    sites = defaultdict(lambda: [0, 0, set(), set()])
    for (kind, _), e in model.first.items():
        entry = sites[e["site_id"]]
        if kind == "message":
            chat = e["site_id"] in first_online and first_online[e["site_id"]] <= e["timestamp"]
            entry[1 if chat else 0] += 1
            entry[3].add(e["from_id"])
        else:
            entry[2].add(e["from_id"])
    want = {s: (v[0], v[1], len(v[2]), len(v[3])) for s, v in sites.items()}
    got = {r.site_id: (r.emails, r.chats, r.operators, r.visitors)
           for r in jobs.report_from_logs(spark, folder).collect()}
    assert got == want
