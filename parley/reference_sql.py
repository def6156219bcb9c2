"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement reads the table-folder tables registered as views under their
names (log_files, log_lines, messages, statuses, chats).  Only jobs whose
result plain SQL states directly have an entry; line judgement and loads are
tested against a plain-Python statement of the rules and by round trips.
"""

_SITE_COUNTS = """
WITH sites AS (SELECT site_id FROM messages UNION SELECT site_id FROM statuses),
labels AS (SELECT site_id, count(*) FILTER (WHERE NOT chat) AS emails,
                  count(*) FILTER (WHERE chat) AS chats FROM chats GROUP BY site_id),
operators AS (SELECT site_id, count(DISTINCT from_id) AS operators FROM statuses GROUP BY site_id),
visitors AS (SELECT site_id, count(DISTINCT from_id) AS visitors FROM messages GROUP BY site_id),
summary AS (
  SELECT s.site_id, coalesce(l.emails, 0) AS emails, coalesce(l.chats, 0) AS chats,
         coalesce(o.operators, 0) AS operators, coalesce(v.visitors, 0) AS visitors
  FROM sites s LEFT JOIN labels l USING (site_id) LEFT JOIN operators o USING (site_id)
  LEFT JOIN visitors v USING (site_id))
"""

SITE_SUMMARY = _SITE_COUNTS + "SELECT * FROM summary"

SITE_REPORT = _SITE_COUNTS + """
SELECT site_id, printf('%d,messages=%d,emails=%d,operators=%d,visitors=%d',
                       site_id, chats, emails, operators, visitors) AS value
FROM summary ORDER BY site_id"""

EMAILS_PER_SITE = "SELECT site_id, count(*) FILTER (WHERE NOT chat) AS emails FROM chats GROUP BY site_id"
CHATS_PER_SITE = "SELECT site_id, count(*) FILTER (WHERE chat) AS chats FROM chats GROUP BY site_id"
OPERATORS_PER_SITE = "SELECT site_id, count(DISTINCT from_id) AS operators FROM statuses GROUP BY site_id"
VISITORS_PER_SITE = "SELECT site_id, count(DISTINCT from_id) AS visitors FROM messages GROUP BY site_id"
SITE_DIMENSION = "SELECT site_id FROM messages UNION SELECT site_id FROM statuses"

ONLINE_STATUSES = "SELECT system_id, from_id, site_id, timestamp, load_id FROM statuses WHERE status"

FIRST_ONLINE_PER_SITE = """
SELECT site_id, min(timestamp) AS first_online, count(DISTINCT from_id) AS operator_count
FROM statuses WHERE status GROUP BY site_id"""

CLASSIFIED_MESSAGES = """
SELECT m.system_id, m.site_id,
       EXISTS (SELECT 1 FROM statuses s
               WHERE s.status AND s.site_id = m.site_id AND s.timestamp <= m.timestamp) AS chat
FROM messages m"""

LAST_ONLINE_AT_OR_BEFORE = """
SELECT m.system_id, m.site_id, m.timestamp,
       (SELECT max(s.timestamp) FROM statuses s
        WHERE s.status AND s.site_id = m.site_id AND s.timestamp <= m.timestamp) AS last_online
FROM messages m"""

LABEL_DRIFT = """
WITH first AS (SELECT site_id, min(timestamp) AS first_online FROM statuses WHERE status GROUP BY site_id)
SELECT c.message_id, c.site_id, m.timestamp, c.load_id AS label_load_id, c.chat AS stored_chat,
       f.first_online
FROM chats c JOIN messages m ON m.system_id = c.message_id
LEFT JOIN first f ON f.site_id = m.site_id
WHERE c.chat <> coalesce(f.first_online <= m.timestamp, false)"""

UNLABELED_MESSAGES = """
SELECT * FROM messages m WHERE NOT EXISTS (SELECT 1 FROM chats c WHERE c.message_id = m.system_id)"""

SITES_NEVER_ONLINE = """
WITH sites AS (SELECT site_id FROM messages UNION SELECT site_id FROM statuses)
SELECT s.site_id,
       (SELECT count(*) FROM messages m WHERE m.site_id = s.site_id) AS messages,
       (SELECT count(*) FROM statuses t WHERE t.site_id = s.site_id) AS statuses
FROM sites s
WHERE NOT EXISTS (SELECT 1 FROM statuses t WHERE t.site_id = s.site_id AND t.status)"""

SITE_SUMMARY_BY_LOAD = """
WITH keys AS (SELECT site_id, load_id FROM messages UNION SELECT site_id, load_id FROM statuses
              UNION SELECT site_id, load_id FROM chats),
m AS (SELECT site_id, load_id, count(*) AS messages FROM messages GROUP BY ALL),
s AS (SELECT site_id, load_id, count(*) AS statuses FROM statuses GROUP BY ALL),
c AS (SELECT site_id, load_id, count(*) FILTER (WHERE chat) AS chats,
             count(*) FILTER (WHERE NOT chat) AS emails FROM chats GROUP BY ALL)
SELECT k.site_id, k.load_id, coalesce(messages, 0) AS messages, coalesce(statuses, 0) AS statuses,
       coalesce(chats, 0) AS chats, coalesce(emails, 0) AS emails
FROM keys k LEFT JOIN m USING (site_id, load_id) LEFT JOIN s USING (site_id, load_id)
LEFT JOIN c USING (site_id, load_id)"""

SITE_SUMMARY_IN_MARCH_2026 = """
WITH m AS (SELECT * FROM messages WHERE timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
                                     AND timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
s AS (SELECT * FROM statuses WHERE timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
                               AND timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
sites AS (SELECT site_id FROM m UNION SELECT site_id FROM s),
labels AS (SELECT m.site_id, count(*) FILTER (WHERE NOT c.chat) AS emails,
                  count(*) FILTER (WHERE c.chat) AS chats
           FROM chats c JOIN m ON m.system_id = c.message_id GROUP BY m.site_id),
ops AS (SELECT site_id, count(DISTINCT from_id) AS operators FROM s GROUP BY site_id),
vis AS (SELECT site_id, count(DISTINCT from_id) AS visitors FROM m GROUP BY site_id)
SELECT x.site_id, coalesce(emails, 0) AS emails, coalesce(chats, 0) AS chats,
       coalesce(operators, 0) AS operators, coalesce(visitors, 0) AS visitors
FROM sites x LEFT JOIN labels USING (site_id) LEFT JOIN ops USING (site_id) LEFT JOIN vis USING (site_id)"""

VISITOR_ACTIVITY = """
SELECT m.site_id, m.from_id, count(*) AS messages,
       count(*) FILTER (WHERE c.chat) AS chats, count(*) FILTER (WHERE NOT c.chat) AS emails,
       count(*) FILTER (WHERE c.chat IS NULL) AS unlabeled,
       min(m.timestamp) AS first_message, max(m.timestamp) AS last_message
FROM messages m LEFT JOIN chats c ON c.message_id = m.system_id
GROUP BY m.site_id, m.from_id"""

OPERATOR_ACTIVITY = """
SELECT site_id, from_id, count(*) AS statuses, count(*) FILTER (WHERE status) AS online,
       min(timestamp) FILTER (WHERE status) AS first_online, max(timestamp) AS last_status
FROM statuses GROUP BY site_id, from_id"""

SHARED_ID_KINDS = """
SELECT m.system_id, m.site_id AS message_site_id, s.site_id AS status_site_id
FROM messages m JOIN statuses s ON s.system_id = m.system_id"""

STORE_INTEGRITY = """
SELECT 'duplicate_message_id' AS rule,
       (SELECT count(*) FROM (SELECT system_id FROM messages GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'duplicate_status_id',
       (SELECT count(*) FROM (SELECT system_id FROM statuses GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'duplicate_label',
       (SELECT count(*) FROM (SELECT message_id FROM chats GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'null_value',
       (SELECT count(*) FROM messages WHERE system_id IS NULL OR from_id IS NULL OR site_id IS NULL
                                          OR timestamp IS NULL OR load_id IS NULL)
     + (SELECT count(*) FROM statuses WHERE system_id IS NULL OR from_id IS NULL OR site_id IS NULL
                                          OR status IS NULL OR timestamp IS NULL OR load_id IS NULL)
     + (SELECT count(*) FROM chats WHERE message_id IS NULL OR site_id IS NULL OR chat IS NULL
                                       OR load_id IS NULL)
UNION ALL SELECT 'label_without_message',
       (SELECT count(*) FROM chats c WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.system_id = c.message_id))
UNION ALL SELECT 'label_site_mismatch',
       (SELECT count(*) FROM chats c WHERE EXISTS (SELECT 1 FROM messages m
                                                   WHERE m.system_id = c.message_id AND m.site_id <> c.site_id))
UNION ALL SELECT 'message_without_label',
       (SELECT count(*) FROM messages m WHERE NOT EXISTS (SELECT 1 FROM chats c WHERE c.message_id = m.system_id))"""

LOAD_HISTORY = """
WITH keys AS (SELECT load_id FROM log_files WHERE load_id IS NOT NULL UNION SELECT load_id FROM messages
              UNION SELECT load_id FROM statuses UNION SELECT load_id FROM chats),
f AS (SELECT load_id, count(*) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed
      FROM log_files WHERE load_id IS NOT NULL GROUP BY load_id),
m AS (SELECT load_id, count(*) AS messages FROM messages GROUP BY load_id),
s AS (SELECT load_id, count(*) AS statuses FROM statuses GROUP BY load_id),
c AS (SELECT load_id, count(*) AS labels, count(*) FILTER (WHERE chat) AS chats FROM chats GROUP BY load_id)
SELECT k.load_id, coalesce(files, 0) AS files, coalesce(messages, 0) AS messages,
       coalesce(statuses, 0) AS statuses, coalesce(labels, 0) AS labels, coalesce(chats, 0) AS chats,
       first_landed, last_landed
FROM keys k LEFT JOIN f USING (load_id) LEFT JOIN m USING (load_id) LEFT JOIN s USING (load_id)
LEFT JOIN c USING (load_id)"""

PENDING_LOG_FILES = """
SELECT f.file_id, f.path, f.compression, f.landed_at,
       (SELECT count(*) FROM log_lines l WHERE l.file_id = f.file_id) AS lines,
       EXISTS (SELECT 1 FROM log_files g WHERE g.path = f.path
               AND (g.landed_at < f.landed_at OR (g.landed_at = f.landed_at AND g.file_id < f.file_id)))
         AS redelivered
FROM log_files f WHERE f.load_id IS NULL"""

REDELIVERED_FILES = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS n,
         first_value(file_id) OVER (PARTITION BY path ORDER BY landed_at, file_id) AS original_file_id,
         first_value(load_id) OVER (PARTITION BY path ORDER BY landed_at, file_id) AS original_load_id
  FROM log_files)
SELECT file_id, path, landed_at, original_file_id, original_load_id FROM ranked WHERE n > 1"""

HOURLY_SITE_ACTIVITY = """
WITH m AS (SELECT m.site_id, date_trunc('hour', m.timestamp) AS hour, count(*) AS messages,
                  count(*) FILTER (WHERE c.chat) AS chats, count(*) FILTER (WHERE NOT c.chat) AS emails,
                  count(DISTINCT m.from_id) AS visitors
           FROM messages m LEFT JOIN chats c ON c.message_id = m.system_id GROUP BY ALL),
s AS (SELECT site_id, date_trunc('hour', timestamp) AS hour, count(*) AS statuses,
             count(*) FILTER (WHERE status) AS online_statuses FROM statuses GROUP BY ALL)
SELECT coalesce(m.site_id, s.site_id) AS site_id, coalesce(m.hour, s.hour) AS hour,
       coalesce(messages, 0) AS messages, coalesce(chats, 0) AS chats, coalesce(emails, 0) AS emails,
       coalesce(visitors, 0) AS visitors, coalesce(statuses, 0) AS statuses,
       coalesce(online_statuses, 0) AS online_statuses
FROM m FULL JOIN s ON m.site_id = s.site_id AND m.hour = s.hour"""

_SESSIONS = """
WITH once AS (SELECT site_id, from_id, timestamp, bool_or(status) AS online FROM statuses GROUP BY ALL),
ended AS (SELECT *, lead(timestamp) OVER (PARTITION BY site_id, from_id ORDER BY timestamp) AS ended FROM once),
sessions AS (SELECT site_id, from_id, timestamp AS started, ended,
                    lead(timestamp) OVER (PARTITION BY site_id, from_id ORDER BY timestamp) AS next_started
             FROM ended WHERE online)
"""

OPERATOR_SESSIONS = _SESSIONS + "SELECT * FROM sessions"

OPERATORS_ONLINE_AT_MESSAGE = _SESSIONS + """
SELECT m.system_id, m.site_id, m.timestamp,
       (SELECT count(DISTINCT s.from_id) FROM sessions s
        WHERE s.site_id = m.site_id AND s.started <= m.timestamp
          AND (s.ended > m.timestamp OR s.ended IS NULL)) AS operators, c.chat
FROM messages m LEFT JOIN chats c ON c.message_id = m.system_id"""

SITE_COVERAGE_GAPS = _SESSIONS + """,
reach AS (SELECT site_id, started, max(coalesce(ended, 'infinity'::TIMESTAMP)) AS ended FROM sessions GROUP BY ALL),
covered AS (SELECT site_id, started,
                   max(ended) OVER (PARTITION BY site_id ORDER BY started) AS gap_start,
                   lead(started) OVER (PARTITION BY site_id ORDER BY started) AS gap_end FROM reach),
gaps AS (SELECT site_id, gap_start, gap_end FROM covered
         WHERE gap_start < 'infinity'::TIMESTAMP AND (gap_end IS NULL OR gap_end > gap_start))
SELECT g.site_id, g.gap_start, g.gap_end, count(m.system_id) AS messages, count(DISTINCT m.from_id) AS visitors
FROM gaps g LEFT JOIN messages m ON m.site_id = g.site_id AND m.timestamp >= g.gap_start
                                AND (m.timestamp < g.gap_end OR g.gap_end IS NULL)
GROUP BY ALL"""

VISITOR_CONVERSATIONS = """
WITH gapped AS (
  SELECT m.*, c.chat, coalesce(m.timestamp - lag(m.timestamp) OVER w > INTERVAL 24 HOUR, true) AS opens
  FROM messages m LEFT JOIN chats c ON c.message_id = m.system_id
  WINDOW w AS (PARTITION BY m.site_id, m.from_id ORDER BY m.timestamp, m.system_id)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY site_id, from_id ORDER BY timestamp, system_id) AS n FROM gapped)
SELECT site_id, from_id, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS messages,
       count(*) FILTER (WHERE chat) AS chats, count(*) FILTER (WHERE NOT chat) AS emails
FROM numbered GROUP BY site_id, from_id, n"""

VISITOR_COHORTS = """
WITH months AS (SELECT site_id, from_id, date_trunc('month', timestamp)::DATE AS month,
                       min(date_trunc('month', timestamp)::DATE) OVER (PARTITION BY site_id, from_id) AS cohort FROM messages)
SELECT site_id, cohort, month, count(DISTINCT from_id) AS visitors, count(*) AS messages FROM months GROUP BY ALL"""

SITE_REPORT_AFTER_LOAD_5 = SITE_REPORT.replace("WITH sites", """
WITH messages AS (SELECT * FROM main.messages WHERE load_id <= 5), statuses AS (SELECT * FROM main.statuses WHERE load_id <= 5),
chats AS (SELECT * FROM main.chats WHERE load_id <= 5), sites""", 1)

EVENTS_WITHOUT_LAST_LOAD = """
WITH last AS (SELECT max(load_id) AS n FROM (SELECT load_id FROM messages UNION ALL SELECT load_id FROM statuses
              UNION ALL SELECT load_id FROM chats UNION ALL SELECT load_id FROM log_files))
SELECT m.system_id, m.from_id, m.site_id, m.timestamp, m.load_id, c.chat, c.load_id AS label_load_id
FROM messages m LEFT JOIN (SELECT * FROM chats WHERE load_id < (SELECT n FROM last)) c ON c.message_id = m.system_id
WHERE m.load_id < (SELECT n FROM last)"""

REFERENCE_SQL: dict[str, str] = {
    "site_summary": SITE_SUMMARY,
    "site_report": SITE_REPORT,
    "analyze_stored": SITE_REPORT,
    "emails_per_site": EMAILS_PER_SITE,
    "chats_per_site": CHATS_PER_SITE,
    "operators_per_site": OPERATORS_PER_SITE,
    "visitors_per_site": VISITORS_PER_SITE,
    "site_dimension": SITE_DIMENSION,
    "filter_online_statuses": ONLINE_STATUSES,
    "first_online_per_site": FIRST_ONLINE_PER_SITE,
    "classify_messages": CLASSIFIED_MESSAGES,
    "asof_last_online": LAST_ONLINE_AT_OR_BEFORE,
    "label_drift_audit": LABEL_DRIFT,
    "unlabeled_messages": UNLABELED_MESSAGES,
    "sites_never_online": SITES_NEVER_ONLINE,
    "site_summary_by_load": SITE_SUMMARY_BY_LOAD,
    "site_summary_between": SITE_SUMMARY_IN_MARCH_2026,
    "visitor_activity": VISITOR_ACTIVITY,
    "operator_activity": OPERATOR_ACTIVITY,
    "shared_id_kinds": SHARED_ID_KINDS,
    "store_integrity_check": STORE_INTEGRITY,
    "load_history": LOAD_HISTORY,
    "pending_log_files": PENDING_LOG_FILES,
    "redelivered_files": REDELIVERED_FILES,
    "hourly_site_activity": HOURLY_SITE_ACTIVITY,
    "operator_sessions": OPERATOR_SESSIONS,
    "operators_online_at_message": OPERATORS_ONLINE_AT_MESSAGE,
    "site_coverage_gaps": SITE_COVERAGE_GAPS,
    "visitor_conversations": VISITOR_CONVERSATIONS,
    "visitor_cohorts": VISITOR_COHORTS,
    "site_report_as_of_load": SITE_REPORT_AFTER_LOAD_5,
    "undo_last_load": EVENTS_WITHOUT_LAST_LOAD,
}
