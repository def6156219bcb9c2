"""Fixed schemas of the landing area and of the event store."""

from pyspark.sql import types as T

# Registry of landed log files.  A null load_id means no load took the file yet.
LOG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("compression", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("load_id", T.LongType()),
])

# Raw lines of landed files, one row per line, line_no counting from 1.
LOG_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("system_id", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("load_id", T.LongType()),
])

STATUSES = T.StructType([
    T.StructField("system_id", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("status", T.BooleanType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("load_id", T.LongType()),
])

CHATS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("chat", T.BooleanType()),
    T.StructField("load_id", T.LongType()),
])

# Sites a load brought into the store for the first time.
SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
])

# Per-site figures of one load (see parley.plans.site_stats).
SITE_STATS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("chats", T.LongType()),
    T.StructField("emails", T.LongType()),
    T.StructField("new_operators", T.LongType()),
    T.StructField("new_visitors", T.LongType()),
    T.StructField("first_online", T.TimestampType()),
    T.StructField("load_id", T.LongType()),
])

# Lines a load set aside, with the reason they cannot be events.
QUARANTINE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("load_id", T.LongType()),
])

# Which landed files each load took in.
LOADED_FILES = LOG_FILES

STORE_TABLES = {
    "messages": MESSAGES,
    "statuses": STATUSES,
    "chats": CHATS,
    "sites": SITES,
    "site_stats": SITE_STATS,
    "quarantine": QUARANTINE,
    "files": LOADED_FILES,
}

SUMMARY = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("emails", T.LongType()),
    T.StructField("chats", T.LongType()),
    T.StructField("operators", T.LongType()),
    T.StructField("visitors", T.LongType()),
])

# Output of the load jobs: every stored message with its label.
LABELED_MESSAGES = T.StructType([
    T.StructField("system_id", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("chat", T.BooleanType()),
    T.StructField("label_load_id", T.LongType()),
])

# Validation outcomes, in the order they are tested.
REASONS = ("malformed", "missing_key", "bad_value", "null_field", "ok")
