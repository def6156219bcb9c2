"""parley: Spark jobs for live-chat event logs.

Visitors write messages to customer sites and operators report whether they are
online.  parley reads the raw JSON-lines logs, sets aside lines that cannot be
events, keeps the first arrival of every event id, labels each message a chat
(its site had an operator online by then) or an email, and reports per site the
chats, emails, distinct operators and distinct visitors.  The same DataFrame
operators run as a one-off batch, as repeatable incremental loads into a
Parquet store, or as a Structured Streaming job.
"""

from parley.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
