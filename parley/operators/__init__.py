"""DataFrame -> DataFrame operators over log lines and the event store."""
