"""Structured Streaming jobs that update persisted tables with exactly-once semantics.

Messages can arrive weeks late and must not be dropped, so no watermarks are used. State keyed by
message is kept in Spark's state store. State keyed by claim is kept in persisted tables and updated
with regular joins, because a state store would send all rows for a hot claim key to a single task.
"""
