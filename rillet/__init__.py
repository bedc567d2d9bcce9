"""rillet: SQL and data work on streams of database changes and messages, on Spark.

Records arrive in the message-broker record shape (key, value, topic, partition,
offset, timestamp, timestampType). The library unwraps change envelopes into typed
rows, runs registered SQL per micro-batch, counts and splits text, reshapes JSON,
and maintains and reconciles keyed tables, all as DataFrame / Spark SQL /
Structured Streaming plans.
"""

__all__ = ["session"]
