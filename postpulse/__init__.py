"""postpulse: Spark-native analytics for streams and tables of short user posts.

Every analysis is a DataFrame transformation built from Spark's own expressions,
so the same function runs over a bounded table or a Structured Streaming source.
I/O (topics, serving tables, outboxes) stays at the edges, in ``sources`` and
``streaming.sinks``.
"""

__version__ = "0.1.0"
