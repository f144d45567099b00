"""logsieve: a Spark-native log analytics engine.

Raw log lines (from files or a message topic) are parsed into typed records,
scored with an isolation forest, stored in a partitioned history table and a
bounded live tail, and answered through dashboard-style DataFrame queries.
Every operator is a ``DataFrame -> DataFrame`` function, shared by batch and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
