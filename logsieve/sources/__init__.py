"""Readers and writers: log files, topics, the history store and the live tail."""
