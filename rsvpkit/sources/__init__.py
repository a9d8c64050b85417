"""Readers and writers: the message log, landed feed files, keyed tables and the report store."""
