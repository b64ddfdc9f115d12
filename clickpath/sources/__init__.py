"""Readers and writers: the given tables, the JSON event lake, CSV files, the topic and the warehouse."""
