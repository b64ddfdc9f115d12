"""Structured Streaming jobs: topic landing, publishing, and running aggregates over the lake and topic.

Every query keeps a checkpoint, so a restart resumes where the last committed
micro-batch ended.  Aggregates publish their changed rows after each
micro-batch to a changelog table (one folder per batch id, rewritten on a
retry of that batch), and the current result is the latest row per key.
"""
