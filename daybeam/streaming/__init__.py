"""Structured Streaming jobs that update tables as files arrive.

Readings can arrive weeks late and must not be dropped, so no job uses a watermark. Where that
would cause unbounded Spark state, the target table holds the state instead: each micro-batch looks
up the affected keys and appends the changes under a batch ID that makes replays idempotent.
"""
