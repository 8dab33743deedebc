"""Structured Streaming forms of the table builders.

Each job reads landed logs as file streams, keeps its progress in a
checkpoint, and ends equal to its batch twin on the same logs whatever the
micro-batch boundaries and restarts.
"""
