"""Readers for the landed logs and reference tables, and the report sinks."""
