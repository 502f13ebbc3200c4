"""Readers for keyed logs and relational telemetry tables, and incremental pollers."""
