"""Operators that parse Spark event log lines into tables.

Ids are only unique within an application, so every key includes ``app_id``. Events are deduplicated
by keeping the one with the lowest ``position``.
"""
