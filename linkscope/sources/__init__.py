"""Readers and writers for edge lists, event logs, run logs and exported tables."""
