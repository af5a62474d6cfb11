"""Intermediate tables and restartable outputs on shared storage."""
