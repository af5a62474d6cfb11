"""Batch jobs that read from input paths and write to output paths. No job overwrites or deletes existing data."""
