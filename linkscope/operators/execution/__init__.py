"""Analyses of job, stage and task tables. Duplicate rows from repeated exports are counted once."""
