"""Analyses of run logs, which contain one row per logged step of a connected components run."""
