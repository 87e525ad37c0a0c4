"""Composed plans: shared views over the tables, the feature table, scoring and the daily run."""
