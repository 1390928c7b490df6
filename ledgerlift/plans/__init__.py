"""Composite plans: the migration run, its output bundle, change-batch upserts."""
