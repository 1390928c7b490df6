"""Jobs of (spark, base_dir) over a folder of input tables, grouped by topic."""
