"""Jobs that compose operators over concrete tables; each takes (spark, data_dir)."""
