"""Jobs and report queries. Each public query function takes ``(spark, source_dir)``."""
