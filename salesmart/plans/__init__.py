"""The warehouse, the jobs that change it, and the runnable queries of ``(spark, source_dir)``."""
