"""End-to-end jobs per data domain. Each public job takes ``(spark, data_dir)``."""
