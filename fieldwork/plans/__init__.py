"""End-to-end jobs and named queries; each query is a function of ``(spark, data_dir)``."""
