"""End-to-end jobs. Each takes a SparkSession and either a folder of tables or explicit paths."""
