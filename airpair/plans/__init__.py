"""Named queries: each takes a SparkSession and a folder of landed tables and returns a DataFrame."""
