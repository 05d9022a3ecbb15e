"""End-to-end jobs. Each takes a SparkSession and the folder holding the
input tables and returns a DataFrame; some also write their table to the
shared work folder."""
